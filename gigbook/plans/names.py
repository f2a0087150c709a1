"""Finding names that probably mean the same thing.

The folded form of a name is its Unicode NFC form, stripped of surrounding
white space and lower-cased; names with one folded form differ only by
case, accent encoding or spaces. Folding needs Python's ``unicodedata``, so
it runs as a vectorised pandas UDF on the distinct names only.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigbook.functions.text import fold_name
from gigbook.operators.graph import connected_components
from gigbook.operators.similarity import one_edit_pairs
from gigbook.plans.tables import History
from gigbook.session import fresh_work_dir, staged


def with_folded(df: DataFrame, name: str = "name") -> DataFrame:
    """Add ``folded``, computed once per distinct name."""
    distinct = df.select(name).distinct().withColumn("folded", fold_name(name))
    return df.join(distinct.hint("merge"), name)


def name_variants(h: History) -> DataFrame:
    parts = []
    for table, df in (("city", h.city), ("band", h.band)):
        folded = with_folded(df.select("id", "name"))
        parts.append(folded.groupBy("folded").agg(
            F.count_distinct("name").alias("n_names"),
            F.count_distinct("id").alias("n_ids"),
            F.array_sort(F.collect_set("name")).alias("names"),
        ).where(F.col("n_names") >= 2).withColumn("table_name", F.lit(table)))
    return reduce(lambda a, b: a.unionByName(b), parts).select("table_name", "folded", "n_names", "n_ids", "names")


def similar_venue_names(h: History) -> DataFrame:
    """Venue pairs in one city whose names differ but fold to within one edit."""
    venues = with_folded(h.venue.where(~F.col("name").startswith("?")).select("id", "name", "cityid"))
    pairs = one_edit_pairs(venues.dropDuplicates(["id"]), "id", "folded", block=["cityid"])
    names = h.venue.dropDuplicates(["id"]).select("id", "name")
    out = pairs.join(names.select(F.col("id").alias("id_a"), F.col("name").alias("name_a")).hint("merge"), "id_a") \
        .join(names.select(F.col("id").alias("id_b"), F.col("name").alias("name_b")).hint("merge"), "id_b")
    return out.where(F.col("name_a") != F.col("name_b")).select(
        "cityid", "id_a", "id_b", "name_a", "name_b", "distance")


def venue_merges(h: History) -> tuple[DataFrame, DataFrame]:
    """A plan for merging venues with similar names, and the concert references that it moves.

    Venues that are similar, directly or through others, form a group, and the
    highest id of a group survives. Nothing is changed. The second result has
    a row for each concert to move, with its old and new venue id.
    """
    pairs = staged(similar_venue_names(h).select("id_a", "id_b"), "venue-pairs")
    nodes = pairs.select(F.col("id_a").alias("id")).union(pairs.select(F.col("id_b").alias("id")))
    groups = connected_components(nodes, pairs.select(F.col("id_a").alias("src"), F.col("id_b").alias("dst")))
    venues = h.venue.dropDuplicates(["id"])
    best = groups.groupBy("component").agg(F.max("id").alias("survivor_id")) \
        .join(venues.select(F.col("id").alias("survivor_id"), F.col("name").alias("survivor_name")), "survivor_id")
    plan = staged(groups.join(best, "component").where("id < survivor_id").join(venues, "id")
                  .select(F.col("id").alias("venue_id"), "name", "cityid", "survivor_id", "survivor_name"), "venue-merges")
    moves = h.concert.select(F.col("id").alias("concert_id"), F.col("venueid").alias("venue_id")).distinct() \
        .join(plan.select("venue_id", "survivor_id"), "venue_id").select("concert_id", "venue_id", "survivor_id")
    counts = h.concert.select("id", F.col("venueid").alias("venue_id")).distinct().groupBy("venue_id").agg(F.count(F.lit(1)).alias("n_concerts"))
    return plan.join(counts, "venue_id", "left").fillna(0, ["n_concerts"]), moves


def name_variants_at(spark: SparkSession, folder: str) -> DataFrame:
    return name_variants(History.read(spark, folder))


def similar_venue_names_at(spark: SparkSession, folder: str) -> DataFrame:
    return similar_venue_names(History.read(spark, folder))


def venue_merge_plan_at(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the merge and write the references to move as a table of their own; returns the plan."""
    plan, moves = venue_merges(History.read(spark, folder))
    moves.write.parquet(fresh_work_dir(spark, "venue-moves"))
    return plan
