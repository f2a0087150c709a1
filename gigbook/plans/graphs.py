"""The band graph: bands are nodes, sharing a bill joins two bands.

Co-billings come from each concert's set of distinct known band ids.
``band_cooccurrence`` counts every pair on a bill, ``frequent_lineups`` finds
larger groups that keep sharing bills. The component search
needs only a spanning star per bill (each band linked to the bill's
smallest id), which has the same connectivity with one edge per band.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigbook.operators.arrays import decode_array
from gigbook.operators.graph import connected_components, shortest_path_counts
from gigbook.operators.itemsets import closed_sets
from gigbook.plans.reports import band_mention_counts
from gigbook.plans.tables import History
from gigbook.session import staged


def billed(h: History) -> DataFrame:
    """Distinct ``(concert_id, band_id)`` of known bands, per distinct concert."""
    items = h.concerts().select(F.col("id").alias("concert_id"),
                                F.explode(F.array_distinct("otherbands")).alias("band_id"))
    return items.join(h.bands().select(F.col("id").alias("band_id")), "band_id")


def band_pairs(h: History) -> DataFrame:
    """``(band_a, band_b, n)``: bills sharing each pair, ``band_a < band_b``."""
    # Pairs are made inside each row and counted before the few distinct ones meet the bands.
    bands = F.array_distinct("otherbands")
    pairs = F.flatten(F.transform(bands, lambda a: F.transform(
        F.filter(bands, lambda b: a < b), lambda b: F.struct(a.alias("band_a"), b.alias("band_b")))))
    counts = h.concerts().select(F.inline(pairs)).groupBy("band_a", "band_b").agg(F.count(F.lit(1)).alias("n"))
    for side in ("band_a", "band_b"):
        counts = counts.join(h.band.select(F.col("id").alias(side)), side, "left_semi")
    return counts.select("band_a", "band_b", "n")


def band_cooccurrence(h: History) -> DataFrame:
    names = h.bands().select("id", "name")
    return band_pairs(h) \
        .join(names.select(F.col("id").alias("band_a"), F.col("name").alias("name_a")), "band_a") \
        .join(names.select(F.col("id").alias("band_b"), F.col("name").alias("name_b")), "band_b") \
        .select("band_a", "band_b", "name_a", "name_b", "n")


def frequent_lineups(h: History, least_bands: int = 3, least_concerts: int = 3) -> DataFrame:
    """Groups of bands that stood together on several bills, as bands on tour together do.

    A smaller group has a row of its own only if it shared more concerts than
    each larger one around it.
    """
    bills = billed(h).groupBy(F.col("concert_id").alias("id")).agg(F.collect_set("band_id").alias("items"))
    dated = bills.join(h.concerts().select("id", F.col("dateofconcert").alias("low"), F.col("dateofconcert").alias("high")), "id")
    sets = staged(closed_sets(dated, least_bands, least_concerts), "lineups")
    names = decode_array(sets, "items", "items", h.bands(), "names")
    return sets.join(names, "items").select(F.col("items").alias("band_ids"), "names", F.col("n").cast("bigint").alias("n_concerts"),
                                            F.col("low").alias("first_date"), F.col("high").alias("last_date"))


def star_edges(h: History) -> DataFrame:
    """Each billed band linked to the smallest known band id of its bill."""
    items = billed(h)
    hub = items.groupBy("concert_id").agg(F.min("band_id").alias("hub"))
    return items.join(hub, "concert_id").where(F.col("band_id") != F.col("hub")) \
        .select(F.col("band_id").alias("src"), F.col("hub").alias("dst"))


def band_components(h: History) -> DataFrame:
    nodes = h.bands().select("id")
    labels = connected_components(nodes, star_edges(h))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    names = h.bands().select("id", "name")
    return labels.join(sizes, "component").join(names, "id").select(
        F.col("id").alias("band_id"), "name", "component", "component_size")


def most_mentioned_band(h: History) -> F.Column:
    """Scalar subquery: id of the band ranked first by mentions."""
    counts = band_mention_counts(h)
    best = counts.agg(F.max_by("band_id", F.struct("n", "name", -F.col("band_id"))))
    return best.scalar()


def band_distance(h: History, source: int | None = None) -> DataFrame:
    edges = band_pairs(h).select(F.col("band_a").alias("src"), F.col("band_b").alias("dst"))
    start = F.lit(source) if source is not None else most_mentioned_band(h)
    reached = shortest_path_counts(edges, start)
    return reached.join(h.bands().select("id", "name"), "id").select(
        F.col("id").alias("band_id"), "name", "hops", "n_paths")


def band_cooccurrence_at(spark: SparkSession, folder: str) -> DataFrame:
    return band_cooccurrence(History.read(spark, folder))


def frequent_lineups_at(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of three or more bands that shared three or more concerts."""
    return frequent_lineups(History.read(spark, folder))


def band_components_at(spark: SparkSession, folder: str) -> DataFrame:
    return band_components(History.read(spark, folder))


def band_distance_at(spark: SparkSession, folder: str) -> DataFrame:
    return band_distance(History.read(spark, folder))
