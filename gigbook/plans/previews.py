"""What a load would do to the history, shown before anyone runs it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigbook.operators.dimensions import id_per_key
from gigbook.operators.similarity import one_edit_matches
from gigbook.plans import load as ld
from gigbook.plans.cleaning import type_rows
from gigbook.plans.names import with_folded
from gigbook.plans.reports import concert_band_names
from gigbook.plans.tables import History, log_fields
from gigbook.session import staged

CONTENT = ("dateofconcert", "dateformat", "city", "venue", "bands", "canceled", "price_boxoffice", "price_preselling")


# --- concerts that a reload would lose, add or change ---------------------------

def stored_content(h: History) -> DataFrame:
    """Each stored concert by what it says, with names in place of ids. Ids that name nothing give NULL."""
    venues = h.venue.dropDuplicates(["id"]).select(F.col("id").alias("venueid"), F.col("name").alias("venue"), "cityid")
    cities = h.city.dropDuplicates(["id"]).select(F.col("id").alias("cityid"), F.col("name").alias("city"))
    places = venues.join(cities, "cityid", "left")
    return h.concerts().join(places, "venueid", "left") \
        .join(concert_band_names(h).withColumnRenamed("band_names", "bands"), "id", "left").select(*CONTENT)


def reload_diff(h: History, fields: DataFrame) -> tuple[DataFrame, dict | None]:
    """Compare the stored concerts with those that a reset and reload from a log would leave.

    Returns a row for each content that stands in the two a different number of
    times, and the log's first bad line, behind which nothing would be loaded.
    A load stores names as the log has them, so nothing has to be loaded for this.
    """
    checked = ld.check_log(fields)
    stop = ld.first_bad(checked)
    after = ld.loadable(checked, stop).withColumn("bands", F.when(F.size("bands") > 0, F.col("bands"))).select(*CONTENT)
    both = stored_content(h).withColumns({"before": F.lit(1), "after": F.lit(0)}) \
        .unionByName(after.withColumns({"before": F.lit(0), "after": F.lit(1)}))
    counts = both.groupBy(*CONTENT).agg(F.sum("before").alias("n_before"), F.sum("after").alias("n_after"))
    return counts.where("n_before != n_after"), stop


# --- names that look misspelt -----------------------------------------------------

def suggest_names(h: History, fields: DataFrame) -> DataFrame:
    """New names in a log that are at most one edit from a stored name of the same kind.

    Names are compared in their folded form, venues only within their city.
    Placeholders for unknown venues are left out. Names are joined by merging:
    their files are small, but not what the driver would hold to broadcast them.
    """
    lines = staged(type_rows(fields).select("line_no", "city", "venue", "bands"), "log-names")
    count = [F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_line_no")]
    no_city = F.lit(None).cast("bigint").alias("cityid")

    def real(venues: DataFrame) -> DataFrame:
        return venues.where(~F.col("name").startswith("?"))

    city_ids = id_per_key(h.city, ["name"]).select(F.col("name").alias("city"), F.col("id").alias("cityid"))
    in_log = {
        "city": lines.groupBy(F.col("city").alias("name")).agg(*count).withColumn("cityid", no_city),
        "venue": real(lines.groupBy("city", F.col("venue").alias("name")).agg(*count)).join(city_ids.hint("merge"), "city").drop("city"),
        "band": lines.select("line_no", F.explode(F.array_distinct("bands")).alias("name")).groupBy("name").agg(*count)
        .withColumn("cityid", no_city),
    }
    stored = {"city": h.city.select("name", no_city), "venue": real(h.venue.select("name", "cityid")), "band": h.band.select("name", no_city)}

    def together(parts: dict[str, DataFrame]) -> DataFrame:
        """All kinds in one table; only names with the same ``block`` are compared."""
        rows = reduce(DataFrame.unionByName, [df.withColumn("table_name", F.lit(kind)) for kind, df in parts.items()])
        return rows.withColumn("block", F.concat_ws("/", "table_name", "cityid"))

    known = staged(with_folded(together(stored).select("block", "name").distinct()), "stored-names")
    new = staged(with_folded(together(in_log).join(known.hint("merge"), ["block", "name"], "left_anti")), "new-names")
    return new.withColumnRenamed("folded", "folded_a") \
        .join(one_edit_matches(new, known, "folded", ["block"]).hint("merge"), ["block", "folded_a"]) \
        .join(known.select("block", F.col("name").alias("stored_name"), F.col("folded").alias("folded_b")).hint("merge"), ["block", "folded_b"]) \
        .select("table_name", "cityid", F.col("name").alias("log_name"), "stored_name", "distance", "n_lines", "first_line_no")


# --- functions of (spark, folder) -----------------------------------------------

def reload_diff_at(spark: SparkSession, folder: str) -> DataFrame:
    """What a reset and reload from the folder's log would change."""
    return reload_diff(History.read(spark, folder), log_fields(spark, folder))[0]


def suggest_names_at(spark: SparkSession, folder: str) -> DataFrame:
    """Names in the folder's log that look like misspelt stored ones."""
    return suggest_names(History.read(spark, folder), log_fields(spark, folder))
