"""Checks of the stored history and of the log before loading.

* ``next_ids``              - the id the next row of each table would get
* ``orphan_rows``           - references to missing cities, venues, bands
* ``duplicate_keys``        - ids stored on more than one row
* ``dimension_key_repeats`` - natural keys stored under several ids
* ``data_quality_summary``  - one count per kind of fault, log and tables
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigbook.operators.checks import missing_references, repeated_ids
from gigbook.plans.cleaning import validate_rows
from gigbook.plans.tables import History, log_fields


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


def next_ids(h: History) -> DataFrame:
    parts = [
        df.agg(
            (F.coalesce(F.max("id"), F.lit(0)) + 1).cast("bigint").alias("next_id"),
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("id").alias("n_ids"),
        ).select(F.lit(name).alias("table_name"), "next_id", "n_rows", "n_ids")
        for name, df in h.as_dict().items()
    ]
    return _union(parts)


def orphan_rows(h: History) -> DataFrame:
    bands = h.concert.select("id", F.explode("otherbands").alias("band_id"))
    parts = [
        missing_references(h.venue, "id", "cityid", h.city).withColumn("kind", F.lit("venue_city")),
        missing_references(h.concert, "id", "venueid", h.venue).withColumn("kind", F.lit("concert_venue")),
        missing_references(bands, "id", "band_id", h.band).withColumn("kind", F.lit("concert_band")),
    ]
    return _union(parts).where(F.col("missing_id").isNotNull() | (F.col("kind") != "concert_band")) \
        .select("kind", "row_id", "missing_id")


def duplicate_keys(h: History) -> DataFrame:
    parts = [repeated_ids(df).withColumn("table_name", F.lit(name)) for name, df in h.as_dict().items()]
    return _union(parts).select("table_name", "id", "n_rows", "identical")


def dimension_key_repeats(h: History) -> DataFrame:
    def repeats(df: DataFrame, keys: list[str], name: str) -> DataFrame:
        g = df.groupBy(*keys).agg(F.count_distinct("id").alias("n_ids"), F.max("id").alias("winner_id"))
        g = g.where(F.col("n_ids") > 1).withColumn("table_name", F.lit(name))
        if "cityid" not in keys:
            g = g.withColumn("cityid", F.lit(None).cast("bigint"))
        return g.select("table_name", "name", "cityid", "n_ids", "winner_id")

    return _union([
        repeats(h.city, ["name"], "city"),
        repeats(h.venue, ["name", "cityid"], "venue"),
        repeats(h.band, ["name"], "band"),
    ])


def data_quality_summary(fields: DataFrame, h: History) -> DataFrame:
    log = validate_rows(fields).groupBy(F.col("error").alias("check")).agg(
        F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line_no"))
    orphans = orphan_rows(h).groupBy(F.col("kind").alias("check")).agg(F.count(F.lit(1)).alias("n"))
    dups = duplicate_keys(h).agg(F.count(F.lit(1)).alias("n")).select(F.lit("duplicate_id").alias("check"), "n")
    tables = orphans.unionByName(dups).where(F.col("n") > 0) \
        .withColumn("first_line_no", F.lit(None).cast("bigint"))
    return log.unionByName(tables).select("check", "n", "first_line_no")


# --- queries over a folder -----------------------------------------------

def next_ids_at(spark: SparkSession, folder: str) -> DataFrame:
    return next_ids(History.read(spark, folder))


def orphan_rows_at(spark: SparkSession, folder: str) -> DataFrame:
    return orphan_rows(History.read(spark, folder))


def duplicate_keys_at(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_keys(History.read(spark, folder))


def dimension_key_repeats_at(spark: SparkSession, folder: str) -> DataFrame:
    return dimension_key_repeats(History.read(spark, folder))


def data_quality_summary_at(spark: SparkSession, folder: str) -> DataFrame:
    return data_quality_summary(log_fields(spark, folder), History.read(spark, folder))


