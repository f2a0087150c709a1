"""Estimates with stated error bounds.

* ``approx_distinct_bands_per_year`` - HyperLogLog++ (``approx_count_distinct``)
  with a relative standard deviation of 1%, far inside a 5% bound.
* ``approx_price_quantiles`` - Greenwald-Khanna summaries
  (``percentile_approx``) whose rank error is 1/accuracy of the group size.
* ``approx_top_cities`` and ``approx_heavy_bands`` count exactly: the keys
  are dimension values (cities, bands), so a hash aggregate combined
  map-side costs one pass like a sketch would, and exact counts meet any
  stated error bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigbook.operators.ranking import top_k
from gigbook.plans.reports import band_mention_counts
from gigbook.plans.tables import History, log_fields

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_bands_per_year(h: History) -> DataFrame:
    items = h.concert.select(F.year("dateofconcert").cast("int").alias("year"),
                             F.explode_outer("otherbands").alias("band_id"))
    # Two aggregates: one with both would make a sketch for each concert.
    bands = items.groupBy("year").agg(F.approx_count_distinct("band_id", DISTINCT_RSD).cast("bigint").alias("n_bands"))
    concerts = h.concert.groupBy(F.year("dateofconcert").cast("int").alias("_year")) \
        .agg(F.count_distinct("id").alias("n_concerts"))
    return bands.join(concerts, F.col("year").eqNullSafe(F.col("_year"))).select("year", "n_bands", "n_concerts")


def approx_price_quantiles(h: History) -> DataFrame:
    priced = h.concerts().where(F.col("price_boxoffice").isNotNull()).select(
        (F.floor(F.year("dateofconcert") / 10) * 10).cast("int").alias("decade"), "price_boxoffice")
    q = F.percentile_approx("price_boxoffice", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return priced.groupBy("decade").agg(F.count(F.lit(1)).alias("n"), q.alias("q")).select(
        "decade", "n", *[F.col("q")[i].cast("decimal(6,2)").alias(n) for i, n in enumerate(("p25", "p50", "p75"))])


def approx_top_cities(fields: DataFrame, k: int = 20) -> DataFrame:
    counts = fields.where(F.col("n_fields") >= 2).groupBy("city").agg(F.count(F.lit(1)).alias("n"))
    return top_k(counts, [F.col("n").desc(), F.col("city").asc()], k).select("rank", "city", "n")


def approx_heavy_bands(h: History, share: float = 0.01) -> DataFrame:
    counts = band_mention_counts(h)
    total = counts.agg(F.sum("n")).scalar()
    return counts.where(F.col("n") >= total * F.lit(share)).select("band_id", "name", F.col("n").cast("bigint"))


def approx_distinct_bands_per_year_at(spark: SparkSession, folder: str) -> DataFrame:
    return approx_distinct_bands_per_year(History.read(spark, folder))


def approx_price_quantiles_at(spark: SparkSession, folder: str) -> DataFrame:
    return approx_price_quantiles(History.read(spark, folder))


def approx_top_cities_at(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_cities(log_fields(spark, folder))


def approx_heavy_bands_at(spark: SparkSession, folder: str) -> DataFrame:
    return approx_heavy_bands(History.read(spark, folder))
