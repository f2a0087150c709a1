"""Sets of items that keep standing in the same baskets.

A set is closed if no further item stands in all baskets that hold the set, so
the closed sets say all there is to say about which items share baskets, and
with how many. They are found by growing: each closed set is extended by one
item, and by all items that stand in every basket left. An extension that
would bring in an item below the one it began with is dropped, because the same
set is reached from that smaller item too. So every closed set is made exactly
once, and none of the many subsets of a long basket is listed for nothing.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigbook.session import staged


def _totals() -> list[Column]:
    return [F.sum("n").alias("n"), F.min("low").alias("low"), F.max("high").alias("high")]


def closed_sets(baskets: DataFrame, least_size: int, least_count: int) -> DataFrame:
    """The closed sets of at least ``least_size`` items in at least ``least_count`` baskets.

    ``baskets`` has an array ``items`` without repeats or NULLs, and the lowest
    and highest value of something to report on, ``low`` and ``high``. Returns
    ``items``, ascending, with the number ``n`` of baskets that hold them all and
    the lowest and highest value among those. There are at most as many rounds
    as the longest basket has items; each is written before the next reads it.
    """
    # Equal baskets become one row, so a line-up seen a million times costs no more than one seen once.
    rows = baskets.where(F.size("items") >= least_size).withColumn("n", F.lit(1)) \
        .groupBy(F.array_sort("items").alias("others")).agg(*_totals())
    kind = rows.schema["others"].dataType
    # `others` are a basket's items outside the set `found`, which last grew by `core`.
    rows = staged(rows.select(F.array().cast(kind).alias("found"), F.lit(None).cast(kind.elementType).alias("core"), "*"), "baskets")
    results = []
    while True:
        grown = rows.select("found", F.explode(F.filter("others", lambda x: F.col("core").isNull() | (x > F.col("core")))).alias("item"),
                            "others", "n", "low", "high")
        together = staged(grown.withColumn("other", F.explode("others")).groupBy("found", "item", "other").agg(*_totals())
                          .where(F.col("n") >= least_count), "items-together")
        # An item stands with itself in all baskets left; what stands there as often belongs to the set.
        whole = together.where("item = other").drop("other")
        added = together.select("found", "item", "other", "n").join(whole, ["found", "item", "n"]) \
            .groupBy("found", "item", "n", "low", "high").agg(F.array_sort(F.collect_list("other")).alias("added")) \
            .where(F.col("added")[0] == F.col("item"))
        sets = staged(added.withColumn("items", F.array_sort(F.concat("found", "added"))), "closed-sets")
        results.append(sets.where(F.size("items") >= least_size).select("items", "n", "low", "high"))
        if sets.isEmpty():
            return reduce(DataFrame.unionByName, results)
        rows = staged(grown.join(sets.select("found", "item", "items", "added"), ["found", "item"]).select(
            F.col("items").alias("found"), F.col("item").alias("core"), F.array_except("others", "added").alias("others"), "n", "low", "high")
            .where(F.exists("others", lambda x: x > F.col("core"))), "baskets")
