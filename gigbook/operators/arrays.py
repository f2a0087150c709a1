"""Ordered arrays of dimension ids: encode names to ids, decode ids to names.

Both directions explode the array with positions, join the dimension and
gather the items again sorted by position; ``collect_list`` alone has no
order after a shuffle. Rows without items are joined back with a left
join, so they keep a NULL array.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gather_by_position(items: DataFrame, key: str, pos: str, value: str, name: str) -> DataFrame:
    """Group ``items`` by ``key`` into an array of ``value`` ordered by ``pos``."""
    return items.groupBy(key).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct(F.col(pos).alias("p"), F.col(value).alias("v")))),
            lambda s: s["v"],
        ).alias(name)
    )


def explode_positions(df: DataFrame, key: str, array: str, pos: str = "pos", item: str = "item") -> DataFrame:
    """One row per array element with its 0-based position; none for NULL or []."""
    return df.select(key, F.posexplode(array).alias(pos, item))


def decode_array(df: DataFrame, key: str, array: str, dim: DataFrame, name: str,
                 dim_id: str = "id", dim_value: str = "name") -> DataFrame:
    """Per distinct ``key``: the array of ``dim_value`` for the ids in ``array``.

    Ids naming no dimension row give NULL items; ``dim`` must hold one row
    per id. Keys whose array is NULL or empty get no row.
    """
    items = explode_positions(df, key, array, "_pos", "_id")
    named = items.join(
        dim.select(F.col(dim_id).alias("_id"), F.col(dim_value).alias("_value")), "_id", "left"
    )
    return gather_by_position(named, key, "_pos", "_value", name)
