"""Get-or-create of dimension rows, one table per call instead of one row.

A row-at-a-time loader looks every name up and inserts it when missing,
numbering new rows from the table's highest id. Done over a whole batch,
that is: the first appearance of every key (``first_seen``), the keys the
dimension lacks (a left anti join), and gap-free ids in order of first
appearance (``number_rows``). Lookups resolve a key to its highest id
(``id_per_key``), as a ``max(id) ... where name = ?`` query does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gigbook.operators.ordering import DEFAULT_BUCKET_WIDTH, number_rows, range_bucket


def next_id(table: DataFrame, id_col: str = "id") -> Column:
    """Scalar subquery: highest id plus one, or 1 for an empty table."""
    return table.agg((F.coalesce(F.max(id_col), F.lit(0)) + F.lit(1)).cast("bigint")).scalar()


def id_per_key(dim: DataFrame, keys: Sequence[str], id_col: str = "id") -> DataFrame:
    """One row per natural key with the highest id stored under it."""
    return dim.groupBy(*keys).agg(F.max(id_col).alias(id_col))


def first_seen(mentions: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Distinct keys with the smallest ``order`` tuple at which each appears.

    ``min`` of a struct is computed partially before the shuffle, so a key
    on a third of all rows costs no more than any other key.
    """
    return (
        mentions.groupBy(*keys)
        .agg(F.min(F.struct(*order)).alias("_first"))
        .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in order])
    )


def new_members(
    mentions: DataFrame,
    dim: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    start: Column,
    id_col: str = "id",
    bucket_width: int = DEFAULT_BUCKET_WIDTH,
) -> DataFrame:
    """Keys of ``mentions`` missing from ``dim``, numbered from ``start``.

    Ids follow the order of first appearance, given by the ``order`` columns
    of ``mentions`` (the first of them an integer such as ``line_no``).
    Returns the keys, their first position and the new ``id_col``.
    """
    missing = first_seen(mentions, keys, order).join(dim.select(*keys), list(keys), "left_anti")
    return number_rows(
        missing,
        order=[F.col(c) for c in order],
        buckets=[range_bucket(order[0], bucket_width)],
        name=id_col,
        start=start,
    )


def resolve(
    rows: DataFrame,
    dim: DataFrame,
    new_rows: DataFrame,
    keys: Sequence[str],
    id_name: str,
    id_col: str = "id",
) -> DataFrame:
    """Add ``id_name``: the id of each row's key among stored and new rows.

    Stored keys resolve to their highest id; new keys (absent from ``dim``
    by construction) to the id just given to them.
    """
    lookup = id_per_key(dim, keys, id_col).unionByName(new_rows.select(*keys, id_col))
    return rows.join(lookup.withColumnRenamed(id_col, id_name), list(keys), "left")
