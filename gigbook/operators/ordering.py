"""Order-dependent operators that never pull all rows into one task.

A window with ``orderBy`` but no ``partitionBy`` sends every row to a single
task. The operators here instead cut the order into *buckets*: a bucket is
a coarser key that is monotone in the order (for example ``line_no div B``
for an order on ``line_no``). Rows are numbered or accumulated inside their
bucket with an ordinary partitioned window, and each bucket adds the total
of all buckets before it, taken from a small table with one row per bucket.

Choose buckets whose size is bounded: when the order key is unique, a range
of width ``B`` holds at most ``B`` rows whatever the skew of other columns.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Width of a line-number bucket: at most this many rows share one window task.
DEFAULT_BUCKET_WIDTH = 1 << 20


@dataclass(frozen=True)
class Bucket:
    """One component of a bucket key: an expression and its sort direction."""

    expr: Column
    ascending: bool = True


def range_bucket(col: str | Column, width: int = DEFAULT_BUCKET_WIDTH, ascending: bool = True) -> Bucket:
    """Bucket an integer order key into ranges of ``width`` values."""
    c = F.col(col) if isinstance(col, str) else col
    return Bucket(F.floor(c / F.lit(width)), ascending)


def _sorted(names: Sequence[str], buckets: Sequence[Bucket]) -> list[Column]:
    return [F.col(n).asc() if b.ascending else F.col(n).desc() for n, b in zip(names, buckets)]


def _with_buckets(df: DataFrame, buckets: Sequence[Bucket]) -> tuple[DataFrame, list[str]]:
    names = [f"_bucket{i}" for i in range(len(buckets))]
    return df.withColumns({n: b.expr for n, b in zip(names, buckets)}), names


def running_total(
    df: DataFrame,
    value: Column,
    order: Sequence[Column],
    buckets: Sequence[Bucket],
    name: str,
    how: str = "sum",
    inclusive: bool = True,
) -> DataFrame:
    """Add ``name``: the sum (or max) of ``value`` over all rows up to this one.

    ``order`` is the row order and ``buckets`` a coarsening of it. With
    ``inclusive=False`` the current row is left out (NULL for the first row
    when ``how='max'``, 0 when ``how='sum'``).
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    staged, bnames = _with_buckets(df.withColumn("_value", value), buckets)
    per_bucket = staged.groupBy(*bnames).agg(agg("_value").alias("_bucket_total"))
    # One row per bucket: small enough for a single ordered window.
    before = Window.orderBy(*_sorted(bnames, buckets)).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(*bnames, agg("_bucket_total").over(before).alias("_carried"))
    end = Window.currentRow if inclusive else -1
    inside = Window.partitionBy(*bnames).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    joined = staged.join(offsets, bnames, "left")
    local = agg("_value").over(inside)
    if how == "sum":
        total = F.coalesce(local, F.lit(0)) + F.coalesce(F.col("_carried"), F.lit(0))
    else:
        total = F.greatest(local, F.col("_carried"))
    return joined.withColumn(name, total).drop("_value", "_carried", *bnames)


def number_rows(
    df: DataFrame,
    order: Sequence[Column],
    buckets: Sequence[Bucket],
    name: str,
    start: Column | int = 1,
    partition: Sequence[str] = (),
) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in ``order``.

    ``order`` must be total (ties broken) for the numbering to be
    deterministic. ``start`` may be a scalar column, such as a table's next id.
    With ``partition`` columns, numbering restarts for every partition value;
    a partition holding most rows is still spread over its buckets.
    """
    staged, bnames = _with_buckets(df, buckets)
    keys = [*partition, *bnames]
    counts = staged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_bucket_rows"))
    before = (
        Window.partitionBy(*partition).orderBy(*_sorted(bnames, buckets))
        if partition else Window.orderBy(*_sorted(bnames, buckets))
    ).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_bucket_rows").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy(*keys).orderBy(*order)
    first = start if isinstance(start, Column) else F.lit(start)
    return (
        staged.join(offsets, keys, "inner")
        .withColumn(name, (first + F.col("_offset") + F.row_number().over(inside) - F.lit(1)).cast("bigint"))
        .drop("_offset", *bnames)
    )


def previous_value(
    df: DataFrame,
    value: Column,
    order: Sequence[Column],
    order_key: Column,
    buckets: Sequence[Bucket],
    name: str,
) -> DataFrame:
    """Add ``name``: ``value`` of the row just before in ``order`` (NULL first).

    ``order_key`` is a single comparable expression (a column or struct) that
    sorts like ``order``; it picks the last row of each bucket.
    """
    staged, bnames = _with_buckets(df.withColumns({"_value": value, "_key": order_key}), buckets)
    last = staged.groupBy(*bnames).agg(F.max_by("_value", "_key").alias("_last"))
    before = Window.orderBy(*_sorted(bnames, buckets))
    carried = last.select(*bnames, F.lag("_last").over(before).alias("_carried"))
    inside = Window.partitionBy(*bnames).orderBy(*order)
    return (
        staged.join(carried, bnames, "left")
        .withColumn("_rn", F.row_number().over(inside))
        .withColumn(name, F.when(F.col("_rn") == 1, F.col("_carried")).otherwise(F.lag("_value").over(inside)))
        .drop("_value", "_key", "_carried", "_rn", *bnames)
    )
