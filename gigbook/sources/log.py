"""Reading the raw concert log.

A log is a UTF-8 text of tab-separated lines. It arrives either as a table
of ``(line_no, line)`` rows or as plain text files; both are turned into the
same split form: ``line_no``, ``n_fields`` and the nine fields.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gigbook import schema

MAX_FIELDS = len(schema.LOG_FIELDS)
# Spark lists many folders with a task for each, up to this many tasks; each lists one in a few milliseconds.
LISTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS = 64


def strip_carriage_return(line):
    """Remove one final carriage return, so CRLF and LF logs read alike."""
    return F.when(F.endswith(line, F.lit("\r")), F.left(line, F.length(line) - 1)).otherwise(line)


def split_fields(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Split ``(line_no, line)`` rows into numbered fields.

    A line is cut at its first eight tabs; further tabs stay in the last
    field (the note). An empty field is ``''`` and a field the line does not
    have is NULL, so short lines stay visible. Columns named in ``keep``, such
    as the line itself or its file, stay beside the fields.
    """
    parts = F.split(strip_carriage_return(F.col("line")), "\t", MAX_FIELDS)
    return lines.select(
        F.col("line_no").cast("bigint").alias("line_no"),
        F.size(parts).cast("int").alias("n_fields"),
        *[F.get(parts, i).alias(name) for i, name in enumerate(schema.LOG_FIELDS)],
        *keep,
    )


def read_log_table(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored log table with columns ``line_no`` and ``line``."""
    return spark.read.parquet(path).select(
        F.col("line_no").cast("bigint"), F.col("line").cast("string")
    )


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored log table and split it into fields."""
    return split_fields(read_log_table(spark, path))


def read_log_text(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read log text files as ``(line_no, line)`` in file order."""
    return read_text_lines(spark, paths).select("line_no", "line")


def _listed(spark: SparkSession, read: Callable[[list[str]], DataFrame], paths: list[str]) -> DataFrame:
    """``read`` the paths, whose folders are listed at once, in few tasks."""
    before = spark.conf.get(LISTING)
    spark.conf.set(LISTING, LISTING_TASKS)
    try:
        return read(paths)
    finally:
        spark.conf.set(LISTING, before)


def read_text_lines(spark: SparkSession, paths: str | Sequence[str], per_file: bool = False,
                    any_end: bool = False) -> DataFrame:
    """Read text files as ``(file, line_no, line)``; with ``per_file`` each file's lines count from 1.

    Files are taken in path order and lines in their order within a file;
    ``line_no`` counts from 1 without gaps. Only ``\\n`` ends a line, so a
    final ``\\r`` stays on the line for ``split_fields`` to remove. With
    ``any_end``, lines end at ``\\n``, ``\\r`` or the two together.

    Numbering is parallel: each file split is read in order by one task, so
    ``monotonically_increasing_id`` is consecutive inside a split. A small
    table with one row per split gives each split the number of lines in
    the splits before it.
    """
    if isinstance(paths, str):
        paths = [paths]
    reader = spark.read if any_end else spark.read.option("lineSep", "\n")
    raw = (
        _listed(spark, reader.text, list(paths))
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_mono"),
        )
    )
    splits = raw.groupBy("_file", "_block").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_mono").alias("_first")
    )
    order = Window.partitionBy("_file").orderBy("_block") if per_file else Window.orderBy("_file", "_block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_file", "_block", "_first",
        F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"),
    )
    return raw.join(F.broadcast(offsets), ["_file", "_block"]).select(
        F.col("_file").alias("file"),
        (F.col("_offset") + F.col("_mono") - F.col("_first") + F.lit(1)).cast("bigint").alias("line_no"),
        "line",
    )
