"""Small helpers shared by the tests."""

from __future__ import annotations

import datetime
import decimal

from pyspark.sql import DataFrame, SparkSession

from gigbook import schema

TAB = "\t"


def log_df(spark: SparkSession, lines: list[str], start: int = 1, step: int = 1) -> DataFrame:
    rows = [(start + i * step, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, schema.LOG_LINES)


def write_folder(spark: SparkSession, folder: str, log: DataFrame | None = None, **tables) -> str:
    """Write tables as ``<name>.parquet`` into ``folder`` (empty history by default)."""
    for name, struct in schema.HISTORY.items():
        rows = tables.get(name, [])
        spark.createDataFrame(rows, struct).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    if log is not None:
        log.coalesce(1).write.mode("overwrite").parquet(f"{folder}/log_lines.parquet")
    return folder


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return str(v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    return v


def rows_of(df: DataFrame) -> list[tuple]:
    return sorted((tuple(norm(x) for x in r) for r in df.collect()), key=repr)


def d(text: str) -> datetime.date:
    return datetime.date.fromisoformat(text)


def duck_folder(folder: str):
    """A DuckDB connection with one view per ``<name>.parquet`` in ``folder``."""
    import glob
    import os

    import duckdb
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def loose(v):
    """Like ``norm`` but numbers of any type compare as rounded floats."""
    if v is None or isinstance(v, bool):
        return v
    if isinstance(v, (int, float, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, dict):
        return tuple(loose(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(loose(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    return v


def loose_rows(rows) -> list[tuple]:
    return sorted((tuple(loose(x) for x in r) for r in rows), key=repr)
