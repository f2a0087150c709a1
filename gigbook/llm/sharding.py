"""Shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone: no ring
table is kept, and going from ``n`` to ``n + 1`` shards moves about one row
in ``n + 1``, all of them into the new shard (Lamping and Veach, 2014).
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gigbook.session import staged
from gigbook.plans.tables import table_path

SHARDS = 40
RECORD_BYTES = 16  # what a stored row takes besides its text


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0 to ``shards - 1``, of each 64-bit key."""
    state = keys.astype(np.uint64)
    found = np.zeros(len(state), np.int64)
    jump = np.zeros(len(state), np.int64)
    left = np.arange(len(state))
    while len(left):
        found[left] = jump[left]
        state[left] = state[left] * np.uint64(2862933555777941757) + np.uint64(1)
        step = float(1 << 31) / ((state[left] >> np.uint64(33)).astype(np.float64) + 1)
        jump[left] = ((found[left] + 1) * step).astype(np.int64)
        left = left[jump[left] < shards]
    return found


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a key of any type. Rows without a key share one shard."""
    if shards < 1:
        raise ValueError("there must be at least one shard")

    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64), shards))

    return jump(F.xxhash64(key))


def number_slots(df: DataFrame, shard: str = "shard", slot: str = "slot") -> DataFrame:
    """Add ``slot``: each row's place in its shard, from 0 and without gaps.

    The rows are written once, and numbered file by file: a file holds what
    one task wrote, so no group to sort grows with a shard or with a key that
    many rows share. Pass narrow rows, without texts.
    """
    rows = staged(df, "shards").select("*", F.col("_metadata.file_name").alias("_file"),
                                       F.col("_metadata.row_index").alias("_row"))
    before = Window.partitionBy(shard).orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(shard, "_file").agg(F.count(F.lit(1)).alias("_rows")) \
        .select(shard, "_file", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    place = F.row_number().over(Window.partitionBy(shard, "_file").orderBy("_row"))
    return rows.withColumn("_place", place).join(offsets, [shard, "_file"]) \
        .withColumn(slot, F.col("_offset") + F.col("_place") - 1) \
        .drop("_file", "_row", "_offset", "_place")


def shard_documents(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """One row per document: its size, its shard and slot, and its shard once there is one more.

    A null text has no bytes; null ids share a shard; repeated rows keep a
    slot each; other columns are left out.
    """
    text = F.coalesce("text", F.lit(""))
    return number_slots(docs.select(
        "doc_id",
        (F.octet_length(text) + RECORD_BYTES).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )).select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def shard_documents_at(spark: SparkSession, folder: str) -> DataFrame:
    return shard_documents(spark.read.parquet(table_path(folder, "documents")))
