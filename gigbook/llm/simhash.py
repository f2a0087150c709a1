"""Near-duplicate documents by SimHash fingerprints.

Two fingerprints at most ``2 r`` bits apart have a value in common that lies
within ``r`` bits of both. So each fingerprint emits every value within ``r``
bits of itself, and equal values meet in a shuffle. Two that meet are always
linked, and few fingerprints lie around one value (65 at most for ``r`` = 1),
so a link from each to the smallest among them is enough and no group is hot.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gigbook.llm.batches import in_small_batches
from gigbook.operators.graph import connected_components
from gigbook.plans.tables import table_path
from gigbook.session import staged

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
CHUNK = 1 << 16  # shingles counted at a time, which bounds the memory for a very long text


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The 64-bit fingerprint, as a signed number; zero for a text without words."""
    found = (text or "").encode().lower().split()
    if not found:
        return 0
    size = min(words, len(found))
    total = len(found) - size + 1
    ones = np.zeros(64, np.int64)
    for at in range(0, total, CHUNK):
        part = found[at:at + CHUNK + size - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(size))))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.dtype("<u8"))
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """``simhash`` as a column."""

    @F.pandas_udf("bigint")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return hashed(text)


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``(src, dst)`` that join the distinct fingerprints ``fp`` as all pairs within ``max_bits`` do."""
    if max_bits % 2:
        raise ValueError("max_bits must be even, so that half of it reaches the middle")
    masks = [sum(1 << b for b in bits) for n in range(max_bits // 2 + 1) for bits in combinations(range(64), n)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    around = prints.select("fp", F.explode(F.array(*map(F.lit, signed))).alias("mask")) \
        .select("fp", F.col("fp").bitwiseXOR(F.col("mask")).alias("near"))
    return around.withColumn("least", F.min("fp").over(Window.partitionBy("near"))) \
        .where((F.col("fp") != F.col("least"))
               & (F.bit_count(F.col("fp").bitwiseXOR(F.col("least"))) <= max_bits)) \
        .select(F.col("fp").alias("src"), F.col("least").alias("dst")).distinct()


def simhash_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``fp``, its ``component`` and ``component_id``.

    ``component`` names the fingerprints that a chain of links reaches, and
    ``component_id`` is the smallest id among their documents. Null texts and
    texts without words share the fingerprint zero. Null ids are never the
    smallest; a component of null ids only has a null ``component_id``.
    """
    rows = staged(in_small_batches(docs).select("doc_id", fingerprint(F.col("text"), words).alias("fp")), "fingerprints")
    prints = staged(rows.groupBy("fp").agg(F.min("doc_id").alias("first")), "distinct-fingerprints")
    links = staged(link_fingerprints(prints, max_bits), "links")
    ends = links.select(F.col("src").alias("id")).union(links.select(F.col("dst").alias("id")))
    linked = connected_components(ends, links).withColumnRenamed("id", "fp")
    groups = prints.join(linked, "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    least = groups.groupBy("component").agg(F.min("first").alias("component_id"))
    return rows.join(groups.join(least, "component").select("fp", "component", "component_id"), "fp")


def drop_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents without near copies: one with the smallest id of each component stays.

    Repeated rows count as copies, and so do documents with null ids.
    """
    ident = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    kept = simhash_groups(docs, words, max_bits) \
        .where(F.col("doc_id").eqNullSafe(F.col("component_id"))) \
        .groupBy("component").agg(F.first(ident).alias("_id"), F.min("fp").alias("_fp"))
    marked = docs.select(F.struct("*").alias("row"), ident.alias("_id"), fingerprint(F.col("text"), words).alias("_fp"))
    place = F.row_number().over(Window.partitionBy("_id", "_fp").orderBy(F.xxhash64("row.text")))
    return marked.join(kept, ["_id", "_fp"], "left_semi").withColumn("place", place).where("place = 1").select("row.*")


def simhash_groups_at(spark: SparkSession, folder: str) -> DataFrame:
    groups = simhash_groups(spark.read.parquet(table_path(folder, "documents")))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
