"""Passages of 50 words or more that repeat an earlier document.

Each document is cut into factors: the longest runs of words whose every
50-word window stands in an earlier document. The reference is an index of
windows, dealt over the cluster by hash, and each document is looked up in
all parts of it that can hold one of its windows. To keep the index small, a
document first names the least hash of ten words in each window; a window
whose least hash no other document names can't repeat and isn't indexed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigbook.llm.batches import in_small_batches
from gigbook.llm.hashing import run_hashes, word_hashes
from gigbook.plans.tables import table_path
from gigbook.session import staged

WINDOW = 50
ANCHOR = 10  # words hashed together to tell where documents may agree
LAST = (1 << 63) - 1  # stands for a null id, which comes after all others


def anchors(hashes: np.ndarray, window: int = WINDOW) -> np.ndarray:
    """For each window the least hash of ten words in it, which depends on the window's words alone."""
    least = run_hashes(hashes, ANCHOR)
    wide, span = window - ANCHOR + 1, 1
    if len(least) < wide:
        return np.zeros(0, np.uint64)
    while span < wide:
        step = min(span, wide - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    return least


def digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, key, text in zip(batch["doc"], batch["text_key"], batch["text"]):
            words = text.encode().split()
            rows.append((doc, key, len(words), digest(words), np.unique(anchors(word_hashes(words))).view(np.int64)))
        yield pd.DataFrame(rows, columns=["doc", "text_key", "n_words", "digest", "anchors"])


def _index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, key, text, shared in zip(batch["doc"], batch["text_key"], batch["text"], batch["shared"]):
            hashes = word_hashes(text.encode().split())
            starts = np.flatnonzero(np.isin(anchors(hashes), np.asarray(shared, np.int64).view(np.uint64)))
            rows.append((doc, key, text, starts.astype(np.int32), run_hashes(hashes, WINDOW)[starts].view(np.int64)))
        yield pd.DataFrame(rows, columns=["doc", "text_key", "text", "starts", "windows"])


def factors(starts: np.ndarray) -> list[tuple[int, int]]:
    """Runs of words covered by windows that repeat, as first word and end. Touching runs are one."""
    out: list[tuple[int, int]] = []
    for start in np.sort(starts).tolist():
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], start + WINDOW
        else:
            out.append((start, start + WINDOW))
    return out


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for doc, key, text, repeated in zip(batch["doc"], batch["text_key"], batch["text"], batch["repeated"]):
            words, found = text.encode().split(), factors(repeated)
            kept, at = [], 0
            for start, end in found:
                kept += words[at:start]
                at = end
            kept += words[at:]
            rows.append((doc, key, len(words) - len(kept), digest(kept), [{"start": a, "end": b} for a, b in found]))
        yield pd.DataFrame(rows, columns=["doc", "text_key", "n_removed", "kept_sha256", "spans"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` and ``spans`` for every document.

    ``spans`` has the words to remove, from ``start`` to before ``end``: those
    in a 50-word window that also stands in a document with a smaller id.
    A null text has no words. Repeated rows and texts under one id don't
    count as earlier. Null ids come after all others.
    """
    texts = in_small_batches(docs).select(F.coalesce("doc_id", F.lit(LAST)).alias("doc"), F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("text_key", F.xxhash64("text"))
    key = ["doc", "text_key"]
    described = staged(texts.mapInPandas(
        _describe, "doc bigint, text_key bigint, n_words int, digest string, anchors array<bigint>"), "documents")

    # A later copy of a whole document goes as a whole, so only the first takes part below.
    owners = described.where(F.col("n_words") >= WINDOW).groupBy("digest").agg(F.min("doc").alias("owner"))
    rows = staged(described.drop("anchors").join(owners, "digest", "left"), "document-copies")
    own = described.select(*key, "digest", F.explode("anchors").alias("anchor")) \
        .join(rows.where("doc = owner").select(*key).distinct(), key, "left_semi").select(*key, "anchor")
    several = own.groupBy("anchor").agg(F.min("doc").alias("a"), F.max("doc").alias("b")).where("a != b")
    shared = own.join(several.select("anchor"), "anchor", "left_semi") \
        .groupBy(*key).agg(F.collect_set("anchor").alias("shared"))

    indexed = staged(texts.join(shared, key).mapInPandas(
        _index, "doc bigint, text_key bigint, text string, starts array<int>, windows array<bigint>"), "windows")
    windows = indexed.select(*key, F.explode(F.arrays_zip("starts", "windows")).alias("w")) \
        .select(*key, F.col("w.starts").alias("start"), F.col("w.windows").alias("window"))
    # Written first, so that the join below can split a window that very many documents hold.
    first = staged(windows.groupBy("window").agg(F.min("doc").alias("first"), F.max("doc").alias("last"))
                   .where("first != last").select("window", "first"), "repeated-windows")
    repeated = windows.join(first, "window").where("first < doc") \
        .groupBy(*key).agg(F.collect_set("start").alias("repeated"))
    cut = indexed.select(*key, "text").join(repeated, key).mapInPandas(
        _cut, "doc bigint, text_key bigint, n_removed int, kept_sha256 string, spans array<struct<start: int, end: int>>"
    ).dropDuplicates(key)

    whole = F.coalesce(F.col("owner") < F.col("doc"), F.lit(False))
    span = F.array(F.struct(F.lit(0).alias("start"), F.col("n_words").alias("end")))
    return rows.join(cut, key, "left").select(
        F.expr(f"nullif(doc, {LAST})").alias("doc_id"),
        F.col("n_words").cast("bigint").alias("n_words"),
        F.when(whole, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).cast("bigint").alias("n_removed"),
        F.when(whole, F.lit(digest([]))).otherwise(F.coalesce("kept_sha256", "digest")).alias("kept_sha256"),
        F.when(whole, span).otherwise(F.coalesce("spans", F.slice(span, 1, 0))).alias("spans"))


def repeated_passages_at(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_passages(spark.read.parquet(table_path(folder, "documents")))
