"""Draw documents that resemble target texts, by importance resampling.

Each feature of a text falls into one of a fixed number of buckets, and a
bucket gains by being more frequent in the target texts than in the
documents. A document's counts are kept as bit planes, one bit for each
bucket, and so are the gains, in two's complement. The sum of count times
gain over all buckets is then a sum of powers of two, each times the number
of bits that two planes have in common. So weights are exact integers. With
the right noise added, the highest scores are a random draw in proportion to
the exponential of the weights (the Gumbel trick).
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gigbook.llm.batches import in_small_batches
from gigbook.plans.tables import table_path
from gigbook.session import staged

BUCKETS = 10_000
RUN = 1  # the longest run of words that is a feature
PERCENT = 10  # of the documents that are long enough
LEAST_WORDS = 20
SEED = 2024
UNIT = 1000  # scores are in thousandths
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
ROW_BITS = (1 << 33) - 1  # the part of a generated row id that counts within a task


def feature_buckets(text: str | None, run: int = RUN, buckets: int = BUCKETS) -> tuple[np.ndarray, int]:
    """The bucket of each feature of a text, repeats included, and its number of words."""
    words = WORD.findall((text or "").encode().lower())  # of bytes, only A to Z are lowered
    hashes = [np.fromiter(map(zlib.crc32, words), np.uint32, len(words))]
    for size in range(2, run + 1):
        joined = map(b" ".join, zip(*(words[i:] for i in range(size))))
        hashes.append(np.fromiter(map(zlib.crc32, joined), np.uint32))
    return (np.concatenate(hashes) % np.uint32(buckets)).astype(np.int64), len(words)


def bit_planes(numbers: np.ndarray, bits: int) -> np.ndarray:
    """Row ``i`` has bit ``i`` of every number, packed into 64-bit words."""
    planes = numbers[None, :] >> np.arange(bits)[:, None] & 1
    packed = np.packbits(planes.astype(np.uint8), axis=1)
    return np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8))).view(np.uint64)


class Gains:
    """Sums the gains of a document's features."""

    def __init__(self, gains: np.ndarray) -> None:
        self.buckets = len(gains)
        bits = int(np.abs(gains).max(initial=0)).bit_length() + 1
        self.planes = bit_planes(gains, bits)
        self.values = 1 << np.arange(bits)
        self.values[-1] *= -1  # the sign's plane

    def weight(self, found: np.ndarray) -> int:
        if not len(found):
            return 0
        counts = np.bincount(found, minlength=self.buckets)
        bits = int(counts.max()).bit_length()
        common = np.bitwise_count(bit_planes(counts, bits)[:, None] & self.planes).sum(axis=2, dtype=np.int64)
        return int((1 << np.arange(bits)) @ common @ self.values)


def bucket_counts(texts: DataFrame, run: int = RUN, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                total += np.bincount(feature_buckets(text, run, buckets)[0], minlength=buckets)
        filled = np.flatnonzero(total)
        yield pd.DataFrame({"bucket": filled, "n": total[filled]})

    # One row a bucket comes back, whatever the number of texts.
    sums = in_small_batches(texts).select("text").mapInPandas(count, "bucket bigint, n bigint") \
        .groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(buckets, np.int64)
    out[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return out


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A bucket's logarithm of its smoothed share in the target over that in the source, in thousandths."""
    buckets, all_source, all_target = len(source), int(source.sum()), int(target.sum())
    return np.array([math.floor(UNIT * math.log((t + 1) * (all_source + buckets) / ((s + 1) * (all_target + buckets))))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def noise(doc_id: int | None, seed: int = SEED) -> int:
    """Gumbel noise that depends on the id alone, in thousandths. A null id counts as an empty one."""
    name = "" if doc_id is None else doc_id
    drawn = int(hashlib.sha256(f"{seed}:{name}".encode()).hexdigest()[:8], 16)
    return math.floor(-UNIT * math.log(-math.log((drawn + 0.5) / (1 << 32))))


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """Add each row's place in the order, from 1.

    Every task sorts one range of the order, and one short row a task tells
    how many rows come before it. The ranges are drawn from the rows, so none
    is much larger than others, whatever the values.
    """
    ranges = staged(rows.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("_range"),
        F.monotonically_increasing_id().bitwiseAND(F.lit(ROW_BITS)).alias("_row")), "ranges")
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("_range").count()
    offsets = sizes.select("_range", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    return ranges.join(offsets, "_range").withColumn(name, F.col("_before") + F.col("_row") + 1) \
        .drop("_range", "_row", "_before")


def resample(docs: DataFrame, target: DataFrame, run: int = RUN, buckets: int = BUCKETS, percent: int = PERCENT,
             least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """``doc_id``, ``n_features``, ``weight``, ``score`` and ``rank`` of every document.

    ``rank`` counts the drawn documents from the highest score and is null for
    all others. Null texts have no features. Of equal scores the smaller id
    comes first, and null ids last. Repeated rows take part each for itself.
    """
    model = docs.sparkSession.sparkContext.broadcast(
        Gains(gains(bucket_counts(docs, run, buckets), bucket_counts(target, run, buckets))))

    @F.pandas_udf("n_words bigint, n_features bigint, weight bigint, score bigint")
    def judge(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = []
        for doc_id, text in zip(ids, texts):
            found, words = feature_buckets(text, run, buckets)
            weight = model.value.weight(found)
            rows.append((words, len(found), weight, weight + noise(doc_id, seed)))
        return pd.DataFrame(rows, columns=["n_words", "n_features", "weight", "score"])

    # As text, since pandas turns ids into floats where some are null.
    scored = staged(in_small_batches(docs).select("doc_id", judge(F.col("doc_id").cast("string"), F.col("text")).alias("_judged"))
                    .select("doc_id", "_judged.*"), "weights")
    eligible = F.col("n_words") >= least_words
    drawn = scored.where(eligible).count() * percent // 100
    order = [eligible.desc(), F.col("score").desc(), F.col("doc_id").asc_nulls_last()]
    return numbered(scored, order, "place").select(
        "doc_id", "n_features", "weight", "score", F.when(F.col("place") <= drawn, F.col("place")).alias("rank"))


def resample_at(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a tenth of the documents, by their likeness to the benchmark's texts."""
    return resample(spark.read.parquet(table_path(folder, "documents")), spark.read.parquet(table_path(folder, "benchmark")))
