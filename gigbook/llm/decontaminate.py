"""Benchmark passages in training text, found by spaced seeds.

A seed is a mask over a run of words: some places must agree, others are
ignored. Hashes of a document's words under each mask are looked up among
those of the benchmark, so a passage is found also if words in it were
replaced. Around each hit the two texts are laid side by side and the words
that agree are counted.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gigbook.llm.batches import in_small_batches
from gigbook.plans.tables import table_path
from gigbook.session import staged

# Places that must agree. One of them fits wherever up to a fifth of 13 to 25 words in a row were replaced,
# and so in longer passages too: one half of them has no larger share of replaced words than the whole.
MASKS = ((0, 1, 2, 4, 6, 7), (0, 1, 4, 5, 6, 7), (0, 1, 2, 3, 5, 6), (0, 1, 4, 9, 11, 12))
LEAST_WORDS = 13  # shorter passages are common phrases
LEAST_SHARE = 0.8  # of the words laid side by side
BLOCK_CHARS = 16_000_000  # of benchmark text sent to the executors at a time
WORD = re.compile(r"\w+")
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def to_words(text: str | None) -> list[str]:
    return WORD.findall((text or "").lower())


def seed_hashes(ids: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """A hash for each place where the mask fits into ``ids``."""
    size = len(ids) - mask[-1]
    out = np.zeros(max(size, 0), np.uint64)
    for place in mask if size > 0 else ():
        out = (out ^ ids[place:place + size].astype(np.uint64)) * FACTOR
        out ^= out >> np.uint64(29)
    return out


class Index:
    """The seeds of a block of benchmark items. Words that no item has are 0."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.words: dict[str, int] = {}
        self.names = [name for name, _ in items]
        texts = [[self.words.setdefault(w, len(self.words) + 1) for w in to_words(text)] for _, text in items]
        self.texts = [np.array(t, np.int64) for t in texts]
        self.seeds = []
        for mask in MASKS:
            hashes = [seed_hashes(t, mask) for t in self.texts]
            where = np.array([(i, p) for i, h in enumerate(hashes) for p in range(len(h))], np.int64).reshape(-1, 2)
            flat = np.concatenate([*hashes, np.zeros(0, np.uint64)])
            order = np.argsort(flat, kind="stable")
            self.seeds.append((mask, flat[order], where[order]))

    def passages(self, text: str | None) -> list[tuple[int, int, int, int]]:
        """``(item, start, words, equal)`` of the best passage of each item that the text holds."""
        ids = np.fromiter((self.words.get(w, 0) for w in to_words(text)), np.int64)
        found: dict[int, tuple[int, int, int]] = {}
        seen = set()
        for mask, hashes, where in self.seeds:
            size = len(ids) - mask[-1]
            if size <= 0 or not len(hashes):
                continue
            known = np.flatnonzero(np.logical_and.reduce([ids[m:m + size] > 0 for m in mask]))
            mine = seed_hashes(ids, mask)[known]
            low, high = np.searchsorted(hashes, mine, "left"), np.searchsorted(hashes, mine, "right")
            for hit in np.flatnonzero(high > low):
                for item, place in where[low[hit]:high[hit]]:
                    shift = int(known[hit] - place)
                    if (item, shift) not in seen:
                        seen.add((item, shift))
                        start, words, equal = self.overlap(ids, self.texts[item], shift)
                        if equal > found.get(item, (0, 0, 0))[2]:
                            found[item] = (start, words, equal)
        return [(self.names[i], *best) for i, best in found.items()]

    @staticmethod
    def overlap(ids: np.ndarray, item: np.ndarray, shift: int) -> tuple[int, int, int]:
        """``(start, words, equal)`` of the longest stretch with enough equal words; zeros if it is too short.

        ``shift`` is the place in the document of the item's first word.
        """
        start, end = max(0, shift), min(len(ids), shift + len(item))
        same = ids[start:end] == item[start - shift:end - shift]
        # A stretch has enough equal words if this sum is no lower at its end than at its start.
        gain = np.concatenate([[0.0], np.cumsum(np.where(same, 1 - LEAST_SHARE, -LEAST_SHARE))])
        first = np.minimum.accumulate(gain)
        last = np.maximum.accumulate(gain[::-1])[::-1]
        best, a = (0, 0), 0
        for b in range(len(gain)):
            while a < b and first[a] > last[b] + 1e-9:
                a += 1
            if b - a > best[1] - best[0]:
                best = a, b
        a, b = best
        if b - a < LEAST_WORDS and not (len(same) == len(item) and same.all()):
            return 0, 0, 0
        return start + a, b - a, int(same[a:b].sum())


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The benchmark's items in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").where("text is not null").toLocalIterator():
        block.append((row["item_id"], row["text"]))
        size += len(row["text"])
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(text: Column, items: list[tuple[int, str]], spark: SparkSession) -> Column:
    """The passages of ``items`` in a text: an array of item, first word, words and equal words."""
    shared = spark.sparkContext.broadcast(items)

    @F.pandas_udf("array<struct<item_id: bigint, start: int, words: int, equal: int>>")
    def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        index = Index(shared.value)
        for texts in batches:
            yield pd.Series([[dict(zip(("item_id", "start", "words", "equal"), p)) for p in index.passages(t)]
                             for t in texts], dtype=object)

    return find(text)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item it holds: ``doc_id``, ``item_id``, ``start``, ``words``, ``equal``.

    A passage has 13 words or more and four fifths of them agree. An item of 8
    to 12 words counts if all of it is there; shorter ones are common phrases.
    Null and empty texts hold none; repeated rows give repeated results. The
    benchmark goes to the executors in blocks of bounded size, so documents
    aren't shuffled however large either side is.
    """
    found = [in_small_batches(docs).select("doc_id", F.explode(find_passages(F.col("text"), block, docs.sparkSession)).alias("p"))
             .select("doc_id", "p.*") for block in _blocks(benchmark)]
    none = docs.sparkSession.createDataFrame(
        [], "doc_id bigint, item_id bigint, start int, words int, equal int")
    return reduce(DataFrame.union, found, none)


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark passage."""
    for n, block in enumerate(_blocks(benchmark)):
        docs = staged(docs, "decontaminated") if n else docs  # one block at a time in a worker's memory
        docs = in_small_batches(docs).where(F.size(find_passages(F.col("text"), block, docs.sparkSession)) == 0)
    return docs


def benchmark_passages_at(spark: SparkSession, folder: str) -> DataFrame:
    return benchmark_passages(spark.read.parquet(table_path(folder, "documents")),
                              spark.read.parquet(table_path(folder, "benchmark")))
