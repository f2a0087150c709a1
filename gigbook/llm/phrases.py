"""Phrases whose words stand together more often than their frequencies explain.

The documents are dealt into shards, and each shard gets an index of its
words: the words before the sorted suffixes (the Burrows-Wheeler transform),
of the text and of the reversed text. All places of a phrase form an interval
in either. Adding a word on the left narrows the interval of the text, adding
one on the right that of the reversed text, and counting smaller neighbours
keeps the two in step. So a shard lists all its phrases up to a given length
with their counts, all intervals of a length at once. Spark adds up the
counts of the shards and scores the frequent phrases.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gigbook.llm.batches import in_small_batches
from gigbook.plans.tables import table_path
from gigbook.session import staged

LONGEST = 3  # words in a phrase
LEAST_TIMES = 10
COVER = 50  # percent of a phrase's places; if a longer phrase covers as many, only that is kept
BEST = 2000  # phrases of each language
UNKNOWN = "und"
SHARD_WORDS = 1 << 21
PRE_RANKS = 32  # groups of a language's phrases that are ranked by themselves first
SCALE = 1_000_000
BREAK = b"."  # stands for every mark that ends a piece; no word holds one
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
SIMPLE = bytes(ord(BREAK) if b in PIECE_ENDS else b + 32 if 65 <= b <= 90 else b for b in range(256))


def tokens(text: str | None) -> list[bytes]:
    """The lower-case words of a text, with a break after each piece."""
    return (text or "").encode().translate(SIMPLE).replace(BREAK, b" . ").split() + [BREAK]


def suffix_order(ids: np.ndarray, depth: int) -> np.ndarray:
    """The places of ``ids`` (cyclic), sorted by at least ``depth`` symbols from each on, 2 or more."""
    rank, known = ids.astype(np.int64), 1
    while True:
        pair = rank << 32 | np.roll(rank, -known)
        order = np.argsort(pair)
        known *= 2
        if known >= depth:
            return order
        rank = np.empty(len(ids), np.int64)
        rank[order] = np.cumsum(np.concatenate([[0], np.diff(pair[order]) != 0]))


class Side:
    """One direction of the index: for each row its neighbour, and the row that the neighbour leads to."""

    def __init__(self, ids: np.ndarray, depth: int) -> None:
        self.neighbour = ids[suffix_order(ids, depth) - 1]
        self.step = np.empty(len(ids), np.int64)
        self.step[np.argsort(self.neighbour, kind="stable")] = np.arange(len(ids))

    def extend(self, start: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, ...]:
        """Every interval followed by each of its neighbours but breaks (id 0).

        Gives which interval it was, the neighbour, the new interval's start here,
        how far it starts within the old one on the other side, and its width.
        """
        which = np.repeat(np.arange(len(start)), width)
        inside = np.arange(len(which)) - np.repeat(np.cumsum(width) - width, width)
        rows = start[which] + inside
        both = which << 32 | self.neighbour[rows]
        order = np.argsort(both, kind="stable")  # so that the first row of a group is the interval's first
        both = both[order]
        first = np.flatnonzero(np.diff(both, prepend=-1))
        size = np.diff(first, append=len(both))
        before = first - (np.cumsum(width) - width)[both[first] >> 32]  # rows with smaller neighbours
        word = both[first] & 0xFFFFFFFF
        real = word > 0
        return tuple(a[real] for a in (both[first] >> 32, word, self.step[rows[order[first]]], before, size))


class Level(NamedTuple):
    """All phrases of one length in a shard."""

    words: np.ndarray  # a row of word numbers for each phrase
    times: np.ndarray
    shorter: np.ndarray  # the phrase of the length before that it extends, in ascending order
    added: np.ndarray  # the word that extends it


def on_left(size: int) -> bool:
    """Whether phrases of this length come from shorter ones by a word on the left; the sides take turns."""
    return size % 2 == 0


class PhraseIndex:
    """A shard's words, indexed in both directions. ``ids`` are word numbers from 1, with 0 for breaks, also at the end."""

    def __init__(self, ids: np.ndarray, depth: int) -> None:
        self.left, self.right = Side(ids, depth), Side(ids[::-1], depth)
        self.sizes = np.bincount(ids)

    def phrases(self, longest: int) -> Iterator[Level]:
        """The phrases of each length, from one word on."""
        word = np.flatnonzero(self.sizes)[1:]
        width = self.sizes[word]
        here = there = (np.cumsum(self.sizes) - self.sizes)[word]
        found = word[:, None]
        yield Level(found, width, np.arange(len(word)), word)
        for size in range(2, longest + 1):
            side = self.left if on_left(size) else self.right
            start, other = (here, there) if on_left(size) else (there, here)
            old, word, start, before, width = side.extend(start, width)
            other = other[old] + before
            here, there = (start, other) if on_left(size) else (other, start)
            found = np.column_stack([word, found[old]] if on_left(size) else [found[old], word])
            yield Level(found, width, old, word)


COUNTS = "key string, n bigint, longer string"  # short rows, as there are many: the key is the phrase, a tab and the language


class Shard:
    """Collects texts, and lists their phrases in the layout of ``COUNTS``."""

    def __init__(self) -> None:
        self.ids: dict[str, dict[bytes, int]] = {}  # of each language
        self.names: list[bytes] = [BREAK]
        self.parts: list[np.ndarray] = []
        self.size = 0

    def add(self, lang: str, text: str | None) -> None:
        ids = self.ids.setdefault(lang, {BREAK: 0})
        found = tokens(text)
        for word in set(found).difference(ids):
            ids[word] = len(self.names)
            self.names.append(word)
        self.parts.append(np.fromiter(map(ids.__getitem__, found), np.int64, len(found)))
        self.size += len(found)

    def counts(self, longest: int, least: int) -> Iterator[pa.RecordBatch]:
        """All phrases but the longest have a row each.

        One of the longest is only worth a row if the shorter one that it extends
        is frequent. If that is so in this shard already, it has a row; otherwise
        it waits in the row of the shorter one. That has ``longer`` then, the added
        word for each place: fewer than ``least`` words. Only the longest phrases
        and the totals have no ``longer``.
        """
        index = PhraseIndex(np.concatenate(self.parts), longest)
        words = pa.array(self.names, pa.binary()).cast(pa.string())
        lang_of = np.zeros(len(self.names), np.int32)
        for i, ids in enumerate(self.ids.values()):
            lang_of[np.fromiter(ids.values(), np.int64, len(ids))] = i
        ends = pc.binary_join_element_wise("", pa.array(list(self.ids), pa.string()), "\t")

        nothing = pa.scalar(None, pa.string())

        def rows(key: pa.Array, n: np.ndarray, longer: pa.Array | pa.Scalar = nothing) -> Iterator[pa.RecordBatch]:
            longer = pa.repeat(longer, len(key)) if isinstance(longer, pa.Scalar) else longer
            made = pa.RecordBatch.from_arrays([key, pa.array(n.astype(np.int64)), longer], ["key", "n", "longer"])
            for at in range(0, len(key), 1 << 16):
                yield made.slice(at, 1 << 16)

        def keys(found: np.ndarray) -> pa.Array:
            phrase = pc.binary_join_element_wise(*(words.take(pa.array(c)) for c in found.T), " ")
            return pc.binary_join_element_wise(phrase, ends.take(pa.array(lang_of[found[:, 0]])), "")

        yield from rows(ends, np.bincount(lang_of[1:], index.sizes[1:], len(ends)))
        *levels, last = index.phrases(longest)
        for level in levels[:-1]:
            yield from rows(keys(level.words), level.times, pa.scalar("", pa.string()))
        level = levels[-1]
        waits = level.times[last.shorter] < least
        added = np.repeat(last.added[waits], last.times[waits])
        cuts = np.cumsum(np.bincount(np.repeat(last.shorter[waits], last.times[waits]), minlength=len(level.times)))
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], cuts]).astype(np.int32)), words.take(pa.array(added)))
        yield from rows(keys(level.words), level.times, pc.binary_join(lists, " "))
        yield from rows(keys(last.words[~waits]), last.times[~waits])


def phrase_counts(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_TIMES, shard_words: int = SHARD_WORDS) -> DataFrame:
    """``lang``, ``size``, ``phrase`` and ``n``, its places in all documents, for each phrase with ``n >= least``.

    Phrases have up to ``longest`` words, at least 2. Size 0 has the number of all words of a language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = Shard()
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                shard.add(lang, text)
                if shard.size >= shard_words:
                    yield from shard.counts(longest, least)
                    shard = Shard()
        if shard.size:
            yield from shard.counts(longest, least)

    rows = in_small_batches(docs).select(F.coalesce("lang", F.lit(UNKNOWN)).alias("lang"), "text").mapInArrow(count, COUNTS)
    # A phrase has one short row a shard at most. The hash isn't shuffled; it makes the window's sort compare numbers.
    same = Window.partitionBy("hash", "key")
    phrase = F.substring_index("key", "\t", 1)  # no word holds a tab
    size = F.when(phrase == "", 0).otherwise(F.length(phrase) - F.length(F.replace(phrase, F.lit(" "), F.lit(""))) + 1)
    frequent = staged(rows.repartition("key").withColumn("hash", F.xxhash64("key")).withColumn("total", F.sum("n").over(same))
                      .where(F.col("longer").isNull() | (F.col("total") >= least)).select("key", "n", "longer"), "frequent-phrases") \
        .select(F.expr("substr(key, length(substring_index(key, '\t', 1)) + 2)").alias("lang"),
                size.alias("size"), phrase.alias("phrase"), "n", "longer")
    key = ["lang", "size", "phrase"]
    released = frequent.where("longer != ''").select("lang", "phrase", F.explode(F.split("longer", " ")).alias("word")) \
        .select("lang", F.lit(longest).alias("size"),
                (F.concat_ws(" ", "word", "phrase") if on_left(longest) else F.concat_ws(" ", "phrase", "word")).alias("phrase"),
                F.lit(1).cast("bigint").alias("n"))
    return frequent.select(*key, "n").unionByName(released).groupBy(*key).agg(F.sum("n").alias("n")) \
        .where((F.col("size") == 0) | (F.col("n") >= least))


def _exact(number: Column) -> Column:
    """A count whose square has room in a decimal."""
    return number.cast("decimal(15,0)")


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_TIMES, cover: int = COVER,
                 best: int = BEST) -> DataFrame:
    """The ``best`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase has 2 to ``longest`` words and stands at ``a >= least`` places,
    none of them across a mark. Cut in two parts, which stand at ``l`` and
    ``r`` places, its score is ``a * a / (l * r)`` in millionths; the cut with
    the lowest score counts. A phrase is left out if a longer one around it
    covers ``cover`` percent of its places. ``n`` is the number of all words of
    the language. Null texts are empty, and a null language is ``und``.
    """
    counts = staged(phrase_counts(docs, longest, least), "phrases")
    # Parts stand at least as often as the whole, so they are all in here too.
    phrases = counts.where(F.col("size") > 0)
    found = counts.where(F.col("size") > 1).withColumn("words", F.split("phrase", " "))

    def part(first: Column, length: Column) -> Column:
        return F.array_join(F.slice("words", first, length), " ")

    # The longer phrases just around a phrase are enough: around those, others are rarer still.
    inner = found.where(F.col("size") > 2).select("lang", F.col("n").alias("longer"), F.explode(F.array(
        part(F.lit(1), F.col("size") - 1), part(F.lit(2), F.col("size") - 1))).alias("phrase"))
    covered = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = found.join(covered, ["lang", "phrase"], "left") \
        .where(F.col("longer").isNull() | (F.lit(100) * F.col("longer") < F.lit(cover) * F.col("n")))

    cuts = kept.select("lang", "phrase", F.col("n").alias("a"), "words", "size",
                       F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("cut")) \
        .withColumns({"first": part(F.lit(1), F.col("cut")), "rest": part(F.col("cut") + 1, F.col("size") - F.col("cut"))})
    sizes = phrases.select("lang", "phrase", "n")
    scored = cuts.join(sizes.withColumnsRenamed({"phrase": "first", "n": "l"}), ["lang", "first"]) \
        .join(sizes.withColumnsRenamed({"phrase": "rest", "n": "r"}), ["lang", "rest"]) \
        .withColumns({"above": _exact(F.col("a")) * _exact(F.col("a")) * F.lit(SCALE).cast("decimal(7,0)"),
                      "below": _exact(F.col("l")) * _exact(F.col("r"))}) \
        .withColumn("score", F.expr("above div below"))
    lowest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "cut", "a", "l", "r")).alias("low")).select("lang", "phrase", "low.*")

    # Ranked in groups first, so that no task gets all phrases of a large language.
    order = [F.col("score").desc(), F.col("a").desc(), F.col("phrase")]
    group = F.pmod(F.xxhash64("phrase"), F.lit(PRE_RANKS))
    some = lowest.withColumn("place", F.row_number().over(Window.partitionBy("lang", group).orderBy(*order))).where(F.col("place") <= best)
    totals = counts.where(F.col("size") == 0).select("lang", "n")
    return some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")) \
        .where(F.col("rank") <= best).join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations_at(spark: SparkSession, folder: str) -> DataFrame:
    return collocations(spark.read.parquet(table_path(folder, "documents")))
