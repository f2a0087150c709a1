"""The language of a text, by its words first.

A known word votes with its frequency in each language. An unseen word votes
with its longest n-grams of characters that are known: first those of five,
then shorter ones. Words and n-grams are counted in labelled documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gigbook.llm.batches import in_small_batches
from gigbook.plans.tables import table_path

UNKNOWN = "und"
SAMPLE = 2_000  # labelled documents of each language, about; all are taken if there are fewer
LANGUAGES = 1_000  # that can be learned, the most frequent ones
ENTRIES = 200_000  # most frequent words and n-grams that the model keeps, over all languages
LONGEST = 5  # characters in an n-gram
LEAST_TIMES = 2  # a word seen once may be a slip or a name
WORDS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
CHUNK = 1 << 16  # words looked up at a time
CELLS = 1 << 22  # votes that a worker remembers


def grams(word: str, size: int) -> list[str]:
    """The n-grams of a word, with marks at its ends."""
    word = f"<{word}>"
    return [word[i:i + size] for i in range(len(word) - size + 1)]


class Languages:
    """Votes of words for ``names``, from how often each word and n-gram stands in each language."""

    def __init__(self, names: list[str], keys: list[str], counts: np.ndarray) -> None:
        self.names = names
        self.place = {key: i for i, key in enumerate(keys)}
        # A key starts with its kind: 0 for words, or the length of an n-gram. Shares are taken within each kind.
        kinds = np.array([int(key[0]) for key in keys], np.int64)
        total = np.ones((LONGEST + 1, len(names)))
        np.add.at(total, kinds, counts + 0.5)
        self.votes = np.log((counts + 0.5) / total[kinds]).astype(np.float32)
        self.room = max(2 * CHUNK, CELLS // max(1, len(names)))
        self.seen: dict[str, int] = {}
        self.table = np.zeros((0, len(names)), np.float32)

    def __getstate__(self) -> dict:
        return {**self.__dict__, "seen": {}, "table": self.table[:0]}

    def vote(self, word: str) -> np.ndarray:
        """The word's logarithmic share in each language; zeros if nothing of it is known."""
        at = self.place.get("0" + word)
        if at is not None:
            return self.votes[at]
        for size in range(LONGEST, 0, -1):
            known = [i for g in grams(word, size) if (i := self.place.get(f"{size}{g}")) is not None]
            if known:
                return self.votes[known].mean(axis=0)
        return np.zeros(len(self.names), np.float32)

    def judge(self, text: str | None) -> tuple[str, float]:
        """The likeliest language and its probability; ``und`` and 0 for a text without letters."""
        words = WORDS.findall((text or "").lower())
        if not words or not self.names:
            return UNKNOWN, 0.0
        total = np.zeros(len(self.names))
        for at in range(0, len(words), CHUNK):
            total += self.table_rows(words[at:at + CHUNK]).sum(axis=0, dtype=np.float64)
        chances = np.exp(total - total.max())
        best = int(chances.argmax())
        return self.names[best], float(chances[best] / chances.sum())

    def table_rows(self, words: list[str]) -> np.ndarray:
        if not len(self.table):
            self.table = np.zeros((self.room, len(self.names)), np.float32)
        if len(self.seen) + len(words) > self.room:
            self.seen.clear()
        seen = self.seen
        for word in set(words).difference(seen):
            self.table[len(seen)] = self.vote(word)
            seen[word] = len(seen)
        return self.table[np.fromiter(map(seen.__getitem__, words), np.int64, len(words))]


def held_out(doc_id: Column) -> Column:
    """The third of ids whose languages aren't learned from. Rows without an id belong to it."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(True))


def train(docs: DataFrame, sample: int = SAMPLE, entries: int = ENTRIES) -> Languages:
    """Count the words and n-grams of about ``sample`` labelled documents of each language.

    Documents are taken by a hash of their id. The counts are made in the
    tasks, and the driver gets no more than ``entries`` words and n-grams.
    """
    known = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull())
    shares = known.groupBy("lang").count().orderBy(F.col("count").desc(), "lang").limit(LANGUAGES) \
        .select("lang", (F.lit(float(sample)) / F.col("count")).alias("share"))
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) / float(1 << 20)
    chosen = known.select("doc_id", "lang", "text").join(F.broadcast(shares), "lang").where(chance < F.col("share"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter = Counter()
            for lang, texts in batch.groupby("lang")["text"]:
                words = Counter(w for t in texts if t for w in WORDS.findall(t.lower()))
                for word, n in words.items():
                    found[lang, "0" + word] += n
                    for size in range(1, LONGEST + 1):
                        for gram in grams(word, size):
                            found[lang, f"{size}{gram}"] += n
            yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=["lang", "key", "n"])

    counts = in_small_batches(chosen).select("lang", "text").mapInPandas(count, "lang string, key string, n bigint") \
        .groupBy("key", "lang").agg(F.sum("n").alias("n")) \
        .groupBy("key").agg(F.sum("n").alias("times"), F.map_from_entries(F.collect_list(F.struct("lang", "n"))).alias("langs"))
    top = counts.where(F.col("times") >= LEAST_TIMES).orderBy(F.col("times").desc(), "key").limit(entries) \
        .select("key", F.explode("langs").alias("lang", "n")).toPandas()
    row, keys = pd.factorize(top["key"])
    column, names = pd.factorize(top["lang"], sort=True)
    table = np.zeros((len(keys), len(names)))
    table[row, column] = top["n"]
    return Languages(list(names), list(keys), table)


def predict_language(docs: DataFrame, model: Languages) -> DataFrame:
    """``doc_id``, ``held_out``, ``lang_pred`` and ``score`` of every document.

    Only the text is judged. Null texts and texts without a letter are
    ``und`` with a score of 0, and so is every text if no language was learned.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def judge(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([shared.value.judge(t) for t in texts], columns=["lang_pred", "score"])

    return in_small_batches(docs).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), judge("text").alias("_judged")) \
        .select("doc_id", "held_out", "_judged.*")


def predict_language_at(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(table_path(folder, "documents"))
    return predict_language(docs, train(docs))
