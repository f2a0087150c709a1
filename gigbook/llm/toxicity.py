"""Toxic spans and document scores by a linear-chain conditional random field.

Every word is clean or toxic. A word's features are the word and its first
letters, so inflected forms of a known stem are recognised; neighbours
influence each other. Probabilities of all words, by the forward-backward
algorithm, give the spans and, summed up, the score of the document.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gigbook.llm.batches import in_small_batches
from gigbook.plans.tables import table_path

SAMPLE = 1500  # documents of each label that the model is fitted on, at most
PREFIXES = (4, 5, 6)
EVIDENCE = 20.0  # least likelihood ratio for taking a feature as a sign of toxic text
STEPS = 30
KEPT_WORDS = 200_000  # words whose weight a worker remembers
CHUNK = 50_000  # words tagged at a time
WORD = re.compile(r"\S+")


def features(word: str) -> list[str]:
    """What the model sees of a word: it without marks around it and in lower case, and its beginnings."""
    word = word.lower().strip(".,;:!?\"'()[]{}<>*$%&#|-_")
    return [word, *(f"{word[:n]}-" for n in PREFIXES if len(word) > n)] if word else []


def compose(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of 2 x 2 matrices, kept as 4 rows, scaled to a largest entry of one."""
    out = np.stack([a[0] * b[0] + a[1] * b[2], a[0] * b[1] + a[1] * b[3],
                    a[2] * b[0] + a[3] * b[2], a[2] * b[1] + a[3] * b[3]])
    return out / out.max(axis=0)


def running_products(m: np.ndarray) -> np.ndarray:
    """The product of all matrices up to each one, by halves."""
    if m.shape[1] < 2:
        return m
    pairs = running_products(compose(m[:, :-1:2], m[:, 1::2]))
    out = m.copy()
    out[:, 1::2] = pairs
    out[:, 2::2] = compose(pairs[:, :(m.shape[1] - 1) // 2], m[:, 2::2])
    return out


def marginals(weight: np.ndarray, starts: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chance that each word is toxic, and those of the four pairs of tags at each word and the one before.

    ``weight`` is the log odds of each word by itself, ``starts`` marks first
    words, ``links`` the logs of the factors for clean-clean, clean-toxic,
    toxic-clean and toxic-toxic neighbours.
    """
    n = len(weight)
    odds = np.exp(np.clip(weight, -30, 30))
    tag = np.stack([1 / (1 + odds), odds / (1 + odds)])
    factor = np.exp(links)[:, None]
    step = np.where(starts, 1.0, factor) * np.concatenate([tag, tag])
    ahead = running_products(step / step.max(axis=0))[:2]
    ahead = ahead / ahead.sum(axis=0)
    # Backwards: entry (i, j) at a word leads from tag i here to tag j at the next.
    after = np.ones((4, n))
    after[:, :-1] = np.where(starts[1:], 1.0, factor) * np.concatenate([tag[:, 1:], tag[:, 1:]])
    flipped = (after / after.max(axis=0))[[0, 2, 1, 3]][:, ::-1]
    behind = running_products(flipped)
    behind = np.stack([behind[0] + behind[2], behind[1] + behind[3]])[:, ::-1]
    both = ahead * behind
    pairs = np.zeros((4, n))
    inner = np.flatnonzero(~starts)
    pairs[:, inner] = ahead[:, inner - 1].repeat(2, axis=0) * factor * np.tile(tag[:, inner] * behind[:, inner], (2, 1))
    pairs[:, inner] /= pairs[:, inner].sum(axis=0)
    return both[1] / both.sum(axis=0), pairs


class Tagger:
    """A fitted model. ``weights`` has a feature's log odds; ``scale`` turns summed chances into the document's."""

    def __init__(self, weights: dict[str, float], bias: float, links: np.ndarray, scale: np.ndarray) -> None:
        self.weights, self.bias, self.links, self.scale = weights, bias, links, scale
        self.words: dict[str, float] = {}

    def weigh(self, word: str) -> float:
        found = self.words.get(word)
        if found is None:
            if len(self.words) >= KEPT_WORDS:
                self.words.clear()
            found = self.words[word] = self.bias + sum(self.weights.get(f, 0.0) for f in features(word))
        return found

    def tag(self, texts: list[str]) -> Iterator[np.ndarray]:
        """For each text, the chance of each word to be toxic."""
        group, size = [], 0
        for i, text in enumerate(texts):
            group.append(np.fromiter(map(self.weigh, text.split()), np.float64))
            size += len(group[-1])
            if size >= CHUNK or i == len(texts) - 1:
                ends = np.cumsum([len(g) for g in group])
                starts = np.zeros(size + 1, bool)
                starts[[0, *ends]] = True
                chances = marginals(np.concatenate(group), starts[:-1], self.links)[0] if size else np.zeros(0)
                yield from np.split(chances, ends[:-1])
                group, size = [], 0

    def score(self, chances: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(summary(chances) @ self.scale, -30, 30))))


def summary(chances: np.ndarray) -> np.ndarray:
    """What a document's score depends on: how many words are toxic and what share. Chances near the floor don't add up."""
    toxic = chances[chances > 0.1].sum()
    return np.array([1.0, np.log1p(toxic), np.sqrt(toxic / max(len(chances), 1))])


def spans(text: str, chances: np.ndarray) -> list[dict]:
    """Where toxic words stand, as characters ``start`` to ``end``; neighbours form one span."""
    out: list[dict] = []
    if (chances >= 0.5).any():
        last = -2
        for i, word in enumerate(WORD.finditer(text)):
            if chances[i] >= 0.5:
                if last == i - 1:
                    out[-1]["end"] = word.end()
                else:
                    out.append({"start": word.start(), "end": word.end()})
                last = i
    return out


def signs(tokens: np.ndarray, starts: np.ndarray, toxic: np.ndarray, own: list[list[int]], features: int) -> np.ndarray:
    """Which features stand far more often in toxic documents than in others.

    Each pair of neighbouring words counts once, so a passage copied into many
    documents isn't evidence for its words.
    """
    before = np.where(starts, 0, np.roll(tokens, 1) + 1)
    pairs, where = np.unique(before * len(own) + tokens, return_index=True)
    word_of = np.repeat(np.arange(len(own)), [len(o) for o in own])
    feature_of = np.concatenate(own).astype(np.int64)
    count = [np.bincount(feature_of, np.bincount(pairs[rows] % len(own), minlength=len(own))[word_of], features)
             for rows in (toxic[where], ~toxic[where])]
    share = toxic[where].mean()
    total = count[0] + count[1]
    with np.errstate(divide="ignore", invalid="ignore"):
        ratio = 2 * (count[0] * np.log(count[0] / (total * share))
                     + np.where(count[1] > 0, count[1] * np.log(count[1] / (total * (1 - share))), 0))
    return (count[0] > 0.9 * total) & (ratio >= EVIDENCE)


def fit(texts: list[str], toxic: np.ndarray) -> Tagger:
    """Fit the model on labelled documents.

    Words of toxic documents are labelled toxic where a feature is a sign of
    such documents, all others clean. Without documents of both kinds, every
    score is the share of toxic ones.
    """
    toxic = np.asarray(toxic, bool)
    flat = np.zeros(4)
    if not toxic.any() or toxic.all():
        share = toxic.sum() / (len(toxic) + 1)
        return Tagger({}, -20.0, flat, np.array([np.log((share + 1e-9) / (1 - share)), 0.0, 0.0]))
    words: dict[str, int] = {}
    ids = [np.fromiter((words.setdefault(w, len(words)) for w in t.split()), np.int64) for t in texts]
    filled = [i for i, d in enumerate(ids) if len(d)]
    tokens = np.concatenate([ids[i] for i in filled])
    starts = np.zeros(len(tokens), bool)
    starts[np.cumsum([0, *(len(ids[i]) for i in filled[:-1])])] = True
    in_toxic = np.repeat(toxic[filled], [len(ids[i]) for i in filled])
    names: dict[str, int] = {}
    own = [[names.setdefault(f, len(names)) for f in features(w)] for w in words]
    known = signs(tokens, starts, in_toxic, own, len(names))
    place = np.cumsum(known) - 1
    index = {f: int(place[i]) for f, i in names.items() if known[i]}
    own = [[int(place[f]) for f in o if known[f]] for o in own]
    word_of = np.repeat(np.arange(len(own)), [len(o) for o in own])
    feature_of = np.array([f for o in own for f in o], np.int64)
    has = np.bincount(word_of, minlength=len(own)) > 0
    tags = has[tokens] & in_toxic
    before = np.roll(tags, 1)
    true_pairs = np.array([(~starts & (before == a) & (tags == b)).sum() for a in (False, True) for b in (False, True)])

    # Groups of whole documents, which bound the memory that a step takes.
    firsts = np.flatnonzero(starts)
    cuts = firsts[np.unique(firsts // CHUNK, return_index=True)[1]]
    groups = [slice(a, b) for a, b in zip(cuts, [*cuts[1:], len(tokens)])]

    # Gradient steps with a size of their own for each weight.
    params = np.concatenate([np.zeros(len(index)), [-3.0], flat])
    size, last = np.full(len(params), 0.5), np.zeros(len(params))
    for _ in range(STEPS):
        weight = np.bincount(word_of, params[feature_of], len(own)) + params[-5]
        miss, found_pairs = np.zeros(len(own)), np.zeros(4)
        for g in groups:
            chance, pairs = marginals(weight[tokens[g]], starts[g], params[-4:])
            miss += np.bincount(tokens[g], tags[g] - chance, len(own))
            found_pairs += pairs.sum(axis=1)
        slope = np.concatenate([np.bincount(feature_of, miss[word_of], len(index)), [miss.sum()],
                                true_pairs - found_pairs]) - 0.1 * params
        size = np.clip(np.where(slope * last > 0, size * 1.2, size * 0.5), 1e-4, 1.0)
        params = np.clip(params + np.sign(slope) * size, -12, 12)
        last = slope
    model = Tagger(dict(zip(index, params.tolist())), float(params[-5]), params[-4:], np.zeros(3))

    # The document's score: logistic regression on its summary, by Newton's method.
    x = np.array([summary(c) for c in model.tag(texts)])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ model.scale, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        model.scale = model.scale + np.linalg.solve(curve, x.T @ (toxic - p) - 0.1 * model.scale)
    return model


def held_out(doc_id: Column) -> Column:
    """The fifth of ids whose labels aren't learned from. Rows without an id belong to it."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))) % 5 == 0


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Tagger:
    """Fit on up to ``sample`` documents of each label, taken by a hash of their id."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))) \
        .groupBy("doc_id").agg(F.max("toxic").alias("_toxic"))
    order = [F.xxhash64("doc_id"), "doc_id"]
    chosen = known.where("_toxic = 1").orderBy(*order).limit(sample) \
        .union(known.where("_toxic = 0").orderBy(*order).limit(sample))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text is not null") \
        .dropDuplicates(["doc_id"]).orderBy("doc_id").select("text", "_toxic").toPandas()
    return fit(rows["text"].tolist(), rows["_toxic"].to_numpy())


def judged(text: Column, model: Tagger, spark: SparkSession) -> Column:
    """A text's ``score`` and its toxic ``spans``. A null text counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("score double, spans array<struct<start: int, end: int>>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        use = shared.value
        for batch in batches:
            texts = [t or "" for t in batch]
            rows = [(use.score(c), spans(t, c)) for t, c in zip(texts, use.tag(texts))]
            yield pd.DataFrame(rows, columns=["score", "spans"])

    return judge(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """``doc_id``, ``held_out``, ``score``, ``predicted`` and ``spans`` of every document."""
    model = train(docs, labels, sample)
    return in_small_batches(docs).select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                       judged(F.col("text"), model, docs.sparkSession).alias("_judged")) \
        .select("doc_id", "held_out", "_judged.score",
                (F.col("_judged.score") >= 0.5).cast("int").alias("predicted"), "_judged.spans")


def drop_toxic(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """The documents with a score under a half."""
    model = train(docs, labels, sample)
    return in_small_batches(docs).where(judged(F.col("text"), model, docs.sparkSession)["score"] < 0.5)


def score_toxicity_at(spark: SparkSession, folder: str) -> DataFrame:
    return score_toxicity(spark.read.parquet(table_path(folder, "documents")),
                          spark.read.parquet(table_path(folder, "labels")))
