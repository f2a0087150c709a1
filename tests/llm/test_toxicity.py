import itertools
import random
import zlib

import numpy as np

from gigbook.llm import toxicity

RND = random.Random(6)
CLEAN = ["".join(RND.choice("abcdefghij") for _ in range(RND.randint(2, 8))) for _ in range(800)]
BAD = ["zzork", "quxxen"]  # made-up insults


def text(bad):
    words = [RND.choice(CLEAN) for _ in range(RND.randint(20, 80))]
    for _ in range(RND.randint(2, 5) if bad else 0):
        words[RND.randrange(len(words))] = RND.choice(BAD) + RND.choice(["", "er", "ung", "!"])
    return " ".join(words)


def test_marginals_by_counting_all_tag_sequences():
    rng = np.random.default_rng(0)
    weight, links = rng.normal(size=7) * 2, rng.normal(size=4)
    starts = np.array([1, 0, 0, 0, 1, 0, 0], bool)
    total, toxic, pairs = 0.0, np.zeros(7), np.zeros((4, 7))
    for tags in itertools.product((0, 1), repeat=7):
        inner = [(i, 2 * tags[i - 1] + tags[i]) for i in range(7) if not starts[i]]
        value = np.exp(weight @ tags + sum(links[p] for _, p in inner))
        total += value
        toxic += value * np.array(tags)
        for i, p in inner:
            pairs[p, i] += value
    chance, found = toxicity.marginals(weight, starts, links)
    assert np.allclose(chance, toxic / total)
    assert np.allclose(found, pairs / total)


def test_learns_words_and_their_forms(spark, documents, odd, empty):
    rows = [(i, text(i % 4 == 0)) for i in range(800)]
    docs = documents(rows)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in rows] + [(5, None), (None, 1)], "doc_id bigint, toxic int")
    scored = toxicity.score_toxicity(docs, labels).collect()
    test = [r for r in scored if r.held_out]
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in scored)
    assert sum(r.predicted == (r.doc_id % 4 == 0) for r in test) / len(test) > 0.97
    texts = dict(rows)
    marked = [texts[r.doc_id][s.start:s.end] for r in test for s in r.spans]
    assert sum(any(b in m for b in BAD) for m in marked) / len(marked) > 0.95
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns
    assert abs(kept.count() - 600) < 15


def test_odd_empty_and_unlabelled(spark, odd, empty):
    labels = spark.createDataFrame([(1, 0), (4, 1), (6, 1)], "doc_id bigint, toxic int")
    scored = toxicity.score_toxicity(odd, labels).collect()
    assert len(scored) == 12 and all(0 <= r.score <= 1 for r in scored)
    assert toxicity.score_toxicity(empty, labels).count() == 0
    assert toxicity.drop_toxic(odd, labels.limit(0)).count() == 12
