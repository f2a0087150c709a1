"""Importance resampling against a plain count of each document's features."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from gigbook.llm import importance


def plain(rows, targets, run, buckets, percent, least):
    """What ``resample`` should give for ``(doc_id, text)`` rows, one feature at a time."""
    def features(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        words = re.findall(r"[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", lower)
        runs = [" ".join(words[i:i + n]) for n in range(1, run + 1) for i in range(len(words) - n + 1)]
        return len(words), [zlib.crc32(f.encode()) % buckets for f in runs]

    source = Counter(b for _, text in rows for b in features(text)[1])
    target = Counter(b for text in targets for b in features(text)[1])
    gain = [math.floor(1000 * math.log((target[b] + 1) * (source.total() + buckets) / ((source[b] + 1) * (target.total() + buckets))))
            for b in range(buckets)]
    out = []
    for doc, text in rows:
        words, found = features(text)
        weight = sum(gain[b] for b in found)
        out.append([doc, len(found), weight, weight + importance.noise(doc), None, words >= least])
    order = sorted((r for r in out if r[5]), key=lambda r: (-r[3], r[0] is None, r[0]))
    for place, row in enumerate(order[:len(order) * percent // 100], 1):
        row[4] = place
    return sorted((r[:5] for r in out), key=repr)


def test_same_as_plain_count(spark, documents):
    rows = [(i, " ".join(f"w{i * j % 23} Ä{j % 7}x" for j in range(i % 40))) for i in range(150)] + [(None, "A a A"), (900, None), (901, "")]
    targets = ["w1 w2 w3 w3", None, "äx w5"]
    target = spark.createDataFrame([(t,) for t in targets], "text string")
    for run, least in ((1, 20), (2, 3)):
        found = importance.resample(documents(rows), target, run=run, buckets=97, percent=30, least_words=least)
        assert sorted(map(list, found.collect()), key=repr) == plain(rows, targets, run, 97, 30, least)


def test_known_noise():
    drawn = int(hashlib.sha256(b"2024:7").hexdigest()[:8], 16)
    assert importance.noise(7) == importance.noise("7") == math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 2 ** 32)))


@given(st.lists(st.integers(-20_000, 20_000), min_size=1, max_size=70), st.data())
@settings(max_examples=50, deadline=None)
def test_planes_give_exact_sums(gains, data):
    found = np.array(data.draw(st.lists(st.integers(0, len(gains) - 1), max_size=300)), np.int64)
    assert importance.Gains(np.array(gains)).weight(found) == sum(gains[b] for b in found)


def test_odd_and_empty_tables(spark, odd, empty):
    target = spark.createDataFrame([("same row",), (None,)], "text string")
    found = importance.resample(odd, target, least_words=1, percent=50).collect()
    assert len(found) == odd.count()
    drawn = sorted(r["rank"] for r in found if r["rank"])
    assert drawn == list(range(1, len(drawn) + 1)) and len(drawn) == 4
    assert importance.resample(empty, target.limit(0)).collect() == []
