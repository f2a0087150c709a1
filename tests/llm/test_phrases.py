"""Phrases against plain counts of all runs of words."""

import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from gigbook.llm import phrases


def plain(rows, longest, least, cover, best):
    """What ``collocations`` should give for ``(lang, text)`` rows."""
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = tuple(re.findall(r"[^\x20\x09]+", piece))
            totals[lang or "und"] += len(words)
            counts.update((lang or "und", words[i:i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1))
    found = {k: a for k, a in counts.items() if len(k[1]) > 1 and a >= least}
    out = []
    for (lang, words), a in found.items():
        around = (n for (other, w), n in found.items() if other == lang and len(w) > len(words)
                  and any(w[i:i + len(words)] == words for i in range(len(w))))
        if any(100 * n >= cover * a for n in around):
            continue
        cuts = []
        for k in range(1, len(words)):
            l, r = counts[lang, words[:k]], counts[lang, words[k:]]
            cuts.append((1_000_000 * a * a // (l * r), k, l, r))
        score, _, l, r = min(cuts)
        out.append((lang, " ".join(words), a, l, r, totals[lang], score))
    ranked = []
    for lang in totals:
        own = sorted((r for r in out if r[0] == lang), key=lambda r: (-r[6], -r[2], r[1].encode()))
        ranked += [(lang, i, *r[1:]) for i, r in enumerate(own[:best], 1)]
    return sorted(ranked)


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, size int").repartition(3)


def test_same_as_plain_counts(spark):
    rng = np.random.default_rng(5)
    words = [*"abcdé", "B", "x\x00y", " ", "a-b", "f.", "g,h", "!", "\n", "\t"]
    rows = [(str(rng.choice(["de", "en"])), " ".join(rng.choice(words, rng.integers(0, 60)))) for _ in range(80)]
    rows += [(None, "new york city " * 12), (None, "New York!"), ("en", None), ("en", ""), ("fr", " \t . ")]
    for longest, cover in ((3, 50), (4, 90), (2, 50)):
        found = phrases.collocations(table(spark, rows), longest=longest, least=4, cover=cover, best=9)
        assert sorted(map(tuple, found.collect())) == plain(rows, longest, 4, cover, 9)


@given(st.lists(st.integers(0, 4), max_size=60), st.integers(1, 5))
@settings(max_examples=150, deadline=None)
def test_intervals_hold_all_places(ids, longest):
    ids = [*ids, 0]
    want = [Counter(tuple(ids[i:i + n]) for i in range(len(ids) - n + 1) if 0 not in ids[i:i + n]) for n in range(1, longest + 1)]
    found = [dict(zip(map(tuple, p.words.tolist()), p.times.tolist())) for p in phrases.PhraseIndex(np.array(ids), longest).phrases(longest)]
    assert found == [dict(c) for c in want]


def test_shards_add_up(spark):
    rows = [("de", f"a b{i % 3} c. d e f{i % 2}") for i in range(40)]
    for longest, least in ((2, 1), (3, 12), (3, 30), (4, 15)):
        one, some, many = (sorted(map(tuple, phrases.phrase_counts(table(spark, rows), longest, least, n).collect())) for n in (1000, 50, 5))
        assert one == some == many and ("de", 2, "d e", 40) in one and ("de", 0, "", 240) in one
        assert (("de", 3, "d e f1", 20) in one) == (longest > 2 and least <= 20)


def test_scores_past_64_bits(spark):
    from pyspark.sql import functions as F
    row = spark.range(1).select(F.lit(10 ** 13).alias("a")).select(
        (phrases._exact(F.col("a")) * phrases._exact(F.col("a")) * F.lit(phrases.SCALE).cast("decimal(7,0)")).alias("above"),
        (phrases._exact(F.col("a") * 3) * phrases._exact(F.col("a") * 7)).alias("below")).select(F.expr("above div below"))
    assert row.first()[0] == 10 ** 6 // 21


def test_odd_and_empty_tables(spark, odd, empty):
    from pyspark.sql import functions as F
    found = phrases.collocations(odd.withColumn("lang", F.lit(None).cast("string"))).collect()
    assert {r.lang for r in found} == {"und"} and found[0].a >= 2999
    assert phrases.collocations(empty.withColumn("lang", F.lit("de"))).collect() == []
