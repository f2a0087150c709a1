import math
import random

from gigbook.llm import top_k

SCHEMA = "vec_id bigint, embedding array<float>, score string"


def brute(rows, k):
    out = set()
    whole = [(i, [math.floor(1024 * x) for x in v]) for i, v in rows]
    for q, a in whole:
        if q % 7 == 0:
            best = sorted((-sum(x * y for x, y in zip(a, b)), i) for i, b in whole if i != q)[:k]
            out |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    return out


def run(df, k):
    from pyspark.sql import functions as F
    return {tuple(r) for r in top_k.top_k(top_k.whole_vectors(df), F.col("id") % 7 == 0, k).collect()}


def test_same_as_sorting_all_scores(spark, monkeypatch):
    rnd = random.Random(4)
    rows = [(i, [rnd.randint(-64, 64) / 64 for _ in range(5)]) for i in range(200)]
    rows += [(i, rows[7][1]) for i in range(200, 300)]  # many ties
    df = spark.createDataFrame([(*r, "x") for r in rows], SCHEMA).repartition(4)
    monkeypatch.setattr(top_k, "QUERY_BLOCK", 16)
    monkeypatch.setattr(top_k, "CHUNK", 30)
    assert run(df, 10) == brute(rows, 10)


def test_large_few_and_missing(spark):
    rows = [(0, [1e6, -1.0]), (7, [3.0, 2.0]), (8, [-2e6, 5.0])]
    bad = [(14, None), (21, [1.0, None]), (28, [float("nan"), 1.0]), (35, [float("inf"), 1.0]), (None, [1.0, 1.0])]
    df = spark.createDataFrame([(*r, "x") for r in rows + bad], SCHEMA)
    assert run(df, 10) == brute([(i, [float(x) for x in v]) for i, v in rows], 10)
    assert run(df.limit(0), 10) == set()
