import itertools
import random

from gigbook.llm.decontaminate import MASKS, Index, benchmark_passages, drop_contaminated

RND = random.Random(2)
NAMES = ["".join(RND.choice("abcdefgh") for _ in range(6)) for _ in range(3000)]


def text(n):
    return [RND.choice(NAMES) for _ in range(n)]


def test_a_mask_fits_around_any_two_replaced_words():
    for pair in itertools.combinations(range(13), 2):
        assert any(not {m + at for m in mask} & set(pair) for mask in MASKS for at in range(13 - mask[-1]))


def test_a_mask_fits_wherever_a_fifth_of_the_words_was_replaced():
    for n in range(13, 26):
        fits = [sum(1 << m + at for m in mask) for mask in MASKS for at in range(n - mask[-1])]
        for places in itertools.combinations(range(n), n // 5):
            replaced = sum(1 << p for p in places)
            assert any(not fit & replaced for fit in fits), (n, places)


def test_finds_every_placement_of_three_replaced_words_in_fifteen():
    words = text(15)
    index = Index([(1, " ".join(words))])
    for places in itertools.combinations(range(15), 3):
        copy = ["replaced" if at in places else word for at, word in enumerate(words)]
        assert index.passages(" ".join(copy)) == [(1, 0, 15, 12)], places


def test_finds_passages_with_replaced_words():
    items = [(i, text(n)) for i, n in enumerate([8, 12, 13, 20, 60])]
    index = Index([(i, " ".join(w)) for i, w in items])
    for name, words in items:
        for replaced in range(0 if len(words) < 13 else len(words) // 8 + 1):
            copy = list(words)
            for at in RND.sample(range(len(copy)), replaced):
                copy[at] = "replaced"
            found = index.passages(" ".join(text(30) + copy + text(5)).upper())
            assert [f[0] for f in found] == [name]
            assert found[0][3] >= len(words) - replaced and found[0][1] <= 32
        assert index.passages(" ".join(text(40) + words[:7] + text(40))) == []
    assert {f[0] for f in index.passages(" ".join(items[3][1][4:18] + text(9) + items[4][1][:14]))} == {3, 4}


def test_tables(spark, documents, odd, empty):
    passage = " ".join(text(20))
    schema = "item_id bigint, text string, doc_id string"
    benchmark = spark.createDataFrame([(5, passage, "x"), (5, passage, "x"), (6, None, "x"), (7, "", "x"), (8, "a b", "x")], schema)
    docs = documents([(1, f"before {passage} after"), (2, "clean"), (2, None), (3, passage[:60])])
    assert {tuple(r) for r in benchmark_passages(docs, benchmark).collect()} == {(1, 5, 1, 20, 20)}
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [2, 2, 3]
    assert drop_contaminated(odd, benchmark).count() == 12
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 4
    assert benchmark_passages(empty, benchmark).count() == benchmark_passages(docs, benchmark.limit(0)).count() == 0


def test_blocks_give_the_same_result(spark, documents, monkeypatch):
    items = [(i, " ".join(text(15))) for i in range(5)]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    docs = documents([(i, f"x {t} y") for i, t in items[:3]] + [(9, "clean")])
    monkeypatch.setattr("gigbook.llm.decontaminate.BLOCK_CHARS", 150)
    assert {(r.doc_id, r.item_id) for r in benchmark_passages(docs, benchmark).collect()} == {(0, 0), (1, 1), (2, 2)}
    assert [r.doc_id for r in drop_contaminated(docs, benchmark).collect()] == [9]
