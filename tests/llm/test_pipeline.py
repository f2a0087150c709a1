"""The stages in a row, on documents that each stage has something to do with."""

import random

import corpus_pipeline

RND = random.Random(12)
WORDS = ["".join(RND.choice("abcdefghij") for _ in range(RND.randint(3, 8))) for _ in range(3000)]
BAD = ["zzork", "quxxen"]  # made-up insults


def line(n=20):
    return " ".join(RND.choice(WORDS) for _ in range(n))


def insulting():
    words = line(40).split()
    for at in RND.sample(range(40), 4):
        words[at] = RND.choice(BAD)
    return " ".join(words)


def test_every_stage_takes_its_own_and_clean_documents_stay(spark, work, monkeypatch):
    labelled = [(i, insulting() if i % 4 == 0 else line(40)) for i in range(600)]
    item, first = line(30), [line(), line(), line()]
    edited = first[1].split()
    edited[7] = "changed"
    copied = line(200)
    planted = [
        (1000, "\n".join(first)), (1001, "\n".join([line(), first[0], " ".join(edited)])),  # two lines of 1000
        (1002, f"{line()} {item} {line()}"),                                               # a benchmark text
        (1003, insulting()), (1004, line(60)), (1005, None), (1006, ""), (1007, copied), (1008, f"{copied} more"),
    ]
    rows = [(i, text, None, "doc", "row") for i, text in labelled + planted]
    spark.createDataFrame(rows, "doc_id bigint, text string, lang string, fp string, score string").repartition(3) \
        .write.parquet(f"{work}/documents.parquet")
    spark.createDataFrame([(i, int(i % 4 == 0)) for i, _ in labelled], "doc_id bigint, toxic int").write.parquet(f"{work}/labels.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id bigint, text string").write.parquet(f"{work}/benchmark.parquet")

    seen = []

    def noting(stage):
        def run(session, docs, folder):
            seen.append({r.doc_id: r.text for r in docs.select("doc_id", "text").collect()})
            return stage(session, docs, folder)
        return run

    monkeypatch.setattr(corpus_pipeline, "STAGES", [(name, noting(stage)) for name, stage in corpus_pipeline.STAGES])
    result = {r.doc_id: r.n_tokens for r in corpus_pipeline.run(spark, work).collect()}
    start, polite, fresh, single, clean = seen

    gone = set(start) - set(polite)
    assert 1003 in gone and len(gone ^ {1003, *range(0, 600, 4)}) <= 6
    assert set(fresh) == set(polite)
    assert fresh[1000] == start[1000] and fresh[1001] == start[1001].split("\n")[0]
    assert fresh[1007] == copied and fresh[1008] == ""
    # Those without text, or with none left, are copies of each other.
    assert len({1005, 1006, 1008} & set(single)) == 1 and len(set(fresh) - set(single)) == 2
    assert set(single) - set(clean) == {1002}
    assert set(result) == set(clean) and {1000, 1001, 1004} < set(result)
    assert all((result[i] == 0) == (not clean[i]) for i in clean)
