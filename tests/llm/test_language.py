"""Language identification: accuracy on held-out ids, back-off to n-grams, and odd input."""

import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from gigbook.llm import language


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = language.predict_language(docs, language.train(docs, sample=150)).join(docs.select("doc_id", "lang"), "doc_id")
    rows = found.collect()
    assert len(rows) == docs.count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    unseen = [r for r in rows if r.held_out]
    assert np.mean([r.lang == r.lang_pred for r in unseen]) > 0.98


def test_labels_of_held_out_rows_play_no_part(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")
    changed = docs.withColumn("lang", F.when(language.held_out(F.col("doc_id")), F.lit("xx")).otherwise(F.col("lang")))
    a, b = (language.predict_language(docs, language.train(d)).orderBy("doc_id").collect() for d in (docs, changed))
    assert a == b


@pytest.fixture(scope="module")
def model():
    # "haus" is known in de, "house" in en; of other words only n-grams are.
    keys = ["0haus", "0house", "3<ha", "3<ho", "1u", "2us"]
    return language.Languages(["de", "en"], keys, np.array([[9, 0], [0, 9], [5, 1], [1, 5], [4, 4], [6, 3]], float))


def test_known_words_vote_before_their_pieces(model):
    assert model.judge("haus")[0] == "de" and model.judge("HOUSE house, haus")[0] == "en"
    assert np.array_equal(model.vote("haus"), model.votes[0])


def test_unseen_words_back_off_to_the_longest_known_pieces(model):
    assert np.array_equal(model.vote("hof"), model.votes[3])
    assert np.array_equal(model.vote("bus"), model.votes[5])
    assert np.array_equal(model.vote("u"), model.votes[4])
    assert not model.vote("xyz").any()


def test_a_full_memory_changes_nothing(model, monkeypatch):
    monkeypatch.setattr(language, "CHUNK", 3)
    small = language.Languages(model.names, list(model.place), np.exp(model.votes.astype(float)) * 40)
    small.room = 6
    text = "haus house bus hof maus uhu " * 5
    monkeypatch.setattr(language, "CHUNK", 2)
    first = small.judge(text)
    small.room, small.seen, small.table = 10_000, {}, small.table[:0]
    assert first == small.judge(text)


def test_odd_and_empty_tables(spark, odd, empty, model):
    found = {r.doc_id: r for r in language.predict_language(odd, model).where("doc_id is not null").collect()}
    assert [found[i].lang_pred for i in (1, 2, 3, 8)] == ["und"] * 4 and found[1].score == 0
    assert 0 < found[4].score <= 1
    assert language.predict_language(empty, model).collect() == []
    nothing = language.train(empty.withColumn("lang", F.lit("de")))
    assert nothing.judge("any words") == ("und", 0.0)
