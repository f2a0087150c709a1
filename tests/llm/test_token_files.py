import random
import zlib

import numpy as np
from tokenizers import Tokenizer

from gigbook.llm import token_files

MODEL = token_files.tokenizer_file()


def plain(text):
    tokenizer = Tokenizer.from_str(MODEL)
    tokenizer.encode_special_tokens = True
    return [*tokenizer.encode(text, add_special_tokens=False).ids, 0]


def test_grammar_round_trip_and_ranges():
    rng = np.random.default_rng(3)
    for ids in (np.zeros(5000), rng.integers(0, 12, 30_000), np.tile(np.arange(7), 900), rng.integers(0, 50_000, 400), np.ones(1)):
        ids = ids.astype(np.uint32)
        rules, lengths, symbols = token_files.compress(ids, 50_257)
        reader = token_files.Reader(50_257, rules, lengths, symbols)
        assert [len(reader.expand(50_257 + i)) // 4 for i in range(len(rules))] == lengths.tolist()
        assert (reader.read(0, len(ids)) == ids).all()
        for _ in range(50):
            a, b = sorted(rng.integers(0, len(ids) + 1, 2).tolist())
            assert a == b or (reader.read(a, b) == ids[a:b]).all()
    assert len(token_files.compress(np.zeros(5000, np.uint32), 50_257)[2]) < 200


def test_files_hold_all_ids_in_order(spark, documents, tmp_path, monkeypatch):
    rnd = random.Random(1)
    rows = [(i * 3, "".join(rnd.choice("the <|endoftext|> a\n  é1") for _ in range(rnd.randint(0, 300)))) for i in range(200)]
    rows += [(1000, "the <|endoftext|> end"), (1001, None)]
    token_files.write_token_files(documents(rows), str(tmp_path / "ids"), MODEL)
    found = {r.doc_id: tuple(r) for r in token_files.read_token_files(spark, str(tmp_path / "ids")).collect()}
    start = 0
    for i, text in rows:
        ids = plain(text or "")
        assert found[i] == (i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_odd_and_empty(spark, odd, empty, tmp_path):
    token_files.write_token_files(odd, str(tmp_path / "odd"), MODEL)
    found = sorted(token_files.read_token_files(spark, str(tmp_path / "odd")).collect(), key=lambda r: r.start)
    assert [r.doc_id for r in found] == [None, None, 1, 2, 3, 4, 5, 6, 6, 6, 7, 8]
    assert [r.start for r in found] == [0, *np.cumsum([r.n_tokens for r in found])[:-1]]
    token_files.write_token_files(empty, str(tmp_path / "none"), MODEL)
    assert token_files.read_token_files(spark, str(tmp_path / "none")).count() == 0
