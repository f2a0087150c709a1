import hashlib

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from gigbook.llm import byte_bpe

DATA = byte_bpe.vocabulary()
RANKS = byte_bpe.read_ranks(DATA)
CODER = byte_bpe.Coder(RANKS)
OTHER = tiktoken.Encoding("other", pat_str=byte_bpe.PATTERN, mergeable_ranks=RANKS, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.text() | st.text("ab the'sl \n\t1²é_!") | st.text("aA ", min_size=50))
def test_same_ids_as_another_encoder(text):
    ids = CODER.encode(text)
    assert ids.tolist() == OTHER.encode_ordinary(text)
    assert CODER.decode(ids) == text.encode()


@settings(max_examples=100, deadline=None)
@given(st.binary(max_size=40), st.binary(max_size=8), st.data())
def test_edits_only_fill_the_rest(data, new, draw):
    table = CODER.table
    start = draw.draw(st.integers(0, len(data)))
    end = draw.draw(st.integers(start, len(data)))
    changed, last = table.replace(data, table.fill(data), start, end, new)
    assert changed == data[:start] + new + data[end:]
    assert last == table.fill(changed)
    longer = table.fill(changed + new, last[:])
    assert longer == table.fill(changed + new)


def test_digests(odd, empty):
    for r in byte_bpe.digest_tokens(odd.where("doc_id = 5 or doc_id = 1"), DATA).collect():
        text = "a b c d e f " * 3000 if r.doc_id == 5 else ""
        ids = OTHER.encode_ordinary(text)
        packed = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(packed).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert byte_bpe.digest_tokens(odd, DATA).count() == 12
    assert byte_bpe.digest_tokens(empty, DATA).count() == 0


def test_columns_round_trip(odd):
    back = odd.select("text", byte_bpe.decoded(byte_bpe.encoded(odd.text, DATA), DATA).alias("back")).collect()
    assert all(r.back == (r.text or "").encode() for r in back)


def test_a_missing_byte_is_an_error():
    with pytest.raises(ValueError):
        byte_bpe.PrefixTable({b"a": 0}).encode(b"ab")


def test_what_is_in_use_stays_remembered():
    found = []
    kept = byte_bpe.Kept(lambda key: found.append(key) or key, 10)
    for i in range(100):
        assert kept["often"] == "often" and kept[i] == i
        assert len(kept) + len(kept.older) <= 20
    assert found.count("often") == 1
