import zlib
from collections import Counter, defaultdict

import numpy as np
import xxhash

from gigbook.llm import sharding


def test_new_shard_takes_its_share_and_nothing_else_moves():
    keys = np.random.default_rng(1).integers(-2**63, 2**63 - 1, 20_000)
    before, after = sharding.jump_hash(keys, 40), sharding.jump_hash(keys, 41)
    moved = before != after
    assert set(after[moved]) == {40}
    assert 0.7 / 41 < moved.mean() < 1.3 / 41
    assert max(Counter(before.tolist()).values()) < 1.3 * 20_000 / 40


def test_jump_hash_of_known_keys():
    # Values from the published algorithm.
    assert sharding.jump_hash(np.array([0, 1, 2, 3]), 1).tolist() == [0, 0, 0, 0]
    assert sharding.jump_hash(np.array([10863919174838991]), 11).tolist() == [6]
    assert sharding.jump_hash(np.array([2016238256797177309]), 11).tolist() == [3]


def one_by_one(key, shards):
    """The published loop for a single key."""
    at, jump = 0, 0
    while jump < shards:
        at = jump
        key = (key * 2862933555777941757 + 1) % 2**64
        jump = int((at + 1) * (2**31 / ((key >> 33) + 1)))
    return at


def test_every_row_against_a_plain_loop(documents):
    texts = {i: "é\U0001f600 text "[:i % 9] * i for i in range(-150, 150)}
    rows = sharding.shard_documents(documents(list(texts.items())), 7).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text, key = texts[r.doc_id].encode(), xxhash.xxh64_intdigest(r.doc_id.to_bytes(8, "little", signed=True), seed=42)
        assert (r["size"], r.text_crc32) == (len(text) + 16, zlib.crc32(text))
        assert (r.shard, r.grown_shard) == (one_by_one(key, 7), one_by_one(key, 8))


def test_slots_have_no_gaps(odd):
    rows = sharding.shard_documents(odd, 3).collect()
    assert len(rows) == 12
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
        assert r.grown_shard in (r.shard, 3)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert {r["size"] for r in rows if r.doc_id == 1} == {16}
    assert len({r.shard for r in rows if r.doc_id == 6}) == 1


def test_empty_table(empty):
    assert sharding.shard_documents(empty).count() == 0
