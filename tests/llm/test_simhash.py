import random

import xxhash

from gigbook.llm import simhash


def plain(text):
    words = "".join(c.lower() if c < "\x80" else c for c in text or "").encode().split()
    if not words:
        return 0
    shingles = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, bits):
    group = dict(zip(prints, prints))
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (a ^ b).bit_count() <= bits and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return group


def test_fingerprints(odd):
    for r in odd.select("text", simhash.fingerprint(odd.text).alias("h")).collect():
        assert r.h % (1 << 64) == plain(r.text)


def test_links_join_what_all_pairs_join(spark):
    rnd = random.Random(3)
    prints = {rnd.getrandbits(64) for _ in range(40)}
    for _ in range(150):
        prints.add(rnd.choice(sorted(prints)) ^ (1 << rnd.randrange(64)) ^ (1 << rnd.randrange(64)) * rnd.randint(0, 1))
    signed = {p - (1 << 64) if p >> 63 else p for p in prints}
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in signed], "fp bigint"), 2).collect()
    wanted = components(prints, 2)
    group = {p: p for p in prints}
    for _ in range(len(prints)):
        for r in links:
            a, b = r.src % (1 << 64), r.dst % (1 << 64)
            group[a] = group[b] = min(group[a], group[b])
    assert group == wanted


def test_groups_and_what_stays(documents):
    text = "the quick brown fox jumps over the lazy dog and runs away from it"
    docs = documents([(3, text), (2, text.upper()), (9, text), (9, text), (5, "quite another text of some words"),
                      (None, text), (7, None), (8, " "), (None, "only without an id")])
    found = {(r.doc_id, r.component_id) for r in simhash.simhash_groups(docs).collect()}
    assert found == {(3, 2), (2, 2), (9, 2), (None, 2), (5, 5), (7, 7), (8, 7), (None, None)}
    kept = simhash.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [
        (0, "only without an id"), (2, text.upper()), (5, "quite another text of some words"), (7, None)]


def test_odd_and_empty(odd, empty):
    assert simhash.simhash_groups(odd).count() == 12
    assert simhash.simhash_groups(empty).count() == simhash.drop_near_copies(empty).count() == 0
