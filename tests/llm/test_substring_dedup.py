import hashlib
import random

from gigbook.llm.substring_dedup import repeated_passages

RND = random.Random(8)


def words(n):
    return [f"w{RND.randrange(5000)}" for _ in range(n)]


def brute(rows):
    first = {}
    split = [(i, (t or "").encode().split()) for i, t in rows]
    for i, w in split:
        for at in range(len(w) - 49):
            key = tuple(w[at:at + 50])
            first[key] = min(first.get(key, i), i)
    out = set()
    for i, w in split:
        gone = {p for at in range(len(w) - 49) if first[tuple(w[at:at + 50])] < i for p in range(at, at + 50)}
        kept = [x for p, x in enumerate(w) if p not in gone]
        out.add((i, len(w), len(gone), hashlib.sha256(b" ".join(kept)).hexdigest()))
    return out


def test_same_as_comparing_all_windows(documents):
    shared = [words(n) for n in (49, 50, 51, 80, 200)]
    rows = []
    for i in range(80):
        parts = [words(RND.randint(0, 60))]
        for _ in range(RND.randint(0, 3)):
            passage = RND.choice(shared)
            cut = RND.choice([0, 0, 10])
            parts += [passage[cut:], words(RND.choice([0, 0, 3, 40]))]
        rows.append((i, " \n".join(w for p in parts for w in p)))
    rows += [(100 + i, rows[i][1]) for i in range(10)]  # copies
    rows += [(200, "x " * 300), (201, "x " * 120), (202, rows[0][1] + " more")]
    RND.shuffle(rows)
    found = repeated_passages(documents(rows)).collect()
    assert {(r.doc_id, r.n_words, r.n_removed, r.kept_sha256) for r in found} == brute(rows)
    assert all(sum(s.end - s.start for s in r.spans) == r.n_removed for r in found)


def test_odd_and_empty(odd, empty, documents):
    found = repeated_passages(odd).collect()
    assert len(found) == 12 and all(r.n_removed == 0 for r in found)
    assert repeated_passages(empty).count() == 0
    text = " ".join(words(60))
    found = repeated_passages(documents([(None, text), (3, text), (3, text), (3, text + " end")])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in found) == [(0, 60), (3, 0), (3, 0), (3, 0)]
