"""Line-ups against a brute-force search, and band pairs by hand."""

import random
from collections import defaultdict
from itertools import combinations

import pytest

from gigbook.operators.itemsets import closed_sets
from gigbook.plans import graphs
from gigbook.plans.tables import History
from helpers import d, rows_of, write_folder


def brute_force(baskets, least_size, least_count):
    """Every subset of every basket, kept if no larger one has as many baskets."""
    holders = defaultdict(set)
    for i, (items, _) in enumerate(baskets):
        for size in range(1, len(items) + 1):
            for subset in combinations(sorted(items), size):
                holders[subset].add(i)
    every = {x for items, _ in baskets for x in items}
    out = []
    for subset, held in holders.items():
        closed = all(holders.get(tuple(sorted({*subset, x})), set()) != held for x in every - set(subset))
        if closed and len(subset) >= least_size and len(held) >= least_count:
            days = [baskets[i][1] for i in held]
            out.append((subset, len(held), min(days), max(days)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("seed, least_size, least_count", [(1, 3, 3), (2, 1, 2), (3, 2, 1)])
def test_closed_sets_match_brute_force(spark, seed, least_size, least_count):
    rnd = random.Random(seed)
    baskets = [(rnd.sample(range(8), rnd.randint(0, 7)), rnd.randint(0, 99)) for _ in range(40)]
    rows = spark.createDataFrame([(items, day, day) for items, day in baskets], "items array<bigint>, low int, high int")
    want = brute_force(baskets, least_size, least_count)
    assert want and rows_of(closed_sets(rows, least_size, least_count)) == want


def test_an_item_in_every_basket(spark):
    rows = spark.createDataFrame([([9, 1, 5], 1, 1), ([5, 9], 2, 2), ([9, 5, 2, 1], 3, 3)], "items array<bigint>, low int, high int")
    assert rows_of(closed_sets(rows, 1, 2)) == [((1, 5, 9), 2, 1, 3), ((5, 9), 3, 1, 3)]
    assert closed_sets(rows.limit(0), 1, 1).count() == 0


def test_lineups_and_pairs_count_each_concert_once(spark, work):
    def concert(i, day, bands, canceled=False):
        return (i, d(f"1990-01-0{day}"), "dd.mm.yyyy", 1, bands, canceled, None, None, "EUR")

    # 77 names no band; concert 1 is stored twice.
    concerts = [concert(1, 3, [3, 1, 2, 77]), concert(1, 3, [3, 1, 2, 77]), concert(2, 1, [1, 2, 3, 3, 4], True), concert(3, 9, [2, 77, 3, 1]),
                concert(4, 5, [1, 2]), concert(5, 5, None), concert(6, 5, [])]
    h = History.read(spark, write_folder(spark, work, band=[(1, "b"), (2, "a"), (2, "a"), (3, "b"), (4, "c")], concert=concerts))
    assert rows_of(graphs.frequent_lineups(h)) == [((1, 2, 3), ("b", "a", "b"), 3, "1990-01-01", "1990-01-09")]
    assert rows_of(graphs.band_pairs(h)) == [(1, 2, 4), (1, 3, 3), (1, 4, 1), (2, 3, 3), (2, 4, 1), (3, 4, 1)]
