"""Jobs without reference SQL, checked against brute force or exact values."""

from __future__ import annotations

import bisect
import math
import os
import unicodedata
from collections import defaultdict, deque

import pytest

from gigbook import schema
from gigbook.plans import approx, graphs, jobs, names
from gigbook.plans import load as ld
from gigbook.plans.tables import History, log_fields, table_path
from helpers import d, loose_rows, rows_of, write_folder


def _fold(name: str) -> str:
    return unicodedata.normalize("NFC", name).strip().lower()


def _edits(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def _similar_pairs(venues):
    by_id = {}
    for vid, name, cityid in venues:
        if not name.startswith("?"):
            by_id.setdefault(vid, (name, cityid))
    out = set()
    ids = sorted(by_id)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            (na, ca), (nb, cb) = by_id[a], by_id[b]
            if ca == cb and na != nb and _edits(_fold(na), _fold(nb)) <= 1:
                out.add((ca, a, b, na, nb, _edits(_fold(na), _fold(nb))))
    return sorted(out, key=repr)


def test_similar_venue_names_made_up_rows(spark, work):
    # Made-up venue names covering case, decomposed accents, spaces,
    # one-edit and two-edit variants, other cities and '?' names.
    venues = [
        (1, "Halle 1", 1), (2, "halle 1", 1), (3, "Halle 2", 1), (4, "Halle 12", 1),
        (5, "Café Nord", 1), (6, "Café Nord ", 1), (7, "Cafe Nord", 1), (8, "Halle 1", 2),
        (9, "?Halle 1", 1), (10, "Hall", 1), (11, "Halle 1", 1), (12, "", 1), (13, "a", 1),
    ]
    folder = write_folder(spark, work, venue=[(i, n, c) for i, n, c in venues])
    got = rows_of(names.similar_venue_names_at(spark, folder))
    assert got == rows_of(spark.createDataFrame(_similar_pairs(venues),
                                                "cityid bigint, id_a bigint, id_b bigint, name_a string, "
                                                "name_b string, distance int"))
    assert (1, 1, 2, "Halle 1", "halle 1", 0) in got


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_similar_venue_names_brute_force(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    venues = [(r.id, r.name, r.cityid) for r in History.read(spark, folder).venue.collect()
              if r.id is not None and r.name is not None]
    got = loose_rows(names.similar_venue_names_at(spark, folder).collect())
    assert got == loose_rows(_similar_pairs(venues))


def _bfs(concerts, bands, source):
    known = set(bands)
    adj = defaultdict(set)
    for bill in concerts.values():
        ids = sorted({b for b in (bill or []) if b in known})
        for i, a in enumerate(ids):
            for b in ids[i + 1:]:
                adj[a].add(b)
                adj[b].add(a)
    hops, paths = {source: 0}, {source: 1}
    queue = deque([source])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in hops:
                hops[v], paths[v] = hops[u] + 1, 0
                queue.append(v)
            if hops[v] == hops[u] + 1:
                paths[v] += paths[u]
    return {b: (bands[b], hops[b], paths[b]) for b in hops if b in bands}


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_band_distance_brute_force(spark, data_dir, scale):
    folder = os.path.join(data_dir, scale)
    h = History.read(spark, folder)
    concerts = {r.id: r.otherbands for r in h.concerts().collect()}
    bands = {r.id: r.name for r in h.bands().collect()}
    got = {r.band_id: (r.name, r.hops, r.n_paths) for r in graphs.band_distance_at(spark, folder).collect()}
    source = next(b for b, v in got.items() if v[1] == 0)
    top = graphs.most_mentioned_band(h)
    assert spark.range(1).select(top).first()[0] == source
    assert got == _bfs(concerts, bands, source)


def test_band_distance_chain_and_diamond(spark, work):
    # Bills 1-2, 2-3, 1-4, 4-3 give two shortest paths from 1 to 3; 5 is apart.
    band = [(i, f"b{i}") for i in range(1, 6)]
    concert = [(k, d("2020-01-01"), schema.DEFAULT_DATE_PATTERN, 1, bill, False, None, None,
                schema.DEFAULT_CURRENCY)
               for k, bill in enumerate([[1, 2], [2, 3], [1, 4], [4, 3], [5]], 1)]
    folder = write_folder(spark, work, band=band, concert=concert)
    h = History.read(spark, folder)
    got = rows_of(graphs.band_distance(h, source=1))
    assert got == [(1, "b1", 0, 1), (2, "b2", 1, 1), (3, "b3", 2, 2), (4, "b4", 1, 1)]


def test_approx_distinct_bands_within_five_percent(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    h = History.read(spark, folder)
    exact = defaultdict(set)
    concerts = defaultdict(set)
    for r in h.concert.select("id", "dateofconcert", "otherbands").collect():
        if r.dateofconcert is None:
            continue
        concerts[r.dateofconcert.year].add(r.id)
        exact[r.dateofconcert.year].update(b for b in (r.otherbands or []) if b is not None)
    got = {r.year: (r.n_bands, r.n_concerts) for r in approx.approx_distinct_bands_per_year_at(spark, folder).collect()}
    assert set(got) == set(concerts)
    for year, (n_bands, n_concerts) in got.items():
        assert n_concerts == len({c for c in concerts[year] if c is not None})
        true = len(exact[year])
        assert abs(n_bands - true) <= 0.05 * true, (year, n_bands, true)


def test_approx_price_quantiles_rank_bound(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    prices = defaultdict(list)
    for r in History.read(spark, folder).concerts().collect():
        if r.price_boxoffice is not None and r.dateofconcert is not None:
            prices[r.dateofconcert.year // 10 * 10].append(r.price_boxoffice)
    got = approx.approx_price_quantiles_at(spark, folder).collect()
    assert {r.decade for r in got} == set(prices)
    for r in got:
        values = sorted(prices[r.decade])
        n = len(values)
        assert r.n == n
        for q, est in ((0.25, r.p25), (0.5, r.p50), (0.75, r.p75)):
            assert est in values
            lo, hi = bisect.bisect_left(values, est), bisect.bisect_right(values, est)
            target = math.ceil(q * n)
            assert lo + 1 - 0.01 * n <= target <= hi + 0.01 * n, (r.decade, q, est)


def _tables_after_reset(spark, folder, out):
    store = jobs.history_store(spark, folder)
    result = ld.reset_and_reload(store, log_fields(spark, folder), table_path(folder, "log_lines"))
    for name in schema.HISTORY:
        result.store.table(name).write.parquet(table_path(out, name))
    return out


def test_full_refresh_run_is_reports_of_reloaded_tables(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "odd")
    reloaded = _tables_after_reset(spark, folder, str(tmp_path / "reloaded"))
    want = rows_of(jobs.reports_only_run_at(spark, reloaded))
    assert rows_of(jobs.full_refresh_run_at(spark, folder)) == want
    empty = write_folder(spark, str(tmp_path / "empty"),
                         log=spark.read.parquet(table_path(folder, "log_lines")))
    assert rows_of(jobs.full_refresh_run_at(spark, empty)) == want
