"""Jobs that correct stored rows, on small tables with results worked out by hand."""

import decimal

import pytest
from pyspark.sql import functions as F

from gigbook import schema
from gigbook.plans import changes, jobs, names
from gigbook.plans import load as ld
from gigbook.plans.tables import History
from gigbook.sources.log import split_fields
from gigbook.sources.store import TableStore
from tests.helpers import d, log_df, rows_of, write_folder

# Made up for the tests.
CITIES = [(1, "Ulm", "DE"), (2, "Köln", "DE"), (3, "Ulm", "DE")]
VENUES = [(1, "Saal", 1), (2, "?Köln", 2), (3, "Saal", 3), (4, "Club", 9), (5, "Clubs", 2), (6, "club ", 2), (7, "CLUB", 2)]
BANDS = [(1, "Die Äxte"), (2, "die axte"), (2, "die axte"), (3, "Solo"), (4, "D I E ÄXTE"), (5, "")]


def concert(i, date, venue, bands, canceled=False, price=None):
    return (i, d(date), "dd.MM.yyyy", venue, bands, canceled, price and decimal.Decimal(price), None, "EUR")


CONCERTS = [
    concert(1, "1990-01-01", 1, [1, 3, 1]), concert(2, "1990-01-01", 3, []), concert(2, "1990-01-01", 3, []),
    concert(3, "1990-02-01", 2, [2, 99, 4]), concert(4, "1990-03-01", 4, [3]), concert(5, "1990-04-01", 77, None),
    concert(5, "1990-04-01", 77, None), concert(6, "1990-05-01", 6, None, True, "7.50"),
]


@pytest.fixture
def store(spark, work):
    folder = write_folder(spark, f"{work}/in", city=CITIES, venue=VENUES, band=BANDS, concert=CONCERTS)
    made = ld.new_store(spark, f"{work}/store", folder, changes.ORPHANS)
    # Concerts in several data files, so that only some have to be written anew.
    return made.commit(replace={"concert": made.table("concert").repartitionByRange(4, "id")})


def test_merge_updates_the_last_copy_and_appends_the_rest(spark, store):
    log = log_df(spark, [
        "01.01.1990\tUlm\tSaal\tSolo, Neu\t\t\t\t",      # replaced by the line below
        "01.02.1990\tKöln\t\tdie axte, Andere\ttrue\t\t\t",
        "01.01.1990\tUlm\tSaal\t\t\t\t\t",                # as stored: an empty list is no difference
        "09.09.1999\tBonn\tKeller\tSolo\t\t5\t\tyyyy",
        "09.09.1999\tBonn\tKeller\tSpät\t\t5\t\tyyyy",
        "bad",
        "01.01.2000\tNie\tNie\tNie\t\t\t\t",
    ])
    before = rows_of(store.table("concert").where("id not in (3)"))
    merged = changes.merge_log(store, split_fields(log))
    assert merged.first_error == {"line_no": 6, "error": "too few fields"}
    assert rows_of(merged.changes) == rows_of(spark.createDataFrame([
        ("appended", 7, d("1999-09-09"), "yyyy", 8, [7], False, decimal.Decimal("5.00"), None, "EUR"),
        ("updated", 3, d("1990-02-01"), "dd.MM.yyyy", 2, [2, 6], True, None, None, "EUR"),
    ], merged.changes.schema))
    assert rows_of(merged.store.table("concert").where("id not in (3, 7)")) == before
    new = merged.store.table("band").where("id > 5"), merged.store.table("city").where("id > 3"), merged.store.table("venue").where("id > 7")
    assert [rows_of(t) for t in new] == [[(6, "Andere"), (7, "Spät")], [(4, "Bonn", "DE")], [(8, "Keller", 4)]]
    again = changes.merge_log(TableStore.open(spark, store.root), split_fields(log))
    assert again.changes.count() == 0 and again.store.table("concert").count() == len(CONCERTS) + 1


def test_merge_rewrites_only_files_with_a_match(spark, store):
    files = set(store.table("concert").inputFiles())
    log = log_df(spark, ["01.02.1990\tKöln\t\t\ttrue\t\t\t"])
    after = set(changes.merge_log(store, split_fields(log)).store.table("concert").inputFiles())
    assert len(files) > 1 and len(files & after) == len(files) - 1


def test_band_spellings_become_one(spark, store):
    new, merged = changes.merge_band_aliases(store)
    assert rows_of(merged) == [(1, "Die Äxte", 4, BANDS[4][1], 2), (2, "die axte", 4, BANDS[4][1], 1)]
    assert rows_of(new.table("band")) == [(3, "Solo"), (4, BANDS[4][1]), (5, "")]
    lists = {r.id: r.otherbands for r in new.table("concert").collect()}
    assert lists == {1: [4, 3, 4], 2: [], 3: [4, 99, 4], 4: [3], 5: None, 6: None}
    assert new.table("concert").count() == len(CONCERTS)
    assert changes.merge_band_aliases(new)[1].count() == 0


def test_orphans_leave_with_all_they_take_along(spark, store):
    new, gone = changes.quarantine_orphans(store)
    assert rows_of(gone) == [("concert", 4, 4, 1), ("concert", 5, 77, 2), ("venue", 4, 9, 1)]
    assert new.table("concert").count() == len(CONCERTS) - 3 and new.table("venue").count() == len(VENUES) - 1
    assert new.table("concert_orphans").count() == 3 and rows_of(new.table("venue_orphans")) == [(4, "Club", 9)]
    assert changes.quarantine_orphans(new)[1].count() == 0


def test_a_stop_before_the_commit_changes_nothing(spark, store, monkeypatch):
    before = {n: rows_of(store.table(n)) for n in schema.HISTORY}

    def stop(*_):
        raise RuntimeError("stopped")
    for job in (changes.quarantine_orphans, changes.merge_band_aliases):
        with monkeypatch.context() as m:
            m.setattr(TableStore, "_commit", stop)
            with pytest.raises(RuntimeError, match="stopped"):
                job(store)
        now = TableStore.open(spark, store.root)
        assert {n: rows_of(now.table(n)) for n in schema.HISTORY} == before


def test_venue_groups_keep_the_highest_id(store):
    h = ld.history_of(store)
    plan, moves = names.venue_merges(h)
    # "Clubs", "club " and "CLUB" in one city; the same names elsewhere don't count.
    assert rows_of(plan) == [(5, "Clubs", 2, 7, "CLUB", 0), (6, "club ", 2, 7, "CLUB", 1)]
    assert rows_of(moves) == [(6, 6, 7)]


def test_exported_log_loads_back(spark, store, work):
    lines = jobs.export_log(ld.history_of(store), f"{work}/concerts.csv")
    assert rows_of(lines)[:3] == [
        (1, "01.01.1990\tUlm\tSaal\tDie Äxte, Solo, Die Äxte\t\t\t\t\t"), (2, "01.01.1990\tUlm\tSaal\t\t\t\t\t\t"),
        (3, f"01.02.1990\tKöln\t\tdie axte, {BANDS[4][1]}\t\t\t\t\t")]
    with open(f"{work}/concerts.csv", encoding="utf-8", newline="") as f:
        assert f.read().split("\n")[:-1] == [line for _, line in rows_of(lines)]


def test_exported_log_gives_the_same_content(spark, data_dir, work):
    """Exported and loaded into empty tables, the concerts show the same values."""
    first = jobs.load_log_text(ld.new_store(spark, f"{work}/a"), _text(spark, data_dir, work)).store
    jobs.export_log(ld.history_of(first), f"{work}/concerts.csv")
    second = jobs.load_log_text(ld.new_store(spark, f"{work}/b"), f"{work}/concerts.csv").store
    assert first.table("concert").count() > 500
    for name in schema.HISTORY:
        assert rows_of(second.table(name)) == rows_of(first.table(name))


def _text(spark, data_dir, work):
    rows = spark.read.parquet(f"{data_dir}/sf0.001/log_lines.parquet").orderBy("line_no").limit(1500).collect()
    with open(f"{work}/log.csv", "w", encoding="utf-8", newline="") as f:
        f.writelines(r.line + "\n" for r in rows if '"' not in r.line)
    return f"{work}/log.csv"


def test_countries_come_from_the_names(spark, work):
    cities = [(1, "Ulm", "DE"), (2, "Wien/AT", "DE"), (3, "Graz//at  ", "DE"), (4, "Ort/CHE", "DE"), (5, "Bern/CH/x", "DE"), (6, "Lyon/fr", "FR"), (7, "/é1", "DE")]
    venues = [(1, "Saal", 1), (2, "Saal", 2), (3, "Saal", 3), (4, "Saal", 99)]
    concerts = [concert(1, "1990-01-01", 2, []), concert(1, "1990-01-01", 2, []), concert(2, "1990-01-01", 3, [], True),
                concert(3, "1990-01-01", 1, []), concert(4, "1990-01-01", 4, []), concert(5, "1990-01-01", 98, [])]
    made = ld.new_store(spark, f"{work}/store", write_folder(spark, f"{work}/in", city=cities, venue=venues, concert=concerts))
    new = changes.set_countries(made)
    assert [r[2] for r in rows_of(new.table("city"))] == ["DE", "AT", "AT", "DE", "DE", "FR", "DE"]
    assert [r[:2] for r in rows_of(new.table("city"))] == [c[:2] for c in cities]
    assert rows_of(changes.count_countries(ld.history_of(new))) == [("AT", 2, 2, 1), ("DE", 4, 1, 1), ("FR", 1, 0, 0)]
    assert changes.set_countries(new).version == new.version
