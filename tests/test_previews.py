"""What a load would change, and taking a load back, with results worked out by hand."""

import decimal
import os

import pytest

from gigbook import schema
from gigbook.operators.similarity import one_edit_matches
from gigbook.plans import load as ld
from gigbook.plans import previews
from gigbook.plans.names import similar_venue_names
from gigbook.plans.tables import History, log_fields
from gigbook.sources.log import split_fields
from helpers import d, log_df, rows_of, write_folder

# Made up for the tests.
CITIES = [(1, "Ulm", "DE"), (2, "Ulm", "DE"), (3, "Köln", "DE")]
VENUES = [(1, "Saal", 1), (2, "Keller", 2), (3, "?Ulm", 2), (4, "Club", 99), (5, "keller ", 2)]
BANDS = [(1, "Solo"), (1, "Solo"), (2, "Duo"), (3, "A")]


def concert(i, date, venue, bands, canceled=False, price=None):
    return (i, d(date), "dd.mm.yyyy", venue, bands, canceled, price and decimal.Decimal(price), None, "EUR")


@pytest.fixture
def history(spark, work):
    rows = [concert(1, "1990-01-01", 1, [1, 2]), concert(1, "1990-01-01", 1, [1, 2]), concert(2, "1990-01-01", 1, [1, 2]),
            concert(3, "1990-01-02", 2, []), concert(4, "1990-01-03", 4, [1, 77]), concert(5, "1990-01-04", 98, None, True, "5"),
            concert(6, "1990-01-05", 3, [2])]
    return History.read(spark, write_folder(spark, f"{work}/in", city=CITIES, venue=VENUES, band=BANDS, concert=rows))


def test_reload_diff_counts_contents(spark, history):
    log = log_df(spark, [
        "02.01.1990\tUlm\tKeller\t\t\t\t\tdd.mm.yyyy\t",          # as stored
        "01.01.1990\tUlm\tSaal\tSolo, Duo\t\t\t\tdd.mm.yyyy\t",   # stored twice, now once
        "03.01.1990\tUlm\tNeu\tDuo, Solo\t\t7.5\t\tdd.mm.yyyy\t",
        "bad",
        "05.01.1990\tUlm\t\tDuo\t\t\t\tdd.mm.yyyy\t",             # stored, but out of a reload's reach
    ])
    diff, stop = previews.reload_diff(history, split_fields(log))
    assert stop == {"line_no": 4, "error": "too few fields"}
    at = "dd.mm.yyyy"
    assert rows_of(diff) == sorted([
        ("1990-01-01", at, "Ulm", "Saal", ("Solo", "Duo"), False, None, None, 2, 1),
        ("1990-01-03", at, None, "Club", ("Solo", None), False, None, None, 1, 0),
        ("1990-01-03", at, "Ulm", "Neu", ("Duo", "Solo"), False, "7.50", None, 0, 1),
        ("1990-01-04", at, None, None, None, True, "5.00", None, 1, 0),
        ("1990-01-05", at, "Ulm", "?Ulm", ("Duo",), False, None, None, 1, 0),
    ], key=repr)


def test_a_reloaded_log_differs_in_nothing(spark, data_dir, work):
    fields = log_fields(spark, os.path.join(data_dir, "sf0.001"))
    loaded = ld.load_log(ld.new_store(spark, f"{work}/store"), fields, "log").store
    assert loaded.table("concert").count() > 100
    assert previews.reload_diff(ld.history_of(loaded), fields)[0].count() == 0


def test_misspelt_names(spark, history):
    log = log_df(spark, [
        "01.01.1990\tUlm\tKelle\tSolo, Sol, Sol\t\t\t\t\t",
        "bad",
        "01.01.1990\tulm\tSaal\tTrio, Sol, duo\t\t\t\t\t",
        "01.01.1990\tUlm\tSaall\t\t\t\t\t\t",                     # that hall is in the other Ulm
        "01.01.1990\tKöln\tKeller\tB\t\t\t\t\t",
        "01.01.1990\tKoln\t\tAB\t\t\t\t\t",
    ])
    assert rows_of(previews.suggest_names(history, split_fields(log))) == sorted([
        ("venue", 2, "Kelle", "Keller", 1, 1, 1), ("venue", 2, "Kelle", "keller ", 1, 1, 1),
        ("band", None, "Sol", "Solo", 1, 2, 1), ("band", None, "duo", "Duo", 0, 1, 3),
        ("band", None, "B", "A", 1, 1, 5), ("band", None, "AB", "A", 1, 1, 6),
        ("city", None, "ulm", "Ulm", 0, 1, 3), ("city", None, "Koln", "Köln", 1, 1, 6),
    ], key=repr)


def test_names_are_not_broadcast(spark, history):
    """The driver would have to hold them, and each has a row for every character when they are compared."""
    log = split_fields(log_df(spark, ["01.01.1990\tUlm\tKelle\tSol\t\t\t\t\t"]))
    names = spark.createDataFrame([(1, "Keller"), (1, "Kelle")], "block int, name string")
    for found in (previews.suggest_names(history, log), one_edit_matches(names, names, "name", ["block"]), similar_venue_names(history)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()


FIRST = ["01.01.1990\tUlm\tSaal\tSolo, Neu\t\t\t\t\t", "02.01.1990\tBonn\tHalle\tNeu, Eins\t\t\t\t\t", "03.01.1990\tTrier\tTor\tEins\t\t\t\t\t"]
SECOND = ["04.01.1990\tBonn\tHalle\tNeu, Zwei\t\t\t\t\t", "05.01.1990\tTrier\tBad\tZwei\t\t\t\t\t"]


def tables(store):
    return {name: rows_of(store.table(name)) for name in schema.HISTORY}


def test_undo_keeps_what_a_later_load_needs(spark, history, work):
    start = ld.new_store(spark, f"{work}/store", f"{work}/in")
    before = tables(start)
    first = ld.load_log(start, split_fields(log_df(spark, FIRST)), "first")
    second = ld.load_log(first.store, split_fields(log_df(spark, SECOND)), "second")
    both = tables(second.store)
    undone, removed = ld.undo_load(second.store, first.load_id)
    gone = [("band", 5), ("concert", 7), ("concert", 8), ("concert", 9), ("venue", 6), ("venue", 8)]   # Eins, three concerts, Saal, Tor
    assert rows_of(removed) == gone
    assert tables(undone) == {name: [r for r in rows if (name, r[0]) not in gone] for name, rows in both.items()}
    again, nothing = ld.undo_load(undone, first.load_id)
    assert nothing.count() == 0 and again.version == undone.version
    # Without the second load, nothing needs what the first had to leave.
    empty = ld.undo_load(undone, second.load_id)[0]
    assert tables(empty) == before
    # A load taken back has to be run anew, not resumed.
    assert ld.resume_load(empty, split_fields(log_df(spark, FIRST)), "first").concerts.count() == 3


def test_undo_after_a_load_of_nothing_and_after_a_stop(spark, history, work, monkeypatch):
    start = ld.new_store(spark, f"{work}/store", f"{work}/in")
    before = tables(start)
    first = ld.load_log(start, split_fields(log_df(spark, FIRST)), "first")
    store = ld.load_log(first.store, split_fields(log_df(spark, ["bad"])), "second").store
    loaded = tables(store)
    with monkeypatch.context() as m:
        m.setattr(type(store), "_commit", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            ld.undo_load(store, first.load_id)
    store = type(store).open(spark, store.root)
    assert tables(store) == loaded
    assert tables(ld.undo_load(store, first.load_id)[0]) == before


def test_undo_of_rewritten_tables_is_refused(spark, history, work):
    first = ld.load_log(ld.new_store(spark, f"{work}/store", f"{work}/in"), split_fields(log_df(spark, FIRST)), "first")
    with pytest.raises(ValueError, match="rewritten"):
        ld.undo_load(ld.clear_tables(first.store), first.load_id)
