"""Reports brought up to date after loads equal reports made anew."""

from gigbook import schema
from gigbook.plans import jobs, kept_reports
from gigbook.plans import load as ld
from gigbook.plans import reports
from gigbook.plans.tables import History
from gigbook.sources.log import split_fields
from tests.helpers import d, log_df, rows_of, write_folder

# Made up for the test: concert 2 has a venue, and concert 3 a band, that only a load creates.
CONCERTS = [(1, d("1990-01-01"), "dd.MM.yyyy", 1, [1], False, None, None, "EUR"), (2, d("1991-01-01"), "yyyy", 2, None, True, None, None, "EUR"),
            (3, d("1992-01-01"), "dd.MM.yyyy", 1, [2, 1, 3], False, None, None, "EUR")]


def update(spark, store, kept, lines, name):
    loaded = ld.load_log(store, split_fields(log_df(spark, lines)), name)
    kept, paths = kept_reports.update_reports(kept, ld.history_of(loaded.store), loaded.concerts, loaded.store.version)
    anew = jobs.write_reports(ld.history_of(loaded.store), spark, f"{loaded.store.root}/reports-{name}")
    found = rows_of(jobs.read_reports(spark, paths))
    assert found == rows_of(jobs.read_reports(spark, anew))
    return loaded.store, kept, found


def test_each_load_updates_the_documents(spark, work):
    folder = write_folder(spark, f"{work}/in", city=[(1, "Ulm", "DE")], venue=[(1, "Saal", 1)], band=[(1, "Eins")], concert=CONCERTS)
    store = ld.new_store(spark, f"{work}/store", folder)
    kept = kept_reports.start_reports(store, f"{work}/kept")
    assert kept.table("waiting").count() == 2

    store, kept, found = update(spark, store, kept, ["01.01.1991\tUlm\tHof\tZwei\t\t\t\t", "05.05.1980\tBonn\t\tEins\ttrue\t\t\t"], "one")
    lines = [line for document, _, line in found if document == "listing"]
    assert "| 1991 | Ulm | Hof |  | ja |" in lines            # listed now that its venue is there
    assert any("Zwei, Eins" in line for line in lines)
    assert kept.table("waiting").count() == 1                 # band 3 is still unknown

    store, kept, before = update(spark, store, kept, ["bad"], "two")
    assert before == found
    store, kept, after = update(spark, store, kept, ["01.01.1990\tUlm\tSaal\tDrei\t\t\t\t"] * 25, "three")
    assert kept.table("waiting").count() == 0 and ("bands", 3, "| 1 | Drei | 26 |") in after


def test_same_as_anew_on_a_larger_history(spark, data_dir):
    folder = f"{data_dir}/odd"
    store = jobs.history_store(spark, folder)
    loaded = ld.load_log(store, split_fields(jobs.log_lines(spark, folder)), "log")
    anew = jobs.write_reports(ld.history_of(loaded.store), spark, f"{loaded.store.root}/reports")
    assert rows_of(kept_reports.incremental_reports_at(spark, folder)) == rows_of(jobs.read_reports(spark, anew))


def test_an_update_reads_no_stored_concert(spark, data_dir, monkeypatch):
    """Without the concert table's files, only appended rows can be read."""
    store = jobs.history_store(spark, f"{data_dir}/sf0.001")
    kept = kept_reports.start_reports(store, f"{store.root}/kept")
    loaded = ld.load_log(store, split_fields(jobs.log_lines(spark, f"{data_dir}/sf0.001")), "log")
    h = ld.history_of(loaded.store)
    h.concert = None
    _, paths = kept_reports.update_reports(kept, h, loaded.concerts, loaded.store.version)
    assert set(paths) == set(jobs.DOCUMENTS) and schema.LISTING_HEADER in [r.line for r in jobs.read_reports(spark, paths).collect()]


def test_the_listing_sorts_its_rows_in_one_shuffle(spark, work):
    """The rows' text goes through the final sort only; what finds the headings carries dates, ids and year labels."""
    folder = write_folder(spark, f"{work}/in", city=[(1, "Ulm", "DE")], venue=[(1, "Saal", 1)], band=[(1, "Eins")], concert=CONCERTS)
    lines = reports.listing_document(History.read(spark, folder))
    plan = lines.orderBy(*[c for c in lines.columns if c != "line"])._jdf.queryExecution().optimizedPlan().toString()
    assert "Join" not in plan.partition("Window")[0]
    assert [r.line for r in lines.orderBy(*[c for c in lines.columns if c != "line"]).collect()][4:] == [
        "| **1992** |", "| 01.01.1992 | Ulm | Saal | null, Eins, null |  |", "| **1990** |", "| 01.01.1990 | Ulm | Saal | Eins |  |", ""]
