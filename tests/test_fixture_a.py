"""A seven-line log loaded into empty tables, compared with hand-derived results."""

from decimal import Decimal

import pytest

from gigbook import schema
from gigbook.plans import load as ld
from gigbook.plans import reports
from gigbook.plans.jobs import write_reports
from gigbook.sources.log import split_fields
from helpers import TAB, d, log_df

FIELDS = [
    ["14.03.2019", "Nordau", "Halle 1", "Zinc, Amber", "", "12.50", "10", "", "opening night"],
    ["02.11.2019", "Südheim", "Halle 1", "Amber", "", "", "", "", ""],
    ["01.01.2020", "Nordau", "", "", "", "", "", "yyyy", ""],
    ["05.06.2020", "Westfeld/CH", "Depot", '"Moss,Zinc"', "TRUE", "", "", "", ""],
    ["05.06.2020", "Südheim", "?Keller", "Amber, Amber", "yes", "1.005", "", "", ""],
    ["20.08.2018", "Nordau", "Halle 1", "Öl, Moss ", "", "", "", "", ""],
    ["09.02.2022", "Westfeld/CH", "Depot", "Zinc,", "true", "15", "", ""],
]
LINES = [TAB.join(f) for f in FIELDS]

LISTING = """Bisher haben 5 Konzerte stattgefunden:

| Datum | Ort | Venue | Andere Bands | Abgesagt? |
|-------|-----|-------|--------------|-----------|
| **2022** |
| 09.02.2022 | Westfeld/CH | Depot | Zinc | ja |
| **2020** |
| 05.06.2020 | Südheim |  | Amber, Amber |  |
| 05.06.2020 | Westfeld/CH | Depot | Moss, Zinc | ja |
| 2020 | Nordau |  |  |  |
| **2019** |
| 02.11.2019 | Südheim | Halle 1 | Amber |  |
| 14.03.2019 | Nordau | Halle 1 | Zinc, Amber |  |
| **2018** |
| 20.08.2018 | Nordau | Halle 1 | Öl, Moss  |  |

"""


@pytest.fixture
def loaded(spark, work):
    store = ld.new_store(spark, f"{work}/history")
    return ld.load_log(store, split_fields(log_df(spark, LINES)), "fixture-a")


def test_tables(loaded):
    store = loaded.store
    assert sorted(map(tuple, store.table("city").collect())) == [
        (1, "Nordau", "DE"), (2, "Südheim", "DE"), (3, "Westfeld/CH", "DE")]
    assert sorted(map(tuple, store.table("venue").collect())) == [
        (1, "Halle 1", 1), (2, "Halle 1", 2), (3, "?Nordau", 1), (4, "Depot", 3), (5, "?Keller", 2)]
    assert sorted(map(tuple, store.table("band").collect())) == [
        (1, "Zinc"), (2, "Amber"), (3, "Moss"), (4, "Öl"), (5, "Moss ")]
    concerts = sorted(map(tuple, store.table("concert").collect()))
    assert concerts == [
        (1, d("2019-03-14"), "dd.MM.yyyy", 1, [1, 2], False, Decimal("12.50"), Decimal("10.00"), "EUR"),
        (2, d("2019-11-02"), "dd.MM.yyyy", 2, [2], False, None, None, "EUR"),
        (3, d("2020-01-01"), "yyyy", 3, None, False, None, None, "EUR"),
        (4, d("2020-06-05"), "dd.MM.yyyy", 4, [3, 1], True, None, None, "EUR"),
        (5, d("2020-06-05"), "dd.MM.yyyy", 5, [2, 2], False, Decimal("1.01"), None, "EUR"),
        (6, d("2018-08-20"), "dd.MM.yyyy", 1, [4, 5], False, None, None, "EUR"),
        (7, d("2022-02-09"), "dd.MM.yyyy", 4, [1], True, Decimal("15.00"), None, "EUR"),
    ]
    assert loaded.first_error.count() == 0


def test_rankings_and_total(loaded, spark):
    h = ld.history_of(loaded.store)
    assert [tuple(r) for r in reports.top_cities(h).orderBy("rank").collect()] == [
        (1, "Nordau", 3), (2, "Westfeld/CH", 2), (3, "Südheim", 2)]
    assert [tuple(r) for r in reports.top_bands(h).orderBy("rank").collect()] == [
        (1, "Amber", 4), (2, "Zinc", 3), (3, "Öl", 1), (4, "Moss ", 1), (5, "Moss", 1)]
    assert reports.held_count(h).first()[0] == 5


def test_listing_document_is_exact(loaded, spark, work):
    paths = write_reports(ld.history_of(loaded.store), spark, f"{work}/reports")
    with open(paths["listing"], encoding="utf-8") as f:
        assert f.read() == LISTING
    with open(paths["cities"], encoding="utf-8") as f:
        assert f.read() == "| # | Ort | Anzahl |\n|---|---|---|\n| 1 | Nordau | 3 |\n| 2 | Westfeld/CH | 2 |\n| 3 | Südheim | 2 |\n\n"


def test_second_load_doubles_facts_only(loaded, spark):
    again = ld.load_log(loaded.store, split_fields(log_df(spark, LINES)), "fixture-a")
    store = again.store
    assert store.table("city").count() == 3 and store.table("venue").count() == 5 and store.table("band").count() == 5
    assert sorted(r.id for r in store.table("concert").collect()) == list(range(1, 15))
    assert sorted(r.id for r in again.concerts.collect()) == list(range(8, 15))


def test_reset_and_reload_restarts_ids(loaded, spark):
    again = ld.load_log(loaded.store, split_fields(log_df(spark, LINES)), "fixture-a")
    reset = ld.reset_and_reload(again.store, split_fields(log_df(spark, LINES)), "fixture-a")
    assert sorted(r.id for r in reset.store.table("concert").collect()) == list(range(1, 8))
    assert sorted(map(tuple, reset.store.table("band").collect())) == [
        (1, "Zinc"), (2, "Amber"), (3, "Moss"), (4, "Öl"), (5, "Moss ")]


def test_bad_line_stops_the_load(spark, work):
    lines = list(LINES)
    lines[3] = lines[3].replace("05.06.2020", "31.02.2020")
    result = ld.load_log(ld.new_store(spark, f"{work}/h"), split_fields(log_df(spark, lines)), "bad")
    store = result.store
    assert store.table("concert").count() == 3
    assert store.table("city").count() == 2 and store.table("venue").count() == 3 and store.table("band").count() == 2
    assert tuple(result.first_error.first()) == (4, "bad date")


def test_empty_history_listing(spark, work):
    store = ld.new_store(spark, f"{work}/empty")
    lines = reports.listing_lines(ld.history_of(store), spark).orderBy("line_no").collect()
    assert [r.line for r in lines] == ["Bisher haben 0 Konzerte stattgefunden:", "",
                                       schema.LISTING_HEADER, schema.LISTING_RULE, ""]
    assert [r.line_no for r in lines] == [1, 2, 3, 4, 5]
