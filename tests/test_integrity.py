"""Checks of keys and references, on a small history with results worked out by hand."""

import pytest

from gigbook.operators.dimensions import id_per_key
from gigbook.plans import checks, reports
from gigbook.plans.tables import History
from helpers import d, rows_of, write_folder


def concert(i, venue, bands, canceled=False):
    return (i, d("1990-01-01"), "dd.mm.yyyy", venue, bands, canceled, None, None, "EUR")


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    # Made up for the tests.
    return History.read(spark, write_folder(
        spark, str(tmp_path_factory.mktemp("integrity")),
        city=[(1, "Ulm", "DE"), (4, "Ulm", "DE"), (2, "ulm", "DE"), (3, "Bonn", "DE"), (3, "Bonn", "AT")],
        venue=[(1, "Saal", 1), (2, "Saal", 1), (3, "Saal", 4), (4, "?Ulm", 1), (5, "Club", 9), (6, "Bar", None)],
        band=[(1, "Solo"), (1, "Solo"), (2, "Duo"), (7, "Solo"), (None, "Trio")],
        concert=[concert(1, 1, [1, 8, 8]), concert(1, 1, [1, 8, 8]), concert(2, 4, [2, None], True), concert(3, 77, []),
                 concert(4, 5, None), concert(5, None, [9, 8])]))


def test_references_to_nothing(history):
    assert rows_of(checks.orphan_rows(history)) == sorted([
        ("venue_city", 5, 9), ("venue_city", 6, None), ("concert_venue", 3, 77), ("concert_venue", 5, None),
        ("concert_band", 1, 8), ("concert_band", 5, 8), ("concert_band", 5, 9)], key=repr)


def test_ids_on_several_rows(history):
    assert rows_of(checks.duplicate_keys(history)) == sorted([
        ("city", 3, 2, False), ("band", 1, 2, True), ("band", None, 1, True), ("concert", 1, 2, True)], key=repr)


def test_names_under_two_ids_resolve_to_the_highest(history):
    assert rows_of(id_per_key(history.city, ["name"])) == [("Bonn", 3), ("Ulm", 4), ("ulm", 2)]
    assert rows_of(id_per_key(history.venue.where("name = 'Saal'"), ["name", "cityid"])) == [("Saal", 1, 2), ("Saal", 4, 3)]


def test_view_has_a_row_for_each_concert_with_a_place(history):
    assert rows_of(reports.concert_view(history)) == sorted([
        ("1990-01-01", "Ulm", "Saal", (1, 8, 8), ""), ("1990-01-01", "Ulm", "Saal", (1, 8, 8), ""),
        ("1990-01-01", "Ulm", "?Ulm", (2, None), "abgesagt")], key=repr)
