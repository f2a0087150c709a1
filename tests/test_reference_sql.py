"""Every job with reference SQL returns what its SQL computes in DuckDB.

Runs on the small folder with nulls, repeated rows and repeated keys, and
on the smallest scale of the regular tables.
"""

from __future__ import annotations

import os

import pytest

from gigbook.plans import approx, checks, cleaning, graphs, jobs, names, stats, views
from gigbook.plans.sql import names as sql_names
from gigbook.plans.sql import reference_sql
from gigbook.streaming import log_stream
from helpers import duck_folder, loose_rows

MODULES = (cleaning, views, jobs, checks, stats, names, graphs, approx, log_stream)


def job_of(name: str):
    for module in MODULES:
        job = getattr(module, f"{name}_at", None)
        if job is not None:
            return job
    raise LookupError(name)


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


@pytest.mark.parametrize("name", sql_names())
def test_job_matches_reference_sql(spark, folder, name):
    want = duck_folder(folder).execute(reference_sql(name))
    want_columns = [d[0] for d in want.description]
    want_rows = loose_rows(want.fetchall())
    got = job_of(name)(spark, folder)
    assert got.columns == want_columns
    assert loose_rows(got.collect()) == want_rows
