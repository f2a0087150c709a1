"""Streams over several files, written in any order, with a restart."""

import pytest
from pyspark.sql import functions as F

from gigbook.plans import jobs
from gigbook.streaming import log_stream


@pytest.fixture
def deliver(spark, data_dir, work):
    """Adds the lines of a range to the streamed folder as a new file."""
    log = spark.read.parquet(f"{data_dir}/sf0.001/log_lines.parquet")

    def add(start, end):
        log.where(F.col("line_no").between(start, end - 1)).coalesce(1).write.mode("append").parquet(f"{work}/log")
        return f"{work}/log"
    return add


def test_late_lines_do_not_depend_on_file_order(spark, data_dir, work, deliver):
    deliver(400, 900)
    source = deliver(0, 400)
    log_stream.stream_year_totals(spark, source, f"{work}/totals")
    deliver(900, 1 << 40)
    found = log_stream.stream_year_totals(spark, source, f"{work}/totals")
    again = log_stream.stream_year_totals(spark, source, f"{work}/totals")
    want = sorted(map(tuple, log_stream.stream_year_totals_at(spark, f"{data_dir}/sf0.001").collect()))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, again.collect())) == want


def test_load_does_not_depend_on_file_order(spark, data_dir, work, deliver):
    folder = f"{data_dir}/sf0.001"
    deliver(400, 900)
    source = deliver(0, 400)
    log_stream.stream_load_log(spark, source, f"{work}/history", folder)
    deliver(900, 1 << 40)
    found = log_stream.stream_load_log(spark, source, f"{work}/history", folder)
    want = jobs.load_log_at(spark, folder)
    assert sorted(found.collect(), key=lambda r: r.id) == sorted(want.collect(), key=lambda r: r.id)
