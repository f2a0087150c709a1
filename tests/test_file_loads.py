"""Logs that come as several files: as text, and as a stream with late files and a restart."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from gigbook import schema
from gigbook.plans import jobs
from gigbook.plans import load as ld
from gigbook.sources.log import LISTING, LISTING_TASKS, read_text_lines, split_fields
from gigbook.sources.store import TableStore
from gigbook.streaming import file_stream
from tests.helpers import log_df, rows_of


@pytest.fixture(scope="module")
def lines(spark, data_dir):
    return [r.line for r in spark.read.parquet(f"{data_dir}/sf0.001/log_lines.parquet").orderBy("line_no").collect()]


def tables(store):
    return {name: rows_of(store.table(name)) for name in schema.HISTORY}


def write_files(folder, parts):
    folder.mkdir()
    for i, part in enumerate(parts):
        (folder / f"{i:03}.csv").write_bytes("".join(part).encode())
    return str(folder)


def test_line_ends_and_numbers(spark, tmp_path):
    source = write_files(tmp_path / "log", [["a\r\nb\r", "c\n\n"], [], ["\r\n", "d"]])
    found = read_text_lines(spark, source, any_end=True)
    assert [(r.line_no, r.line) for r in found.orderBy("line_no").collect()] == [(1, "a"), (2, "b"), (3, "c"), (4, ""), (5, ""), (6, "d")]


def test_line_numbers_across_splits(spark, tmp_path):
    rows = [f"line {i}" + "x" * (i % 50) for i in range(3000)]
    source = write_files(tmp_path / "log", [[r + random.Random(i).choice(["\n", "\r\n"]) for i, r in enumerate(rows)]])
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 7001)
    try:
        found = read_text_lines(spark, source, any_end=True)
        assert found.rdd.getNumPartitions() > 5
        assert [tuple(r) for r in found.select("line_no", "line").orderBy("line_no").collect()] == list(enumerate(rows, 1))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)


def test_text_files_load_like_one_log(spark, data_dir, tmp_path, lines):
    want = ld.load_log(ld.new_store(spark, f"{tmp_path}/want", f"{data_dir}/sf0.001"), split_fields(log_df(spark, lines)), "log")
    cuts = [0, 10, 10, 700, len(lines)]
    source = write_files(tmp_path / "log", [[line + "\n" for line in lines[a:b]] for a, b in zip(cuts, cuts[1:])])
    found = jobs.load_log_text(ld.new_store(spark, f"{tmp_path}/found", f"{data_dir}/sf0.001"), source)
    assert tables(found.store) == tables(want.store)
    error = found.first_error.first()
    assert tuple(error)[:2] == tuple(want.first_error.first()) and error.file.endswith("/003.csv")


def delivery(spark, files):
    """``file_lines`` rows from ``{file_no: (arrival minute, lines)}``, in no order; ids say nothing."""
    start = datetime.datetime(2020, 1, 1)
    rows = [(hash((no, i)) % (1 << 40), no, i, start + datetime.timedelta(minutes=minute), line)
            for no, (minute, part) in files.items() for i, line in enumerate(part, 1)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, file_stream.LINES).coalesce(1)


def test_files_load_by_arrival_each_up_to_its_first_bad_line(spark, data_dir, work, lines):
    history = f"{data_dir}/sf0.001"
    good = lines[:900]
    files = {3: (1, good[:200]), 1: (5, [*good[200:260], "bad", *good[260:300]]), 2: (5, good[300:600]),
             7: (2, ["bad"]), 4: (9, good[600:]), 5: (9, good[:50])}
    first, later = [3, 7, 1], [2, 4, 5]

    one_by_one = ld.new_store(spark, f"{work}/want", history)
    want = []
    for no in first + later:
        loaded = ld.load_log(one_by_one, split_fields(log_df(spark, files[no][1])), str(no))
        one_by_one = loaded.store
        want += [(*r, no) for r in rows_of(loaded.concerts)]

    for part in (first, later):
        delivery(spark, {no: files[no] for no in part}).write.mode("append").parquet(f"{work}/in")
        found = file_stream.stream_load_files(spark, f"{work}/in", f"{work}/found", history)
    again = file_stream.stream_load_files(spark, f"{work}/in", f"{work}/found", history)
    assert rows_of(found) == rows_of(again) == sorted(want, key=repr)
    store = TableStore.open(spark, f"{work}/found")
    assert tables(store) == tables(one_by_one)
    assert rows_of(store.table("file_errors")) == [(1, 61, "too few fields"), (7, 1, "too few fields")]


def test_a_stopped_batch_loads_once(spark, data_dir, work, lines, monkeypatch):
    delivery(spark, {1: (1, lines[:100]), 2: (2, lines[100:150])}).write.parquet(f"{work}/in")
    commit = TableStore.commit

    def stop(self, *args, **kwargs):
        commit(self, *args, **kwargs)  # the tables are written, but the stream doesn't learn of it
        raise RuntimeError("stopped")
    ld.new_store(spark, f"{work}/found", f"{data_dir}/sf0.001", file_stream.LOADED)
    with monkeypatch.context() as m:
        m.setattr(TableStore, "commit", stop)
        with pytest.raises(Exception, match="stopped"):
            file_stream.stream_load_files(spark, f"{work}/in", f"{work}/found")
    found = file_stream.stream_load_files(spark, f"{work}/in", f"{work}/found")
    assert found.groupBy("file_no").count().orderBy("file_no").select(F.col("count")).collect() == [(100,), (50,)]


def test_lists_many_folders_in_few_tasks(spark, tmp_path):
    for n in range(90):
        (tmp_path / f"day={n:03}").mkdir()
        (tmp_path / f"day={n:03}" / "log.txt").write_text(f"first {n}\nsecond {n}\r\n")
    sc, before = spark.sparkContext, spark.conf.get(LISTING)
    sc.setJobGroup("listing", "")
    try:
        lines = read_text_lines(spark, str(tmp_path))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    status = sc.statusTracker()
    stages = [status.getStageInfo(stage) for job in status.getJobIdsForGroup("listing") for stage in status.getJobInfo(job).stageIds]
    assert stages and all(stage.numTasks <= LISTING_TASKS < 90 for stage in stages)
    assert spark.conf.get(LISTING) == before
    found = [(r.line_no, r.line) for r in lines.sort("line_no").collect()]
    assert found == [(2 * n + i + 1, text) for n in range(90) for i, text in enumerate((f"first {n}", f"second {n}\r"))]
