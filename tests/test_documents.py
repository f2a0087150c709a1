"""Text documents written in parallel read back as the exact lines, in order."""

from __future__ import annotations

import os

import pytest

from gigbook.sources.log import read_log_text
from gigbook.schema import CITY
from gigbook.sources.files import publish
from gigbook.sources.reports import read_documents, write_document, write_documents
from gigbook.sources.store import TableStore


def _text(path: str) -> str:
    with open(path, encoding="utf-8") as f:
        return f.read()


@pytest.mark.parametrize("merge", ["true", "false"])
def test_document_keeps_line_order(spark, work, merge):
    lines = [(i, f"| {i:05d} | Zeile {i} | ä |") for i in range(2000, 0, -1)]
    df = spark.createDataFrame(lines, "line_no bigint, line string").repartition(7)
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merge)
    try:
        path = write_document(spark, df, f"{work}/doc.md")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    want = "".join(f"{line}\n" for _, line in sorted(lines))
    assert _text(path) == want
    assert os.listdir(work) == ["doc.md"] or sorted(os.listdir(work)) == [".doc.md.crc", "doc.md"]
    back = read_log_text(spark, path).orderBy("line_no").collect()
    assert [(r.line_no, r.line) for r in back] == sorted(lines)


def test_empty_document_is_an_empty_file(spark, work):
    df = spark.createDataFrame([], "line_no bigint, line string")
    path = write_document(spark, df, f"{work}/empty.md")
    assert os.path.isfile(path) and _text(path) == ""


def test_rerun_replaces_the_document(spark, work):
    for text in ("a", "b"):
        df = spark.createDataFrame([(1, text)], "line_no bigint, line string")
        path = write_document(spark, df, f"{work}/again.md")
        assert _text(path) == f"{text}\n"


def test_a_file_for_each_label(spark, work):
    rows = [("1980", 2, "b"), ("1980", 1, "a"), ("12/80", 1, "c")]
    write_documents(spark, spark.createDataFrame(rows, "label string, line_no bigint, line string"), "label", work)
    assert _text(f"{work}/1980.md") == "a\nb\n" and _text(f"{work}/12%2F80.md") == "c\n"
    assert sorted(map(tuple, read_documents(spark, "label", work).collect())) == sorted(rows)


def test_a_stopped_commit_leaves_the_last_version(spark, work):
    store = TableStore.create(spark, f"{work}/store", {"city": CITY})

    def stop(out):
        out.write(bytearray(b"{"))
        raise KeyboardInterrupt

    with pytest.raises(KeyboardInterrupt):
        publish(spark, f"{work}/store/_manifest/{2:020d}.json", stop)
    assert TableStore.open(spark, f"{work}/store").version == store.version
    assert store.commit(meta={"a": 1}).version == TableStore.open(spark, f"{work}/store").version == 2
    with pytest.raises(Exception, match="exist"):
        store.commit(meta={"a": 2})
