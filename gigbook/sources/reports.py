"""Writing report documents as UTF-8 text."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gigbook.sources.files import file_system, publish
from gigbook.sources.log import read_text_lines


def _join(spark: SparkSession, folder, path: str) -> None:
    """Copy the bytes of a folder's parts, in name order, into the document at ``path``."""
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    parts = sorted((s.getPath() for s in fs.listStatus(folder) if s.getPath().getName().startswith("part-")),
                   key=lambda p: p.getName())

    def fill(out) -> None:
        for part in parts:
            stream = fs.open(part)
            try:
                spark.sparkContext._jvm.org.apache.hadoop.io.IOUtils.copyBytes(stream, out, 1 << 20, False)
            finally:
                stream.close()

    publish(spark, path, fill, replace=True)


def write_document(spark: SparkSession, lines: DataFrame, path: str) -> str:
    """Write each ``line``, sorted by the columns beside it, such as ``line_no``, as one text file at ``path``, in place of an earlier document.

    Lines are sorted by a range shuffle and every range is written by its own
    task. Only the copy of their bytes into one file is serial.
    """
    parts = f"{path.rpartition('/')[0]}/_parts-{uuid.uuid4().hex}"
    lines.orderBy(*[c for c in lines.columns if c != "line"]).select(F.col("line").cast("string")).write.option("encoding", "UTF-8").text(parts)
    fs, folder = file_system(spark, parts)
    _join(spark, folder, path)
    fs.delete(folder, True)
    return path


def write_documents(spark: SparkSession, lines: DataFrame, label: str, folder: str, suffix: str = ".md") -> str:
    """Write one text file for each value of ``label``, named by it and ``suffix``, from ``(label, line_no, line)`` rows.

    Characters that file names can't hold, such as ``/``, are written as ``%2F``.
    """
    parts = f"{folder.rstrip('/')}/_parts-{uuid.uuid4().hex}"
    lines.orderBy(label, "line_no").select(label, F.col("line").cast("string")) \
        .write.option("encoding", "UTF-8").partitionBy(label).text(parts)
    fs, made = file_system(spark, parts)
    for status in fs.listStatus(made):
        name = status.getPath().getName()
        if status.isDirectory():
            _join(spark, status.getPath(), f"{folder.rstrip('/')}/{name.partition('=')[2]}{suffix}")
    fs.delete(made, True)
    return folder


def read_documents(spark: SparkSession, label: str, folder: str) -> DataFrame:
    """What ``write_documents`` wrote, as ``(label, line_no, line)``."""
    name = F.regexp_extract("file", r"([^/]+)\.md$", 1)
    for _ in range(2):  # Spark encodes the path, which holds the encoded label
        name = F.url_decode(F.replace(name, F.lit("+"), F.lit("%2B")))
    return read_text_lines(spark, folder, per_file=True).select(name.alias(label), "line_no", "line")
