"""Log files loaded as they are delivered, each as a log of its own.

The lines of the files arrive as rows ``(file_no, pos, line_id, arrived_at,
line)``. Files that wait together are one batch. They are ordered by arrival
and their lines numbered in that order, so one load gives the same ids as one
load a file would. Each file is cut at its own first bad line. A batch's rows,
its report on the files and its batch id are committed together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gigbook import schema
from gigbook.operators.ordering import Bucket, number_rows, range_bucket
from gigbook.plans import load as ld
from gigbook.session import fresh_work_dir, staged
from gigbook.sources.log import split_fields
from gigbook.sources.store import TableStore
from gigbook.streaming.log_stream import BatchSink, run_stream, single_file_glob

LINES = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("file_no", T.LongType()), T.StructField("pos", T.LongType()),
    T.StructField("arrived_at", T.TimestampNTZType()), T.StructField("line", T.StringType()),
])
LOADED = {
    # Which file a concert came from.
    "concert_file": T.StructType([T.StructField("id", T.LongType()), T.StructField("file_no", T.LongType())]),
    # The first bad line of each file that has one, by its place in the file.
    "file_errors": T.StructType([T.StructField("file_no", T.LongType()), T.StructField("pos", T.LongType()),
                                 T.StructField("error", T.StringType())]),
}


def in_arrival_order(lines: DataFrame) -> DataFrame:
    """Number the lines of all files: files by arrival, then ``file_no``, and lines by their place.

    A file arrives with the latest of its lines.
    """
    arrival = lines.groupBy("file_no").agg(F.max("arrived_at").alias("arrived"))
    rows = lines.select("file_no", "pos", "line_id", "line").join(arrival, "file_no")
    return number_rows(rows, [F.col("arrived"), F.col("file_no"), F.col("pos"), F.col("line_id")],
                       [Bucket(F.col("arrived")), Bucket(F.col("file_no")), range_bucket("pos")], "line_no") \
        .select("line_no", "line", "file_no", "pos")


def load_files(store: TableStore, lines: DataFrame) -> tuple[dict[str, str], DataFrame]:
    """Write what the tables gain from some files; returns the new folders and each file's first error."""
    checked = ld.check_log(split_fields(in_arrival_order(lines), keep=["file_no", "pos"]), ["file_no", "pos"])
    stops = staged(checked.where("error is not null").groupBy("file_no")
                   .agg(F.min_by(F.struct("line_no", "pos", "error"), "line_no").alias("stop")).select("file_no", "stop.*"), "file-stops")
    rows = staged(checked.drop("error").join(stops.select("file_no", F.col("line_no").alias("stop")), "file_no", "left")
                  .where("stop is null or line_no < stop").drop("stop"), "file-rows")
    h = ld.history_of(store)
    written = ld.write_new_rows(store, ld.LoadPlanner(rows.drop("file_no", "pos"), h))
    # Concerts are numbered in line order, so the same numbering tells each one's file.
    first = h.concert.agg(F.coalesce(F.max("id"), F.lit(0)) + 1).first()[0]
    files = number_rows(rows.select("line_no", "file_no"), [F.col("line_no")], [range_bucket("line_no")], "id", first)
    written["concert_file"] = store.write("concert_file", files)
    return written, stops


def load_files_sink(root: str) -> BatchSink:
    def apply(store: TableStore, batch: DataFrame, batch_id: int) -> TableStore:
        written, errors = load_files(store, batch)
        return store.commit(written=written, append={"file_errors": errors}, meta=sink.progress(store, batch_id))
    sink = BatchSink(root, "load_files", apply)
    return sink


def stream_load_files(spark: SparkSession, source: str, root: str, history: str | None = None) -> DataFrame:
    """Load the files waiting at ``source`` into the history at ``root``; run again, it takes only new ones.

    A new history starts from the tables in ``history``. Returns all concerts
    loaded from files, with ``file_no``. The rows of one file must arrive together.
    """
    if not TableStore.exists(spark, root):
        ld.new_store(spark, root, history, LOADED)
    run_stream(spark.readStream.schema(LINES).parquet(source), load_files_sink(root), f"{root}/_stream_checkpoint")
    store = TableStore.open(spark, root)
    return store.table("concert").join(store.table("concert_file"), "id").select(*schema.CONCERT.names, "file_no")


def stream_load_files_at(spark: SparkSession, folder: str) -> DataFrame:
    source = single_file_glob(f"{folder.rstrip('/')}/file_lines.parquet")
    return stream_load_files(spark, source, fresh_work_dir(spark, "file-load"), history=folder)
