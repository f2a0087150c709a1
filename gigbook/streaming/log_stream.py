"""The log as a stream: running counters, quarantine and an incremental load.

The log arrives as Parquet files of ``(line_no, line)`` rows. All files that
wait when a job starts form one batch and are taken in line order, whatever
order they were written in; files that arrive later must hold later lines.
Each job is a ``foreachBatch`` sink writing to a ``TableStore``: a batch's
results and the batch id are committed together in one manifest, and a
batch whose id is already recorded is skipped. Together with Spark's
checkpoint of source offsets, a restart neither loses nor repeats lines.

Running counts are kept as tables in the store (one row per key) and
merged with each batch's counts; every key stays open, so lines whose
dates arrive late are counted like any other.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gigbook import schema
from gigbook.functions import text as fx
from gigbook.operators.ordering import range_bucket, running_total
from gigbook.plans import load as ld
from gigbook.plans.cleaning import bad_lines, good_lines
from gigbook.sources.log import split_fields
from gigbook.session import fresh_work_dir
from gigbook.sources.store import TableStore

CITY_COUNTS = T.StructType([
    T.StructField("city", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("held", T.LongType()), T.StructField("last_line_no", T.LongType()),
])
BAND_COUNTS = T.StructType([
    T.StructField("name", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("n_lines", T.LongType()), T.StructField("last_line_no", T.LongType()),
])
YEAR_TOTALS = T.StructType([
    T.StructField("year", T.IntegerType()), T.StructField("n", T.LongType()),
    T.StructField("held", T.LongType()), T.StructField("late", T.LongType()),
])


def single_file_glob(path: str) -> str:
    """A glob matching exactly one file: the file stream source reads
    directories and globs, not a plain file path."""
    head, last = path.rstrip("/")[:-1], path.rstrip("/")[-1]
    return f"{head}[{last}]"


def read_log_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream ``(line_no, line)`` rows from Parquet files at ``path`` (a folder or glob)."""
    reader = spark.readStream.schema(schema.LOG_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def _good_lines(batch: DataFrame) -> DataFrame:
    return good_lines(split_fields(batch))


def _merge_counts(old: DataFrame, new: DataFrame, key: str, sums: list[str], maxes: list[str]) -> DataFrame:
    merged = old.unionByName(new).groupBy(key).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in sums],
        *[F.max(c).alias(c) for c in maxes],
    )
    return merged


class BatchSink:
    """Commits each batch's effect once: skips batch ids already recorded."""

    def __init__(self, root: str, name: str, apply: Callable[[TableStore, DataFrame, int], TableStore]):
        self.root, self.name, self.apply = root, name, apply

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        store = TableStore.open(batch.sparkSession, self.root)
        if batch_id <= store.meta.get(self.name, {}).get("last_batch", -1):
            return
        self.apply(store, batch, batch_id)

    def progress(self, store: TableStore, batch_id: int, **extra) -> dict:
        state = dict(store.meta.get(self.name, {}))
        state.update(extra, last_batch=batch_id)
        return {self.name: state}


def run_stream(stream: DataFrame, sink: BatchSink, checkpoint: str, once: bool = True):
    """Run ``sink`` over ``stream``; with ``once`` process what is there and stop."""
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if once:
        query.awaitTermination()
    return query


def open_or_create(spark: SparkSession, root: str, schemas: dict[str, T.StructType],
                   sources: dict[str, list[str]] | None = None) -> TableStore:
    if TableStore.exists(spark, root):
        return TableStore.open(spark, root)
    return TableStore.create(spark, root, schemas, sources)


# --- the jobs --------------------------------------------------------------

def city_counts_sink(root: str) -> BatchSink:
    def apply(store: TableStore, batch: DataFrame, batch_id: int) -> TableStore:
        good = _good_lines(batch)
        counts = good.groupBy("city").agg(
            F.count(F.lit(1)).alias("n"), F.count_if(~fx.parse_flag("canceled_text")).alias("held"),
            F.max("line_no").alias("last_line_no"))
        merged = _merge_counts(store.table("city_counts"), counts, "city", ["n", "held"], ["last_line_no"])
        return store.commit(replace={"city_counts": merged}, meta=sink.progress(store, batch_id))
    sink = BatchSink(root, "city_counts", apply)
    return sink


def band_counts_sink(root: str) -> BatchSink:
    def apply(store: TableStore, batch: DataFrame, batch_id: int) -> TableStore:
        items = _good_lines(batch).select("line_no", F.explode(fx.split_list("bands_text")).alias("name"))
        per_line = items.groupBy("name", "line_no").agg(F.count(F.lit(1)).alias("n"))
        counts = per_line.groupBy("name").agg(
            F.sum("n").alias("n"), F.count(F.lit(1)).alias("n_lines"), F.max("line_no").alias("last_line_no"))
        merged = _merge_counts(store.table("band_counts"), counts, "name", ["n", "n_lines"], ["last_line_no"])
        return store.commit(replace={"band_counts": merged}, meta=sink.progress(store, batch_id))
    sink = BatchSink(root, "band_counts", apply)
    return sink


def year_totals_sink(root: str) -> BatchSink:
    """Per-year totals; ``late`` compares with the latest date of all earlier
    counted lines, carried between batches in the store's metadata."""
    def apply(store: TableStore, batch: DataFrame, batch_id: int) -> TableStore:
        good = _good_lines(batch).select(
            "line_no", fx.parse_date("date_text").alias("d"), fx.parse_flag("canceled_text").alias("canceled"))
        carried = store.meta.get("year_totals", {}).get("max_date")
        running = running_total(good, F.col("d"), [F.col("line_no")], [range_bucket("line_no")],
                                "before", how="max", inclusive=False)
        before = F.greatest(F.col("before"), F.lit(carried).cast("date")) if carried else F.col("before")
        flagged = running.withColumn("late", F.coalesce(F.col("d") < before, F.lit(False)))
        counts = flagged.groupBy(F.year("d").cast("int").alias("year")).agg(
            F.count(F.lit(1)).alias("n"), F.count_if(~F.col("canceled")).alias("held"),
            F.count_if("late").alias("late"))
        merged = _merge_counts(store.table("year_totals"), counts, "year", ["n", "held", "late"], [])
        latest = good.agg(F.max("d")).first()[0]
        newest = max(filter(None, [latest, _date(carried)]), default=None)
        return store.commit(replace={"year_totals": merged},
                            meta=sink.progress(store, batch_id, max_date=newest.isoformat() if newest else None))
    sink = BatchSink(root, "year_totals", apply)
    return sink


def _date(text: str | None):
    return datetime.date.fromisoformat(text) if text else None


def quarantine_sink(root: str) -> BatchSink:
    def apply(store: TableStore, batch: DataFrame, batch_id: int) -> TableStore:
        rows = bad_lines(split_fields(batch, keep=["line"])).select("line_no", "line", "error")
        return store.commit(append={"quarantine": rows}, meta=sink.progress(store, batch_id))
    sink = BatchSink(root, "quarantine", apply)
    return sink


def load_sink(root: str) -> BatchSink:
    """Append each batch's lines to the history until the first bad line.

    The stop is remembered in the store, so later batches append nothing,
    and each batch's four appends share one commit with its batch id.
    """
    def apply(store: TableStore, batch: DataFrame, batch_id: int) -> TableStore:
        state = store.meta.get("load", {})
        if state.get("stopped"):
            return store.commit(meta=sink.progress(store, batch_id))
        checked = ld.check_log(split_fields(batch))
        first_bad = ld.first_bad(checked)
        written = ld.write_new_rows(store, ld.LoadPlanner(ld.loadable(checked, first_bad), ld.history_of(store)))
        extra = {"stopped": first_bad is not None}
        if first_bad is not None:
            extra.update(first_bad_line=first_bad["line_no"], first_error=first_bad["error"])
        # The batch's four tables become visible together, with its batch id.
        return store.commit(written=written, meta=sink.progress(store, batch_id, **extra))
    sink = BatchSink(root, "load", apply)
    return sink


# --- jobs over a log source ------------------------------------------------
# ``source`` is a folder of log Parquet files (or a glob); ``root`` the store
# holding results and progress. Rerunning with the same root resumes.

def _run(spark: SparkSession, source: str, store: TableStore, sink: BatchSink) -> None:
    run_stream(read_log_stream(spark, source), sink, f"{store.root}/_stream_checkpoint")


def stream_city_counts(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Running concert lines per exact city name over the good lines."""
    store = open_or_create(spark, root, {"city_counts": CITY_COUNTS})
    _run(spark, source, store, city_counts_sink(store.root))
    return TableStore.open(spark, root).table("city_counts")


def stream_band_counts(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Running mentions per exact band name over the good lines."""
    store = open_or_create(spark, root, {"band_counts": BAND_COUNTS})
    _run(spark, source, store, band_counts_sink(store.root))
    return TableStore.open(spark, root).table("band_counts")


def stream_year_totals(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Running lines, held lines and late lines per calendar year."""
    store = open_or_create(spark, root, {"year_totals": YEAR_TOTALS})
    _run(spark, source, store, year_totals_sink(store.root))
    return TableStore.open(spark, root).table("year_totals")


def stream_quarantine(spark: SparkSession, source: str, root: str) -> DataFrame:
    """Bad lines with their raw text and first broken rule."""
    store = open_or_create(spark, root, {"quarantine": ld.QUARANTINE})
    _run(spark, source, store, quarantine_sink(store.root))
    return TableStore.open(spark, root).table("quarantine")


def stream_load_log(spark: SparkSession, source: str, root: str, history: str | None = None) -> DataFrame:
    """Load a streamed log into the history at ``root`` (started from the
    tables in ``history`` when new); returns the concerts the stream appended."""
    store = TableStore.open(spark, root) if TableStore.exists(spark, root) else ld.new_store(spark, root, history)
    if "stream_base" not in store.meta:
        base = store.table("concert").agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
        store = store.commit(meta={"stream_base": base})
    _run(spark, source, store, load_sink(store.root))
    return TableStore.open(spark, root).table("concert").where(F.col("id") > F.lit(store.meta["stream_base"]))


# --- functions of (spark, folder) ------------------------------------------

def _log_source(folder: str) -> str:
    return single_file_glob(f"{folder.rstrip('/')}/log_lines.parquet")


def stream_city_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    return stream_city_counts(spark, _log_source(folder), fresh_work_dir(spark, "stream-city-counts"))


def stream_band_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    return stream_band_counts(spark, _log_source(folder), fresh_work_dir(spark, "stream-band-counts"))


def stream_year_totals_at(spark: SparkSession, folder: str) -> DataFrame:
    return stream_year_totals(spark, _log_source(folder), fresh_work_dir(spark, "stream-year-totals"))


def stream_quarantine_at(spark: SparkSession, folder: str) -> DataFrame:
    return stream_quarantine(spark, _log_source(folder), fresh_work_dir(spark, "stream-quarantine"))


def stream_load_log_at(spark: SparkSession, folder: str) -> DataFrame:
    return stream_load_log(spark, _log_source(folder), fresh_work_dir(spark, "stream-load"), history=folder)
