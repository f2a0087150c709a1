"""Load and run jobs as functions of ``(spark, folder)``.

``folder`` holds the log (``log_lines.parquet``) and the history tables as
they stand. These jobs change tables, so they work on a ``TableStore``
created in a fresh folder under the session's shared checkpoint folder; its
tables start as the files in ``folder``, which are read in place and never
modified. Results are read back from what was written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gigbook import schema
from gigbook.operators.ordering import number_rows, range_bucket
from gigbook.plans import load as ld
from gigbook.plans import reports
from gigbook.plans.tables import History, log_fields, log_lines, table_path
from gigbook.session import fresh_work_dir, staged
from gigbook.sources.log import read_log_text, read_text_lines, split_fields
from gigbook.sources.reports import write_document

DOCUMENTS = ("listing", "cities", "bands")


def history_store(spark: SparkSession, folder: str) -> ld.TableStore:
    """A writable store whose history starts as the tables in ``folder``."""
    return ld.new_store(spark, fresh_work_dir(spark, "history"), folder)


def _log_name(folder: str) -> str:
    return table_path(folder, "log_lines")


def _upsert(spark: SparkSession, folder: str, tables: tuple[str, ...]) -> DataFrame:
    store = history_store(spark, folder)
    plan = ld.plan_load(ld.stage_rows(log_fields(spark, folder)), ld.history_of(store))
    new = plan.as_dict()
    written = {}
    for name in tables:
        path = store.new_folder(name)
        store = store.commit(append={name: new[name]}, folders={name: path})
        written[name] = path
    last = tables[-1]
    return spark.read.schema(schema.HISTORY[last]).parquet(written[last])


def upsert_cities_at(spark: SparkSession, folder: str) -> DataFrame:
    """New city rows for the loadable log prefix, appended to ``city``."""
    return _upsert(spark, folder, ("city",))


def upsert_venues_at(spark: SparkSession, folder: str) -> DataFrame:
    """New venue rows (after the new cities they point at)."""
    return _upsert(spark, folder, ("city", "venue"))


def upsert_bands_at(spark: SparkSession, folder: str) -> DataFrame:
    """New band rows for the names in the prefix's band lists."""
    return _upsert(spark, folder, ("band",))


def load_log_at(spark: SparkSession, folder: str) -> DataFrame:
    """Append the valid prefix of the log; returns the appended concerts."""
    store = history_store(spark, folder)
    return ld.load_log(store, log_fields(spark, folder), _log_name(folder)).concerts


def load_with_quarantine_at(spark: SparkSession, folder: str) -> DataFrame:
    """Load every good line; bad lines go to the quarantine table."""
    store = history_store(spark, folder)
    return ld.load_log(store, split_fields(log_lines(spark, folder), keep=["line"]), _log_name(folder), mode="quarantine").concerts


def load_log_text(store: ld.TableStore, source: str) -> ld.LoadResult:
    """Append a log given as UTF-8 text files, in the order of their names.

    ``source`` is a folder, a glob or a file. Lines end at a line feed, a carriage
    return or the two together, and count on from one file to the next. The
    first bad line, which is recorded with its file, ends the load of all files.
    """
    lines = read_text_lines(store.spark, source, any_end=True)
    return ld.load_log(store, split_fields(lines, keep=["file"]), source)


def resume_load_at(spark: SparkSession, folder: str) -> DataFrame:
    """Finish (here: run, as no load is pending) the load of the folder's log."""
    store = history_store(spark, folder)
    return ld.resume_load(store, log_fields(spark, folder), _log_name(folder)).concerts


def reset_and_reload_at(spark: SparkSession, folder: str) -> DataFrame:
    """Empty the four tables and load the log; returns the whole concert table."""
    store = history_store(spark, folder)
    result = ld.reset_and_reload(store, log_fields(spark, folder), _log_name(folder))
    return result.store.table("concert")


def clear_tables_at(spark: SparkSession, folder: str) -> DataFrame:
    """Empty the four tables; returns the rows left per table (0)."""
    return ld.row_counts(ld.clear_tables(history_store(spark, folder)))


def dedupe_history_at(spark: SparkSession, folder: str) -> DataFrame:
    """Rewrite band and concert without exact copies; returns the counts."""
    _, stats = ld.dedupe_history(history_store(spark, folder))
    return stats


def top_bands_after_load_at(spark: SparkSession, folder: str) -> DataFrame:
    """Load the log, then rank the bands over the stored and new rows."""
    result = ld.load_log(history_store(spark, folder), log_fields(spark, folder), _log_name(folder))
    return reports.top_bands(ld.history_of(result.store))


# --- documents -----------------------------------------------------------

def write_reports(h: History, spark: SparkSession, out: str) -> dict[str, str]:
    """Write the listing and both rankings as UTF-8 text files under ``out``."""
    lines = {
        "listing": reports.listing_document(h),
        "cities": reports.ranking_lines(reports.top_cities(h), schema.CITY_TITLE),
        "bands": reports.ranking_lines(reports.top_bands(h), schema.BAND_TITLE),
    }
    return {name: write_document(spark, df, f"{out.rstrip('/')}/{name}.md") for name, df in lines.items()}


def read_reports(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """Read written documents back as ``(document, line_no, line)``."""
    parts = [read_log_text(spark, path).select(F.lit(name).alias("document"), "line_no", "line")
             for name, path in paths.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reports_only_run_at(spark: SparkSession, folder: str) -> DataFrame:
    """Write the three documents from the stored tables and read them back."""
    paths = write_reports(History.read(spark, folder), spark, fresh_work_dir(spark, "reports"))
    return read_reports(spark, paths)


def full_refresh_run_at(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the log into empty tables, then write and read back the documents."""
    result = ld.reset_and_reload(history_store(spark, folder), log_fields(spark, folder), _log_name(folder))
    paths = write_reports(ld.history_of(result.store), spark, f"{result.store.root}/reports")
    return read_reports(spark, paths)


def export_concerts_by_year(h: History, path: str) -> DataFrame:
    """Write the joined view with ids as Parquet partitioned by year; read back.

    A rerun overwrites the folder. Rows are dealt by ranges of year and
    id, so a large year is written by several tasks and a small one by few.
    """
    rows = reports.places(History(h.city, h.venue, h.band, h.concerts())).select(
        "id", F.year("dateofconcert").cast("int").alias("year"), "dateofconcert", "city", "venue", "otherbands",
        F.when(F.col("canceled"), F.lit(schema.CANCELED_STATUS)).otherwise(F.lit("")).alias("status"),
    )
    rows.repartitionByRange("year", "id").write.mode("overwrite").partitionBy("year").parquet(path)
    back = h.concert.sparkSession.read.parquet(path)
    return back.select("id", F.col("year").cast("int"), "dateofconcert", "city", "venue", "otherbands", "status")


def export_concerts_by_year_at(spark: SparkSession, folder: str) -> DataFrame:
    return export_concerts_by_year(History.read(spark, folder), fresh_work_dir(spark, "export"))


def log_text_lines(h: History) -> DataFrame:
    """The history as log lines, ``(line_no, line)``: what the loader reads from a line is the concert again.

    Concerts without a stored venue and city have no line, and unknown bands
    are left out. Placeholders and usual patterns are left empty, as in a log
    kept by hand.
    """
    once = History(h.city, h.venue, h.band, h.concerts())

    def unless(value: str, usual: Column) -> Column:
        return F.when(F.col(value) == usual, "").otherwise(F.col(value))

    rows = reports.places(once).join(reports.concert_band_names(once), "id", "left").select("id", F.concat_ws(
        "\t", F.date_format("dateofconcert", schema.DEFAULT_DATE_PATTERN), "city", unless("venue", F.concat(F.lit("?"), "city")),
        F.coalesce(F.array_join(F.array_compact("band_names"), ", "), F.lit("")), F.when(F.col("canceled"), "true").otherwise(""),
        F.coalesce(F.col("price_boxoffice").cast("string"), F.lit("")), F.coalesce(F.col("price_preselling").cast("string"), F.lit("")),
        unless("dateformat", F.lit(schema.DEFAULT_DATE_PATTERN)), F.lit("")).alias("line"))
    return number_rows(rows, [F.col("id")], [range_bucket("id")], "line_no").select("line_no", "line")


def export_log(h: History, path: str) -> DataFrame:
    """Write the history to ``path`` as a log that can be edited and loaded again; returns its lines."""
    lines = staged(log_text_lines(h), "log-lines")
    write_document(lines.sparkSession, lines, path)
    return lines


def export_log_at(spark: SparkSession, folder: str) -> DataFrame:
    return export_log(History.read(spark, folder), f"{fresh_work_dir(spark, 'log')}/concerts.csv")
