"""Reports that a load brings up to date without reading the history again.

Beside the three documents, a store keeps what the next update needs: concerts
counted by venue, mentions counted by band, and the listing's rows. Counts are
kept by id, also for ids that name nothing, so they are right once a load
creates such an id. Concerts with a venue, city or band that isn't stored are
kept whole, and looked at again at each update; stored names never change, so
all other rows of the listing stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gigbook import schema
from gigbook.plans import load as ld
from gigbook.plans import reports
from gigbook.plans.jobs import read_reports
from gigbook.plans.tables import History, log_fields, table_path
from gigbook.session import fresh_work_dir, staged
from gigbook.sources.reports import write_document
from gigbook.sources.store import TableStore

NUMBER, TEXT = T.LongType(), T.StringType()
KEPT = {name: T.StructType([T.StructField(column, kind) for column, kind in columns.items()]) for name, columns in {
    "venue_counts": {"venueid": NUMBER, "n": NUMBER, "held": NUMBER},
    "band_counts": {"band_id": NUMBER, "n": NUMBER},
    "listed": {"id": NUMBER, "dateofconcert": T.DateType(), "date_text": TEXT, "city": TEXT, "venue": TEXT, "bands": TEXT,
               "status": TEXT, "canceled": T.BooleanType()},
}.items()} | {"waiting": schema.CONCERT}


def _waiting(h: History) -> DataFrame:
    """The ids of concerts with a venue, city or band that isn't stored."""
    placed = reports.venue_places(h).select("venueid")
    bands = h.concert.select("id", F.explode("otherbands").alias("band_id"))
    return h.concert.join(placed, "venueid", "left_anti").select("id") \
        .union(bands.join(h.band.select(F.col("id").alias("band_id")), "band_id", "left_anti").select("id")).distinct()


def _added(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """Counts with those of further rows added."""
    return old.unionByName(new).groupBy(key).agg(*[F.sum(c).alias(c) for c in old.columns if c != key])


def update_reports(kept: TableStore, h: History, concerts: DataFrame, version: int) -> tuple[TableStore, dict[str, str]]:
    """Add ``concerts``, just appended to the history ``h``, to the documents beside ``kept``.

    Of the history, only the cities, venues and bands are read. ``version`` is
    the history's; an update to it that was done before isn't done again.
    """
    spark = kept.spark
    if kept.meta.get("version", -1) < version:
        # All that may have to be listed anew: the new concerts and those that waited.
        fresh = History(h.city, h.venue, h.band, staged(concerts.unionByName(kept.table("waiting")), "fresh-concerts"))
        waiting = staged(_waiting(fresh), "waiting-ids")
        complete = History(h.city, h.venue, h.band, fresh.concert.join(waiting, "id", "left_anti"))
        new = History(h.city, h.venue, h.band, concerts)
        kept = kept.commit(
            replace={"venue_counts": _added(kept.table("venue_counts"), reports.concerts_per_venue(new), "venueid"),
                     "band_counts": _added(kept.table("band_counts"), reports.mentions_per_band(new), "band_id"),
                     "waiting": fresh.concert.join(waiting, "id", "left_semi")},
            append={"listed": reports.shown(complete)}, meta={"version": version})
    some = History(h.city, h.venue, h.band, kept.table("waiting"))
    rows = kept.table("listed").unionByName(staged(reports.shown(some), "waiting-rows"))
    lines = {
        "listing": reports.document_of(rows),
        "cities": reports.ranking_lines(reports.top_cities(h, per_venue=kept.table("venue_counts")), schema.CITY_TITLE),
        "bands": reports.ranking_lines(reports.top_bands(h, per_band=kept.table("band_counts")), schema.BAND_TITLE),
    }
    return kept, {name: write_document(spark, df, f"{kept.root}/{name}.md") for name, df in lines.items()}


def start_reports(history: TableStore, root: str) -> TableStore:
    """Write the three documents of a history to ``root``, with what later updates need."""
    h = ld.history_of(history)
    return update_reports(TableStore.create(history.spark, root, KEPT), h, h.concert, history.version)[0]


def incremental_reports_at(spark: SparkSession, folder: str) -> DataFrame:
    """Report on the stored tables, load the log, and bring the reports up to date; returns their lines."""
    store = ld.new_store(spark, fresh_work_dir(spark, "history"), folder)
    kept = start_reports(store, fresh_work_dir(spark, "reports"))
    loaded = ld.load_log(store, log_fields(spark, folder), table_path(folder, "log_lines"))
    return read_reports(spark, update_reports(kept, ld.history_of(loaded.store), loaded.concerts, loaded.store.version)[1])
