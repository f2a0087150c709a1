"""Loading a log into the concert history.

``plan_load`` computes, from typed log rows and the history as it stands,
the rows every table gains: new cities, venues and bands (get-or-create by
exact name, ids continuing from each table's highest id in order of first
appearance) and one concert per row. The plan is a pure function of its two
inputs, so it can be recomputed after a stop and give the same ids.

``load_log`` writes the plan to a ``TableStore`` one table at a time, parents
first, so a stop never leaves a concert pointing at a missing venue. Each
write is one commit that also records its progress under the load's entry
in the store's metadata; ``resume_load`` replans from the version the load
began on and writes only what is missing.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gigbook import schema
from gigbook.operators.arrays import gather_by_position
from gigbook.operators.dimensions import new_members, next_id, resolve
from gigbook.operators.ordering import number_rows, range_bucket
from gigbook.plans.cleaning import error_of, typed_columns
from gigbook.plans.tables import History
from gigbook.session import staged
from gigbook.sources.store import TableStore

QUARANTINE = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
    T.StructField("error", T.StringType()),
])

UNDONE = "undone"  # the state of a load that was taken back


@dataclass
class LoadPlan:
    """New rows per table, as lazy DataFrames."""

    city: DataFrame
    venue: DataFrame
    band: DataFrame
    concert: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {"city": self.city, "venue": self.venue, "band": self.band, "concert": self.concert}


class LoadPlanner:
    """The new rows of each table for typed log ``rows`` against history ``h``.

    Each table's new rows depend only on ``rows``, ``h`` and the new rows
    of its parents, which are passed in; so a writer can materialise the
    cities before computing the venues, and so on, without recomputing.
    Venue keys are resolved on the distinct (city, venue) pairs of the
    batch, a dimension-sized table, so fact rows need one join for their
    venue id; band names go through one explode, one lookup and one
    regrouping by line.
    """

    def __init__(self, rows: DataFrame, h: History):
        self.rows, self.h = rows, h
        self.pairs = rows.groupBy("city", "venue").agg(F.min("line_no").alias("line_no"))
        self.items = rows.select("line_no", F.posexplode("bands").alias("pos", "name"))

    def cities(self) -> DataFrame:
        mentions = self.pairs.select(F.col("city").alias("name"), "line_no")
        new = new_members(mentions, self.h.city, ["name"], ["line_no"], next_id(self.h.city))
        return new.select("id", "name", F.lit(schema.DEFAULT_COUNTRY).alias("country"))

    def _pairs_with_city(self, new_city: DataFrame) -> DataFrame:
        return resolve(self.pairs.withColumnRenamed("city", "name"), self.h.city, new_city, ["name"], "cityid") \
            .withColumnRenamed("name", "city")

    def venues(self, new_city: DataFrame) -> DataFrame:
        mentions = self._pairs_with_city(new_city).select(F.col("venue").alias("name"), "cityid", "line_no")
        new = new_members(mentions, self.h.venue, ["name", "cityid"], ["line_no"], next_id(self.h.venue))
        return new.select("id", "name", "cityid")

    def bands(self) -> DataFrame:
        new = new_members(self.items, self.h.band, ["name"], ["line_no", "pos"], next_id(self.h.band))
        return new.select("id", "name")

    def band_lists(self, new_band: DataFrame) -> DataFrame:
        """``line_no`` and ``otherbands``, the ids of the line's bands; no row for lines without bands."""
        item_ids = resolve(self.items, self.h.band, new_band, ["name"], "band_id")
        return gather_by_position(item_ids, "line_no", "pos", "band_id", "otherbands")

    def concerts(self, new_city: DataFrame, new_venue: DataFrame, new_band: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
        """One concert for each row; columns of ``rows`` named in ``keep`` stay beside it."""
        pair_ids = resolve(self._pairs_with_city(new_city).withColumnRenamed("venue", "name"), self.h.venue,
                           new_venue, ["name", "cityid"], "venueid") \
            .select("city", F.col("name").alias("venue"), "venueid")
        # Numbered before the band lists are joined, so the lists needn't be shuffled for it.
        numbered = number_rows(self.rows.join(pair_ids, ["city", "venue"]), [F.col("line_no")], [range_bucket("line_no")],
                               "id", next_id(self.h.concert))
        return numbered.join(self.band_lists(new_band), "line_no", "left").select(
            "id", "dateofconcert", "dateformat", "venueid", "otherbands", "canceled",
            "price_boxoffice", "price_preselling", F.lit(schema.DEFAULT_CURRENCY).alias("currency"), *keep,
        )


def plan_load(rows: DataFrame, h: History) -> LoadPlan:
    """All new rows of a load as lazy DataFrames (see ``LoadPlanner``)."""
    planner = LoadPlanner(rows, h)
    city, band = planner.cities(), planner.bands()
    venue = planner.venues(city)
    return LoadPlan(city=city, venue=venue, band=band, concert=planner.concerts(city, venue, band))


def write_new_rows(store: TableStore, planner: LoadPlanner, bands: DataFrame | None = None) -> dict[str, str]:
    """Write what each table gains into a new folder, parents first, for one commit of all four.

    ``bands`` are the new bands if other rows than the planner's name some too.
    """
    frames: dict[str, DataFrame] = {}
    written: dict[str, str] = {}
    plans = {"city": planner.cities, "venue": lambda: planner.venues(frames["city"]), "band": lambda: planner.bands() if bands is None else bands,
             "concert": lambda: planner.concerts(frames["city"], frames["venue"], frames["band"])}
    for name in schema.HISTORY_ORDER:
        written[name] = store.write(name, plans[name]())
        frames[name] = store.spark.read.schema(schema.HISTORY[name]).parquet(written[name])
    return written


# --- the store side ------------------------------------------------------

def history_of(store: TableStore) -> History:
    return History(**{name: store.table(name) for name in schema.HISTORY})


def new_store(spark: SparkSession, root: str, folder: str | None = None,
              more: Mapping[str, T.StructType] | None = None) -> TableStore:
    """A store for the four history tables, a quarantine table, and the empty tables ``more``.

    With ``folder``, the tables start as ``folder/<name>.parquet``, read in
    place and never modified.
    """
    sources = {name: [f"{folder.rstrip('/')}/{name}.parquet"] for name in schema.HISTORY} if folder else {}
    return TableStore.create(spark, root, {**schema.HISTORY, "quarantine": QUARANTINE, **(more or {})}, sources)


@dataclass
class LoadResult:
    store: TableStore
    load_id: str             # names the load, for taking it back
    concerts: DataFrame      # the appended concert rows
    first_error: DataFrame   # at most one row: line_no, error (and file) of the first bad line


def _loads(store: TableStore) -> list[dict]:
    return list(store.meta.get("loads", []))


def _record(store: TableStore, entry: dict) -> dict:
    loads = [e for e in _loads(store) if e["id"] != entry["id"]] + [entry]
    return {"loads": loads}


def _write_plan(store: TableStore, entry: dict, rows: DataFrame, base: History,
                quarantine: DataFrame | None) -> TableStore:
    """Commit the new rows table by table, parents first.

    Each commit records the table's data folder under the load's entry, so
    a table committed by an earlier, interrupted run is read back instead
    of written again, and later tables are planned from what was written.
    """
    spark = store.spark
    planner = LoadPlanner(rows, base)
    if quarantine is not None and "quarantine" not in entry["done"]:
        entry = {**entry, "done": entry["done"] + ["quarantine"]}
        store = store.commit(append={"quarantine": quarantine}, meta=_record(store, entry))
    written: dict[str, DataFrame] = {}
    for name in schema.HISTORY_ORDER:
        if name in entry["done"]:
            written[name] = spark.read.schema(schema.HISTORY[name]).parquet(entry["folders"][name])
            continue
        if name == "city":
            df = planner.cities()
        elif name == "venue":
            df = planner.venues(written["city"])
        elif name == "band":
            df = planner.bands()
        else:
            df = planner.concerts(written["city"], written["venue"], written["band"])
        folder = store.new_folder(name)
        entry = {**entry, "done": entry["done"] + [name], "folders": {**entry.get("folders", {}), name: folder}}
        store = store.commit(append={name: df}, meta=_record(store, entry), folders={name: folder})
        written[name] = spark.read.schema(schema.HISTORY[name]).parquet(folder)
    entry = {**entry, "state": "completed"}
    return store.commit(meta=_record(store, entry))


def check_log(fields: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Every line typed, with its ``error`` (NULL when loadable), staged in the shared work folder.

    The log is split, checked and typed in this one pass. All that a load
    needs later, such as the first bad line, is read from the staged copy.
    """
    return staged(fields.select(*typed_columns(), error_of(fields).alias("error"), *keep), "checked-log")


def first_bad(checked: DataFrame, *also: str) -> dict | None:
    """The first bad line: ``line_no``, ``error`` and the columns ``also``."""
    found = checked.where("error is not null").agg(F.min_by(F.struct("line_no", "error", *also), "line_no")).first()[0]
    return found.asDict() if found else None


def loadable(checked: DataFrame, stop: dict | None, mode: str = "prefix") -> DataFrame:
    """The rows to load of a checked log.

    With ``mode='prefix'`` they are the lines before the first bad one,
    ``stop``, a cut that the Parquet scan makes; otherwise all good lines.
    """
    if mode != "prefix":
        return checked.where("error is null").drop("error")
    return (checked if stop is None else checked.where(F.col("line_no") < F.lit(stop["line_no"]))).drop("error")


def stage_rows(fields: DataFrame) -> DataFrame:
    """The typed rows before the first bad line (the same as ``valid_prefix``), staged."""
    checked = check_log(fields)
    return loadable(checked, first_bad(checked))


def load_log(
    store: TableStore,
    fields: DataFrame,
    log_name: str,
    mode: str = "prefix",
) -> LoadResult:
    """Append a split log to the history in ``store``.

    ``mode='prefix'`` loads the lines before the first bad one, as a load
    that stops at the first error does; ``mode='quarantine'`` loads every
    good line and appends the bad ones to the ``quarantine`` table, with their
    raw text from a column ``line`` of ``fields``. A column ``file`` names the
    file of the first bad line. Every call is a new load: loading the same log
    twice doubles its concerts (the dimensions do not change).
    """
    entry = {"id": uuid.uuid4().hex, "log": log_name, "mode": mode, "base_version": store.version,
             "state": "started", "done": []}
    return _load(store, fields, entry)


def _load(store: TableStore, fields: DataFrame, entry: dict) -> LoadResult:
    """Start the load of ``entry``, or go on with it."""
    also = [c for c in ("line", "file") if c in fields.columns]
    checked = check_log(fields, also)
    stop = first_bad(checked, *[c for c in also if c == "file"])
    if "first_error" not in entry:
        entry = {**entry, "first_error": stop}
        store = store.commit(meta=_record(store, entry))
    quarantine = checked.where("error is not null").select("line_no", "line", "error") \
        if entry["mode"] == "quarantine" and "line" in also else None
    rows = loadable(checked, stop, entry["mode"]).drop(*also)
    store = _write_plan(store, entry, rows, history_of(store.at(entry["base_version"])), quarantine)
    return LoadResult(store, entry["id"], _appended_concerts(store, entry["id"]), _error_row(store, entry["id"]))


def _error_row(store: TableStore, load_id: str) -> DataFrame:
    """The first bad line of a load, from its entry; no row if there is none."""
    found = next(e for e in _loads(store) if e["id"] == load_id)["first_error"]
    layout = "line_no bigint, error string" + (", file string" if found and "file" in found else "")
    return store.spark.createDataFrame([tuple(found.values())] if found else [], layout)


def _appended_concerts(store: TableStore, load_id: str) -> DataFrame:
    entry = next(e for e in _loads(store) if e["id"] == load_id)
    folder = entry.get("folders", {}).get("concert")
    if not folder:
        return store.spark.createDataFrame([], schema.CONCERT)
    return store.spark.read.schema(schema.CONCERT).parquet(folder)


def resume_load(store: TableStore, fields: DataFrame, log_name: str, mode: str = "prefix") -> LoadResult:
    """Finish the last unfinished load of ``log_name``, or start one.

    The plan is recomputed against the tables as of the version the load
    began on, so ids come out as one uninterrupted load would give them;
    tables the stopped run already committed are not written again. When
    the last load of this log completed, nothing is appended.
    """
    mine = [e for e in _loads(store) if e["log"] == log_name and e["state"] != UNDONE]
    if not mine:
        return load_log(store, fields, log_name, mode)
    if mine[-1]["state"] != "completed":
        return _load(store, fields, mine[-1])
    return LoadResult(store, mine[-1]["id"], _appended_concerts(store, mine[-1]["id"]), _error_row(store, mine[-1]["id"]))


def undo_load(store: TableStore, load_id: str) -> tuple[TableStore, DataFrame]:
    """Take back one load: its concerts, and the cities, venues and bands that it created.

    Rows that the concerts of other loads need stay, until those loads are taken
    back too. All tables change in one commit. Every load's rows lie in data
    folders of their own, so no other file is read or written for this. Returns the
    store and ``(table_name, id)`` of each row removed. Lines that the load
    set aside in the quarantine table stay there.
    """
    spark, loads = store.spark, {e["id"]: e for e in _loads(store)}
    entry = loads.pop(load_id)
    if entry["state"] == UNDONE:
        return store, spark.createDataFrame([], "table_name string, id bigint")
    if any(e["state"] not in ("completed", UNDONE) for e in [entry, *loads.values()]):
        raise ValueError("a load hasn't ended; resume it first")
    paths = {name: store.manifest["tables"][name]["paths"] for name in schema.HISTORY}
    if any(entry["folders"][name] not in paths[name] for name in schema.HISTORY):
        raise ValueError("the tables were rewritten after this load, so its rows can't be told apart any more")

    def rows(name: str, folders: Sequence[str]) -> DataFrame:
        return spark.read.schema(schema.HISTORY[name]).parquet(*folders) if folders else spark.createDataFrame([], schema.HISTORY[name])

    others = rows("concert", [e["folders"]["concert"] for e in loads.values() if e["state"] == "completed" and e["folders"]["concert"] in paths["concert"]])
    venues = others.select(F.col("venueid").alias("id")).distinct()
    needed = {"venue": venues, "city": store.table("venue").join(venues, "id", "left_semi").select(F.col("cityid").alias("id")),
              "band": others.select(F.explode("otherbands").alias("id")).distinct(), "concert": venues.limit(0)}
    replace, keep, left, removed = {}, {}, {}, []
    for name in schema.HISTORY_ORDER:
        # What loads taken back earlier had to leave goes as well, once nothing needs it.
        folders = [entry["folders"][name], *[e["folders"][name] for e in loads.values() if e["state"] == UNDONE and e["folders"][name] in paths[name]]]
        made = rows(name, folders)
        left[name] = store.new_folder(name)
        replace[name] = made.join(needed[name], "id", "left_semi")
        keep[name] = [p for p in paths[name] if p not in folders]
        removed.append(made.join(needed[name], "id", "left_anti").select(F.lit(name).alias("table_name"), "id"))
    # Rows left behind are this load's from now on.
    undone = {**entry, "state": UNDONE, "folders": left}
    return store.commit(replace=replace, keep=keep, folders=left, meta=_record(store, undone)), reduce(DataFrame.unionByName, removed)


def clear_tables(store: TableStore) -> TableStore:
    """Empty the four history tables in one commit; schemas stay."""
    return store.commit(replace={name: None for name in schema.HISTORY})


def reset_and_reload(store: TableStore, fields: DataFrame, log_name: str) -> LoadResult:
    """Empty the history, then load the log: ids restart at 1."""
    return load_log(clear_tables(store), fields, log_name)


def row_counts(store: TableStore) -> DataFrame:
    """Rows left per history table."""
    parts = [store.table(name).agg(F.count(F.lit(1)).alias("n_rows")).select(
        F.lit(name).alias("table_name"), "n_rows") for name in schema.HISTORY_ORDER]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dedupe_history(store: TableStore) -> tuple[TableStore, DataFrame]:
    """Rewrite band and concert without exact repeated rows, in one commit.

    Returns the new store and per table the row counts before and after and
    the ids still on more than one row (rows equal in id but not in value).
    """
    before = {name: store.table(name) for name in ("band", "concert")}
    new = store.commit(replace={name: df.distinct() for name, df in before.items()})
    stats = []
    for name, old in before.items():
        after = new.table(name)
        conflicts = after.groupBy("id").count().where(F.col("count") > 1).agg(F.count(F.lit(1))).scalar()
        stats.append(
            old.agg(F.count(F.lit(1)).alias("rows_before")).select(
                F.lit(name).alias("table_name"), "rows_before",
                after.agg(F.count(F.lit(1))).scalar().alias("rows_after"),
                conflicts.alias("conflicts"),
            )
        )
    out = stats[0].unionByName(stats[1])
    return new, out.select("table_name", "rows_before", "rows_after",
                           (F.col("rows_before") - F.col("rows_after")).alias("removed"), "conflicts")
