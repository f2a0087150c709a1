"""Jobs that correct stored rows: merging a log, folding band names, taking out orphans, setting countries.

Stored data files are never changed. A job finds the files that hold a row to
change, writes those files' rows anew, and commits all tables it touches at
once, so a stop leaves either the old tables or the new ones.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gigbook import schema
from gigbook.functions.text import fold_alias
from gigbook.plans import load as ld
from gigbook.plans.reports import concerts_per_venue
from gigbook.plans.tables import History, table_path
from gigbook.session import fresh_work_dir, staged
from gigbook.sources.log import read_log_table, split_fields
from gigbook.sources.store import TableStore

NEW_VALUES = ("dateformat", "otherbands", "canceled", "price_boxoffice", "price_preselling")
# Two letters after a slash at the end of a city's name: its country, as in "Name/CH".
COUNTRY_SUFFIX = r"(?U)/([A-Za-z]{2})\s*\z"
ORPHANS = {"venue_orphans": schema.VENUE, "concert_orphans": schema.CONCERT}


@dataclass
class Rewrite:
    """The rows of all data files that hold one of some ids, and the other files of the table."""

    rows: DataFrame
    other_files: list[str]


def rows_to_rewrite(store: TableStore, name: str, ids: DataFrame) -> Rewrite:
    """Split a table's data files by whether they hold an ``id`` of ``ids``. The driver gets file names only."""
    table = store.table(name)
    hits = {r[0] for r in table.select("id", F.input_file_name().alias("file")).join(ids.select("id"), "id", "left_semi")
            .select("file").distinct().collect()}
    jvm = store.spark.sparkContext._jvm

    def plain(url: str) -> str:
        return jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(url)).toString()

    files = table.inputFiles()
    chosen = [plain(f) for f in files if f in hits]
    rows = store.spark.read.schema(store.schema(name)).parquet(*chosen) if chosen else table.limit(0)
    return Rewrite(rows, [plain(f) for f in files if f not in hits])


# --- merging a log that repeats or corrects concerts -------------------------

@dataclass
class Merged:
    store: TableStore
    changes: DataFrame            # action, then the concert as now stored
    first_error: dict | None


def merge_log(store: TableStore, fields: DataFrame) -> Merged:
    """Load a log whose lines may stand for stored concerts.

    A concert is known by its date and the names of its city and venue. The
    last line for a concert counts. It updates the stored concert with the
    highest id, or is appended if there is none. So a second run changes nothing.
    """
    checked = ld.check_log(fields)
    stop = ld.first_bad(checked)
    h, key = ld.history_of(store), ["dateofconcert", "city", "venue"]
    rows = ld.loadable(checked, stop)
    last = rows.groupBy(*key).agg(F.max_by(F.struct(*[c for c in rows.columns if c not in key]), "line_no").alias("_last")) \
        .select(*key, "_last.*")
    cities = h.city.select(F.col("id").alias("cityid"), F.col("name").alias("city"))
    venues = h.venue.select(F.col("id").alias("venueid"), F.col("name").alias("venue"), "cityid")
    # Narrowed to places in the log first, so that the concerts are joined once.
    places = venues.join(cities, "cityid").join(rows.select("city", "venue").distinct(), ["city", "venue"])
    stored = h.concert.select("id", "dateofconcert", "venueid").join(places, "venueid").groupBy(*key).agg(F.max("id").alias("id"))
    lines = staged(last.join(stored, key, "left"), "merged-lines")

    new, known = lines.where("id is null").drop("id"), lines.where("id is not null")
    every = ld.LoadPlanner(lines.drop("id"), h)
    # Corrected concerts may name new bands, but not new places.
    written = ld.write_new_rows(store, ld.LoadPlanner(new, h), every.bands())
    new_band = store.spark.read.schema(schema.BAND).parquet(written["band"])

    values = known.join(every.band_lists(new_band), "line_no", "left").select("id", F.struct(*NEW_VALUES).alias("new"))
    def value(column: str) -> Column:
        """Comparable: a missing list equals an empty one."""
        return F.coalesce(F.col(column), F.array().cast("array<bigint>")) if column.endswith("otherbands") else F.col(column)

    differs = reduce(lambda a, b: a | b, [~value(c).eqNullSafe(value(f"new.{c}")) for c in NEW_VALUES])
    updates = staged(h.concert.join(values, "id").where(differs).select("id", "new").dropDuplicates(["id"]), "updates")
    old = rows_to_rewrite(store, "concert", updates)
    rewritten = old.rows.join(updates, "id", "left").select(*[
        F.when(F.col("new").isNotNull(), F.col(f"new.{c}")).otherwise(F.col(c)).alias(c) if c in NEW_VALUES else F.col(c)
        for c in schema.CONCERT.names])
    store = store.commit(replace={"concert": rewritten}, keep={"concert": old.other_files}, written=written)

    appended = store.spark.read.schema(schema.CONCERT).parquet(written["concert"]).select(F.lit("appended").alias("action"), "*")
    updated = store.table("concert").join(updates.select("id"), "id", "left_semi").dropDuplicates(["id"]) \
        .select(F.lit("updated").alias("action"), *schema.CONCERT.names)
    return Merged(store, appended.unionByName(updated), stop)


# --- one id for the spellings of a band ---------------------------------------

def merge_band_aliases(store: TableStore) -> tuple[TableStore, DataFrame]:
    """Give bands whose names differ only by case, accents or white space one id, the highest.

    Returns the store and a row for each id merged away, with the mentions
    moved. Both tables change in one commit, so no list ever names a removed band.
    """
    h = ld.history_of(store)
    bands = h.bands()
    folded = bands.join(bands.select("name").distinct().withColumn("folded", fold_alias("name")), "name")
    best = folded.groupBy("folded").agg(F.max(F.struct("id", "name")).alias("best"))
    merges = staged(folded.join(best, "folded").where("id < best.id").select(
        F.col("id").alias("band_id"), "name", F.col("best.id").alias("survivor_id"), F.col("best.name").alias("survivor_name")), "band-merges")

    mentions = staged(h.concerts().select("id", F.explode("otherbands").alias("band_id"))
                      .join(merges.select("band_id", "survivor_id"), "band_id"), "moved-mentions")
    # A map for each bill with a merged band; its list keeps its order.
    moves = mentions.groupBy("id").agg(F.map_from_entries(F.collect_set(F.struct("band_id", "survivor_id"))).alias("moves"))
    old = rows_to_rewrite(store, "concert", moves)
    renamed = F.transform("otherbands", lambda b: F.coalesce(F.element_at("moves", b), b))
    concerts = old.rows.join(moves, "id", "left").withColumn(
        "otherbands", F.when(F.col("moves").isNull(), F.col("otherbands")).otherwise(renamed)).drop("moves")
    left = h.band.join(merges.select(F.col("band_id").alias("id")), "id", "left_anti")
    store = store.commit(replace={"concert": concerts, "band": left}, keep={"concert": old.other_files})
    counts = mentions.groupBy("band_id").agg(F.count(F.lit(1)).alias("n_mentions"))
    return store, merges.join(counts, "band_id", "left").fillna(0, ["n_mentions"])


# --- rows that point to nothing -------------------------------------------------

def quarantine_orphans(store: TableStore) -> tuple[TableStore, DataFrame]:
    """Move venues without a city, and concerts without a venue, to tables of their own.

    A concert whose venue leaves goes with it. The rows leave and arrive in one
    commit. Returns the store and a row for each id removed.
    """
    h = ld.history_of(store)
    venues = staged(h.venue.join(h.city.select(F.col("id").alias("cityid")), "cityid", "left_anti").select(*schema.VENUE.names), "venue-orphans")
    stay = h.venue.join(venues.select("id"), "id", "left_anti").select(F.col("id").alias("venueid"))
    concerts = staged(h.concert.join(stay, "venueid", "left_anti").select(*schema.CONCERT.names), "concert-orphans")
    replace, keep = {}, {}
    for name, gone in (("venue", venues), ("concert", concerts)):
        old = rows_to_rewrite(store, name, gone)
        replace[name] = old.rows.join(gone.select("id").distinct(), "id", "left_anti")
        keep[name] = old.other_files
    store = store.commit(replace=replace, keep=keep, append={"venue_orphans": venues, "concert_orphans": concerts})
    parts = [gone.groupBy("id").agg(F.first(to).alias("missing_id"), F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("table_name"), "id", "missing_id", "n_rows")
             for name, gone, to in (("venue", venues, "cityid"), ("concert", concerts, "venueid"))]
    return store, parts[0].unionByName(parts[1])


# --- countries of cities abroad ---------------------------------------------------

def set_countries(store: TableStore) -> TableStore:
    """Give each city the country that its name ends with. Loads store every city under the home country."""
    suffix = F.upper(F.regexp_extract("name", COUNTRY_SUFFIX, 1))
    country = F.when(suffix != "", suffix).otherwise(F.col("country"))
    wrong = staged(store.table("city").where(~country.eqNullSafe(F.col("country"))).select("id"), "cities-to-correct")
    if wrong.isEmpty():
        return store
    old = rows_to_rewrite(store, "city", wrong)
    return store.commit(replace={"city": old.rows.withColumn("country", country)}, keep={"city": old.other_files})


def count_countries(h: History) -> DataFrame:
    """Cities and concerts per country; concerts are counted per venue before any join."""
    cities = h.city.where("country is not null").select(F.col("id").alias("cityid"), "country").distinct()
    venues = h.venue.select(F.col("id").alias("venueid"), "cityid").join(cities, "cityid").select("venueid", "country").distinct()
    counts = concerts_per_venue(History(h.city, h.venue, h.band, h.concerts())).join(venues, "venueid") \
        .groupBy("country").agg(F.sum("n").alias("n_concerts"), F.sum("held").alias("n_held"))
    return cities.groupBy("country").agg(F.count(F.lit(1)).alias("n_cities")).join(counts, "country", "left") \
        .fillna(0, ["n_concerts", "n_held"])


# --- functions of (spark, folder) -----------------------------------------------

def _store(spark: SparkSession, folder: str) -> TableStore:
    return ld.new_store(spark, fresh_work_dir(spark, "history"), folder, ORPHANS)


def merge_log_at(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the folder's log into its history; returns the concerts appended and updated."""
    return merge_log(_store(spark, folder), split_fields(read_log_table(spark, table_path(folder, "log_lines")))).changes


def band_alias_merge_at(spark: SparkSession, folder: str) -> DataFrame:
    """Fold the spellings of each band onto one id; returns the ids merged away."""
    return merge_band_aliases(_store(spark, folder))[1]


def quarantine_orphans_at(spark: SparkSession, folder: str) -> DataFrame:
    """Take out venues and concerts that point to nothing; returns their ids."""
    return quarantine_orphans(_store(spark, folder))[1]


def city_countries_at(spark: SparkSession, folder: str) -> DataFrame:
    """Set the countries of cities abroad; returns the cities and concerts of each country."""
    return count_countries(ld.history_of(set_countries(_store(spark, folder))))
