"""Statistics over the concert history and the raw log.

Most counts are taken per venue id (or per band id) on the fact table
first, where Spark combines them map-side, and only the small per-venue
result is joined to venue and city names. That keeps a venue or band that
holds a large share of all rows from concentrating work in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gigbook import schema
from gigbook.functions import text as fx
from gigbook.operators.ordering import Bucket, previous_value, range_bucket, running_total
from gigbook.plans.cleaning import good_lines
from gigbook.plans.reports import places, venue_places
from gigbook.plans.tables import History, log_fields, log_lines
from gigbook.session import staged
from gigbook.sources.log import strip_carriage_return

ID_BUCKET_WIDTH = 1 << 20
LINE_BUCKET_WIDTH = 1 << 20


def _year(c: str = "dateofconcert") -> Column:
    return F.year(c).cast("int")


def _per_venue_year(h: History) -> DataFrame:
    """Concert rows per (venue, year), joined to venue and city names."""
    per = h.concert.groupBy("venueid", _year().alias("year")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("canceled")).alias("held"))
    return per.join(venue_places(h), "venueid")


def concerts_per_year(h: History) -> DataFrame:
    return _per_venue_year(h).groupBy("year").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.sum("held").cast("bigint").alias("held"),
        (F.sum("n") - F.sum("held")).cast("bigint").alias("canceled"),
        F.count_distinct("city").alias("n_cities"),
        F.count_distinct("venueid").alias("n_venues"),
    )


def city_year_counts(h: History) -> DataFrame:
    per = _per_venue_year(h).groupBy("city", "year").agg(
        F.sum("n").cast("bigint").alias("n"), F.sum("held").cast("bigint").alias("held"))
    place = Window.partitionBy("year").orderBy(F.col("n").desc(), F.col("city").asc())
    return per.withColumn("rank_in_year", F.row_number().over(place).cast("bigint")) \
        .select("city", "year", "n", "held", "rank_in_year")


def yearly_top_city(h: History) -> DataFrame:
    per = _per_venue_year(h).groupBy("city", "year").agg(F.sum("n").cast("bigint").alias("n"))
    best = per.groupBy("year").agg(
        F.max_by(F.struct("n", "city"), F.struct("n", "city")).alias("top"),
        F.sum("n").alias("total"),
    )
    return best.select("year", F.col("top.city").alias("city"), F.col("top.n").alias("n"),
                       (F.col("top.n") / F.col("total")).cast("double").alias("share"))


def cancellation_rate_by_city(h: History, min_rows: int = 10) -> DataFrame:
    per = h.concert.groupBy("venueid").agg(F.count(F.lit(1)).alias("n"), F.count_if("canceled").alias("c"))
    by_city = per.join(venue_places(h), "venueid").groupBy("city").agg(
        F.sum("n").cast("bigint").alias("n"), F.sum("c").cast("bigint").alias("canceled"))
    return by_city.where(F.col("n") >= min_rows) \
        .select("city", "n", "canceled", (F.col("canceled") / F.col("n")).cast("double").alias("rate"))


def unknown_venue_share(h: History) -> DataFrame:
    per = h.concert.groupBy("venueid").agg(F.count(F.lit(1)).alias("n"))
    joined = per.join(venue_places(h), "venueid").withColumn("unknown", F.col("venue").startswith("?"))
    by_city = joined.groupBy("city").agg(
        F.sum("n").cast("bigint").alias("n"),
        F.coalesce(F.sum(F.when(F.col("unknown"), F.col("n"))), F.lit(0)).cast("bigint").alias("n_unknown"),
        F.count_distinct(F.when(~F.col("unknown"), F.col("venueid"))).alias("n_known_venues"),
    )
    return by_city.select("city", "n", "n_unknown", (F.col("n_unknown") / F.col("n")).cast("double").alias("share"),
                          "n_known_venues")


def city_first_last(h: History) -> DataFrame:
    per = h.concert.groupBy("venueid").agg(
        F.min("dateofconcert").alias("first_date"), F.max("dateofconcert").alias("last_date"),
        F.count(F.lit(1)).alias("n"))
    joined = per.join(venue_places(h), "venueid")
    return joined.groupBy("city").agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.sum("n").cast("bigint").alias("n"),
        F.count_distinct("venueid").alias("n_venues"),
        F.coalesce(F.sum(F.when(F.col("venue").startswith("?"), F.col("n"))), F.lit(0)).cast("bigint")
        .alias("n_placeholder"),
    )


def new_cities_per_year(h: History) -> DataFrame:
    held = h.concert.where(~F.col("canceled")).groupBy("venueid", _year().alias("year")).agg(F.count(F.lit(1)).alias("n"))
    played = held.join(venue_places(h), "venueid").select("city", "year").distinct()
    debut = played.groupBy("city").agg(F.min("year").alias("debut"))
    per_year = played.groupBy("year").agg(F.count(F.lit(1)).alias("n_cities"))
    debuts = debut.groupBy(F.col("debut").alias("year")).agg(F.count(F.lit(1)).alias("new_cities"))
    # One row per calendar year: a window over a few dozen rows.
    upto = Window.orderBy("year").rowsBetween(Window.unboundedPreceding, 0)
    return per_year.join(debuts, "year", "left").select(
        "year", "n_cities",
        F.coalesce(F.col("new_cities"), F.lit(0)).cast("bigint").alias("new_cities"),
        F.sum(F.coalesce(F.col("new_cities"), F.lit(0))).over(upto).cast("bigint").alias("cumulative_cities"),
    )


def weekday_profile(h: History) -> DataFrame:
    dated = h.concert.where(F.col("dateformat").rlike("dd|DD"))
    per = dated.groupBy("venueid", (F.weekday("dateofconcert") + 1).cast("int").alias("weekday")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(~F.col("canceled")).alias("held"))
    joined = per.join(venue_places(h).select("venueid"), "venueid")
    days = joined.groupBy("weekday").agg(F.sum("n").cast("bigint").alias("n"),
                                         F.sum("held").cast("bigint").alias("held"))
    total = days.agg(F.sum("n")).scalar()
    return days.select("weekday", "n", "held", (F.col("n") / total).cast("double").alias("share"))


def bill_size_distribution(h: History) -> DataFrame:
    sized = h.concerts().select(F.coalesce(F.size("otherbands"), F.lit(0)).cast("int").alias("bill_size"), "canceled")
    return sized.groupBy("bill_size").agg(F.count(F.lit(1)).alias("n_concerts"),
                                          F.count_if("canceled").alias("n_canceled"))


def price_summary_by_year(h: History) -> DataFrame:
    def avg(c: str) -> Column:
        return (F.sum(c).cast("double") / F.count(c)).cast("double")

    return h.concerts().groupBy(_year().alias("year")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count("price_boxoffice").alias("n_box"),
        F.min("price_boxoffice").alias("min_box"), F.max("price_boxoffice").alias("max_box"),
        avg("price_boxoffice").alias("avg_box"),
        F.count("price_preselling").alias("n_pre"),
        F.min("price_preselling").alias("min_pre"), F.max("price_preselling").alias("max_pre"),
        avg("price_preselling").alias("avg_pre"),
    )


def duplicate_concerts(h: History) -> DataFrame:
    groups = h.concerts().groupBy("dateofconcert", "venueid").agg(
        F.count(F.lit(1)).alias("n_ids"),
        F.count_if("canceled").alias("n_canceled"),
        F.array_sort(F.collect_list("id")).alias("ids"),
    ).where(F.col("n_ids") >= 2)
    venue = h.venue.select(F.col("id").alias("venueid"), F.col("name").alias("venue"), "cityid")
    city = h.city.select(F.col("id").alias("cityid"), F.col("name").alias("city"))
    return groups.join(venue, "venueid", "left").join(city, "cityid", "left").select(
        "dateofconcert", "venueid", "venue", "city", "n_ids", "n_canceled", "ids")


def days_between_concerts(h: History) -> DataFrame:
    held = places(History(h.city, h.venue, h.band, h.concerts())).where(~F.col("canceled")) \
        .select("id", "dateofconcert", "city")
    prev = previous_value(
        held, F.struct("id", "city", "dateofconcert"),
        order=[F.col("dateofconcert"), F.col("id")],
        order_key=F.struct("dateofconcert", "id"),
        buckets=[Bucket(F.col("dateofconcert")), range_bucket("id", ID_BUCKET_WIDTH)],
        name="prev",
    )
    return prev.select(
        "id", "dateofconcert", "city",
        F.col("prev.id").alias("prev_id"), F.col("prev.city").alias("prev_city"),
        F.date_diff("dateofconcert", F.col("prev.dateofconcert")).cast("int").alias("gap_days"),
    )


def tour_runs(h: History) -> DataFrame:
    held = places(History(h.city, h.venue, h.band, h.concerts())) \
        .where(~F.col("canceled") & (F.col("dateformat") != "yyyy")).select("id", "dateofconcert", "city")
    # Distinct calendar days form a small table (a few hundred per year),
    # so one ordered window over them is cheap whatever the number of rows.
    days = held.select("dateofconcert").distinct()
    run_key = F.date_sub("dateofconcert", F.row_number().over(Window.orderBy("dateofconcert")))
    runs = days.withColumn("run", run_key)
    spans = runs.groupBy("run").agg(F.min("dateofconcert").alias("start_date"),
                                    F.max("dateofconcert").alias("end_date"),
                                    F.count(F.lit(1)).cast("int").alias("n_days")).where(F.col("n_days") >= 2)
    members = held.join(runs, "dateofconcert").groupBy("run").agg(
        F.count_distinct("id").alias("n_concerts"), F.count_distinct("city").alias("n_cities"))
    return spans.join(members, "run").select("start_date", "end_date", "n_days", "n_concerts", "n_cities")


# --- bands -----------------------------------------------------------------

def band_counts(h: History) -> DataFrame:
    per = h.concert.select("id", F.explode("otherbands").alias("band_id")).groupBy("band_id", "id").count()
    counts = per.groupBy("band_id").agg(F.sum("count").cast("bigint").alias("n"),
                                        F.count(F.lit(1)).alias("n_concerts"))
    return counts.join(h.bands().select(F.col("id").alias("band_id"), "name"), "band_id") \
        .select("band_id", "name", "n", "n_concerts")


def band_first_last(h: History) -> DataFrame:
    per = h.concerts().select("id", "dateofconcert", "canceled",
                              F.explode(F.array_distinct("otherbands")).alias("band_id"))
    agg = per.groupBy("band_id").agg(
        F.min("dateofconcert").alias("first_date"), F.max("dateofconcert").alias("last_date"),
        F.count(F.lit(1)).alias("n_concerts"), F.count_if(~F.col("canceled")).alias("n_held"))
    return agg.join(h.bands().select(F.col("id").alias("band_id"), "name"), "band_id").select(
        "band_id", "name", "first_date", "last_date", "n_concerts", "n_held",
        F.date_diff("last_date", "first_date").cast("int").alias("span_days"))


def band_year_activity(h: History) -> DataFrame:
    per = h.concert.select("id", "dateofconcert", F.explode("otherbands").alias("band_id")) \
        .groupBy("band_id", _year().alias("year"), "id").agg(
            F.count(F.lit(1)).alias("n"), F.min("dateofconcert").alias("d0"), F.max("dateofconcert").alias("d1"))
    agg = per.groupBy("band_id", "year").agg(
        F.sum("n").cast("bigint").alias("n"), F.count(F.lit(1)).alias("n_concerts"),
        F.min("d0").alias("first_date"), F.max("d1").alias("last_date"))
    return agg.join(h.bands().select(F.col("id").alias("band_id"), "name"), "band_id").select(
        "band_id", "year", "name", "n", "n_concerts", "first_date", "last_date")


# --- the raw log -----------------------------------------------------------

def log_profile(fields: DataFrame) -> DataFrame:
    names = list(schema.LOG_FIELDS)
    stacked = fields.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("field"), F.col(n).alias("value")) for i, n in enumerate(names)
    ])).alias("f")).select("f.*")
    agg = stacked.groupBy("field").agg(
        F.count("value").alias("n_present"),
        F.count_if(F.col("value") == "").alias("n_empty"),
        F.count_distinct(F.when(F.col("value") != "", F.col("value"))).alias("n_distinct"),
        F.coalesce(F.max(F.length("value")), F.lit(0)).cast("int").alias("max_length"),
    )
    spark = fields.sparkSession
    catalog = spark.createDataFrame(list(enumerate(names)), "field int, name string")
    return catalog.join(agg, "field", "left").select(
        "field", "name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_present", "n_empty", "n_distinct")],
        F.coalesce(F.col("max_length"), F.lit(0)).cast("int").alias("max_length"),
    )


def repeated_log_lines(lines: DataFrame) -> DataFrame:
    text = lines.select("line_no", strip_carriage_return(F.col("line")).alias("line"))
    return text.groupBy("line").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
    ).where(F.col("n") >= 2)


def late_log_lines(fields: DataFrame) -> DataFrame:
    # The running maximum reads its input twice (bucket maxima, then rows);
    # staging the two small columns keeps the raw log to one parse.
    good = staged(good_lines(fields).select("line_no", fx.parse_date("date_text").alias("dateofconcert")),
                  "late-lines")
    running = running_total(good, F.col("dateofconcert"), [F.col("line_no")],
                            [range_bucket("line_no", LINE_BUCKET_WIDTH)], "max_before", how="max", inclusive=False)
    return running.where(F.col("dateofconcert") < F.col("max_before")).select(
        "line_no", "dateofconcert", "max_before",
        F.date_diff("max_before", "dateofconcert").cast("int").alias("days_late"))


# --- queries over a folder -------------------------------------------------

def _h(spark: SparkSession, folder: str) -> History:
    return History.read(spark, folder)


def concerts_per_year_at(spark: SparkSession, folder: str) -> DataFrame:
    return concerts_per_year(_h(spark, folder))

def city_year_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    return city_year_counts(_h(spark, folder))

def yearly_top_city_at(spark: SparkSession, folder: str) -> DataFrame:
    return yearly_top_city(_h(spark, folder))

def cancellation_rate_by_city_at(spark: SparkSession, folder: str) -> DataFrame:
    return cancellation_rate_by_city(_h(spark, folder))

def unknown_venue_share_at(spark: SparkSession, folder: str) -> DataFrame:
    return unknown_venue_share(_h(spark, folder))

def city_first_last_at(spark: SparkSession, folder: str) -> DataFrame:
    return city_first_last(_h(spark, folder))

def new_cities_per_year_at(spark: SparkSession, folder: str) -> DataFrame:
    return new_cities_per_year(_h(spark, folder))

def weekday_profile_at(spark: SparkSession, folder: str) -> DataFrame:
    return weekday_profile(_h(spark, folder))

def bill_size_distribution_at(spark: SparkSession, folder: str) -> DataFrame:
    return bill_size_distribution(_h(spark, folder))

def price_summary_by_year_at(spark: SparkSession, folder: str) -> DataFrame:
    return price_summary_by_year(_h(spark, folder))

def duplicate_concerts_at(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_concerts(_h(spark, folder))

def days_between_concerts_at(spark: SparkSession, folder: str) -> DataFrame:
    return days_between_concerts(_h(spark, folder))

def tour_runs_at(spark: SparkSession, folder: str) -> DataFrame:
    return tour_runs(_h(spark, folder))

def band_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    return band_counts(_h(spark, folder))

def band_first_last_at(spark: SparkSession, folder: str) -> DataFrame:
    return band_first_last(_h(spark, folder))

def band_year_activity_at(spark: SparkSession, folder: str) -> DataFrame:
    return band_year_activity(_h(spark, folder))

def log_profile_at(spark: SparkSession, folder: str) -> DataFrame:
    return log_profile(log_fields(spark, folder))

def late_log_lines_at(spark: SparkSession, folder: str) -> DataFrame:
    return late_log_lines(log_fields(spark, folder))



def repeated_log_lines_at(spark: SparkSession, folder: str) -> DataFrame:
    return repeated_log_lines(log_lines(spark, folder))
