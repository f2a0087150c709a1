"""The standing reports: the concert view, rankings and the listing.

* ``concert_view``  - every joined concert with city, venue and status
* ``top_cities``    - the 20 cities with most concerts (canceled included)
* ``top_bands``     - the 20 bands most often on the bill
* ``listing``       - all concerts newest first, with display dates and names
* ``listing_lines`` - the listing as a Markdown document with year headings
* ``ranking_lines`` - a ranking as a Markdown document

Counts are taken before joins wherever the join cannot change them (per
venue before venue and city, per band id before the band names), so the
fact table is aggregated map-side and only small tables are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gigbook import schema
from gigbook.functions import text as fx
from gigbook.operators.arrays import decode_array
from gigbook.operators.ordering import (
    Bucket,
    number_rows,
    previous_value,
    range_bucket,
    running_total,
)
from gigbook.operators.ranking import top_k
from gigbook.plans.tables import History
from gigbook.session import staged

# Width of an id range inside one date when numbering the listing.
ID_BUCKET_WIDTH = 1 << 20
# Width of a range of listing positions when finding year headings.
SEQ_BUCKET_WIDTH = 1 << 20


def places(h: History) -> DataFrame:
    """Concert rows joined to their venue and the venue's city.

    Rows whose venue or city is missing drop out; repeated rows stay.
    Adds ``city`` and ``venue`` names and ``cityid``.
    """
    venue = h.venue.select(F.col("id").alias("venueid"), F.col("name").alias("venue"), "cityid")
    city = h.city.select(F.col("id").alias("cityid"), F.col("name").alias("city"))
    return h.concert.join(venue, "venueid").join(city, "cityid")


def concerts_per_venue(h: History) -> DataFrame:
    """Concert rows counted per venue id, before any join (map-side combine)."""
    return h.concert.groupBy("venueid").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(~F.col("canceled")).alias("held"),
    )


def venue_places(h: History) -> DataFrame:
    """Venues joined to their city: venueid, venue, cityid, city."""
    venue = h.venue.select(F.col("id").alias("venueid"), F.col("name").alias("venue"), "cityid")
    city = h.city.select(F.col("id").alias("cityid"), F.col("name").alias("city"))
    return venue.join(city, "cityid")


def concert_view(h: History) -> DataFrame:
    """Date, city, venue (placeholders kept), band ids and status per concert."""
    return places(h).select(
        "dateofconcert", "city", "venue", "otherbands",
        F.when(F.col("canceled"), F.lit(schema.CANCELED_STATUS)).otherwise(F.lit("")).alias("status"),
    )


def city_counts(h: History, per_venue: DataFrame | None = None) -> DataFrame:
    """Joined concert rows per exact city name: n and held. ``per_venue`` has them counted already."""
    return (
        (concerts_per_venue(h) if per_venue is None else per_venue).join(venue_places(h), "venueid")
        .groupBy(F.col("city").alias("name"))
        .agg(F.sum("n").cast("bigint").alias("n"), F.sum("held").cast("bigint").alias("held"))
    )


def top_cities(h: History, k: int = 20, per_venue: DataFrame | None = None) -> DataFrame:
    """The k cities with most concert rows; ties by name descending."""
    counts = city_counts(h, per_venue)
    return top_k(counts, [F.col("n").desc(), F.col("name").desc()], k).select("rank", "name", "n")


def venue_ranking(h: History, k: int = 20) -> DataFrame:
    """The k venues with most concert rows (placeholders included); ties by
    city name, venue name (both descending), then venue id."""
    counts = concerts_per_venue(h).join(venue_places(h), "venueid")
    order = [F.col("n").desc(), F.col("city").desc(), F.col("venue").desc(), F.col("venueid").asc()]
    return top_k(counts, order, k).select("rank", "venue", "city", F.col("n").cast("bigint"))


def mentions_per_band(h: History) -> DataFrame:
    """Mentions per band id, known or not: every list element, repeats included."""
    return h.concert.select(F.explode("otherbands").alias("band_id")).groupBy("band_id").agg(F.count(F.lit(1)).alias("n"))


def band_mention_counts(h: History, per_band: DataFrame | None = None) -> DataFrame:
    """Mentions per known band with its name. ``per_band`` has them counted already."""
    names = h.bands().select(F.col("id").alias("band_id"), "name")
    return (mentions_per_band(h) if per_band is None else per_band).join(names, "band_id")


def top_bands(h: History, k: int = 20, per_band: DataFrame | None = None) -> DataFrame:
    """The k bands with most mentions; ties by name descending, then id."""
    counts = band_mention_counts(h, per_band)
    order = [F.col("n").desc(), F.col("name").desc(), F.col("band_id").asc()]
    return top_k(counts, order, k).select("rank", "name", "n")


def held_count(h: History) -> DataFrame:
    """One row: joined concert rows that were not canceled."""
    per_venue = concerts_per_venue(h).join(venue_places(h), "venueid")
    return per_venue.agg(F.coalesce(F.sum("held"), F.lit(0)).cast("bigint").alias("n"))


def concert_band_names(h: History) -> DataFrame:
    """Per distinct concert id with a non-empty list: the bill as names."""
    names = h.bands().select("id", "name")
    return decode_array(h.concerts(), "id", "otherbands", names, "band_names")


def listing(h: History) -> DataFrame:
    """All joined concerts newest first, numbered by ``seq`` from 1."""
    return newest_first(shown(h))


def shown(h: History) -> DataFrame:
    """Each joined concert as the listing shows it, in no order."""
    rows = places(h).select(
        "id", "dateofconcert", "dateformat", "city", "venue", "otherbands", "canceled")
    names = concert_band_names(h)
    return rows.join(names, "id", "left").select(
        "id", "dateofconcert",
        fx.format_date("dateofconcert", "dateformat").alias("date_text"),
        "city",
        fx.mask_placeholder("venue").alias("venue"),
        fx.join_list("band_names").alias("bands"),
        F.when(F.col("canceled"), F.lit(schema.CANCELED_MARK)).otherwise(F.lit("")).alias("status"),
        "canceled",
    )


def newest_first(rows: DataFrame) -> DataFrame:
    """Number the listing's rows by date descending, then concert id descending.

    Numbering is split by date and id range, so one busy date does not land in one task.
    """
    return number_rows(
        rows,
        order=[F.col("dateofconcert").desc(), F.col("id").desc()],
        buckets=[Bucket(F.col("dateofconcert"), ascending=False),
                 range_bucket("id", ID_BUCKET_WIDTH, ascending=False)],
        name="seq",
    )


def listing_rows(h: History) -> DataFrame:
    return listing(h).select("seq", "dateofconcert", "date_text", "city", "venue", "bands", "status")


def year_headings(numbered: DataFrame) -> DataFrame:
    """``seq``, ``year``, ``starts`` (1 where a heading goes) and ``section`` of each row, staged.

    Only two narrow columns of the listing go through the windows.

    A heading comes before the first row and before every row whose year
    label differs from the previous row's in ``seq`` order.
    """
    labelled = numbered.select("seq", fx.year_label("date_text").alias("year"))
    buckets = [range_bucket("seq", SEQ_BUCKET_WIDTH)]
    with_prev = previous_value(labelled, F.col("year"), [F.col("seq")], F.col("seq"), buckets, "_prev_year")
    starts = with_prev.withColumn(
        "starts",
        F.when(F.col("_prev_year").isNull() | (F.col("_prev_year") != F.col("year")), F.lit(1)).otherwise(F.lit(0)),
    ).drop("_prev_year")
    return staged(running_total(starts, F.col("starts"), [F.col("seq")], buckets, "section"), "headings")


def year_sections(h: History, spark: SparkSession) -> DataFrame:
    """One row per year heading of the listing: its rows' seq range and count."""
    sections = year_headings(staged(listing_rows(h).select("seq", "date_text"), "listing"))
    return sections.groupBy("section").agg(
        F.first("year").alias("year"),  # one label per section by construction
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.count(F.lit(1)).alias("n"),
    ).select(F.col("section").cast("bigint"), "year", "first_seq", "last_seq", "n")


def listing_lines(h: History, spark: SparkSession) -> DataFrame:
    """The listing document as ``(line_no, line)``."""
    lines = listing_document(h)
    return number_rows(lines, order=[F.col(c) for c in lines.columns if c != "line"],
                       buckets=[Bucket(F.col("day")), range_bucket("nth", ID_BUCKET_WIDTH)], name="line_no").select("line_no", "line")


def listing_document(h: History) -> DataFrame:
    """The listing document of a history, in the form of ``document_of``."""
    return document_of(staged(shown(h), "listing"))


def document_of(rows: DataFrame) -> DataFrame:
    """The document of the listing's stored rows, which may be in any order: each ``line``, after the columns that sort it.

    A sentence with the held total, an empty line, two header lines, then
    the rows newest first under one-cell bold year headings, then one empty line.

    A line's place follows from its concert's date, id and year label, so lines
    needn't be numbered to be sorted, and only narrow columns go through the
    window that finds the headings.
    """
    placed = rows.where("dateofconcert is not null and id is not null").select(
        (-F.unix_date("dateofconcert")).alias("day"), (-F.col("id")).alias("nth"), fx.year_label("date_text").alias("year"),
        F.lit(1).alias("below"), fx.table_line("date_text", "city", "venue", "bands", "status").alias("line"), "canceled")
    order = ["day", "nth", "year"]
    headings = previous_value(
        placed.select(*order), F.col("year"), [F.col(c) for c in order], F.struct(*order),
        [Bucket(F.col("day")), range_bucket("nth", ID_BUCKET_WIDTH)], "before",
    ).where("before is null or before != year").select(
        *order, F.lit(0).alias("below"), F.concat(F.lit("| **"), F.col("year"), F.lit("** |")).alias("line"))
    held = placed.agg(F.count_if(~F.col("canceled"))).scalar()
    first, last = -(1 << 31), (1 << 31) - 1  # days before and after all others
    fixed = rows.sparkSession.createDataFrame(
        [(first, 1, "", 0, ""), (first, 2, "", 0, ""), (first, 3, "", 0, schema.LISTING_HEADER), (first, 4, "", 0, schema.LISTING_RULE),
         (last, 1, "", 0, "")], "day int, nth bigint, year string, below int, line string",
    ).withColumn("line", F.when((F.col("day") == first) & (F.col("nth") == 1), F.format_string(schema.LISTING_TOTAL.replace("{n}", "%d"), held))
                 .otherwise(F.col("line")))
    return fixed.unionByName(headings).unionByName(placed.drop("canceled"))


def ranking_lines(top: DataFrame, title: str) -> DataFrame:
    """A ranking document: header, rule, one line per rank, empty line."""
    spark = top.sparkSession
    head = spark.createDataFrame(
        [(1, schema.RANKING_HEADER.format(title=title)), (2, schema.RANKING_RULE)], "line_no bigint, line string")
    body = top.select((F.col("rank") + 2).cast("bigint").alias("line_no"),
                      fx.table_line("rank", "name", "n").alias("line"))
    n = top.agg(F.count(F.lit(1))).scalar()
    tail = spark.range(1).select((F.lit(3) + n).cast("bigint").alias("line_no"), F.lit("").alias("line"))
    return head.unionByName(body).unionByName(tail)


def city_listing(h: History, spark: SparkSession, city: str) -> DataFrame:
    """The listing rows of one exact city name, numbered from 1."""
    cities = h.city.where(F.col("name") == F.lit(city))
    venues = h.venue.join(cities.select(F.col("id").alias("cityid")), "cityid", "left_semi").select(h.venue.columns)
    concerts = h.concert.join(venues.select(F.col("id").alias("venueid")), "venueid", "left_semi")
    return listing_rows(History(cities, venues, h.band, concerts.select(h.concert.columns)))


def listing_lines_by_year(h: History, spark: SparkSession) -> DataFrame:
    """One listing document per year label: ``(year_label, line_no, line)``."""
    numbered = staged(listing(h)).withColumn("year_label", fx.year_label("date_text"))
    within = number_rows(
        numbered, order=[F.col("seq")], buckets=[range_bucket("seq", SEQ_BUCKET_WIDTH)],
        name="pos", partition=["year_label"],
    )
    body = within.select(
        "year_label", (F.col("pos") + 5).cast("bigint").alias("line_no"),
        fx.table_line("date_text", "city", "venue", "bands", "status").alias("line"))
    per_label = numbered.groupBy("year_label").agg(
        F.count_if(~F.col("canceled")).alias("held"), F.count(F.lit(1)).alias("rows"))
    fixed = per_label.select(
        "year_label",
        F.explode(F.array(
            F.struct(F.lit(1).cast("bigint").alias("line_no"),
                     F.format_string(schema.LISTING_TOTAL.replace("{n}", "%d"), F.col("held")).alias("line")),
            F.struct(F.lit(2).cast("bigint").alias("line_no"), F.lit("").alias("line")),
            F.struct(F.lit(3).cast("bigint").alias("line_no"), F.lit(schema.LISTING_HEADER).alias("line")),
            F.struct(F.lit(4).cast("bigint").alias("line_no"), F.lit(schema.LISTING_RULE).alias("line")),
            F.struct(F.lit(5).cast("bigint").alias("line_no"),
                     F.concat(F.lit("| **"), F.col("year_label"), F.lit("** |")).alias("line")),
            F.struct((F.col("rows") + 6).cast("bigint").alias("line_no"), F.lit("").alias("line")),
        )).alias("l"),
    ).select("year_label", "l.*")
    return fixed.unionByName(body)


def band_mentions(h: History) -> DataFrame:
    """One row per list element of each distinct concert, with the band name."""
    items = h.concerts().select(F.col("id").alias("concert_id"), F.posexplode("otherbands").alias("pos", "band_id"))
    names = h.bands().select(F.col("id").alias("band_id"), "name")
    return items.join(names, "band_id", "left").select(
        "concert_id", (F.col("pos") + 1).cast("int").alias("pos"), "band_id", "name")


def concert_bands(h: History) -> DataFrame:
    """Per distinct concert id: bill size, bill as text, unknown ids."""
    names = h.bands().select("id", "name")
    items = h.concerts().select(F.col("id").alias("concert_id"), F.posexplode("otherbands").alias("pos", "band_id"))
    named = items.join(names.withColumnRenamed("id", "band_id"), "band_id", "left")
    per_concert = named.groupBy("concert_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("pos", "name"))), lambda s: s["name"]).alias("names"),
        F.count_if(F.col("name").isNull()).alias("n_unknown"),
    )
    return h.concerts().select("id", "otherbands").join(
        per_concert.withColumnRenamed("concert_id", "id"), "id", "left"
    ).select(
        "id",
        F.coalesce(F.size("otherbands"), F.lit(0)).cast("bigint").alias("n_bands"),
        fx.join_list("names").alias("bands"),
        F.coalesce(F.col("n_unknown"), F.lit(0)).cast("bigint").alias("n_unknown"),
    )


def mask_placeholder(h: History) -> DataFrame:
    return h.venue.select("id", "name", fx.mask_placeholder("name").alias("shown"))


def format_dates(h: History) -> DataFrame:
    text = fx.format_date("dateofconcert", "dateformat")
    return h.concerts().select(
        "id", "dateofconcert", "dateformat", text.alias("date_text"), fx.year_label(text).alias("year"))
