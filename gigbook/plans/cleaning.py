"""Checking and typing raw log lines.

A line can be loaded when it has at least eight fields, a real day-first
or ISO date, well-formed prices that fit DECIMAL(6,2), names that fit the
255-character columns and a supported display pattern. ``validate_rows``
names the first rule a line breaks; ``type_rows`` turns the loadable lines
into concert fields; ``valid_prefix`` keeps what a load that stops at the
first bad line would store.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gigbook import schema
from gigbook.functions import text as fx
from gigbook.plans.tables import log_fields

# The load rules, in the order they are checked.
ERRORS = ("too few fields", "bad date", "bad price", "price overflow", "too long", "bad pattern")


def _too_long(fields: DataFrame) -> Column:
    venue = fx.fill_placeholder("venue", "city")
    # Only a field longer than the limit can hold a name over it; the list
    # is split for those rows alone (``&`` evaluates its right side lazily).
    band_too_long = (F.length("bands_text") > schema.MAX_NAME_LENGTH) & F.exists(
        fx.split_list("bands_text"), lambda b: F.length(b) > schema.MAX_NAME_LENGTH)
    return (
        (F.length("city") > schema.MAX_NAME_LENGTH)
        | (F.length(venue) > schema.MAX_NAME_LENGTH)
        | F.coalesce(band_too_long, F.lit(False))
        | (F.length("pattern") > schema.MAX_PATTERN_LENGTH)
    )


def _rules(fields: DataFrame) -> list[Column]:
    return [
        F.col("n_fields") < 8,
        fx.parse_date("date_text").isNull(),
        fx.bad_price("boxoffice_text") | fx.bad_price("presale_text"),
        fx.price_overflow("boxoffice_text") | fx.price_overflow("presale_text"),
        _too_long(fields),
        fx.bad_pattern("pattern"),
    ]


def error_of(fields: DataFrame) -> Column:
    """The first load rule a split line breaks, or NULL for a good line."""
    return F.coalesce(*[F.when(rule, F.lit(name)) for name, rule in zip(ERRORS, _rules(fields))])


def is_bad(fields: DataFrame) -> Column:
    """True when a split line breaks any load rule; never NULL.

    Filter on this rather than on ``error_of``: a filter on a computed
    column is pushed below the projection with the expression copied, so
    the rules would run twice per line.
    """
    return F.coalesce(reduce(lambda a, b: a | b, _rules(fields)), F.lit(False))


def with_errors(fields: DataFrame) -> DataFrame:
    """Split lines with an ``error`` column (NULL when loadable)."""
    return fields.withColumn("error", error_of(fields))


def bad_lines(fields: DataFrame) -> DataFrame:
    """Split lines that cannot be loaded, with their ``error``."""
    return fields.where(is_bad(fields)).withColumn("error", error_of(fields))


def good_lines(fields: DataFrame) -> DataFrame:
    """Split lines that can be loaded."""
    return fields.where(~is_bad(fields))


def validate_rows(fields: DataFrame) -> DataFrame:
    """One row per line that cannot be loaded: ``line_no`` and ``error``."""
    return bad_lines(fields).select("line_no", "error")


def typed_columns() -> list[Column]:
    return [
        F.col("line_no"),
        fx.parse_date("date_text").alias("dateofconcert"),
        F.when(F.col("pattern") != F.lit(""), F.col("pattern"))
        .otherwise(F.lit(schema.DEFAULT_DATE_PATTERN)).alias("dateformat"),
        F.col("city"),
        fx.fill_placeholder("venue", "city").alias("venue"),
        fx.split_list("bands_text").alias("bands"),
        fx.parse_flag("canceled_text").alias("canceled"),
        fx.parse_price("boxoffice_text").alias("price_boxoffice"),
        fx.parse_price("presale_text").alias("price_preselling"),
    ]


def type_rows(fields: DataFrame) -> DataFrame:
    """Typed concert fields of every loadable line; the note is dropped."""
    return good_lines(fields).select(*typed_columns())


def first_bad_line(fields: DataFrame) -> Column:
    """Scalar subquery: the smallest line_no of a bad line, NULL if none."""
    return fields.where(is_bad(fields)).agg(F.min("line_no")).scalar()


def valid_prefix(fields: DataFrame) -> DataFrame:
    """Typed rows of the lines before the first bad one.

    The first bad line number is a scalar subquery computed once, so no row
    moves between tasks; lines at or after it give no row even when good.
    """
    first_bad = first_bad_line(fields)
    keep = first_bad.isNull() | (F.col("line_no") < first_bad)
    return fields.where(keep).select(*typed_columns())


def first_error(fields: DataFrame) -> DataFrame:
    """At most one row: the first bad line and its error."""
    bad = validate_rows(fields)
    return bad.agg(F.min_by(F.struct("line_no", "error"), "line_no").alias("f")).where(
        F.col("f").isNotNull()).select("f.*")


# --- queries over a folder of tables -------------------------------------

def read_log_at(spark: SparkSession, folder: str) -> DataFrame:
    return log_fields(spark, folder)


def validate_rows_at(spark: SparkSession, folder: str) -> DataFrame:
    return validate_rows(log_fields(spark, folder))


def type_rows_at(spark: SparkSession, folder: str) -> DataFrame:
    return type_rows(log_fields(spark, folder))


def valid_prefix_at(spark: SparkSession, folder: str) -> DataFrame:
    return valid_prefix(log_fields(spark, folder))


def parse_date_at(spark: SparkSession, folder: str) -> DataFrame:
    return log_fields(spark, folder).select("line_no", "date_text", fx.parse_date("date_text").alias("dateofconcert"))


def parse_flag_at(spark: SparkSession, folder: str) -> DataFrame:
    return log_fields(spark, folder).select("line_no", "canceled_text", fx.parse_flag("canceled_text").alias("canceled"))


def parse_price_at(spark: SparkSession, folder: str) -> DataFrame:
    return log_fields(spark, folder).select(
        "line_no", "boxoffice_text", "presale_text",
        fx.parse_price("boxoffice_text").alias("price_boxoffice"),
        fx.parse_price("presale_text").alias("price_preselling"),
    )


def split_list_at(spark: SparkSession, folder: str) -> DataFrame:
    return log_fields(spark, folder).select("line_no", "bands_text", fx.split_list("bands_text").alias("bands"))


def fill_placeholder_at(spark: SparkSession, folder: str) -> DataFrame:
    return log_fields(spark, folder).where(F.col("n_fields") >= 3).select(
        "line_no", "city", F.col("venue").alias("venue_text"),
        fx.fill_placeholder("venue", "city").alias("venue"),
    )
