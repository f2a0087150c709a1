"""Functions of ``(spark, folder)`` for the report-side jobs.

``folder`` holds the history tables as ``city.parquet``, ``venue.parquet``,
``band.parquet`` and ``concert.parquet`` (and ``log_lines.parquet``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gigbook import schema
from gigbook.plans import reports
from gigbook.plans.tables import History
from gigbook.session import fresh_work_dir, staged
from gigbook.sources.log import read_log_text
from gigbook.sources.reports import read_documents, write_document, write_documents

DEFAULT_CITY = "Kalmbrück"


def concert_view_at(spark: SparkSession, folder: str) -> DataFrame:
    return reports.concert_view(History.read(spark, folder))


def top_cities_at(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_cities(History.read(spark, folder))


def top_bands_at(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_bands(History.read(spark, folder))


def city_counts_at(spark: SparkSession, folder: str) -> DataFrame:
    return reports.city_counts(History.read(spark, folder))


def venue_ranking_at(spark: SparkSession, folder: str) -> DataFrame:
    return reports.venue_ranking(History.read(spark, folder))


def held_count_at(spark: SparkSession, folder: str) -> DataFrame:
    return reports.held_count(History.read(spark, folder))


def listing_at(spark: SparkSession, folder: str) -> DataFrame:
    return reports.listing_rows(History.read(spark, folder))


def _written(spark: SparkSession, lines: DataFrame, name: str) -> DataFrame:
    """Write a document and read its lines back from the file."""
    return read_log_text(spark, write_document(spark, lines, f"{fresh_work_dir(spark, 'report')}/{name}.md"))


def listing_report_at(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, reports.listing_document(History.read(spark, folder)), "listing")


def listing_report_by_year_at(spark: SparkSession, folder: str) -> DataFrame:
    """Write one document for each year label and read their lines back."""
    lines = staged(reports.listing_lines_by_year(History.read(spark, folder), spark))
    return read_documents(spark, "year_label", write_documents(spark, lines, "year_label", fresh_work_dir(spark, "reports")))


def ranking_report_cities_at(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, reports.ranking_lines(reports.top_cities(History.read(spark, folder)), schema.CITY_TITLE), "cities")


def ranking_report_bands_at(spark: SparkSession, folder: str) -> DataFrame:
    return _written(spark, reports.ranking_lines(reports.top_bands(History.read(spark, folder)), schema.BAND_TITLE), "bands")


def year_sections_at(spark: SparkSession, folder: str) -> DataFrame:
    return reports.year_sections(History.read(spark, folder), spark)


def city_listing_at(spark: SparkSession, folder: str, city: str = DEFAULT_CITY) -> DataFrame:
    return reports.city_listing(History.read(spark, folder), spark, city)


def band_mentions_at(spark: SparkSession, folder: str) -> DataFrame:
    return reports.band_mentions(History.read(spark, folder))


def concert_bands_at(spark: SparkSession, folder: str) -> DataFrame:
    return reports.concert_bands(History.read(spark, folder))


def mask_placeholder_at(spark: SparkSession, folder: str) -> DataFrame:
    return reports.mask_placeholder(History.read(spark, folder))


def format_date_at(spark: SparkSession, folder: str) -> DataFrame:
    return reports.format_dates(History.read(spark, folder))
