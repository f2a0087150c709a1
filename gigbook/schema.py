"""Table layouts and fixed values of the concert history.

The four history tables mirror a small relational schema: ``city`` and
``venue`` form a snowflake under ``concert``, and ``concert.otherbands`` is an
ordered array of ``band`` ids (no bridge table).
"""

from __future__ import annotations

from pyspark.sql import types as T

CITY = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("country", T.StringType()),
])

VENUE = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("cityid", T.LongType()),
])

BAND = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
])

CONCERT = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("dateofconcert", T.DateType()),
    T.StructField("dateformat", T.StringType()),
    T.StructField("venueid", T.LongType()),
    T.StructField("otherbands", T.ArrayType(T.LongType())),
    T.StructField("canceled", T.BooleanType()),
    T.StructField("price_boxoffice", T.DecimalType(6, 2)),
    T.StructField("price_preselling", T.DecimalType(6, 2)),
    T.StructField("currency", T.StringType()),
])

LOG_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

HISTORY = {"city": CITY, "venue": VENUE, "band": BAND, "concert": CONCERT}
# Write order of a load: parents before children, so a stop leaves no orphan.
HISTORY_ORDER = ("city", "venue", "band", "concert")

# Names of the nine tab-separated log fields, in field order.
LOG_FIELDS = (
    "date_text", "city", "venue", "bands_text", "canceled_text",
    "boxoffice_text", "presale_text", "pattern", "note",
)

# Values the original database filled in by column default.
DEFAULT_COUNTRY = "DE"
DEFAULT_CURRENCY = "EUR"
DEFAULT_DATE_PATTERN = "dd.MM.yyyy"

# Column limits of the original schema (characters).
MAX_NAME_LENGTH = 255
MAX_PATTERN_LENGTH = 16
PRICE_TYPE = "decimal(6,2)"

# German labels of the published documents.
LISTING_TOTAL = "Bisher haben {n} Konzerte stattgefunden:"
LISTING_HEADER = "| Datum | Ort | Venue | Andere Bands | Abgesagt? |"
LISTING_RULE = "|-------|-----|-------|--------------|-----------|"
RANKING_HEADER = "| # | {title} | Anzahl |"
RANKING_RULE = "|---|---|---|"
CITY_TITLE = "Ort"
BAND_TITLE = "Band"
CANCELED_MARK = "ja"          # listing column "Abgesagt?"
CANCELED_STATUS = "abgesagt"  # status column of the concert view
