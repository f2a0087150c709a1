"""Parsing and formatting of log fields as Spark column expressions.

Every function takes and returns ``Column`` objects and stays inside
Spark's whole-stage code generation, except ``fold_name`` (a vectorised
pandas UDF, because Spark has no Unicode normalisation function).
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gigbook import schema

# A day-first date: one- or two-digit day and month, four-digit year.
DOTTED_DATE = r"\A\d{1,2}\.\d{1,2}\.\d{4}\z"
# An ISO date.
ISO_DATE = r"\A\d{4}-\d{2}-\d{2}\z"
# A plain decimal: optional sign, digits with an optional point or a point
# and digits, optional exponent. No spaces, no decimal comma.
PRICE = r"\A[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\z"
# A display pattern: dd, mm or yyyy in any letter case, joined by one of
# '.', '-', '/' or a space.
PATTERN = r"(?i)\A(dd|mm|yyyy)([./ \-](dd|mm|yyyy))*\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date(text: Column | str) -> Column:
    """Day-first ``d.M.yyyy`` or ISO ``yyyy-MM-dd`` text to a date.

    NULL for any other shape (spaces included) and for days that do not
    exist, such as 31 February.
    """
    t = _col(text)
    return (
        F.when(t.rlike(DOTTED_DATE), F.try_to_date(t, "d.M.yyyy"))
        .when(t.rlike(ISO_DATE), F.try_to_date(t, "yyyy-MM-dd"))
    )


def parse_flag(text: Column | str) -> Column:
    """True only for ``true`` in any letter case; never NULL.

    A cast would also accept ``yes`` or ``1``, which the log treats as false.
    """
    return F.coalesce(F.lower(_col(text)) == F.lit("true"), F.lit(False))


def bad_price(text: Column | str) -> Column:
    """A non-empty price field that is not a plain decimal number."""
    t = _col(text)
    return (t != F.lit("")) & ~t.rlike(PRICE)


def price_overflow(text: Column | str) -> Column:
    """A well-formed price whose value rounded to cents exceeds 9999.99."""
    t = _col(text)
    return t.rlike(PRICE) & t.try_cast(schema.PRICE_TYPE).isNull()


def parse_price(text: Column | str) -> Column:
    """A price field as DECIMAL(6,2), rounded half away from zero.

    NULL when the field is empty, missing, malformed or too large.
    """
    t = _col(text)
    return F.when(t.rlike(PRICE), t.try_cast(schema.PRICE_TYPE)).cast(schema.PRICE_TYPE)


def split_list(text: Column | str) -> Column:
    """Split a band field into an ordered list of names.

    Double quotes are removed first, so they do not protect a comma. The
    text is split at every comma together with the white space around it;
    empty items are kept except at the end. An empty field gives NULL, a
    field that leaves no item gives an empty list, and a field made only of
    quotes gives one empty name.
    """
    t = _col(text)
    # Each step below is evaluated once per row: the branch conditions look
    # only at the raw text, so no intermediate result is computed twice.
    unquoted = F.replace(t, F.lit('"'), F.lit(""))
    trimmed = F.regexp_replace(unquoted, r"\s*,[\s,]*\z", "")
    # Collapse each separator to a bare comma with a literal (compiled once)
    # pattern, then split on the single character, which needs no regex.
    separated = F.regexp_replace(trimmed, r"\s*,\s*", ",")
    return (
        F.when(t.isNull() | (t == F.lit("")), F.lit(None).cast("array<string>"))
        # Nothing but quotes, white space and at least one comma: no item.
        .when(t.rlike(r'\A[\s"]*,[\s,"]*\z'), F.array().cast("array<string>"))
        .otherwise(F.split(separated, ",", -1))
    )


def fill_placeholder(venue: Column | str, city: Column | str) -> Column:
    """An empty venue becomes ``?`` followed by the city, one per city."""
    v, c = _col(venue), _col(city)
    return F.when(v == F.lit(""), F.concat(F.lit("?"), c)).otherwise(v)


def mask_placeholder(name: Column | str) -> Column:
    """Names starting with ``?`` are shown as empty text."""
    n = _col(name)
    return F.when(n.startswith("?"), F.lit("")).otherwise(n)


def format_date(date: Column | str, pattern: Column | str) -> Column:
    """Write a date with a per-row display pattern.

    ``dd``/``DD`` is the two-digit day, ``mm``/``MM`` the two-digit month and
    ``yyyy``/``YYYY`` the four-digit year; every other character is literal.
    Plain text substitution, so a pattern letter never means anything else.
    """
    d, p = _col(date), _col(pattern)
    year = F.lpad(F.year(d).cast("string"), 4, "0")
    month = F.lpad(F.month(d).cast("string"), 2, "0")
    day = F.lpad(F.dayofmonth(d).cast("string"), 2, "0")
    out = F.regexp_replace(p, F.lit("yyyy|YYYY"), year)
    out = F.regexp_replace(out, F.lit("mm|MM"), month)
    return F.regexp_replace(out, F.lit("dd|DD"), day)


def year_label(date_text: Column | str) -> Column:
    """The last four characters of a formatted date: the section label."""
    return F.right(_col(date_text), F.lit(4))


def bad_pattern(pattern: Column | str) -> Column:
    """A non-empty display pattern outside the supported form."""
    p = _col(pattern)
    return (p != F.lit("")) & ~p.rlike(PATTERN)


def join_list(names: Column | str) -> Column:
    """Join names with ', '; NULL items print as ``null``, a NULL list as ''."""
    return F.coalesce(F.array_join(_col(names), ", ", "null"), F.lit(""))


def table_line(*cells: Column | str) -> Column:
    """A Markdown table row ``| a | b | c |``; cells are not escaped."""
    parts = [F.coalesce(_col(c).cast("string"), F.lit("")) for c in cells]
    return F.concat(F.lit("| "), F.concat_ws(" | ", *parts), F.lit(" |"))


def fold_name(name: Column | str) -> Column:
    """A name's folded form: Unicode NFC, surrounding white space removed,
    lower case. Used to find names that differ only in those respects.

    The function is defined here, not at module level, so that it is
    shipped to the Python workers by value and needs no installed package.
    """

    def fold(values: pd.Series) -> pd.Series:
        return values.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())

    return F.pandas_udf(fold, T.StringType())(_col(name))


def fold_alias(name: Column | str) -> Column:
    """A name in lower case without accents and white space, for telling spellings of one name.

    Nonspacing marks are removed from its canonical decomposition. Defined
    inside for the same reason as in ``fold_name``.
    """

    def fold(values: pd.Series) -> pd.Series:
        return values.map(lambda s: None if s is None else "".join(
            c for c in unicodedata.normalize("NFD", s.lower()) if unicodedata.category(c) != "Mn" and not c.isspace()))

    return F.pandas_udf(fold, T.StringType())(_col(name))
