"""Pairs of strings at most one edit apart, without comparing all pairs.

Two strings are within one insertion, deletion or substitution exactly
when one equals the other, one equals the other with one character deleted,
or both give the same string when the character at the same position is
deleted from each. So every string emits itself and its one-character
deletions (with the position); equal keys meet in a join, and only
strings sharing a key are compared. The candidates are then checked with
``levenshtein``.

All joins are merge joins. Spark judges a side by its size before each string
becomes as many rows as it has characters, and would broadcast those rows, which
the driver has to hold.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DELETIONS = (
    "CASE WHEN length({c}) > 0 THEN transform(sequence(1, length({c})), "
    "i -> named_struct('key', concat(substr({c}, 1, i - 1), substr({c}, i + 1)), 'pos', i)) "
    "ELSE array() END"
)


def one_edit_pairs(df: DataFrame, id_col: str, text: str, block: Sequence[str] = ()) -> DataFrame:
    """Pairs ``(id_a, id_b)``, ``id_a < id_b``, within ``block`` whose ``text``
    values are at most one edit apart; adds ``distance`` (0 or 1)."""
    base = df.select(*block, id_col, text)
    full = base.select(*block, id_col, text, F.col(text).alias("key"), F.lit(0).alias("pos"))
    dels = base.select(*block, id_col, text, F.explode(F.expr(DELETIONS.format(c=f"`{text}`"))).alias("d")) \
        .select(*block, id_col, text, F.col("d.key").alias("key"), F.col("d.pos").alias("pos"))
    a = full.select(*block, F.col(id_col).alias("a"), "key")
    everything = full.unionByName(dels)
    b = everything.select(*block, F.col(id_col).alias("b"), "key")
    whole_match = a.join(b.hint("merge"), [*block, "key"]).where(F.col("a") != F.col("b")).select(*block, "a", "b")
    da = dels.select(*block, F.col(id_col).alias("a"), "key", "pos")
    db = dels.select(*block, F.col(id_col).alias("b"), "key", "pos")
    same_spot = da.join(db.hint("merge"), [*block, "key", "pos"]).where(F.col("a") < F.col("b")).select(*block, "a", "b")
    pairs = whole_match.unionByName(same_spot).select(
        *block, F.least("a", "b").alias("id_a"), F.greatest("a", "b").alias("id_b")).distinct()
    texts = base.select(id_col, text)
    left = texts.select(F.col(id_col).alias("id_a"), F.col(text).alias("_ta"))
    right = texts.select(F.col(id_col).alias("id_b"), F.col(text).alias("_tb"))
    checked = pairs.join(left.hint("merge"), "id_a").join(right.hint("merge"), "id_b") \
        .withColumn("distance", F.levenshtein("_ta", "_tb").cast("int"))
    return checked.where(F.col("distance") <= 1).select(*block, "id_a", "id_b", "distance")


def one_edit_matches(left: DataFrame, right: DataFrame, text: str, block: Sequence[str]) -> DataFrame:
    """Pairs of a ``text`` of ``left`` and one of ``right`` within ``block`` that are at most one edit apart.

    Returns ``block``, both as ``<text>_a`` and ``<text>_b``, and ``distance``.
    Each side's texts are only compared with the other side's.
    """
    def keys(df: DataFrame, side: str) -> DataFrame:
        whole = f"array(named_struct('key', `{text}`, 'pos', 0))"
        return df.select(*block, text).distinct().select(
            *block, F.col(text).alias(f"{text}_{side}"), F.inline(F.expr(f"concat({whole}, {DELETIONS.format(c=f'`{text}`')})"))) \
            .withColumnRenamed("pos", f"pos_{side}")

    found = keys(left, "a").join(keys(right, "b").hint("merge"), [*block, "key"]).where("pos_a = pos_b or pos_a = 0 or pos_b = 0") \
        .select(*block, f"{text}_a", f"{text}_b").distinct()
    return found.withColumn("distance", F.levenshtein(f"{text}_a", f"{text}_b").cast("int")).where("distance <= 1")
