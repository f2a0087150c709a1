"""Integrity checks that Parquet does not enforce: keys and references."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def missing_references(child: DataFrame, child_id: str, fk: str, parent: DataFrame, parent_id: str = "id") -> DataFrame:
    """Distinct ``(row_id, missing_id)`` where ``fk`` names no parent row."""
    refs = child.select(F.col(child_id).alias("row_id"), F.col(fk).alias("missing_id"))
    return refs.join(parent.select(F.col(parent_id).alias("missing_id")), "missing_id", "left_anti") \
        .select("row_id", "missing_id").distinct()


def repeated_ids(table: DataFrame, id_col: str = "id") -> DataFrame:
    """Ids on more than one row (NULL ids always), with whether the rows agree.

    Rows agree when the smallest and the largest whole row of the id are
    equal, which needs no per-id collection of rows.
    """
    whole = F.struct(*[F.col(c) for c in table.columns])
    grouped = table.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(whole).eqNullSafe(F.max(whole)).alias("identical"),
    )
    return grouped.where((F.col("n_rows") > 1) | F.col(id_col).isNull()) \
        .select(F.col(id_col).alias("id"), "n_rows", "identical")
