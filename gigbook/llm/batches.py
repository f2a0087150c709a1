"""How much text a Python worker gets at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame

BATCH_ROWS = 500


def in_small_batches(docs: DataFrame) -> DataFrame:
    """Have the session send few documents at a time to Python.

    Spark's own batches are made for short rows; of whole texts they take
    hundreds of megabytes in each worker. Of very long texts a batch holds fewer,
    since it also ends at ``spark.sql.execution.arrow.maxBytesPerBatch``. Spark
    has no such setting for a single query, so this one holds for the session.
    """
    conf = docs.sparkSession.conf
    conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)
    return docs
