"""Exact nearest vectors by inner product, by narrowing histograms of scores.

All vectors are scored against a block of queries. A histogram of each
query's scores, summed over the cluster, tells in which bin its kth highest
lies; that bin is cut into finer ones until it holds a single score. A last
pass keeps what reaches it and breaks ties by id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gigbook.plans.tables import table_path
from gigbook.session import fresh_work_dir, staged

K = 10
SCALE = 1024
BINS = 256
QUERY_BLOCK = 1024  # queries scored in one pass, which bounds what is broadcast and collected
CHUNK = 4096  # vectors scored at a time in a task
EXACT = 1 << 53  # floats hold whole numbers up to here


def scores(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Whole inner products, one row for each query."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(vectors).max(initial=0)) * queries.shape[1]
    if most < EXACT:
        return (queries.astype(np.float64) @ vectors.astype(np.float64).T).astype(np.int64)
    return queries @ vectors.T


class Block:
    """Some queries, and for each the range ``low`` to ``low + width * BINS`` that holds its kth score."""

    def __init__(self, rows: list) -> None:
        self.ids = np.array([r["id"] for r in rows], np.int64)
        self.vectors = np.array([r["vector"] for r in rows], np.int64)
        self.low = np.zeros(len(rows), np.int64)
        self.width = 1

    def scored(self, batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Ids, scores and which of them count: a query's own row doesn't."""
        for batch in batches:
            for at in range(0, len(batch), CHUNK):
                part = batch.iloc[at:at + CHUNK]
                ids = part["id"].to_numpy(np.int64)
                yield ids, scores(self.vectors, np.stack(part["vector"])), ids != self.ids[:, None]


def whole_vectors(df: DataFrame, ident: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``vector``, scaled and rounded down. Rows without an id or with a missing or infinite component are left out."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    return df.where(F.col(ident).isNotNull() & finite & (F.size(vector) > 0)) \
        .select(F.col(ident).alias("id"), F.transform(vector, lambda x: F.floor(SCALE * x.cast("double"))).alias("vector"))


def _narrow(points: DataFrame, block: Block, k: int) -> None:
    """Cut every query's range to the bin with its kth score, or the lowest if there are fewer."""
    shared = points.sparkSession.sparkContext.broadcast(block)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        use = shared.value
        total = np.zeros((len(use.ids), BINS), np.int64)
        rows = np.arange(len(use.ids))[:, None] * BINS
        for _, found, counts in use.scored(batches):
            bins = np.minimum((found - use.low[:, None]) // use.width, BINS - 1)
            total += np.bincount((rows + bins)[counts & (bins >= 0)], minlength=total.size).reshape(total.shape)
        query, bin_ = np.nonzero(total)
        yield pd.DataFrame({"query": query, "bin": bin_, "rows": total[query, bin_]})

    above = F.sum("rows").over(Window.partitionBy("query").orderBy(F.desc("bin")))
    bins = points.mapInPandas(count, "query int, bin int, rows bigint") \
        .groupBy("query", "bin").agg(F.sum("rows").alias("rows")).withColumn("above", above)
    found = bins.groupBy("query").agg(F.coalesce(F.max(F.when(F.col("above") >= k, F.col("bin"))), F.lit(0)))
    for query, bin_ in found.collect():  # one row for each query of the block
        block.low[query] += bin_ * block.width


def _select(points: DataFrame, block: Block, k: int) -> DataFrame:
    """The ``k`` best of each query among the scores that reach its kth."""
    shared = points.sparkSession.sparkContext.broadcast(block)

    def reach(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        use = shared.value
        for ids, found, counts in use.scored(batches):
            query, place = np.nonzero(counts & (found >= use.low[:, None]))
            best = pd.DataFrame({"query_id": use.ids[query], "vec_id": ids[place], "score": found[query, place]})
            # Of many equal scores a chunk can only add its first k.
            yield best.sort_values(["score", "vec_id"], ascending=[False, True]).groupby("query_id").head(k)

    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return points.mapInPandas(reach, "query_id bigint, vec_id bigint, score bigint") \
        .withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def top_k(points: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of the ``k`` best for each row where ``is_query``.

    ``points`` has an ``id`` and a ``vector`` of whole numbers, all of one
    length, whose scores fit into a long. Rows with a query's own id aren't candidates for it. An id that
    stands on several rows is one query, by the smallest vector.
    """
    spark = points.sparkSession
    points = staged(points, "vectors")
    path = fresh_work_dir(spark, "nearest")
    schema = "query_id bigint, rank int, vec_id bigint, score bigint"
    spark.createDataFrame([], schema).write.parquet(path)
    most = points.agg(F.max(F.array_max(F.transform("vector", F.abs)))).first()[0] or 0
    queries = points.where(is_query).groupBy("id").agg(F.min("vector").alias("vector")).toLocalIterator()
    while rows := list(islice(queries, QUERY_BLOCK)):
        block = Block(rows)
        reach = np.abs(block.vectors).sum(axis=1) * most
        block.low, size = -reach, 2 * int(reach.max()) + 1
        while size > 1:
            block.width = -(-size // BINS)
            _narrow(points, block, k)
            size = block.width
        _select(points, block, k).write.mode("append").parquet(path)
    return spark.read.schema(schema).parquet(path)


def top_k_at(spark: SparkSession, folder: str) -> DataFrame:
    return top_k(whole_vectors(spark.read.parquet(table_path(folder, "embeddings"))), F.col("id") % 100 == 0)
