"""Graph walks over DataFrames of edges.

Both walks are iterative: every round is a join and an aggregation, and
the result of a round is written to the shared work folder and read back,
so the plan does not grow with the number of rounds. The edge list is
written once up front, so rounds do not recompute it from its sources.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gigbook.session import staged


def _cut(df: DataFrame) -> DataFrame:
    """Write a round's result to the shared work folder and read it back."""
    return staged(df, "graph-round")


def undirected(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Both directions of every edge, without self loops or repeats."""
    e = edges.select(F.col(src).alias("src"), F.col(dst).alias("dst"))
    return e.unionByName(e.select(F.col("dst").alias("src"), F.col("src").alias("dst"))) \
        .where(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)``: the smallest node id of each node's component.

    Min-label propagation with pointer jumping: each round a node takes the
    smallest label among itself and its neighbours, then the label of its
    label. Labels only decrease and always name a node of the same
    component, so the fixed point is the component minimum; pointer jumping
    shortens long chains to a logarithmic number of rounds. Rounds run
    until no label changes, which always happens since labels only drop.
    """
    both = _cut(undirected(edges))
    labels = _cut(nodes.select(F.col("id"), F.col("id").alias("label")).distinct())
    while True:
        offered = both.join(labels.withColumnRenamed("id", "src"), "src") \
            .groupBy(F.col("dst").alias("id")).agg(F.min("label").alias("offer"))
        step = labels.join(offered, "id", "left") \
            .select("id", F.least("label", F.coalesce("offer", "label")).alias("label"))
        jumped = step.alias("a").join(step.alias("b"), F.col("a.label") == F.col("b.id"), "left") \
            .select(F.col("a.id").alias("id"),
                    F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"))
        new = _cut(jumped)
        changed = new.join(labels.withColumnRenamed("label", "old"), "id") \
            .where(F.col("label") != F.col("old")).limit(1).count()
        labels = new
        if changed == 0:
            break
    return labels.withColumnRenamed("label", "component")


def shortest_path_counts(edges: DataFrame, source: F.Column) -> DataFrame:
    """``(id, hops, n_paths)`` for every node reachable from ``source``.

    Breadth-first: each round expands the newest frontier along all edges,
    sums the path counts arriving at each unseen node, and adds those nodes
    with the next hop count. ``source`` is a scalar column (a literal or a
    scalar subquery). Rounds run until no unseen node is reached; every
    node is added once, so there are at most as many rounds as nodes.
    """
    both = _cut(undirected(edges))
    spark = edges.sparkSession
    frontier = _cut(spark.range(1).select(source.cast("bigint").alias("id"),
                                          F.lit(0).alias("hops"), F.lit(1).cast("bigint").alias("n_paths"))
                    .where(F.col("id").isNotNull()))
    seen = frontier
    hop = 0
    while True:
        hop += 1
        reached = frontier.withColumnRenamed("id", "src").join(both, "src") \
            .groupBy(F.col("dst").alias("id")).agg(F.sum("n_paths").cast("bigint").alias("n_paths"))
        new = _cut(reached.join(seen.select("id"), "id", "left_anti")
                   .select("id", F.lit(hop).alias("hops"), "n_paths"))
        if new.limit(1).count() == 0:
            break
        seen = _cut(seen.unionByName(new))
        frontier = new
    return seen.select("id", F.col("hops").cast("int"), "n_paths")
