"""Graph algorithms that take a logarithmic number of iterations, each checkpointed to truncate its lineage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, lit, when

from custlake.operators.skew import lookup_join
from custlake.sinks.files import WriteResult, write_files
from custlake.workspace import discard, allocate_scratch_folder


def _checkpoint_iteration(
    df: DataFrame, previous: WriteResult | None = None, **metrics: Column
) -> WriteResult:
    spark = df.sparkSession
    checkpoint = write_files(
        df, allocate_scratch_folder(spark, "graph"), metrics=metrics
    )
    if previous:
        discard(spark, previous.path)
    return checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column integer edge list to its ``root``, the smallest ID in its component.

    Roots themselves are omitted. This is the alternating large-star and small-star algorithm of Kiveris et al.,
    "Connected Components in MapReduce and Beyond". The edge count never grows, and this implementation never collects
    an adjacency list: minimums are aggregated and joined back.
    """
    src_col, dst_col = edges.columns
    oriented_edges = edges.select(
        greatest(src_col, dst_col).alias("high"), least(src_col, dst_col).alias("low")
    )
    endpoint_sum = F.sum(col("high").cast("decimal(20,0)") + col("low"))
    current = _checkpoint_iteration(
        oriented_edges.filter(col("high") != col("low")).distinct(), weight=endpoint_sum
    )
    while True:
        current_edges = current.read()
        updated = _checkpoint_iteration(
            _small_star(_large_star(current_edges), current_edges),
            current,
            weight=endpoint_sum,
        )
        # An iteration only merges edges or lowers their endpoints, so an unchanged count and sum mean convergence.
        if (updated.rows, updated.metrics) == (current.rows, current.metrics):
            return updated.read().toDF("node", "root")
        current = updated


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
    return lookup_join(edges, min_neighbours, "low", "left").select(
        "high", coalesce("lowest", "low").alias("low")
    )


def _small_star(edges: DataFrame, checkpointed_edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    new_high = when(col("low") == col("lowest"), col("high")).otherwise(col("low"))
    return (
        lookup_join(edges, min_neighbours, "high", keys_like=checkpointed_edges)
        .select(new_high, "lowest")
        .toDF("high", "low")
        .distinct()
    )


def find_ancestors(nodes: DataFrame, key: str, parent_col: str) -> DataFrame:
    """Pair each ``node`` with every ``ancestor``, including itself. Traversal stops at an unknown parent or a cycle.

    Uses path doubling: each iteration adds all known ancestors of the farthest ancestor found so far.
    """
    self_paths = nodes.select(
        col(key).alias("node"), col(key).alias("ancestor"), lit(0).alias("steps")
    )
    parent_paths = nodes.select(
        col(key).alias("node"), col(parent_col).alias("ancestor"), lit(1).alias("steps")
    )
    ancestors = self_paths.unionByName(
        lookup_join(
            parent_paths, self_paths.select("ancestor"), "ancestor", "left_semi"
        )
    )
    checkpoint, distance = None, 1
    while True:
        frontier = ancestors.filter(col("steps") == distance).select(
            "node", col("ancestor").alias("via")
        )
        extensions = ancestors.select(
            col("node").alias("via"),
            "ancestor",
            (col("steps") + distance).alias("steps"),
        )
        paths = ancestors.unionByName(
            lookup_join(frontier, extensions, "via").drop("via")
        )
        shortest_paths = paths.groupBy("node", "ancestor").agg(
            F.min("steps").alias("steps")
        )
        distance *= 2
        checkpoint = _checkpoint_iteration(
            shortest_paths, checkpoint, open_ends=count_if(col("steps") == distance)
        )
        ancestors = checkpoint.read()
        if not checkpoint.metrics["open_ends"]:
            return ancestors.drop("steps")
