"""Connected components via the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapsewise.llm.frames import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each node to its component's minimum, given edges from ``node`` to a smaller ``root``.

    The minimum node itself has no output row. Every step is materialized to tolerate executor
    loss, and neighbours are only aggregated to their minimum, never collected into a list.
    """
    edges = materialize(input_edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    # Materialize so that downstream joins are simple enough for AQE to split skewed partitions.
    return materialize(
        edges.groupBy(F.col("node").alias(join_key)).agg(F.min("root").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(_find_min_neighbours(edges, "root"), "root", "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = edges.join(_find_min_neighbours(edges, "node"), "node")
    return joined.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (id, is_leaf)")
    violation_flags = endpoints.groupBy("id").agg(
        F.expr("bool_or(is_leaf) AND count(*) > 1 AS tangled")
    )
    return violation_flags.filter("tangled").count() == 0
