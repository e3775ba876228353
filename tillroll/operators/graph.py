"""Connected components."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.frames import as_lookup, fits_broadcast
from tillroll.runtime import checkpoint_iteration, materialize


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with its ``component``, the smallest node ID in that component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), until each component is a star. Long paths take a logarithmic number of iterations, the edge count
    never increases, and a node's neighbours are never collected.
    """
    non_loop_edges_df = edge_list_df.toDF("a", "b").filter("a <> b")
    edges_df = materialize(
        non_loop_edges_df.selectExpr(
            "greatest(a, b) AS high", "least(a, b) AS low"
        ).distinct()
    )
    # The edge count never exceeds its initial value, so one size check selects the join strategy for all iterations.
    apply_join_hint = F.broadcast if fits_broadcast(edges_df) else as_lookup
    while not _is_star_forest(edges_df):
        edges_df = checkpoint_iteration(
            _small_star(_large_star(edges_df, apply_join_hint), apply_join_hint)
        )
    return edges_df.selectExpr(
        "explode(array(high, low)) AS node", "low AS component"
    ).distinct()


def _find_min_neighbours(edges_df: DataFrame, join_key: str) -> DataFrame:
    return edges_df.groupBy(F.col("high").alias(join_key)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(
    edges_df: DataFrame, apply_join_hint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = edges_df.join(
        apply_join_hint(_find_min_neighbours(edges_df, "low")), "low", "left"
    )
    return joined_df.selectExpr("high", "coalesce(lowest, low) AS low")


def _small_star(
    edges_df: DataFrame, apply_join_hint: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = edges_df.join(
        apply_join_hint(_find_min_neighbours(edges_df, "high")), "high"
    )
    return joined_df.selectExpr(
        "if(low = lowest, high, low) AS high", "lowest AS low"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_leaf)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(F.expr("any(is_leaf) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )
