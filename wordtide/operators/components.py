"""Distributed connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from wordtide.operators.lookup import lookup
from wordtide.runtime import materialize, scratch_table


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for a two-column edge list; ``root`` is the component's minimum node.

    This alternates the large-star and small-star steps of Kiveris et al. (2014). The edge count
    never grows, and the number of iterations is roughly logarithmic in the longest path.
    """
    edges = materialize(_orient_edges(edge_list))
    while not _is_star_forest(edges):
        symmetric_edges = edges.union(edges.select("root", "node"))
        large_star = _with_min_neighbour(symmetric_edges).where(
            col("root") > col("node")
        )
        edges = scratch_table(_orient_edges(large_star.select("root", "least")))
        small_star = _with_min_neighbour(edges).select(
            explode(array("node", "root")), "least"
        )
        edges = scratch_table(_orient_edges(small_star))
    return edges.union(edges.select("root", "root").distinct())


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Return distinct ``(node, root)`` edges directed from larger to smaller, minus self-loops."""
    src, dst = edges.columns
    oriented = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    return oriented.where(col("node") != col("root")).distinct()


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        least(F.min("root"), "node").alias("least")
    )
    return lookup(edges, min_neighbours, "node")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return True if every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("node", "root")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("edges"), F.min("side").alias("side")
    )
    return degrees.where((col("side") == 0) & (col("edges") > 1)).isEmpty()
