"""Connected components by iterative graph contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from stationflow.scratch import Materializer, Scratch, materialize


def _replace_with_roots(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each ID in ``column`` with its ``root`` in ``parents``, keeping unmatched IDs."""
    root_lookup = parents.select(col("node").alias(column), col("root").alias("onward"))
    relabelled = df.join(root_lookup, column, "left").withColumn(
        column, coalesce("onward", column)
    )
    return relabelled.select(df.columns)


def _compress_paths(parents: DataFrame, scratch: Scratch) -> DataFrame:
    """Point every node directly at its root, halving path lengths in each iteration."""
    parents = scratch.keep(parents)
    while not parents.join(
        parents.selectExpr("node AS root"), "root", "left_semi"
    ).isEmpty():
        parents = scratch.keep(_replace_with_roots(parents, "root", parents))
    return parents


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Direct edges from the higher ``node`` to the lower ``root``, dropping duplicates and self-loops."""
    endpoints = greatest(*edges.columns).alias("node"), least(*edges.columns).alias(
        "root"
    )
    return edges.select(*endpoints).filter("node <> root").distinct()


def connected_components(
    edges: DataFrame, materializer: Materializer = materialize
) -> DataFrame:
    """Return each ``node`` connected to a lower ID, with its component's lowest ID as ``root``.

    ``edges`` has two ID columns. Each iteration merges nodes into their lowest neighbour and
    relabels the edges. The number of connected nodes at least halves every two iterations,
    regardless of path length, and no component is ever collected into a single task. Intermediate
    results are cleaned up before returning.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges = scratch.keep(_orient_edges(edges))
        roots = edges.limit(0)
        while not edges.isEmpty():
            merged = _compress_paths(
                edges.groupBy("node").agg(F.min("root").alias("root")), scratch
            )
            roots = _replace_with_roots(roots, "root", merged).unionByName(merged)
            edges = scratch.keep(
                _orient_edges(
                    _replace_with_roots(
                        _replace_with_roots(edges, "node", merged), "root", merged
                    )
                )
            )
        return materializer(roots)
