"""In-memory and distributed connected components."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offblock.operators.keyed import join_lookup
from offblock.sources.scratch import materialize


def union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Merge the components of each index pair. ``roots`` maps each index to the smallest index in its component."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        roots = roots.copy()
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
    return roots


def find_connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component. Roots are omitted.

    Alternates the large-star and small-star steps of Kiveris et al. (2014), which converge in a logarithmic number of
    iterations and never increase the edge count. Each iteration is materialized to shared storage to truncate lineage.
    """
    src_col, dst_col = edges_df.columns
    oriented_df = edges_df.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges_df = materialize(oriented_df.filter("node > root").distinct(), "links")
    while not _has_converged(edges_df):
        edges_df = materialize(
            _small_star(materialize(_large_star(edges_df), "links")), "links"
        )
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_roots_df = (
        edges_df.groupBy("node")
        .agg(F.min("root").alias("smallest"))
        .toDF("root", "smallest")
    )
    return join_lookup(edges_df, min_roots_df, ["root"]).select(
        "node", F.coalesce("smallest", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_roots_df = edges_df.groupBy("node").agg(F.min("root").alias("smallest"))
    joined_df = join_lookup(edges_df, min_roots_df, ["node"])
    return joined_df.selectExpr(
        "IF(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _has_converged(edges_df: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    return (
        endpoints_df.groupBy("end")
        .agg(F.expr("max(points) = 1 AND count(*) > 1 AS is_loose"))
        .filter("is_loose")
        .isEmpty()
    )
