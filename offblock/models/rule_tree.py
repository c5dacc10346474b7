"""A small, interpretable decision tree with exact thresholds and deterministic splits.

MLlib picks thresholds from a sample and merges leaves that predict the same class, which hides most of
what drives a rare outcome. This implementation runs one aggregation per tree level instead.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from offblock.features.screening import count_labels, with_split_gains
from offblock.operators.distributions import VALUES_PER_CHUNK, unpivot_columns
from offblock.prepare.model_table import LABEL

# Sentinel that replaces null feature values.
MISSING = -1

# Gains that differ by less than this are treated as equal.
_TOLERANCE = 1e-12


class Node(NamedTuple):
    """A tree node. Rows with ``feature`` at most ``threshold`` go from node n to node 2n, the rest to 2n + 1."""

    node_id: int
    flights: int
    late_flights: int
    feature: str | None = None
    threshold: int | None = None


NODE_SCHEMA = (
    "node_id int, flights bigint, late_flights bigint, feature string, threshold int"
)


def grow(examples: DataFrame, features: Sequence[str], max_depth: int) -> list[Node]:
    """Grow a tree by maximizing Gini gain at each node; ties go to the earlier feature, then the smaller threshold."""
    imputed = examples.selectExpr(
        LABEL, *[f"coalesce(int({name}), {MISSING}) AS {name}" for name in features]
    )
    nodes = {
        1: Node(1, *imputed.selectExpr("count(*)", f"count_if({LABEL} = 1)").first())
    }
    for level in range(max_depth):
        active_rows = imputed.withColumn("node_id", F.expr(_route(nodes, 1))).filter(
            f"node_id >= {1 << level}"
        )
        splits = _find_best_splits(active_rows, features)
        if not splits:
            break
        for split in splits:
            parent = nodes[split.node_id]._replace(
                feature=features[split.position], threshold=split.value
            )
            left = Node(2 * parent.node_id, split.rows, split.late)
            right = Node(
                left.node_id + 1,
                parent.flights - left.flights,
                parent.late_flights - left.late_flights,
            )
            nodes.update({node.node_id: node for node in (parent, left, right)})
    return sorted(nodes.values())


def _route(nodes: Mapping[int, Node], node_id: int) -> str:
    """Build a SQL expression for the ID of the leaf that a row reaches from ``node_id``."""
    node = nodes[node_id]
    if node.feature is None:
        return str(node_id)
    return f"IF({node.feature} <= {node.threshold}, {_route(nodes, 2 * node_id)}, {_route(nodes, 2 * node_id + 1)})"


def _find_best_splits(examples: DataFrame, features: Sequence[str]) -> list[Row]:
    """Return the best split for each node with a positive gain, with its left child's ``rows`` and ``late`` counts."""
    counts = count_labels(
        unpivot_columns(examples, features, ["node_id", LABEL]),
        "node_id",
        "position",
        "value",
    )
    chunk_id = F.expr(f"value DIV {VALUES_PER_CHUNK}")
    candidates = with_split_gains(
        counts, ["node_id", "position"], ["value"], chunk_id
    ).filter(f"gain >= {_TOLERANCE}")
    # Filter within each chunk first, so only its best candidates reach the per-node window.
    for window in (
        Window.partitionBy("node_id", "position", chunk_id),
        Window.partitionBy("node_id"),
    ):
        candidates = candidates.withColumn("best", F.max("gain").over(window)).filter(
            f"best - gain < {_TOLERANCE}"
        )
    tiebreak_expr = "min(struct(position, value, rows_so_far AS rows, late_so_far AS late)) AS split"
    return (
        candidates.groupBy("node_id")
        .agg(F.expr(tiebreak_expr))
        .select("node_id", "split.*")
        .collect()
    )
