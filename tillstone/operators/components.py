"""Connected components by iterative pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillstone.operators.relational import with_columns, join_summary, aggregate_by
from tillstone.sources.scratch import LoopState, materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component's lowest node, ``root``, given edges (``a``, ``b``).

    Roots are omitted from the result. In each iteration a node takes its lowest neighbour as its
    parent and jumps to its grandparent, and all other edges are rewired to their endpoints' parents.
    Path lengths halve each time, and high-degree nodes are aggregated and joined, never collected.
    """
    with LoopState() as loop_state:
        edges, metrics = loop_state.advance(
            _orient_edges(input_edges), unsettled="count(*)"
        )
        while metrics["unsettled"]:
            edges, metrics = loop_state.advance(
                _jump_pointers(edges), unsettled="count_if(moved)"
            )
        return materialize(edges.select("node", "root"))


def _jump_pointers(edges: DataFrame) -> DataFrame:
    parents = aggregate_by(edges, "node", parent="min(root)")
    with_parents = join_summary(edges, parents, ["node"])
    with_parents = join_summary(with_parents, parents.toDF("root", "beyond"), ["root"])
    rewired = with_columns(
        with_parents,
        a="IF(root = parent, node, parent)",
        b="coalesce(beyond, root)",
        moved="root != parent OR beyond IS NOT NULL",
    )
    return aggregate_by(
        _orient_edges(rewired, "moved"), "node", "root", moved="any(moved)"
    )


def _orient_edges(edges: DataFrame, *extra_cols: str) -> DataFrame:
    return edges.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root", *extra_cols
    )
