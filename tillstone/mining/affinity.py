"""Product centrality in the co-purchase graph.

The score is a weighted PageRank. Substituting ``x = score / strength`` gives the symmetric positive
definite system ``(D - 0.85 W) x = 0.15``, where ``W`` counts shared carts and ``D`` holds its row
sums. The conjugate gradient method solves it in far fewer iterations than power iteration.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tillstone.mining.baskets import Baskets, extend
from tillstone.operators.relational import (
    with_columns,
    join_summary,
    scalar_aggregate,
    aggregate_by,
)
from tillstone.sources.scratch import LoopState, materialize, materialize_with_metrics
from tillstone.sources.shop import Shop

DAMPING = 0.85
BASE_SCORE = 0.15
TOLERANCE = 0.001
# The damping factor guarantees that the error nearly halves per iteration, so this limit is ample.
MAX_PASSES = 200

# The largest baskets skip pair generation; their products are grouped by bitmask (up to 2^8).
MAX_OVERSIZED_BASKETS = 8


class CoPurchaseGraph:
    """Graph of products that share carts. Pairs are generated once, only to count neighbours."""

    def __init__(self, baskets: Baskets):
        self._baskets = baskets
        members = baskets.members.select("cart_id", "product_id")
        cart_sizes = aggregate_by(members, "cart_id", others="count(*) - 1").filter(
            "others > 0"
        )
        self._members = materialize(
            join_summary(members, cart_sizes, ["cart_id"], "inner")
        )

    def products(self) -> DataFrame:
        """Return each connected product's ``neighbours`` (degree) and ``strength`` (weighted degree)."""
        pairs = extend(self._baskets.chunks(min_carts=1), [], "a", "b").filter(
            "item.bits = 0"
        )
        pairs = pairs.select("a", "b").distinct()
        degrees = pairs.selectExpr(
            "stack(2, a, b) AS product_id", "1L AS partners", "0L AS others"
        )
        degrees = degrees.union(self._members.selectExpr("product_id", "0L", "others"))
        if self._baskets.oversized:
            degrees = degrees.union(self._oversized_partners())
        return aggregate_by(
            degrees, "product_id", neighbours="sum(partners)", strength="sum(others)"
        )

    def _oversized_partners(self) -> DataFrame:
        """Count neighbours within oversized baskets, using the product count per bitmask."""
        masked_products = self._baskets.products.filter("bits != 0")
        mask_counts = scalar_aggregate(
            aggregate_by(masked_products, "bits", size="count(*)"),
            "collect_list(struct(*))",
        )
        merge_expr = (
            "total + IF((mask.bits & bits) != 0, mask.size - int(mask.bits = bits), 0)"
        )
        return masked_products.withColumn("masks", mask_counts).selectExpr(
            "product_id", f"aggregate(masks, 0L, (total, mask) -> {merge_expr})", "0L"
        )

    def inflows(self, vector: DataFrame) -> DataFrame:
        """Return ``inflow`` rows that sum, per ``product_id``, to ``W`` times the ``value`` vector.

        Each inflow is the cart total minus the product's own value, so cost is linear in cart lines.
        """
        members = self._members.join(vector, "product_id")
        with_totals = join_summary(
            members, aggregate_by(members, "cart_id", total="sum(value)"), ["cart_id"]
        )
        return with_totals.selectExpr("product_id", "total - value AS inflow")


def solve_scores(graph: CoPurchaseGraph, loop_state: LoopState) -> DataFrame:
    """Return the graph's products with a PageRank ``score`` accurate to within ``TOLERANCE``.

    This conjugate gradient variant needs one matrix-vector product and one global aggregation per
    iteration. The matrix has a non-negative inverse, so for any ``g >= 0``, a residual below
    ``e * 0.15 * (1 + g * strength)`` everywhere bounds the relative error by ``e * (1 + g / x)``.
    Setting ``g = min(x)`` permits larger residuals for best sellers, whose scores are also larger.
    """
    products, metrics = materialize_with_metrics(graph.products(), mean="avg(strength)")
    if metrics["mean"] is None:
        return with_columns(products, score="1D")
    # Initial scores proportional to strength remove the slowest-converging error component.
    state = with_columns(
        products,
        x=f"1 / {metrics['mean']}D",
        residual=f"{BASE_SCORE}D * (1 - strength / {metrics['mean']}D)",
        direction="0D",
        effect="0D",
    )
    min_x = 0.0
    residual_norm_sq = math.inf
    step_size = 1.0
    for _ in range(MAX_PASSES):
        state, metrics = loop_state.advance(
            _with_matrix_product(graph, state),
            size="sum(residual * residual / strength)",
            curvature="sum(applied * residual / strength)",
            worst=f"max(abs(residual) / ({BASE_SCORE}D * (1 + {min_x}D * strength)))",
            least="min(x)",
        )
        if (
            metrics["least"] > 0
            and metrics["worst"] * (1 + min_x / metrics["least"]) <= 0.9 * TOLERANCE
        ):
            score_expr = f"greatest(x * strength, {BASE_SCORE}D) AS score"
            return state.selectExpr(*products.columns, score_expr)
        momentum = metrics["size"] / residual_norm_sq
        residual_norm_sq = metrics["size"]
        min_x = max(metrics["least"], 0.0)
        step_size = residual_norm_sq / (
            metrics["curvature"] - momentum * residual_norm_sq / step_size
        )
        state = _apply_gradient_step(state, momentum, step_size)
    raise ArithmeticError(f"the scores did not settle in {MAX_PASSES} passes")


def _apply_gradient_step(
    state: DataFrame, momentum: float, step_size: float
) -> DataFrame:
    """Update the search direction and step along it. ``effect`` is the matrix times ``direction``."""
    direction_expr = f"(residual / strength + {momentum}D * direction)"
    effect_expr = f"(applied + {momentum}D * effect)"
    return with_columns(
        state,
        direction=direction_expr,
        effect=effect_expr,
        x=f"x + {step_size}D * {direction_expr}",
        residual=f"residual - {step_size}D * {effect_expr}",
    ).drop("applied")


def _with_matrix_product(graph: CoPurchaseGraph, state: DataFrame) -> DataFrame:
    """Add ``applied``, the system matrix times the preconditioned ``residual / strength``."""
    inflows = graph.inflows(
        state.selectExpr("product_id", "residual / strength AS value")
    )
    passthrough_aggs = {
        name: f"max({name})" for name in state.columns if name != "product_id"
    }
    return aggregate_by(
        state.unionByName(inflows, allowMissingColumns=True),
        "product_id",
        **passthrough_aggs,
        applied=f"max(residual) - {DAMPING}D * sum(inflow)",
    )


def product_affinity_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score products by weighted PageRank on the co-purchase graph. Scores average 1."""
    graph = CoPurchaseGraph(Baskets(Shop(spark, data_dir).lines, MAX_OVERSIZED_BASKETS))
    with LoopState() as loop_state:
        return materialize(solve_scores(graph, loop_state))
