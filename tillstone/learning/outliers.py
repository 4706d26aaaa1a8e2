"""Outlier detection for carts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.operators.ordered import scan, sum_before
from tillstone.operators.relational import with_columns, scalar_aggregate, aggregate_by
from tillstone.sources.scratch import materialize
from tillstone.sources.shop import Shop


def _signed_log(value: str) -> str:
    return f"signum({value}) * log1p(abs({value}))"


# Each cart feature's SQL expression and minimum scale. The minimum matters for near-constant
# features, whose estimated scale is zero.
CART_FEATURES = {
    "size": ("log1p(lines)", 0.1),
    "units_per_line": (_signed_log("units / lines"), 0.1),
    "value": (_signed_log("coalesce(line_total, total)"), 0.1),
    "price_against_catalog": ("price_shift", 0.1),
    "discount": ("deepest_discount", 2.0),
    "discount_against_catalog": ("extra_discount", 2.0),
    "header_against_lines": (
        f"{_signed_log('total')} - {_signed_log('line_total')}",
        0.1,
    ),
}

# The central 95% of a normal distribution spans this many standard deviations.
NORMAL_SPAN = 3.92


def unusual_carts(
    spark: SparkSession, data_dir: str, min_deviations: float = 4.0
) -> DataFrame:
    """Rank the carts that are outliers in size, value, prices or discounts.

    Each feature gets a robust z-score from its median and central 95% range, which are insensitive
    to outliers. A cart is flagged if any absolute z-score is at least ``min_deviations``. ``reason``
    names the most extreme feature, and ``score`` is the Euclidean norm of all the z-scores.
    """
    carts = materialize(_build_cart_features(Shop(spark, data_dir)))
    quantiles = ", ".join(
        f"percentile_approx(traits[{index}], array(0.025D, 0.5D, 0.975D))"
        for index in range(len(CART_FEATURES))
    )
    z_scores = ", ".join(
        f"""coalesce(abs(traits[{index}] - normal[{index}][1])
            / greatest((normal[{index}][2] - normal[{index}][0]) / {NORMAL_SPAN}, {min_scale}), 0)"""
        for index, (_, min_scale) in enumerate(CART_FEATURES.values())
    )
    carts = carts.withColumn("normal", scalar_aggregate(carts, f"array({quantiles})"))
    carts = with_columns(carts, away=f"array({z_scores})")
    feature_names = ", ".join(f"'{name}'" for name in CART_FEATURES)
    outliers = with_columns(
        carts.filter(f"array_max(away) >= {min_deviations}").drop("normal", "traits"),
        reason=f"element_at(array({feature_names}), int(array_position(away, array_max(away))))",
        descending="-sqrt(aggregate(away, 0D, (total, one) -> total + one * one))",
    )
    ranked = scan(
        outliers.drop("away"), [], ["descending", "cart_id"], ahead=sum_before("1")
    )
    return ranked.selectExpr(
        "ahead + 1 AS place",
        "cart_id",
        "user_id",
        "lines",
        "units",
        "total",
        "-descending AS score",
        "reason",
    )


def _build_cart_features(shop: Shop) -> DataFrame:
    """Compute features for every cart that has a header or lines. Missing features are null."""
    catalog = shop.products.selectExpr(
        "product_id", "price AS list_price", "discount_percentage AS list_discount"
    )
    line_stats = aggregate_by(
        shop.lines.join(catalog, "product_id", "left"),
        "cart_id",
        lines="count(*)",
        units="sum(quantity)",
        line_total="sum(total)",
        price_shift=f"max(abs({_signed_log('price')} - {_signed_log('list_price')}))",
        deepest_discount="double(max(discount_percentage))",
        extra_discount="double(max(discount_percentage - list_discount))",
    )
    carts = shop.carts.join(line_stats, "cart_id", "full")
    # Empty carts with a zero or null total are not outliers and should not affect the baseline.
    carts = carts.filter("lines IS NOT NULL OR total != 0")
    features = ", ".join(feature for feature, _ in CART_FEATURES.values())
    return carts.selectExpr(
        "cart_id",
        "user_id",
        "nvl(lines, 0) AS lines",
        "units",
        "total",
        f"array({features}) AS traits",
    )
