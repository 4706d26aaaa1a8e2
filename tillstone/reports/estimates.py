"""Approximate reports. Aggregations shuffle one small sketch per task and group, not raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.functions.dates import utc_month
from tillstone.functions.sketches import distinct_estimate, distinct_sketch
from tillstone.models.intermediate import with_category
from tillstone.operators.relational import with_columns, aggregate_by
from tillstone.reports.customers import get_dated_carts
from tillstone.sources.shop import Shop

ACTIVITY_PERIODS = (1, 7, 30)

PERCENTILES = (50, 90, 99)
# The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000

# With this many counters, the count error is under 0.03% of the month's lines, so a 0.45%
# threshold includes every product above 0.5% and none below 0.4%.
TRACKED_PRODUCTS = 10_000
BEST_SELLER_SHARE = 0.0045
MAX_BEST_SELLERS = 250


def approx_category_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct carts and customers per category."""
    shop = Shop(spark, data_dir)
    lines = shop.lines.join(shop.carts.select("cart_id", "user_id"), "cart_id", "left")
    return aggregate_by(
        with_category(lines, shop.products),
        "category",
        lines="count(*)",
        carts=distinct_estimate("cart_id"),
        buyers=distinct_estimate("user_id"),
    )


def approx_rolling_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 1-, 7- and 30-day active customers for each load date.

    Carts are scanned once to build daily HLL sketches, which are merged for longer periods.
    """
    carts = get_dated_carts(Shop(spark, data_dir))
    daily_sketches = aggregate_by(
        carts, "load_date", carts="count(*)", buyers=distinct_sketch("user_id")
    )
    exploded = daily_sketches.selectExpr(
        "*", f"explode(sequence(0, {max(ACTIVITY_PERIODS) - 1})) AS age"
    )
    buyer_count_exprs = {
        f"buyers_{days}d": f"hll_sketch_estimate(hll_union_agg(buyers) FILTER (WHERE age < {days}))"
        for days in ACTIVITY_PERIODS
    }
    rolling_counts = aggregate_by(
        with_columns(exploded, load_date="date_add(load_date, age)"),
        "load_date",
        carts="sum(carts) FILTER (WHERE age = 0)",
        **buyer_count_exprs,
    )
    return rolling_counts.filter("carts IS NOT NULL")


def approx_cart_value_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 cart values for each customer country."""
    shop = Shop(spark, data_dir)
    countries = shop.users.selectExpr("user_id", "address_country AS user_country")
    carts = shop.carts.filter("discounted_total IS NOT NULL").join(
        countries, "user_id", "left"
    )
    quantiles = ", ".join(f"{percentile / 100}D" for percentile in PERCENTILES)
    estimates = aggregate_by(
        carts,
        "user_country",
        carts="count(*)",
        found=f"percentile_approx(discounted_total, array({quantiles}), {PERCENTILE_ACCURACY})",
    )
    percentile_exprs = (
        f"found[{index}] AS p{percentile}"
        for index, percentile in enumerate(PERCENTILES)
    )
    return estimates.selectExpr("user_country", "carts", *percentile_exprs)


def approx_best_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that account for roughly 0.5% or more of a month's lines."""
    lines = Shop(spark, data_dir).lines.filter("ingested_at IS NOT NULL")
    monthly_top_k = aggregate_by(
        with_columns(lines, load_month=utc_month("ingested_at")),
        "load_month",
        month_lines="count(*)",
        leaders=f"approx_top_k(product_id, {MAX_BEST_SELLERS}, {TRACKED_PRODUCTS})",
    )
    candidates = monthly_top_k.selectExpr(
        "load_month", "inline(leaders) AS (product_id, estimated_lines)", "month_lines"
    )
    return candidates.filter(f"estimated_lines >= {BEST_SELLER_SHARE} * month_lines")
