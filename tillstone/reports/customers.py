"""Customer reports: top spenders, RFM scores and cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc, desc

from tillstone.functions.dates import utc_date, utc_month
from tillstone.functions.money import to_money, money_sum_or_zero
from tillstone.models.lineage import Models
from tillstone.operators.ordered import scan, sum_before
from tillstone.operators.relational import (
    with_columns,
    scalar_aggregate,
    aggregate_by,
    top_n,
)
from tillstone.sources.scratch import materialize_with_metrics
from tillstone.sources.shop import Shop

SCORE_LEVELS = 5

# Ranking expression for each score; higher is better.
RFM_MEASURES = {
    "recency_score": "-recency_days",
    "frequency_score": "number_of_carts",
    "monetary_score": "discounted_revenue",
}


def top_customers(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top customers by discounted revenue."""
    customers = Models(Shop(spark, data_dir)).mart_customer_performance.select(
        "user_id",
        "full_name",
        "address_country",
        "number_of_carts",
        "discounted_revenue",
    )
    return top_n(customers, count, desc("discounted_revenue"), asc("user_id"))


def get_dated_carts(shop: Shop) -> DataFrame:
    """Return cart headers with a non-null ``ingested_at``, adding its UTC ``load_date``."""
    return with_columns(
        shop.carts.filter("ingested_at IS NOT NULL"), load_date=utc_date("ingested_at")
    )


def filter_known_users(summary: DataFrame, shop: Shop) -> DataFrame:
    """Filter a per-user summary to users in the users table.

    Aggregating before this join avoids skew from the guest account.
    """
    return summary.join(shop.users.select("user_id"), "user_id")


def compute_rfm_metrics(shop: Shop) -> tuple[DataFrame, int]:
    """Return recency, frequency and monetary metrics per buyer, and the number of buyers."""
    rfm = aggregate_by(
        get_dated_carts(shop),
        "user_id",
        last_day="unix_date(max(load_date))",
        number_of_carts="count(*)",
        discounted_revenue=money_sum_or_zero("discounted_total"),
    )
    rfm, metrics = materialize_with_metrics(
        filter_known_users(rfm, shop),
        today="coalesce(max(last_day), 0)",
        customers="count(*)",
    )
    recency_expr = f"{metrics['today']} - last_day AS recency_days"
    rfm = rfm.selectExpr(
        "user_id", recency_expr, "number_of_carts", "discounted_revenue"
    )
    return rfm, metrics["customers"]


def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM).

    Scores are quintiles, and ties receive the same score. Only distinct values are ranked, to
    find the lower bound of each score. Every customer is then compared against these thresholds,
    of which there are at most 15.
    """
    rfm, customer_count = compute_rfm_metrics(Shop(spark, data_dir))
    stack_args = ", ".join(
        f"'{name}', {to_money(expr)}" for name, expr in RFM_MEASURES.items()
    )
    values = rfm.selectExpr(
        f"stack({len(RFM_MEASURES)}, {stack_args}) AS (measure, value)"
    )
    value_counts = aggregate_by(values, "measure", "value", holders="count(*)")
    ranked = scan(value_counts, ["measure"], ["value"], worse=sum_before("holders"))
    scored = with_columns(
        ranked, score=f"int(1 + {SCORE_LEVELS} * worse DIV {max(customer_count, 1)})"
    )
    thresholds = aggregate_by(scored, "measure", "score", lowest="min(value)")
    rfm = rfm.withColumn(
        "steps", scalar_aggregate(thresholds, "collect_list(struct(*))")
    )
    score_exprs = {
        name: f"array_max(filter(steps, s -> s.measure = '{name}' AND s.lowest <= {expr}).score)"
        for name, expr in RFM_MEASURES.items()
    }
    return with_columns(rfm, **score_exprs).drop("steps")


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for customer cohorts defined by the month of their first cart.

    In both windows, each partition holds at most one row per calendar month.
    """
    shop = Shop(spark, data_dir)
    carts = with_columns(get_dated_carts(shop), month=utc_month("ingested_at"))
    monthly_activity = aggregate_by(
        carts, "user_id", "month", spent="sum(discounted_total)"
    )
    monthly_activity = with_columns(
        filter_known_users(monthly_activity, shop),
        cohort_month="min(month) OVER (PARTITION BY user_id)",
    )
    cohorts = aggregate_by(
        with_columns(
            monthly_activity,
            months_since="int(round(months_between(month, cohort_month)))",
        ),
        "cohort_month",
        "months_since",
        active_customers="count(*)",
        discounted_revenue=money_sum_or_zero("spent"),
    )
    cohorts_with_size = with_columns(
        cohorts, cohort_size="max(active_customers) OVER (PARTITION BY cohort_month)"
    )
    return cohorts_with_size.selectExpr(
        "cohort_month",
        "months_since",
        "cohort_size",
        "active_customers",
        "active_customers / cohort_size AS retention",
        "discounted_revenue",
    )
