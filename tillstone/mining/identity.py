"""Identity resolution: cluster accounts that belong to the same person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.functions.money import money_sum_or_zero
from tillstone.functions.text import extract_digits, normalize_text
from tillstone.operators.components import connected_components
from tillstone.operators.relational import join_summary, aggregate_by
from tillstone.sources.shop import Shop


def build_account_edges(users: DataFrame) -> DataFrame:
    """Build an edge from each account to the lowest user id sharing its email, and likewise its phone.

    Linking to one account instead of all keeps the edge count linear for widely shared values.
    """
    contacts = users.selectExpr(
        "user_id AS a",
        f"stack(2, 'email', {normalize_text('email')}, 'phone', {extract_digits('phone')}) AS (kind, contact)",
    ).filter("contact IS NOT NULL")
    contact_groups = aggregate_by(
        contacts, "kind", "contact", b="min(a)", accounts="count(*)"
    )
    return join_summary(
        contacts, contact_groups.filter("accounts > 1"), ["kind", "contact"], "inner"
    )


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts transitively linked by email or phone, and sum each cluster's revenue."""
    shop = Shop(spark, data_dir)
    roots = connected_components(build_account_edges(shop.users)).toDF(
        "user_id", "root"
    )
    accounts = shop.users.join(roots, "user_id", "left").selectExpr(
        "user_id", "coalesce(root, user_id) AS cluster_id"
    )
    user_spend = aggregate_by(shop.carts, "user_id", spent="sum(discounted_total)")
    clusters = aggregate_by(
        accounts.join(user_spend, "user_id", "left"),
        "cluster_id",
        cluster_size="count(*)",
        cluster_revenue=money_sum_or_zero("spent"),
    )
    return join_summary(accounts, clusters, ["cluster_id"]).select(
        "user_id", *clusters.columns
    )
