"""Product recommendations from co-purchase association rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.learning.holdout import HOLD_OUT_EVERY, is_holdout
from tillstone.mining.baskets import Baskets, find_product_pairs
from tillstone.models.intermediate import join_cart_customers
from tillstone.operators.ordered import scan, sum_before
from tillstone.operators.relational import (
    explode_range,
    with_columns,
    join_summary,
    union_by_name,
    aggregate_by,
)
from tillstone.session import run_concurrently
from tillstone.sources.scratch import materialize
from tillstone.sources.shop import Shop

# Added to each product's cart count to down-weight rules from rarely sold products.
SMOOTHING = 5


def product_recommendations(
    spark: SparkSession,
    data_dir: str,
    count: int = 10,
    hold_out_every: int | None = HOLD_OUT_EVERY,
    min_rule_carts: int = 2,
    min_confidence: float = 0.02,
) -> DataFrame:
    """Recommend products that each customer has not bought yet.

    A product's score is the summed confidence of the association rules from the customer's
    purchases to it. Remaining slots are backfilled with the products with the most buyers, scored 0.
    Held-out carts are excluded.

    A rule requires its products to co-occur in at least ``min_rule_carts`` carts, and in at least
    ``min_confidence`` of the antecedent's carts. With 1 and 0, every co-occurring pair is a rule.
    """
    shop = Shop(spark, data_dir)
    lines = shop.lines.filter(f"NOT {is_holdout('cart_id', hold_out_every)}")
    lines = lines.join(shop.products, "product_id", "left_semi")
    lines = lines.join(join_cart_customers(shop.carts, shop.users), "cart_id")
    lines = materialize(lines.select("cart_id", "line_number", "user_id", "product_id"))
    purchases = lines.select("user_id", "product_id").distinct()
    rules, popular_candidates = run_concurrently(
        spark,
        lambda: _mine_association_rules(lines, min_rule_carts, min_confidence),
        lambda: _get_popular_candidates(purchases, count),
    )

    rule_candidates = purchases.withColumnRenamed("product_id", "cause").join(
        rules, "cause"
    )
    keys = ("user_id", "product_id")
    candidates = union_by_name(
        [
            rule_candidates.selectExpr(
                *keys, "confidence", "NULL AS rank", "false AS own"
            ),
            popular_candidates.selectExpr(
                *keys, "0D AS confidence", "rank", "false AS own"
            ),
            purchases.selectExpr(
                *keys, "0D AS confidence", "NULL AS rank", "true AS own"
            ),
        ]
    )
    # Sum as fixed-point integers so that the score does not depend on row order.
    score = "sum(bigint(confidence * 1e9)) / 1e9"
    scored = aggregate_by(
        candidates, *keys, score=score, rank="min(rank)", own="any(own)"
    )
    # Each task applies the rank limit before the shuffle, which limits skew from the guest account.
    order = "score DESC, rank NULLS LAST, product_id"
    ranked = with_columns(
        scored.filter("NOT own"),
        place=f"row_number() OVER (PARTITION BY user_id ORDER BY {order})",
    )
    return ranked.filter(f"place <= {count}").select(
        "user_id", "place", "product_id", "score"
    )


def _mine_association_rules(
    lines: DataFrame, min_carts: int, min_confidence: float
) -> DataFrame:
    """Mine rules from antecedent ``cause`` to consequent ``product_id``, with their confidence."""
    pairs = find_product_pairs(Baskets(lines, set_aside=min_carts - 1), min_carts)
    rules = pairs.selectExpr(f"""stack(2,
            product_a, product_b, pair_carts / (carts_a + {SMOOTHING}),
            product_b, product_a, pair_carts / (carts_b + {SMOOTHING})
        ) AS (cause, product_id, confidence)""")
    return materialize(rules.filter(f"confidence >= {min_confidence}"))


def _get_popular_candidates(purchases: DataFrame, count: int) -> DataFrame:
    """Return enough top products per user to leave ``count`` after excluding their purchases."""
    buyer_counts = aggregate_by(purchases, "product_id", descending="-count(*)")
    ranking = scan(buyer_counts, [], ["descending", "product_id"], rank=sum_before("1"))
    users = aggregate_by(purchases, "user_id", last_rank=f"count(*) + {count - 1}")
    return join_summary(
        explode_range(users, "0", "last_rank", "rank"), ranking, ["rank"], "inner"
    )
