"""Product similarity by shared buyers: an exact Jaccard join with prefix filtering.

Each product's buyers are sorted by ascending purchase count. Two products can only be similar if
the prefixes of their buyer lists overlap, so only those prefixes are joined. The most active
accounts, such as the guest account, sort last in every list and generate no candidates.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from tillstone.operators.ordered import scan, sum_before
from tillstone.operators.relational import with_columns, join_summary, aggregate_by
from tillstone.sources.scratch import materialize
from tillstone.sources.shop import Shop

# For a buyer in many prefixes, the self-join is split into tiles of about this many products per side.
TILE_PRODUCTS = 512


def similar_products(
    spark: SparkSession, data_dir: str, min_similarity: float = 0.4, min_buyers: int = 5
) -> DataFrame:
    """Find all product pairs whose buyer sets have Jaccard similarity of at least ``min_similarity``."""
    shop = Shop(spark, data_dir)
    user_lines = shop.lines.join(
        shop.carts.select("cart_id", "user_id").dropna(), "cart_id"
    )
    purchases = materialize(user_lines.select("product_id", "user_id").distinct())

    # Similarity t needs an overlap of t / (1 + t), or numerator / denominator, of the summed sizes.
    threshold = Fraction(str(min_similarity))
    numerator = threshold.numerator
    denominator = threshold.numerator + threshold.denominator
    candidates = _find_candidate_pairs(
        _build_buyer_lists(purchases, min_buyers), numerator, denominator
    )

    buyers = join_summary(
        purchases.toDF("small", "user_id"), candidates, ["small"], "inner"
    )
    shared_buyers = buyers.join(
        purchases.toDF("large", "user_id"), ["large", "user_id"], "left_semi"
    )
    pairs = aggregate_by(shared_buyers, *candidates.columns, shared="count(*)")
    return pairs.filter(
        f"shared * {denominator} >= (small_size + large_size) * {numerator}"
    ).selectExpr(
        "least(small, large) AS product_a",
        "greatest(small, large) AS product_b",
        "IF(small < large, small_size, large_size) AS buyers_a",
        "IF(small < large, large_size, small_size) AS buyers_b",
        "shared AS shared_buyers",
        "shared / (small_size + large_size - shared) AS similarity",
    )


def _build_buyer_lists(purchases: DataFrame, min_buyers: int) -> DataFrame:
    """Annotate each purchase with its product's buyer count (``size``) and bitmap ``signature``.

    ``left`` counts the buyers remaining in the sorted list, including the current one. Each buyer
    flips one signature bit, so the Hamming distance between two signatures is a lower bound on
    the size of the symmetric difference of the buyer sets.
    """
    product_stats = aggregate_by(
        purchases,
        "product_id",
        size="count(*)",
        signature="bit_xor(shiftleft(1L, int(pmod(xxhash64(user_id), 64))))",
    )
    user_counts = aggregate_by(purchases, "user_id", busyness="count(*)")
    enriched = join_summary(
        purchases,
        product_stats.filter(f"size >= {min_buyers}"),
        ["product_id"],
        "inner",
    )
    enriched = join_summary(enriched, user_counts, ["user_id"])
    ranked = scan(
        enriched, ["product_id"], ["busyness", "user_id"], ahead=sum_before("1")
    )
    return materialize(
        ranked.selectExpr(
            "user_id", "product_id", "size", "signature", "size - ahead AS left"
        )
    )


def _find_candidate_pairs(
    buyer_lists: DataFrame, numerator: int, denominator: int
) -> DataFrame:
    """Return the product pairs that pass the prefix, size, positional and signature filters."""
    prefixes = buyer_lists.filter(
        f"left * {denominator - numerator} >= size * {numerator}"
    )
    tile_counts = aggregate_by(
        prefixes, "user_id", tiles=f"ceil(count(*) / {TILE_PRODUCTS})"
    )
    prefixes = materialize(join_summary(prefixes, tile_counts, ["user_id"]))
    join_keys = ["user_id", "small_tile", "large_tile"]
    # Tiles are small until joined, so the partition count must not depend on their size.
    num_partitions = int(
        buyer_lists.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )

    def build_join_side(df: DataFrame, side: str, other_side: str) -> DataFrame:
        side_cols = {
            f"{side}_{column}": column for column in ("size", "signature", "left")
        }
        side_cols |= {
            side: "product_id",
            f"{side}_tile": "pmod(xxhash64(product_id), tiles)",
        }
        replicated = with_columns(df, **side_cols).selectExpr(
            "user_id",
            *side_cols,
            f"explode(sequence(0, tiles - 1)) AS {other_side}_tile",
        )
        return replicated.repartition(num_partitions, *join_keys)

    small = build_join_side(
        prefixes.filter(f"left * {denominator} >= size * {2 * numerator}"),
        "small",
        "large",
    )
    large = build_join_side(prefixes, "large", "small")
    total_size = "(small_size + large_size)"
    twice_max_overlap = f"""least(
        2 * small_left, 2 * large_left, {total_size} - bit_count(small_signature ^ large_signature))"""
    candidates = small.join(large, join_keys).filter(
        f"""(small_size < large_size OR small_size = large_size AND small < large)
        AND {twice_max_overlap} * {denominator} >= {total_size} * {2 * numerator}"""
    )
    return candidates.select("small", "large", "small_size", "large_size").distinct()
