"""Frequent itemset mining over baskets, the sets of distinct products in each cart.

Counting co-occurrences is quadratic in basket size. Three techniques limit the cost while keeping
the counts exact:

* Infrequent products and itemsets are pruned before larger candidates are generated from them.
* The few largest baskets skip pair generation. Each product instead has a bitmask with one bit per
  such basket, and the number of bits common to an itemset's products is added to its count. With
  minimum support ``n``, excluding ``n - 1`` baskets is safe: a frequent itemset is in another too.
* All other baskets are split into chunks of bounded size, and tasks combine two chunks at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from tillstone.operators.relational import (
    with_columns,
    join_summary,
    scalar_aggregate,
    union_by_name,
    aggregate_by,
)
from tillstone.sources.scratch import materialize, materialize_with_metrics
from tillstone.sources.shop import Shop

CHUNK_LINES = 256
MASK_BITS = 63


class Baskets:
    """Baskets built from cart lines, with up to ``set_aside`` oversized ones encoded as bitmasks.

    ``members`` has one row per cart and product. ``products`` has each product's cart count
    (``carts``) and a bitmask of the encoded baskets that contain it (``bits``).
    """

    def __init__(self, lines: DataFrame, set_aside: int):
        # Line numbers are unique within a cart, so chunks can be assigned without counting first.
        chunk_expr = f"int(abs(min(line_number) DIV {CHUNK_LINES}))"
        self.members, metrics = materialize_with_metrics(
            aggregate_by(lines, "cart_id", "product_id", chunk=chunk_expr),
            overflow="count_if(chunk > 0)",
        )
        self.oversized = self._largest(set_aside) if metrics["overflow"] else []
        bit_expr = " + ".join(
            f"IF(cart_id = {cart_id}, {1 << i}L, 0)"
            for i, cart_id in enumerate(self.oversized)
        )
        self.members = with_columns(self.members, bit=bit_expr or "0L")
        self.products = aggregate_by(
            self.members, "product_id", carts="count(*)", bits="bit_or(bit)"
        )

    def _largest(self, limit: int) -> list[int]:
        cart_sizes = aggregate_by(self.members, "cart_id", size="count(*)").filter(
            f"size > {CHUNK_LINES}"
        )
        largest_carts = cart_sizes.orderBy(desc("size"), "cart_id").take(
            min(limit, MASK_BITS)
        )
        return [row.cart_id for row in largest_carts]

    def chunks(self, min_carts: int) -> DataFrame:
        """Chunk the baskets not encoded as bitmasks, pruning products below ``min_carts`` support."""
        members = self.members.filter("bit = 0")
        if min_carts > 1 or self.oversized:
            frequent_products = self.products.filter(f"carts >= {min_carts}")
            members = join_summary(members, frequent_products, ["product_id"], "inner")
        else:
            members = with_columns(members, bits="0L")
        item_expr = "struct(product_id, chunk, bits) AS item"
        return _collect_item_chunks(members.selectExpr("cart_id", item_expr), [])


def find_frequent_itemsets(
    baskets: Baskets, min_carts: int, max_size: int
) -> Iterator[DataFrame]:
    """Yield, for each size from 2, the itemsets ``p1 < p2 < ...`` in at least ``min_carts`` baskets.

    Candidates are generated within a basket from two frequent itemsets of the previous size that
    differ only in their last product. ``baskets.oversized`` must have fewer than ``min_carts`` ids.
    """
    chunks = baskets.chunks(min_carts)
    for size in range(2, max_size + 1):
        *prefix_cols, last_col = [f"p{i}" for i in range(1, size + 1)]
        candidates = extend(chunks, prefix_cols[:-1], prefix_cols[-1], last_col)
        support_counts = aggregate_by(
            candidates,
            *prefix_cols,
            last_col,
            carts="count(*) + bit_count(max(item.bits))",
        )
        frequent = support_counts.filter(f"carts >= {min_carts}")
        if size < max_size:
            frequent = materialize(frequent)
            chunks = _collect_item_chunks(
                candidates.join(frequent, [*prefix_cols, last_col], "left_semi"),
                prefix_cols,
            )
        yield frequent


def extend(
    chunks: DataFrame, prefix_cols: list[str], lower_col: str, higher_col: str
) -> DataFrame:
    """Extend each basket's prefix with every product pair, as ``lower_col`` and ``higher_col``.

    ``item`` describes the higher product, with the bitmask common to the whole itemset.
    """
    group_keys = ["cart_id", *prefix_cols]
    within_chunk = chunks.selectExpr(
        *group_keys, "items", "posexplode(items) AS (place, one)"
    ).selectExpr(
        *group_keys,
        "one",
        "explode(slice(items, place + 2, array_size(items))) AS other",
    )
    later_chunks = chunks.filter("chunk > 0").selectExpr(
        *group_keys, "chunk AS later", "items AS others"
    )
    chunk_pairs = chunks.join(later_chunks, group_keys).filter("chunk < later")
    # Chunk pairs are small until exploded, so the partition count must not depend on their size.
    num_partitions = int(chunks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunk_pairs = chunk_pairs.repartition(num_partitions, *group_keys, "chunk", "later")
    cross_chunk = chunk_pairs.selectExpr(*group_keys, "others", "explode(items) AS a")
    cross_chunk = cross_chunk.selectExpr(*group_keys, "a", "explode(others) AS b")
    cross_chunk = cross_chunk.selectExpr(
        *group_keys, "least(a, b) AS one", "greatest(a, b) AS other"
    )
    return within_chunk.union(cross_chunk).selectExpr(
        *group_keys,
        f"one.product_id AS {lower_col}",
        f"other.product_id AS {higher_col}",
        "struct(other.product_id, other.chunk, one.bits & other.bits AS bits) AS item",
    )


def _collect_item_chunks(items: DataFrame, prefix_cols: list[str]) -> DataFrame:
    chunked = with_columns(items, chunk="item.chunk")
    items_expr = "sort_array(collect_list(item))"
    return materialize(
        aggregate_by(chunked, "cart_id", *prefix_cols, "chunk", items=items_expr)
    )


def find_product_pairs(baskets: Baskets, min_carts: int) -> DataFrame:
    """Return pairs in at least ``min_carts`` baskets, with pair and per-product cart counts."""
    (pairs,) = find_frequent_itemsets(baskets, min_carts, max_size=2)
    pairs = pairs.toDF("product_a", "product_b", "pair_carts")
    for side in "ab":
        counts = baskets.products.drop("bits").toDF(f"product_{side}", f"carts_{side}")
        pairs = join_summary(pairs, counts, [f"product_{side}"])
    return pairs.select("product_a", "product_b", "pair_carts", "carts_a", "carts_b")


def basket_pairs(spark: SparkSession, data_dir: str, min_carts: int = 3) -> DataFrame:
    """Find products that are bought together, with each pair's confidence and lift."""
    baskets = Baskets(Shop(spark, data_dir).lines, set_aside=min_carts - 1)
    pairs = find_product_pairs(baskets, min_carts)
    return with_columns(
        pairs.withColumn(
            "baskets", scalar_aggregate(baskets.members, "count(DISTINCT cart_id)")
        ),
        confidence_ab="pair_carts / carts_a",
        confidence_ba="pair_carts / carts_b",
        lift="double(pair_carts) * baskets / (double(carts_a) * carts_b)",
    ).drop("baskets")


def frequent_baskets(
    spark: SparkSession, data_dir: str, min_carts: int = 5, max_size: int = 4
) -> DataFrame:
    """Find frequent itemsets of two or more products, as candidates for bundles."""
    baskets = Baskets(Shop(spark, data_dir).lines, set_aside=min_carts - 1)
    return union_by_name(
        itemsets.selectExpr(
            f"concat_ws(',', array({', '.join(itemsets.columns[:-1])})::array<string>) AS product_ids",
            f"{size} AS set_size",
            "carts",
        )
        for size, itemsets in enumerate(
            find_frequent_itemsets(baskets, min_carts, max_size), start=2
        )
    )
