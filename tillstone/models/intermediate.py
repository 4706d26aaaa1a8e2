"""Intermediate models: the joins and aggregates that feed the marts.

Each accepts ``as_written=True`` to reproduce a bug in the legacy warehouse, so that a migration
can be reconciled against its published figures. The models are defined in SQL over named sources,
so that one definition serves as both a DataFrame and a catalog view.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tillstone.functions.dates import utc_date
from tillstone.functions.money import exact_mean, money_sum

MATCH_FLAGS = ("has_cart", "has_product")
NUMBER_SHARES = 256

LINE_SALES_AGGREGATES = {
    "total_quantity_sold": "sum(quantity)",
    "gross_revenue": money_sum("total"),
    "discounted_revenue": money_sum("discounted_total"),
}


def join_cart_customers(
    carts: DataFrame, users: DataFrame, *user_cols: str
) -> DataFrame:
    """Inner join carts to users, returning ``cart_id``, ``user_id`` and ``user_cols``."""
    return carts.select("cart_id", "user_id").join(
        users.select("user_id", *user_cols), "user_id"
    )


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Look up ``category`` by ``product_id``; it is null for unknown products."""
    return df.join(products.select("product_id", "category"), "product_id", "left")


def enriched_lines_sql(
    lines: str, products: str, carts: str, users: str, as_written: bool
) -> str:
    """Build SQL that enriches each cart line with brand, category and customer location.

    Title, price and discount come from the line. The customer is the cart's user, if both exist.
    With ``as_written``, users are instead joined on ``user_id = line_number``. ``MATCH_FLAGS``
    are true where the cart and product joins matched, and null otherwise.
    """
    locations_sql = (
        f"(SELECT user_id AS customer_id, address_city, address_country FROM {users})"
    )
    if as_written:
        # Few user ids match a line number, so the filtered users should be small enough to broadcast.
        # If not, salting the join key with a hash of cart_id spreads each line number across tasks.
        customer_join_sql = f"""(
            SELECT *, explode(sequence(0L, {NUMBER_SHARES - 1})) AS share, NULL AS has_cart
            FROM {locations_sql} SEMI JOIN (SELECT DISTINCT line_number FROM {lines})
                ON customer_id = line_number
        ) ON customer_id = line_number AND share = pmod(xxhash64(cart_id), {NUMBER_SHARES})"""
    else:
        customer_join_sql = f"""(
            SELECT cart_id, customer_id, address_city, address_country, true AS has_cart
            FROM {carts} LEFT JOIN {locations_sql} ON user_id = customer_id
        ) USING (cart_id)"""
    return f"""
        SELECT cart_id, line_number, customer_id AS user_id, product_id, title AS product_title,
            brand, price, quantity, total AS item_total, discount_percentage, discounted_total,
            address_city AS user_city, category, address_city, address_country, ingested_at,
            {", ".join(MATCH_FLAGS)}
        FROM {lines}
        LEFT JOIN {customer_join_sql}
        LEFT JOIN (SELECT product_id, brand, category, true AS has_product FROM {products})
            USING (product_id)"""


def product_sales_sql(products: str, lines: str, as_written: bool) -> str:
    """Build SQL for each catalog product's sales and latest line load date (nulls if unsold).

    With ``as_written``, the grain is one row per product and load date. Lines are aggregated
    before the join, so best sellers do not skew it.
    """
    measures = {
        **LINE_SALES_AGGREGATES,
        "average_discount_percentage": exact_mean(
            "sum(discount_percentage)", "count(discount_percentage)", "decimal(5,2)"
        ),
    }
    aggregates_sql = ", ".join(
        f"{measure} AS {name}" for name, measure in measures.items()
    )
    date_expr = utc_date("ingested_at" if as_written else "max(ingested_at)")
    return f"""
        SELECT product_id, product_title, category, brand, price, sku, rating,
            stock AS current_stock, {", ".join(measures)}, sold_on AS ingested_at
        FROM {products}
        LEFT JOIN (SELECT product_id, {aggregates_sql}, {date_expr} AS sold_on FROM {lines} GROUP BY ALL)
            USING (product_id)"""


def user_carts_sql(users: str, carts: str, as_written: bool) -> str:
    """Build SQL for each user's cart count and cart header totals (0 and nulls if no carts).

    With ``as_written``, the grain is one row per user and cart size (``total_quantity``).
    """
    return f"""
        SELECT user_id, full_name, email, address_city, address_country,
            coalesce(carts, 0) AS number_of_carts, bigint(units) AS total_quantity,
            gross_revenue, discounted_revenue,
            {exact_mean("discounted_revenue", "carts", "decimal(12,2)")} AS average_cart_value,
            ingested_at
        FROM {users}
        LEFT JOIN (
            SELECT user_id, {"total_quantity" if as_written else "sum(total_quantity)"} AS units,
                count(*) AS carts, {money_sum("total")} AS gross_revenue,
                {money_sum("discounted_total")} AS discounted_revenue
            FROM {carts} GROUP BY ALL
        ) USING (user_id)"""


def _run_model_sql(
    build_sql: Callable[..., str], as_written: bool, *sources: DataFrame
) -> DataFrame:
    named_sources = {f"source{i}": df for i, df in enumerate(sources)}
    query = build_sql(*(f"{{{name}}}" for name in named_sources), as_written)
    return sources[0].sparkSession.sql(query, **named_sources)


def enrich_lines(
    lines: DataFrame,
    products: DataFrame,
    carts: DataFrame,
    users: DataFrame,
    as_written: bool = False,
) -> DataFrame:
    """Run :func:`enriched_lines_sql` on DataFrames."""
    return _run_model_sql(enriched_lines_sql, as_written, lines, products, carts, users)


def summarise_product_sales(
    products: DataFrame, lines: DataFrame, as_written: bool = False
) -> DataFrame:
    """Run :func:`product_sales_sql` on DataFrames."""
    return _run_model_sql(product_sales_sql, as_written, products, lines)


def summarise_user_carts(
    users: DataFrame, carts: DataFrame, as_written: bool = False
) -> DataFrame:
    """Run :func:`user_carts_sql` on DataFrames."""
    return _run_model_sql(user_carts_sql, as_written, users, carts)
