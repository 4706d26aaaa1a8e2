"""Sales by category, month, day, discount and country."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, desc

from tillstone.functions.dates import utc_date, utc_month
from tillstone.functions.money import to_money, exact_mean, money_sum, money_sum_or_zero
from tillstone.models.intermediate import (
    LINE_SALES_AGGREGATES,
    join_cart_customers,
    with_category,
)
from tillstone.models.lineage import Models
from tillstone.operators.relational import with_columns, aggregate_by, top_n
from tillstone.reports.customers import get_dated_carts
from tillstone.sources.shop import Shop

BAND_WIDTH = 5

_FIRST_ROW_FLAGS = {
    "first_of_all": (),
    "first_in_category": ("category",),
    "first_in_month": ("load_month",),
    "first_in_both": ("category", "load_month"),
}


def top_categories(spark: SparkSession, data_dir: str, count: int = 10) -> DataFrame:
    """Return the top categories by discounted revenue, treating null as its own category."""
    categories = Models(Shop(spark, data_dir)).mart_category_performance.select(
        "category", "total_quantity_sold", "discounted_revenue", "number_of_cart_lines"
    )
    return top_n(
        categories, count, desc("discounted_revenue"), asc_nulls_last("category")
    )


def cart_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count carts, lines, carts without lines and orphaned lines."""
    shop = Shop(spark, data_dir)
    headers = shop.carts.selectExpr("cart_id", "true AS is_header")
    combined = headers.union(shop.lines.selectExpr("cart_id", "false"))
    carts = aggregate_by(
        combined, "cart_id", headers="count_if(is_header)", lines="count_if(!is_header)"
    )
    return aggregate_by(
        carts,
        number_of_carts="coalesce(sum(headers), 0)",
        number_of_cart_lines="coalesce(sum(lines), 0)",
        carts_without_lines="count_if(lines = 0)",
        lines_without_cart="coalesce(sum(IF(headers = 0, lines, 0)), 0)",
    )


def monthly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sales KPIs per load month from the cart headers.

    A buyer is any non-null user id, and is new in the month of their first cart. Revenue growth is
    month over month, and is null unless the previous calendar month had positive revenue.
    """
    carts = with_columns(
        get_dated_carts(Shop(spark, data_dir)), load_month=utc_month("ingested_at")
    )
    buyer_totals = aggregate_by(
        carts,
        "user_id",
        "load_month",
        carts="count(*)",
        units="sum(total_quantity)",
        spent="sum(discounted_total)",
        saved="sum(total - discounted_total)",
    )
    monthly_totals = aggregate_by(
        with_columns(
            buyer_totals,
            is_new="load_month = min(load_month) OVER (PARTITION BY user_id)",
        ),
        "load_month",
        carts="sum(carts)",
        buyers="count(user_id)",
        new_buyers="count(user_id) FILTER (WHERE is_new)",
        total_quantity="sum(units)",
        discounted_revenue=money_sum_or_zero("spent"),
        discount_given=money_sum_or_zero("saved"),
        average_cart_value=exact_mean("sum(spent)", "sum(carts)", "decimal(12,2)"),
    )
    # An unpartitioned window is safe here because there is only one row per month.
    prev_revenue_expr = """sum(discounted_revenue) OVER (
        ORDER BY year(load_month) * 12 + month(load_month)
        RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""
    growth_expr = (
        "IF(earlier > 0, double(discounted_revenue - earlier) / double(earlier), NULL)"
    )
    return with_columns(
        with_columns(monthly_totals, earlier=prev_revenue_expr),
        revenue_growth=growth_expr,
    ).drop("earlier")


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per category, with trailing 7-day, previous 7-day and running totals.

    The windows run over daily totals, so partition size is bounded by the number of load dates.
    """
    shop = Shop(spark, data_dir)
    lines = with_columns(
        shop.lines.filter("ingested_at IS NOT NULL"), load_date=utc_date("ingested_at")
    )
    daily_totals = aggregate_by(
        with_category(lines, shop.products),
        "category",
        "load_date",
        lines="count(*)",
        revenue=money_sum_or_zero("discounted_total"),
    )

    def sum_revenue_between(start: str, end: str) -> str:
        window_spec = (
            f"PARTITION BY category ORDER BY load_date RANGE BETWEEN {start} AND {end}"
        )
        return to_money(f"coalesce(sum(revenue) OVER ({window_spec}), 0)")

    return with_columns(
        daily_totals,
        revenue_7d=sum_revenue_between("6 PRECEDING", "CURRENT ROW"),
        previous_7d=sum_revenue_between("13 PRECEDING", "7 PRECEDING"),
        revenue_to_date=sum_revenue_between("UNBOUNDED PRECEDING", "CURRENT ROW"),
    )


def discount_band_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and discount amounts by category and discount band."""
    shop = Shop(spark, data_dir)
    band_expr = f"int(floor(double(discount_percentage) / {BAND_WIDTH}) * {BAND_WIDTH})"
    discount_expr = "total - discounted_total"
    return aggregate_by(
        with_category(with_columns(shop.lines, band_from=band_expr), shop.products),
        "category",
        "band_from",
        lines="count(*)",
        total_quantity_sold="sum(quantity)",
        discounted_revenue=money_sum("discounted_total"),
        discount_given=money_sum(discount_expr),
        effective_discount=f"""try_divide(
            double(sum({discount_expr})), double(sum(IF(discounted_total IS NULL, NULL, total))))""",
    )


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a cube of dashboard totals by category, customer country and load month.

    A standard cube with two distinct counts would replicate every line 24 times. Instead, one row
    per cart and per customer is flagged in each cube cell it contributes to. Each cart has one
    customer and each customer one country, so the flag counts are additive across countries and
    only the finest-grain aggregates are replicated.
    """
    shop = Shop(spark, data_dir)
    lines = with_category(
        with_columns(shop.lines, load_month=utc_month("ingested_at")), shop.products
    )
    customers = join_cart_customers(shop.carts, shop.users, "address_country")
    customers = customers.withColumnRenamed("address_country", "user_country")
    dimensions = ("category", "user_country", "load_month")
    flag_counts_expr = (
        f"array({', '.join(f'count_if({name})' for name in _FIRST_ROW_FLAGS)})"
    )

    flagged_lines = _flag_first_rows(lines, "cart_id").join(
        customers, "cart_id", "left"
    )
    customer_cells = (
        lines.join(customers, "cart_id").select("user_id", *dimensions).distinct()
    )
    cells = aggregate_by(
        flagged_lines,
        *dimensions,
        lines="count(*)",
        carts=flag_counts_expr,
        **LINE_SALES_AGGREGATES,
    ).unionByName(
        aggregate_by(
            _flag_first_rows(customer_cells, "user_id"),
            *dimensions,
            customers=flag_counts_expr,
        ),
        allowMissingColumns=True,
    )
    grouping_flags = ("by_category", "by_country", "by_month")
    for dimension, flag in zip(dimensions, grouping_flags):
        cells = _expand_with_totals(cells, dimension, flag)
    grouping_index = "int(by_category) + 2 * int(by_month)"
    return aggregate_by(
        cells,
        *grouping_flags,
        *dimensions,
        lines="sum(lines)",
        carts=f"sum(carts[{grouping_index}])",
        customers=f"sum(coalesce(customers[{grouping_index}], 0))",
        total_quantity_sold="sum(total_quantity_sold)",
        gross_revenue=money_sum("gross_revenue"),
        discounted_revenue=money_sum("discounted_revenue"),
    )


def _flag_first_rows(df: DataFrame, key: str) -> DataFrame:
    """Add ``_FIRST_ROW_FLAGS``, each true for one row per key and value of its grouping columns."""

    def build_first_row_expr(columns: tuple[str, ...]) -> str:
        group_key = f"struct({', '.join([key, *columns])})"
        order_by = (
            "load_month" if columns == ("load_month",) else "category, load_month"
        )
        return f"NOT ({group_key} <=> lag({group_key}) OVER (PARTITION BY {key} ORDER BY {order_by}))"

    return with_columns(
        df,
        **{
            flag: build_first_row_expr(columns)
            for flag, columns in _FIRST_ROW_FLAGS.items()
        },
    )


def _expand_with_totals(df: DataFrame, dimension: str, flag: str) -> DataFrame:
    """Emit each row twice: once with its dimension value, and once with null for the subtotal."""
    expanded = df.selectExpr("*", f"explode(array(true, false)) AS {flag}")
    return with_columns(expanded, **{dimension: f"IF({flag}, {dimension}, NULL)"})
