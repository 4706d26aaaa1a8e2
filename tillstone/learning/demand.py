"""Demand models for unit sales per category."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tillstone.functions.dates import utc_date
from tillstone.models.intermediate import with_category
from tillstone.operators.relational import with_columns, scalar_aggregate, aggregate_by
from tillstone.sources.scratch import materialize_with_metrics
from tillstone.sources.shop import Shop

HORIZON_DAYS = 28
# Exponential decay with a half-life of eight weeks.
DAILY_DECAY = 0.5 ** (1 / 56)


def demand_forecast(
    spark: SparkSession, data_dir: str, back_test: bool = True
) -> DataFrame:
    """Forecast four weeks of daily units per category.

    A forecast is the category's recent level, an exponentially weighted mean, times a shop-wide
    weekday seasonality factor. A backtest holds out the latest four weeks and returns their
    forecasts alongside the actuals; otherwise the four weeks after the latest line are forecast.
    """
    shop = Shop(spark, data_dir)
    lines = shop.lines.filter("ingested_at IS NOT NULL")
    lines = with_category(
        with_columns(lines, day=f"unix_date({utc_date('ingested_at')})"), shop.products
    )
    daily_units, metrics = materialize_with_metrics(
        aggregate_by(lines, "category", "day", units="coalesce(sum(quantity), 0)"),
        first="coalesce(min(day), 0)",
        last="coalesce(max(day), 0)",
    )
    cutoff_day = metrics["last"] - (HORIZON_DAYS if back_test else 0)
    history_days = max(cutoff_day - metrics["first"] + 1, 1)

    # Age is the number of days before the cutoff, so age modulo 7 identifies the weekday.
    daily_units = with_columns(daily_units, age=f"({cutoff_day}) - day")
    categories = aggregate_by(
        daily_units,
        "category",
        weighted_units=f"sum(units * pow({DAILY_DECAY}D, age)) FILTER (WHERE age >= 0)",
        actual="map_from_entries(collect_list(struct(age, units)) FILTER (WHERE age < 0))",
    ).filter("weighted_units IS NOT NULL")
    weighted_baseline = " + ".join(
        f"{sum(DAILY_DECAY**age for age in range(weekday, history_days, 7))}D * week[{weekday}]"
        for weekday in range(7)
    )
    levels = with_columns(
        categories.withColumn(
            "week", _mean_units_by_weekday(daily_units.filter("age >= 0"), history_days)
        ),
        level=f"greatest(try_divide(weighted_units, {weighted_baseline}), 0)",
    )
    return levels.selectExpr(
        "*", f"explode(sequence(-1, -{HORIZON_DAYS})) AS age"
    ).selectExpr(
        "category",
        f"date_from_unix_date(({cutoff_day}) - age) AS load_date",
        f"{'coalesce(actual[age], 0)' if back_test else 'bigint(NULL)'} AS actual_units",
        "level * week[pmod(age, 7)] AS forecast_units",
    )


def _mean_units_by_weekday(daily_units: DataFrame, history_days: int) -> Column:
    """Compute the shop-wide mean units per weekday, counting days without lines as zero."""
    means = []
    for weekday in range(7):
        occurrences = len(range(weekday, history_days, 7))
        weekday_mean = f"sum(IF(age % 7 = {weekday}, units, 0)) / {occurrences}"
        means.append(
            f"greatest({weekday_mean if occurrences else f'sum(units) / {history_days}'}, 0)"
        )
    return scalar_aggregate(daily_units, f"array({', '.join(means)})")


def discount_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a least-squares regression of cart line quantity on discount for each category."""
    shop = Shop(spark, data_dir)
    lines = shop.lines.selectExpr(
        "product_id", "quantity AS y", "double(discount_percentage) AS x"
    )
    # Rounding can give constant values a tiny nonzero variance, so compare min and max instead.
    return aggregate_by(
        with_category(lines.dropna(), shop.products),
        "category",
        lines="count(*)",
        intercept="IF(min(x) < max(x), regr_intercept(y, x), NULL)",
        slope="IF(min(x) < max(x), regr_slope(y, x), NULL)",
        r_squared="IF(min(x) < max(x) AND min(y) < max(y), regr_r2(y, x), NULL)",
    )
