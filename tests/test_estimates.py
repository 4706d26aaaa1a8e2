"""Test that approximate aggregations stay within their documented error bounds."""

from collections import defaultdict

import pytest

from tests.support import query, rows
from tillstone.quality.profile import column_profile
from tillstone.reports import estimates
from tillstone.schemas import RAW_TABLES


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close(actual, expected, num_approx_cols):
    """Assert the last ``num_approx_cols`` columns match within 5% or 2, and the rest exactly."""
    assert [row[:-num_approx_cols] for row in actual] == [
        row[:-num_approx_cols] for row in expected
    ]
    for actual_row, expected_row in zip(actual, expected, strict=True):
        assert actual_row[-num_approx_cols:] == pytest.approx(
            expected_row[-num_approx_cols:], rel=0.05, abs=2
        )


def test_category_buyers(spark, data_dir):
    expected = query(
        data_dir,
        """SELECT category, count(*), count(DISTINCT cart_id), count(DISTINCT user_id)
        FROM raw_cart_items LEFT JOIN raw_products USING (product_id)
        LEFT JOIN raw_carts USING (cart_id) GROUP BY ALL""",
    )
    assert_close(
        rows(estimates.approx_category_buyers(spark, data_dir)), rows(expected), 2
    )


def test_rolling_buyers(spark, data_dir):
    expected = query(
        data_dir,
        """WITH carts AS (SELECT ingested_at::DATE AS day, user_id FROM raw_carts)
        SELECT today, count(*) FILTER (day = today), count(DISTINCT user_id) FILTER (day = today),
            count(DISTINCT user_id) FILTER (day > today - 7), count(DISTINCT user_id)
        FROM (SELECT DISTINCT day AS today FROM carts)
        JOIN carts ON day BETWEEN today - 29 AND today GROUP BY today""",
    )
    assert_close(
        rows(estimates.approx_rolling_buyers(spark, data_dir)), rows(expected), 3
    )


def test_cart_value_percentiles(spark, data_dir):
    cart_values = defaultdict(list)
    carts_sql = """SELECT address_country, discounted_total
        FROM raw_carts LEFT JOIN raw_users USING (user_id) WHERE discounted_total IS NOT NULL"""
    for country, value in rows(query(data_dir, carts_sql)):
        cart_values[country].append(value)
    actual = rows(estimates.approx_cart_value_percentiles(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (country, len(group)) for country, group in cart_values.items()
    ]
    for country, count, *percentiles in actual:
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles, strict=True):
            assert estimate in cart_values[country]
            assert (
                sum(value < estimate for value in cart_values[country]) / count
                <= quantile + 0.002
            )
            assert (
                sum(value <= estimate for value in cart_values[country]) / count
                >= quantile - 0.002
            )


def test_best_sellers(spark, data_dir):
    expected = query(
        data_dir,
        """SELECT date_trunc('month', ingested_at)::DATE AS month, product_id, count(*),
            (sum(count(*)) OVER (PARTITION BY month))::BIGINT
        FROM raw_cart_items WHERE ingested_at IS NOT NULL GROUP BY month, product_id""",
    )
    actual = {
        row[:2]: row[2:] for row in rows(estimates.approx_best_sellers(spark, data_dir))
    }
    for month, product_id, line_count, monthly_line_count in rows(expected):
        if (month, product_id) in actual:
            estimate, total = actual.pop((month, product_id))
            assert total == monthly_line_count
            assert line_count >= 0.004 * total
            assert abs(estimate - line_count) <= 0.001 * total
        else:
            assert line_count < 0.005 * monthly_line_count
    assert not actual


def test_column_profile(spark, data_dir):
    expected = []
    for name in RAW_TABLES:
        table = query(data_dir, f"SELECT * FROM {name}")
        for field in table.schema:
            values = table[field.name].drop_null().to_pylist()
            string_stats = (None, None)
            if field.type == "string":
                string_stats = (values.count(""), max(map(len, values), default=None))
            expected.append(
                (
                    name,
                    field.name,
                    len(table),
                    len(table) - len(values),
                    *string_stats,
                    len(set(values)),
                )
            )
    assert_close(rows(column_profile(spark, data_dir)), sorted(expected), 1)
