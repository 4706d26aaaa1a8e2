"""Test that fitted models beat simple baselines on held-out data without data leakage."""

from collections import Counter, defaultdict
from datetime import timedelta
from functools import partial

import numpy as np
import pytest

from tests.support import (
    assert_results_equal,
    timestamp_at,
    query,
    rows,
    run_specification,
    write_shop,
)
from tillstone.learning.categories import category_imputation
from tillstone.learning.customers import customer_segments, repeat_purchase_score
from tillstone.learning.demand import demand_forecast
from tillstone.learning.outliers import unusual_carts
from tillstone.learning.recommendations import product_recommendations
from tillstone.schemas import RAW_TABLES

MODELS = [
    category_imputation,
    customer_segments,
    demand_forecast,
    product_recommendations,
    repeat_purchase_score,
    # A zero threshold returns every cart, so every score is checked.
    partial(unusual_carts, min_deviations=0),
]


def copy_shop_with_overrides(data_dir, output_dir, **sql_overrides):
    """Copy a shop's raw tables, replacing the given tables with SQL query results."""
    tables = {
        name: query(data_dir, sql_overrides.get(name, f"FROM {name}"))
        for name in RAW_TABLES
    }
    return write_shop(
        output_dir, **{name: table.to_pylist() for name, table in tables.items()}
    )


@pytest.mark.parametrize("model", MODELS)
def test_empty_input_returns_no_rows(spark, empty_dir, model):
    assert model(spark, empty_dir).collect() == []


@pytest.mark.parametrize("model", MODELS)
def test_edge_case_input_returns_finite_values(spark, odd_dir, model):
    result = model(spark, odd_dir).toArrow()
    assert result.num_rows > 0
    for field in result.schema:
        if field.type == "double":
            assert np.isfinite(result[field.name].to_numpy()).all()


def test_segments_converge_to_compact_clusters(spark, sample_dir):
    result_df = customer_segments(spark, sample_dir)
    assert_results_equal(
        result_df.drop("segment"),
        run_specification(sample_dir, "customer_rfm").select(range(4)),
    )
    _, recency, frequency, monetary, segment = np.array(rows(result_df), dtype=float).T
    features = np.column_stack([recency, np.log(frequency), np.log1p(monetary.clip(0))])
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segment) == set(range(5))
    centroids = np.array([features[segment == n].mean(axis=0) for n in range(5)])
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segment).mean() >= 0.95
    assert ((features - centroids[segment.astype(int)]) ** 2).sum() <= 0.35 * (
        features**2
    ).sum()


def test_identical_customers_get_same_segment_and_probability(spark, tmp_path):
    carts = [
        {"cart_id": n, "user_id": n % 4, "ingested_at": timestamp_at(days=n // 4 * 200)}
        for n in range(8)
    ]
    data_dir = write_shop(
        tmp_path, raw_users=[{"user_id": n} for n in range(4)], raw_carts=carts
    )
    assert rows(customer_segments(spark, data_dir), "segment") == [(0,)] * 4
    assert rows(repeat_purchase_score(spark, data_dir), "probability") == [(0.8,)] * 4


def test_repeat_purchase_score_ranks_returning_customers_first(
    spark, sample_dir, tmp_path
):
    result_df = repeat_purchase_score(spark, sample_dir)
    user_carts_sql = "FROM raw_carts SEMI JOIN raw_users USING (user_id)"
    cutoff_sql = f"(SELECT max(ingested_at)::DATE - 90 {user_carts_sql})"
    labels_sql = f"""SELECT user_id, user_id % 5 = 0, max(ingested_at)::DATE > {cutoff_sql} {user_carts_sql}
        GROUP BY user_id HAVING min(ingested_at)::DATE <= {cutoff_sql}"""
    assert rows(result_df.drop("probability")) == rows(query(sample_dir, labels_sql))
    _, _, labels, probabilities = np.array(
        rows(result_df.filter("is_test")), dtype=float
    ).T
    differences = probabilities[labels == 1][:, None] - probabilities[labels == 0]
    assert (np.sign(differences).mean() + 1) / 2 >= 0.7
    assert abs(probabilities.mean() - labels.mean()) <= 0.1

    masked_sql = f"""FROM raw_carts WHERE (user_id % 5 = 0
        AND ingested_at::DATE - {cutoff_sql} BETWEEN 1 AND 89) IS NOT TRUE"""
    masked_df = repeat_purchase_score(
        spark, copy_shop_with_overrides(sample_dir, tmp_path, raw_carts=masked_sql)
    )
    assert_results_equal(masked_df.drop("bought_again"), result_df.drop("bought_again"))


@pytest.mark.parametrize("shop_name", ["sample_dir", "odd_dir"])
def test_recommendations_exclude_purchased_items_and_beat_best_sellers(
    spark, request, shop_name, tmp_path
):
    data_dir = request.getfixturevalue(shop_name)
    train_items = defaultdict(set)
    test_items = defaultdict(set)
    purchases_sql = """SELECT cart_id % 5 = 0, user_id, product_id FROM raw_cart_items
        JOIN raw_carts USING (cart_id) SEMI JOIN raw_users USING (user_id)
        SEMI JOIN raw_products USING (product_id)"""
    for is_held_out, user_id, product_id in rows(query(data_dir, purchases_sql)):
        (test_items if is_held_out else train_items)[user_id].add(product_id)
    buyer_counts = Counter(
        product_id for products in train_items.values() for product_id in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product_id: (-buyer_counts[product_id], product_id)
    )

    result = product_recommendations(spark, data_dir).toArrow()
    recommendations = defaultdict(list)
    for user_id, *entry in rows(result):
        recommendations[user_id].append(entry)
    hits = baseline_hits = 0
    for user_id, products in train_items.items():
        candidates = [
            product_id for product_id in best_sellers if product_id not in products
        ]
        entries = recommendations.pop(user_id, [])
        ranks, recommended_ids, scores = (
            [entry[n] for entry in entries] for n in range(3)
        )
        assert ranks == list(range(1, min(len(candidates), 10) + 1))
        assert len(set(recommended_ids) & set(candidates)) == len(recommended_ids)
        assert scores == sorted(scores, reverse=True)
        hits += len(test_items[user_id] & set(recommended_ids))
        baseline_hits += len(test_items[user_id] & set(candidates[:10]))
    assert not recommendations
    if len(train_items) >= 300:
        assert hits > baseline_hits

    train_only_dir = copy_shop_with_overrides(
        data_dir, tmp_path, raw_cart_items="FROM raw_cart_items WHERE cart_id % 5 != 0"
    )
    assert_results_equal(product_recommendations(spark, train_only_dir), result)


def test_categories_are_predicted_from_text_alone(spark, sample_dir, tmp_path):
    result_df = category_imputation(spark, sample_dir)
    labels = rows(
        query(
            sample_dir,
            "SELECT product_id, nullif(lower(trim(category)), '') FROM raw_products",
        )
    )
    targets = [(key, label) for key, label in labels if label is None or key % 5 == 0]
    assert rows(result_df, "product_id", "known_category") == targets
    ((majority_class, _),) = Counter(
        label for key, label in labels if label and key % 5
    ).most_common(1)
    test_rows = rows(result_df.filter("known_category IS NOT NULL"))
    is_correct = np.array([label == predicted for _, label, predicted, _ in test_rows])
    confidence = np.array([row[3] for row in test_rows])
    assert is_correct.mean() >= max(
        0.6, 1.5 * np.mean([row[1] == majority_class for row in test_rows])
    )
    assert (
        0
        <= confidence.min()
        <= confidence[~is_correct].mean()
        < confidence[is_correct].mean()
        <= confidence.max()
        <= 1
    )

    perturbed_sql = """SELECT * REPLACE (if(product_id % 5 = 0, 'wrong', category) AS category,
        upper(title) AS title, NULL AS sku) FROM raw_products"""
    perturbed_df = category_imputation(
        spark,
        copy_shop_with_overrides(sample_dir, tmp_path, raw_products=perturbed_sql),
    )
    assert_results_equal(
        perturbed_df.drop("known_category"), result_df.drop("known_category")
    )


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir, tmp_path):
    daily_units_sql = """SELECT category, l.ingested_at::DATE, coalesce(sum(quantity), 0)::BIGINT
        FROM raw_cart_items l LEFT JOIN raw_products USING (product_id)
        WHERE l.ingested_at IS NOT NULL GROUP BY ALL"""
    daily_units = Counter(
        {
            (category, day): units
            for category, day, units in rows(query(sample_dir, daily_units_sql))
        }
    )
    test_start = max(day for _, day in daily_units) - timedelta(27)
    result_df = demand_forecast(spark, sample_dir)
    assert set(rows(result_df, "category", "load_date")) == {
        (category, test_start + timedelta(n))
        for category, day in daily_units
        if day < test_start
        for n in range(28)
    }
    squared_error = naive_squared_error = 0
    for category, day, actual, forecast in rows(result_df):
        assert actual == daily_units[category, day]
        assert forecast >= 0
        squared_error += (forecast - actual) ** 2
        naive_squared_error += (
            daily_units[
                category, test_start + timedelta((day - test_start).days % 7 - 7)
            ]
            - actual
        ) ** 2
    assert squared_error <= 0.9 * naive_squared_error

    perturbed_sql = f"""SELECT * REPLACE (if(ingested_at >= '{test_start}', 99, quantity) AS quantity)
        FROM raw_cart_items"""
    perturbed_df = demand_forecast(
        spark,
        copy_shop_with_overrides(sample_dir, tmp_path, raw_cart_items=perturbed_sql),
    )
    assert_results_equal(
        perturbed_df.drop("actual_units"), result_df.drop("actual_units")
    )


def test_fixed_weekly_pattern_is_forecast_exactly(spark, tmp_path):
    weekly_pattern = [3, 0, 0, 5, 5, 20, 9]
    lines = [
        {
            "cart_id": day,
            "line_number": 1,
            "product_id": 1,
            "quantity": weekly_pattern[day % 7],
            "ingested_at": timestamp_at(days=day),
        }
        for day in range(60)
        if weekly_pattern[day % 7]
    ]
    result = rows(
        demand_forecast(
            spark, write_shop(tmp_path, raw_cart_items=lines), back_test=False
        )
    )
    assert [row[1] for row in result] == [
        timestamp_at(days=day).date() for day in range(60, 88)
    ]
    assert [row[3] for row in result] == pytest.approx(
        [weekly_pattern[day % 7] for day in range(60, 88)]
    )


def test_injected_outliers_are_flagged_with_correct_reason(spark, sample_dir, tmp_path):
    baseline_outlier_ids = {
        row.cart_id for row in unusual_carts(spark, sample_dir).collect()
    }
    complete_carts_sql = """SELECT cart_id FROM raw_cart_items l JOIN raw_products p USING (product_id)
        WHERE line_number = 1 AND l.price + p.price + quantity + p.discount_percentage > 0"""
    inlier_ids = [
        cart_id
        for (cart_id,) in rows(query(sample_dir, complete_carts_sql))
        if cart_id not in baseline_outlier_ids
    ]
    assert len(baseline_outlier_ids) < 0.1 * len(inlier_ids)
    high_quantity_id, high_price_id, high_discount_id = inlier_ids[:3]
    outliers_sql = f"""SELECT * REPLACE (
        if(cart_id = {high_quantity_id}, 900, quantity) AS quantity,
        if(cart_id = {high_price_id}, price * 50, price) AS price,
        if(cart_id = {high_discount_id}, 99, discount_percentage) AS discount_percentage) FROM raw_cart_items"""
    result = unusual_carts(
        spark,
        copy_shop_with_overrides(sample_dir, tmp_path, raw_cart_items=outliers_sql),
    ).toArrow()
    reasons = dict(rows(result, "cart_id", "reason"))
    assert (reasons[high_quantity_id], reasons[high_price_id]) == (
        "units_per_line",
        "price_against_catalog",
    )
    assert reasons[high_discount_id].startswith("discount")
    ranks, scores = zip(*rows(result, "place", "score"), strict=True)
    assert ranks == tuple(range(1, len(ranks) + 1))
    assert list(scores) == sorted(scores, reverse=True)
