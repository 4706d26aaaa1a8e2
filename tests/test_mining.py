"""Test basket mining against brute-force results, with oversized carts and a skewed user."""

import random
from collections import defaultdict

import numpy as np
import pytest

from tests.support import (
    assert_results_equal,
    make_cart_lines,
    query,
    rows,
    run_specification,
    write_shop,
)
from tillstone.mining.affinity import product_affinity_rank
from tillstone.mining.baskets import basket_pairs, frequent_baskets
from tillstone.mining.similarity import similar_products


@pytest.fixture
def crowded_dir(tmp_path, monkeypatch):
    """Dataset with too many oversized carts to special-case, a long chain, and isolated pairs."""
    monkeypatch.setattr("tillstone.mining.baskets.CHUNK_LINES", 6)
    rng = random.Random(3)
    baskets = {-n: rng.sample(range(30), rng.randint(8, 25)) for n in range(1, 12)}
    baskets |= {n: rng.choices(range(40), k=rng.randint(1, 5)) for n in range(150)}
    baskets |= {1000 + n: [100 + n, 101 + n] for n in range(25)}
    baskets |= {2000: [200, 201], 2001: [202, 202]}
    return write_shop(tmp_path, raw_cart_items=make_cart_lines(baskets))


@pytest.mark.parametrize("job", [basket_pairs, frequent_baskets])
def test_oversized_carts_are_counted_exactly(spark, crowded_dir, job):
    assert_results_equal(
        job(spark, crowded_dir), run_specification(crowded_dir, job.__name__)
    )


def test_full_catalog_cart_avoids_pair_explosion(spark, tmp_path):
    num_products = 60_000
    baskets = {
        3 * n + copy: [2 * n, 2 * n + 1]
        for n in range(num_products // 2)
        for copy in range(2)
    }
    data_dir = write_shop(
        tmp_path, raw_cart_items=make_cart_lines(baskets | {-1: range(num_products)})
    )
    pairs = rows(basket_pairs(spark, data_dir), "product_a", "product_b", "pair_carts")
    assert pairs == [(2 * n, 2 * n + 1, 3) for n in range(num_products // 2)]


@pytest.mark.parametrize(
    "shop_name", ["sample_dir", "crowded_dir", "odd_dir", "empty_dir"]
)
def test_affinity_matches_exact_pagerank(spark, request, shop_name):
    data_dir = request.getfixturevalue(shop_name)
    baskets = defaultdict(list)
    for cart_id, product_id in rows(
        query(data_dir, "SELECT DISTINCT cart_id, product_id FROM raw_cart_items")
    ):
        baskets[cart_id].append(product_id)
    multi_product_baskets = [basket for basket in baskets.values() if len(basket) > 1]
    products = sorted(
        {product_id for basket in multi_product_baskets for product_id in basket}
    )
    weights = np.zeros((len(products), len(products)))
    for basket in multi_product_baskets:
        indices = np.searchsorted(products, basket)
        weights[np.ix_(indices, indices)] += 1
    np.fill_diagonal(weights, 0)
    weighted_degree = weights.sum(axis=0)
    expected_scores = np.linalg.solve(
        np.eye(len(products)) - 0.85 * weights / weighted_degree,
        np.full(len(products), 0.15),
    )

    actual = rows(product_affinity_rank(spark, data_dir))
    assert [row[:3] for row in actual] == list(
        zip(products, (weights > 0).sum(axis=0), weighted_degree)
    )
    assert [row[3] for row in actual] == pytest.approx(expected_scores, rel=0.001)


def test_similar_products_finds_all_pairs_near_threshold(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("tillstone.mining.similarity.TILE_PRODUCTS", 8)
    rng = random.Random(4)
    # User 0 buys everything; the others buy a few products from a small range.
    baskets = {0: range(150)} | {
        n: rng.sample(range(150), rng.randint(5, 90)) for n in range(1, 22)
    }
    carts = [{"cart_id": n, "user_id": n} for n in baskets]
    data_dir = write_shop(
        tmp_path, raw_carts=carts, raw_cart_items=make_cart_lines(baskets)
    )
    expected = run_specification(data_dir, "similar_products")
    assert 0.4 in expected["similarity"].to_pylist()
    assert_results_equal(similar_products(spark, data_dir), expected)
