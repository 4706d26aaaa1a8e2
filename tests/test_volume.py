"""Tests for the shuffle and write volume of loads and model builds."""

import gzip
import re
from pathlib import Path

import pytest

from tests.support import assert_results_equal, land, make_cart_lines, page, rows
from tillstone.ingest.carts import run_cart_load
from tillstone.models.lineage import Models
from tillstone.operators.positions import is_file_scan
from tillstone.operators.upsert import upsert
from tillstone.plans.build import build_models
from tillstone.sources.scratch import materialize
from tillstone.sources.shop import Shop
from tillstone.sources.warehouse import Output, Warehouse, StoredTable


def cart(cart_id, *product_ids):
    return {
        "id": cart_id,
        "products": [{"id": product_id} for product_id in product_ids],
    }


def get_shuffled_columns(plan):
    """Return the input column names of every shuffle exchange in a formatted query plan."""
    return set(
        re.findall(r"(\w+)#", " ".join(re.findall(r"\) Exchange\nInput (.*)", plan)))
    )


@pytest.fixture
def plans(spark, monkeypatch, settings):
    """Capture the query plan of each table's latest write, with auto-broadcast joins disabled."""
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    original_write = Warehouse.write
    plans_by_table = {}

    def explain_and_write(self, table, content):
        content = content() if callable(content) else content
        if not isinstance(content, StoredTable):
            df = content.rows if isinstance(content, Output) else content
            execution = df._jdf.queryExecution()
            plans_by_table[table] = spark._jvm.PythonSQLUtils.explainString(
                execution, "formatted"
            )
        return original_write(self, table, content)

    monkeypatch.setattr(Warehouse, "write", explain_and_write)
    return plans_by_table


@pytest.fixture
def shop(run, data_dir):
    """Create a shop with two stored carts and a pull that updates one and inserts a third."""
    land(data_dir, "raw_carts", [{"cart_id": n, "raw_json": "{}"} for n in (1, 2)])
    land(data_dir, "raw_cart_items", make_cart_lines({1: [10, 11], 2: [20]}))
    land(
        data_dir, "cart_pages", [page("carts", 5, 5, 0, [cart(1, 12), cart(3, 30)], 2)]
    )
    return run(Shop)


def stored_lines(shop):
    return rows(shop.lines, "cart_id", "line_number", "product_id")


@pytest.mark.parametrize("most_blocks", [0, 100])
def test_upsert_by_position_matches_upsert_by_key(spark, monkeypatch, most_blocks):
    monkeypatch.setattr(
        "tillstone.operators.positions.MAX_BROADCAST_BLOCKS", most_blocks
    )
    numbers = spark.range(0, 30_000, 1, 3)
    stored = materialize(
        numbers.selectExpr("nullif(id % 20000, 7) AS key", "id AS value")
    )
    changes = numbers.filter("hash(id) % 3 = 0").selectExpr("id AS key", "-1L AS value")
    assert is_file_scan(stored) and not is_file_scan(stored.union(stored))
    for target in (stored, stored.union(stored)):
        merged = upsert(target, changes, ["key"], by_position=True)
        assert rows(merged) == rows(upsert(target, changes, ["key"]))


def test_initial_load_does_not_shuffle_existing_rows(shop, plans):
    run_cart_load(shop)
    assert not get_shuffled_columns(
        plans["raw.raw_carts"]
    ) and not get_shuffled_columns(plans["raw.raw_cart_items"])
    assert stored_lines(shop) == [(1, 1, 12), (1, 2, 11), (2, 1, 20), (3, 1, 30)]


def test_large_snapshots_are_gzipped_and_round_trip(run, data_dir):
    pulls = {n: [cart(100 * n + k, 1, 2) for k in range(90)] for n in range(1, 13)}
    land(
        data_dir,
        "cart_pages",
        [page("carts", n, n, 0, carts, 90) for n, carts in pulls.items()],
    )
    shop = run(Shop)
    run_cart_load(shop)
    for table, count in {"snapshots.carts": 1080, "snapshots.cart_items": 2160}.items():
        (folder,) = shop.warehouse.tables()[table].folders
        files = Path(shop.warehouse.folder.path(folder)).glob("part-*")
        assert (
            sum(gzip.decompress(file.read_bytes()).count(b"\n") for file in files)
            == count
        )
        assert len(shop.warehouse.read(table).filter("load_id > 0").collect()) == count


@pytest.mark.parametrize("copies", [1, 2])
def test_product_marts_use_fact_table_unless_it_has_duplicate_lines(
    shop, data_dir, plans, copies
):
    land(data_dir, "raw_products", [{"product_id": 10, "category": "tea"}] * copies)
    built_models = build_models(Shop(shop.spark, data_dir))
    for mart in ("mart_category_performance", "mart_product_performance"):
        assert ("fct_sales" in plans[f"marts.{mart}"]) == (copies == 1)
        assert_results_equal(built_models[mart], Models(shop)[mart])


def test_incremental_loads_and_subsequent_build_do_not_shuffle_payloads(
    shop, data_dir, plans
):
    run_cart_load(shop)
    for pull_id, carts in {7: [cart(1, 13), cart(2, 21)], 6: [cart(1, 14, 15)]}.items():
        land(
            data_dir,
            "cart_pages",
            [page("carts", pull_id, pull_id, 0, carts, len(carts))],
        )
        run_cart_load(shop)
        assert not get_shuffled_columns(
            plans["raw.raw_carts"]
        ) and not get_shuffled_columns(plans["raw.raw_cart_items"])
    expected = [(1, 1, 13), (1, 2, 15), (2, 1, 21), (3, 1, 30)]
    assert stored_lines(shop) == stored_lines(shop.settled()) == expected
    shop.warehouse.write("layer.buyers", shop.carts.select("cart_id", "user_id"))
    assert "raw_json" not in plans["layer.buyers"]
    fact = build_models(shop, catalog_prefix="volume_")["fct_sales"]
    assert "LeftAnti" not in plans["marts.fct_sales"]
    assert rows(fact, "cart_id", "line_number", "product_id") == expected
