"""Test physical plan properties that affect performance at scale."""

import re

import pytest

from tests.support import land, make_cart_lines, write_shop
from tillstone.ingest.carts import explode_cart_items
from tillstone.learning.recommendations import product_recommendations
from tillstone.mining.affinity import CoPurchaseGraph
from tillstone.mining.baskets import Baskets
from tillstone.mining.similarity import similar_products
from tillstone.models.lineage import LAYERS, Models
from tillstone.operators.relational import filter_by_keys
from tillstone.operators.upsert import upsert
from tillstone.quality import checks, landing
from tillstone.reports.products import stock_cover_days, top_products_per_category
from tillstone.reports.sales import sales_cube
from tillstone.sources.scratch import materialize
from tillstone.sources.shop import Shop


def get_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("mart", LAYERS["marts"])
def test_marts_prune_raw_json_and_do_not_force_broadcast(
    spark, odd_dir, settings, capsys, mart
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_query_plan(Models(Shop(spark, odd_dir))[mart], capsys)
    assert not re.search("raw_json|Broadcast|Cartesian|Window|Python", plan)


@pytest.mark.parametrize(
    ("job", "documents", "streamed"),
    [
        (explode_cart_items, 1, 0),
        (landing.check_manifest_count, 0, 2),
        (landing.check_pull_count, 3, 0),
        (landing.conform_schema, 3, 0),
        (landing.payload_schema_drift, 6, 0),
    ],
)
def test_optimizer_does_not_duplicate_json_parsing(
    spark, odd_dir, capsys, job, documents, streamed
):
    plan = get_query_plan(job(spark, odd_dir), capsys)
    assert (plan.count("parseJson"), plan.count("from_json")) == (documents, streamed)


def test_small_upsert_does_not_shuffle_target_table(
    spark, sample_dir, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "10k"})
    products_df = Shop(spark, sample_dir).products
    merged_df = upsert(
        products_df, materialize(products_df.limit(3)), ["product_id"], ["ingested_at"]
    )
    # The target is scanned twice: for unmatched rows (anti join) and for updated rows (semi join).
    joins = re.findall(r"(\w+) Left(?:Anti|Semi) ", get_query_plan(merged_df, capsys))
    assert joins == ["BroadcastHashJoin", "BroadcastHashJoin"]


@pytest.mark.parametrize("job", [top_products_per_category, product_recommendations])
def test_rank_limits_apply_before_shuffle(spark, odd_dir, capsys, job):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_query_plan(job(spark, odd_dir), capsys)
    )


def test_not_null_check_pushes_down_filter(spark, odd_dir, capsys):
    plan = get_query_plan(checks.check_not_null(spark, odd_dir), capsys)
    assert "PushedFilters: [IsNull(email)]" in plan


def test_filter_by_keys_prunes_parquet_pages(spark):
    df = materialize(spark.range(0, 1_000_000, 1, 2))
    result_df = filter_by_keys(
        df, materialize(spark.sql("VALUES 7L, 8L, 999000L, NULL AS t(id)"))
    )
    assert sorted(result_df.collect()) == [(7,), (8,), (999_000,)]
    scan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .executedPlan()
        .plan()
        .collectLeaves()
        .head()
    )
    assert scan.metrics().apply("numOutputRows").value() <= 50_000


def test_stock_cover_pushes_down_time_filter(spark, odd_dir, capsys):
    plan = get_query_plan(stock_cover_days(spark, odd_dir), capsys)
    assert "GreaterThanOrEqual(ingested_at" in plan and "Subquery" not in plan


def test_cart_lines_are_not_shuffled_on_line_number_alone(
    spark, odd_dir, settings, capsys
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    plan = get_query_plan(
        Models(Shop(spark, odd_dir), as_written=True).int_cart_items_enriched, capsys
    )
    shuffles = re.findall(
        r"Exchange\nInput \[\d+\]: .*title.*\nArguments: (.*line_number.*)", plan
    )
    assert (
        "LeftSemi" in plan and shuffles and all("cart_id" in keys for keys in shuffles)
    )


def test_affinity_iteration_does_not_generate_pairs(spark, odd_dir, capsys):
    shop = Shop(spark, odd_dir)
    inflows_df = CoPurchaseGraph(Baskets(shop.lines, 1)).inflows(
        shop.products.selectExpr("product_id", "1D AS value")
    )
    assert "Generate" not in get_query_plan(inflows_df, capsys)
    assert inflows_df.count() <= shop.lines.count()


def test_sales_cube_explodes_only_aggregates_and_never_groups_by_cart(
    spark, odd_dir, capsys
):
    plan = get_query_plan(sales_cube(spark, odd_dir), capsys)
    explode_inputs = re.findall(r"\) Generate.*\nInput (.*)", plan)
    assert explode_inputs and not any(
        re.search("cart_id|user_id", columns) for columns in explode_inputs
    )
    assert not re.search(r"\nKeys \[\d+\]: .*cart_id", plan)


def test_similar_products_partitions_by_user_and_tile(spark, odd_dir, capsys):
    plan = get_query_plan(similar_products(spark, odd_dir), capsys)
    assert re.search(r"hashpartitioning\(user_id\S+ small_tile\S+ large_tile", plan)


def test_fct_sales_uses_skew_join_on_product_when_broadcast_is_disabled(
    spark, tmp_path, settings
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    data_dir = write_shop(
        tmp_path,
        raw_products=[{"product_id": n} for n in range(50)],
        raw_carts=[{"cart_id": 1}],
    )
    land(
        data_dir,
        "raw_cart_items",
        make_cart_lines({n: [1, 1, 1, n % 50] for n in range(10_000)}),
    )
    sales_df = Models(Shop(spark, data_dir)).fct_sales
    assert len(sales_df.collect()) == 40_000
    assert re.search(
        r"skew=true\) \[product_id",
        sales_df._jdf.queryExecution().executedPlan().toString(),
    )
