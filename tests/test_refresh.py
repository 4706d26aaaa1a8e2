"""Test that an interrupted and resumed refresh matches an uninterrupted run."""

import pytest

from tests.support import rows
from tillstone.ingest.audit import LOG_TABLE
from tillstone.plans.refresh import refresh, resume_refresh
from tillstone.quality.checks import find_duplicate_keys
from tillstone.reports.sales import cart_volume
from tillstone.schemas import AUDIT_LOG
from tillstone.sources.shop import Shop
from tillstone.sources.warehouse import Warehouse


class SimulatedKill(BaseException):
    """Simulate a process kill by bypassing ``except Exception`` handlers."""


def read_warehouse_tables(warehouse):
    tables = {table: warehouse.read(table) for table in warehouse.tables()}
    audit_df = Shop(warehouse.spark, warehouse.folder.location).table(
        AUDIT_LOG, missing_ok=True
    )
    return {
        name: rows(df.drop("log_id", "record"))
        for name, df in (tables | {LOG_TABLE: audit_df}).items()
    }


@pytest.fixture(scope="module")
def unbroken(spark, odd_dir):
    shop = Shop(spark, odd_dir)
    return shop, refresh(shop)


def test_refresh_reports_failed_loads_and_assertions(unbroken):
    shop, result = unbroken
    failed_df = shop.audit_log.filter("status = 'FAILED' AND load_id IS NOT NULL")
    assert (
        result.failed_loads
        == failed_df.select("source_name", "load_id").distinct().count()
        > 0
    )
    assert (
        result.failed_assertions
        == sum(row.failed_checks for row in result.report.collect())
        > 0
    )
    assert not result.ok


def test_every_pull_has_one_audit_row_per_target(unbroken):
    shop, _ = unbroken
    audit_rows = rows(
        shop.audit_log.filter("load_id IS NOT NULL"), "target_table", "load_id"
    )
    assert len(audit_rows) == len(set(audit_rows)) == 4 * 40
    assert find_duplicate_keys(shop.audit_log, ["log_id"]).count() == 0


def test_rerun_does_not_repeat_loads(unbroken):
    shop, first = unbroken
    raw_tables = {
        name: table
        for name, table in shop.warehouse.tables().items()
        if name.startswith("raw.")
    }
    second = refresh(shop)
    assert (rows(second.report), second.failed_loads) == (
        rows(first.report),
        first.failed_loads,
    )
    assert raw_tables == {name: shop.warehouse.tables()[name] for name in raw_tables}


def test_reports_run_on_refreshed_warehouse(spark, unbroken):
    shop, result = unbroken
    row_counts = dict(rows(result.report, "table_name", "row_count"))
    volume = cart_volume(spark, shop.warehouse.folder.location).first()
    assert volume[:2] == (row_counts["raw_carts"], row_counts["raw_cart_items"])


def test_resume_after_crash_at_each_stage_does_not_lose_or_duplicate_rows(
    spark, odd_dir, warehouse_dir, unbroken, monkeypatch
):
    original_write = Warehouse.write
    for crash_table in (LOG_TABLE, "raw.raw_cart_items", "marts.mart_inventory_risk"):

        def write_or_crash(self, table, output, crash_table=crash_table):
            if table == crash_table:
                raise SimulatedKill
            return original_write(self, table, output)

        with monkeypatch.context() as patch, pytest.raises(SimulatedKill):
            patch.setattr(Warehouse, "write", write_or_crash)
            refresh(Shop(spark, odd_dir, warehouse_dir))
        published_tables = read_warehouse_tables(Warehouse(spark, warehouse_dir))
        assert not any(table.startswith("marts.") for table in published_tables)

    resume_refresh(spark, odd_dir, warehouse_dir)
    assert read_warehouse_tables(
        Warehouse(spark, warehouse_dir)
    ) == read_warehouse_tables(unbroken[0].warehouse)
