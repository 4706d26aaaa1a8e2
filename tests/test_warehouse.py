"""Tests for table publishing and scratch storage of intermediate results."""

from contextlib import nullcontext
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests.support import rows
from tillstone.sources import scratch
from tillstone.sources.warehouse import Output, Warehouse


@pytest.fixture
def warehouse(spark, warehouse_dir):
    return Warehouse(spark, warehouse_dir)


def test_replacing_table_from_itself_keeps_old_version_readable(spark, warehouse):
    old_df = warehouse.replace("layer.numbers", spark.range(3))
    new_df = warehouse.replace("layer.numbers", old_df.selectExpr("id + 10 AS id"))
    assert rows(old_df) == [(0,), (1,), (2,)]
    assert rows(new_df) == [(10,), (11,), (12,)]
    (superseded_path,) = warehouse.superseded()
    assert rows(spark.read.parquet(superseded_path)) == rows(old_df)


def test_publish_is_atomic_on_task_failure(spark, warehouse):
    warehouse.publish(replace={"layer.a": spark.range(1), "layer.b": spark.range(1)})
    failing_df = spark.range(9).selectExpr(
        "IF(id = 8, raise_error('bad row'), id) AS id"
    )
    with pytest.raises(Exception, match="bad row"):
        warehouse.publish(
            replace={"layer.a": spark.range(5), "layer.b": failing_df},
            progress={"s": 1},
        )
    assert rows(warehouse.read("layer.a")) == rows(warehouse.read("layer.b")) == [(0,)]
    assert warehouse.progress("s") is None


def test_compaction_preserves_merges_and_appends(spark, warehouse, monkeypatch):
    monkeypatch.setattr("tillstone.sources.warehouse.MAX_FOLDERS", 2)
    warehouse.replace("layer.keyed", spark.sql("VALUES (1, 0), (3, 0) AS t(id, value)"))
    for value in (4, 9, 2, 7):
        change = spark.sql(
            f"SELECT explode(array(1, {value})) AS id, {value} AS value, 5 AS _note"
        )
        warehouse.publish(
            append={"layer.log": change},
            merge={"layer.keyed": Output(change, keys=("id",))},
        )
    assert rows(warehouse.read("layer.keyed")) == [
        (1, 7),
        (2, 2),
        (3, 0),
        (4, 4),
        (7, 7),
        (9, 9),
    ]
    lookup_keys = spark.sql("VALUES 1, 3, 5 AS t(id)")
    assert rows(warehouse.read("layer.keyed", only=lookup_keys, hidden=True)) == [
        (1, 7, 5),
        (3, 0, None),
    ]
    assert warehouse.read("layer.log").count() == 8
    assert all(len(table.folders) <= 3 for table in warehouse.tables().values())
    assert rows(warehouse.replace("layer.keyed", spark.range(1))) == [(0,)]


def test_compaction_limits_write_amplification(spark, warehouse, warehouse_dir):
    def make_output(start, end):
        return Output(
            spark.range(start, end, 1, 1).selectExpr("id", "xxhash64(id) AS noise"),
            keys=("id",),
        )

    warehouse.publish(merge={"layer.keyed": make_output(-200_000, 0)})
    (base_folder,) = warehouse.tables()["layer.keyed"].folders
    for batch in range(50):
        warehouse.publish(
            merge={"layer.keyed": make_output(1000 * batch, 1000 * batch + 1000)}
        )
    folders = warehouse.tables()["layer.keyed"].folders
    rows_written = sum(
        pq.read_metadata(f).num_rows for f in Path(warehouse_dir).rglob("part-*")
    )
    assert folders[0] == base_folder and len(folders) <= 10
    assert rows_written - 200_000 <= 4 * 50_000
    assert warehouse.read("layer.keyed").count() == 250_000


def test_commit_conflict_preserves_rows_from_both_writers(
    spark, warehouse, monkeypatch
):
    original_create_text = warehouse.folder.create_text

    def create_after_concurrent_commit(name, text):
        monkeypatch.setattr(warehouse.folder, "create_text", original_create_text)
        Warehouse(spark, warehouse.folder.location).publish(
            append={"layer.log": spark.range(1)}
        )
        original_create_text(name, text)

    # Disable the lock so the two writers behave like separate processes.
    monkeypatch.setattr("tillstone.sources.warehouse._commit_lock", nullcontext())
    monkeypatch.setattr(warehouse.folder, "create_text", create_after_concurrent_commit)
    warehouse.publish(append={"layer.log": spark.range(1, 2)})
    assert rows(warehouse.read("layer.log")) == [(0,), (1,)]


def test_scratch_scope_cleans_up_only_its_own_files(spark):
    outer_df = scratch.materialize(spark.range(1))
    with scratch.scratch_scope(spark):
        scoped_path = Path(scratch.new_scratch_path(spark, "rows"))
        spark.range(1).write.parquet(str(scoped_path))
    assert not scoped_path.exists()
    assert outer_df.count() == 1


def test_materialize_writes_to_checkpoint_dir(spark):
    (file,) = scratch.materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())


def test_cluster_never_falls_back_to_local_storage():
    def make_cluster_session(catalog_dir):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(
            conf={"spark.sql.warehouse.dir": catalog_dir}, sparkContext=context
        )

    assert (
        scratch.get_shared_location(make_cluster_session("hdfs:///catalog"))
        == "hdfs:///catalog"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_location(make_cluster_session("file:/home/catalog"))
