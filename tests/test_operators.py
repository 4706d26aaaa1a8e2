"""Test the generic operators against plain Python reference implementations."""

import random
from itertools import groupby

import pyarrow as pa
import pytest

from tests.support import rows
from tillstone.operators import ordered
from tillstone.operators.components import connected_components
from tillstone.operators.relational import explode_range, join_summary, aggregate_by
from tillstone.operators.upsert import get_changed_rows, get_latest_per_key, upsert


def make_df(spark, column_names, records):
    return spark.createDataFrame(
        pa.table(dict(zip(column_names.split(), zip(*records))))
    )


@pytest.fixture
def sequence():
    """Ordered (key, step, value) rows with null values, one hot key and one null key."""
    rng = random.Random(1)
    keys = ["hot"] * 6 + [None, None, "a", "b"]
    records = [
        (rng.choice(keys), step, rng.choice([None] * 9 + [step % 17 - 5]))
        for step in range(300)
    ]
    return [*records, ("single", 300, 1)]


def group_by_key(records):
    sorted_records = sorted(records, key=lambda row: (str(row[0]), row[1]))
    return [list(group) for _, group in groupby(sorted_records, lambda row: row[0])]


def test_scan_propagates_values_across_slices(spark, many_partitions, sequence):
    scanned_df = ordered.scan(
        make_df(spark, "key step value", sequence),
        ["key"],
        ["step"],
        total=ordered.sum_before("value"),
        peak=ordered.max_before("value"),
        previous=ordered.last_before("value"),
        following=ordered.first_after("value"),
    )
    expected = []
    for group in group_by_key(sequence):
        for index, (_, step, _) in enumerate(group):
            before = [row[2] for row in group[:index] if row[2] is not None]
            after = [row[2] for row in group[index + 1 :] if row[2] is not None]
            last = before[-1] if before else None
            expected.append(
                (
                    step,
                    sum(before),
                    max(before, default=None),
                    last,
                    next(iter(after), None),
                )
            )
    assert rows(scanned_df, "step", "total", "peak", "previous", "following") == sorted(
        expected
    )
    assert (
        scanned_df.filter("key = 'hot'").select(ordered.SLICE_COLUMN).distinct().count()
        > 3
    )


@pytest.mark.parametrize("slice_rows", [1, 4, 50])
def test_trailing_window_spans_short_slices(spark, sequence, slice_rows):
    df = make_df(spark, "key step value", sequence)
    df = df.selectExpr("*", f"step DIV {slice_rows} AS {ordered.SLICE_COLUMN}")
    result_df = ordered.trailing(df, ["key"], ["step"], "step", 7, "earlier")
    expected = [
        (row[1], [prev_row[1] for prev_row in group[max(index - 7, 0) : index]])
        for group in group_by_key(sequence)
        for index, row in enumerate(group)
    ]
    assert rows(result_df, "step", "earlier") == sorted(expected)


def test_upsert_overwrites_with_nulls_and_keeps_preserved_columns(spark):
    target_df = make_df(
        spark, "id price seen", [(1, 10, "old"), (2, 20, None), (3, 30, "old")]
    )
    batch_df = make_df(
        spark,
        "id price seen n",
        [(1, 11, "a", 1), (1, None, "b", 2), (2, 21, "c", 1), (4, 40, "d", 1)],
    )
    updates_df = get_latest_per_key(batch_df.repartition(3), ["id"], ["n"])
    merged_df = upsert(target_df, updates_df, ["id"], preserve=["seen"])
    assert rows(merged_df) == [
        (1, None, "old"),
        (2, 21, None),
        (3, 30, "old"),
        (4, 40, "d"),
    ]
    assert rows(upsert(merged_df, updates_df, ["id"], preserve=["seen"])) == rows(
        merged_df
    )
    changed_df = get_changed_rows(target_df, merged_df, ["id"])
    assert rows(changed_df, "id", "change_type") == [
        (1, "update"),
        (2, "update"),
        (4, "insert"),
    ]


def test_connected_components_handles_long_chains_hubs_and_cycles(
    spark, many_partitions
):
    rng = random.Random(2)
    chain = rng.sample(range(1000, 1600), 600)
    components = [chain, list(range(-5, 200)), [2**62, 2**62 + 1, 2**62 + 2]]
    edges = list(zip(chain, chain[1:]))
    edges += [(199, spoke) for spoke in components[1]]
    edges += [*zip(components[2], components[2][1:] + components[2][:1]), (7000, 7000)]
    result_df = connected_components(make_df(spark, "a b", edges + edges[:50]))
    expected = [
        (node, min(nodes))
        for nodes in components
        for node in nodes
        if node != min(nodes)
    ]
    assert rows(result_df) == sorted(expected)


def test_explode_range_handles_long_short_and_empty_ranges(spark):
    ranges_df = make_df(spark, "low high", [(0, 2500), (7, 7), (5, 4)])
    assert rows(explode_range(ranges_df, "low", "high", "n"), "low", "n") == [
        *((0, n) for n in range(2501)),
        (7, 7),
    ]


def test_join_summary_uses_skew_join_when_broadcast_is_disabled(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    facts_df = spark.range(0, 90_000, 1, 8).selectExpr(
        "IF(id % 9 = 0, id, 1) AS key", "hash(id) AS noise"
    )
    joined_df = join_summary(
        facts_df, aggregate_by(facts_df, "key", uses="count(*)"), ["key"]
    )
    result_df = aggregate_by(joined_df, "uses", found="count(*)", noise="max(noise)")
    assert sorted(row[:2] for row in result_df.collect()) == [
        (1, 10_000),
        (80_000, 80_000),
    ]
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()
