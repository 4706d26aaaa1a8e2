"""Test all operators and stages on nulls, duplicates, long texts, name conflicts and empty input."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.operators import BENCHMARK_ITEM, OPERATORS
from tests.llm.support import BENCHMARK_SCHEMA, make_arrow_table, make_df, random_text

TWICE = random_text(1, 100)
LONG = random_text(2, 200_000)
EDGE_CASE_ROWS = [
    (1, None, "en", "a"),
    (2, "", None, "a"),
    (3, " \n\t", "", None),
    (4, TWICE, "en", "a"),
    (4, TWICE, "en", "a"),
    (5, random_text(5, 80), "en", "a"),
    (5, random_text(6, 80), None, None),
    (None, random_text(7, 80), "en", "a"),
    (None, None, None, None),
    # The token is a fake test credential.
    (6, f"{LONG} {BENCHMARK_ITEM} token=made-up", "en", "a"),
]
CONFLICTING_COLUMNS = (
    """text_hash kept n_words digest found Node language secrets document clean_text
    _0 _1 a.b""".split()
)
STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def outcome(spark, tmp_path_factory):
    """Run all steps concurrently on edge-case and empty input, and return a result lookup."""
    data_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        make_arrow_table([(1, BENCHMARK_ITEM), (None, None)], BENCHMARK_SCHEMA),
        data_dir / "benchmark.parquet",
    )
    steps = OPERATORS | {
        name: partial(stage, spark, sf_dir=str(data_dir))
        for name, stage in STAGES.items()
    }

    def run_step(step, rows):
        return step(
            make_df(spark, rows).select(
                "*", *(lit("mine").alias(n) for n in CONFLICTING_COLUMNS)
            )
        ).toArrow()

    with ThreadPoolExecutor(4) as pool:
        futures = {
            (name, bool(rows)): pool.submit(run_step, step, rows)
            for name, step in steps.items()
            for rows in (EDGE_CASE_ROWS, [])
        }
    return lambda name, filled=True: futures[name, filled].result()


def values(table, doc_id, column):
    return [
        value
        for key, value in zip(table["doc_id"].to_pylist(), table[column].to_pylist())
        if key == doc_id
    ]


@pytest.mark.parametrize("name", [*OPERATORS, *STAGES])
def test_empty_input_returns_empty_result_with_same_columns(outcome, name):
    assert outcome(name, filled=False).num_rows == 0
    assert outcome(name, filled=False).column_names == outcome(name).column_names


@pytest.mark.parametrize(
    ("name", "column", "of_null", "of_empty", "of_repeated"),
    [
        ("extract", "text", "", "", TWICE),
        ("encode", "n_tokens", 0, 0, None),
        ("perplexity", "kept", False, False, True),
        ("language", "language", "und", "und", "en"),
        ("repeats", "n_removed", 0, 0, len(TWICE)),
        ("contamination", "clean_text", None, "", TWICE),
        ("groups", "component_id", 1, 2, 4),
        ("rules", "kept", False, False, True),
        ("chunks", "text", None, "", TWICE),
    ],
    ids=list(OPERATORS),
)
def test_operator_handles_null_empty_and_duplicate_rows(
    outcome, name, column, of_null, of_empty, of_repeated
):
    result = outcome(name)
    assert sorted(result["doc_id"].to_pylist(), key=str) == sorted(
        (row[0] for row in EDGE_CASE_ROWS), key=str
    )
    assert len(set(result.column_names)) == result.num_columns
    assert values(result, 1, column) + values(result, 2, column) == [of_null, of_empty]
    first, second = values(result, 4, column)
    assert first == second and of_repeated in (None, first)


def test_long_text_is_not_truncated(outcome):
    full_text = EDGE_CASE_ROWS[-1][1]
    assert values(outcome("extract"), 6, "n_chars") == [len(full_text)]
    assert values(outcome("encode"), 6, "token_ends")[0][-1] == len(full_text)
    assert values(outcome("rules"), 6, "n_words") == [200_021]
    assert values(outcome("decontamination"), 6, "text") == [f"{LONG}  token=made-up"]
    assert values(outcome("secret_scan"), 6, "text") == [
        f"{LONG} {BENCHMARK_ITEM} token=[REDACTED]"
    ]


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("language_id", [4, 4, 5, 5, 6, None]),
        ("near_dedup", [1, 2, 3, 4, 5, 5, 6, None, None]),
        ("decontamination", [1, 2, 3, 4, 4, 5, 5, 6, None, None]),
        ("secret_scan", [1, 2, 3, 4, 4, 5, 5, 6, None, None]),
    ],
)
def test_stage_preserves_input_columns(outcome, name, ids):
    result = outcome(name)
    assert result.column_names == [
        "doc_id",
        "text",
        "lang",
        "source",
        *CONFLICTING_COLUMNS,
    ]
    assert {
        value for column in CONFLICTING_COLUMNS for value in result[column].to_pylist()
    } == {"mine"}
    assert sorted(result["doc_id"].to_pylist(), key=str) == ids


def test_tokenize_stage_round_trips_every_row(outcome):
    assert outcome("byte_bpe")["round_trip_ok"].to_pylist() == [True] * len(
        EDGE_CASE_ROWS
    )
