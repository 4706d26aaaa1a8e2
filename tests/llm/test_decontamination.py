"""Test the suffix automaton against brute-force n-gram matching."""

import random
import re

import duckdb
import pytest

from tests.llm.support import (
    BENCHMARK_SCHEMA,
    ascii_lower,
    collect_by_id,
    make_df,
    random_text,
)
from tests.support import SPECIFICATIONS, assert_results_equal
from tillstone.llm.decontamination import find_contamination
from tillstone.llm.jobs import benchmark_contamination
from tillstone.llm.suffix_automaton import SuffixAutomaton


def tokenize_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


@pytest.mark.parametrize("seed", range(20))
def test_automaton_tracks_longest_match(seed):
    rng = random.Random(seed)
    items = [bytes(rng.choices(b"abc", k=rng.randint(1, 25))) for _ in range(6)]
    text = bytes(rng.choices(b"aabbccd", k=200))
    expected = [
        max(
            size
            for size in range(end + 1)
            if any(text[end - size : end] in item for item in items)
        )
        for end in range(1, len(text) + 1)
    ]
    assert [
        match_length for _, match_length in SuffixAutomaton(items, 4).stream(text)
    ] == expected


@pytest.mark.parametrize("shard_words", [100_000, 2_000])
def test_hits_match_brute_force_ngram_lookup(spark, shard_words):
    rng = random.Random(1)

    def generate_text(count):
        return "".join(
            rng.choice(["a", "A", "b", "É", "é", "7"]) + rng.choice(" ,_\n")
            for _ in range(count)
        )

    long_item = random_text(1, 5000).split()
    items = [(n % 40, generate_text(rng.randint(3, 12))) for n in range(60)]
    items += [(None, "lone words"), (77, None), (78, "?!"), (100, " ".join(long_item))]
    texts = [generate_text(rng.randrange(60)) for _ in range(80)]
    texts += [
        None,
        "Lone, words",
        "lone",
        "words",
        " ".join(long_item[4090:4110]),
        " ".join(long_item[-5:]),
    ]
    result_df = find_contamination(
        make_df(spark, enumerate(texts)),
        make_df(spark, items, BENCHMARK_SCHEMA),
        5,
        30,
        shard_words,
    )
    ngram_index = {}
    for item_id, text in items:
        item_words = tokenize_words(text)
        for i in range(max(len(item_words) - 4, bool(item_words))):
            ngram_index.setdefault(tuple(item_words[i : i + 5]), set()).add(item_id)
    for doc_id, row in collect_by_id(result_df).items():
        words, hit_positions, item_ids = tokenize_words(texts[doc_id]), set(), set()
        for start in range(len(words)):
            for end in range(start + 1, min(start + 5, len(words)) + 1):
                if matched_ids := ngram_index.get(tuple(words[start:end])):
                    hit_positions.update(range(start, end))
                    item_ids |= matched_ids - {None}
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            len(words),
            len(hit_positions),
            sorted(map(str, item_ids)),
        )
        assert row["contaminated"] == (
            bool(hit_positions) and 100 * len(hit_positions) >= 30 * len(words)
        )
        assert tokenize_words(row["clean_text"]) == [
            word for i, word in enumerate(words) if i not in hit_positions
        ]


def test_contamination_threshold_is_five_percent(spark):
    item = random_text(1, 14)
    docs = make_df(
        spark,
        [
            (1, f"{item} {random_text(2, 266, 'de')}"),
            (2, f"{item} {random_text(2, 267, 'de')}"),
        ],
    )
    actual = collect_by_id(
        find_contamination(docs, make_df(spark, [(1, item)], BENCHMARK_SCHEMA))
    )
    assert [
        (actual[n]["contaminated"], actual[n]["longest_match"]) for n in (1, 2)
    ] == [
        (True, 14),
        (False, 14),
    ]
    assert (
        find_contamination(docs, make_df(spark, [], BENCHMARK_SCHEMA))
        .filter("n_hit > 0")
        .count()
        == 0
    )


def test_sample_data_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(
            SPECIFICATIONS.statement("benchmark_contamination")
        ).to_arrow_table()
    assert any(expected["contaminated"].to_pylist())
    assert_results_equal(benchmark_contamination(spark, sample_dir), expected)
