"""Test counts against plain Python, sketches against exact quantiles, and adaptive thresholds."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.support import collect_by_id, make_df, random_text
from tillstone.llm import quantile_sketch
from tillstone.llm.corpus import drop_rejected, read_table
from tillstone.llm.jobs import quality_verdicts
from tillstone.llm.quality_rules import judge_by_rules


def test_counts_match_python_reference(spark):
    rng = random.Random(1)
    parts = [*"aab#é|😀\xa0\x1c  \n\n\t\r", "long" * 20]
    texts = ["".join(rng.choices(parts, k=rng.randrange(400))) for _ in range(100)]
    unique_words = " ".join(f"w{n}" for n in range(25))
    texts += [
        None,
        "a a a",
        "a a a a",
        "x\n \n \nx",
        f"{'a ' * 25}{unique_words}",
        f"{'a ' * 26}{unique_words}",
    ]
    for doc_id, row in collect_by_id(
        judge_by_rules(make_df(spark, enumerate(texts)))
    ).items():
        text = texts[doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if line.strip(" \t\r")]
        trigram_counts = Counter(zip(words, words[1:], words[2:]))
        repeated_positions = {
            i + n
            for i in range(len(words))
            if trigram_counts[tuple(words[i : i + 3])] > 1
            for n in range(3)
        }
        assert row == row | {
            "n_words": len(words),
            "word_chars": len("".join(words)),
            "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
            "n_dup_lines": len(lines) - len(set(lines)),
            "n_repeat_words": len(repeated_positions),
            "base_failed": len(words) < 50 or 2 * len(repeated_positions) > len(words),
        }
        assert not (row["base_failed"] and row["kept"])


def test_merged_sketches_match_global_quantiles(spark):
    values_df = spark.range(10_000).selectExpr(
        "id % 7 AS part", "exp(id / 1000) - 1 AS value"
    )
    merged_df = quantile_sketch.merge(
        quantile_sketch.build_sketches(values_df, "value", "part")
    )
    assert sorted(merged_df.collect()) == sorted(
        quantile_sketch.build_sketches(values_df, "value").collect()
    )
    actual = quantile_sketch.estimate_quantiles(
        merged_df, least=0, low=0.1, middle=0.5, most=1
    ).first()
    assert actual == pytest.approx(
        (10_000, *np.expm1([0, 0.999, 4.999, 9.999])), rel=0.0101
    )


def test_thresholds_are_per_source_with_language_fallback_for_small_sources(spark):
    def make_hashtag_text(seed):
        return random_text(seed, 80).replace(" ", " #", 40)

    rows = [(n, random_text(n, 80), "en", "books") for n in range(200)]
    rows += [(200 + n, make_hashtag_text(n), "en", "tags") for n in range(50)]
    rows += [
        (301, make_hashtag_text(301), "en", "books"),
        (302, make_hashtag_text(302), "en", "rare"),
        (303, random_text(303, 80), "en", None),
    ]
    docs = make_df(spark, rows)
    result_df = judge_by_rules(docs)
    violations = {
        n: row["broken_rules"]
        for n, row in collect_by_id(result_df).items()
        if not row["kept"]
    }
    assert violations == {301: ["symbols"], 302: ["symbols"]}
    assert set(collect_by_id(drop_rejected(docs, result_df))) == {
        row[0] for row in rows
    } - {301, 302}


def test_quality_filter_matches_sample_labels(spark, sample_dir):
    labelled_df = quality_verdicts(spark, sample_dir).join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    keep_rate = (
        labelled_df.where("NOT base_failed").toPandas().groupby("quality").kept.mean()
    )
    assert keep_rate[1] > 0.99 and keep_rate[0] < 0.05
