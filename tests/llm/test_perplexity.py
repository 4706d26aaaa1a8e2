"""Test Kneser-Ney against its textbook recursion, and the classifier against holdout labels."""

import math
from collections import Counter, defaultdict

import numpy as np
import pytest

from tests.llm.support import collect_by_id, make_df, random_text
from tillstone.llm import kneser_ney
from tillstone.llm.corpus import read_table
from tillstone.llm.perplexity import TextBlocks, score_by_perplexity


def extract_ngrams(text, order):
    padded = b"\xfe" * (order - 1) + text.encode() + b"\xff"
    return [padded[i : i + order] for i in range(len(padded) - order + 1)]


def build_reference_model(texts, order):
    counts = {
        order: Counter(ngram for text in texts for ngram in extract_ngrams(text, order))
    }
    for size in range(order - 1, 0, -1):
        counts[size] = Counter(ngram[1:] for ngram in counts[size + 1])
    counts_by_context = defaultdict(list)
    discounts = {}
    for size, ngrams in counts.items():
        count_freqs = Counter(ngrams.values())
        discounts[size] = (
            0,
            *kneser_ney.compute_discounts(
                count_freqs[1], count_freqs[2], count_freqs[3], count_freqs[4]
            ),
        )
        for ngram, count in ngrams.items():
            counts_by_context[ngram[:-1]].append(count)

    def probability(ngram):
        if not ngram:
            return 1 / 256
        context_counts = counts_by_context[ngram[:-1]]
        discount = discounts[len(ngram)]
        ngram_count = counts[len(ngram)][ngram]
        if not context_counts:
            return probability(ngram[1:])
        backoff_mass = sum(discount[min(count, 3)] for count in context_counts)
        return (
            ngram_count
            - discount[min(ngram_count, 3)]
            + backoff_mass * probability(ngram[1:])
        ) / sum(context_counts)

    return probability


def test_computes_discounts_from_counts_of_counts():
    assert kneser_ney.compute_discounts(100, 50, 20, 10) == pytest.approx(
        (0.5, 1.4, 2.0)
    )
    assert (
        kneser_ney.compute_discounts(5, 0, 1, 1)
        == kneser_ney.compute_discounts(10, 1, 90, 1)
        == (0.5, 1, 1.5)
    )


def test_perplexities_match_reference_and_probabilities_sum_to_one(spark):
    training_texts = [
        random_text(n, 60, language) for n in range(3) for language in ("en", "de")
    ]
    texts = [
        random_text(10 + n, 40, language) for n in range(6) for language in ("en", "es")
    ] + [
        "?",
        "😀 unseen",
    ]
    model = kneser_ney.train(make_df(spark, enumerate(training_texts)), order=4)
    actual = collect_by_id(
        TextBlocks(make_df(spark, enumerate(texts)), 1000).perplexities(model, 4)
    )
    probability = build_reference_model(training_texts, 4)
    for doc_id, text in enumerate(texts):
        log_probs = [math.log(probability(ngram)) for ngram in extract_ngrams(text, 4)]
        assert actual[doc_id]["perplexity"] == pytest.approx(
            math.exp(-np.mean(log_probs)), rel=1e-5
        )
    partial_model = kneser_ney.PartialModel(model.toArrow(), 4)
    for context in (b"the", b"zzh", b"\xfe\xfe\xfe", b"???"):
        ngrams = int.from_bytes(b"\1" + context + b"\0") + np.arange(256)
        assert partial_model.probabilities(ngrams).sum() == pytest.approx(1)


def test_drops_low_quality_and_keeps_clean_holdout_documents(spark, sample_dir):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    trusted_df = labels.where("quality = 1 AND doc_id % 2 = 0")
    scores = (
        score_by_perplexity(docs, trusted_df).join(labels, "doc_id", "left").toPandas()
    )
    keep_rate = scores[scores.doc_id % 2 == 1].groupby("quality").kept.mean()
    assert keep_rate[1] > 0.97 and keep_rate[0] < 0.25
    for tier_fraction in scores.groupby("language").tier.value_counts(normalize=True):
        assert tier_fraction == pytest.approx(1 / 3, abs=0.15)
