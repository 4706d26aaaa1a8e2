"""Quality rules with adaptive limits derived from the corpus, per language and source.

Text metrics are computed once per document. Each signal gets a quantile sketch per language and
source. Groups too small for reliable estimates fall back to sketches rolled up to the language or
corpus level, and the resulting limits are joined back to the metrics.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tillstone.llm import quantile_sketch
from tillstone.llm.arrays import (
    NOT_SPACE,
    Spans,
    Texts,
    byte_class,
    mix64,
    mark_duplicates,
    segment_sums,
)
from tillstone.llm.corpus import KEY_SCHEMA, select_keyed_text, map_slices, store
from tillstone.operators.relational import with_columns, aggregate_by

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


class Signal(NamedTuple):
    """A ratio of two count columns. ``min_spread`` is a lower bound on its interquartile range."""

    count: str
    per: str
    min_spread: float
    bad_if_low: bool = False


SIGNALS = {
    "word_length": Signal("word_chars", "n_words", 0.4, bad_if_low=True),
    "symbols": Signal("n_symbols", "word_chars", 0.01),
    "capitals": Signal("n_capitals", "word_chars", 0.03),
    "non_letters": Signal("n_non_letters", "word_chars", 0.05),
    "duplicate_lines": Signal("n_dup_lines", "n_lines", 0.12),
    "repeated_words": Signal("n_repeat_words", "n_words", 0.1),
}

_COUNTED_BYTES = {
    "word_chars": byte_class(rb"[^\x20\x09-\x0D\x80-\xBF]"),
    "n_symbols": byte_class(rb"[#*$%&|<>]"),
    "n_capitals": byte_class(rb"[A-Z]"),
    "n_non_letters": byte_class(rb"[^\x20\x09-\x0DA-Za-z\x80-\xFF]"),
}
_NOT_NEWLINE = byte_class(rb"[^\n]")
_COUNT_COLUMNS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
)


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return each document's key, ``lang``, ``source`` and the counts used to compute signals.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, and ``n_repeat_words`` counts words in trigrams that occur more than once.
    """

    def count_features(batch):
        texts = Texts.of(batch["text"])
        words = texts.runs(NOT_SPACE)
        n_lines, n_distinct = _count_lines(texts, words)
        return {
            "n_words": words.counts,
            **{
                name: texts.count(char_class)
                for name, char_class in _COUNTED_BYTES.items()
            },
            "n_lines": n_lines,
            "n_dup_lines": n_lines - n_distinct,
            "n_repeat_words": _count_repeated_words(texts, words),
        }

    counts_schema = ", ".join(f"{name} long" for name in _COUNT_COLUMNS)
    schema = f"{KEY_SCHEMA}, lang string, source string, {counts_schema}"
    return map_slices(select_keyed_text(docs, "lang", "source"), count_features, schema)


def _count_lines(texts: Texts, words: Spans) -> tuple[np.ndarray, np.ndarray]:
    lines = texts.runs(_NOT_NEWLINE)
    has_words = np.searchsorted(words.starts, lines.ends) > np.searchsorted(
        words.starts, lines.starts
    )
    lines = texts.spans(lines.starts[has_words], lines.ends[has_words])
    _, distinct_indices = np.unique(
        texts.hashes(lines) + mix64(lines.owners), return_index=True
    )
    return lines.counts, np.bincount(
        lines.owners[distinct_indices], minlength=len(texts)
    )


def _count_repeated_words(texts: Texts, words: Spans) -> np.ndarray:
    hashes = texts.hashes(words)
    row_ids = words.owners
    trigram_hashes = mix64(
        mix64(mix64(hashes[:-2] + row_ids[:-2].view(np.uint64)) + hashes[1:-1])
        + hashes[2:]
    )
    starts = np.flatnonzero(row_ids[:-2] == row_ids[2:])
    starts = starts[mark_duplicates(trigram_hashes[starts])]
    is_repeated = np.zeros(len(hashes), np.bool_)
    is_repeated[starts] = is_repeated[starts + 1] = is_repeated[starts + 2] = True
    return segment_sums(is_repeated, words.bounds)


def sketch_signals(metrics: DataFrame) -> DataFrame:
    """Build quantile sketches by ``lang``, ``source`` and ``signal``; union them to merge runs."""
    stack_args = ", ".join(
        f"'{name}', {_ratio(signal)}" for name, signal in SIGNALS.items()
    )
    unpivoted_df = metrics.selectExpr(
        "lang", "source", f"stack({len(SIGNALS)}, {stack_args}) AS (signal, value)"
    )
    return quantile_sketch.build_sketches(
        unpivoted_df, "value", "lang", "source", "signal"
    )


def _ratio(signal: Signal) -> str:
    return f"try_divide({signal.count}, {signal.per})"


def compute_adaptive_limits(
    sketches: DataFrame, fence: float = 3.0, min_documents: int = 50
) -> DataFrame:
    """Compute ``low``/``high`` limits and their ``basis`` per ``lang``, ``source`` and ``signal``.

    Limits are Tukey fences, ``fence`` interquartile ranges beyond each quartile, so a clean group
    loses no rows and a noisy one may lose up to 25% on each side. A group smaller than
    ``min_documents`` falls back to language-level, then corpus-level quartiles. If the corpus is
    also too small, the limits are null.
    """
    levels = {"source": ("lang", "source"), "language": ("lang",), "corpus": ()}
    groups = sketches.select("lang", "source", "signal").distinct()
    for basis, keys in levels.items():
        quartiles = quantile_sketch.estimate_quantiles(
            sketches, *keys, "signal", lower=0.25, upper=0.75
        )
        quartiles = quartiles.filter(col("n") >= min_documents).select(
            struct(*keys, "signal").alias("level"),
            struct("lower", "upper", lit(basis).alias("basis")).alias(f"of_{basis}"),
        )
        groups = groups.join(
            quartiles, struct(*keys, "signal") == col("level"), "left"
        ).drop("level")
    min_spreads = ", ".join(
        f"'{name}', {signal.min_spread}D" for name, signal in SIGNALS.items()
    )
    two_sided_signals = ", ".join(
        f"'{name}'" for name, signal in SIGNALS.items() if signal.bad_if_low
    )
    margin_expr = (
        f"{fence}D * greatest(used.upper - used.lower, map({min_spreads})[signal])"
    )
    return with_columns(
        groups, used="coalesce(of_source, of_language, of_corpus)"
    ).selectExpr(
        "lang",
        "source",
        "signal",
        f"IF(signal IN ({two_sided_signals}), used.lower - {margin_expr}, NULL) AS low",
        f"used.upper + {margin_expr} AS high",
        "used.basis AS basis",
    )


def apply_limits(metrics: DataFrame, limits: DataFrame) -> DataFrame:
    """Check metrics against the limits, adding ``base_failed``, ``broken_rules`` and ``kept``."""
    limits_map_expr = (
        "map_from_entries(collect_list(struct(signal, struct(low, high))))"
    )
    limits_by_group = store(
        aggregate_by(
            with_columns(limits, peers="struct(lang, source)"),
            "peers",
            limits=limits_map_expr,
        )
    )
    joined_df = metrics.join(
        limits_by_group, struct("lang", "source") == col("peers"), "left"
    )
    violation_exprs = ", ".join(
        f"IF({_ratio(signal)} < limits['{name}'].low OR {_ratio(signal)} > limits['{name}'].high,"
        f" '{name}', NULL)"
        for name, signal in SIGNALS.items()
    )
    evaluated_df = with_columns(
        joined_df,
        base_failed=f"""n_words < {MIN_WORDS}
            OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words""",
        broken_rules=f"array_compact(array({violation_exprs}))",
    )
    return with_columns(
        evaluated_df, kept="NOT base_failed AND size(broken_rules) = 0"
    ).drop("peers", "limits")


def judge_by_rules(
    docs: DataFrame, fence: float = 3.0, min_documents: int = 50
) -> DataFrame:
    """Evaluate each document's metrics against the limits for its language and source.

    A document that is too short or mostly repeated fails regardless of its group's limits. Pass the
    result to :func:`tillstone.llm.corpus.drop_rejected` to filter the documents.

    Returns one row per input row, and duplicate rows are all counted. Null and empty texts have no
    words, fail, and are excluded from the sketches. A null or missing ``lang`` or ``source`` forms
    its own group. Limits are inclusive. Other columns are ignored.
    """
    metrics = store(compute_text_metrics(docs))
    limits = compute_adaptive_limits(
        store(sketch_signals(metrics)), fence, min_documents
    )
    return apply_limits(metrics, limits)
