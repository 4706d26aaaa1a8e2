"""An interpolated modified Kneser-Ney model of byte n-grams (Chen and Goodman, 1998).

A byte-level model needs no tokenizer, vocabulary limit or pruning. Each n-gram is packed losslessly
into a 64-bit key: a leading 1 bit, then its bytes. The model has one row per n-gram of every order::

    P(last byte | context) = mass(n-gram) / total(context) + reserve(context) / total(context) * P'

where ``P'`` is the next lower-order probability, ending with the uniform distribution.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillstone.llm.arrays import (
    Texts,
    expand_ranges,
    lookup_sorted,
    offsets,
    segment_sums,
)
from tillstone.llm.corpus import map_slices, store
from tillstone.operators.relational import with_columns, aggregate_by

# These bytes never occur in valid UTF-8, so they are safe to use as start and end markers.
START, END = b"\xfe", b"\xff"
MAX_ORDER = 7

# Discounts for counts of 1, 2 and 3+, used when an order has too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

COUNTS_SCHEMA = "gram long, n long"


def extract_ngram_keys(texts: Texts, order: int) -> np.ndarray:
    """Return the key of the n-gram ending at each byte of each text, including the end marker."""
    padded = Texts.join([START * (order - 1) + text + END for text in texts])
    windows = np.ndarray(len(padded.raw), ">u8", padded.raw + bytes(8), strides=(1,))
    in_bounds = np.ones(len(padded.raw), np.bool_)
    in_bounds[expand_ranges(padded.bounds[1:] - order + 1, padded.bounds[1:])] = False
    return (windows >> np.uint64(64 - 8 * order))[in_bounds].view(
        np.int64
    ) | 1 << 8 * order


def ngram_suffixes(ngrams: np.ndarray, size: int) -> np.ndarray:
    return ngrams & (1 << 8 * size) - 1 | 1 << 8 * size


def get_required_keys(slices: Iterable[Texts], order: int) -> np.ndarray:
    """Return the keys of all model rows that may be needed to score the given texts."""
    ngrams = np.zeros(0, np.int64)
    for texts in slices:
        ngrams = (
            pa.chunked_array([ngrams, extract_ngram_keys(texts, order)])
            .unique()
            .to_numpy()
        )
    suffixes = [ngram_suffixes(ngrams, size) for size in range(1, order + 1)]
    return (
        pa.chunked_array([*suffixes, *(keys >> 8 for keys in suffixes)])
        .unique()
        .to_numpy()
    )


def count_ngrams(slices: Iterable[Texts], order: int) -> pa.Table:
    """Return the occurrence count ``n`` of each ``gram`` in the given texts."""
    counts = pa.schema({"gram": pa.int64(), "n": pa.int64()}).empty_table()
    for texts in slices:
        slice_counts = pa.table(
            pa.array(extract_ngram_keys(texts, order)).value_counts().flatten(),
            counts.column_names,
        )
        grouped = pa.concat_tables([counts, slice_counts]).group_by(
            "gram", use_threads=False
        )
        counts = grouped.aggregate([("n", "sum")]).rename_columns(counts.column_names)
    return counts


def train(texts: DataFrame, order: int = 5) -> DataFrame:
    """Train a model on the ``text`` column."""

    def count_slice(batch):
        counts = count_ngrams([Texts.of(batch["text"])], order)
        return {name: counts[name].to_numpy() for name in counts.column_names}

    non_empty = texts.select("text").filter("text != ''")
    return estimate_model(
        map_slices(non_empty, count_slice, COUNTS_SCHEMA, budget=2 << 20), order
    )


def estimate_model(partial_counts: DataFrame, order: int) -> DataFrame:
    """Estimate a model (``gram``, ``mass``, ``total``, ``reserve``) from partial n-gram counts.

    The highest order uses raw counts. Lower orders use continuation counts: the number of distinct
    bytes that precede an n-gram.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 1 to {MAX_ORDER}")
    counts = with_columns(
        store(aggregate_by(partial_counts, "gram", n="sum(n)")), size=str(order)
    )
    if order > 1:
        extensions = counts.selectExpr(
            "gram", f"explode(sequence(1, {order - 1})) AS size"
        )
        extensions = with_columns(extensions, gram=_suffix_expr("size + 1")).distinct()
        continuation_counts = aggregate_by(
            with_columns(extensions, gram=_suffix_expr("size")),
            "gram",
            "size",
            n="count(*)",
        )
        counts = counts.unionByName(store(continuation_counts))
    counts = with_columns(
        counts,
        discount=f"{_build_discount_table(counts, order)}[size - 1][least(n, 3) - 1]",
    )
    contributions = counts.selectExpr(
        """stack(2, gram, n - discount, 0L, 0D, shiftright(gram, 8), 0D, n, discount)
        AS (gram, mass, total, reserve)"""
    )
    return store(
        aggregate_by(
            contributions,
            "gram",
            mass="sum(mass)",
            total="sum(total)",
            reserve="sum(reserve)",
        )
    )


def _suffix_expr(size: str) -> str:
    return f"gram & (shiftleft(1L, 8 * ({size})) - 1) | shiftleft(1L, 8 * ({size}))"


def compute_discounts(n1: int, n2: int, n3: int, n4: int) -> tuple[float, ...]:
    """Estimate discounts for counts of 1, 2 and 3+ from the number of n-grams seen 1 to 4 times."""
    count_of_counts = (n1, n2, n3, n4)
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    ratio = n1 / (n1 + 2 * n2)
    estimates = tuple(
        k - (k + 1) * ratio * count_of_counts[k] / count_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return estimates if min(estimates) > 0 else FALLBACK_DISCOUNTS


def _build_discount_table(counts: DataFrame, order: int) -> str:
    histogram = counts.filter("n <= 4").groupBy("size", "n").count().collect()
    count_of_counts = {(size, n): num_ngrams for size, n, num_ngrams in histogram}
    rows = (
        compute_discounts(*(count_of_counts.get((size, n), 0) for n in (1, 2, 3, 4)))
        for size in range(1, order + 1)
    )
    return "array({})".format(
        ", ".join("array({}D, {}D, {}D)".format(*row) for row in rows)
    )


class PartialModel:
    """An in-memory subset of the model, holding the rows one task needs to score its texts."""

    def __init__(self, rows: pa.Table, order: int):
        rows = rows.sort_by("gram")
        self.order = order
        self.grams = rows["gram"].to_numpy()
        # Append a sentinel entry for unseen keys, which backs off entirely to the lower order.
        self.mass, self.total, self.reserve = (
            np.append(rows[name].to_numpy(), default)
            for name, default in (("mass", 0.0), ("total", 1.0), ("reserve", 1.0))
        )

    def probabilities(self, ngrams: np.ndarray, size: int | None = None) -> np.ndarray:
        """Return the conditional probability of each n-gram's last byte given its context."""
        size = self.order if size is None else size
        if size == 0:
            return np.full(len(ngrams), 1 / 256)
        encoded = pa.array(ngram_suffixes(ngrams, size)).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        sort_idx = np.argsort(distinct)
        ngram_idx = lookup_sorted(distinct[sort_idx], self.grams)
        context_idx = lookup_sorted(distinct[sort_idx] >> 8, self.grams)
        backoff_probs = self.probabilities(distinct[sort_idx], size - 1)
        probs = np.empty(len(distinct))
        probs[sort_idx] = (
            self.mass[ngram_idx] + self.reserve[context_idx] * backoff_probs
        ) / self.total[context_idx]
        return probs[encoded.indices.to_numpy()]

    def perplexities(self, texts: Texts) -> np.ndarray:
        """Return the per-byte perplexity of each text, including its end marker."""
        log_probs = np.log(self.probabilities(extract_ngram_keys(texts, self.order)))
        return np.exp(
            -segment_sums(log_probs, offsets(texts.sizes + 1), np.float64)
            / (texts.sizes + 1)
        )
