"""Word shingling, MinHash signatures and LSH bucket keys using tensored banding.

Standard banding needs independent minhashes for every hash table. Here each document gets a small
set of *half keys* of a few minhashes each, and every pair of half keys forms the key for one table
(Andoni and Indyk, 2006). The default 276 tables of 6 minhashes need 72 minhashes instead of 1,656.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame

from tillstone.llm.arrays import NOT_SPACE, Texts, mark_run_starts, mix64


def shingle_sets(texts: Texts, words_per_shingle: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.

    Words are split on ASCII whitespace. A text with at least one word but fewer than
    ``words_per_shingle`` produces a single shingle.
    """
    texts = texts.lowered()
    words = texts.runs(NOT_SPACE)
    hashes = texts.hashes(words)
    row_ids = words.owners
    remaining = words.bounds[row_ids + 1] - np.arange(len(hashes))
    shingles = hashes
    for step in range(1, words_per_shingle):
        shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + np.roll(hashes, -step) * (
            remaining > step
        )
    is_valid = (remaining >= words_per_shingle) | mark_run_starts(row_ids)
    shingles = mix64(shingles[is_valid])
    row_ids = row_ids[is_valid]
    for start, end in pairwise(
        np.searchsorted(row_ids, np.arange(len(texts) + 1)).tolist()
    ):
        shingles[start:end].sort()
    distinct = mark_run_starts(row_ids, shingles)
    return np.split(
        shingles[distinct], np.searchsorted(row_ids[distinct], np.arange(1, len(texts)))
    )


@dataclass(frozen=True)
class TensoredBands:
    """LSH banding parameters: ``halves`` half keys of ``rows`` minhashes each."""

    halves: int
    rows: int = 3

    @classmethod
    def for_similarity(
        cls, similarity: float, miss_rate: float = 1e-6
    ) -> TensoredBands:
        """Choose the fewest half keys that satisfy ``miss_rate`` at the similarity threshold."""
        bands = cls(2, rows=3 if similarity >= 0.7 else 2 if similarity >= 0.5 else 1)
        while bands.miss_rate(similarity) > miss_rate:
            bands = cls(bands.halves + 1, bands.rows)
        return bands

    def miss_rate(self, similarity: float) -> float:
        """Return the probability that two sets share no bucket, i.e. fewer than two half keys."""
        match_prob = similarity**self.rows
        return (1 - match_prob) ** (self.halves - 1) * (
            1 - match_prob + self.halves * match_prob
        )

    def half_keys(self, sets: list[np.ndarray]) -> np.ndarray:
        """Compute one row of half keys per shingle set. Each set must be non-empty."""
        if not sets:
            return np.zeros((0, self.halves), np.int64)
        shingles = np.concatenate(sets).astype(np.uint32)
        starts = np.cumsum([0, *map(len, sets[:-1])])
        multipliers = (
            mix64(np.arange(self.halves * self.rows) + 1).astype(np.uint32) | 1
        )
        minhashes = np.array(
            [np.minimum.reduceat(shingles * factor, starts) for factor in multipliers]
        )
        keys = mix64(np.arange(self.halves))[:, None]
        for row in minhashes.reshape(self.rows, self.halves, len(sets)):
            keys = mix64(keys + row)
        return keys.T.view(np.int64)


def explode_bucket_keys(df: DataFrame) -> DataFrame:
    """Explode the sorted ``halves`` array into one row per pair, hashed into a ``bucket`` key."""
    other_columns = [name for name in df.columns if name != "halves"]
    exploded = df.selectExpr("*", "posexplode(halves) AS (place, first)")
    pairs = exploded.selectExpr(
        *other_columns,
        "first",
        "explode(slice(halves, place + 2, size(halves))) AS second",
    )
    return pairs.selectExpr(*other_columns, "xxhash64(first, second) AS bucket")
