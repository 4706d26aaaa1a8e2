"""Per-shard Burrows-Wheeler transforms (BWT), merged by iterative interleave refinement.

The merge follows Holt and McMillan (2014). As in the Gap algorithm of Egidi and Manzini (2017), it
computes longest common prefixes (LCP) during the passes and skips fully sorted blocks. A symbol is
a 64-bit value whose low byte is its weight, and prefix lengths are measured in weight. Shards are
concatenated in one array, each terminated by the sentinel :data:`END`, which never compares equal.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillstone.llm.arrays import mark_run_starts, owners

END = 0


class _SuffixBuckets:
    """A suffix ordering, partitioned into buckets of suffixes that compare equal so far."""

    def __init__(self, keys: np.ndarray):
        self.order = np.arange(len(keys))
        self.block = np.zeros(len(keys), np.int64)
        self.open = np.arange(len(keys))
        self._split(keys)

    def refine(self, successor: np.ndarray) -> np.ndarray:
        """Split unresolved buckets with a stable sort on the bucket of each suffix's successor.

        Returns the positions that still share a bucket with the preceding position.
        """
        suffixes = self.order[self.open]
        return self._split(self.block[suffixes] << 32 | self.block[successor[suffixes]])

    def _split(self, keys: np.ndarray) -> np.ndarray:
        sort_order = np.argsort(keys, kind="stable")
        suffixes = self.order[self.open[sort_order]]
        is_start = mark_run_starts(keys[sort_order])
        self.order[self.open] = suffixes
        self.block[suffixes] = np.maximum.accumulate(self.open * is_start)
        tied_positions = self.open[~is_start]
        self.open = self.open[~(is_start & np.append(is_start[1:], True))]
        return tied_positions


def _dense_rank_symbols(symbols: np.ndarray) -> np.ndarray:
    return np.unique(symbols, return_inverse=True)[1]


def transform(symbols: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute the BWT of each shard independently, sorting suffixes by prefix doubling."""
    buckets = _SuffixBuckets(owners(sizes) << 32 | _dense_rank_symbols(symbols))
    positions, step = np.arange(len(symbols)), 1
    while len(buckets.open):
        buckets.refine(positions + step)
        step *= 2
    return np.roll(symbols, 1)[buckets.order]


@dataclass(frozen=True)
class MergedSuffixes:
    """One entry per suffix across all shards, in merged order.

    ``interleave`` is the suffix's shard, ``remaining`` its weight, and ``common`` the weight of its
    LCP with the previous entry: exact below the merge depth, and otherwise at least that depth.
    """

    interleave: np.ndarray
    transform: np.ndarray
    remaining: np.ndarray
    common: np.ndarray

    def intervals(self, min_weight: int) -> np.ndarray:
        """Assign an id to each run of suffixes sharing a prefix of at least ``min_weight``."""
        return np.cumsum(self.common < min_weight)


def merge(transforms: np.ndarray, sizes: np.ndarray, depth: int) -> MergedSuffixes:
    """Merge per-shard BWTs, comparing suffixes up to a prefix weight of ``depth``.

    Requires neither the texts nor suffix arrays, and preserves row order within each shard.
    After ``h`` passes the interleave is correct for the first ``h + 1`` symbols.
    """
    shard_ids = owners(sizes)
    symbol_ranks = _dense_rank_symbols(transforms)
    # Inverting each shard's last-to-first (LF) mapping maps a suffix to the next shorter one.
    successor = np.argsort(shard_ids << 32 | symbol_ranks, kind="stable")
    weights = (transforms[successor] & np.uint64(0xFF)).astype(np.int64)
    buckets = _SuffixBuckets(
        np.where(weights > 0, symbol_ranks[successor], shard_ids - len(sizes))
    )
    prefix_weights = weights.copy()
    lcp = np.zeros(len(weights), np.int64)
    tied_positions = np.flatnonzero(~mark_run_starts(buckets.block[buckets.order]))
    while len(tied_positions):
        lcp[tied_positions] = prefix_weights[buckets.order[tied_positions]]
        buckets.open = buckets.open[prefix_weights[buckets.order[buckets.open]] < depth]
        tied_positions = buckets.refine(successor)
        suffixes = buckets.order[buckets.open]
        prefix_weights[suffixes] = (
            weights[suffixes] + prefix_weights[successor[suffixes]]
        )
    suffix_weights = _compute_suffix_weights(successor, weights)
    return MergedSuffixes(
        shard_ids[buckets.order],
        transforms[buckets.order],
        suffix_weights[buckets.order],
        lcp,
    )


def _compute_suffix_weights(successor: np.ndarray, weights: np.ndarray) -> np.ndarray:
    totals = weights
    jump = np.where(weights > 0, successor, np.arange(len(weights)))
    while (increments := totals[jump]).any():
        totals, jump = totals + increments, jump[jump]
    return totals
