"""Detect and remove benchmark passages using a suffix automaton built from the test items.

The items are hash-partitioned into shards of bounded size. Each shard is broadcast in turn, and
workers build its automaton and scan all documents with it. A single-shard benchmark requires no
shuffle of the documents; otherwise, hits from earlier shards are joined in before the last pass.
"""

from __future__ import annotations

import math
from functools import cached_property
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from tillstone.llm.arrays import Spans, Texts, byte_class, mark_run_starts, merge_ranges
from tillstone.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    SPANS_TYPE,
    annotate,
    select_keyed_text,
    take_keys,
    map_slices,
    store,
)
from tillstone.llm.suffix_automaton import SuffixAutomaton
from tillstone.operators.relational import union_by_name, aggregate_by
from tillstone.sources.scratch import materialize_with_metrics

# After ASCII lowercasing, words consist of digits, a-z and any non-ASCII bytes.
WORD_BYTES = byte_class(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]")

# Long items are added to the automaton in overlapping parts of this many windows.
PART_WINDOWS = 4096

_HITS_SCHEMA = f"hits {SPANS_TYPE}, item_ids array<string>, longest_match long"


class _BenchmarkShard:
    """A shard of test item parts, broadcast as word hashes. Each worker builds the automaton once."""

    def __init__(self, parts: pa.Table, window: int):
        words = parts["words"].combine_chunks()
        self.window = window
        self.item_ids = parts["item_id"].to_pylist()
        self.sizes = words.value_lengths().to_numpy()
        self.numbers, self.vocabulary = pd.factorize(
            pd.Index(words.flatten().to_numpy())
        )

    @cached_property
    def automaton(self) -> SuffixAutomaton:
        parts = np.split(self.numbers, np.cumsum(self.sizes)[:-1])
        return SuffixAutomaton([part.tolist() for part in parts], self.window)

    def search(self, texts: Texts, words: Spans) -> dict[int, dict]:
        """Return the matched word ranges, item ids and longest match length, keyed by row index."""
        word_ids = self.vocabulary.get_indexer(texts.hashes(words).view(np.int64))
        rows = words.owners
        # Out-of-vocabulary words reset the automaton, so short runs between them cannot match.
        run_bounds = np.append(
            np.flatnonzero(mark_run_starts(word_ids < 0, rows)), len(word_ids)
        )
        is_candidate = (word_ids[run_bounds[:-1]] >= 0) & (
            np.diff(run_bounds) >= self.sizes.min(initial=self.window)
        )
        matches_by_row: dict[int, list] = {}
        for start, end in zip(
            run_bounds[:-1][is_candidate].tolist(),
            run_bounds[1:][is_candidate].tolist(),
        ):
            row = int(rows[start])
            offset = start - int(words.bounds[row])
            for position, match_length, window in self.automaton.windows(
                word_ids[start:end].tolist()
            ):
                matches_by_row.setdefault(row, []).append(
                    (offset + position + 1, match_length, window)
                )
        return {
            row: self._summarise(*zip(*matches))
            for row, matches in matches_by_row.items()
        }

    def _summarise(self, ends, match_lengths, windows) -> dict:
        parts = {
            part for window in set(windows) for part in self.automaton.holders[window]
        }
        hits = [
            {"start": end - size, "end": end} for end, (_, size) in zip(ends, windows)
        ]
        return {
            "hits": _merge_hits(hits),
            "item_ids": sorted({self.item_ids[part] for part in parts} - {None}),
            "longest_match": max(match_lengths),
        }


def _merge_hits(hits: list[dict]) -> list[dict]:
    starts, ends = (
        np.array([hit[field] for hit in hits], np.int64) for field in ("start", "end")
    )
    first_indices, merged_ends = merge_ranges(starts, ends)
    return [
        {"start": a, "end": b}
        for a, b in zip(starts[first_indices].tolist(), merged_ends.tolist())
    ]


def _normalize_and_tokenize(column: pa.Array) -> tuple[Texts, Spans]:
    texts = Texts.of(column).lowered()
    return texts, texts.runs(WORD_BYTES)


def _split_benchmark_items(benchmark: DataFrame, window: int) -> DataFrame:
    def hash_items(batch):
        texts, words = _normalize_and_tokenize(batch["text"])
        hashes = texts.hashes(words).view(np.int64)
        rows, parts = [], []
        for row, (item_start, item_end) in enumerate(pairwise(words.bounds.tolist())):
            for start in range(
                item_start,
                min(item_end, max(item_end - window, item_start) + 1),
                PART_WINDOWS,
            ):
                rows.append(row)
                parts.append(
                    hashes[start : min(start + PART_WINDOWS + window - 1, item_end)]
                )
        return {
            "item_id": batch["item_id"].take(np.array(rows, np.int64)),
            "words": parts,
        }

    items_df = benchmark.selectExpr(
        "string(item_id) AS item_id", "string(text) AS text"
    )
    return map_slices(
        items_df, hash_items, "item_id string, words array<long>"
    ).distinct()


def _find_shard_hits(docs: DataFrame, shard: Broadcast) -> DataFrame:
    def search_shard(batch):
        results_by_row = shard.value.search(*_normalize_and_tokenize(batch["text"]))
        fields = ("hits", "item_ids", "longest_match")
        columns = {
            name: [result[name] for result in results_by_row.values()]
            for name in fields
        }
        return {**take_keys(batch, np.array(list(results_by_row), np.int64)), **columns}

    hits_df = store(
        map_slices(
            select_keyed_text(docs), search_shard, f"{KEY_SCHEMA}, {_HITS_SCHEMA}"
        ).distinct()
    )
    shard.destroy()
    return hits_df


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    max_percent: int = 5,
    shard_words: int = 200_000,
) -> DataFrame:
    """Flag the words of each ``text`` that match a window of a benchmark item.

    A window is ``window`` consecutive words of an item, or the whole item if it is shorter.
    Matching ignores ASCII case and ASCII punctuation. About ``shard_words`` item words are
    broadcast at a time, and each additional shard costs one more pass over the documents.

    Adds ``n_words``, ``n_hit``, ``item_ids`` (as sorted strings), ``longest_match`` (in words,
    exact up to 4,096), ``hit_spans`` (byte ranges), ``clean_text`` (the text without them) and
    ``contaminated`` (at least one word and at least ``max_percent`` percent of all words match).
    Existing columns with those names are replaced, and others pass through.

    Returns one row per input row. A null or empty text has no words and is unchanged. Items
    without words match nothing, items with the same id count as one, and items with a null id
    match but are omitted from ``item_ids``. An empty benchmark produces no matches.
    """
    parts_df, metrics = materialize_with_metrics(
        _split_benchmark_items(benchmark, window), words="sum(size(words))"
    )
    n_shards = max(1, math.ceil((metrics["words"] or 0) / shard_words))

    def broadcast_shard(shard_id: int) -> Broadcast:
        shard_df = parts_df.where(
            pmod(xxhash64("item_id", "words"), lit(n_shards)) == shard_id
        )
        return docs.sparkSession.sparkContext.broadcast(
            _BenchmarkShard(shard_df.toArrow(), window)
        )

    prior_hits_df = None
    if n_shards > 1:
        hits_df = union_by_name(
            _find_shard_hits(docs, broadcast_shard(shard_id))
            for shard_id in range(1, n_shards)
        )
        prior_hits_df = aggregate_by(
            hits_df,
            *KEY_COLUMNS,
            shards="collect_list(struct(hits, item_ids, longest_match))",
        )
    final_shard = broadcast_shard(0)

    def mark_passages(column, prior_hits=None):
        texts, words = _normalize_and_tokenize(column)
        results_by_row = {
            row: [result]
            for row, result in final_shard.value.search(texts, words).items()
        }
        for row, row_hits in enumerate(
            [] if prior_hits is None else prior_hits.to_pylist()
        ):
            if row_hits:
                results_by_row.setdefault(row, []).extend(row_hits["shards"])
        columns = _summarize_contamination(column, words, results_by_row)
        n_hit = columns["n_hit"]
        return {
            **columns,
            "contaminated": (n_hit > 0) & (100 * n_hit >= max_percent * words.counts),
        }

    schema = f"""n_words long, n_hit long, item_ids array<string>, longest_match long,
        hit_spans {SPANS_TYPE}, clean_text string, contaminated boolean"""
    return annotate(docs, mark_passages, schema, findings=prior_hits_df)


def _summarize_contamination(
    column: pa.Array, words: Spans, results_by_row: dict[int, list[dict]]
) -> dict:
    """Merge each row's hits across shards and remove the matched spans from its text."""
    texts = Texts.of(column)
    n_hit, longest_match = np.zeros((2, len(texts)), np.int64)
    item_ids = [[] for _ in range(len(texts))]
    starts = []
    ends = []
    for row, shard_results in sorted(results_by_row.items()):
        item_ids[row] = sorted(
            {item for result in shard_results for item in result["item_ids"]}
        )
        longest_match[row] = max(result["longest_match"] for result in shard_results)
        for hit in _merge_hits(
            [hit for result in shard_results for hit in result["hits"]]
        ):
            n_hit[row] += hit["end"] - hit["start"]
            starts.append(words.starts[words.bounds[row] + hit["start"]])
            ends.append(words.ends[words.bounds[row] + hit["end"] - 1])
    spans = texts.spans(np.array(starts, np.int64), np.array(ends, np.int64))
    clean_bytes = pa.array(
        texts.without(spans), pa.binary(), mask=column.is_null().to_numpy(False)
    )
    return {
        "n_words": words.counts,
        "n_hit": n_hit,
        "item_ids": item_ids,
        "longest_match": longest_match,
        "hit_spans": texts.listed(spans),
        "clean_text": clean_bytes.view(pa.string()),
    }
