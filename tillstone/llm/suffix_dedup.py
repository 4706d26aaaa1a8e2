"""Exact substring deduplication by merging Burrows-Wheeler transforms (BWTs) of shards.

1. Texts are chunked into content-defined phrases, which are the BWT symbols. Each *window* of the
   target length contains a *core* of whole phrases, which is the same wherever the window occurs.
2. Adjacent cores with the same *anchor* (their minimum hash) form a *shard*. Equal windows have
   equal anchors, so only shards with the same anchor need to be compared, and a shard whose
   anchor occurs once can be skipped.
3. Each shard's BWT is computed map-side. The BWTs are shuffled by anchor and merged by interleave
   refinement. Intervals with long common prefixes are the repeated passages.
4. A repeat may begin or end inside a phrase. Where equal cores have different contexts, the few
   candidate windows are compared by 128-bit digest, which gives byte-exact boundaries.

A skewed anchor is salted across several merge groups. Each group passes one copy of each of its
distinct windows to step 4, so no repeat is missed and group size does not grow with the corpus.

Word-level passages are found by the same steps, after replacing each word in the text with its
64-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tillstone.llm import bwt, gear
from tillstone.llm.arrays import (
    NOT_SPACE,
    Spans,
    Texts,
    mark_run_starts,
    expand_ranges,
    lookup_sorted,
    merge_ranges,
    mix64,
    offsets,
    split_by_size,
    mark_duplicates,
    flatten_list_array,
)
from tillstone.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    SPANS_TYPE,
    annotate,
    select_keyed_text,
    take_keys,
    map_partitions,
    map_slices,
    store,
    join_findings,
)
from tillstone.operators.relational import with_columns, join_summary, aggregate_by

_SYMBOLS_PER_BATCH = 1 << 16
_WORD_BYTES = 8


@dataclass(frozen=True)
class _WindowSizes:
    """Sizes in bytes, derived from the target substring length."""

    length: int
    of_words: bool = False

    def read(self, column: pa.Array) -> Texts:
        """Return the bytes to search: the raw text, or its word hashes if ``of_words`` is set."""
        texts = Texts.of(column)
        if not self.of_words:
            return texts
        words = texts.runs(NOT_SPACE)
        return Texts(texts.hashes(words).tobytes(), _WORD_BYTES * words.bounds)

    @property
    def spacing(self) -> int:
        # Longer phrases merge faster but leave more candidate windows; word mode has few of those.
        return min(self.length // (8 if self.of_words else 12), 200)

    @property
    def core(self) -> int:
        return self.length - gear.boundary_margin(self.spacing)

    @property
    def seed(self) -> int:
        return self.core // 4


class _Shards:
    """The shards of a batch of texts. Each owns the cores that start in a range of phrases.

    A shard also includes the surrounding phrases its cores' windows can span, so shards overlap.
    """

    def __init__(self, texts: Texts, window: _WindowSizes):
        phrases = gear.chunks(texts, window.spacing)
        starts, rows = phrases.starts, phrases.owners
        self.cuts = np.append(starts, len(texts.raw))
        hashes = texts.hashes(phrases)
        self.symbols = hashes << np.uint64(8) | (phrases.ends - starts).view(np.uint64)
        text_end = texts.bounds[rows + 1]
        prefix_sums = np.append(np.uint64(0), np.cumsum(hashes))

        def find_end_phrases(indices, size):
            return np.searchsorted(
                self.cuts, np.minimum(starts[indices] + size, text_end[indices])
            )

        cores = np.flatnonzero(
            (starts + window.core <= text_end) & (texts.sizes >= window.length)[rows]
        )
        seeds = mix64(
            np.append(
                prefix_sums[find_end_phrases(slice(None), window.seed)], prefix_sums[-1]
            )
            - prefix_sums
        )
        seeds_end = np.searchsorted(
            self.cuts, starts[cores] + window.core - window.seed, "right"
        )
        anchors = np.minimum.reduceat(
            seeds, np.column_stack([cores, seeds_end]).ravel()
        )[::2]
        segment_ids = (starts[cores] - texts.bounds[rows[cores]]) // (8 * window.length)
        is_shard_start = mark_run_starts(rows[cores], anchors, segment_ids)
        shard_ids = np.cumsum(is_shard_start) - 1
        self.anchor = anchors[is_shard_start].view(np.int64)
        self.row = rows[cores[is_shard_start]]
        self.first_core = cores[is_shard_start]
        self.last_core = cores[np.roll(is_shard_start, -1)]
        earliest_starts = np.maximum(
            starts[self.first_core] - window.spacing + 1, texts.bounds[self.row]
        )
        self.first = np.searchsorted(self.cuts, earliest_starts, "right") - 1
        self.end = find_end_phrases(self.last_core, window.length)
        is_duplicate = mark_duplicates(
            prefix_sums[find_end_phrases(cores, window.core)]
            - prefix_sums[cores]
            + mix64(shard_ids)
        )
        self.repeats_itself = (
            np.bincount(shard_ids[is_duplicate], minlength=len(self.row)) > 0
        )

    def transforms(self, shard_ids: np.ndarray) -> list[bytes]:
        sizes = self.end[shard_ids] - self.first[shard_ids]
        symbols = self.symbols[
            expand_ranges(self.first[shard_ids], self.end[shard_ids])
        ]
        transformed = bwt.transform(
            np.insert(symbols, np.cumsum(sizes), bwt.END), sizes + 1
        )
        return list(Texts(transformed.tobytes(), 8 * offsets(sizes + 1)))


def _find_shared_anchors(
    docs: DataFrame, window: _WindowSizes, merge_symbols: int
) -> DataFrame:
    """Return each document's repeated anchors and the number of merge groups for each anchor."""

    def extract_anchors(batch):
        shards = _Shards(window.read(batch["text"]), window)
        sizes = shards.end - shards.first
        occurrences = 1 + shards.repeats_itself
        return {
            **take_keys(batch, shards.row),
            "anchor": shards.anchor,
            "size": sizes,
            "uses": occurrences,
        }

    anchors_df = store(
        map_slices(
            docs, extract_anchors, f"{KEY_SCHEMA}, anchor long, size int, uses int"
        )
    )
    totals_df = aggregate_by(
        anchors_df, "anchor", n="sum(uses)", merges=f"ceil(sum(size) / {merge_symbols})"
    )
    shared_df = join_summary(anchors_df, totals_df.filter("n > 1"), ["anchor"], "inner")
    return aggregate_by(
        shared_df, *KEY_COLUMNS, anchors="collect_set(struct(anchor, merges))"
    )


def _transform_shards(
    docs: DataFrame, anchors_df: DataFrame, window: _WindowSizes
) -> DataFrame:
    def transform_shards(batches):
        for batch in batches:
            texts = window.read(batch["text"])
            shards = _Shards(texts, window)
            shared_anchors = (
                pc.struct_field(batch["found"], "anchors").flatten().sort(by="anchor")
            )
            anchor_indices = lookup_sorted(
                shards.anchor, shared_anchors.field("anchor").to_numpy()
            )
            matched_ids = np.flatnonzero(anchor_indices >= 0)
            for start, end in split_by_size(
                (shards.end - shards.first)[matched_ids], _SYMBOLS_PER_BATCH
            ):
                shard_ids = matched_ids[start:end]
                doc_offsets = texts.bounds[shards.row[shard_ids]]
                yield {
                    **take_keys(batch, shards.row[shard_ids]),
                    "anchor": shards.anchor[shard_ids],
                    "merges": shared_anchors.field("merges").take(
                        anchor_indices[shard_ids]
                    ),
                    "first_core": shards.cuts[shards.first_core[shard_ids]]
                    - doc_offsets,
                    "last_core": shards.cuts[shards.last_core[shard_ids]] - doc_offsets,
                    "end": shards.cuts[shards.end[shard_ids]] - doc_offsets,
                    "bwt": shards.transforms(shard_ids),
                }

    schema = f"""{KEY_SCHEMA}, anchor long, merges long,
        first_core int, last_core int, end int, bwt binary"""
    return map_partitions(
        join_findings(docs, anchors_df, "found", "inner"), transform_shards, schema
    )


def _rebatch_by_merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch shards sorted by ``merge`` so that no unsalted anchor is split across batches."""
    pending = []
    for batch in batches:
        shards = pa.concat_batches([*pending, batch])
        merge_keys = shards["merge"].to_numpy()
        split_idx = (
            len(shards)
            if shards["divided"][-1].as_py()
            else np.searchsorted(merge_keys, merge_keys[-1])
        )
        if split_idx:
            yield shards.slice(0, split_idx)
        pending = [shards.slice(split_idx)] if split_idx < len(shards) else []
    yield from pending


def _read_intervals(shards: pa.RecordBatch, window: _WindowSizes) -> dict:
    """Merge shards and return repeated byte ranges and ranges of candidate window starts."""
    transforms = Texts.of(shards["bwt"])
    merged = bwt.merge(
        np.frombuffer(transforms.raw, np.uint64), transforms.sizes // 8, window.length
    )
    shard_ids = merged.interleave
    first_core, last_core, end, is_salted = (
        shards[name].to_numpy(zero_copy_only=False)[shard_ids]
        for name in ("first_core", "last_core", "end", "divided")
    )
    position = end - merged.remaining
    # Shards overlap, so count each position only in the shard that owns it.
    cores = np.flatnonzero((first_core <= position) & (position <= last_core))
    address = shard_ids << 32 | position
    address_order = np.argsort(address)
    earliest_starts = address[cores] - np.minimum(position[cores], window.spacing - 1)
    context_starts = address_order[
        np.searchsorted(address[address_order], earliest_starts, "right") - 1
    ]

    # A core's context is the phrases its windows can span. Equal contexts imply equal windows.
    window_groups = merged.intervals(window.length)
    context_keys = (
        window_groups[context_starts] << 16 | position[cores] - position[context_starts]
    )
    order = np.lexsort((context_keys, window_groups[cores]))
    cores = cores[order]
    context_starts = context_starts[order]
    earliest_starts = earliest_starts[order]
    is_new_context = mark_run_starts(window_groups[cores], context_keys[order])
    is_unique = is_new_context & np.roll(is_new_context, -1)
    core_groups = merged.intervals(window.core)[cores]
    is_ambiguous = (np.bincount(core_groups) > 1) & (
        np.bincount(core_groups, is_unique) > 0
    )
    is_candidate = is_new_context & (is_ambiguous[core_groups] | is_salted[cores])

    repeated = _merge_intervals(
        address[context_starts[~is_unique]], address[cores[~is_unique]] + window.length
    )
    candidates = _merge_intervals(
        earliest_starts[is_candidate], address[cores[is_candidate]] + 1
    )
    starts, ends = np.concatenate([repeated, candidates], axis=1)
    return {
        **take_keys(shards, starts >> 32),
        "certain": np.arange(len(starts)) < repeated.shape[1],
        "start": starts & 0xFFFFFFFF,
        "end": ends & 0xFFFFFFFF,
    }


def _merge_intervals(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    first_indices, merged_ends = merge_ranges(starts, ends)
    return np.stack([starts[first_indices], merged_ends])


def _merge_shards(shards_df: DataFrame, window: _WindowSizes) -> DataFrame:
    """Return each document's ``repeated`` byte ranges and candidate start ranges (``unsure``)."""

    def merge_transforms(batches):
        return (_read_intervals(group, window) for group in _rebatch_by_merge(batches))

    salted_df = with_columns(
        shards_df,
        merge="xxhash64(anchor, pmod(xxhash64(doc_id, text_hash, first_core), merges))",
        divided="merges > 1",
    ).drop("anchor", "merges")
    # Sort deterministically so that a retried task selects the same candidates.
    ranges_df = map_partitions(
        salted_df.repartition("merge").sortWithinPartitions(
            "merge", *KEY_COLUMNS, "first_core"
        ),
        merge_transforms,
        f"{KEY_SCHEMA}, certain boolean, start int, end int",
    )
    return aggregate_by(
        ranges_df,
        *KEY_COLUMNS,
        repeated="collect_set(IF(certain, struct(start, end), NULL))",
        unsure="collect_set(IF(certain, NULL, struct(start, end)))",
    )


def _flatten_ranges(
    bounds: np.ndarray, findings: pa.Array, field_name: str
) -> tuple[np.ndarray, ...]:
    """Flatten range lists into batch-level start offsets, end offsets and row indices."""
    ranges, rows = flatten_list_array(pc.struct_field(findings, field_name))
    starts, ends = (
        bounds[rows] + endpoints.to_numpy() for endpoints in ranges.flatten()
    )
    return starts, ends, rows


def _get_candidate_starts(
    bounds: np.ndarray, findings: pa.Array, window: _WindowSizes
) -> np.ndarray:
    starts, ends, rows = _flatten_ranges(bounds, findings, "unsure")
    ends = np.minimum(ends, bounds[rows + 1] - window.length + 1)
    starts = expand_ranges(
        *_merge_intervals(starts[starts < ends], ends[starts < ends])
    )
    return starts[starts % _WORD_BYTES == 0] if window.of_words else starts


def _find_unique_windows(
    docs: DataFrame, ranges_df: DataFrame, window: _WindowSizes
) -> DataFrame:
    """Return each document's unique candidate windows. Hot keys are counted, never collected."""

    def hash_windows(batch):
        texts = window.read(batch["text"])
        starts = _get_candidate_starts(texts.bounds, batch["found"], window)
        view = memoryview(texts.raw)
        rows = np.searchsorted(texts.bounds, starts, "right") - 1
        digests = [
            xxhash.xxh3_128_digest(view[start : start + window.length])
            for start in starts.tolist()
        ]
        high, low = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2).T
        return {
            **take_keys(batch, rows),
            "start": starts - texts.bounds[rows],
            "high": high,
            "low": low,
        }

    candidates_df = join_findings(
        docs, ranges_df.filter("size(unsure) > 0").drop("repeated"), "found", "inner"
    )
    windows_df = map_slices(
        candidates_df, hash_windows, f"{KEY_SCHEMA}, start int, high long, low long"
    )
    counts_df = aggregate_by(
        windows_df,
        "high",
        "low",
        n="count(*)",
        **{c: f"min({c})" for c in (*KEY_COLUMNS, "start")},
    )
    return aggregate_by(
        counts_df.filter("n = 1"), *KEY_COLUMNS, single="collect_list(start)"
    )


def _outer_join_by_document(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Full outer join two DataFrames that each have one row per document."""
    union_df = left_df.unionByName(right_df, allowMissingColumns=True)
    return aggregate_by(
        union_df,
        *KEY_COLUMNS,
        **{
            name: f"any_value({name}, true)"
            for name in union_df.columns
            if name not in KEY_COLUMNS
        },
    )


def _find_repeats(
    texts_df: DataFrame, window: _WindowSizes, merge_symbols: int, output_col: str
) -> DataFrame:
    """Return a struct ``output_col`` per document with repeats, for :func:`_get_repeated_ranges`."""
    anchors_df = store(_find_shared_anchors(texts_df, window, merge_symbols))
    ranges_df = store(
        _merge_shards(_transform_shards(texts_df, anchors_df, window), window)
    )
    unique_windows_df = store(_find_unique_windows(texts_df, ranges_df, window))
    return _outer_join_by_document(ranges_df, unique_windows_df).selectExpr(
        *KEY_COLUMNS, f"struct(repeated, unsure, single) AS {output_col}"
    )


def _get_repeated_ranges(
    bounds: np.ndarray, findings: pa.Array, window: _WindowSizes
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of ranges covering all repeated windows. Ranges may overlap."""
    starts, ends, _ = _flatten_ranges(bounds, findings, "repeated")
    unique_starts, rows = flatten_list_array(pc.struct_field(findings, "single"))
    unique_starts = bounds[rows] + unique_starts.to_numpy()
    duplicate_starts = np.setdiff1d(
        _get_candidate_starts(bounds, findings, window),
        unique_starts,
        assume_unique=True,
    )
    return np.append(starts, duplicate_starts), np.append(
        ends, duplicate_starts + window.length
    )


def _get_passage_spans(texts: Texts, findings: pa.Array, window: _WindowSizes) -> Spans:
    """Return the byte range of each maximal run of words covered by repeated passages."""
    words = texts.runs(NOT_SPACE)
    starts, ends = _merge_intervals(
        *_get_repeated_ranges(_WORD_BYTES * words.bounds, findings, window)
    )
    # Hashes of different words may share a prefix or suffix, so count only fully covered hashes.
    word_indices = expand_ranges(-(-starts // _WORD_BYTES), ends // _WORD_BYTES)
    is_run_start = mark_run_starts(
        word_indices - np.arange(len(word_indices)), words.owners[word_indices]
    )
    return texts.spans(
        words.starts[word_indices[is_run_start]],
        words.ends[word_indices[np.roll(is_run_start, -1)]],
    )


def remove_repeats(
    docs: DataFrame,
    length: int = 400,
    merge_symbols: int = 16_384,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte of ``text`` covered by a repeated substring of ``length`` bytes.

    All occurrences are removed, within or across documents, overlapping or not; no substring spans
    documents. An anchor is salted when its shards total more than ``merge_symbols`` phrases.

    Adds ``n_bytes``, ``n_removed``, ``removed`` (the maximal removed byte ranges) and
    ``kept_bytes``, which is binary because a range may end inside a character. Existing columns
    with those names are replaced, and others pass through.

    Byte matching misses a copied passage if its words are short or spaced differently. With
    ``passage_words``, a second pass finds every repeated sequence of that many words, ignoring
    differences in ASCII whitespace. It removes nothing, and adds ``shared`` (the byte ranges of
    the maximal runs of such words) and ``n_shared`` (their total length).

    Returns one row per input row. Null text is treated as empty, and long texts are not truncated.
    IDs do not affect matching and may be null: a duplicate row counts as another occurrence.
    """
    if length < 48:
        raise ValueError("length must be at least 48 bytes")
    if passage_words is not None and passage_words < 6:
        raise ValueError("passage_words must be at least 6")
    window = _WindowSizes(length)
    texts_df = select_keyed_text(docs).filter(f"octet_length(text) >= {length}")
    findings_df = _find_repeats(texts_df, window, merge_symbols, "strings")
    schema = f"n_bytes long, n_removed long, removed {SPANS_TYPE}, kept_bytes binary"
    passage_window = (
        _WindowSizes(_WORD_BYTES * passage_words, of_words=True)
        if passage_words
        else None
    )
    if passage_window:
        texts_df = select_keyed_text(docs).filter(
            f"octet_length(text) >= {2 * passage_words - 1}"
        )
        findings_df = _outer_join_by_document(
            findings_df,
            _find_repeats(texts_df, passage_window, merge_symbols, "passages"),
        )
        schema += f", n_shared long, shared {SPANS_TYPE}"

    def deduplicate_batch(column, findings):
        texts = Texts.of(column)
        removed_spans = texts.union(
            *_get_repeated_ranges(
                texts.bounds, pc.struct_field(findings, "strings"), window
            )
        )
        columns = {
            "n_bytes": texts.sizes,
            "n_removed": removed_spans.covered,
            "removed": texts.listed(removed_spans),
            "kept_bytes": texts.without(removed_spans),
        }
        if passage_window:
            shared_spans = _get_passage_spans(
                texts, pc.struct_field(findings, "passages"), passage_window
            )
            columns |= {
                "n_shared": shared_spans.covered,
                "shared": texts.listed(shared_spans),
            }
        return columns

    return annotate(docs, deduplicate_batch, schema, findings=findings_df)
