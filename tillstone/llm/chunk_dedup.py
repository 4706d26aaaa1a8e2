"""Substring deduplication by content-defined chunking, keeping each passage's first occurrence."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tillstone.llm import gear
from tillstone.llm.arrays import (
    Spans,
    Texts,
    mark_run_starts,
    mix64,
    flatten_list_array,
)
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
from tillstone.operators.relational import with_columns, join_summary, aggregate_by

_MAX_DOC_ID = 2**63 - 1


def remove_repeated_chunks(
    docs: DataFrame, spacing: int = 64, min_run: int = 100
) -> DataFrame:
    """Remove passages that occur earlier in the same ``text`` or under a lower ``doc_id``.

    A gear hash determines chunk boundaries, so insertions elsewhere do not affect them. A chunk is
    a duplicate if its 64-bit digest occurred earlier. Only duplicate runs of at least ``min_run``
    bytes are removed, which preserves common phrases and makes a chance hash collision harmless.
    A copied passage of at least ``min_run + 2 * spacing + 14`` bytes is always detected.

    Adds ``n_bytes`` and ``n_chunks`` of the input, ``n_shared`` (bytes in runs shared with another
    document, regardless of which retains them), ``n_removed`` and ``removed`` (byte ranges of the
    input). Existing columns with those names are replaced, and others pass through.

    Returns one row per input row. Null and empty texts are unchanged, and long texts are not
    truncated. Rows with the same id, including duplicate rows, are not deduplicated against each
    other. Null ids are treated as a single id that sorts last.
    """
    if not 4 <= spacing <= 1 << 14:
        raise ValueError("spacing must be between 4 and 16384 bytes")

    def remove_duplicates(column, findings):
        texts = Texts.of(column)
        chunks, _, first_indices = _hash_chunks(texts, spacing)

        def build_chunk_mask(field):
            chunk_indices, rows = flatten_list_array(
                findings.flatten()[findings.type.get_field_index(field)]
            )
            mask = np.zeros(len(first_indices), np.bool_)
            mask[chunks.bounds[rows] + chunk_indices.to_numpy()] = True
            return mask[first_indices]

        def find_long_runs(mask):
            runs = texts.union(chunks.starts[mask], chunks.ends[mask])
            is_long = runs.ends - runs.starts >= min_run
            return texts.spans(runs.starts[is_long], runs.ends[is_long])

        removed = find_long_runs(
            build_chunk_mask("foreign")
            | (first_indices != np.arange(len(first_indices)))
        )
        deduplicated = zip(texts.without(removed), column.is_valid().to_pylist())
        return {
            "text": [
                text.decode(errors="replace") if is_valid else None
                for text, is_valid in deduplicated
            ],
            "n_bytes": texts.sizes,
            "n_chunks": chunks.counts,
            "n_shared": find_long_runs(build_chunk_mask("shared")).covered,
            "n_removed": removed.covered,
            "removed": texts.listed(removed),
        }

    schema = f"text string, n_bytes long, n_chunks long, n_shared long, n_removed long, removed {SPANS_TYPE}"
    return annotate(
        docs,
        remove_duplicates,
        schema,
        findings=store(_find_shared_chunks(docs, spacing)),
    )


def _hash_chunks(texts: Texts, spacing: int) -> tuple[Spans, np.ndarray, np.ndarray]:
    """Return the chunks, their digests and the index of each one's first occurrence in its text."""
    chunks = gear.chunks(texts, spacing)
    digests = texts.hashes(chunks)
    keys = digests + mix64(chunks.owners)
    order = np.argsort(keys)
    is_start = mark_run_starts(keys[order])
    first_indices = np.empty_like(order)
    first_indices[order] = np.minimum.reduceat(order, np.flatnonzero(is_start))[
        np.cumsum(is_start) - 1
    ]
    return chunks, digests, first_indices


def _find_shared_chunks(docs: DataFrame, spacing: int) -> DataFrame:
    """Return each document's shared chunk indices, and the subset also found under a lower id.

    The texts are chunked twice, which is cheaper than materializing a row for every chunk.
    """

    def extract_distinct_chunks(batch):
        chunks, digests, first_indices = _hash_chunks(Texts.of(batch["text"]), spacing)
        distinct_indices = np.flatnonzero(
            first_indices == np.arange(len(first_indices))
        )
        rows = chunks.owners[distinct_indices]
        chunk_indices = distinct_indices - chunks.bounds[rows]
        return {
            **take_keys(batch, rows),
            "number": chunk_indices,
            "digest": digests[distinct_indices].view(np.int64),
        }

    chunks_df = map_slices(
        select_keyed_text(docs),
        extract_distinct_chunks,
        f"{KEY_SCHEMA}, number int, digest long",
    )
    rank_expr = f"coalesce(doc_id, {_MAX_DOC_ID})"
    id_range_df = aggregate_by(
        chunks_df, "digest", owner=f"min({rank_expr})", latest=f"max({rank_expr})"
    )
    shared_df = join_summary(
        chunks_df,
        id_range_df.filter("owner < latest").drop("latest"),
        ["digest"],
        "inner",
    )
    return aggregate_by(
        with_columns(shared_df, is_foreign=f"owner < {rank_expr}"),
        *KEY_COLUMNS,
        shared="collect_set(number)",
        foreign="collect_set(IF(is_foreign, number, NULL))",
    )
