"""Perplexity-based quality classifier, trained on trusted text, with per-language quantile cutoffs.

The model is never collected or explicitly broadcast. Distinct texts are hash-partitioned into
blocks of bounded size. Each block emits the distinct n-grams it needs, these are joined with the
count table partition by partition, and each block scores its texts using the joined counts. A
frequent n-gram therefore costs one row per block, not one per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from tillstone.llm import kneser_ney, quantile_sketch
from tillstone.llm.arrays import Texts
from tillstone.llm.corpus import (
    arrow_schema,
    select_keyed_text,
    map_partitions,
    iter_slices,
    store,
)
from tillstone.operators.relational import with_columns, aggregate_by

_SCORES_SCHEMA = "language string, text_hash long, perplexity double"


class TextBlocks:
    """Deduplicated, compressed corpus texts, partitioned into single-language blocks."""

    def __init__(self, docs: DataFrame, block_bytes: int = 16 << 20):
        docs = with_columns(
            select_keyed_text(docs, "lang"), language="coalesce(lang, 'und')"
        ).drop("lang")
        self._sizes = store(
            with_columns(docs, n_bytes="bigint(nvl(octet_length(text), 0))").drop(
                "text"
            )
        )
        num_blocks_expr = f"sum(n_bytes) DIV {block_bytes} + 1"
        self._needed = store(
            aggregate_by(self._sizes, "language", blocks=num_blocks_expr)
        )
        schema = "block long, language string, text_hash long, packed binary"
        packed_df = map_partitions(
            self._dealt(docs.filter("text != ''")), _pack_texts, schema
        )
        distinct_df = packed_df.repartition("block").dropDuplicates(
            ["block", "text_hash"]
        )
        self._blocks = distinct_df.groupBy("block")

    def _dealt(self, df: DataFrame) -> DataFrame:
        block_expr = "xxhash64(language, pmod(text_hash, blocks))"
        return with_columns(df.join(self._needed, "language"), block=block_expr)

    def train(self, trusted_docs: DataFrame, order: int) -> DataFrame:
        """Train an n-gram model on the distinct texts whose ``doc_id`` is in ``trusted_docs``."""

        def count_block_ngrams(block: pa.Table, trusted_keys: pa.Table) -> pa.Table:
            trusted_rows = block.filter(
                pc.is_in(block["text_hash"], trusted_keys["text_hash"])
            )
            return kneser_ney.count_ngrams(_unpack_texts(trusted_rows), order)

        trusted_keys = self._dealt(
            self._sizes.join(trusted_docs.select("doc_id"), "doc_id", "left_semi")
        )
        trusted_keys = (
            trusted_keys.select("block", "text_hash").distinct().groupBy("block")
        )
        partial_counts = self._blocks.cogroup(trusted_keys).applyInArrow(
            count_block_ngrams, kneser_ney.COUNTS_SCHEMA
        )
        return kneser_ney.estimate_model(partial_counts, order)

    def perplexities(self, model: DataFrame, order: int) -> DataFrame:
        """Return each document's ``language``, ``n_bytes`` and ``perplexity`` under ``model``."""
        scores_schema = arrow_schema(_SCORES_SCHEMA)

        def list_required_ngrams(key: tuple, block: pa.Table) -> pa.Table:
            ngrams = kneser_ney.get_required_keys(_unpack_texts(block), order)
            return pa.table({"block": pa.repeat(key[0], len(ngrams)), "gram": ngrams})

        def score_block(block: pa.Table, counts: pa.Table) -> pa.Table:
            scores = map(
                kneser_ney.PartialModel(counts, order).perplexities,
                _unpack_texts(block),
            )
            scores = pa.chunked_array(scores, pa.float64())
            return pa.table(
                [block["language"], block["text_hash"], scores], schema=scores_schema
            )

        required_ngrams = self._blocks.applyInArrow(
            list_required_ngrams, "block long, gram long"
        )
        float_casts = (
            f"float({name}) AS {name}" for name in ("mass", "total", "reserve")
        )
        counts = required_ngrams.join(
            model.selectExpr("gram", *float_casts), "gram"
        ).groupBy("block")
        scores = store(
            self._blocks.cogroup(counts).applyInArrow(score_block, _SCORES_SCHEMA)
        )
        return self._sizes.join(scores, ["language", "text_hash"], "left")


def _pack_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Deduplicate a partition's texts by block and text hash, then compress them."""
    seen = set()
    for batch in batches:
        keys = zip(batch["block"].to_pylist(), batch["text_hash"].to_pylist())
        unseen_rows = {
            key: row_idx for row_idx, key in enumerate(keys) if key not in seen
        }
        seen.update(unseen_rows)
        batch = batch.take(np.array(list(unseen_rows.values()), np.int64))
        key_columns = {name: batch[name] for name in ("block", "language", "text_hash")}
        yield {**key_columns, "packed": Texts.of(batch["text"]).packed()}


def _unpack_texts(block: pa.Table) -> Iterator[Texts]:
    return (
        Texts.unpack(batch["packed"])
        for batch in iter_slices(block.to_batches(), 1 << 20)
    )


def score_by_perplexity(
    docs: DataFrame,
    trusted_docs: DataFrame,
    order: int = 5,
    head: float = 1 / 3,
    tail: float = 2 / 3,
    threshold_multiplier: float = 1.5,
) -> DataFrame:
    """Train on ``trusted_docs``, score every document, and rank it within its ``lang``.

    ``trusted_docs`` needs either a ``text`` column, which takes precedence, or a ``doc_id`` column
    that references ``docs``.

    ``tier`` is ``head`` up to the language's ``head`` quantile of perplexity, ``middle`` up to its
    ``tail`` quantile and ``tail`` above that. ``kept`` is true if perplexity is at most
    ``threshold``, the tail quantile times ``threshold_multiplier``. A multiplier of 1 always drops
    the tail; the default drops only clear outliers for the language. Pass the result to
    :func:`tillstone.llm.corpus.drop_rejected` to filter the documents.

    Returns one row per input row; other columns are ignored. A null or empty text has no
    perplexity or tier and is rejected; long texts are scored without truncation. Duplicate texts
    within a language get the same score and count once in its quantiles. A null or missing ``lang``
    defaults to ``und``. With no trusted text, every perplexity is 256 and every text is kept.
    """
    blocks = TextBlocks(docs)
    train_fn = kneser_ney.train if "text" in trusted_docs.columns else blocks.train
    scored_df = store(blocks.perplexities(train_fn(trusted_docs, order), order))
    distinct_df = scored_df.select("language", "text_hash", "perplexity").distinct()
    sketches = quantile_sketch.build_sketches(distinct_df, "perplexity", "language")
    cutoffs = store(
        quantile_sketch.estimate_quantiles(sketches, "language", head=head, tail=tail)
    )
    return scored_df.join(cutoffs, "language", "left").select(
        *("doc_id", "text_hash", "language", "n_bytes", "perplexity"),
        (col("tail") * threshold_multiplier).alias("threshold"),
        expr(
            """CASE WHEN perplexity <= head THEN 'head' WHEN perplexity <= tail THEN 'middle'
            WHEN perplexity > tail THEN 'tail' END AS tier"""
        ),
        coalesce(
            col("perplexity") <= col("tail") * threshold_multiplier, lit(False)
        ).alias("kept"),
    )
