"""Near-duplicate detection using tensored MinHash LSH and exact Jaccard verification.

Documents with identical shingle sets are first collapsed into one *node*. Nodes that share an LSH
bucket are candidates, but a bucket is never expanded into all pairs. Instead, each member is
compared with the most central one, the *leader*, which connects most of a cluster at linear cost.

A member outside its leader's connected component is *unmatched* (the ``stray`` column). Every
candidate edge that could still change the components has an unmatched endpoint, and prefix
filtering finds all such edges exactly.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, row_number, struct, xxhash64

from tillstone.llm.arrays import Texts, to_list_array, offsets, owners
from tillstone.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    document_key,
    select_keyed_text,
    map_partitions,
    map_slices,
    store,
    materialize_with_count,
    unique_column_name,
)
from tillstone.llm.minhash import TensoredBands, shingle_sets, explode_bucket_keys
from tillstone.operators.components import connected_components
from tillstone.operators.relational import with_columns, join_summary, aggregate_by

# Graphs with up to this many edges use single-task union-find instead of several distributed passes.
LINKS_IN_ONE_TASK = 500_000

# Sort key for choosing the canonical document: by id with nulls last, then by text hash.
_PRECEDENCE = "struct(doc_id IS NULL AS unnamed, doc_id, text_hash)"


@dataclass(frozen=True)
class Similarity:
    """Shingle size and minimum Jaccard similarity (``percent``) for two documents to match."""

    words_per_shingle: int = 5
    percent: int = 80

    def __post_init__(self):
        if self.words_per_shingle < 1 or not 1 <= self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and percent must be from 1 to 100"
            )

    def sets(self, column) -> list[np.ndarray]:
        return shingle_sets(Texts.of(column), self.words_per_shingle)

    def reached(self, overlap: str, size: str, other_size: str) -> str:
        """Return a SQL predicate for the Jaccard threshold, given two sets' overlap and sizes."""
        return (
            f"100 * {overlap} >= {self.percent} * ({size} + {other_size} - {overlap})"
        )


def _compute_signatures(docs: DataFrame, similarity: Similarity) -> DataFrame:
    bands = TensoredBands.for_similarity(similarity.percent / 100)

    def compute_batch_signatures(batch):
        sets = similarity.sets(batch["text"])
        sizes = np.array([len(shingles) for shingles in sets])
        half_keys = bands.half_keys([shingles for shingles in sets if len(shingles)])
        return {
            "size": sizes,
            "digest": [
                xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets
            ],
            "halves": to_list_array(
                half_keys.ravel(), offsets((sizes > 0) * bands.halves)
            ),
        }

    return map_slices(
        docs,
        compute_batch_signatures,
        f"{KEY_SCHEMA}, size long, digest binary, halves array<long>",
    )


def _filter_shared_half_keys(nodes: DataFrame) -> DataFrame:
    """Filter ``halves`` to keys shared between nodes, since only those can produce a shared bucket.

    A node's ``centrality`` is the total frequency of its shared half keys.
    """
    half_keys = nodes.selectExpr("node", "explode(halves) AS half")
    key_counts = aggregate_by(half_keys, "half", holders="count(*)").filter(
        "holders > 1"
    )
    shared_keys = join_summary(half_keys, key_counts, ["half"], "inner")
    candidate_nodes = aggregate_by(
        shared_keys,
        "node",
        centrality="sum(holders)",
        halves="sort_array(collect_list(half))",
    )
    return candidate_nodes.filter("size(halves) > 1")


def _pair_with_bucket_leaders(candidate_nodes: DataFrame) -> DataFrame:
    """Pair each node ``a`` with the leader ``b`` of each of its buckets."""
    members = explode_bucket_keys(candidate_nodes)
    buckets = aggregate_by(
        members, "bucket", n="count(*)", b="max(struct(centrality, node)).node"
    )
    with_leaders = join_summary(members, buckets.filter("n > 1"), ["bucket"], "inner")
    return with_leaders.filter("node != b").selectExpr("node AS a", "b").distinct()


def _get_node_texts(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return one representative ``text`` for each ``node``."""
    unique_docs = docs.select(struct(*KEY_COLUMNS).alias("key"), "text").dropDuplicates(
        ["key"]
    )
    node_keys = nodes.selectExpr("struct(first.doc_id, first.text_hash) AS key", "node")
    return node_keys.join(unique_docs, "key").drop("key")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the node pairs (``a``, ``b``) whose exact Jaccard similarity meets the threshold."""

    def compare_sets(batch):
        set_pairs = list(
            zip(similarity.sets(batch["text_a"]), similarity.sets(batch["text_b"]))
        )
        return {
            "common": [
                len(np.intersect1d(a, b, assume_unique=True)) for a, b in set_pairs
            ],
            "size_a": [len(a) for a, _ in set_pairs],
            "size_b": [len(b) for _, b in set_pairs],
        }

    text_pairs = pairs.join(texts.toDF("a", "text_a"), "a").join(
        texts.toDF("b", "text_b"), "b"
    )
    overlaps = map_slices(
        text_pairs,
        compare_sets,
        "a long, b long, common long, size_a long, size_b long",
    )
    return overlaps.filter(similarity.reached("common", "size_a", "size_b")).select(
        "a", "b"
    )


def _find_roots(edges: DataFrame, num_edges: int) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the lowest node in its connected component."""
    if num_edges > LINKS_IN_ONE_TASK:
        return connected_components(edges)

    def union_find(batches):
        pairs = [
            np.zeros((2, 0), np.int64),
            *(np.array(batch.columns) for batch in batches),
        ]
        nodes, endpoints = np.unique(np.concatenate(pairs, axis=1), return_inverse=True)
        (a, b), root = endpoints.reshape(2, -1), np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root[root] != root).any():
                root = root[root]
        yield {"node": nodes, "root": nodes[root]}

    roots = map_partitions(edges.coalesce(1), union_find, "node long, root long")
    return store(roots.filter("node != root"))


def _with_root(
    df: DataFrame, roots: DataFrame, node_col: str, root_col: str
) -> DataFrame:
    joined = df.join(roots.toDF(node_col, root_col), node_col, "left")
    return with_columns(joined, **{root_col: f"coalesce({root_col}, {node_col})"})


def _find_unresolved_groups(pairs: DataFrame, roots: DataFrame) -> DataFrame:
    """Return leaders that have an unmatched member, and all their members, each with its ``root``."""
    with_roots = _with_root(
        _with_root(pairs, roots, "a", "root_a"), roots, "b", "root_b"
    )
    unresolved_leaders = with_roots.filter("root_a != root_b").select("b")
    endpoints = with_roots.join(unresolved_leaders, "b", "left_semi").selectExpr(
        "stack(2, a, root_a, root_a != root_b, b, root_b, false) AS (node, root, stray)"
    )
    return aggregate_by(endpoints, "node", root="min(root)", stray="any(stray)")


def _pair_unmatched_nodes(unresolved: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each unmatched node ``a`` with every possible match ``b`` in another component.

    Uses prefix filtering with shingles ordered rarest first. A pair's overlap cannot exceed the
    number of shingles either node has ``left`` from their rarest common shingle onward, so nodes are
    joined only on their rarest few. This prunes heavily edited copies and texts that share only
    boilerplate.
    """

    def explode_shingles(batch):
        sets = similarity.sets(batch["text"])
        sizes = np.array([len(shingles) for shingles in sets])
        node_columns = {
            name: batch[name].take(owners(sizes)) for name in ("node", "root", "stray")
        }
        return {
            **node_columns,
            "size": sizes.repeat(sizes),
            "shingle": np.concatenate(sets).view(np.int64),
        }

    schema = "node long, root long, stray boolean, size long, shingle long"
    shingles = map_slices(unresolved, explode_shingles, schema)
    shingle_stats = aggregate_by(
        shingles,
        "shingle",
        holders="count(*)",
        smallest="min(size)",
        mixed="min(root) < max(root)",
    )
    cross_component = join_summary(
        shingles, shingle_stats.filter("mixed"), ["shingle"], "inner"
    )
    remaining_expr = (
        "bigint(row_number() OVER (PARTITION BY node ORDER BY holders DESC, shingle))"
    )
    in_prefix = similarity.reached("left", "size", "greatest(left, smallest)")
    prefixes = store(
        with_columns(cross_component, left=remaining_expr).filter(in_prefix)
    )
    other_prefixes = prefixes.selectExpr(
        "shingle", "node AS b", "struct(root, size, left) AS other"
    )
    can_match = similarity.reached("least(left, other.left)", "size", "other.size")
    candidates = prefixes.join(other_prefixes, "shingle").filter(
        f"stray AND root != other.root AND {can_match}"
    )
    return candidates.selectExpr("node AS a", "b").distinct()


def _find_connected_components(
    docs: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    candidate_nodes = store(_filter_shared_half_keys(nodes))
    pairs = store(_pair_with_bucket_leaders(candidate_nodes))
    texts = store(
        _get_node_texts(docs, nodes.join(candidate_nodes, "node", "left_semi"))
    )
    edges, num_edges = materialize_with_count(_verify_pairs(pairs, texts, similarity))
    roots = _find_roots(edges, num_edges)
    unresolved, num_unresolved = materialize_with_count(
        _find_unresolved_groups(pairs, roots).join(texts, "node")
    )
    if not num_unresolved:
        return roots
    edges, num_new_edges = materialize_with_count(
        _verify_pairs(_pair_unmatched_nodes(unresolved, similarity), texts, similarity)
    )
    return (
        _find_roots(edges.union(roots), num_edges + num_new_edges)
        if num_new_edges
        else roots
    )


def near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each document's ``n_shingles`` and ``component_id``, the lowest id in its component.

    ``kept`` flags the document with that id. Every match is verified on the full shingle sets. The
    false negative rate is one in a million for pairs at the threshold, and lower above it.

    Returns one row per input row, and other columns are ignored. Null texts and texts with no words
    never match; long texts are not truncated. Duplicate rows get identical results. Null ids sort
    last, so ``component_id`` is null only if every id in the component is null. If different texts
    share a component's lowest id, only one of them is ``kept``.
    """
    docs = select_keyed_text(docs)
    signatures = store(_compute_signatures(docs, similarity))
    nodes = aggregate_by(
        signatures.filter("size > 0"),
        "digest",
        first=f"min({_PRECEDENCE})",
        size="any_value(size)",
        halves="any_value(halves)",
    )
    nodes = store(with_columns(nodes, node="monotonically_increasing_id()"))
    clustered = _with_root(
        nodes, _find_connected_components(docs, nodes, similarity), "node", "root"
    )
    clustered = join_summary(
        clustered, aggregate_by(clustered, "root", winner="min(first)"), ["root"]
    )
    return signatures.join(
        clustered.select("digest", "winner"), "digest", "left"
    ).selectExpr(
        "doc_id",
        "text_hash",
        "size AS n_shingles",
        "coalesce(winner.doc_id, doc_id) AS component_id",
        f"winner IS NULL OR winner = {_PRECEDENCE} AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep one document per near-duplicate cluster, preserving all columns.

    Rows with the same id and text are deduplicated deterministically.
    """
    key_col = unique_column_name(docs)
    row_number_col = f"{key_col}place"
    window = Window.partitionBy(key_col).orderBy(xxhash64(struct("*").cast("string")))
    numbered = docs.withColumn(key_col, document_key()).withColumn(
        row_number_col, row_number().over(window)
    )
    canonical_keys = store(
        near_duplicates(docs, similarity)
        .filter("kept")
        .select(struct(*KEY_COLUMNS).alias(key_col))
    )
    return (
        numbered.filter(col(row_number_col) == 1)
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col, row_number_col)
    )
