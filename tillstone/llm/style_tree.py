"""Main-text extraction with a site style tree (Yi, Liu and Li, 2003).

The pages of a host are merged into one tree, in which elements with the same path share a node.
Template markup and text are constant across pages while articles vary, so a node's importance is
based on the entropy of its *presentation* (the sequence of its children) and its *content*.

The tree is a table with one row per node, built by two aggregations with map-side combining. Each
page is then joined to only its own nodes, so no task has to hold an entire host in memory.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from tillstone.llm import markup
from tillstone.llm.addresses import extract_host
from tillstone.llm.arrays import Texts, to_list_array, offsets
from tillstone.llm.corpus import map_slices, store
from tillstone.llm.markup import Block, Page
from tillstone.operators.relational import with_columns, join_summary, aggregate_by

# Smoothing term added to the page count when scaling entropies, to discount small samples.
PRIOR_PAGES = 3
# The fraction of an element's importance that comes from its text and descendants.
ATTENUATION = 0.9
# Minimum information score, relative to the main container, for a container to join the article.
SIGNIFICANT_SHARE = 0.2
# Minimum importance for an h1 in the page header to count as the headline, not the site title.
HEADLINE_IMPORTANCE = 0.8

# Body text elements. Their position among siblings is not significant.
_PROSE_TAGS = markup.HEADING_TAGS | frozenset(
    "blockquote dd dl dt figcaption figure li ol p pre ul".split()
)


class Node(NamedTuple):
    """Per-host statistics for one path: two importance scores, mean length and link density."""

    presentation: float
    content: float
    chars: float
    link_share: float


def _hash_text(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _hash_element_paths(page: Page, host: str | None) -> list[int]:
    """Return each element's node ID: a hash of the host and its path's signatures and positions."""
    paths = [_hash_text(host or "")]
    sibling_counts = Counter()
    for element in page.elements[1:]:
        sibling_counts[element.parent, element.look] += element.tag not in _PROSE_TAGS
        paths.append(
            _hash_text(
                f"{element.look} {sibling_counts[element.parent, element.look]}",
                paths[element.parent],
            )
        )
    return paths


def _extract_observations(page: Page, host: str) -> list[tuple[int, int, int, int]]:
    """Return ``(node, feature, chars, linked)`` per distinct text and per style (with 0 chars)."""
    paths = _hash_element_paths(page, host)
    children = defaultdict(list)
    for element in page.elements[1:]:
        children[paths[element.parent]].append(element.look)
    styles = {
        node: "|".join(signature for signature, _ in groupby(children[node]))
        for node in set(paths)
    }
    texts = {
        (paths[b.element], _hash_text(b.text)): (len(b.text), b.linked)
        for b in page.blocks
    }
    return [
        *((node, _hash_text(style), 0, 0) for node, style in styles.items()),
        *(feature + sizes for feature, sizes in texts.items()),
    ]


def _prepare_pages(pages: DataFrame) -> DataFrame:
    typed_df = pages.selectExpr(
        "bigint(page_id) AS page_id", "string(url) AS url", "string(html) AS html"
    )
    return with_columns(
        with_columns(typed_df, host=extract_host("url")),
        page="struct(page_id, xxhash64(host, html) AS digest)",
    )


def observe(pages: DataFrame) -> DataFrame:
    """Return the node observations (``seen``) and ``fingerprint`` of each page that has a host."""
    fields = ["node", "feature", "chars", "linked"]

    def extract_batch_observations(batch):
        observations, fingerprints = [], []
        for html, host in zip(Texts.of(batch["html"]), batch["host"].to_pylist()):
            page = markup.parse_html(html.decode(errors="replace"))
            boilerplate_hints = markup.find_boilerplate_hints(page)
            body = (
                block.text
                for block in page.blocks
                if not boilerplate_hints[block.element]
            )
            fingerprints.append(_hash_text("\n".join(body), _hash_text(host)))
            observations.append(_extract_observations(page, host))
        columns = np.array([row for rows in observations for row in rows], np.int64).T
        structs = pa.StructArray.from_arrays(list(columns), fields)
        return {
            "fingerprint": fingerprints,
            "seen": to_list_array(structs, offsets(list(map(len, observations)))),
        }

    fields_ddl = ", ".join(f"{name}: long" for name in fields)
    schema = f"page struct<page_id: long, digest: long>, fingerprint long, seen array<struct<{fields_ddl}>>"
    return map_slices(
        _prepare_pages(pages).filter("host IS NOT NULL"),
        extract_batch_observations,
        schema,
    )


def build_style_tree(observations_df: DataFrame) -> DataFrame:
    """Compute a :class:`Node` for every path found in at least two distinct pages of a host.

    A text found in ``k`` of a node's ``m`` pages has entropy ``log_m k``, and the content
    importance is one minus the mean entropy. The presentation importance is the base-``m`` entropy
    of the node's styles. Pages are deduplicated first, or a copied article would look constant.
    """
    deduplicated_df = aggregate_by(
        observations_df, "fingerprint", seen="min_by(seen, page)"
    ).selectExpr("inline(seen)")
    features_df = aggregate_by(
        with_columns(deduplicated_df, is_style="chars = 0"),
        *("node", "is_style", "feature"),
        k="count(*)",
        chars="sum(chars)",
        linked="sum(linked)",
    )
    nodes_df = aggregate_by(
        features_df,
        "node",
        m="sum(IF(is_style, k, 0))",
        style_logs="sum(IF(is_style, k * ln(k), 0))",
        text_logs="avg(IF(is_style, NULL, ln(k)))",
        chars="sum(chars)",
        linked="sum(linked)",
    )
    return nodes_df.filter("m > 1").selectExpr(
        "node",
        f"float(1 - style_logs / m / ln(m + {PRIOR_PAGES})) AS presentation",
        f"float(1 - coalesce(text_logs, 0) / ln(m + {PRIOR_PAGES})) AS content",
        "float(chars / m) AS chars",
        "float(coalesce(try_divide(linked, chars), 0)) AS link_share",
    )


class _ScoredPage:
    """A page whose elements are scored with the site-wide importance of their nodes."""

    def __init__(self, page: Page, host: str | None, tree: dict[int, Node]):
        self.page = page
        self.declared = markup.find_boilerplate_hints(page)
        paths = _hash_element_paths(page, host)
        self.chars = [0] * len(page.elements)
        node_chars, link_chars = Counter(), Counter()
        for block in page.blocks:
            if not self.declared[block.element]:
                self.chars[block.element] += len(block.text)
                node_chars[paths[block.element]] += len(block.text)
                link_chars[paths[block.element]] += block.linked
        self.nodes = [
            tree.get(p)
            or Node(1, 1, node_chars[p], link_chars[p] / (node_chars[p] or 1))
            for p in paths
        ]
        self.headlines = {
            idx
            for idx, (element, path) in enumerate(zip(page.elements, paths))
            if element.tag == "h1" and self._is_headline(idx, tree.get(path))
        }
        # Penalise link density: link lists also vary across pages, but they are navigation.
        self.content = [
            node.content
            * (1 if element.tag in markup.HEADING_TAGS else 1 - node.link_share)
            for node, element in zip(self.nodes, page.elements)
        ]
        self.information = [
            chars and node.chars * content * chars / node_chars[path]
            for chars, node, content, path in zip(
                self.chars, self.nodes, self.content, paths
            )
        ]

    def _is_headline(self, idx: int, node: Node | None) -> bool:
        if self.declared[idx] == "header":
            return node is not None and node.content >= HEADLINE_IMPORTANCE
        parent = self.page.elements[self.page.elements[idx].parent]
        return parent.tag == "article" and not self.declared[idx]

    def importances(self) -> list[float]:
        """Blend each element's presentation score with the length-weighted score of its subtree."""
        elements = self.page.elements
        chars = list(self.chars)
        weighted_sums = [size * content for size, content in zip(chars, self.content)]
        child_counts = Counter(element.parent for element in elements)
        scores = [0.0] * len(elements)
        for idx in reversed(range(len(elements))):
            subtree_score = weighted_sums[idx] / (chars[idx] or 1)
            weight = ATTENUATION if child_counts[idx] > 1 else 1
            scores[idx] = (
                weight * subtree_score + (1 - weight) * self.nodes[idx].presentation
            )
            if idx:
                chars[elements[idx].parent] += chars[idx]
                weighted_sums[elements[idx].parent] += chars[idx] * scores[idx]
        return scores

    def carried(self, threshold: float) -> Counter:
        """Sum the site-level information scores of each container's body text."""
        containers, container_scores = [], Counter()
        for idx, element in enumerate(self.page.elements):
            containers.append(
                containers[element.parent] if element.tag in _PROSE_TAGS else idx
            )
            if self.chars[idx] and self.content[idx] >= threshold:
                container_scores[containers[idx]] += self.information[idx]
        return container_scores

    def important_blocks(self, main_path: list[int], threshold: float) -> list[Block]:
        """Return the blocks left after pruning low-importance subtrees off ``main_path``.

        Subheadings and table headers repeat across articles, so they are not pruned individually.
        """
        elements = self.page.elements
        on_main_path = set(main_path)
        tables = {i for i, element in enumerate(elements) if element.tag == "table"}
        in_table = _mark_descendants(self.page, tables - on_main_path)
        keep_mask = [True]
        for idx, importance in enumerate(self.importances()[1:], 1):
            parent = elements[idx].parent
            is_subheading = (
                parent == main_path[0] and elements[idx].tag in markup.HEADING_TAGS
            )
            is_eligible = (
                importance >= threshold
                or idx in on_main_path
                or is_subheading
                or in_table[parent]
            )
            keep_mask.append(
                keep_mask[parent] and is_eligible and not self.declared[idx]
            )
        for idx in main_path:
            keep_mask[idx] = self.content[idx] >= threshold
        return [
            b
            for b in self.page.blocks
            if keep_mask[b.element] or b.element in self.headlines
        ]


def _mark_descendants(page: Page, roots: set[int]) -> list[bool]:
    in_subtree = [0 in roots]
    for idx, element in enumerate(page.elements[1:], 1):
        in_subtree.append(in_subtree[element.parent] or idx in roots)
    return in_subtree


def _find_article_parts(
    page: Page, main_path: list[int], container_scores: Counter
) -> set[int]:
    """Return the main container, adjacent body text, and containers that continue the article."""
    elements = page.elements
    main = page.elements[main_path[0]]
    article_idx = next(
        (idx for idx in main_path if elements[idx].tag == "article"), None
    )
    if article_idx == main_path[0]:
        return {article_idx}
    in_article = _mark_descendants(page, {article_idx})
    depths = [0]
    parts = {main_path[0]}
    wrappers = {main.parent, *(idx for idx in main_path if in_article[idx])}
    for idx, element in enumerate(elements[1:], 1):
        depths.append(depths[element.parent] + 1)
        is_significant = (
            container_scores[idx] >= SIGNIFICANT_SHARE * container_scores[main_path[0]]
        )
        is_adjacent_text = element.parent in wrappers and (
            element.tag in _PROSE_TAGS or element.tag == "table"
        )
        is_matching_sibling = (
            element.parent == main.parent and element.look == main.look
        )
        is_matching_sibling = is_matching_sibling and (
            is_significant or main.look not in ("div", "td")
        )
        is_continuation = (
            is_significant and in_article[idx] and depths[idx] < len(main_path)
        )
        if (
            is_adjacent_text or is_matching_sibling or is_continuation
        ) and idx not in wrappers:
            parts.add(idx)
    return parts


def _is_dangling_heading(scored_page: _ScoredPage, idx: int, threshold: float) -> bool:
    """Check whether an article's last element is the boilerplate heading of a pruned section."""
    is_heading = scored_page.page.elements[idx].tag in markup.HEADING_TAGS
    return (
        is_heading
        and idx not in scored_page.headlines
        and scored_page.content[idx] < threshold
    )


def extract_page_text(
    page: Page, host: str | None, tree: dict[int, Node], threshold: float
) -> str:
    """Prune low-importance subtrees and join the remaining text from headline to article end.

    The *main path* runs from the container with the highest information score up to the root.
    """
    scored_page = _ScoredPage(page, host, tree)
    container_scores = scored_page.carried(threshold)
    if not container_scores:
        return ""
    main_path = [max(container_scores, key=container_scores.get)]
    while main_path[-1]:
        main_path.append(page.elements[main_path[-1]].parent)
    blocks = scored_page.important_blocks(main_path, threshold)
    in_article = _mark_descendants(
        page, _find_article_parts(page, main_path, container_scores)
    )
    article_indices = [i for i, block in enumerate(blocks) if in_article[block.element]]
    while article_indices and _is_dangling_heading(
        scored_page, blocks[article_indices[-1]].element, threshold
    ):
        article_indices.pop()
    if not article_indices:
        return ""
    blocks = blocks[: article_indices[-1] + 1]
    headline_indices = [
        i for i, block in enumerate(blocks) if page.elements[block.element].tag == "h1"
    ]
    return "\n\n".join(
        block.text
        for block in blocks[min([article_indices[0], *headline_indices[-1:]]) :]
    )


def extract_main_text(pages: DataFrame, threshold: float = 0.4) -> DataFrame:
    """Extract each page's article, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Subtrees with an importance below ``threshold`` are pruned. So are those marked up as
    boilerplate, because ads and reader comments vary as much as articles do. Character references
    are decoded, whitespace within a block is collapsed to one space, and blocks are separated by
    an empty line.

    Returns one row per input row and ignores other columns. Null or empty ``html`` yields empty
    text; malformed, long and deeply nested markup is parsed in full. A page with no host, or the
    only page of its host, is scored on its own markup. Ties between containers go to the first.
    """
    observations_df = store(observe(pages))
    node_keys_df = observations_df.selectExpr(
        "page", "explode(array_distinct(seen.node)) AS node"
    )
    node_stats_df = join_summary(
        node_keys_df, store(build_style_tree(observations_df)), ["node"], "inner"
    )
    page_nodes_df = store(
        aggregate_by(
            node_stats_df,
            "page",
            nodes=f"collect_set(struct(node, {', '.join(Node._fields)}))",
        )
    )

    def pack_pages(batch):
        return {"packed": Texts.of(batch["html"]).packed()}

    def prune_pages(batch):
        paths, *values = (
            field.to_pylist() for field in batch["nodes"].flatten().flatten()
        )
        node_entries = zip(paths, map(Node, *values))
        counts = batch["nodes"].value_lengths().fill_null(0).to_pylist()
        texts = []
        for html, host, count in zip(
            Texts.unpack(batch["packed"]), batch["host"].to_pylist(), counts
        ):
            tree = dict(next(node_entries) for _ in range(count))
            texts.append(
                extract_page_text(
                    markup.parse_html(html.decode(errors="replace")),
                    host,
                    tree,
                    threshold,
                )
            )
        return {
            "page_id": pc.struct_field(batch["page"], "page_id"),
            "text": texts,
            "n_chars": list(map(len, texts)),
        }

    schema = "page struct<page_id: long, digest: long>, url string, host string, packed binary"
    joined_df = map_slices(_prepare_pages(pages), pack_pages, schema).join(
        page_nodes_df, "page", "left"
    )
    return map_slices(
        joined_df, prune_pages, "page_id long, url string, text string, n_chars long"
    )
