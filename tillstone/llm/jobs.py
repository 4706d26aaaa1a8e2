"""Jobs that run each operator on its full table in a data directory, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillstone.llm import byte_bpe
from tillstone.llm.chunk_dedup import remove_repeated_chunks
from tillstone.llm.corpus import read_table
from tillstone.llm.decontamination import find_contamination
from tillstone.llm.language_id import (
    build_document_evidence,
    identify_languages,
    build_page_evidence,
)
from tillstone.llm.language_profiles import train_profiles
from tillstone.llm.near_dedup import Similarity, near_duplicates
from tillstone.llm.perplexity import score_by_perplexity
from tillstone.llm.quality_rules import judge_by_rules
from tillstone.llm.secret_candidates import CANDIDATE_PATTERNS, SECRET_PATTERNS
from tillstone.llm.secret_labels import build_weak_labels
from tillstone.llm.secret_scan import scan_secrets, train_secret_model
from tillstone.llm.style_tree import extract_main_text
from tillstone.llm.suffix_dedup import remove_repeats


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    vocabulary = byte_bpe.Vocabulary.read(folder=tokenizer_dir)
    return byte_bpe.encode(docs, vocabulary, round_trip=True).selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ' '), 256) AS ids_sha256",
        "sha2(decoded_bytes, 256) AS decoded_sha256",
        "bigint(coalesce(try_element_at(token_ends, -1), 0)) AS n_chars",
    )


def perplexity_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by perplexity, training on those labelled high quality and not toxic."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    training_ids_df = labels.filter("quality = 1 AND NOT toxic <=> 1").select("doc_id")
    return score_by_perplexity(docs, training_ids_df).drop("text_hash")


def corpus_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of every document and page. Each row has a ``doc_id`` or ``page_id``."""
    docs, pages = (read_table(spark, data_dir, name) for name in ("documents", "pages"))
    profiles = train_profiles(docs)
    doc_languages_df = identify_languages(
        build_document_evidence(docs, profiles), profiles
    )
    page_languages_df = identify_languages(
        build_page_evidence(pages, profiles), profiles
    )
    return doc_languages_df.unionByName(
        page_languages_df, allowMissingColumns=True
    ).select("doc_id", *page_languages_df.columns)


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in repeated 400-byte substrings, and hash the remaining bytes.

    ``n_shared`` counts the bytes in repeated passages of 50 words or more, removed or not.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeats(docs, passage_words=50).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
        "n_shared",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster using four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return near_duplicates(docs, Similarity(words_per_shingle=4)).selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in benchmark passages, and hash the matching item ids."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs.select("doc_id", "text"), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with a summary of rule-based matches.

    A rule-based span covers the whole match, so an assignment's span starts at the keyword.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    matches_expr = f"""array_sort(transform(secrets, s -> struct(
        IF(s.kind IN {tuple(SECRET_PATTERNS)}, s.match_start, s.start) AS start,
        array_position(array{(*SECRET_PATTERNS, *CANDIDATE_PATTERNS)}, s.kind) AS place,
        s.kind AS kind,
        s.end AS end)))"""

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    scanned_df = scan_secrets(docs, train_secret_model(build_weak_labels(docs)))
    return scanned_df.selectExpr("doc_id", f"{matches_expr} AS secrets").selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(secrets, s -> s.kind = '{kind}'))) AS n_{kind}"
            for kind in SECRET_PATTERNS
        ),
        f"sha2({format_spans(f'filter(secrets, s -> s.kind IN {tuple(SECRET_PATTERNS)})')}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and adaptive rule violations."""
    return judge_by_rules(read_table(spark, data_dir, "documents")).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        *("base_failed", "kept", "broken_rules"),
    )


def deduplicated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document, and report the removed byte ranges."""
    return remove_repeated_chunks(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
