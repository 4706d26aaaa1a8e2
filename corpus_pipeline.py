"""Pipeline that converts raw documents into training tokens.

Each stage takes a SparkSession, the previous stage's output and the data directory. Its result is
materialized as Parquet on shared storage, so losing an executor reruns at most one stage's tasks.

All stages except the last preserve their input columns. Null and empty texts are filtered out by
the first stage and pass unchanged through the others. The second stage deduplicates rows with the
same id and text. Empty input produces empty output.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from tillstone.llm import byte_bpe
from tillstone.llm.corpus import drop_rejected, read_table, materialize_step
from tillstone.llm.decontamination import find_contamination
from tillstone.llm.language_id import build_document_evidence, identify_languages
from tillstone.llm.language_profiles import train_profiles
from tillstone.llm.near_dedup import drop_near_duplicates
from tillstone.llm.secret_labels import build_weak_labels
from tillstone.llm.secret_scan import scan_secrets, train_secret_model
from tillstone.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not confidently classified as one of the labelled languages."""
    profiles = train_profiles(docs)
    return drop_rejected(
        docs, identify_languages(build_document_evidence(docs, profiles), profiles)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs)


def remove_benchmark_text(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop contaminated documents and remove benchmark passages from the rest."""
    flagged_df = find_contamination(
        _wrap_documents(docs), read_table(spark, sf_dir, "benchmark")
    )
    return _unwrap_with_text(flagged_df.filter("NOT contaminated"), "clean_text")


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace every detected secret with a placeholder."""
    model = train_secret_model(build_weak_labels(docs))
    return _unwrap_with_text(
        scan_secrets(_wrap_documents(docs), model), "redacted_text"
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    vocabulary = byte_bpe.Vocabulary.read()
    encoded_df = byte_bpe.encode(
        docs.select("doc_id", "text"), vocabulary, with_offsets=False, round_trip=True
    )
    return encoded_df.selectExpr(
        *("doc_id", "n_tokens", "token_ids"),
        "decoded_bytes = binary(coalesce(text, '')) AS round_trip_ok",
    )


def _wrap_documents(docs: DataFrame) -> DataFrame:
    """Select the text and pack the row into a struct so operators cannot overwrite its columns."""
    return docs.select("text", struct("*").withField("text", lit("")).alias("document"))


def _unwrap_with_text(df: DataFrame, text_col: str) -> DataFrame:
    """Unpack documents with the text from ``text_col``, updating ``n_chars`` if the text changed."""
    document = col("document").withField("text", col(text_col))
    document_schema = df.schema["document"].dataType
    if "n_chars" in document_schema.names:
        length = F.length(text_col).cast(document_schema["n_chars"].dataType)
        text_changed = col(text_col) != col("text")
        document = document.withField(
            "n_chars", when(text_changed, length).otherwise(col("document.n_chars"))
        )
    return df.select(document.alias("document")).select("document.*")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", remove_benchmark_text),
    ("secret_scan", redact_secrets),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_step(spark, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into training tokens."
    )
    parser.add_argument("--data-dir", required=True)
    parser.add_argument(
        "--output", required=True, help="a new folder for the tokens, as Parquet"
    )
    options = parser.parse_args()
    run(build_session("corpus pipeline"), options.data_dir).write.parquet(
        options.output
    )
