"""Operators wrapped as functions of a documents DataFrame, for tests that cover all of them."""

from tests.llm.support import BENCHMARK_SCHEMA, make_df, random_text
from tillstone.llm import byte_bpe
from tillstone.llm.chunk_dedup import remove_repeated_chunks
from tillstone.llm.decontamination import find_contamination
from tillstone.llm.language_id import build_document_evidence, identify_languages
from tillstone.llm.language_profiles import train_profiles
from tillstone.llm.near_dedup import near_duplicates
from tillstone.llm.perplexity import score_by_perplexity
from tillstone.llm.quality_rules import judge_by_rules
from tillstone.llm.style_tree import extract_main_text
from tillstone.llm.suffix_dedup import remove_repeats

BENCHMARK_ITEM = random_text(3, 20)


def as_pages(docs):
    html_expr = "concat('<p>', text) AS html"
    return docs.selectExpr(
        "*", "doc_id AS page_id", "concat('http://', source) AS url", html_expr
    )


def languages_of(docs):
    profiles = train_profiles(docs)
    return identify_languages(build_document_evidence(docs, profiles), profiles)


OPERATORS = {
    "extract": lambda docs: extract_main_text(as_pages(docs)).withColumnRenamed(
        "page_id", "doc_id"
    ),
    "encode": lambda docs: byte_bpe.encode(docs, byte_bpe.Vocabulary.read()),
    "perplexity": lambda docs: score_by_perplexity(docs, docs.select("doc_id")),
    "language": languages_of,
    "repeats": remove_repeats,
    "contamination": lambda docs: find_contamination(
        docs, make_df(docs.sparkSession, [(1, BENCHMARK_ITEM)], BENCHMARK_SCHEMA)
    ),
    "groups": near_duplicates,
    "rules": judge_by_rules,
    "chunks": remove_repeated_chunks,
}
