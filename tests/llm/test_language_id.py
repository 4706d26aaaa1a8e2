"""Test holdout accuracy and how each kind of evidence resolves the language of ambiguous text."""

from tests.llm.support import PAGES_SCHEMA, collect_by_id, make_df, random_text
from tillstone.llm.addresses import extract_domain, extract_host, extract_public_suffix
from tillstone.llm.corpus import read_table
from tillstone.llm.language_id import (
    build_document_evidence,
    identify_languages,
    build_page_evidence,
)
from tillstone.llm.language_profiles import train_profiles


def test_classifies_holdout_documents_despite_wrong_declared_language(
    spark, sample_dir
):
    docs = read_table(spark, sample_dir, "documents")
    profiles = train_profiles(docs.where("doc_id % 2 = 0"))
    holdout_df = docs.where("doc_id % 2 = 1").selectExpr(
        "doc_id", "text", "source", "'fr' AS lang"
    )
    predictions = identify_languages(
        build_document_evidence(holdout_df, profiles), profiles, wanted=["de", "en"]
    )
    predictions = predictions.join(docs, "doc_id").toPandas()
    assert (predictions.language == predictions.lang).mean() > 0.98
    assert set(predictions[predictions.kept].language) == {"de", "en"}


def test_metadata_determines_language_only_for_ambiguous_text(spark):
    languages = ("de", "en", "es")
    training_rows = [
        (n, f"{random_text(n, 500, lang)} {'taxi ' * 50}", lang)
        for n, lang in enumerate(languages)
    ]
    profiles = train_profiles(make_df(spark, training_rows))

    def make_page(host, text, declared_lang=""):
        return (
            f"https://{host}/",
            f'<html lang="{declared_lang}"><nav>{random_text(0, 99)}</nav><p>{text}',
        )

    known_pages = [
        make_page(f"www.{lang}-site.com", random_text(n, 30, lang), lang)
        for lang in languages
        for n in range(20)
    ]
    cases = [
        (make_page("www.es-site.com", "taxi"), "es"),
        (make_page("new.de-site.com", "taxi"), "de"),
        (make_page("unheard.com.mx", "taxi"), "es"),
        (make_page("unheard.org", "taxi", "DE-at"), "de"),
        (make_page("www.de-site.com", random_text(77, 30, "en"), "de"), "en"),
        (
            make_page("www.en-site.com", "совсем другой язык и алфавит " * 5, "en"),
            "und",
        ),
        (make_page("www.en-site.com", "12 34", "en"), "und"),
        ((None, None), "und"),
    ]
    pages = make_df(
        spark,
        [(n, *row) for n, row in enumerate([*(row for row, _ in cases), *known_pages])],
        PAGES_SCHEMA,
    )
    actual = collect_by_id(
        identify_languages(build_page_evidence(pages, profiles), profiles), "page_id"
    )
    assert [(actual[n]["language"], actual[n]["kept"]) for n in range(len(cases))] == [
        (language, language != "und") for _, language in cases
    ]


def test_extracts_host_domain_and_public_suffix(spark):
    expected = {
        "HTTPS://me:pw@News.Shop.co.uk.:8080/a@b?c": (
            "news.shop.co.uk",
            "shop.co.uk",
            "co.uk",
        ),
        "example.de/page": ("example.de", "example.de", "de"),
        "http://10.0.0.1/": ("10.0.0.1", None, None),
        "books": ("books", None, None),
        "/relative": (None, None, None),
    }
    hosts_df = make_df(spark, enumerate(expected)).selectExpr(
        "text", f"{extract_host('text')} AS host"
    )
    actual = hosts_df.selectExpr(
        "text", "host", extract_domain("host"), extract_public_suffix("host")
    ).collect()
    assert {row[0]: row[1:] for row in actual} == expected
