"""Bayesian language identification from a text, its declared language and its address::

    P(language | all) ~ P(text | language) * P(declared | language) * P(language | address)

Each text casts a weighted vote for its most likely language, and the other two factors are
estimated by aggregating those votes. The address prior is smoothed hierarchically: corpus, public
suffix, registered domain, then host. The text likelihood dominates for long texts, while metadata
matters more for short ones.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tillstone.llm import markup
from tillstone.llm.addresses import extract_domain, extract_host, extract_public_suffix
from tillstone.llm.arrays import Texts, to_list_array
from tillstone.llm.corpus import KEY_COLUMNS, select_keyed_text, map_slices, store
from tillstone.llm.language_profiles import (
    UNKNOWN_LANGUAGE,
    LanguageProfiles,
    language_code,
)
from tillstone.operators.relational import with_columns, aggregate_by

# Country-code TLDs, grouped by the language that most of their sites use.
SUFFIX_LANGUAGES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc",
    "it": "it sm",
    "ja": "jp",
    "ko": "kr",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "sv": "se",
    "tr": "tr",
    "zh": "cn tw",
}
# Prior odds multiplier for the language associated with a country-code TLD.
SUFFIX_ODDS = 8.0
# Prior probability that a declared language is correct.
DECLARED_ACCURACY = 0.9
# Smoothing pseudo-count: the weight of a prior, in votes, against the next level's observed votes.
PRIOR_VOTES = 10.0

_LEVELS = ("suffix", "domain", "host")


def build_document_evidence(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Build evidence from each document's text, declared ``lang``, and ``url`` or ``source``."""
    df = select_keyed_text(docs, "lang", "url", "source").selectExpr(
        *KEY_COLUMNS,
        "text AS content",
        "lang AS declared",
        "coalesce(url, source) AS address",
    )
    return _build_evidence(
        df, profiles, lambda batch: (Texts.of(batch["content"]), batch["declared"])
    )


def build_page_evidence(pages: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Build evidence from each web page's declared language, non-boilerplate text and URL."""

    def parse_pages(batch):
        bodies, declared = [], []
        for html in Texts.of(batch["content"]):
            page = markup.parse_html(html.decode(errors="replace"))
            hints = markup.find_boilerplate_hints(page)
            bodies.append(
                " ".join(b.text for b in page.blocks if not hints[b.element]).encode()
            )
            declared.append(page.language)
        return Texts.join(bodies), declared

    df = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(html) AS content",
        "string(NULL) AS declared",
        "string(url) AS address",
    )
    return _build_evidence(df, profiles, parse_pages)


def _build_evidence(
    df: DataFrame, profiles: LanguageProfiles, parse_batch
) -> DataFrame:
    broadcast_profiles = df.sparkSession.sparkContext.broadcast(profiles)

    def score_texts(batch):
        texts, declared = parse_batch(batch)
        likelihoods, n_letters = broadcast_profiles.value.likelihoods(texts)
        bounds = np.arange(len(texts) + 1) * likelihoods.shape[1]
        return {
            "declared": declared,
            "n_letters": n_letters,
            "likelihoods": to_list_array(likelihoods.ravel(), bounds),
        }

    score_fields = StructType.fromDDL("n_letters long, likelihoods array<double>")
    scored = map_slices(
        df, score_texts, StructType([*df.drop("content").schema, *score_fields])
    )
    with_host = with_columns(
        scored, declared=language_code("declared"), host=extract_host("address")
    ).drop("address")
    return with_columns(
        with_host,
        domain=extract_domain("host"),
        suffix=extract_public_suffix("host"),
        vote=_argmax("likelihoods"),
        # Use decimals so that sums do not depend on aggregation order.
        weight="CAST(IF(n_letters > 0, array_max(likelihoods), 0) AS decimal(4, 3))",
    )


def _count_votes(evidence: DataFrame) -> DataFrame:
    """Aggregate total and per-language ``votes`` for each (``level``, ``name``) group."""
    group_exprs = {level: level for level in (*_LEVELS, "declared")}
    group_exprs |= {"corpus": "''", "declaring": "IF(declared IS NULL, NULL, '')"}
    stack_args = ", ".join(f"'{level}', {expr}" for level, expr in group_exprs.items())
    unpivoted = evidence.selectExpr(
        f"stack({len(group_exprs)}, {stack_args}) AS (level, name)", "vote", "weight"
    )
    return aggregate_by(
        aggregate_by(unpivoted.dropna(), "level", "name", "vote", weight="sum(weight)"),
        *("level", "name"),
        votes="""struct(double(sum(weight)) AS total,
            map_from_entries(collect_list(struct(vote, double(weight)))) AS given)""",
    )


def _leave_one_out_votes(level: str) -> str:
    """Return SQL for the group's votes for language ``i``, excluding the current row's vote."""
    return f"coalesce({level}_votes.given[i] - IF(i = vote, weight, 0), 0)"


def _argmax(values: str) -> str:
    return f"int(array_position({values}, array_max({values}))) - 1"


def _normalize(values: str) -> str:
    return f"aggregate({values}, 0D, (s, v) -> s + v, s -> transform({values}, v -> v / s))"


def identify_languages(
    evidence: DataFrame,
    profiles: LanguageProfiles,
    min_confidence: float = 0.5,
    wanted: Sequence[str] | None = None,
) -> DataFrame:
    """Predict each row's ``language``, with its posterior probability as ``confidence``.

    The result also has the id columns, ``text_language`` (predicted from the text alone),
    ``declared``, ``host`` and ``kept``. A row is kept if its language is known, is in ``wanted``
    (when given) and meets ``min_confidence``. Use :func:`tillstone.llm.corpus.drop_rejected` to
    filter documents on that flag.

    Returns one row per input row; duplicate rows each vote, and other columns are ignored. Texts
    are not truncated. A text that is null, empty, has no letters or matches no trained language is
    labelled ``und`` and is not kept. A null or malformed declared language or address is ignored.
    Ties are broken alphabetically.
    """
    evidence, num_languages = store(evidence), len(profiles.languages)
    votes = store(_count_votes(evidence))
    global_votes = dict(
        votes.filter("level IN ('corpus', 'declaring')")
        .select("level", "votes.given")
        .collect()
    )
    corpus_votes, declaring_votes = (
        [global_votes.get(level, {}).get(i, 0.0) for i in range(num_languages)]
        for level in ("corpus", "declaring")
    )
    df = evidence
    for level in (*_LEVELS, "declared"):
        level_votes = votes.filter(f"level = '{level}'").select("name", "votes")
        df = df.join(level_votes.toDF(level, f"{level}_votes"), level, "left")

    tld_entries = ", ".join(
        f"'{tld}', '{code}'"
        for code, tlds in SUFFIX_LANGUAGES.items()
        for tld in tlds.split()
    )
    df = df.withColumns(
        {
            "weight": col("weight").cast("double"),
            "names": lit(profiles.languages),
            "declaring": lit(declaring_votes),
            "prior": lit([weight + 1 for weight in corpus_votes]),
            "local": F.expr(f"map({tld_entries})[substring_index(suffix, '.', -1)]"),
        }
    )
    boosted_prior = (
        f"(p - IF(i = vote, weight, 0)) * IF(names[i] = local, {SUFFIX_ODDS}D, 1)"
    )
    df = with_columns(df, prior=f"transform(prior, (p, i) -> {boosted_prior})")
    df = with_columns(df, prior=_normalize("prior"))
    for level in _LEVELS:
        other_votes = f"coalesce({level}_votes.total - weight, 0)"
        smoothed_prior = f"({_leave_one_out_votes(level)} + {PRIOR_VOTES}D * p) / ({other_votes} + {PRIOR_VOTES}D)"
        df = with_columns(df, prior=f"transform(prior, (p, i) -> {smoothed_prior})")
    declared_prior = f"IF(names[i] = declared, {DECLARED_ACCURACY}D, {(1 - DECLARED_ACCURACY) / num_languages}D)"
    declared_likelihood = f"""IF(declared IS NULL, 1, ({_leave_one_out_votes("declared")} + {PRIOR_VOTES}D * {declared_prior})
        / (declaring[i] - IF(i = vote, weight, 0) + {PRIOR_VOTES}D))"""
    df = with_columns(
        df,
        joint=f"transform(prior, (p, i) -> p * likelihoods[i] * {declared_likelihood})",
    )
    df = with_columns(df, posterior=_normalize("joint"))
    df = with_columns(
        df,
        language=f"IF(n_letters > 0, names[{_argmax('posterior')}], '{UNKNOWN_LANGUAGE}')",
        confidence="IF(n_letters > 0, array_max(posterior), 0)",
        text_language="names[vote]",
    )
    is_allowed = col("language").isin(
        list(profiles.languages[1:] if wanted is None else wanted)
    )
    id_columns = [
        name for name in (*KEY_COLUMNS, "page_id") if name in evidence.columns
    ]
    is_kept = is_allowed & (col("confidence") >= min_confidence)
    return df.select(
        *id_columns,
        "language",
        "confidence",
        "text_language",
        "declared",
        "host",
        is_kept.alias("kept"),
    )
