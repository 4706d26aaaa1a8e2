"""Per-language text likelihoods from a naive Bayes model over hashed byte trigrams."""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, struct

from tillstone.llm.arrays import Texts, segment_sums
from tillstone.llm.corpus import map_partitions, store
from tillstone.operators.relational import aggregate_by

UNKNOWN_LANGUAGE = "und"
FEATURE_BITS = 15
FEATURES = 1 << FEATURE_BITS
# Limits the broadcast model to 32 MB.
MAX_LANGUAGES = 256
# Fraction of each text assumed to be language-independent noise, such as names and code.
NOISE = 0.2

_LETTERS = bytes(
    b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)
).lower()


def language_code(tag: str) -> str:
    """Return SQL for the language code of a tag such as ``pt-BR``, or null if it has none."""
    code = rf"regexp_extract(lower({tag}), r'^\s*([a-z]{{2,3}})(?![a-z])')"
    return f"nullif(nullif({code}, ''), '{UNKNOWN_LANGUAGE}')"


def _hash_trigrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hash the trigram centred on each letter byte; return feature indices and per-text offsets."""
    padded = Texts.join([text + b" " for text in texts])
    raw = b" " + padded.raw.translate(_LETTERS) + b"   "
    letter_idx = np.flatnonzero(np.frombuffer(raw, np.uint8)[1:] != 0x20)
    trigrams = np.ndarray(len(padded.raw), "<u4", raw, strides=(1,)) & 0xFFFFFF
    features = trigrams * np.uint32(0x9E3779B1) >> 32 - FEATURE_BITS
    return features[letter_idx].astype(np.intp), np.searchsorted(
        letter_idx, padded.bounds
    )


@dataclass(frozen=True)
class LanguageProfiles:
    """Feature log probabilities per language. The first language, ``und``, is uniform."""

    languages: list[str]
    logs: np.ndarray

    def likelihoods(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's language likelihoods, normalized to sum to 1, and feature count."""
        features, bounds = _hash_trigrams(texts)
        log_probs = np.array(
            [segment_sums(row[features], bounds, np.float64) for row in self.logs]
        ).T
        # Each byte is in three trigrams; divide by 3 to avoid overweighting it against other evidence.
        scaled = np.exp((log_probs - log_probs.max(axis=1, keepdims=True)) / 3)
        return scaled / scaled.sum(axis=1, keepdims=True), np.diff(bounds)


def train_profiles(labelled: DataFrame) -> LanguageProfiles:
    """Train profiles from the trigram counts of every ``text`` with a valid ``lang`` label."""

    def count_trigrams(batches):
        counts = defaultdict(int)
        for batch in batches:
            for language in batch["language"].unique():
                texts = Texts.of(
                    batch["text"].filter(pc.equal(batch["language"], language))
                )
                counts[language.as_py()] += np.bincount(
                    _hash_trigrams(texts)[0], minlength=FEATURES
                )
                _check_language_count(len(counts))
        for language, feature_counts in counts.items():
            nonzero = np.flatnonzero(feature_counts)
            yield {
                "language": [language] * len(nonzero),
                "feature": nonzero,
                "n": feature_counts[nonzero],
            }

    df = labelled.selectExpr(
        f"{language_code('string(lang)')} AS language", "string(text) AS text"
    ).dropna()
    partial_counts = map_partitions(
        df, count_trigrams, "language string, feature int, n long"
    )
    counts = store(aggregate_by(partial_counts, "language", "feature", n="sum(n)"))
    _check_language_count(counts.select("language").distinct().count())
    by_language = counts.groupBy("language").agg(
        collect_list(struct("feature", "n")).alias("seen")
    )
    by_language = by_language.toArrow().sort_by("language")
    probs = np.full((1 + len(by_language), FEATURES), 1 / FEATURES)
    for row, entries in zip(probs[1:], by_language["seen"]):
        features, feature_counts = (
            column.to_numpy() for column in entries.values.flatten()
        )
        row *= NOISE
        row[features] += (1 - NOISE) * feature_counts / feature_counts.sum()
    log_probs = np.log(probs).astype(np.float32)
    return LanguageProfiles(
        [UNKNOWN_LANGUAGE, *by_language["language"].to_pylist()], log_probs
    )


def _check_language_count(num_languages: int) -> None:
    if num_languages > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
