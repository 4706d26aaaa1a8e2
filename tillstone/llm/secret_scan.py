"""Detect and redact secrets using fixed rules, plus a character-level CNN for other candidates.

The network is trained on a bounded sample of labelled findings. Its 9,000 weights are serialized
in the task closure, and the scan is a single pass over the documents with no shuffle.
"""

from __future__ import annotations

from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, xxhash64

from tillstone.llm.corpus import annotate, store
from tillstone.llm.secret_candidates import (
    CANDIDATE_PATTERNS,
    SECRET_PATTERNS,
    Finding,
    search,
)
from tillstone.llm.secret_labels import generate_synthetic_examples
from tillstone.llm.secret_network import AFTER, BEFORE, Example, SecretModel

PLACEHOLDER = "[REDACTED]"
# Longer values are still scanned, but are excluded from the training sample.
MAX_TRAINING_CHARS = 512


def train_secret_model(
    findings: DataFrame,
    max_examples: int = 6_000,
    num_synthetic: int = 12_000,
    min_recall: float = 0.98,
    steps: int = 800,
) -> SecretModel:
    """Fit a model to rows of ``kind``, ``before``, ``value``, ``after`` and ``is_secret``.

    Labels may come from manual review or :func:`tillstone.llm.secret_labels.build_weak_labels`. At
    most ``max_examples`` distinct values are sampled by hash, up to half per class, and about
    ``num_synthetic`` synthetic examples are added. Each kind's threshold achieves ``min_recall`` on
    the holdout set. Findings with a null kind, value or label are skipped, and a null context is
    treated as an empty string.
    """
    valid_df = findings.dropna(subset=["kind", "value", "is_secret"]).fillna(
        "", ["before", "after"]
    )
    context_expr = (
        f"min(struct(right(before, {BEFORE}) AS before, left(after, {AFTER}) AS after))"
    )
    distinct_df = store(
        valid_df.filter(f"length(value) <= {MAX_TRAINING_CHARS}")
        .groupBy("kind", "value", "is_secret")
        .agg(expr(context_expr).alias("context"))
        .select("kind", "context.before", "value", "context.after", "is_secret")
    )
    training_data = []
    for label in (False, True):
        class_df = distinct_df.filter(col("is_secret") == label).orderBy(
            xxhash64("kind", "value")
        )
        training_data += [
            (Example(*row[:4]), label)
            for row in class_df.limit(max_examples // 2).collect()
        ]
    training_data += list(
        generate_synthetic_examples(
            [example for example, _ in training_data], num_synthetic
        )
    )
    labels = np.array([label for _, label in training_data], np.bool_)
    return SecretModel.fit(
        [example for example, _ in training_data], labels, min_recall, steps
    )


def _select_secret_spans(
    findings: list[Finding], accepted_probs: dict[Finding, float]
) -> list[dict]:
    """Return spans for all rule matches and accepted candidates not nested in a selected span."""
    selected, max_end = set(), 0
    for finding in sorted(findings, key=lambda finding: (finding.start, -finding.end)):
        if (
            finding.kind in SECRET_PATTERNS
            or finding in accepted_probs
            and finding.end > max_end
        ):
            selected.add(finding)
            max_end = max(max_end, finding.end)
    return [
        {
            "kind": finding.kind,
            "start": finding.start,
            "end": finding.end,
            "probability": accepted_probs.get(finding),
            "match_start": finding.start - finding.lead,
        }
        for finding in findings
        if finding in selected
    ]


def _redact_text(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] > cursor or not parts:
            parts += [text[cursor : span["start"]], PLACEHOLDER]
        cursor = max(cursor, span["end"])
    return "".join(parts) + text[cursor:]


def scan_secrets(docs: DataFrame, model: SecretModel) -> DataFrame:
    """Scan each ``text`` in full and add the ``secrets`` and ``redacted_text`` columns.

    Each secret has a ``kind``, ``start`` and ``end`` offsets in code points and, unless a fixed
    rule matched it, a calibrated ``probability``. The model never overrides a rule match. Secrets
    are sorted by start, then by the order of kinds in ``SECRET_PATTERNS`` and
    ``CANDIDATE_PATTERNS``; overlapping secrets share one placeholder. ``match_start`` is the start
    of the full regex match, including prefixes such as ``token=``, which are not redacted.

    Rows are scanned independently, including duplicates. A null or empty text has no secrets and
    is left unchanged. Existing output columns are overwritten, and other columns pass through.
    """

    def find_secrets(column):
        matches = list(
            search(column.cast(pa.string()), SECRET_PATTERNS | CANDIDATE_PATTERNS)
        )
        candidates = (
            (row_idx, f, text)
            for row_idx, text, findings in matches
            for f in findings
            if f.kind in CANDIDATE_PATTERNS
        )
        accepted_by_row = {row_idx: {} for row_idx, _, _ in matches}
        for batch in batched(candidates, 4096):
            probabilities = model.probabilities(
                [finding.in_context(text) for _, finding, text in batch]
            )
            for (row_idx, finding, _), probability in zip(
                batch, probabilities.tolist()
            ):
                if probability >= model.threshold(finding.kind):
                    accepted_by_row[row_idx][finding] = probability
        secrets = [[] for _ in range(len(column))]
        redacted_texts = []
        for row_idx, text, findings in matches:
            secrets[row_idx] = _select_secret_spans(findings, accepted_by_row[row_idx])
            redacted_texts += (
                [_redact_text(text, secrets[row_idx])] if secrets[row_idx] else []
            )
        has_secrets = pa.array(list(map(bool, secrets)))
        texts = pc.replace_with_mask(
            column.cast(pa.string()), has_secrets, pa.array(redacted_texts, pa.string())
        )
        return {"secrets": secrets, "redacted_text": texts}

    secret_schema = "struct<kind: string, start: long, end: long, probability: float, match_start: long>"
    return annotate(
        docs, find_secrets, f"secrets array<{secret_schema}>, redacted_text string"
    )
