"""Test rules against reference regexes and the model on unseen data. All credentials are fake."""

import random
import re
import string
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.support import make_arrow_table, collect_by_id, make_df, random_text
from tillstone.llm import secret_network
from tillstone.llm.corpus import read_table
from tillstone.llm.jobs import secret_spans
from tillstone.llm.secret_labels import generate_synthetic_examples, build_weak_labels
from tillstone.llm.secret_scan import scan_secrets, train_secret_model

ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_secret_model(
        build_weak_labels(
            read_table(spark, sample_dir, "documents").filter("doc_id % 2 = 0")
        )
    )


def test_rule_findings_match_regexes_and_are_always_reported(spark, tmp_path):
    rng = random.Random(1)
    parts = ["token", "API_key", "ApiKey", "\u017fecret", "to\u212aen"]
    parts += ["=", "=", " : ", '"', " ", "é😀", "x-", "\n"]
    parts += [
        "AKIA",
        "TESTTEST",
        "0123456789ab",
        "0123456789ab",
        "f" * 23,
        "AKIA" + "Q" * 15,
    ]
    texts = ["".join(rng.choices(parts, k=40)) for _ in range(300)] + [
        None,
        "",
        "token=ab token=abcdef",
    ]
    pq.write_table(make_arrow_table(enumerate(texts)), tmp_path / "documents.parquet")
    for doc_id, row in collect_by_id(secret_spans(spark, str(tmp_path))).items():
        text = texts[doc_id] or ""
        spans = {
            "assign": [
                m.span()
                for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
                if len(m[2]) >= 6
            ],
            "access": [
                m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20
            ],
            "hex": [
                m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24
            ],
        }
        sorted_spans = sorted(
            (start, rule_index, f"{kind}:{start}:{end}")
            for rule_index, kind in enumerate(spans)
            for start, end in spans[kind]
        )
        expected_spans = [span for *_, span in sorted_spans]
        assert [row[f"n_{kind}"] for kind in spans] == [
            len(matches) for matches in spans.values()
        ]
        assert (
            row["base_sha256"] == sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert [
            span for span in row["spans"].split(",") if span.split(":")[0] in spans
        ] == expected_spans


def test_assignment_span_includes_keyword_but_only_value_is_redacted(
    spark, tmp_path, model
):
    # A fake test credential.
    texts = ['é Token = "' + "0123456789ab" * 2 + '"']
    pq.write_table(make_arrow_table(enumerate(texts)), tmp_path / "documents.parquet")
    row = secret_spans(spark, str(tmp_path)).first()
    assert row.spans == "assign:2:35,hex:11:35"
    assert row.base_sha256 == sha256(b"assign:2:35,hex:11:35").hexdigest()
    scanned_row = scan_secrets(make_df(spark, enumerate(texts)), model).first()
    assert scanned_row.redacted_text == 'é Token = "[REDACTED]"'


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    examples, labels = zip(*generate_synthetic_examples([], 12))
    codes, counts = secret_network.encode(examples)
    labels, network = np.repeat(labels, counts), secret_network.Network(rng, np.float64)

    def compute_loss():
        logits = network.logits(codes)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    for name, gradient in network.gradients(codes, labels).items():
        delta = rng.normal(0, 1e-8, gradient.shape)
        loss_before = compute_loss()
        network.weights[name] += delta
        assert compute_loss() - loss_before == pytest.approx(
            np.sum(gradient * delta), rel=1e-3
        )


def test_thresholds_maintain_recall_on_unseen_examples(model):
    examples, labels = zip(*generate_synthetic_examples([], 4000, seed=9))
    labels = np.array(labels)
    probabilities = model.probabilities(examples)
    flagged = probabilities >= [model.threshold(example.kind) for example in examples]
    assert flagged[labels].mean() > 0.96 and flagged[~labels].mean() < 0.02
    assert np.mean((probabilities - labels) ** 2) < 0.02


def test_model_detects_secrets_missed_by_rules_without_false_positives(
    spark, sample_dir, model
):
    def make_fake_secret(seed, length):
        return "".join(
            random.Random(seed).choices(string.ascii_letters + string.digits, k=length)
        )

    fake_secrets = [
        f"ghp_{make_fake_secret(1, 36)}",
        make_fake_secret(2, 700),
        f"pwd={make_fake_secret(3, 14)}",
        f"db://app:{make_fake_secret(4, 12)}@host",
    ]
    redacted = [
        "[REDACTED]",
        "[REDACTED]",
        "pwd=[REDACTED]",
        "db://app:[REDACTED]@host",
    ]
    texts = [
        f"{random_text(n, 9, 'de')} {secret} {random_text(n, 9)}"
        for n, secret in enumerate(fake_secrets)
    ]
    for doc_id, row in collect_by_id(
        scan_secrets(make_df(spark, enumerate(texts)), model)
    ).items():
        assert row["redacted_text"] == texts[doc_id].replace(
            fake_secrets[doc_id], redacted[doc_id]
        )
        assert all(secret["probability"] > 0.5 for secret in row["secrets"])
    holdout_df = scan_secrets(
        read_table(spark, sample_dir, "documents").filter("doc_id % 2 = 1"), model
    )
    assert (
        holdout_df.filter("exists(secrets, s -> s.probability IS NOT NULL)").count()
        == 0
    )
