"""Weak labels and synthetic training examples for an unlabelled corpus.

Candidates confirmed by a fixed rule are labelled positive, and plain words and numbers negative.
A model trained on those alone would only relearn the rules, so they are augmented with synthetic
credentials and similar-looking non-secrets, surrounded by words sampled from the corpus.
"""

from __future__ import annotations

import re
import string
from bisect import bisect_left
from collections.abc import Iterator
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame

from tillstone.llm.corpus import map_partitions
from tillstone.llm.secret_candidates import (
    CANDIDATE_PATTERNS,
    SECRET_PATTERNS,
    Finding,
    search,
)
from tillstone.llm.secret_network import Example

FINDINGS_SCHEMA = (
    "kind string, before string, value string, after string, is_secret boolean"
)

# Template syntax: {x8} is eight characters from alphabet x, and {x8-20} is 8 to 20 of them. {w} is
# a lowercase word, {W} a capitalized word and {U} an uppercase word.
ALPHABETS = {
    "a": string.ascii_letters + string.digits,
    "b": string.ascii_letters + string.digits + "+/",
    "c": string.ascii_uppercase + string.digits,
    "d": string.digits,
    "h": "0123456789abcdef",
    "H": "0123456789ABCDEF",
    "l": string.ascii_lowercase + string.digits,
    "p": string.ascii_letters + string.digits + "!#$%&*?^~",
    "u": string.ascii_letters + string.digits + "-_",
}
TOKEN_TEMPLATES = (
    """{a20-64} {b32-64} {b42}== {b43}= {c24-40} {h32-64} {H32-64} {l24-48} {u32-64}
    AIza{u35} ASIA{c16} eyJ{u17-33}.eyJ{u30-70}.{u43} ghp_{a36} glpat-{u20} sk-{a32-48}
    sk_live_{a24} xoxb-{d11}-{d12}-{a24} {w}_{a24-40}""".split()
)
PASSWORD_TEMPLATES = "{a8-18} {p8-20} {W}{d2-4}! {w}{d2-4}{p2-4}".split()
NON_SECRET_TEMPLATES = (
    """{d16-20} {d4}-{d4}-{d4}-{d4} 20{d2}-0{d1}-1{d1}T1{d1}-{d2}-{d2}
    {h8}-{h4}-{h4}-{h4}-{h12} {w}{w}{w}{w} {W}{w}{w}{w} {U}{U}{U}{U} {w}{W}{W}{W} {W}{W}{W}{d1-2}
    {w}_{w}_{w}_{w} {U}_{U}_{U} {w}-{w}-{w}-{d1-4} /{w}/{w}/{w}.{w} www.{w}{w}.com/{w}/{d3-6}
    {w}{d1}.{w}{w}.org {U}{d1}.{U}{U}.COM {w}{w}{w}.{d1-3} {U}{U}{U}.{d1-3}
    {w}{w}-{d1}.{d1-2}.{d1-2}.tar.gz""".split()
)
PLACEHOLDER_TEMPLATES = (
    "{w}{w} {W}{w} ${U}_{U} <{w}_{w}> {w}.{w}() ******** xxxxxxxx [REDACTED]".split()
)

# Context templates. The ellipsis marks where the value is inserted.
NEUTRAL_CONTEXTS = (
    "…",
    "…",
    "…,",
    "….",
    '"…"',
    "(…)",
    "\n…\n",
    "{w}: …",
    '{w} = "…"',
    "{w}@…",
    "…@{w}",
)
CREDENTIAL_CONTEXTS = (
    *(
        "auth=…",
        "Bearer …",
        "credentials: …",
        '"{w}_key": "…"',
        "pass: …",
        "passphrase = '…'",
    ),
    *("password=…", "pwd=…;", "{U}_SECRET=…", "{w}://{w}:…@{w}.net"),
)

# Extra vocabulary for the templates, in case the corpus has too few words.
FALLBACK_WORDS = (
    """account and backup client config default example file for from handler image
    index library manager number of output page request server string test the user value
    with""".split()
)

_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+|[0-9]+")


def build_weak_labels(docs: DataFrame) -> DataFrame:
    """Label the unambiguous candidates in the corpus, returning :data:`FINDINGS_SCHEMA` rows."""

    def label_candidates(batches):
        for batch in batches:
            labelled_rows = []
            for _, text, findings in search(
                batch["text"], SECRET_PATTERNS | CANDIDATE_PATTERNS
            ):
                rule_findings = [
                    finding for finding in findings if finding.kind in SECRET_PATTERNS
                ]
                rule_starts = [finding.start for finding in rule_findings]
                for finding in (
                    finding
                    for finding in findings
                    if finding.kind in CANDIDATE_PATTERNS
                ):
                    insertion_idx = bisect_left(rule_starts, finding.end)
                    is_confirmed = insertion_idx > 0 and rule_findings[
                        insertion_idx - 1
                    ].overlaps(finding)
                    if (
                        is_confirmed
                        or finding.kind == "opaque"
                        and _WORD_PATTERN.fullmatch(text, *finding[1:3])
                    ):
                        labelled_rows.append((*finding.in_context(text), is_confirmed))
            if labelled_rows:
                yield dict(zip((*Example._fields, "is_secret"), zip(*labelled_rows)))

    return map_partitions(
        docs.selectExpr("string(text) AS text"), label_candidates, FINDINGS_SCHEMA
    )


def generate_synthetic_examples(
    real_examples: list[Example], count: int, seed: int = 0
) -> Iterator[tuple[Example, bool]]:
    """Yield about ``count`` labelled synthetic examples, using words from ``real_examples``."""
    rng = Random(seed)
    context_words = [
        word for example in real_examples for word in example.before.split()[1:-1]
    ] + FALLBACK_WORDS
    vocabulary = [
        word.lower() for word in context_words if word.isascii() and word.isalpha()
    ]

    def expand_field(match: re.Match) -> str:
        field_type, min_length, max_length = match.groups()
        if min_length:
            length = rng.randint(int(min_length), int(max_length or min_length))
            return "".join(rng.choices(ALPHABETS[field_type], k=length))
        word = rng.choice(rng.choice([vocabulary, FALLBACK_WORDS]))
        return {"w": word, "W": word.capitalize(), "U": word.upper()}[field_type]

    def render_random_template(templates) -> str:
        return re.sub(
            r"\{([A-Za-z])(\d*)-?(\d*)\}", expand_field, rng.choice(templates)
        )

    cases = [
        (TOKEN_TEMPLATES, NEUTRAL_CONTEXTS, True),
        (TOKEN_TEMPLATES + 4 * PASSWORD_TEMPLATES, CREDENTIAL_CONTEXTS, True),
        (NON_SECRET_TEMPLATES, NEUTRAL_CONTEXTS, False),
        (PLACEHOLDER_TEMPLATES, CREDENTIAL_CONTEXTS, False),
    ]
    texts, labelled_spans = [], []
    for templates, contexts, is_secret in rng.choices(cases, k=count):
        prefix, suffix = render_random_template(contexts).split("…")
        prefix, value = " ".join(
            [*rng.choices(context_words, k=rng.randrange(6)), prefix]
        ), render_random_template(templates)
        texts.append(
            " ".join(
                [
                    prefix + value + suffix,
                    *rng.choices(context_words, k=rng.randrange(3)),
                ]
            )
        )
        labelled_spans.append(
            (Finding("", len(prefix), len(prefix) + len(value)), is_secret)
        )
    for row_idx, text, findings in search(
        pa.array(texts, pa.string()), CANDIDATE_PATTERNS
    ):
        value, is_secret = labelled_spans[row_idx]
        yield from (
            (finding.in_context(text), is_secret)
            for finding in findings
            if finding.overlaps(value)
        )
