"""Test BWT merging against a naive suffix sort, and deduplication against n-gram counts."""

import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies

from tests.llm.support import (
    make_arrow_table,
    collect_by_id,
    make_df,
    random_text,
    random_words,
)
from tillstone.llm import bwt, jobs
from tillstone.llm.suffix_dedup import remove_repeats


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.lists(strategies.integers(1, 3), max_size=20), min_size=1, max_size=5
    ),
    strategies.integers(1, 30),
)
def test_bwt_merge_sorts_suffixes_and_computes_lcp(shards, depth):
    symbols = np.array(
        [symbol for shard in shards for symbol in (*shard, bwt.END)], np.uint64
    )
    sizes = np.array([len(shard) + 1 for shard in shards])
    merged = bwt.merge(bwt.transform(symbols, sizes), sizes, depth)
    suffixes = sorted(
        (shard[pos:], n, pos)
        for n, shard in enumerate(shards)
        for pos in range(len(shard) + 1)
    )
    lcp = [
        0,
        *(
            sum(os.path.commonprefix([a[0], b[0]]))
            for a, b in zip(suffixes, suffixes[1:])
        ),
    ]
    assert np.minimum(merged.common, depth).tolist() == np.minimum(lcp, depth).tolist()
    fully_merged = bwt.merge(bwt.transform(symbols, sizes), sizes, 100)
    assert fully_merged.interleave.tolist() == [n for _, n, _ in suffixes]
    assert fully_merged.remaining.tolist() == [sum(suffix) for suffix, _, _ in suffixes]
    assert fully_merged.transform.tolist() == [
        shards[n][pos - 1] if pos else bwt.END for _, n, pos in suffixes
    ]


def make_edge_case_texts(length):
    """Build texts with shared substrings near the length threshold, plus runs and duplicates."""
    rng = random.Random(length)
    sources = [
        random_text(n, length, language)
        for n, language in enumerate(["en", "de", "en"])
    ]
    sources += [
        "ab" * 3 * length,
        "😀é" * length,
        "".join(rng.choices("ab", k=5 * length)),
    ]

    def sample_fragment():
        source = rng.choice(sources)
        size = length + rng.randint(-length // 3, length // 8)
        start = rng.randrange(length // 2)
        return source[start : start + size] + random_text(
            rng.random(), rng.randrange(4)
        )

    texts = [
        "".join(sample_fragment() for _ in range(rng.randint(1, 3))) for _ in range(150)
    ]
    boundary_text = random_text(50, length)[: 2 * length]
    repeated_text = random_text(51, length // 5)
    texts += [
        boundary_text[:length],
        f"<{boundary_text[:length]}>",
        boundary_text[length + 1 :],
        f"<{boundary_text[length + 1 :]}>",
    ]
    return [
        *texts,
        texts[0],
        "x" * length,
        "y" * (length + 1),
        "z" * 20 * length,
        f"{repeated_text}|{repeated_text}",
        "",
        None,
    ]


@pytest.mark.parametrize(
    ("length", "merge_symbols"), [(400, 16_384), (400, 100), (48, 2_000)]
)
def test_removed_bytes_match_duplicate_windows(spark, length, merge_symbols):
    texts = make_edge_case_texts(length)
    actual = collect_by_id(
        remove_repeats(make_df(spark, enumerate(texts)), length, merge_symbols)
    )
    encoded_texts = [(text or "").encode() for text in texts]
    window_counts = Counter(
        raw[i : i + length]
        for raw in encoded_texts
        for i in range(len(raw) - length + 1)
    )
    for doc_id, raw in enumerate(encoded_texts):
        mask = bytearray(len(raw))
        for i in range(len(raw) - length + 1):
            if window_counts[raw[i : i + length]] > 1:
                mask[i : i + length] = b"\1" * length
        spans = [(span["start"], span["end"]) for span in actual[doc_id]["removed"]]
        assert spans == [match.span() for match in re.finditer(b"\1+", mask)]
        assert actual[doc_id]["kept_bytes"] == bytes(
            byte for byte, is_removed in zip(raw, mask) if not is_removed
        )
        assert (actual[doc_id]["n_bytes"], actual[doc_id]["n_removed"]) == (
            len(raw),
            sum(mask),
        )


def make_edge_case_passages(word_count):
    """Build passages near the word threshold with mixed whitespace, plus texts below it."""
    rng = random.Random(word_count)
    sources = [random_words(n, 2 * word_count, "de") for n in range(40)]
    sources += [rng.choices("ab", k=2 * word_count), ["a", "b"] * word_count]

    def sample_fragment():
        start = rng.randrange(word_count // 2)
        size = word_count + rng.randint(-2, 3)
        words = rng.choice(sources)[start : start + size] + random_words(
            rng.random(), 1
        )
        return "".join(word + rng.choice([" ", "\n", " \t"]) for word in words)

    texts = [
        "".join(sample_fragment() for _ in range(rng.randint(1, 3))) for _ in range(150)
    ]
    return [
        *texts,
        texts[0],
        " " * 500,
        "x " * word_count,
        "y " * (word_count + 1),
        "z" * 900,
        "",
        None,
    ]


@pytest.mark.parametrize(
    ("count", "merge_symbols"), [(50, 16_384), (50, 100), (6, 2_000)]
)
def test_reported_spans_match_duplicate_passages(spark, count, merge_symbols):
    texts = make_edge_case_passages(count)
    docs_df = make_df(spark, enumerate(texts))
    actual = collect_by_id(
        remove_repeats(docs_df, merge_symbols=merge_symbols, passage_words=count)
    )
    encoded_texts = [(text or "").encode() for text in texts]

    def iter_passages(raw):
        matches = list(re.finditer(rb"\S+", raw))
        for ngram in zip(*(matches[n:] for n in range(count))):
            yield tuple(word[0] for word in ngram), ngram[0].start(), ngram[-1].end()

    passage_counts = Counter(
        passage for raw in encoded_texts for passage, _, _ in iter_passages(raw)
    )
    for doc_id, raw in enumerate(encoded_texts):
        mask = bytearray(len(raw))
        for passage, start, end in iter_passages(raw):
            if passage_counts[passage] > 1:
                mask[start:end] = b"\1" * (end - start)
        for gap in re.finditer(rb"(?<=\S)\s+(?=\S)", raw):
            if mask[gap.start() - 1] and mask[gap.end()]:
                mask[gap.start() : gap.end()] = b"\1" * len(gap[0])
        spans = [(span["start"], span["end"]) for span in actual[doc_id].pop("shared")]
        assert spans == [match.span() for match in re.finditer(b"\1+", mask)]
        assert actual[doc_id].pop("n_shared") == sum(mask)
    assert actual == collect_by_id(remove_repeats(docs_df, merge_symbols=merge_symbols))


@pytest.mark.parametrize(
    "text", [" " * 500, "z" * 500, None], ids=["blank", "one word", "null"]
)
def test_duplicates_below_word_threshold_have_no_shared_passages(spark, text):
    result_df = remove_repeats(make_df(spark, [(None, text)] * 2), passage_words=50)
    rows = result_df.select("n_removed", "n_shared", "shared").collect()
    assert list(map(tuple, rows)) == [(len(text or ""), 0, [])] * 2


def test_passage_below_byte_threshold_is_reported_but_not_removed(spark, tmp_path):
    passage = " ".join(f"w{n}" for n in range(51))
    texts = [
        f"{random_text(1, 80)} ( {passage} )",
        f"[ {passage} ] {random_text(2, 80)}",
        random_text(3, 200),
    ]
    pq.write_table(make_arrow_table(enumerate(texts)), tmp_path / "documents.parquet")
    actual = collect_by_id(jobs.repeated_strings(spark, str(tmp_path)))
    assert [actual[n]["n_shared"] for n in range(3)] == [len(passage), len(passage), 0]
    for doc_id, text in enumerate(texts):
        assert actual[doc_id]["n_removed"] == 0
        assert actual[doc_id]["kept_sha256"] == sha256(text.encode()).hexdigest()
