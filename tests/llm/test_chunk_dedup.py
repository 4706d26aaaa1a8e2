"""Test Gear chunking against a byte-by-byte reference, and removal of duplicate passages."""

import re
from itertools import pairwise

import pytest

from tests.llm.support import collect_by_id, make_df, random_text
from tillstone.llm import gear
from tillstone.llm.arrays import Texts
from tillstone.llm.chunk_dedup import remove_repeated_chunks


def reference_chunks(data, spacing):
    rolling_hash, ranks = 0, []
    for end, byte in enumerate(data):
        rolling_hash = ((rolling_hash << 1) + int(gear.GEAR_TABLE[byte])) & 0xFFFF
        if end >= 15:
            ranks.append((data[end - 15] & 0xC0 == 0x80, rolling_hash >> 1, end - 15))
    boundaries = {
        min(ranks[i : i + spacing])[2] for i in range(len(ranks) - spacing + 1)
    }
    return [
        data[start:end] for start, end in pairwise(sorted({0, *boundaries, len(data)}))
    ]


@pytest.mark.parametrize("spacing", [4, 33, 64])
def test_chunks_match_rolling_hash_reference(spacing):
    encoded_texts = [
        text.encode()
        for text in (
            random_text(1, 6000, "de"),
            "",
            "short",
            "a" * 200,
            "😀" * 60,
            random_text(2, 30),
        )
    ]
    texts = Texts.join(encoded_texts)
    spans = gear.chunks(texts, spacing)
    actual = [texts.raw[start:end] for start, end in zip(spans.starts, spans.ends)]
    assert actual == [
        chunk for data in encoded_texts for chunk in reference_chunks(data, spacing)
    ]
    assert all(
        chunk.decode() and len(chunk) < spacing + gear.GEAR_BYTES for chunk in actual
    )


def test_removes_later_duplicates_at_any_offset(spark):
    passage = random_text(1, 60)[:242]
    phrase = random_text(2, 9)
    texts = [
        f"{random_text(10 + n, 40, 'de')[: 3 * n]}{passage}{random_text(99 + n, 50)}"
        for n in range(40)
    ]
    texts += [f"{random_text(200 + n, 70, 'es')} {phrase}" for n in range(5)]
    texts += [random_text(3, 60) * 2, texts[41]]
    actual = collect_by_id(
        remove_repeated_chunks(make_df(spark, reversed(list(enumerate(texts)))))
    )
    assert [
        n for n in actual if not actual[n]["n_removed"] and actual[n]["n_shared"]
    ] in (
        [0, 41],
        [41, 0],
    )
    assert sorted(n for n in actual if actual[n]["text"] == texts[n]) == [
        0,
        40,
        41,
        42,
        43,
        44,
    ]

    seen = set()
    for doc_id, text in enumerate(texts):
        duplicate_mask = b""
        for chunk in reference_chunks(text.encode(), 64):
            duplicate_mask += (b"x" if chunk in seen else b".") * len(chunk)
            seen.add(chunk)
        expected_spans = [
            match.span() for match in re.finditer(b"x{100,}", duplicate_mask)
        ]
        assert [
            (span["start"], span["end"]) for span in actual[doc_id]["removed"]
        ] == expected_spans
        expected_bytes = bytes(
            b
            for i, b in enumerate(text.encode())
            if not any(s <= i < e for s, e in expected_spans)
        )
        assert actual[doc_id]["text"] == expected_bytes.decode()
