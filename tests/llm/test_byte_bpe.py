"""Test that token ids match tiktoken's and decode back to the original bytes."""

import os
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from tests.llm.support import collect_by_id, make_df
from tillstone.llm.arrays import Texts
from tillstone.llm.byte_bpe import Vocabulary, decode, encode
from tillstone.llm.jobs import token_round_trip

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_STRINGS = [
    *" \n\t\r\0\x1c\x85\xa0 　'sAé1.漢😀́",
    "  ",
    "'ll",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read()


@pytest.fixture(scope="module")
def expected_ids(vocabulary):
    return tiktoken.Encoding(
        "own",
        pat_str=PRETOKENIZER_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(
    strategies.lists(
        strategies.lists(strategies.sampled_from(EDGE_CASE_STRINGS)).map("".join),
        min_size=1,
    )
)
def test_word_splitting_preserves_token_ids(vocabulary, expected_ids, texts):
    ids = vocabulary.encode(Texts.of(pa.array(texts)))
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_sample_data_matches_tiktoken(spark, sample_dir, expected_ids):
    actual = collect_by_id(token_round_trip(spark, sample_dir))
    for row in pq.read_table(f"{sample_dir}/documents.parquet").to_pylist():
        ids = expected_ids(row["text"])
        assert actual[row["doc_id"]] == {
            "doc_id": row["doc_id"],
            "n_tokens": len(ids),
            "ids_sha256": sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": sha256(row["text"].encode()).hexdigest(),
            "n_chars": len(row["text"]),
        }


def test_offsets_match_tokenizers_library(spark, vocabulary):
    texts = ["naïve  😀 漢字\n\nend ", "𝔘x", ""]
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    )
    tokenizer.post_processor = None
    for doc_id, row in collect_by_id(
        encode(make_df(spark, enumerate(texts)), vocabulary)
    ).items():
        assert (
            list(zip(row["token_starts"], row["token_ends"]))
            == tokenizer.encode(texts[doc_id]).offsets
        )


def test_partial_utf8_sequences_decode_to_exact_bytes(spark, vocabulary, expected_ids):
    ids = expected_ids("a😀")
    id_sequences = [ids, ids[:-1], ids[-1:], None, [ids[0], None, -1, 10**6]]
    df = spark.createDataFrame(
        list(enumerate(id_sequences)), "doc_id long, token_ids array<int>"
    )
    actual = collect_by_id(decode(df, vocabulary))
    assert [actual[n]["decoded_text"] for n in range(5)] == [
        "a😀",
        "a�",
        "�",
        "",
        "a���",
    ]
    assert actual[1]["decoded_bytes"] + actual[2]["decoded_bytes"] == "a😀".encode()
