"""Byte-level BPE encoding and decoding with the ``tokenizers`` library, over Arrow batches.

The library merges characters, so every byte is mapped to a printable character. Decoding maps
those characters back to bytes before converting to text, because a multi-byte character may be
split across tokens. Both directions run in a single pass with no shuffle.
"""

from __future__ import annotations

import base64
import os
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, models, pre_tokenizers

from tillstone.llm.arrays import (
    CHARACTER_START,
    Texts,
    byte_class,
    to_list_array,
    offsets,
    owners,
    split_by_size,
)
from tillstone.llm.corpus import annotate, release_memory

MAX_VOCABULARY_BYTES = 64 << 20

# Printable bytes map to themselves. The rest map to consecutive code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_NON_PRINTABLE_BYTES = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
BYTE_TO_CHARACTER = {b: b for b in _PRINTABLE_BYTES} | {
    b: 256 + n for n, b in enumerate(_NON_PRINTABLE_BYTES)
}
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}

# The pre-tokenizer regex always starts a new match at the last whitespace character of a run and at
# a non-letter following a letter, so splitting the text there does not change its tokens.
_SPACE = byte_class(rb"[ \n]")
_NEVER_SPACE = byte_class(rb"[^\x00-\x20\xC2\xE1-\xE3]")
_LETTER = byte_class(rb"[A-Za-z]")
_NEVER_LETTER = byte_class(rb"[^A-Za-z\x80-\xFF]")

_ENCODE_BATCH_BYTES = 4 << 20
_TOKENIZER_BATCH_SIZE = 1 << 13
_MAX_CACHE_BYTES = 8 << 20


class Vocabulary:
    """A byte-level BPE vocabulary mapping tokens to ranks. Lower-ranked merges apply first."""

    def __init__(self, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self.ranks = ranks
        self._words = pa.array([], pa.large_binary())
        self._word_ids = pa.array([], pa.list_(pa.int32()))

    @classmethod
    def read(
        cls, filename: str = "byte_bpe_50k.tiktoken", folder: str | None = None
    ) -> Vocabulary:
        """Load one base64 token and its rank per line. ``folder`` defaults to ``TOKENIZER_DIR``."""
        path = os.path.join(folder or os.environ["TOKENIZER_DIR"], filename)
        if os.path.getsize(path) > MAX_VOCABULARY_BYTES:
            raise ValueError(f"{path} is too large to send to every executor")
        with open(path, "rb") as lines:
            pairs = (line.split() for line in lines if line.strip())
            return cls({base64.b64decode(token): int(rank) for token, rank in pairs})

    def __reduce__(self):
        return Vocabulary, (self.ranks,)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        token_to_id = {
            t.decode("latin-1").translate(BYTE_TO_CHARACTER): r
            for t, r in self.ranks.items()
        }
        merges = [
            (token[:split_at], token[split_at:])
            for token in sorted(token_to_id, key=token_to_id.get)
            for split_at in range(1, len(token))
            if token[:split_at] in token_to_id and token[split_at:] in token_to_id
        ]
        tokenizer = Tokenizer(models.BPE(token_to_id, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
            add_prefix_space=False, use_regex=True
        )
        return tokenizer

    @cached_property
    def token_bytes(self) -> pa.Array:
        """The raw bytes of each token id, via the inverse byte mapping. Null for unused ids."""
        tokens = map(self.tokenizer.id_to_token, range(max(self.ranks.values()) + 1))
        raw_tokens = [
            t and t.translate(CHARACTER_TO_BYTE).encode("latin-1") for t in tokens
        ]
        return pa.array(raw_tokens, pa.binary())

    @cached_property
    def token_sizes(self) -> np.ndarray:
        return pc.binary_length(self.token_bytes).fill_null(0).to_numpy()

    def encode(self, texts: Texts) -> pa.ListArray:
        """Return the token ids of each text. Words repeat, so only cache misses are tokenized."""
        is_boundary = np.zeros(len(texts.raw) + 1, np.bool_)
        is_boundary[:-2] = texts.marks(_SPACE)[:-1] & texts.marks(_NEVER_SPACE)[1:]
        is_boundary[np.maximum(texts.bounds - 1, 0)] = False
        is_boundary[1:-1] |= texts.marks(_LETTER)[:-1] & texts.marks(_NEVER_LETTER)[1:]
        is_boundary[texts.bounds] = True
        word_bounds = np.flatnonzero(is_boundary)
        buffers = [None, pa.py_buffer(word_bounds), pa.py_buffer(texts.raw)]
        words = pa.Array.from_buffers(
            pa.large_binary(), len(word_bounds) - 1, buffers
        ).dictionary_encode()
        encoded = self._recall(words.dictionary).take(words.indices)
        return to_list_array(
            encoded.values,
            encoded.offsets.to_numpy()[np.searchsorted(word_bounds, texts.bounds)],
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct words, reading and updating a size-bounded LRU cache."""
        word_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[word_indices[word_indices >= 0]] = np.flatnonzero(
            word_indices >= 0
        )
        uncached_words = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(
            len(uncached_words)
        )
        all_words = pa.concat_arrays([self._words, uncached_words])
        ids = pa.concat_arrays([self._word_ids, self._encode_words(uncached_words)])
        lru_order = np.concatenate([cache_indices, np.flatnonzero(word_indices < 0)])
        lru_order = lru_order[
            np.cumsum(pc.binary_length(all_words).to_numpy()[lru_order])
            <= _MAX_CACHE_BYTES
        ]
        self._words, self._word_ids = all_words.take(lru_order), ids.take(lru_order)
        return ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        words = [word.decode(errors="replace") for word in words.to_pylist()]
        sizes = pc.binary_length(pa.array(words, pa.large_string())).to_numpy()
        encodings = (
            self.tokenizer.encode(
                words[start:end], is_pretokenized=True, add_special_tokens=False
            )
            for start, end in split_by_size(sizes, _TOKENIZER_BATCH_SIZE)
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        return to_list_array(
            ids, np.searchsorted(offsets(self.token_sizes[ids]), offsets(sizes))
        )

    def character_ranges(self, ids: pa.ListArray) -> tuple[pa.Array, pa.Array]:
        """Return token start and end offsets in code points, widened to whole characters."""
        bounds = ids.offsets.to_numpy()
        tokens = ids.values.to_numpy()
        char_counts, starts_mid_char = self._token_characters
        char_offsets = offsets(char_counts[tokens])
        row_starts = char_offsets[bounds[:-1]][owners(np.diff(bounds))]
        starts = char_offsets[:-1] - row_starts - starts_mid_char[tokens]
        ends = char_offsets[1:] - row_starts
        return to_list_array(starts.astype(np.int32), bounds), to_list_array(
            ends.astype(np.int32), bounds
        )

    @cached_property
    def _token_characters(self) -> tuple[np.ndarray, np.ndarray]:
        """The number of characters starting in each token, and whether it starts mid-character."""
        tokens = Texts.of(self.token_bytes)
        is_char_start = np.append(tokens.marks(CHARACTER_START), True)[
            tokens.bounds[:-1]
        ]
        return tokens.count(CHARACTER_START).astype(np.int32), ~is_char_start

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to bytes. Null or unknown ids decode to U+FFFD."""
        tokens = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(tokens, 0), pc.less(tokens, len(self.token_bytes))
        )
        raw_tokens = self.token_bytes.take(
            pc.if_else(in_range, tokens, None)
        ).fill_null("�".encode())
        bounds = offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(to_list_array(raw_tokens, bounds), b"")


def encode(
    docs: DataFrame,
    vocabulary: Vocabulary,
    with_offsets: bool = True,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each ``text`` without truncation, adding ``token_ids`` and ``n_tokens``.

    ``with_offsets`` adds ``token_starts`` and ``token_ends``, each token's range in code points.
    ``round_trip`` adds ``decoded_bytes`` as :func:`decode` would, in the same Python worker.
    There is no special-token handling: such strings are encoded as ordinary text.

    Rows are encoded independently, including duplicates. A null or empty text has no tokens.
    Existing columns with the output names are replaced, and others pass through.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_texts(column):
        ids = broadcast_vocab.value.encode(Texts.of(column))
        columns = {"token_ids": ids, "n_tokens": ids.value_lengths()}
        if with_offsets:
            columns["token_starts"], columns["token_ends"] = (
                broadcast_vocab.value.character_ranges(ids)
            )
        if round_trip:
            columns["decoded_bytes"] = broadcast_vocab.value.decode(ids)
        release_memory()
        return columns

    schema = "token_ids array<int>, n_tokens long"
    schema += ", token_starts array<int>, token_ends array<int>" if with_offsets else ""
    schema += ", decoded_bytes binary" if round_trip else ""
    return annotate(docs, encode_texts, schema, budget=_ENCODE_BATCH_BYTES)


def decode(
    df: DataFrame, vocabulary: Vocabulary, column: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids, adding ``decoded_bytes`` and ``decoded_text``.

    The bytes are exact even for a token window that starts or ends mid-character; the text has
    U+FFFD there. A null or unknown id is U+FFFD in both, and a null list decodes as empty.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)

    def decode_ids(ids):
        decoded = broadcast_vocab.value.decode(ids)
        text = [raw.decode(errors="replace") for raw in decoded.to_pylist()]
        return {"decoded_bytes": decoded, "decoded_text": text}

    return annotate(
        df, decode_ids, "decoded_bytes binary, decoded_text string", column=column
    )
