"""Vectorized NumPy operations on batches of texts stored in one contiguous byte buffer."""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

_SHORT_SPAN = 64
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a translation table that maps bytes in a character class to 1 and all others to 0."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NOT_SPACE = byte_class(rb"[^\x20\x09-\x0D]")
CHARACTER_START = byte_class(rb"[^\x80-\xBF]")


@dataclass(frozen=True)
class Spans:
    """Sorted byte ranges. The spans of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return owners(self.counts)

    @property
    def covered(self) -> np.ndarray:
        """The total length of each text's spans, in bytes."""
        return segment_sums(self.ends - self.starts, self.bounds)


@dataclass(frozen=True)
class Texts:
    """Concatenated UTF-8 texts. Text ``i`` is ``raw[bounds[i]:bounds[i + 1]]``; nulls are empty."""

    raw: bytes
    bounds: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> Texts:
        return cls.join(
            [text or b"" for text in column.cast(pa.large_binary()).to_pylist()]
        )

    @classmethod
    def join(cls, texts: list[bytes]) -> Texts:
        return cls(b"".join(texts), offsets([len(text) for text in texts]))

    @classmethod
    def unpack(cls, column: pa.Array) -> Texts:
        return cls.join(
            list(map(zstandard.ZstdDecompressor().decompress, column.to_pylist()))
        )

    def packed(self) -> list[bytes]:
        """Compress each text with zstd for a shuffle. Spark's fast codec compresses prose poorly."""
        return list(map(zstandard.ZstdCompressor(level=1).compress, self))

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __iter__(self):
        return (self.raw[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    def lowered(self) -> Texts:
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.raw.lower(), self.bounds)

    def marks(self, class_table: bytes) -> np.ndarray:
        return np.frombuffer(self.raw.translate(class_table), np.bool_)

    def count(self, class_table: bytes) -> np.ndarray:
        """Count the bytes in each text that match a :func:`byte_class`."""
        return segment_sums(self.marks(class_table), self.bounds)

    def runs(self, class_table: bytes) -> Spans:
        """Find maximal runs of bytes in a class, such as words. Runs never cross text boundaries."""
        mask = self.marks(class_table)
        continues_run = np.zeros(len(mask) + 1, np.bool_)
        np.logical_and(mask[:-1], mask[1:], out=continues_run[1:-1])
        continues_run[self.bounds] = False
        return self.spans(
            np.flatnonzero(mask > continues_run[:-1]),
            np.flatnonzero(mask > continues_run[1:]) + 1,
        )

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Assign sorted, non-empty ranges to their texts."""
        return Spans(starts, ends, np.searchsorted(starts, self.bounds))

    def union(self, starts: np.ndarray, ends: np.ndarray) -> Spans:
        """Merge overlapping or adjacent non-empty ranges within each text."""
        shifts = np.searchsorted(self.bounds, starts, "right")
        first_indices, merged_ends = merge_ranges(starts + shifts, ends + shifts)
        return self.spans(starts[first_indices], merged_ends - shifts[first_indices])

    def without(self, spans: Spans) -> list[bytes]:
        """Return each text with its spans removed."""
        starts = [0, *spans.ends.tolist()]
        ends = [*spans.starts.tolist(), len(self.raw)]
        remaining = b"".join(self.raw[start:end] for start, end in zip(starts, ends))
        return list(Texts(remaining, offsets(self.sizes - spans.covered)))

    def listed(self, spans: Spans) -> pa.Array:
        """Return each text's spans as a list of ``(start, end)`` offsets relative to that text."""
        base = self.bounds[spans.owners]
        pairs = pa.StructArray.from_arrays(
            [spans.starts - base, spans.ends - base], ["start", "end"]
        )
        return to_list_array(pairs, spans.bounds)

    def hashes(self, spans: Spans) -> np.ndarray:
        """Compute a 64-bit hash of the bytes in each span."""
        blocks = np.ndarray(len(self.raw) + 1, "<u8", self.raw + bytes(8), strides=(1,))
        lengths = spans.ends - spans.starts
        first_block = blocks[spans.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
        hashes = mix64(
            first_block ^ lengths.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        )
        pending = np.flatnonzero((lengths > 8) & (lengths <= _SHORT_SPAN))
        for offset in range(8, _SHORT_SPAN, 8):
            remaining = lengths[pending] - offset
            block = (
                blocks[spans.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        long_indices = np.flatnonzero(lengths > _SHORT_SPAN)
        ranges = zip(
            spans.starts[long_indices].tolist(), spans.ends[long_indices].tolist()
        )
        digests = (
            xxhash.xxh3_64_intdigest(self.raw[start:end]) for start, end in ranges
        )
        hashes[long_indices] = np.fromiter(digests, np.uint64, len(long_indices))
        return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit values."""
    values = values.astype(np.uint64)
    values ^= values >> np.uint64(30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def offsets(counts) -> np.ndarray:
    """Return the boundary offsets of consecutive segments with the given sizes."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def owners(counts: np.ndarray) -> np.ndarray:
    """Return each element's segment index, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(counts)), counts)


def expand_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Expand the ranges into one concatenated array of positions."""
    bounds = offsets(ends - starts)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], ends - starts)


def mark_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Flag the first element and each one that differs from its predecessor in any column."""
    changed = np.zeros(len(columns[0]), np.bool_)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def mark_duplicates(keys: np.ndarray) -> np.ndarray:
    """Flag all occurrences of keys that appear more than once."""
    order = np.argsort(keys)
    repeat_indices = np.flatnonzero(~mark_run_starts(keys[order]))
    is_duplicate = np.zeros(len(keys), np.bool_)
    is_duplicate[order[repeat_indices]] = is_duplicate[order[repeat_indices - 1]] = True
    return is_duplicate


def lookup_sorted(keys: np.ndarray, sorted_keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    indices = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return np.where(sorted_keys[indices] == keys, indices, -1)


def segment_sums(values: np.ndarray, bounds: np.ndarray, dtype=np.int64) -> np.ndarray:
    """Sum each segment, returning 0 for empty segments."""
    sums = np.zeros(len(bounds) - 1, dtype)
    non_empty = np.flatnonzero(np.diff(bounds))
    sums[non_empty] = np.add.reduceat(values, bounds[non_empty], dtype=dtype)
    return sums


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges; return each result's first input index and its end."""
    order = np.argsort(starts, kind="stable")
    running_max_end = np.maximum.accumulate(ends[order])
    is_boundary = np.ones(len(order) + 1, np.bool_)
    is_boundary[1:-1] = starts[order][1:] > running_max_end[:-1]
    return order[is_boundary[:-1]], running_max_end[is_boundary[1:]]


def split_by_size(sizes: np.ndarray, target_size: int) -> list[tuple[int, int]]:
    """Split consecutive items into index ranges that exceed ``target_size`` by less than one item."""
    chunk_starts = np.flatnonzero(mark_run_starts(offsets(sizes)[:-1] // target_size))
    return list(pairwise([*chunk_starts.tolist(), len(sizes)]))


def to_list_array(values, bounds: np.ndarray) -> pa.Array:
    """Convert consecutive segments to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def flatten_list_array(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Flatten an Arrow list array into elements and their row indices. Nulls count as empty lists."""
    return column.flatten(), owners(column.value_lengths().fill_null(0).to_numpy())
