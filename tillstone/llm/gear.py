"""Content-defined chunking with a gear rolling hash.

The 16-bit hash is updated per byte as ``h = (h << 1) + GEAR_TABLE[byte]``, so it depends on only
16 bytes. A boundary is placed wherever the hash is the minimum of ``spacing`` consecutive positions.
Unlike testing the hash against a mask, this bounds the chunk size without forced boundaries, so
two copies of a passage are always chunked identically except near its ends, regardless of context.
"""

from __future__ import annotations

import numpy as np

from tillstone.llm.arrays import Spans, Texts, expand_ranges, mix64

GEAR_BYTES = 16
GEAR_TABLE = mix64(np.arange(1, 257)).astype(np.uint16)

# Data is processed in blocks small enough for each position to fit in 16 bits, packed with its hash.
_HASH_BLOCK_SIZE = 1 << 15


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Hash the 16-byte window starting at each position, by doubling instead of a per-byte loop."""
    hashes = GEAR_TABLE.take(data)
    for step in (1, 2, 4, 8):
        hashes = hashes[:-step] * np.uint16(1 << step) + hashes[step:]
    return hashes


def boundary_margin(spacing: int) -> int:
    """Return the maximum number of bytes of a passage outside the chunks all its copies share."""
    return 2 * (spacing - 1) + GEAR_BYTES


def chunks(texts: Texts, spacing: int) -> Spans:
    """Split each text at character boundaries into chunks averaging ``spacing / 2`` bytes.

    Chunks are at most ``spacing`` bytes, except a text's last, which may be up to 15 bytes longer.
    """
    data = np.frombuffer(texts.raw, np.uint8)
    lookahead = spacing + GEAR_BYTES - 2
    within_text = np.ones(len(data), np.bool_)
    ends = texts.bounds[1:]
    within_text[
        expand_ranges(np.maximum(ends - lookahead, texts.bounds[:-1]), ends)
    ] = False
    is_boundary = np.zeros(len(data) + 1, np.bool_)
    is_boundary[texts.bounds] = True
    positions = np.arange(_HASH_BLOCK_SIZE + spacing, dtype=np.uint32)
    for start in range(0, len(data) - lookahead, _HASH_BLOCK_SIZE):
        block = data[start : start + _HASH_BLOCK_SIZE + lookahead]
        hashes = gear_hashes(block) >> 1
        is_continuation_byte = block[: len(hashes)] & 0xC0 == 0x80
        hashes |= is_continuation_byte * np.uint16(1 << 15)
        minima = _sliding_minima(
            hashes.astype(np.uint32) << 16 | positions[: len(hashes)], spacing
        )
        minima = minima[within_text[start : start + len(minima)]]
        is_boundary[start:][minima.astype(np.uint16)] = True
    chunk_bounds = np.flatnonzero(is_boundary)
    return texts.spans(chunk_bounds[:-1], chunk_bounds[1:])


def _sliding_minima(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values
