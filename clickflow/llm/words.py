"""Words of many texts at once, as arrays of 64-bit hashes.

A word is a run of ASCII digits, letters and non-ASCII characters; ``A-Z`` counts as
``a-z`` and everything else separates words. In UTF-8 this is a property of single bytes,
so a whole record batch is scanned with a few array operations and no Python per word.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Byte of a word in lower case, or 0 for a byte that separates words.
WORD_BYTES = np.array(
    [b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 0 for b in range(256)],
    dtype=np.uint8,
)
_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values, so that similar inputs give unrelated outputs."""
    x = values ^ (values >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


_CODES = mix(np.arange(1, 257, dtype=np.uint64))
_POWERS = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the multiplier and of its inverse modulo 2^64; kept and extended as texts get longer."""
    if len(_POWERS["up"]) < length:
        for name, base in (("up", _MULTIPLIER), ("down", _INVERSE)):
            table = np.full(max(length, 1 << 16), base, np.uint64)
            table[0] = 1
            _POWERS[name] = np.cumprod(table, dtype=np.uint64)
    return _POWERS["up"], _POWERS["down"]


class Words(NamedTuple):
    """Words of consecutive texts; the words of text i are ``first[i]`` to ``first[i + 1]``."""

    hashes: np.ndarray
    first: np.ndarray
    #: byte positions within ``data``, end exclusive
    starts: np.ndarray
    ends: np.ndarray
    #: UTF-8 bytes of all texts, and where each text begins
    data: np.ndarray
    offsets: np.ndarray


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offset of each text (null: empty)."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if not len(texts) or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def scan_words(texts: pa.Array, word_bytes: np.ndarray = WORD_BYTES) -> Words:
    """Find and hash every word of every text; ``word_bytes`` gives what each byte counts as, 0 for separators."""
    data, offsets = utf8(texts)
    inside = word_bytes[data] > 0
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # words never run on into the next text
    start[edges] |= inside[edges]
    end[edges - 1] |= inside[edges - 1]
    starts, ends = np.flatnonzero(start), np.flatnonzero(end) + 1
    if not len(starts):
        return Words(np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), starts, ends, data, offsets)
    up, down = _powers(len(data))
    hashes = np.add.reduceat((_CODES[word_bytes] * (word_bytes > 0))[data] * up[: len(data)], starts) * down[starts]
    return Words(mix(hashes), np.searchsorted(starts, offsets), starts, ends, data, offsets)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words that begin at each word; windows past the end are cut short."""
    total = np.zeros(len(hashes), np.uint64)
    for k in range(min(size, len(hashes))):
        factor = np.uint64(pow(_MULTIPLIER, k + 1, 1 << 64))
        total[: len(hashes) - k] += hashes[k:] * factor
    return mix(total)


def window_starts(first: np.ndarray, size: int) -> np.ndarray:
    """For every word, whether a window of ``size`` words that begins there stays within its text."""
    counts = np.diff(first)
    return np.arange(first[-1]) <= np.repeat(first[1:] - size, counts)


def text_blocks(batches: Iterable[pa.RecordBatch], column: str, block_bytes: int = 1 << 21) -> Iterator[pa.RecordBatch]:
    """Cut record batches into runs of rows with about ``block_bytes`` of text; a longer text is a run of its own.

    Array work needs many bytes per byte of text, so this keeps a task's memory bounded."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False).astype(np.int64)
        block = (np.cumsum(sizes) - sizes) // block_bytes + np.cumsum(sizes >= block_bytes)
        cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            yield batch.slice(low, high - low)
