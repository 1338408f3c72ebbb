"""Words and word hashes of Arrow text columns, computed on their byte buffers.

A word is a maximal run of characters other than space and the ASCII controls
9 to 13.  All separators are single ASCII bytes, so words can be found on the
UTF-8 bytes without decoding them.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: The same definition of a word for SQL functions.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SLICE_BYTES = 2 << 20
_SEGMENT = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_STEP = np.uint64(0xD6E8FEB86659FD93)
_STEP_INVERSE = np.uint64(pow(int(_STEP), -1, 1 << 64))

_SEPARATOR = np.zeros(256, bool)
_SEPARATOR[[32, *range(9, 14)]] = True
_BYTE_VALUES = np.random.default_rng(20240501).integers(1, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED_VALUES = _BYTE_VALUES.copy()
_FOLDED_VALUES[65:91] = _BYTE_VALUES[97:123]

_powers: dict[int, np.ndarray] = {}


class Words(NamedTuple):
    """Words of a text column: hash, first byte and end byte of each, and each row's range of words."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    rows: np.ndarray
    data: np.ndarray


def powers(base: np.uint64, n: int) -> np.ndarray:
    """The powers 0 to at least n of an odd base modulo 2**64, kept between calls."""
    table = _powers.get(int(base))
    if table is None or len(table) <= n:
        steps = np.full(max(n, _SEGMENT) + 1, base, np.uint64)
        steps[0] = 1
        table = _powers[int(base)] = np.cumprod(steps, dtype=np.uint64)
    return table


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits; different values stay different."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(32))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all rows, end to end, and the offsets of the rows; NULL counts as empty text."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def byte_slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``limit`` bytes of text, or one longer text."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        ends, at = np.cumsum(sizes, dtype=np.int64), 0
        while at < batch.num_rows:
            done = ends[at - 1] if at else 0
            to = max(at + 1, int(np.searchsorted(ends, done + limit, "right")))
            yield batch.slice(at, to - at)
            at = to


def find_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """All words of a text column with 64-bit hashes; ``fold_case`` reads A-Z as a-z."""
    data, offsets = text_bytes(texts)
    inside = ~_SEPARATOR[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    values = _FOLDED_VALUES if fold_case else _BYTE_VALUES
    hashes = np.empty(len(starts), np.uint64)
    runs = np.searchsorted(starts, np.arange(0, len(data) + _SEGMENT, _SEGMENT))
    for a, b in zip(runs[:-1], runs[1:], strict=True):
        if a == b:
            continue
        base, end = starts[a], ends[b - 1]
        sums = np.zeros(end - base + 1, np.uint64)
        np.cumsum(values[data[base:end]] * powers(_BASE, end - base)[: end - base], out=sums[1:])
        hashes[a:b] = (sums[ends[a:b] - base] - sums[starts[a:b] - base]) * powers(_BASE_INVERSE, end - base)[starts[a:b] - base]
    return Words(mixed(hashes), starts, ends, np.searchsorted(starts, offsets), data)


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of every run of ``size`` consecutive word hashes, by the run's first word."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(_STEP, len(words))[: len(words)], out=sums[1:])
    return mixed((sums[size:] - sums[:-size]) * powers(_STEP_INVERSE, n)[:n])
