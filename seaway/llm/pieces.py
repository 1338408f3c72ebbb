"""Tokenizing texts piece by piece, each different piece once.

Byte-pair tokenizers split a text before they merge, and no split spans the
point where white space begins or where a full stop or comma follows a letter
or digit.  A text cut at those points has the tokens of its pieces, one after
the other.  Natural text repeats its pieces, so a worker keeps those it has
seen.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from seaway.llm.text import text_bytes

#: Pieces that a worker remembers before it starts afresh; bounds its memory.
REMEMBERED_PIECES = 700_000

_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_STOP = np.zeros(256, bool)
_STOP[[44, 46]] = True
_ALNUM = np.zeros(256, bool)
_ALNUM[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
# UTF-8 forms of white space outside ASCII; a cut after one would part a run of white space.
_WIDE_SPACE = [*"\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000", *map(chr, range(0x2000, 0x200B))]
_WIDE_2 = np.array([int.from_bytes(c.encode(), "big") for c in _WIDE_SPACE if len(c.encode()) == 2])
_WIDE_3 = np.array([int.from_bytes(c.encode(), "big") for c in _WIDE_SPACE if len(c.encode()) == 3])


def split_pieces(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The pieces of all rows, end to end, and each row's range of pieces; NULL has none."""
    data, offsets = text_bytes(texts)
    if not len(data):
        return pa.array([], pa.large_string()), np.zeros(len(offsets), np.int64)
    space = _SPACE[data]
    cut = np.zeros(len(data), bool)
    cut[1:] = (space[1:] & ~space[:-1]) | (_STOP[data[1:]] & _ALNUM[data[:-1]])
    after = np.flatnonzero(cut)
    after = after[data[after - 1] >= 0x80].astype(np.int64)
    if len(after):
        tail = data[after - 1].astype(np.int64) | data[after - 2].astype(np.int64) << 8
        wide = np.isin(tail, _WIDE_2) | np.isin(tail | data[np.maximum(after - 3, 0)].astype(np.int64) << 16, _WIDE_3)
        cut[after[wide]] = False
    cut[offsets[:-1][offsets[:-1] < len(data)]] = True
    starts = np.flatnonzero(cut)
    bounds = np.append(starts, len(data)).astype(np.int64)
    pieces = pa.Array.from_buffers(pa.large_string(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return pieces, np.searchsorted(starts, offsets)


class PieceEncoder:
    """Token ids of texts by way of their pieces.

    Special strings inside a text become what the tokenizer makes of them by
    default; they hold no white space, full stop or comma, so no cut parts them.
    """

    def __init__(self, definition: str, remembered: int = REMEMBERED_PIECES):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._remembered = remembered
        self.forget()

    def forget(self) -> None:
        """Give up the remembered pieces and their memory."""
        self._slots: dict[str, int] = {}
        self._starts, self._ids, self._n_ids = np.zeros(1 << 16, np.int64), np.zeros(1 << 18, np.uint32), 0
        pa.default_memory_pool().release_unused()

    def _learn(self, pieces: list[str]) -> None:
        encoded = [e.ids for e in self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)]
        lengths = np.fromiter(map(len, encoded), np.int64, len(encoded))
        ids = np.fromiter((i for e in encoded for i in e), np.uint32, int(lengths.sum()))
        at, to = len(self._slots), len(self._slots) + len(pieces)
        if to + 1 > len(self._starts):
            self._starts = np.resize(self._starts, 2 * to + 1)
        if self._n_ids + len(ids) > len(self._ids):
            self._ids = np.resize(self._ids, 2 * (self._n_ids + len(ids)))
        self._starts[at + 1 : to + 1] = self._n_ids + np.cumsum(lengths)
        self._ids[self._n_ids : self._n_ids + len(ids)] = ids
        self._n_ids += len(ids)
        self._slots.update(zip(pieces, range(at, to), strict=True))

    def _slots_of(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        pieces, rows = split_pieces(texts)
        coded = pieces.dictionary_encode()
        different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
        if len(self._slots) > self._remembered:
            self.forget()
        if new := [p for p in different if p not in self._slots]:
            self._learn(new)
        slots = np.fromiter(map(self._slots.__getitem__, different), np.int64, len(different))
        return slots[coded.indices.to_numpy(zero_copy_only=False)] if len(slots) else slots, rows

    def lengths(self, texts: pa.Array) -> np.ndarray:
        """The number of tokens of each row."""
        slots, rows = self._slots_of(texts)
        sums = np.zeros(len(slots) + 1, np.int64)
        np.cumsum(self._starts[slots + 1] - self._starts[slots], out=sums[1:])
        return sums[rows[1:]] - sums[rows[:-1]]

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The token ids of all rows, end to end, and the offsets of the rows."""
        slots, rows = self._slots_of(texts)
        starts, lengths = self._starts[slots], self._starts[slots + 1] - self._starts[slots]
        sums = np.zeros(len(slots) + 1, np.int64)
        np.cumsum(lengths, out=sums[1:])
        return self._ids[np.repeat(starts - sums[:-1], lengths) + np.arange(sums[-1])], sums[rows]


_encoders: dict[int, PieceEncoder] = {}


def worker_encoder(definition: str) -> PieceEncoder:
    """The worker's encoder for a tokenizer definition, made once and kept between tasks."""
    key = hash(definition)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = PieceEncoder(definition)
    return _encoders[key]
