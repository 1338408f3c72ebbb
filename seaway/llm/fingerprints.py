"""Short fingerprints of texts that tell how much two texts share, in SQL functions only.

A text is the set of its 5-word shingles.  Every shingle is hashed once; the
hash names one of 256 bins and each bin keeps its smallest hash.  An empty bin
borrows from the first filled bin in an order of its own, the same for all
texts, so texts with few shingles compare as fairly as long ones.  Of every
bin only the lowest 4 bits are stored, 16 bins to a 64-bit number, and the
likeness of two fingerprints allows for bits that agree by chance.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from seaway.llm.text import WORD_PATTERN

SHINGLE_WORDS = 5
BINS = 256
BITS = 4
_PER_LONG = 64 // BITS
_BY_CHANCE = 2.0**-BITS
ASKED_FIRST = 12


_draw = random.Random(BINS)
#: For every bin, all bins in the order in which it asks them for a value, and each bin's place in that order.
_ORDERS = [_draw.sample(range(BINS), BINS) for _ in range(BINS)]
_RANKS = [sorted(range(BINS), key=order.__getitem__) for order in _ORDERS]


def _table(rows: list[list[int]]) -> Column:
    return F.from_json(F.lit(json.dumps(rows)), "array<array<int>>")


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    # A lambda variable holds the value, so it is computed once however often it is used.
    return F.transform(F.array(value), use)[0]


def _bin(shingle: Column) -> Column:
    """The bin, 0 to 255, that a hash names by its highest bits; greater hashes never name lesser bins."""
    return F.shiftright(shingle, 64 - (BINS - 1).bit_length()).cast("int") + BINS // 2


def _shingles(words: Column) -> Column:
    def shingle(word: Column, i: Column) -> Column:
        return F.xxhash64(word, *(F.get(words, i + k) for k in range(1, SHINGLE_WORDS)))

    return F.transform(F.slice(words, 1, F.greatest(F.size(words) - (SHINGLE_WORDS - 1), F.lit(1))), shingle)


def _filled_bins(shingles: Column) -> Column:
    """The smallest hash of every bin that has one; hashes of a bin lie side by side when sorted."""
    return _with(F.sort_array(shingles), lambda s: F.filter(
        s, lambda x, i: (i == 0) | (_bin(x) != _bin(F.get(s, i - 1)))))


def _with_gaps(filled: Column) -> Column:
    """The filled bins' values at the places of their bins, NULL between them."""
    none = F.lit(None).cast("bigint")

    def spaced(x: Column, i: Column) -> Column:
        before = F.coalesce(_bin(F.get(filled, i - 1)), F.lit(-1))
        return F.concat(F.array_repeat(none, _bin(x) - before - 1), F.array(x))

    tail = F.array_repeat(none, BINS - 1 - _bin(F.element_at(filled, -1)))
    return F.concat(F.flatten(F.transform(filled, spaced)), tail)


def _all_bins(filled: Column) -> Column:
    """A value for each bin: its own, or that of the first filled bin in its order of borrowing."""
    def fill(values: Column) -> Column:
        def value(own: Column, b: Column) -> Column:
            # Most bins find a lender at once; where few bins are filled, comparing those few is quicker.
            asked = [F.get(values, F.get(F.get(_table(_ORDERS), b), F.lit(k))) for k in range(ASKED_FIRST)]
            first = F.array_min(F.transform(filled, lambda x: F.get(F.get(_table(_RANKS), b), _bin(x))))
            return F.coalesce(own, *asked, F.get(values, F.get(F.get(_table(_ORDERS), b), first)))

        return F.transform(values, value)

    return _with(_with_gaps(filled), fill)


def _packed(values: Column) -> Column:
    def pack(values: Column, first: Column) -> Column:
        return F.aggregate(F.slice(values, first, _PER_LONG), F.lit(0).cast("long"),
                           lambda acc, x: F.shiftleft(acc, BITS).bitwiseOR(x))

    # Hashed again with its bin, a value that many bins borrowed agrees by chance in each of them alone.
    low = F.transform(values, lambda x, b: F.xxhash64(x, b).bitwiseAND(F.lit(2**BITS - 1)))
    return _with(low, lambda values: F.transform(F.sequence(F.lit(1), F.lit(BINS), F.lit(_PER_LONG)), lambda i: pack(values, i)))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text: 16 numbers that pack 256 bins of 4 bits.

    Equal texts have equal fingerprints.  A text of one to four words is one
    shingle; NULL and texts without words have an empty fingerprint.
    """
    words = F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), F.lit(0))
    filled = _with(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _filled_bins(_shingles(hashes)))
    return _with(filled, lambda f: F.when(F.size(f) == 0, F.array().cast("array<bigint>"))
                 .otherwise(_packed(F.when(F.size(f) == BINS, f).otherwise(_all_bins(f)))))


def fingerprint_text(packed: Column) -> Column:
    """A fingerprint as hexadecimal text, one digit for each bin."""
    return F.array_join(F.transform(packed, lambda x: F.lpad(F.hex(x), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two texts have in common, 0 to 1, from their fingerprints.

    Two empty fingerprints are alike (1); an empty one is unlike any other (0).
    """
    def differing(x: Column, y: Column) -> Column:
        bits = x.bitwiseXOR(y)
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 1))
        bits = bits.bitwiseOR(F.shiftrightunsigned(bits, 2))
        return F.bit_count(bits.bitwiseAND(F.lit(0x1111111111111111)))

    unlike = F.aggregate(F.zip_with(a, b, differing), F.lit(0), lambda acc, n: acc + n)
    share = ((1 - unlike / F.lit(float(BINS))) - _BY_CHANCE) / (1 - _BY_CHANCE)
    return (F.when((F.size(a) == 0) & (F.size(b) == 0), F.lit(1.0))
            .when((F.size(a) == 0) | (F.size(b) == 0), F.lit(0.0))
            .otherwise(F.greatest(F.lit(0.0), share)))
