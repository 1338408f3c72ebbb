"""Fixed-width bit packing of unsigned integers with numpy."""

from __future__ import annotations

import numpy as np

_GROUP = 64  # values per group: a group of w-bit values fills w whole 64-bit words


def bits_for(n_values: int) -> int:
    """The fewest bits that tell ``n_values`` different ids apart, at least one."""
    return max(1, (n_values - 1).bit_length())


def pack(values: np.ndarray, width: int) -> bytes:
    """Values below 2**width (width at most 32) as little-endian 64-bit words, ``width`` words per 64 values."""
    groups = -(-len(values) // _GROUP)
    padded = np.zeros(groups * _GROUP, np.uint64)
    padded[: len(values)] = values
    columns, words = padded.reshape(groups, _GROUP), np.zeros((groups, width), np.uint64)
    for k in range(_GROUP):
        word, shift = divmod(k * width, 64)
        words[:, word] |= columns[:, k] << np.uint64(shift)
        if shift + width > 64:
            words[:, word + 1] |= columns[:, k] >> np.uint64(64 - shift)
    return words.astype("<u8").tobytes()


def unpack(packed: bytes | memoryview, width: int, first: int, end: int) -> np.ndarray:
    """Values ``first`` up to ``end``, reading only the groups that hold them."""
    if end <= first:
        return np.zeros(0, np.uint32)
    from_group, to_group = first // _GROUP, -(-end // _GROUP)
    words = np.frombuffer(packed, "<u8", (to_group - from_group) * width, from_group * width * 8)
    words = words.reshape(-1, width)
    columns, mask = np.empty((len(words), _GROUP), np.uint32), np.uint64((1 << width) - 1)
    for k in range(_GROUP):
        word, shift = divmod(k * width, 64)
        value = words[:, word] >> np.uint64(shift)
        if shift + width > 64:
            value = value | words[:, word + 1] << np.uint64(64 - shift)
        columns[:, k] = value & mask
    skipped = from_group * _GROUP
    return columns.ravel()[first - skipped : end - skipped]
