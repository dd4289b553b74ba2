"""Vectorized word splitting and hashing for blocks of texts, with no Python object per word.

A word is a run of bytes other than ASCII whitespace (space, and tab through carriage return).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from tillroll.llm.arrays import GOLDEN_RATIO_64, bytes_of, mix64

_LONG_WORD_BYTES = 64
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


class Spans(NamedTuple):
    """Ordered byte ranges within a block, with the number of ranges per text."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each span's bytes."""
        windows = sliding_uint64_view(self.data)
        hashes = windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(self.lengths, 8)]
        hashes = mix64(hashes) + self.lengths.view(np.uint64) * GOLDEN_RATIO_64
        pending = np.flatnonzero(self.lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = self.lengths[pending] - offset
            chunk = (
                windows[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for span in pending:
            start = self.starts[span]
            hashes[span] = xxhash.xxh3_64_intdigest(
                self.data[start : start + self.lengths[span]]
            )
        return hashes


def find_word_spans(texts: pa.Array) -> Spans:
    """Return the word spans of each text. A null text has no spans."""
    data, offsets = bytes_of(texts)
    return mask_to_spans(~is_space(data), data, offsets)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 32) | (data - np.uint8(9) < 5)


def mask_to_spans(mask: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> Spans:
    """Return the maximal runs of bytes selected by ``mask``, split at text boundaries."""
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = mask[1:] & mask[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(mask & ~is_continuation[:-1])
    ends = np.flatnonzero(mask & ~is_continuation[1:])
    return Spans(
        data, starts, ends - starts + 1, np.diff(np.searchsorted(starts, offsets))
    )


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the little-endian uint64 starting at each byte offset, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code points of ``text``."""
    return np.frombuffer(text.encode("utf-32-le"), "<i4")
