"""Hashes of words and word windows for whole Arrow batches of text.

Texts are handled as one byte array, so the cost per word is a few vector operations.
Word hashes are polynomials of their bytes modulo 2^64, taken as differences of one
running sum, then mixed.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
BASE = 0x9E3779B97F4A7C15
BLANK = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers so that equal low or high bits say nothing."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def powers_of_base(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of BASE and of its inverse modulo 2^64."""
    inverse = pow(BASE, -1, 1 << 64)
    return tuple(np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, x, np.uint64)]))
                 for x in (BASE, inverse))


class Words:
    """Hashes of the words of some texts; those of text i are ``hashes[ends[i-1]:ends[i]]``."""

    def __init__(self, texts: pa.StringArray):
        offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]
        offsets = offsets - offsets[0]
        size = len(data)
        # A position more than the data, so that each text can end with a break.
        solid = np.concatenate([~BLANK[data], [False]])
        border = np.zeros(size + 1, bool)
        border[offsets] = True
        starts = np.flatnonzero(solid & (border | ~np.concatenate([[False], solid[:-1]])))
        stops = np.flatnonzero(solid[:-1] & (border[1:] | ~solid[1:])) + 1
        powers, inverses = powers_of_base(max(SLICE_BYTES, 1 << size.bit_length()))
        sums = np.zeros(size + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:size], out=sums[1:])
        self.hashes = mix((sums[stops] - sums[starts]) * inverses[starts])
        self.ends = np.searchsorted(starts, offsets[1:])
        self.begins = np.concatenate([[0], self.ends[:-1]]).astype(np.int64)
        self.counts = self.ends - self.begins

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of each window of ``width`` words within one text, and the place of its first word."""
        if len(self.hashes) < width:
            return np.empty(0, np.uint64), np.empty(0, np.int64)
        power, reach, total, done = self.hashes, 1, None, 0
        while done < width:  # joins spans of 1, 2, 4, ... words by the binary digits of the width
            if width & reach:
                part = power[done:]
                total = part if total is None else mix(total[:len(part)] * np.uint64(BASE) + part)
                done += reach
            if done < width:
                power = mix(power[:-reach] * np.uint64(BASE) + power[reach:] + np.uint64(reach))
                reach *= 2
        first = np.concatenate([np.arange(b, e) for b, e in zip(self.begins, self.ends - width + 1) if e > b] or
                               [np.empty(0, np.int64)])
        return total[first], first


def text_slices(batch: pa.RecordBatch, column: int) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch with at most SLICE_BYTES of text, or a single longer text."""
    texts = batch.column(column)
    offsets = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)
    start = 0
    while start < len(texts):
        stop = max(start + 1, int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop
