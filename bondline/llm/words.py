"""Words of Arrow string columns as numpy arrays: spans, hashes and hashes of word sequences.

A word is a run of bytes other than space and the controls 9 to 13. All functions work on whole
batches at once, on the UTF-8 bytes that Arrow holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are taken up in runs of about this many bytes, to bound temporary arrays.
RUN_BYTES = 1 << 21

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Words(NamedTuple):
    """``data``: bytes; word i is data[starts[i]:ends[i]]; text t has words first[t]:first[t + 1]."""

    rows: slice
    data: np.ndarray
    texts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit over all others."""
    with np.errstate(over="ignore"):
        values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Powers:
    """Powers of an odd base and of its inverse modulo 2**64, as many as were needed so far."""

    def __init__(self, base: int):
        self.base, self.inverse, self.size = base, pow(base, -1, 1 << 64), 0

    def upto(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if size > self.size:
            self.size = max(size, RUN_BYTES)
            self.up, self.down = (np.full(self.size, b, np.uint64) for b in (self.base, self.inverse))
            for powers in (self.up, self.down):
                powers[0] = 1
                np.multiply.accumulate(powers, out=powers)
        return self.up[:size], self.down[:size]


BASES = (Powers(0x9E3779B97F4A7C15), Powers(0xD6E8FEB86659FD93))


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = 0) -> np.ndarray:
    """64-bit hashes of values[start:end], equal for equal contents wherever they stand."""
    up, down = BASES[base].upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(mixed(values.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


BYTE_CODES = mixed(np.arange(1, 257, dtype=np.uint64))


def byte_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """``span_hashes`` of bytes, by a table."""
    up, down = BASES[0].upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_CODES[data] * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_runs(texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """(rows, bytes, offsets) of successive rows of ``texts``; nulls are empty."""
    texts = texts.fill_null("") if texts.null_count else texts
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], kind)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(texts):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + RUN_BYTES, "right")) - 1)
        yield slice(row, end), data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def find_words(texts: pa.Array) -> Iterator[Words]:
    """The words of all ``texts``, in runs of rows."""
    for rows, data, offsets in text_runs(texts):
        inside = ~SPACE[data]
        starts, lasts = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        lasts[:-1] &= ~inside[1:]
        edges = offsets[(offsets > 0) & (offsets < len(data))]
        starts[edges] = inside[edges]
        lasts[edges - 1] = inside[edges - 1]
        begin = np.flatnonzero(starts)
        yield Words(rows, data, offsets, begin, np.flatnonzero(lasts) + 1, np.searchsorted(begin, offsets))


def windows(first: np.ndarray, width: int) -> np.ndarray:
    """Where runs of ``width`` words start that lie in one text."""
    counts = np.diff(first)
    at = np.arange(first[-1])
    return at[at + width <= np.repeat(first[1:], counts)]


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` positions lie in one of the spans."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, ends, -1)
    return np.cumsum(change[:-1]) > 0
