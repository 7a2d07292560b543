"""Words of many texts at once: positions and 64-bit hashes, computed on whole Arrow buffers.

A word is a run of bytes outside a set of separator bytes.  ``SPACES`` (0x20 and
0x09 to 0x0D) gives words as ``[^\\x20\\x09-\\x0D]+`` finds them.  Hashes ignore the case of A-Z.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
NOT_ALPHANUMERIC = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])

_STEP = 0x9E3779B97F4A7C15
_UNSTEP = pow(_STEP, -1, 1 << 64)
_LETTER = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64)
_LETTER[65:91] = _LETTER[97:123]
_HASHED = 1 << 20  # bytes hashed at a time


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits; a one-to-one map."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _power(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, dtype=np.uint64)
    steps[:1] = 1
    return np.cumprod(steps, dtype=np.uint64)


_POWERS = {base: _power(base, _HASHED) for base in (_STEP, _UNSTEP)}


def _hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each word, from sums over windows of bytes that end with a word."""
    hashes = np.empty(len(starts), dtype=np.uint64)
    at = 0
    while at < len(starts):
        low = starts[at]
        after = max(at + 1, int(np.searchsorted(ends, low + _HASHED, "left")))
        size = int(ends[after - 1] - low)
        step, unstep = (_POWERS[b][:size] if size <= _HASHED else _power(b, size) for b in (_STEP, _UNSTEP))
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_LETTER[data[low:low + size]] * step, out=sums[1:])
        own = slice(at, after)
        hashes[own] = mix((sums[ends[own] - low] - sums[starts[own] - low]) * unstep[starts[own] - low])
        at = after
    return hashes


@dataclass
class Words:
    """Words of texts 0 to n-1: text i has words first[i] to first[i+1]."""

    first: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    data: np.ndarray


def pieces(texts: pa.Array, most_bytes: int = 1 << 20) -> Iterator[tuple[int, pa.Array]]:
    """(first row, rows) of consecutive slices of about ``most_bytes``; a longer text is a slice of its own."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if len(texts) == 0:
        return
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        done = total[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(total, done + most_bytes, "right")))
        yield start, texts.slice(start, end - start)
        start = end
    pa.default_memory_pool().release_unused()  # workers live on between jobs


def scan(texts: pa.Array, separators: np.ndarray = SPACES) -> Words:
    """The words of all texts; a null text has none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    low = int(bounds[0]) if len(bounds) else 0
    bounds = bounds - low
    size = int(bounds[-1])
    data = np.frombuffer(data, dtype=np.uint8)[low:low + size] if size else np.zeros(0, np.uint8)
    inside = np.zeros(size + 2, dtype=bool)
    inside[1:-1] = ~separators[data]
    edge = np.zeros(size + 1, dtype=bool)  # a text starts here
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | edge))
    return Words(np.searchsorted(starts, bounds), starts, ends, _hashes(data, starts, ends), data)


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions starts[0] .. starts[0]+lengths[0]-1, starts[1] .. and so on, one after another."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
