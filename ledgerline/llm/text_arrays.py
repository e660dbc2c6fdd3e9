"""Whole texts as numpy arrays: words, hashes of word or byte windows, minimizers.

The functions work on the byte buffer of an Arrow string column, so a block of many
documents costs a few vector operations instead of a Python loop over its words.
Hashes are 64-bit polynomials over the units of a range, followed by a bit mixer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_POWERS = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the splitmix64 finalizer)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
# The same values, with A-Z valued as a-z.
LOWER_VALUES = BYTE_VALUES.copy()
LOWER_VALUES[65:91] = BYTE_VALUES[97:123]
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of the hash base and of its inverse modulo 2**64."""
    if len(_POWERS[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[i] = np.multiply.accumulate(steps)
    return _POWERS[0][:n], _POWERS[1][:n]


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of values[start:end] for each range; equal content gives equal hashes."""
    power, inverse = _powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring values."""
    n = len(values) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    power, inverse = _powers(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * power[:-1], out=total[1:])
    return mix((total[width:] - total[:n]) * inverse[:n])


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every run of ``width`` neighbouring values."""
    if len(values) < width:
        return values[:0]
    out, span = values, 1
    while span * 2 <= width:
        out, span = np.minimum(out[:-span], out[span:]), span * 2
    rest = width - span
    return np.minimum(out[: len(out) - rest], out[rest:]) if rest else out


@dataclass
class Texts:
    """A block of texts: their UTF-8 bytes in one array, and where each begins."""

    data: np.ndarray
    bounds: np.ndarray  # text i is data[bounds[i]:bounds[i + 1]]

    def words(self, gaps: np.ndarray = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of all words, and the bounds of each text in those arrays.
        Words are runs of bytes that ``gaps`` does not mark, by default white space."""
        inside = ~gaps[self.data]
        first, last = inside.copy(), inside.copy()
        first[1:] &= ~inside[:-1]
        last[:-1] &= ~inside[1:]
        cuts = self.bounds[(self.bounds > 0) & (self.bounds < len(self.data))]
        first[cuts] = inside[cuts]
        last[cuts - 1] = inside[cuts - 1]
        starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        return starts, ends, np.searchsorted(starts, self.bounds)


def blocks(texts: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int, Texts]]:
    """Cut a string column into (first row, last row + 1, block) of about ``most``
    bytes. A longer text is a block of its own; null counts as empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    low = 0
    while low < len(texts):
        high = max(low + 1, int(np.searchsorted(at, at[low] + most, "right")) - 1)
        yield low, high, Texts(raw[at[low] : at[high]], at[low : high + 1] - at[low])
        low = high


def inner_windows(bounds: np.ndarray, width: int) -> np.ndarray:
    """For each unit, whether ``width`` units from it on lie in the same text."""
    ends = np.repeat(bounds[1:], np.diff(bounds))
    return np.arange(len(ends)) + width <= ends


def minimizer_runs(
    values: np.ndarray, bounds: np.ndarray, width: int, key_width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut the windows of all texts into runs that share their key.

    A window is ``width`` units of one text; its key is the run of ``key_width`` units
    in it with the smallest hash, the leftmost if several tie. Equal windows thus have
    equal keys at equal places, and no run holds two equal windows. Returns the first
    window, the number of windows and the key's hash of each run.
    """
    grams = window_hashes(values, key_width)
    place = np.uint64((1 << 31) - 1)  # no string of Spark's is longer
    ranked = (grams & ~place) | (np.arange(len(grams), dtype=np.uint64) & place)
    at = (sliding_min(ranked, width - key_width + 1) & place).astype(np.int64)
    inner = inner_windows(bounds, width)[: len(at)]
    change = np.ones(len(at), bool)
    change[1:] = (at[1:] != at[:-1]) | (inner[1:] != inner[:-1])
    change[bounds[bounds < len(at)]] = True
    starts = np.flatnonzero(change)
    counts = np.diff(np.append(starts, len(at)))
    keep = inner[starts]
    return starts[keep], counts[keep], grams[at[starts[keep]]]


def covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Mask of the positions 0..size-1 that lie in any range start..end."""
    edge = np.zeros(size + 1, np.int64)
    np.add.at(edge, starts, 1)
    np.add.at(edge, ends, -1)
    return np.cumsum(edge[:-1]) > 0
