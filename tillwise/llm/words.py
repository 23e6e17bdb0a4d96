"""Words of many texts at once, as 64-bit hashes in numpy arrays.

A word is a run of bytes other than the space and the five ASCII control spaces (tab to
carriage return); A-Z count as a-z. All functions take whole Arrow columns, so a Spark task
spends its time in a few vector operations a batch and holds a few arrays of bounded size.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Bytes hashed at once; a longer single word is still hashed whole.
SEGMENT = 1 << 20

_BASE = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(2718).integers(0, 2**64, 256, dtype=np.uint64) | np.uint64(1)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that their order and low bits look random."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    done = 1
    while done < n:
        more = min(done, n - done)
        out[done : done + more] = out[:more] * np.uint64(pow(base, done, 2**64))
        done += more
    return out


@lru_cache(maxsize=1)
def _tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    return _powers(_BASE, n), _powers(pow(_BASE, -1, 2**64), n)


class RollingHash:
    """Hashes of any stretches of one byte array, each in constant time."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(20, int(len(data) + 1).bit_length())
        powers, self._inverse = _tables(size)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data] * powers[: len(data)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._inverse[starts])

    def every(self, length: int) -> np.ndarray:
        """Hash of the stretch of this length at each position that has one."""
        n = len(self._sums) - length
        return mix((self._sums[length:] - self._sums[:n]) * self._inverse[:n])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column, end to end, and the len + 1 bounds between texts.

    A null counts as an empty text."""
    column = column.fill_null("").cast(pa.large_binary())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if len(column) == 0 or bounds[-1] == bounds[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[bounds[0] : bounds[-1]]
    return data, bounds - bounds[0]


def slices(column: pa.Array, most_bytes: int = 4 << 20, most_texts: int = 1000):
    """The column in consecutive pieces of at most this many texts and, unless it is a single
    text, about this many bytes.

    Keeps the arrays made from an Arrow batch small however long or many its texts are."""
    lengths = np.diff(text_bytes(column)[1])
    piece = np.maximum(np.cumsum(lengths), 1) // most_bytes
    starts = np.flatnonzero((np.diff(piece, prepend=-1) != 0) | (np.arange(len(column)) % most_texts == 0))
    for start, end in zip(starts, [*starts[1:], len(column)]):
        yield column.slice(int(start), int(end - start))


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return np.where((data >= 65) & (data <= 90), data + np.uint8(32), data)


def word_spans(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First byte of each word and the byte after it; words end where their text ends."""
    inside = ~((data == 32) | ((data >= 9) & (data <= 13)))
    if not inside.any():
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word of a text column, and the len + 1 bounds between texts in words."""
    hashes, _, bounds = words_and_endings(column, 0)
    return hashes, bounds


def words_and_endings(column: pa.Array, ending: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """As word_hashes, with a hash of each word's last `ending` bytes between the two."""
    data, bounds = text_bytes(column)
    starts, ends = word_spans(data, bounds)
    hashes, endings = np.empty(len(starts), np.uint64), np.empty(len(starts) if ending else 0, np.uint64)
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + SEGMENT, "right")))
        s, e = starts[at:to] - starts[at], ends[at:to] - starts[at]
        rolling = RollingHash(lower_ascii(data[starts[at] : ends[to - 1]]))
        hashes[at:to] = rolling.of(s, e)
        if ending:
            endings[at:to] = rolling.of(np.maximum(e - ending, s), e)
        at = to
    return hashes, endings, np.searchsorted(starts, bounds)


def shingles(hashes: np.ndarray, bounds: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of `size` words within each text, in order, and their bounds.

    A text with fewer words, but at least one, has its whole word sequence as one shingle."""
    counts = np.diff(bounds)
    per_text = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    out_bounds = np.concatenate(([0], np.cumsum(per_text)))
    first = np.repeat(bounds[:-1] - out_bounds[:-1], per_text) + np.arange(out_bounds[-1])
    length = np.repeat(np.minimum(counts, size), per_text)
    out = length.astype(np.uint64)
    for k in range(size):
        has = length > k
        word = hashes[np.where(has, first + k, 0)] if len(hashes) else np.zeros(0, np.uint64)
        out = np.where(has, mix(out + word), out)
    return out, out_bounds
