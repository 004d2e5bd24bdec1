"""Words of whole Arrow text columns as 64-bit hashes, without a Python loop over words.

A word is a run of bytes of a given class in the UTF-8 text, with ``A`` to ``Z`` read as
``a`` to ``z``.  Two words get the same hash when they are the same bytes; different words
share one with a chance of about 2**-64 a pair.  The hashes depend on nothing but the word,
so they can be joined and compared across tasks, runs and machines.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1


def byte_class(*ranges: tuple[int, int]) -> np.ndarray:
    """Truth table over the 256 byte values: true inside any of the inclusive ``ranges``."""
    table = np.zeros(256, dtype=bool)
    for low, high in ranges:
        table[low:high + 1] = True
    return table


#: Everything but white space: space, tab, line feed, vertical tab, form feed, return.
NON_SPACE = ~byte_class((0x09, 0x0D), (0x20, 0x20))
#: Letters, digits and every non-ASCII character.
ALPHANUMERIC = byte_class((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that close inputs give unrelated outputs."""
    x = values.astype(_U, copy=True)
    x ^= x >> _U(30)
    x *= _U(0xBF58476D1CE4E5B9)
    x ^= x >> _U(27)
    x *= _U(0x94D049BB133111EB)
    x ^= x >> _U(31)
    return x


_BYTE_VALUES = mix((np.arange(256, dtype=_U) + _U(1)) * _U(_BASE))
_BYTE_VALUES[0x41:0x5B] = _BYTE_VALUES[0x61:0x7B]


class _Powers:
    """Powers of the hash base and of its inverse, grown to the longest slice seen."""

    up = np.ones(1, dtype=_U)
    down = np.ones(1, dtype=_U)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << (n - 1).bit_length()
            for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 1 << 64))):
                steps = np.full(size, base, dtype=_U)
                steps[0] = 1
                setattr(cls, name, np.multiply.accumulate(steps))
        return cls.up[:n], cls.down[:n]


def text_slices(column: pa.Array, max_bytes: int = 1 << 20) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``max_bytes`` (one row at least).

    Yields ``(first, last, data, offsets)``: the rows ``first`` to ``last - 1``, their bytes
    and where each row starts in them.  A null counts as an empty text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    ends = np.frombuffer(column.buffers()[1], dtype=np.int64 if wide else np.int32)
    ends = ends[column.offset:column.offset + len(column) + 1].astype(np.int64)
    whole = column.buffers()[2]
    data = np.frombuffer(whole, dtype=np.uint8) if whole is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(ends, ends[first] + max_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield first, last, data[ends[first]:ends[last]], ends[first:last + 1] - ends[first]
        first = last


def hash_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice, in order, and where each row's words start.

    ``hashes[starts[i]:starts[i + 1]]`` are the words of row ``i``.
    """
    n = len(data)
    if n == 0:
        return np.zeros(0, _U), np.zeros(len(offsets), np.int64)
    inside = word_bytes[data]
    edge = np.zeros(n + 1, dtype=bool)
    edge[offsets] = True
    edge[1:n] |= ~inside[:-1]
    begins = np.flatnonzero(inside & edge[:-1])
    up, down = _Powers.upto(n)
    values = _BYTE_VALUES[data]
    values *= inside
    values *= up
    hashes = np.add.reduceat(values, begins) if len(begins) else np.zeros(0, _U)
    hashes *= down[begins]
    return mix(hashes), np.searchsorted(begins, offsets)


def shingle_sets(hashes: np.ndarray, starts: np.ndarray, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each row's set of hashed runs of ``words`` words, sorted, and where each set starts.

    A row with fewer words, but not none, has its whole sequence as its only element.
    """
    n = len(hashes)
    runs = np.zeros(n, dtype=_U)
    for k in range(min(words, n)):
        runs[:n - k or None] += (hashes[k:] if k else hashes) * _U(pow(_BASE, k + 1, 1 << 64))
    sets, sizes = [], np.zeros(len(starts), dtype=np.int64)
    for i, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
        if b - a >= words:
            own = np.sort(runs[a:b - words + 1])
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif b > a:
            weights = np.array([pow(_BASE, k + 1, 1 << 64) for k in range(b - a)], dtype=_U)
            own = np.array([(hashes[a:b] * weights).sum(dtype=_U) + _U(b - a)])
        else:
            continue
        sets.append(own)
        sizes[i + 1] = len(own)
    flat = np.concatenate(sets) if sets else np.zeros(0, _U)
    return mix(flat), np.cumsum(sizes)
