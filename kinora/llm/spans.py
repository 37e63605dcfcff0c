"""NumPy helpers over Arrow text columns: bytes, words and hashes of any span.

All hashes are 64-bit. A prefix array holds the running sum of ``value[i] * BASE**i`` modulo
2**64, so the hash of any span is one subtraction and one multiplication away.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)

#: Bytes that separate words: the blank and the control characters tab to carriage return.
SEPARATORS = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: Bytes of lower-case alphanumeric words; every byte of a non-ASCII character counts.
ALPHANUMERIC = np.isin(np.arange(256), [*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)])
#: Maps A-Z to a-z and leaves other bytes alone.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


#: Values that long arrays are worked through at a time, so that what lies between two steps stays in the processor's cache.
PART = 1 << 14


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one-to-one (the finalizer of SplitMix64)."""
    out = np.empty_like(values)
    for at in range(0, len(values), PART):
        part = values[at:at + PART]
        part = (part ^ (part >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        part = (part ^ (part >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        np.bitwise_xor(part, part >> np.uint64(31), out=out[at:at + PART])
    return out


def unique(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order. Sorting takes a small part of the time of ``np.unique``, which fills a hash table."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the bounds of each text in it. Null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not len(column):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    column = pc.fill_null(column, "").cast(pa.large_string())
    bounds = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def strings(data: np.ndarray, bounds: np.ndarray, kind: pa.DataType = pa.string()) -> pa.Array:
    """The inverse of ``utf8``; ``kind`` may be ``pa.binary()`` for bytes that are no text."""
    wide = pa.large_binary() if pa.types.is_binary(kind) else pa.large_string()
    buffers = [None, pa.py_buffer(np.ascontiguousarray(bounds, np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(wide, len(bounds) - 1, buffers).cast(kind)


def word_spans(data: np.ndarray, bounds: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and the bounds of each text counted in words.

    ``inside`` tells of each byte value whether it belongs to words. No word crosses texts.
    """
    member = np.zeros(len(data) + 2, bool)
    member[1:-1] = inside[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    starts = np.flatnonzero(member[1:] & (~member[:-1] | cut))
    ends = np.flatnonzero(member[:-1] & (~member[1:] | cut))
    return starts, ends, np.searchsorted(starts, bounds)


def powers(base: int, count: int) -> np.ndarray:
    """``base`` to the powers 0 to ``count`` - 1, modulo 2**64."""
    out = np.full(count, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Prefix:
    """Prefix polynomial hashes of an array of 64-bit values."""

    def __init__(self, values: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        terms = powers(BASE, len(values))
        terms *= values
        np.cumsum(terms, out=self.sums[1:])
        self.back = powers(INVERSE, len(values) + 1)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each span [start, end); equal spans have equal hashes wherever they lie."""
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def windows(self, length: int) -> np.ndarray:
        """Hash of every span of ``length`` values, by its start."""
        if len(self.sums) <= length:
            return np.empty(0, np.uint64)
        sums = self.sums[length:] - self.sums[:-length]
        sums *= self.back[:len(sums)]
        return mix(sums)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, part: int = 1 << 15) -> np.ndarray:
    """Hash of each word; starts and ends ascend.

    Prefix sums need many times the room of the text, so they cover about ``part`` bytes at a time.
    """
    out = np.empty(len(starts), np.uint64)
    cuts = np.searchsorted(starts, np.arange(0, len(data) + 2 * part, part))
    for a, b in zip(cuts[:-1], cuts[1:], strict=True):
        if a < b:
            low = starts[a]
            out[a:b] = Prefix(BYTE_VALUES[data[low:ends[b - 1]]]).spans(starts[a:b] - low, ends[a:b] - low)
    return out


def member(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Which of the hashes ``values`` occur in the ascending array ``ordered``.

    Most occur nowhere, and a table of the lowest bits in use tells so of nearly all of them. Only the others are searched for.
    """
    if not len(ordered):
        return np.zeros(len(values), bool)
    low = ordered.dtype.type((1 << (8 * len(ordered)).bit_length()) - 1)
    used = np.zeros(int(low) + 1, bool)
    used[ordered & low] = True
    found = used[values & low]
    some = np.flatnonzero(found)
    sought = values[some]
    found[some] = ordered[np.minimum(np.searchsorted(ordered, sought), len(ordered) - 1)] == sought
    return found


def covered(count: int, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Which of ``count`` places lie in any range [first, last)."""
    steps = np.bincount(first, minlength=count + 1) - np.bincount(last, minlength=count + 1)
    return np.cumsum(steps[:count]) > 0


def slices(batches: Iterable[pa.RecordBatch], most: int = 1 << 22, rows: int = 1 << 31) -> Iterator[pa.Table]:
    """Cut batches so that the ``text`` columns hold about ``most`` bytes, whatever the texts' lengths, and ``rows`` rows at most."""
    for batch in batches:
        table = pa.Table.from_batches([batch])
        _, bounds = utf8(table["text"])
        start = 0
        while start < table.num_rows:
            end = min(start + rows, max(start + 1, int(np.searchsorted(bounds, bounds[start] + most, "right")) - 1))
            yield table.slice(start, end - start)
            start = end
