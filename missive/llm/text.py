"""Words and hashes of whole Arrow text columns, computed with numpy.

Texts are handled as UTF-8 bytes. A word is a run of bytes other than
space, tab, line feed, vertical tab, form feed and carriage return; words
never cross documents. A null text counts as an empty one.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER_ASCII = np.arange(256, dtype=np.uint8)
LOWER_ASCII[ord("A"):ord("Z") + 1] += 32

PIECE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.Generator(np.random.PCG64(20240229)).integers(1, 2**63, 256, dtype=np.uint64)
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit."""
    x = x ^ (x >> np.uint64(30))  # a new array; the rest is done in place
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _grow_powers(n: int) -> None:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, PIECE_BYTES + 1)
        _powers = np.full(size, _BASE, np.uint64)
        _powers[0] = 1
        np.multiply.accumulate(_powers, out=_powers)
        _inverses = np.full(size, pow(_BASE, -1, 2**64), np.uint64)
        _inverses[0] = 1
        np.multiply.accumulate(_inverses, out=_inverses)


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """Sums from which ``span_hashes`` derives the hash of any span."""
    _grow_powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    sums[1:] = _BYTE_VALUES[data]
    sums[1:] *= _powers[:len(data)]
    np.cumsum(sums, out=sums)
    return sums


def span_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of the spans [start, end): equal bytes, equal hash."""
    return mix((sums[ends] - sums[starts]) * _inverses[starts])


def gram_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """Hashes of the ``size`` bytes from each place on."""
    sums = prefix_sums(data)
    return mix((sums[size:] - sums[:-size]) * _inverses[:len(data) - size + 1])


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A text column's bytes and its row bounds (one more than rows)."""
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, bounds, data = column.buffers()
    bounds = np.frombuffer(bounds, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def pieces(batches, column: str = "text", limit: int = PIECE_BYTES):
    """Cut record batches between rows so that each piece holds about
    ``limit`` bytes of text; yields (batch, bytes, row bounds)."""
    for batch in batches:
        data, bounds = column_bytes(batch.column(column))
        first = 0
        while first < batch.num_rows:
            last = int(np.searchsorted(bounds, bounds[first] + limit, "right")) - 1
            last = min(max(last, first + 1), batch.num_rows)
            part = bounds[first:last + 1]
            yield batch.slice(first, last - first), data[part[0]:part[-1]], part - part[0]
            first = last


@dataclass
class Words:
    """Words of several texts: spans in the bytes, and for each text the
    range ``first[i]:first[i + 1]`` of its words."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def find_words(data: np.ndarray, bounds: np.ndarray) -> Words:
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~IS_SPACE[data]
    begins = inside[1:-1] & ~inside[:-2]
    stops = inside[1:-1] & ~inside[2:]
    if len(data):
        cuts = bounds[1:-1]
        cuts = cuts[(cuts > 0) & (cuts < len(data))]
        begins[cuts] = inside[1:-1][cuts]
        stops[cuts - 1] = inside[1:-1][cuts - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(stops) + 1, np.searchsorted(starts, bounds))


def row_of(first: np.ndarray) -> np.ndarray:
    """The row of each element, from the rows' ranges."""
    return np.repeat(np.arange(len(first) - 1), np.diff(first))


def row_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each row's range of values; 0 for an empty range."""
    sums = np.concatenate([np.zeros(1, np.int64), np.cumsum(values, dtype=np.int64)])
    return sums[first[1:]] - sums[first[:-1]]


def shingle_sets(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of ``width`` consecutive words of each text, sorted
    within it, and the texts' ranges. A text with fewer words has one
    shingle of all its words; a text without words has none."""
    counts = np.diff(first)
    n = len(words)
    value = np.zeros(n, np.uint64)
    for k in range(width):
        value = value * np.uint64(_BASE)
        value[:n - k] += words[k:]
    row = row_of(first)
    place = np.arange(n) - first[row]
    full = place <= counts[row] - width
    for text in np.flatnonzero((counts > 0) & (counts < width)):
        h = 0
        for w in words[first[text]:first[text + 1]].tolist():
            h = (h * _BASE + w) % 2**64
        value[first[text]] = (h + int(counts[text])) % 2**64
        full[first[text]] = True
    value, row = mix(value[full]), row[full]
    order = np.lexsort((value, row))
    value, row = value[order], row[order]
    new = np.ones(len(value), bool)
    new[1:] = (value[1:] != value[:-1]) | (row[1:] != row[:-1])
    return value[new], np.searchsorted(row[new], np.arange(len(counts) + 1))


def detach_stops(data: np.ndarray, words: Words) -> Words:
    """Make a full stop or comma that ends a word after a letter a word of
    its own. Letters are a-z and the
    two-byte ones from U+00C0 to U+00FF."""
    long = words.ends - words.starts > 2
    last, before, lead = (data[np.where(long, words.ends - k, 0)] if len(data) else data for k in (1, 2, 3))
    latin = (lead == 0xC3) & (before >= 0x80) & (before != 0x97) & (before != 0xB7)
    letter = (before >= ord("a")) & (before <= ord("z")) | latin
    cut = np.flatnonzero(long & ((last == ord(".")) | (last == ord(","))) & letter)
    ends = words.ends.copy()
    ends[cut] -= 1
    added = np.bincount(row_of(words.first)[cut], minlength=len(words.first) - 1)
    return Words(np.insert(words.starts, cut + 1, words.ends[cut] - 1), np.insert(ends, cut + 1, words.ends[cut]),
                 words.first + np.concatenate([np.zeros(1, np.int64), np.cumsum(added)]))
