"""Counts and ratios that describe how a text is written.

Every statistic covers the whole text. A null or empty text has no words and
zeros throughout.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.llm.text import (IS_SPACE, find_words, mix, pieces, prefix_sums, row_of, row_sums, span_hashes)

SYMBOLS = "#*$%&|<>"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
FEATURES = ["log_words", "word_length", "symbols", "duplicate_lines", "repeated_words", "echoed_words", "distinct_words",
            "stops", "lone_marks", "capitals", "digits", "exclamations", "line_words"]
STATISTICS = "doc_id long, " + ", ".join(f"{name} long" for name in COUNTS) + ", features array<double>"

_ROW = np.uint64(0xD1342543DE82EF95)


def _is(characters: str) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(c) for c in characters]] = True
    return table


_SYMBOL, _STOP = _is(SYMBOLS), _is(".,")
_CAPITAL, _DIGIT = _is("ABCDEFGHIJKLMNOPQRSTUVWXYZ"), _is("0123456789")
_MARK = _is("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")


def _seen(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each hash occurs twice in its row, and whether it is the first there."""
    _, first, which, counts = np.unique(mix(hashes + rows.astype(np.uint64) * _ROW),
                                        return_index=True, return_inverse=True, return_counts=True)
    firsts = np.zeros(len(hashes), bool)
    firsts[first] = True
    return counts[which] > 1, firsts


def measure(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(COUNTS, FEATURES) of each text, as columns of two arrays."""
    words = find_words(data, bounds)
    sums, row, n = prefix_sums(data), row_of(words.first), words.counts
    hashes = span_hashes(sums, words.starts, words.ends)
    chars = row_sums(((data & 0xC0) != 0x80) & ~IS_SPACE[data], bounds)
    symbols = row_sums(_SYMBOL[data], bounds)

    breaks = np.flatnonzero(data == ord("\n"))
    starts = np.union1d(breaks + 1, bounds[:-1][np.diff(bounds) > 0])
    starts = starts[starts < len(data)]
    at = np.searchsorted(bounds, starts, "right") - 1
    stops = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, starts)], bounds[at + 1])
    filled = np.searchsorted(words.starts, stops) > np.searchsorted(words.starts, starts)
    starts, stops, at = starts[filled], stops[filled], at[filled]
    _, new_line = _seen(span_hashes(sums, starts, stops), at)
    n_lines = np.bincount(at, minlength=len(n))
    dup_lines = np.bincount(at[~new_line], minlength=len(n))

    repeated = np.zeros(len(hashes), bool)
    if len(hashes) > 2:
        windows = (hashes[:-2] * np.uint64(3) + hashes[1:-1]) * np.uint64(5) + mix(hashes[2:])
        inside = np.flatnonzero(row[:-2] == row[2:])
        again = inside[_seen(windows[inside], row[inside])[0]]
        for k in range(3):
            repeated[again + k] = True
    repeat_words = row_sums(repeated, words.first)
    echoed = np.zeros(len(hashes), bool)
    echoed[1:] = (hashes[1:] == hashes[:-1]) & (row[1:] == row[:-1])
    distinct = row_sums(_seen(hashes, row)[1], words.first)
    lone = (words.ends - words.starts == 1) & _MARK[data[words.starts]] if len(data) else np.zeros(0, bool)
    ended = _STOP[data[words.ends - 1]] if len(data) else np.zeros(0, bool)

    some, letters = np.maximum(n, 1), np.maximum(chars, 1)
    features = [np.log1p(n), chars / some, symbols / some, dup_lines / np.maximum(n_lines, 1), repeat_words / some,
                row_sums(echoed, words.first) / some, distinct / some, row_sums(ended, words.first) / some,
                row_sums(lone, words.first) / some, row_sums(_CAPITAL[data], bounds) / letters,
                row_sums(_DIGIT[data], bounds) / letters, row_sums(data == ord("!"), bounds) / some,
                np.log1p(n / np.maximum(n_lines, 1))]
    return np.column_stack([n, chars, symbols, dup_lines, repeat_words]), np.column_stack(features)


def statistics(docs: DataFrame) -> DataFrame:
    """doc_id, COUNTS and the array of FEATURES of each of ``docs`` (doc_id, text)."""

    def rows(batches):
        for part, data, bounds in pieces(batches):
            counts, features = measure(data, bounds)
            ends = np.arange(0, features.size + 1, len(FEATURES), dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), *(pa.array(c) for c in counts.T), pa.ListArray.from_arrays(pa.array(ends), pa.array(features.ravel()))],
                ["doc_id", *COUNTS, "features"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, STATISTICS)


def feature_rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
