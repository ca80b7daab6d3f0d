"""Periodic runs of words in documents, and texts without the repetition.

A run is a stretch of words with smallest period q that is at least 12 words
and two periods long and that no neighbouring word extends. Each word of it
equals the one q further on for ``max(12 - q, q)`` words or more, so:

1. Lags are taken in ranges [6, 12), [12, 24) and so on, the first from 1. In
   each range, a run has at least as many equal pairs as the range's first lag.
2. Grams of half that length are indexed. Every run of the range has a pair of
   equal grams a lag apart whose first lies at a multiple of the gram's length;
   only these pairs are enumerated, about two for each word even where one word
   fills the text.
3. Pairs are extended along their diagonal. A table of the furthest word covered
   at each lag skips pairs within an earlier extension; pairs within a run whose
   period divides their lag would give the same run again and are left out.

Runs never cross documents. A null text has no words; every row is treated on
its own, so missing ids and repeated rows need no care, and an empty table gives
an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from missive.llm.text import IS_SPACE, find_words, mix, pieces, prefix_sums, row_of, span_hashes

MIN_WORDS = 12
ADDED = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_BASE = np.uint64(0x9E3779B97F4A7C15)


def _gram_pairs(grams: np.ndarray, size: int, last: np.ndarray, low: int, high: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, lag) of equal grams ``low`` to ``high - 1`` apart, the first at a
    multiple of ``size``. ``last`` is the end of the places in one's document."""
    n = len(grams)
    order = np.argsort(grams, kind="stable")
    group = np.cumsum(np.diff(grams[order], prepend=grams[order[:1]]) != 0)
    listed = group * (2 * n) + order
    group_at = np.empty(n, np.int64)
    group_at[order] = group
    from_ = np.arange(0, n, size)
    from_ = from_[from_ + low < last[from_]]
    base = group_at[from_] * (2 * n)
    first = np.searchsorted(listed, base + from_ + low)
    stop = np.searchsorted(listed, base + np.minimum(from_ + high, last[from_]))
    counts = np.maximum(stop - first, 0)
    place = np.repeat(from_, counts)
    at = np.arange(len(place)) + np.repeat(first - (np.cumsum(counts) - counts), counts)
    return place, order[at] - place


def _equal_words(words: np.ndarray, at: int, lag: int, stop: int, step: int) -> int:
    """The end of the words from ``at`` on, up or down to ``stop``, that equal
    the ones ``lag`` further on."""
    width = 16
    while at != stop:
        width = min(2 * width, abs(stop - at))
        here = slice(at, at + width) if step > 0 else slice(at - width, at)
        differ = np.flatnonzero(words[here] != words[here.start + lag:here.stop + lag])
        if len(differ):
            return at + int(differ[0]) if step > 0 else at - width + int(differ[-1]) + 1
        at += width * step
    return at


def find_runs(words: np.ndarray, first: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, end, period) of the runs in texts given as hashes of their words;
    text i has words ``first[i]`` to ``first[i + 1]``. Sorted by start, then period."""
    begin, end = (np.repeat(edge, np.diff(first)) for edge in (first[:-1], first[1:]))
    place = np.arange(len(words))
    run_end, run_period = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)
    found: dict[tuple[int, int], int] = {}
    low, high, size = 1, MIN_WORDS, MIN_WORDS // 4
    grams = _joined(_joined(words, words, 1), words, 2)
    while True:
        # Texts too short for these lags drop out; the others stay whole.
        kept = end - begin >= max(2 * low, MIN_WORDS)
        words, grams, begin, end, place = words[kept], grams[kept], begin[kept], end[kept], place[kept]
        if not len(words):
            break
        shift = place - np.arange(len(place))
        at, lag = _gram_pairs(grams, size, end - shift - size + 1, low, high)
        known = (lag % run_period[place[at]] == 0) & (place[at] + lag + size <= run_end[place[at]])
        covered: dict[int, int] = {}
        for i, q in zip(at[~known].tolist(), lag[~known].tolist()):
            if i < covered.get(q, 0):
                continue
            moved = int(shift[i])
            start = _equal_words(words, i, q, int(begin[i]) - moved, -1)
            covered[q] = _equal_words(words, i, q, int(end[i]) - moved - q, 1)
            stop = covered[q] + q
            if stop - start >= max(MIN_WORDS, 2 * q):
                run = start + moved, stop + moved
                found[run] = min(q, found.get(run, q))
                inside = slice(*run)
                run_period[inside] = np.where(run_end[inside] < run[1], q, run_period[inside])
                run_end[inside] = np.maximum(run_end[inside], run[1])
        low, high, size, grams = high, 2 * high, 2 * size, _joined(grams, grams, size)
    return sorted((start, stop, q) for (start, stop), q in found.items())


def _joined(left: np.ndarray, right: np.ndarray, shift: int) -> np.ndarray:
    """Hashes of each gram with the one that begins ``shift`` words later."""
    return mix(left * _BASE + np.append(right[shift:], np.zeros(min(shift, len(right)), np.uint64)))


def _collapsed(data: np.ndarray, words, kept: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of each text with one space between them, as bytes and row bounds."""
    texts = row_of(words.first)
    starts, ends, texts = words.starts[kept], words.ends[kept], texts[kept]
    edges = np.zeros(len(data) + 1, np.int32)
    edges[starts] += 1
    edges[ends] -= 1
    stays = np.cumsum(edges)[:-1] > 0
    stays[ends[:-1][texts[1:] == texts[:-1]]] = True  # the white space after a word that another one follows
    return np.where(IS_SPACE[data], np.uint8(0x20), data), stays


def _find(names: list[str]):
    def find(batches):
        for batch in batches:
            for part, data, bounds in pieces([batch]):
                words = find_words(data, bounds)
                runs = find_runs(span_hashes(prefix_sums(data), words.starts, words.ends), words.first)
                start, stop, period = np.array(runs, np.int64).reshape(-1, 3).T
                edges = np.zeros(len(words.starts) + 1, np.int32)
                np.add.at(edges, start + period, 1)
                np.add.at(edges, stop, -1)
                spaced, stays = _collapsed(data, words, np.cumsum(edges)[:-1] == 0)
                offsets = np.append(0, np.cumsum(stays))[bounds]
                text = np.searchsorted(words.first, start, "right") - 1
                listed = pa.StructArray.from_arrays([pa.array(start - words.first[text]), pa.array(stop - start), pa.array(period)],
                                                    ["start", "length", "period"])
                added = {"n_words": pa.array(words.counts),
                         "runs": pa.ListArray.from_arrays(pa.array(np.searchsorted(start, words.first).astype(np.int32)), listed),
                         "collapsed": pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(offsets.astype(np.int64)),
                                                                       pa.py_buffer(spaced[stays])).cast(pa.string())}
                yield pa.RecordBatch.from_pydict({n: added[n] if n in added else part.column(n) for n in names})
    return find


def periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` (text and others) with the number of words, the ``runs`` of each
    text and ``collapsed``, the text with only the first period of each run.
    These replace columns of the same names."""
    added = T._parse_datatype_string(ADDED)
    docs = docs.drop(*added.names)
    schema = T.StructType([*docs.schema.fields, *added.fields])
    return docs.mapInArrow(_find(schema.names), schema)
