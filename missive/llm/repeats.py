"""Removing passages that already occurred in an earlier document.

A byte goes if a string of ``length`` bytes that covers it also starts in a
document with a smaller doc_id. Such strings are found exactly, wherever
they lie:

1. The corpus is written once as chunks of whole documents. All windows of
   ``length`` bytes whose smallest 24-byte hash is the same one form a run;
   equal windows share that hash, in any document. Chunks ask the hash's
   bucket whether another chunk has it too.
2. Runs with a hash seen elsewhere go to its bucket with their bytes. There
   an enhanced suffix array of the runs is scanned with a stack; intervals
   of suffixes with a common prefix whose left neighbours differ are the
   maximal repeats, each with all its occurrences. What occurs in a smaller
   doc_id is reported back to the chunk.
3. Each chunk cuts the reported spans from its documents.

A chunk sends each hash, and each run shared by several of its documents,
once. At the edges of a passage that many documents share, runs differ by what
surrounds it, yet have one hash. A hash with over ``CROWD`` runs therefore has
no suffix array: its windows are dealt out by hashes of their own, each at most
once for a stretch of a chunk's first document with it, and the smallest doc_id
of each is found there. Whole copies are found by digest and need no runs.

Null texts are empty. Documents without a doc_id count as the last ones; rows
with one doc_id are one document and keep what they share. An empty table
gives an empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from missive.llm.text import column_bytes, gram_hashes, mix, pieces, prefix_sums, span_hashes

GRAM = 24
CHUNK_BYTES = 2 << 20
BUCKET_BYTES = 4 << 20
BLOCK_RUNS = 4_000
BLOCK_WINDOWS = 1 << 18
CROWD = 1_000
LAST = 2**63 - 1

CHUNKS = "chunk long, body binary, n_bytes long, ids array<long>, digests array<binary>"
QUESTIONS = "bucket long, chunk long, keys binary, more binary"
ANSWERS = "chunk long, bucket long, known binary, crowded binary"
RUNS = "bucket long, chunk long, keys binary, bytes binary, sizes binary, ids binary, starts binary, ends binary"
SPANS = "chunk long, starts binary, ends binary"
_OTHER_BYTES = np.random.Generator(np.random.PCG64(11)).permutation(256).astype(np.uint8)


def ragged(counts: np.ndarray) -> np.ndarray:
    """0, 1, ... for each count in a row."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) - np.repeat(ends - counts, counts)


def window_runs(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(key, start, number of windows) of each run: neighbouring windows of
    ``length`` bytes within a document whose smallest gram hash is the key."""
    span = length - GRAM + 1
    n = len(data) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    low = gram_hashes(data, GRAM)
    width = 1
    while width * 2 <= span:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    if span > width:
        low = np.minimum(low[:width - span], low[span - width:])
    crossing = np.zeros(len(data) + 1, np.int32)
    np.add.at(crossing, np.maximum(bounds[:-1], bounds[1:] - length + 1), 1)
    np.add.at(crossing, bounds[1:], -1)
    whole = np.cumsum(crossing)[:n] == 0
    new = np.ones(n, bool)
    new[1:] = (low[1:] != low[:-1]) | (whole[1:] != whole[:-1])
    starts = np.flatnonzero(new)
    sizes = np.diff(np.append(starts, n))
    keep = whole[starts]
    starts, sizes = starts[keep], sizes[keep]
    parts = -(-sizes // span)
    place = ragged(parts)
    starts, sizes = np.repeat(starts, parts) + place * span, np.minimum(np.repeat(sizes, parts) - place * span, span)
    return mix(low[starts]), starts, sizes  # minima are mostly small; mixed, they spread evenly


def bucket_of(keys: np.ndarray, buckets: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def intervals(lcp: list[int]) -> list[tuple[int, int, int]]:
    """(depth, first, last) of every interval of the common-prefix tree, from
    the common prefixes of neighbours in a suffix array."""
    found, stack = [], [(lcp[0], 0)] if lcp else []
    for i, depth in enumerate([*lcp[1:], 0], 1):
        first = i
        while stack and stack[-1][0] > depth:
            top, first = stack.pop()
            found.append((top, first, i))
        if depth and (not stack or stack[-1][0] < depth):
            stack.append((depth, first))
    return found


def maximal_repeats(runs: np.ndarray, sizes: np.ndarray, length: int):
    """Maximal repeats of at least ``length`` bytes among byte strings.

    ``runs`` has a string in each row, padded with zeros; ``sizes`` has their
    lengths. Returns the suffix array as (row, offset) and the repeats as
    (depth, first, last): suffixes first to last share ``depth`` bytes, and
    their left neighbours differ or one starts its string.
    """
    counts = np.maximum(sizes - length + 1, 0)
    row, offset = np.repeat(np.arange(len(runs)), counts), ragged(counts)
    none = np.zeros((0, 3), np.int64)
    if len(row) < 2:
        return row, offset, none
    width = -(-runs.shape[1] // 8) * 8
    padded = np.zeros((len(runs) + 1, runs.shape[1] + width), np.uint8)
    padded[:-1, :runs.shape[1]] = runs
    views = np.lib.stride_tricks.sliding_window_view(padded.ravel(), width)
    suffixes = views[row * padded.shape[1] + offset]
    words = suffixes.view(">u8").astype(np.uint64)
    left = sizes[row] - offset
    order = np.lexsort([left, *words.T[::-1]])
    row, offset, left, suffixes = row[order], offset[order], left[order], suffixes[order]
    differ = suffixes[1:] != suffixes[:-1]
    lcp = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    lcp = np.minimum(lcp, np.minimum(left[1:], left[:-1]))
    before = np.where(offset > 0, runs[row, offset - 1].astype(np.int64), -1)

    # Families: suffixes that share ``length`` bytes. One whose left
    # neighbours are all the same repeats within a longer one.
    first = np.flatnonzero(np.append(True, lcp < length))
    last = np.append(first[1:], len(row)) - 1
    low, high = np.minimum.reduceat(before, first), np.maximum.reduceat(before, first)
    keep = (last > first) & ((low < 0) | (low < high))
    first, last = first[keep], last[keep]
    if not len(first):
        return row, offset, none
    inner = np.where(lcp >= length, lcp, 0)
    edges = np.column_stack([first, last]).ravel()
    least = np.minimum.reduceat(np.append(lcp, 0), edges)[::2]
    most = np.maximum.reduceat(np.append(inner, 0), edges)[::2]
    flat = least == most
    repeats = [np.column_stack([least, first, last])[flat]]
    for a, b in zip(first[~flat].tolist(), last[~flat].tolist()):
        nodes = np.array(intervals(lcp[a:b].tolist()), np.int64)
        repeats.append(nodes + (0, a, a))
    repeats = np.concatenate(repeats)
    members = np.column_stack([repeats[:, 1], repeats[:, 2] + 1]).ravel()
    before = np.append(before, 0)
    low, high = np.minimum.reduceat(before, members)[::2], np.maximum.reduceat(before, members)[::2]
    return row, offset, repeats[(low < 0) | (low < high)]


def covered(ids: np.ndarray, repeats: np.ndarray) -> np.ndarray:
    """For each suffix, the longest repeat that a smaller id has too, or 0."""
    cover = np.zeros(len(ids), np.int64)
    for depth in np.unique(repeats[:, 0]).tolist():  # repeats of one depth don't overlap
        _, first, last = repeats[repeats[:, 0] == depth].T
        sizes = last - first + 1
        at = np.repeat(first, sizes) + ragged(sizes)
        least = np.repeat(np.minimum.reduceat(ids[at], np.cumsum(sizes) - sizes), sizes)
        cover[at[ids[at] > least]] = depth
    return cover


def _short(keys: np.ndarray) -> bytes:
    """The lower 6 bytes of each key; the upper ones chose its bucket."""
    return keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6].tobytes()


def _long(column: pa.ChunkedArray) -> np.ndarray:
    """The keys that ``_short`` made the column's values of, without their upper bytes."""
    parts = [np.frombuffer(k.as_buffer(), np.uint8).reshape(-1, 6) for k in column]
    keys = np.zeros((sum(map(len, parts)), 8), np.uint8)
    np.concatenate(parts, out=keys[:, :6])
    return keys.view("<u8").ravel()


def _ids(column: pa.Array) -> np.ndarray:
    return column.fill_null(LAST).to_numpy(zero_copy_only=False).astype(np.int64)


def _open(body: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(body).read_next_batch()


def _chunks(batches):
    part = TaskContext.get().partitionId() << 32
    packed = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=3))
    for i, (rows, data, bounds) in enumerate(pieces(batches, limit=CHUNK_BYTES)):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, rows.schema, options=packed) as out:
            out.write_batch(pa.RecordBatch.from_arrays([pa.concat_arrays([c]) for c in rows.columns], schema=rows.schema))
        raw = data.tobytes()
        digests = [hashlib.blake2b(raw[a:b], digest_size=16).digest() for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())]
        yield pa.RecordBatch.from_arrays([
            pa.array([part + i]), pa.array([sink.getvalue().to_pybytes()], pa.binary()), pa.array([len(data)]),
            pa.array([_ids(rows.column("doc_id")).tolist()], pa.list_(pa.int64())), pa.array([digests], pa.list_(pa.binary()))],
            ["chunk", "body", "n_bytes", "ids", "digests"])


def _table(rows: list[tuple], spec: str) -> pa.RecordBatch:
    fields = [f.split() for f in spec.split(", ")]
    kinds = {"long": pa.int64(), "binary": pa.binary()}
    columns = list(zip(*rows)) if rows else [()] * len(fields)
    return pa.RecordBatch.from_arrays([pa.array(c, kinds[k]) for c, (_, k) in zip(columns, fields)], [n for n, _ in fields])


def _slices(buckets: np.ndarray):
    """(bucket, first, last) of each stretch of equal buckets."""
    first = np.flatnonzero(np.diff(buckets, prepend=-1))
    return zip(buckets[first].tolist(), first.tolist(), np.append(first[1:], len(buckets)).tolist())


def _more(counts: np.ndarray) -> bytes:
    """(place, runs besides the first) of the keys with several runs."""
    several = np.flatnonzero(counts > 1)
    return np.column_stack([several, counts[several] - 1]).astype(np.int32).tobytes()


def _ask(buckets: int, length: int):
    def ask(batches):
        for batch in batches:
            for chunk, body in zip(batch.column("chunk").to_pylist(), batch.column("body")):
                keys, counts = np.unique(window_runs(*column_bytes(_open(body.as_buffer()).column("text")), length)[0], return_counts=True)
                yield _table([(b, chunk, _short(keys[i:j]), _more(counts[i:j])) for b, i, j in _slices(bucket_of(keys, buckets))], QUESTIONS)
    return ask


def _answer(asked: pa.Table) -> pa.Table:
    """For each chunk, which of its keys another chunk has, and which have
    over ``CROWD`` runs in all chunks together."""
    sizes = [len(k.as_buffer()) // 6 for k in asked.column("keys")]
    ends = np.cumsum(sizes)
    _, which, counts = np.unique(_long(asked.column("keys")), return_inverse=True, return_counts=True)
    runs = counts.copy()
    for first, more in zip((ends - sizes).tolist(), asked.column("more")):
        place, n = np.frombuffer(more.as_buffer(), np.int32).reshape(-1, 2).T
        runs[which[first + place]] += n  # a chunk has each key once
    known, crowded = (np.split(kind[which], ends[:-1]) for kind in (counts > 1, runs > CROWD))
    rows = zip(asked.column("chunk").to_pylist(), asked.column("bucket").to_pylist(), (np.packbits(k).tobytes() for k in known),
               (np.packbits(c).tobytes() if c.any() else None for c in crowded))
    return pa.Table.from_batches([_table(list(rows), ANSWERS)])


def key_blocks(keys: np.ndarray, sizes: np.ndarray, limit: int):
    """(first, last) of stretches of the sorted ``keys`` that end between keys
    and whose sizes add up to ``limit`` at most, or that hold one key."""
    edges = np.append(np.flatnonzero(np.diff(keys, prepend=~keys[:1])), len(keys))
    total = np.append(0, np.cumsum(sizes))[edges]
    i = 0
    while i < len(edges) - 1:
        j = max(int(np.searchsorted(total, total[i] + limit, "right")) - 1, i + 1)
        yield int(edges[i]), int(edges[j])
        i = j


def _send_windows(data: np.ndarray, runs: np.ndarray, starts: np.ndarray, sizes: np.ndarray, ids: np.ndarray, chunk: int, buckets: int, length: int):
    """The windows of crowded runs, by hashes of their own. Those that a smaller
    doc_id of the chunk has too are spans to cut already. Equal windows lie in
    runs of one key, so a block of keys at a time will do."""
    sums = prefix_sums(data), prefix_sums(_OTHER_BYTES[data])
    order = np.argsort(runs, kind="stable")
    runs, starts, sizes, ids = runs[order], starts[order], sizes[order], ids[order]
    for a, b in key_blocks(runs, sizes, BLOCK_WINDOWS):
        at = np.repeat(starts[a:b], sizes[a:b]) + ragged(sizes[a:b])
        yield _window_block(len(data), sums, at, np.repeat(ids[a:b], sizes[a:b]), chunk, buckets, length)


def _window_block(n_bytes: int, sums: tuple[np.ndarray, np.ndarray], starts: np.ndarray, ids: np.ndarray, chunk: int, buckets: int, length: int) -> pa.RecordBatch:
    keys, others = (span_hashes(s, starts, starts + length) for s in sums)
    order = np.lexsort((starts, ids, keys))
    keys, others, starts, ids = keys[order], others[order], starts[order], ids[order]
    first = np.diff(keys, prepend=~keys[:1]) != 0
    later = ids > ids[first][np.cumsum(first) - 1]
    edges = np.zeros(n_bytes + 2, np.int32)
    np.add.at(edges, starts[later] + 1, 1)
    np.add.at(edges, starts[later] + length + 1, -1)
    begin, end = np.flatnonzero(np.diff(np.cumsum(edges) > 0)).reshape(-1, 2).T
    rows = [(chunk % buckets, chunk, None, None, None, None, begin.astype(np.int32).tobytes(), end.astype(np.int32).tobytes())]
    keys, others, starts, ids, first = keys[~later], others[~later], starts[~later], ids[~later], first[~later]
    # Places of one window that touch are cut together or not at all.
    first = np.flatnonzero(first | (np.diff(starts, prepend=0) > length))
    ends = starts[np.append(first[1:], len(starts)) - 1] + length
    keys, others, starts, ids = keys[first], others[first], starts[first], ids[first]
    rows += [(b, chunk, _short(keys[i:j]), _short(others[i:j]), None, ids[i:j].tobytes(), starts[i:j].astype(np.int32).tobytes(),
              ends[i:j].astype(np.int32).tobytes()) for b, i, j in _slices(bucket_of(keys, buckets))]
    return _table(rows, RUNS)


def _send_runs(buckets: int, length: int):
    width = 2 * length - GRAM

    def send(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                chunk, copies, answers = (batch.column(c)[row].as_py() for c in ("chunk", "copies", "answers"))
                rows = _open(batch.column("body")[row].as_buffer())
                data, bounds = column_bytes(rows.column("text"))
                keys, starts, sizes = window_runs(data, bounds, length)
                text = np.searchsorted(bounds, starts, "right") - 1
                ids = _ids(rows.column("doc_id"))[text]
                distinct, which = np.unique(keys, return_inverse=True)
                answers = {a["bucket"]: a for a in answers or []}
                repeated, crowded = np.zeros((2, len(distinct)), bool)
                for b, i, j in _slices(bucket_of(distinct, buckets)):
                    for found, bits in ((repeated, answers[b]["known"]), (crowded, answers[b]["crowded"])):
                        if bits:
                            found[i:j] = np.unpackbits(np.frombuffer(bits, np.uint8), count=j - i)
                if len(keys):
                    order = np.argsort(which, kind="stable")
                    first = np.flatnonzero(np.diff(which[order], prepend=-1))
                    repeated |= np.minimum.reduceat(ids[order], first) < np.maximum.reduceat(ids[order], first)
                keep = repeated[which]
                if copies:
                    keep &= ~np.isin(text, copies)
                many = keep & crowded[which]
                if many.any():
                    yield from _send_windows(data, keys[many], starts[many], sizes[many], ids[many], chunk, buckets, length)
                    keep &= ~many
                keys, starts, sizes, ids = keys[keep], starts[keep], sizes[keep] + length - 1, ids[keep]
                if not len(keys):
                    continue
                # Of equal runs only those of the smallest doc_id are sent.
                same = span_hashes(prefix_sums(data), starts, starts + sizes)
                order = np.lexsort((ids, same))
                first = np.diff(same[order], prepend=~same[order[:1]]) != 0
                least = np.empty_like(ids)
                least[order] = ids[order][first][np.cumsum(first) - 1]
                later = ids > least
                yield _table([(chunk % buckets, chunk, None, None, None, None, starts[later].astype(np.int32).tobytes(),
                               (starts + sizes)[later].astype(np.int32).tobytes())], RUNS)
                order = np.flatnonzero(~later)
                order = order[np.argsort(keys[order], kind="stable")]
                keys, starts, sizes, ids = keys[order], starts[order], sizes[order], ids[order]
                views = np.lib.stride_tricks.sliding_window_view(np.append(data, np.zeros(width, np.uint8)), width)
                runs = views[starts] * (np.arange(width) < sizes[:, None])
                yield _table([(b, chunk, keys[i:j].astype(np.uint32).tobytes(), pa.compress(runs[i:j].tobytes(), "zstd", asbytes=True), sizes[i:j].astype(np.uint8).tobytes(), ids[i:j].tobytes(),
                               starts[i:j].astype(np.int32).tobytes(), None)
                              for b, i, j in _slices(bucket_of(keys, buckets))], RUNS)
    return send


def _find_spans(length: int):
    width = 2 * length - GRAM

    def joined(column, kind):
        return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in column])

    def by_chunk(sent, found):
        found = found[np.argsort(found[:, 0], kind="stable")]
        chunks = sent.column("chunk").to_pylist()
        return [(chunks[i], found[a:b, 1].astype(np.int32).tobytes(), found[a:b, 2].astype(np.int32).tobytes())
                for i, a, b in _slices(found[:, 0])]

    def later_windows(sent):
        keys, others = _long(sent.column("keys")), _long(sent.column("bytes"))
        ids, starts, ends = (joined(sent.column(c), kind) for c, kind in (("ids", np.int64), ("starts", np.int32), ("ends", np.int32)))
        held = np.repeat(np.arange(sent.num_rows), [len(x.as_buffer()) // 8 for x in sent.column("ids")])
        order = np.lexsort((ids, others, keys))
        first = np.logical_or(*(np.diff(k[order], prepend=~k[order[:1]]) != 0 for k in (keys, others)))
        hit = order[ids[order] > ids[order][first][np.cumsum(first) - 1]]
        return by_chunk(sent, np.column_stack([held[hit], starts[hit], ends[hit]]))

    def find(sent: pa.Table) -> pa.Table:
        whole = sent.filter(pa.compute.is_null(sent.column("keys")))
        spans = list(zip(*(whole.column(c).to_pylist() for c in ("chunk", "starts", "ends"))))
        sent = sent.filter(pa.compute.is_valid(sent.column("keys")))
        windows = sent.filter(pa.compute.is_valid(sent.column("ends")))
        if windows.num_rows:
            spans += later_windows(windows)
        sent = sent.filter(pa.compute.is_null(sent.column("ends")))
        if sent.num_rows:
            keys = joined(sent.column("keys"), np.uint32)  # enough to keep equal windows together
            runs = np.concatenate([np.frombuffer(pa.decompress(x.as_buffer(), len(n.as_buffer()) * width, "zstd"), np.uint8)
                                   for x, n in zip(sent.column("bytes"), sent.column("sizes"))]).reshape(-1, width)
            sizes, ids, starts = (joined(sent.column(c), kind).astype(np.int64) for c, kind in (("sizes", np.uint8), ("ids", np.int64), ("starts", np.int32)))
            held = np.repeat(np.arange(sent.num_rows), [len(x.as_buffer()) for x in sent.column("sizes")])
            order = np.argsort(keys, kind="stable")
            found = []
            for first, last in key_blocks(keys[order], np.ones(len(keys), np.int64), BLOCK_RUNS):  # equal windows share a key
                at = order[first:last]
                row, offset, repeats = maximal_repeats(runs[at], sizes[at], length)
                cover = covered(ids[at][row], repeats)
                hit = np.flatnonzero(cover)
                begin = starts[at][row[hit]] + offset[hit]
                found.append(np.column_stack([held[at][row[hit]], begin, begin + cover[hit]]))
            spans += by_chunk(sent, np.concatenate(found))
        return pa.Table.from_batches([_table(spans, SPANS)])
    return find


def _cut(names: list[str], length: int, as_text: bool):
    def cut(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                copies, spans = (batch.column(c)[row].as_py() for c in ("copies", "spans"))
                rows = _open(batch.column("body")[row].as_buffer())
                data, bounds = column_bytes(rows.column("text"))
                edges = np.zeros(len(data) + 1, np.int32)
                for span in spans or []:
                    np.add.at(edges, np.frombuffer(span["starts"], np.int32), 1)
                    np.add.at(edges, np.frombuffer(span["ends"], np.int32), -1)
                gone = np.cumsum(edges, out=edges)[:-1] > 0
                for i in copies or []:
                    if bounds[i + 1] - bounds[i] >= length:
                        gone[bounds[i]:bounds[i + 1]] = True
                opens = gone.copy()
                opens[1:] &= ~gone[:-1]
                heads = bounds[:-1][np.diff(bounds) > 0]
                opens[heads] = gone[heads]
                kept = data[~gone].tobytes()
                removed, n_spans = (np.append(0, np.cumsum(marks, dtype=np.int32, out=edges[:-1]))[bounds].astype(np.int64) for marks in (gone, opens))
                ends = bounds - removed
                result = {"n_bytes": np.diff(bounds), "n_removed": np.diff(removed), "n_spans": np.diff(n_spans),
                          "kept": pa.array([kept[a:b] for a, b in zip(ends[:-1].tolist(), ends[1:].tolist())], pa.binary())}
                if as_text:  # a character that lost some of its bytes goes
                    result["text"] = pa.array([k.decode("utf-8", "ignore") for k in result["kept"].to_pylist()], pa.string())
                yield pa.RecordBatch.from_pydict({n: result[n] if n in result else rows.column(n) for n in names})
    return cut


def remove_repeats(docs: DataFrame, path: str, length: int = 50, as_text: bool = False) -> DataFrame:
    """``docs`` (doc_id, text and others) with n_bytes, n_removed, n_spans and
    ``kept``, the bytes left of each text; these replace columns of the same
    names. With ``as_text`` the text itself becomes what is left of it.
    Working tables are written under ``path``.
    """
    spark = docs.sparkSession
    added = T._parse_datatype_string("n_bytes long, n_removed long, n_spans long, kept binary")
    docs = docs.drop(*added.names).withColumn("doc_id", F.col("doc_id").cast("long"))
    schema = T.StructType([*docs.schema.fields, *added.fields])
    docs.mapInArrow(_chunks, CHUNKS).write.parquet(f"{path}/chunks")
    chunks = spark.read.schema(CHUNKS).parquet(f"{path}/chunks")
    total = chunks.agg(F.sum("n_bytes")).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES

    listed = chunks.select("chunk", F.posexplode(F.arrays_zip("ids", "digests")).alias("row", "doc"))
    least = (listed.groupBy("doc.digests").agg(F.min("doc.ids").alias("least"), F.max("doc.ids").alias("most"))
             .filter("least < most"))
    copies = (listed.select("chunk", "row", "doc.ids", "doc.digests").join(least, "digests").filter("ids > least")
              .groupBy("chunk").agg(F.collect_list("row").alias("copies")))
    bodies = chunks.select("chunk", "body")
    asked = bodies.mapInArrow(_ask(buckets, length), QUESTIONS)
    answers = (asked.groupBy("bucket").applyInArrow(_answer, ANSWERS).groupBy("chunk")
               .agg(F.collect_list(F.struct("bucket", "known", "crowded")).alias("answers")))
    copies.write.parquet(f"{path}/copies")
    copies = spark.read.parquet(f"{path}/copies")
    spans = (bodies.join(answers, "chunk", "left").join(copies, "chunk", "left").mapInArrow(_send_runs(buckets, length), RUNS)
             .groupBy("bucket").applyInArrow(_find_spans(length), SPANS)
             .groupBy("chunk").agg(F.collect_list(F.struct("starts", "ends")).alias("spans")))
    return (bodies.join(spans, "chunk", "left").join(copies, "chunk", "left")
            .mapInArrow(_cut(schema.names, length, as_text), schema))
