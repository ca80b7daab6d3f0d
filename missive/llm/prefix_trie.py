"""The trie of the turns with which conversations begin.

Conversations branch: many share their first turns. Each distinct sequence of
first turns is a node; a model that reads it once can serve all conversations
below. ``conversation_trie`` returns every node with what its subtree holds.

Equal conversations are merged, then all are sorted by their prefix hashes, so
that a subtree is a stretch of them, and dealt to tasks by range: a beginning
that a third of all conversations share spreads over many tasks. A task peels its
stretch from the greatest depth down: conversations that end there join the
nodes that survive from below, each loses its last turn, and equal ones merge,
with their counts and sums. Nodes on a stretch's first or last path may go on in
the next task. These two paths are peeled again with those of the other
tasks, in few tasks and at last in one.

Turns go by number, a missing one first; those with one number by a hash of role
and text. Missing roles and texts are empty; a row listed twice is two turns. Rows
without a conv_id are left out. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.llm.text import mix
from missive.operators.graph import join_few

TASK_TURNS = 300_000   # turns in a stretch
TASK_PATHS = 1_000     # open paths that one task takes
HASHED_IDS = 1_000     # conv_ids in one piece of a hashed list
WORD = r"[^\x20\x09-\x0D]+"

KEY = "struct<low: long, high: long>"
SUMS = ["words", "n", "least", "children", "leaves", "saved"]  # of the nodes on a path, root first
CHAIN = f"chain array<{KEY}>, words array<long>"
PATH = f"chain array<{KEY}>, " + ", ".join(f"{s} array<long>" for s in SUMS)
FIELDS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE = f"node {KEY}, parent {KEY}, " + ", ".join(f"{f} long" for f in FIELDS)
NOBODY = 2**63 - 1


def _prefix_keys(batches):
    """Turn hashes to hashes of all turns up to each one."""
    for batch in batches:
        turns = batch.column("turns")
        bounds = turns.offsets.to_numpy()
        inner = turns.flatten()
        counts = np.diff(bounds)
        heads = np.repeat(bounds[:-1] - bounds[0], counts)
        place = mix((np.arange(len(inner)) - heads + 1).astype(np.uint64))
        keys = []
        for half in ("low", "high"):
            sums = np.append(np.uint64(0), np.cumsum(mix(inner.field(half).to_numpy().view(np.uint64) ^ place), dtype=np.uint64))
            keys.append(pa.array((sums[1:] - sums[heads]).view(np.int64)))
        offsets = pa.array((bounds - bounds[0]).astype(np.int32))
        chain = pa.ListArray.from_arrays(offsets, pa.StructArray.from_arrays(keys, ["low", "high"]))
        yield pa.RecordBatch.from_pydict({"conv_id": batch.column("conv_id"), "chain": chain,
                                          "words": pa.ListArray.from_arrays(offsets, inner.field("words"))})


def _key_array(low: np.ndarray, high: np.ndarray, missing=None) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array(low), pa.array(high)], ["low", "high"], mask=None if missing is None else pa.array(missing))


def _peel(last: bool):
    """Peels a sorted stretch of paths; with ``last`` no node can go on elsewhere."""
    def peel(batches):
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        paths = pa.Table.from_batches(batches).combine_chunks()
        column = lambda name: paths.column(name).combine_chunks()
        chains = column("chain")
        keys = chains.flatten()
        low, high = keys.field("low").to_numpy(), keys.field("high").to_numpy()
        length = np.diff(chains.offsets.to_numpy())
        key_at = np.cumsum(length) - length - 1      # + depth: the key of a path's node
        sum_at = np.cumsum(length + 1) - length - 1  # + depth: its sums
        given = {s: column(s).flatten().to_numpy() for s in SUMS}
        carried = {s: np.full(len(length), NOBODY if s == "least" else 0) for s in SUMS[1:]}
        ends = [0] if len(length) == 1 else [0, len(length) - 1]
        left = [{s: np.full(length[e] + 1, NOBODY if s == "least" else 0) for s in SUMS} for e in ends]
        below = None
        for depth in range(int(length.max()), -1, -1):
            rows = np.flatnonzero(length >= depth)
            at = key_at[rows] + depth
            key = (low[at], high[at]) if depth else (np.zeros(len(rows), np.int64),) * 2
            new = np.append(True, (key[0][1:] != key[0][:-1]) | (key[1][1:] != key[1][:-1]))
            first = np.flatnonzero(new)
            node = {}
            for s in SUMS[1:]:
                merge = np.minimum if s == "least" else np.add
                node[s] = merge.reduceat(merge(carried[s][rows], given[s][sum_at[rows] + depth]), first)
            heads, key = rows[first], (key[0][first], key[1][first])
            node["words"] = given["words"][sum_at[heads] + depth]
            is_open = np.zeros(len(first), bool)
            for end, path in zip(ends, left) if not last else ():
                if length[end] >= depth:
                    which = 0 if end == 0 else len(first) - 1
                    for s in SUMS if not is_open[which] else ["words"]:
                        path[s][depth] = node[s][which]
                    is_open[which] = True
            if below is not None:  # the nodes peeled before now know their parent
                which = np.cumsum(new)[np.searchsorted(rows, below.pop("heads"))] - 1
                away = is_open[which]
                yield _nodes({**below, "parent_conv_id": pa.array(node["least"][which], mask=away),
                              "parent": _key_array(key[0][which], key[1][which], ~away)})
            for s, values in carried.items():
                values[rows] = NOBODY if s == "least" else 0
            closed = ~is_open
            node["leaves"] = np.where(node["children"] == 0, 1, node["leaves"])
            node["saved"] += (node["n"] - 1) * node["words"]
            below = None
            if closed.any():
                node = {s: v[closed] for s, v in node.items()}
                heads = heads[closed]
                for s in ("n", "least", "leaves", "saved"):
                    carried[s][heads] = node[s]
                carried["children"][heads] = 1
                below = {"heads": heads, "node": _key_array(key[0][closed], key[1][closed]), "conv_id": node["least"],
                         "depth": np.full(len(heads), depth), "n_convs": node["n"], "n_children": node["children"],
                         "n_leaves": node["leaves"], "saved_tokens": node["saved"]}
        if below is not None:
            below.pop("heads")
            yield _nodes(below)
        if not last:
            arrays = {s: pa.array([path[s] for path in left], pa.list_(pa.int64())) for s in SUMS}
            yield _filled({"chain": chains.take(pa.array(ends)), **arrays}, len(ends))
    return peel


def _filled(columns: dict, n: int) -> pa.RecordBatch:
    key = pa.struct([("low", pa.int64()), ("high", pa.int64())])
    types = {"chain": pa.list_(key), **{s: pa.list_(pa.int64()) for s in SUMS}, "node": key, "parent": key, **{f: pa.int64() for f in FIELDS}}
    return pa.RecordBatch.from_pydict({c: columns[c] if c in columns else pa.nulls(n, t) for c, t in types.items()})


def _nodes(columns: dict) -> pa.RecordBatch:
    return _filled(columns, len(columns["conv_id"]))


def _hash_lists(batches):
    """SHA-256 of each node's pieces of text, which follow each other in order."""
    node = digest = None
    for batch in batches:
        done = []
        for key, piece in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
            if key != node:
                if digest:
                    done.append((node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(piece.encode())
            else:
                digest.update(b"," + piece.encode())
        yield _hashes(done)
    if digest:
        yield _hashes([(node, digest.hexdigest())])


def _hashes(done: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({
        "node": pa.array([k for k, _ in done], pa.struct([("low", pa.int64()), ("high", pa.int64())])),
        "ends_sha256": pa.array([h for _, h in done], pa.string())})


def conversation_trie(turns: DataFrame, path: str, conversations: DataFrame | None = None) -> DataFrame:
    """All nodes of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conversations`` may list further conv_ids, those of conversations without
    turns. A node is named by ``conv_id``, the smallest of its conversations, and
    ``depth``: it stands for the first ``depth`` turns of that one. It has
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (childless nodes
    in its subtree), ``saved_tokens`` (words not read again when each node of the
    subtree is read once) and ``ends_sha256``, the hash of the conv_ids that end
    there. Working tables are written under ``path``.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashed = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct(F.col("turn").isNotNull().alias("numbered"), "turn", F.xxhash64(role, text).alias("low"),
                 F.xxhash64(text, role, F.lit(1)).alias("high"), F.regexp_count(text, F.lit(WORD)).cast("long").alias("words")).alias("turn"))
    listed = hashed.groupBy("conv_id").agg(F.array_sort(F.collect_list("turn")).alias("turns"))
    if conversations is not None:
        ids = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        listed = ids.join(listed, "conv_id", "full").withColumn("turns", F.coalesce("turns", F.array().cast(listed.schema["turns"].dataType)))
    listed.mapInArrow(_prefix_keys, f"conv_id long, {CHAIN}").write.parquet(f"{path}/chains")
    chains = spark.read.schema(f"conv_id long, {CHAIN}").parquet(f"{path}/chains")

    root = F.struct(F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("high"))
    ended = chains.select("conv_id", F.coalesce(F.try_element_at("chain", F.lit(-1)), root).alias("node"))
    pieces = (ended.groupBy("node", F.floor(F.col("conv_id") / HASHED_IDS).alias("piece"))
              .agg(F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")))
    ends = pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInArrow(
        _hash_lists, f"node {KEY}, ends_sha256 string")

    none_yet = lambda value: F.array_repeat(F.lit(value).cast("long"), F.size("chain"))
    zeros = F.array_append(none_yet(0), F.lit(0).cast("long"))
    (chains.groupBy("chain", "words").agg(F.count("*").alias("n"), F.min("conv_id").alias("least"))
     .select("chain", F.array_prepend("words", F.lit(0).cast("long")).alias("words"), F.array_append(none_yet(0), F.col("n")).alias("n"),
             F.array_append(none_yet(NOBODY), F.col("least")).alias("least"), *(zeros.alias(s) for s in SUMS[3:]))
     .write.parquet(f"{path}/paths"))
    paths = spark.read.schema(PATH).parquet(f"{path}/paths")
    parts = 1 + (paths.agg(F.sum(F.size("words"))).first()[0] or 0) // TASK_TURNS
    peeled = []
    while not peeled or parts:
        last = parts == 1
        dealt = paths.coalesce(1) if last else paths.repartitionByRange(parts, "chain")
        place = f"{path}/peeled-{len(peeled)}"
        dealt.sortWithinPartitions("chain").mapInArrow(_peel(last), f"{PATH}, {NODE}").write.parquet(place)
        found = spark.read.schema(f"{PATH}, {NODE}").parquet(place)
        peeled.append(found.filter("node is not null").select("node", "parent", *FIELDS))
        paths = found.filter("chain is not null").select("chain", *SUMS)
        parts = 0 if last else 1 + paths.count() // TASK_PATHS

    nodes = peeled[0]
    for found in peeled[1:]:
        nodes = nodes.unionByName(found)
    if len(peeled) > 1:  # children of nodes that another pass completed
        later = peeled[1]
        for found in peeled[2:]:
            later = later.unionByName(found)
        parents = later.select(F.col("node").alias("parent"), F.col("conv_id").alias("_conv_id"))
        children = join_few(nodes.filter("parent is not null"), parents, "parent")
        nodes = nodes.filter("parent is null").unionByName(
            children.withColumn("parent_conv_id", F.col("_conv_id")).select(nodes.columns))
    return nodes.join(ends, "node", "left").select(
        "conv_id", "depth", "parent_conv_id", *FIELDS[3:], F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
