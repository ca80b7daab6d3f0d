"""Near-duplicate documents: a join on the coordinates of MinHash signatures.

A document's set holds its distinct shingles of five words (letters A to Z in
lower case). Two documents are linked if their sets share at least 75 of 100
of all their shingles together, and the links' components are the groups of
near duplicates.

Documents with equal sets are one class from the start. Each class posts
itself under the values of its signature's coordinates. Two classes above the
similarity agree in at least ``MATCHES`` of ``COORDINATES`` coordinates (all
but about one in a billion pairs that just reach it), so a class that shares
fewer values with others is skipped.

Large groups are never compared pair by pair. First each class meets only the
leader under each of its values, the class whose values are the most common
ones: that is the text which the others are copies of. Collisions with it are
counted, and the links found join most of each group. Only classes under a value
that joins different groups are left. A passage that very many texts contain gives
these the same values too, and counting all their collisions would be quadratic.
They are compared on their rarest shingles instead, which is exact. Every link is
confirmed on the full sets.

A document without words has no set and no links; its component is itself, as
is that of a document with no near duplicate. A missing doc_id counts for
nothing when a group's smallest doc_id is sought. Rows that share a doc_id
belong to their texts' groups each. An empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from missive.llm.text import LOWER_ASCII, find_words, mix, pieces, prefix_sums, shingle_sets, span_hashes
from missive.operators.graph import component_labels

WORDS = 5
COORDINATES = 32
MATCHES = 8
PERCENT = 75
CROWD = 50

SIGNATURES = "doc_id long, n_shingles long, node long, signature array<long>"
SETS = "node long, shingles binary"
_FACTORS = np.random.Generator(np.random.PCG64(7)).integers(0, 2**63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _shingles(batches):
    """(rows, set values, set bounds, set digests) of pieces of the corpus."""
    for rows, data, bounds in pieces(batches):
        data = LOWER_ASCII[data]
        words = find_words(data, bounds)
        values, first = shingle_sets(span_hashes(prefix_sums(data), words.starts, words.ends), words.first, WORDS)
        sums = np.append(np.uint64(0), np.cumsum(mix(values + np.uint64(1)), dtype=np.uint64))
        yield rows, values, first, (sums[first[1:]] - sums[first[:-1]]).view(np.int64)


def _signatures(batches):
    for rows, values, first, digests in _shingles(batches):
        counts = np.diff(first)
        some = np.flatnonzero(counts)
        signature = np.empty((len(some), COORDINATES), np.uint64)
        for k, factor in enumerate(_FACTORS):
            if len(some):
                signature[:, k] = np.minimum.reduceat(values * factor, first[some])
        held = np.where(counts > 0, COORDINATES, 0)
        yield pa.RecordBatch.from_arrays([
            rows.column("doc_id"), pa.array(counts), pa.array(digests, mask=counts == 0),
            pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(held)), pa.int32()), pa.array(signature.ravel().view(np.int64)))],
            ["doc_id", "n_shingles", "node", "signature"])


def _sets(batches):
    for _, values, first, digests in _shingles(batches):
        sets = [values[a:b].tobytes() for a, b in zip(first[:-1].tolist(), first[1:].tolist())]
        yield pa.RecordBatch.from_arrays([pa.array(digests), pa.array(sets, pa.binary())], ["node", "shingles"])


def _items(batches):
    for batch in batches:
        for node, shingles in zip(batch.column("node").to_pylist(), batch.column("shingles")):
            values = np.frombuffer(shingles.as_buffer(), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(values), pa.array(np.full(len(values), node)), pa.array(np.full(len(values), len(values)))],
                                             ["shingle", "node", "n"])


def _similar(batches):
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
            a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
            both = np.concatenate([a, b])
            both.sort(kind="stable")
            shared = np.count_nonzero(both[1:] == both[:-1])
            keep.append(100 * shared >= PERCENT * (len(both) - shared))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))


def near_duplicates(docs: DataFrame, path: str) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of each of ``docs`` (doc_id,
    text). The component is the smallest doc_id of the document's group;
    ``kept`` marks it. Working tables are written under ``path``."""
    spark = docs.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{path}/{name}")
        return spark.read.schema(df.schema).parquet(f"{path}/{name}")

    docs = docs.select(F.col("doc_id").cast("long"), "text")
    signed = written(docs.mapInArrow(_signatures, SIGNATURES), "signatures")
    classes = written(signed.filter("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("least"), F.any_value("n_shingles").alias("n"), F.any_value("signature").alias("signature")), "classes")

    posts = classes.select("node", "n", F.explode("signature").alias("value"))
    values = posts.groupBy("value").agg(F.count("*").alias("posts"))
    own = Window.partitionBy("node")
    shared = written(posts.join(values.filter("posts > 1"), "value").withColumn("matches", F.count("*").over(own)).withColumn("weight", F.sum("posts").over(own))
                     .filter(f"matches >= {MATCHES}"), "shared")

    chosen = shared.select("node").distinct().join(classes, "node").select(F.col("least").alias("id")).distinct()
    sets = written(docs.join(chosen, F.col("doc_id").eqNullSafe(F.col("id")), "left_semi").mapInArrow(_sets, SETS)
                   .join(shared.select("node").distinct(), "node", "left_semi").dropDuplicates(["node"]), "sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        a, b = (sets.select(F.col("node").alias(x), F.col("shingles").alias(f"shingles_{x}")) for x in "ab")
        return pairs.join(a, "a").join(b, "b").mapInArrow(_similar, "a long, b long")

    leaders = shared.groupBy("value").agg(F.max(F.struct("weight", "node"))["node"].alias("leader"))
    stars = (shared.select("value", "node").join(leaders, "value").filter("node != leader")
             .groupBy("node", "leader").agg(F.count("*").alias("matches")).filter(f"matches >= {MATCHES}")
             .select(F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct())
    links = written(confirmed(stars), "links")
    groups = written(component_labels(shared.select("node").distinct(), links), "groups")

    # The rest is compared on shingles, rarest first. A set of n shingles may
    # leave out all but this many and still shares one with every partner.
    several = shared.join(groups, "node").groupBy("value").agg(F.countDistinct("component").alias("groups")).filter("groups > 1")
    open_ = shared.join(several, "value").select("node").distinct()
    items = sets.join(open_, "node").mapInArrow(_items, "shingle long, node long, n long")
    common = items.groupBy("shingle").agg(F.count("*").alias("held")).filter("held > 1")
    rare = Window.partitionBy("node").orderBy("held", "shingle")
    places = F.expr(f"n - ceil(n * {PERCENT} / 100) + 1 - (n - shared)")
    listed = written(items.join(common, "shingle").withColumn("shared", F.count("*").over(Window.partitionBy("node")))
                     .withColumn("rank", F.row_number().over(rare)).filter(F.col("rank") <= places)
                     .select("shingle", "node", "n", (F.col("n") - F.col("shared") + F.col("rank")).alias("place")), "rare_shingles")

    def apart(groups: DataFrame) -> DataFrame:
        """Rows under shingles that several groups list, with the largest of
        these groups and the number of rows."""
        rows = listed.join(groups, "node")
        held = rows.groupBy("shingle", "component").agg(F.count("*").alias("held"))
        main = (held.groupBy("shingle").agg(F.max(F.struct("held", "component"))["component"].alias("main"),
                                            F.count("*").alias("groups"), F.sum("held").alias("crowd"))
                .filter("groups > 1").select("shingle", "main", "crowd"))
        return rows.join(main, "shingle")

    def meet(x: DataFrame, y: DataFrame) -> DataFrame:
        """Pairs of ``x``, outside a shingle's main group, and ``y``. At the
        first shingle that two sets share, enough must be left of both."""
        x, y = (rows.select("shingle", "main", *(F.col(c).alias(f"{c}_{side}") for c in ("node", "n", "place", "component")))
                for side, rows in (("x", x), ("y", y)))
        enough = f"{100 + PERCENT} * (1 + least(n_x - place_x, n_y - place_y)) >= {PERCENT} * (n_x + n_y)"
        return (x.filter("component_x != main").join(y.drop("main"), "shingle")
                .filter(f"component_x != component_y and (component_y = main or node_x < node_y) and {enough}")
                .select(F.least("node_x", "node_y").alias("a"), F.greatest("node_x", "node_y").alias("b")).distinct())

    # Where many meet, a guide from the main group under each shingle comes first.
    rows = apart(groups).filter(f"crowd >= {CROWD}")
    guides = (rows.filter("component = main").groupBy("shingle", "main")
              .agg(F.max(F.struct(F.xxhash64("node", "shingle"), "node", "n", "place", "component")).alias("guide"))
              .select("shingle", "main", "guide.*"))
    guided = written(confirmed(meet(rows, guides)), "guided_links")
    if not guided.isEmpty():
        links = links.unionByName(guided)
        groups = written(component_labels(shared.select("node").distinct(), links), "guided_groups")
    more = written(confirmed(meet(apart(groups), apart(groups))), "more_links")
    joined = written(component_labels(shared.select("node").distinct(), links.unionByName(more)), "components")

    grouped = joined.join(classes.select("node", "least"), "node")
    smallest = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    known = grouped.join(smallest, "component").select("node", "component_id")
    smallest_of = classes.select("node", "least").join(known, "node", "left").select("node", F.coalesce("component_id", "least").alias("found"))
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("found"))
    return (signed.select("doc_id", "n_shingles", "node").join(smallest_of, "node", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")))
