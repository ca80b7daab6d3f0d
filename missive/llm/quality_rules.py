"""Keeping or dropping documents by rules learnt as boosted trees.

Gradient-boosted trees over the document statistics predict whether a text is
of good quality. Some statistics may only lower the prediction as they rise
(symbols, duplicate lines, repeated words). The trees are flattened into
arrays, so a batch of documents walks down each tree level by level.

The trees are fitted on the driver from at most ``SAMPLE`` labelled documents,
those with the smallest hashes of their ids. Without labels only the base
rules decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.llm.quality_classifier import fold
from missive.llm.statistics import COUNTS, FEATURES, feature_rows

SAMPLE = 20_000
TREES, DEPTH, RATE, BINS = 60, 4, 0.15, 64
LEAF_WEIGHT, PENALTY = 1.0, 1.0
DIRECTION = {"symbols": -1, "duplicate_lines": -1, "repeated_words": -1, "echoed_words": -1, "lone_marks": -1}
THRESHOLD = 0.3


@dataclass
class Trees:
    """Complete binary trees: node k has children 2k + 1 and 2k + 2."""

    start: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def logit(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.start)
        each = np.arange(len(rows))
        for features, cuts, leaves in zip(self.features, self.cuts, self.leaves):
            node = np.zeros(len(rows), np.int64)
            for _ in range(DEPTH):
                node = 2 * node + 1 + (rows[each, features[node]] > cuts[node])
            total += leaves[node - (2**DEPTH - 1)]
        return total

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """How likely each document is good, from 0 to 1."""
        return 1 / (1 + np.exp(-self.logit(rows)))


def _grow(binned, edges, slope, curve, direction):
    """One tree on the loss's slopes and curvatures: (features, cuts, leaves)."""
    n_nodes = 2**DEPTH - 1
    features, cuts = np.zeros(n_nodes, np.int64), np.full(n_nodes, np.inf)
    node = np.zeros(len(binned), np.int64)
    bounds = np.full((2**(DEPTH + 1) - 1, 2), (-np.inf, np.inf))
    for k in range(n_nodes):
        at = np.flatnonzero(node == k)
        low, high = bounds[k]
        bounds[[2 * k + 1, 2 * k + 2]] = low, high
        best = 1e-6
        for f in range(binned.shape[1]):
            g = np.bincount(binned[at, f], slope[at], BINS).cumsum()
            h = np.bincount(binned[at, f], curve[at], BINS).cumsum()
            left, right = (np.clip(-a / (b + PENALTY), low, high) for a, b in ((g, h), (g[-1] - g, h[-1] - h)))
            whole = np.clip(-g[-1] / (h[-1] + PENALTY), low, high)
            loss = lambda v, a, b: a * v + (b + PENALTY) * v * v / 2
            gain = loss(whole, g[-1], h[-1]) - loss(left, g, h) - loss(right, g[-1] - g, h[-1] - h)
            allowed = (h >= LEAF_WEIGHT) & (h[-1] - h >= LEAF_WEIGHT) & ((right - left) * direction[f] >= 0)
            gain = np.where(allowed, gain, 0)[:len(edges[f])]
            if len(gain) and gain.max() > best:
                cut = int(gain.argmax())
                best, features[k], cuts[k] = gain[cut], f, edges[f][cut]
                middle = (left[cut] + right[cut]) / 2
                bounds[2 * k + 1], bounds[2 * k + 2] = (low, high), (low, high)
                if direction[f]:
                    bounds[2 * k + (1 if direction[f] > 0 else 2), 1] = middle
                    bounds[2 * k + (2 if direction[f] > 0 else 1), 0] = middle
                goes_right = binned[at, f] > cut
        node[at] = 2 * k + 1 + (goes_right if best > 1e-6 else 0)
    leaf = node - n_nodes
    g, h = np.bincount(leaf, slope, 2**DEPTH), np.bincount(leaf, curve, 2**DEPTH)
    return features, cuts, RATE * np.clip(-g / (h + PENALTY), *bounds[n_nodes:].T)


def fit(rows: np.ndarray, good: np.ndarray) -> Trees:
    """Boost trees on FEATURES of documents and whether each is good."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS)[1:-1])) for column in rows.T]
    binned = np.column_stack([np.searchsorted(e, column) for e, column in zip(edges, rows.T)])
    direction = [DIRECTION.get(name, 0) for name in FEATURES]
    share = np.clip(good.mean(), 1e-3, 1 - 1e-3)
    total, trees = np.full(len(good), np.log(share / (1 - share))), []
    start = total[0]
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        features, cuts, leaves = _grow(binned, edges, p - good, p * (1 - p), direction)
        trees.append((features, cuts, leaves))
        total += Trees(0.0, features[None], cuts[None], leaves[None]).logit(rows)
    return Trees(start, *(np.array(part) for part in zip(*trees)))


def apply_rules(features: DataFrame, labels: DataFrame) -> DataFrame:
    """The counts of each document in ``features`` (as from ``statistics``),
    whether it fails the base rules (under 50 words, or over half of them in
    repeated windows) and whether it is kept. The trees learn from ``labels``
    (doc_id, quality) outside fold 0 of 5."""
    chosen = (labels.select("doc_id", F.col("quality").cast("double").alias("quality")).dropna().filter(fold("doc_id", 5) != 0)
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE))
    known = features.select("doc_id", "features").join(F.broadcast(chosen), "doc_id").orderBy("doc_id").toArrow()
    trees = None
    if known.num_rows:
        trees = fit(feature_rows(known.column("features").combine_chunks()), known.column("quality").to_numpy())

    def scores(batches):
        for batch in batches:
            values = trees.predict(feature_rows(batch.column("features"))) if trees else np.ones(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in ("doc_id", *COUNTS)), pa.array(values)],
                                             ["doc_id", *COUNTS, "score"])

    spec = "doc_id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", score double"
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (features.mapInArrow(scores, spec).withColumn("base_failed", failed)
            .select("doc_id", *COUNTS, "base_failed", (~failed & (F.col("score") >= THRESHOLD)).alias("kept"), "score"))
