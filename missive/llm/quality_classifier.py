"""A quality score for documents: kernel ridge regression on statistics.

Random Fourier features approximate a Gaussian kernel over the document
statistics. Each partition sums its part of the normal equations and Spark
adds the parts up, so the fit uses every labelled document at any size. A
quarter of the learning rows is left out of the fit and calibrates its output
with isotonic regression.

Labels without a quality, and rows without a doc_id, teach nothing. Empty
texts are scored like any other. Without labels every score is 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from missive.llm.statistics import FEATURES, feature_rows, measure
from missive.llm.text import pieces

WAVES = 256
BANDWIDTH = 3.0
RIDGE = 1e-3
PARTS = 256
LEVELS = 2000
THRESHOLD = 0.3


def fold(doc_id: str, folds: int) -> Column:
    """A document's fold, from the checksum of its id as text."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds


@dataclass
class QualityModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    levels: np.ndarray
    rates: np.ndarray

    def waves(self, features: np.ndarray) -> np.ndarray:
        random = np.random.Generator(np.random.PCG64(11))
        directions = random.normal(size=(len(FEATURES), WAVES)) / BANDWIDTH
        phases = random.uniform(0, 2 * np.pi, WAVES)
        standard = np.clip((features - self.mean) / self.scale, -8, 8)
        return np.column_stack([np.cos(standard @ directions + phases) * np.sqrt(2 / WAVES), np.ones(len(features))])

    def score(self, features: np.ndarray) -> np.ndarray:
        """How likely each document is of good quality, from 0 to 1."""
        return np.interp(self.waves(features) @ self.weights, self.levels, self.rates)


def isotonic(levels: np.ndarray, counts: np.ndarray, good: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pool neighbouring levels until the share of good rows never falls."""
    blocks: list[list[float]] = []
    for level, n, g in zip(levels, counts, good):
        blocks.append([level * n, n, g])
        while len(blocks) > 1 and blocks[-2][2] * blocks[-1][1] >= blocks[-1][2] * blocks[-2][1]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last)]
    total, n, g = np.array(blocks).T
    return total / n, g / n


def fit(features: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``features`` (doc_id, features) and ``labels`` (doc_id,
    quality) outside fold 0 of 5."""
    known = (labels.select("doc_id", F.col("quality").cast("double").alias("quality")).dropna().filter(fold("doc_id", 5) != 0)
             .join(features.select("doc_id", "features"), "doc_id"))
    at = [F.col("features")[i] for i in range(len(FEATURES))]
    moments = known.agg(F.count("*"), *(F.avg(x) for x in at), *(F.stddev_pop(x) for x in at)).first()
    if not moments[0]:
        return QualityModel(np.zeros(len(FEATURES)), np.ones(len(FEATURES)), np.zeros(WAVES + 1), np.zeros(1), np.ones(1))
    mean, scale = np.array(moments[1:], float).reshape(2, -1)
    model = QualityModel(mean, np.maximum(scale, 1e-6), np.zeros(WAVES + 1), np.zeros(1), np.ones(1))

    def equations(batches):
        total = np.zeros((WAVES + 1, WAVES + 2))
        for batch in batches:
            waves = model.waves(feature_rows(batch.column("features")))
            total += waves.T @ np.column_stack([waves, batch.column("quality").to_numpy()])
        part = np.full(WAVES + 1, TaskContext.get().partitionId() % PARTS)
        yield pa.RecordBatch.from_pydict({"line": pa.array(np.arange(WAVES + 1)), "part": pa.array(part), "terms": pa.array(list(total))})

    def add(lines: pa.Table) -> pa.Table:
        total = lines.column("terms").combine_chunks().flatten().to_numpy().reshape(-1, WAVES + 2).sum(axis=0)
        return pa.table({"line": lines.column("line")[:1], "part": lines.column("part")[:1], "terms": pa.array([total])})

    # Summed in two steps, so that no task gets a row from every other one.
    spec = "line long, part long, terms array<double>"
    lines = (known.filter(fold("doc_id", 5) != 4).select("features", "quality").mapInArrow(equations, spec)
             .groupBy("line", "part").applyInArrow(add, spec).groupBy("line").applyInArrow(add, spec).orderBy("line").collect())
    if lines:
        terms = np.array([line.terms for line in lines])
        size = max(terms[-1, -2], 1)
        penalty = np.diag(np.append(np.full(WAVES, RIDGE * size), 1e-9 * size + 1e-9))
        model.weights = np.linalg.solve(terms[:, :-1] + penalty, terms[:, -1])

    def outputs(batches):
        for batch in batches:
            raw = model.waves(feature_rows(batch.column("features"))) @ model.weights
            level = np.round(np.clip(raw, -1, 2) * LEVELS) / LEVELS
            yield pa.RecordBatch.from_pydict({"level": pa.array(level), "quality": batch.column("quality")})

    levels = (known.filter(fold("doc_id", 5) == 4).select("features", "quality").mapInArrow(outputs, "level double, quality double")
              .groupBy("level").agg(F.count("*").alias("n"), F.sum("quality").alias("good")).orderBy("level").collect())
    if levels:
        model.levels, model.rates = isotonic(*np.array(levels, float).T)
    return model


def score(features: DataFrame, model: QualityModel) -> DataFrame:
    """(doc_id, score) for each row of ``features`` (doc_id, features)."""

    def rows(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(feature_rows(batch.column("features"))))],
                                             ["doc_id", "score"])

    return features.select("doc_id", "features").mapInArrow(rows, "doc_id long, score double")


def keep_good(docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` whose text scores at least ``threshold``."""

    def rows(batches):
        for part, data, bounds in pieces(batches):
            yield part.filter(pa.array(model.score(measure(data, bounds)[1]) >= threshold))

    return docs.mapInArrow(rows, docs.schema)
