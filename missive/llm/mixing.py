"""Mixing sources to target weights by entropy balancing.

Among all ways to repeat or thin out documents so that each source reaches
its target number of words, entropy balancing picks the one closest to the
corpus as it is: a document's rate is the exponential of its source's
multiplier. The convex dual has one token constraint for each source, so its
Newton iterations need only the sources' word sums, which Spark adds up.

Rates are then rounded into whole copies, longest documents first, each size
making up for what the longer ones left over, so a source misses its target by
about one short document.

A null text has no words and is taken 0 words of. A null source is a source of
its own, the last one. Rows that share a doc_id count each. An empty table
gives an empty result.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WEIGHTS = (5, 2, 1)
MOST = 3
STEPS = 100
SALTS = 16
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """(source, source_size, target, rate) for ``sized`` (source, size).

    Sources in code point order share all words by ``weights``, repeating.
    None gets more than ``most`` times its size; the others share the rest.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())  # one row for each source
    sources = (sized.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.row_number().over(ordered) - 1) % len(weights) + 1))
               .withColumn("full_at", most * F.col("source_size") / F.col("weight")))
    # A source is full once the words per weight pass ``full_at``. The level
    # that deals out all words is that of the first source that isn't full.
    before = Window.orderBy("full_at", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    levels = sources.withColumn(
        "level", (F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
        / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    level = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("full_at", "level"))).over(everything)["level"]
    goal = F.col("target") / F.col("source_size")
    newton = F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), F.lit(0.0), lambda x, _: x + goal * F.exp(-x) - 1)
    return (levels.withColumn("target", F.least(F.lit(float(most)) * F.col("source_size"), level * F.col("weight")))
            .select("source", "source_size", "target", F.when(F.col("source_size") > 0, F.exp(newton)).otherwise(0.0).alias("rate")))


def _extra_copies(cells: pa.Table) -> pa.Table:
    """How many documents of each cell of a source get one copy more than
    the whole part of the rate."""
    cells = cells.sort_by([("size", "descending"), ("salt", "ascending")])
    owed, extra = 0.0, []
    for size, n, part in zip(*(cells.column(c).to_pylist() for c in ("size", "n", "part"))):
        owed += part * n * size
        extra.append(min(max(round(owed / size), 0), n) if size else 0)
        owed -= extra[-1] * size
    return pa.table({"source": cells.column("source"), "size": cells.column("size"), "salt": cells.column("salt"),
                     "extra": pa.array(extra, pa.int64())})


def mix(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """(doc_id, size, source_size, target, copies) of each of ``docs``
    (doc_id, text, source); sizes and targets are in words."""
    sized = docs.select("doc_id", F.col("source").cast("string").alias("source"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    sources = source_targets(sized, weights, most)
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt")
    whole = F.floor(F.col("rate") + 1e-9)
    cells = (sized.groupBy("source", "size", salt).agg(F.count("*").alias("n")).alias("c")
             .join(sources.alias("s"), F.expr("c.source <=> s.source"))
             .select("c.source", "size", "salt", "n", F.greatest(F.col("rate") - whole, F.lit(0.0)).alias("part")))
    extra = cells.groupBy("source").applyInArrow(_extra_copies, "source string, size long, salt long, extra long")
    placed = Window.partitionBy("source", "size", "salt").orderBy(F.xxhash64("doc_id", F.lit(1)), "doc_id")
    return (sized.withColumn("salt", salt).withColumn("place", F.row_number().over(placed)).alias("d")
            .join(extra.alias("e"), F.expr("d.source <=> e.source and d.size = e.size and d.salt = e.salt"))
            .join(sources.alias("s"), F.expr("d.source <=> s.source"))
            .select("doc_id", "d.size", "source_size", "target",
                    (whole + (F.col("place") <= F.col("extra")).cast("long")).cast("long").alias("copies")))
