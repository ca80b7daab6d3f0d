"""Corpus shards of nearly equal size, with equal texts in one shard.

Texts are ordered by a hash, so that each shard is a random part of the
corpus, and cut into contiguous ranges. What can't be cut apart is a group: all
texts whose hashes begin with the same ``GROUP_BITS`` bits, hence all copies of
a text. The groups' sizes are a bounded list. A binary search finds the
smallest capacity at which ranges filled greedily are few enough. The cuts then
lie as evenly as that capacity allows, so no shard is left with the rest. A group
larger than an even share has a shard to itself, outside the order.

A null text is an empty one. Rows without a doc_id and repeated rows each get a
slot. With fewer groups than shards, some shards are empty; an empty table
gives none. Columns named like those added are replaced.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

GROUP_BITS = 16
ROW_BYTES = 16      # what a row costs besides its text
PART_ROWS = 100_000  # rows are numbered in parts of about so many


def text_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES


def minimax_cuts(sizes: list[int], shards: int) -> list[int]:
    """Ends of ``shards`` contiguous ranges of ``sizes`` whose largest sum is
    as small as can be, but for ranges of a single larger element."""
    sums = [0, *accumulate(sizes)]

    def reach(start: int, capacity: int) -> int:
        return max(bisect_right(sums, sums[start] + capacity) - 1, start + 1)

    def needed(start: int, capacity: int) -> int:
        count = 0
        while start < len(sizes) and count <= shards:
            start, count = reach(start, capacity), count + 1
        return count

    capacity = bisect_left(range(sums[-1]), True, key=lambda c: needed(0, c) <= shards)
    ends, start = [], 0
    for left in range(shards, 0, -1):
        if start < len(sizes):
            single = [s for s in sizes[start:] if s > capacity]
            even = (sums[-1] - sums[start] - sum(single)) / max(left - len(single), 1)
            last = reach(start, capacity)
            first = start + 1 + bisect_left(range(start + 1, last), True, key=lambda end: needed(end, capacity) < left)
            start = min(max(bisect_left(sums, sums[start] + even), first), last)
        ends.append(start)
    return ends


def write_shards(docs: DataFrame, path: str, shards: int) -> DataFrame:
    """Write ``docs`` (doc_id, text and others) under ``path``, a folder for
    each shard, with their ``shard`` and ``slot``, the place in it; returns the
    table as read from there."""
    docs = docs.drop("shard", "slot", "_group", "_part")
    group = F.shiftrightunsigned(F.xxhash64(F.coalesce("text", F.lit(""))), 64 - GROUP_BITS).cast("int")
    sizes = (docs.groupBy(group.alias("group")).agg(F.sum(text_bytes(F.col("text"))).alias("bytes"), F.count("*").alias("rows"))
             .orderBy("group").collect())  # at most 2 ** GROUP_BITS rows
    even = sum(r.bytes for r in sizes) / shards
    alone = [r.group for r in sizes if r.bytes > even]
    others = [r for r in sizes if r.bytes <= even]
    ends = minimax_cuts([r.bytes for r in others], shards - len(alone))
    bounds = [others[end].group for end in ends[:-1] if end < len(others)]
    listed = lambda groups: F.array(*map(F.lit, groups)).cast("array<int>")
    among = F.size(F.filter(listed(bounds), lambda bound: bound <= F.col("_group"))) + len(alone)
    place = F.array_position(listed(alone), F.col("_group"))
    shard = F.when(place > 0, place - 1).otherwise(among).cast("int")
    parts = 1 + sum(r.rows for r in sizes) // PART_ROWS
    dealt = (docs.withColumn("_group", group).withColumn("shard", shard).drop("_group")
             .withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(parts))))
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (dealt.groupBy("shard", "_part").agg(F.count("*").alias("_rows"))
              .select("shard", "_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_start")))
    slot = F.row_number().over(Window.partitionBy("shard", "_part").orderBy("doc_id", F.crc32(F.encode("text", "UTF-8"))))
    (dealt.join(starts, ["shard", "_part"]).withColumn("slot", F.col("_start") + slot - 1).drop("_part", "_start")
     .write.partitionBy("shard").parquet(path))
    schema = dealt.drop("_part", "shard").schema.add("slot", "long").add("shard", "integer")
    return docs.sparkSession.read.schema(schema).parquet(path)
