"""Chat transcripts for training, without snapshots of longer ones.

Chat services log a conversation again after each turn. A rolling hash of the
turns so far finds the conversations that are a beginning of a longer one; an
anti-join drops them, and of equal conversations the smallest conv_id stays.
What remains is rendered as one text; what looks like a mark in a message is
escaped, so that nobody can forge a turn.

Turns are ordered by number, then role and text, missing values first; missing
roles and texts count as empty. A row listed twice is two turns. Turns without a conv_id belong to no
conversation and are left out. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN = "<|%s|>\n%s\n<|end|>\n"
MARK = "<|"


def unmarked(text: Column) -> Column:
    """``text`` with ``<||`` for each ``<|``, so that it can't begin a mark."""
    return F.replace(text, F.lit(MARK), F.lit(MARK + "|"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, text) of the conversations in ``turns`` (conv_id,
    turn, role, text) that no longer conversation begins with."""
    turns = (turns.filter("conv_id is not null")
             .select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = turns.select("conv_id", F.xxhash64("role", "text").alias("low"), F.xxhash64("text", "role", F.lit(1)).alias("high"),
                            F.row_number().over(order).alias("n"))
    so_far = Window.partitionBy("conv_id").orderBy("n").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begun = numbered.select("conv_id", "n", *(F.bit_xor(F.xxhash64("n", h)).over(so_far).alias(h) for h in ("low", "high")))
    whole = begun.groupBy("conv_id").agg(F.max(F.struct("n", "low", "high")).alias("last")).select("conv_id", "last.*")
    distinct = whole.groupBy("n", "low", "high").agg(F.min("conv_id").alias("conv_id"))
    earlier = begun.join(whole.select("conv_id", F.col("n").alias("length")), "conv_id").filter("n < length").select("n", "low", "high").distinct()
    kept = distinct.join(earlier, ["n", "low", "high"], "left_anti").select("conv_id")
    rendered = F.transform(F.array_sort(F.collect_list(F.struct("turn", "role", "text"))),
                           lambda t: F.format_string(TURN, unmarked(t["role"]), unmarked(t["text"])))
    return (turns.join(kept, "conv_id", "left_semi").groupBy("conv_id")
            .agg(F.count("*").alias("n_turns"), F.array_join(rendered, "").alias("text")))
