"""Addresses that one typing slip turns into each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def lookalike_addresses(book: DataFrame) -> DataFrame:
    """Pairs of addresses in ``book`` (address, n_messages) that differ by one
    character added, left out or replaced, or by two neighbours swapped.

    Each address is listed as it is and without each of its characters. Two that
    are a slip apart share an entry, so only those are compared: where and what
    was left out tells whether it is one slip.
    """
    left_out = F.expr("""transform(sequence(1, length(address)), at -> struct(at, substring(address, at, 1) as char,
        concat(substring(address, 1, at - 1), substring(address, at + 1, length(address))) as rest))""")
    cut = (book.filter("address != ''").select("address", "n_messages", F.explode(left_out).alias("c"))
           .select("address", "n_messages", "c.*"))
    whole = book.select("address", "n_messages", F.col("address").alias("rest"))
    a, b = (cut.select("rest", *(F.col(c).alias(f"{c}_{side}") for c in ("address", "n_messages", "at", "char"))) for side in "ab")
    same_place = F.col("at_a") == F.col("at_b")
    swapped = (F.abs(F.col("at_a") - F.col("at_b")) == 1) & (F.col("char_a") == F.col("char_b"))
    equal_length = a.join(b, "rest").filter((F.col("address_a") < F.col("address_b")) & (same_place | swapped))
    longer = cut.select("rest", F.col("address").alias("long"), F.col("n_messages").alias("n_long")).join(whole, "rest")
    first = F.col("long") < F.col("address")
    added = longer.select(F.least("long", "address").alias("address_a"), F.greatest("long", "address").alias("address_b"),
                          F.when(first, F.col("n_long")).otherwise(F.col("n_messages")).alias("n_messages_a"),
                          F.when(first, F.col("n_messages")).otherwise(F.col("n_long")).alias("n_messages_b"))
    return equal_length.select(added.columns).unionByName(added).distinct()
