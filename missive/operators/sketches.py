"""Distinct senders of any date range, from stored daily summaries.

A day's summary is a HyperLogLog sketch of its senders. Sketches merge, so the
senders of any range of days are estimated from a few kilobytes for each day,
without reading the mail again. With 2 ** 14 registers the standard error is 0.8%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGISTER_BITS = 14


def daily_sender_sketches(messages: DataFrame) -> DataFrame:
    """(day, n_messages, senders): one row for each UTC day with mail."""
    return (messages.filter("sender is not null and sent_at is not null").groupBy(F.to_date("sent_at").alias("day"))
            .agg(F.count("*").alias("n_messages"), F.hll_sketch_agg("sender", REGISTER_BITS).alias("senders")))


def senders_in_ranges(daily: DataFrame, ranges: DataFrame) -> DataFrame:
    """``ranges`` (first, last: dates, both included) with the number of messages
    and the estimated number of different senders; ranges without mail have 0."""
    found = (ranges.select("first", "last").distinct().withColumn("day", F.explode(F.sequence("first", "last"))).join(daily, "day")
             .groupBy("first", "last").agg(F.sum("n_messages").alias("n_messages"), F.hll_union_agg("senders").alias("senders")))
    return (ranges.join(found, ["first", "last"], "left")
            .withColumn("n_messages", F.coalesce("n_messages", F.lit(0)).cast("long"))
            .withColumn("n_senders_est", F.coalesce(F.hll_sketch_estimate("senders"), F.lit(0)).cast("long")).drop("senders"))


def rolling_active_senders(daily: DataFrame, days: int = 30) -> DataFrame:
    """For each day with mail, the messages and estimated senders of the
    ``days`` days that end with it."""
    ranges = daily.select(F.date_sub("day", days - 1).alias("first"), F.col("day").alias("last"))
    return senders_in_ranges(daily, ranges).select(F.col("last").alias("day"), "n_messages", "n_senders_est")
