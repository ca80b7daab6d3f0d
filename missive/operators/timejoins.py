"""Joins on time: the latest earlier row, and intervals that overlap.

Both cut time into slices, so that a person with very much mail is many
small groups and not one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TONE_CATEGORY = 4


def time_slice(at: Column, seconds: int) -> Column:
    """The number of the slice of ``seconds`` in which ``at`` lies."""
    return F.floor(F.unix_micros(at) / F.lit(seconds * 1_000_000)).cast("long")


def join_latest_before(rows: DataFrame, events: DataFrame, key: str, at: str = "sent_at",
                       slice_seconds: int = 86_400) -> DataFrame:
    """``rows`` with ``latest``, the event of the same ``key`` that is latest
    among those strictly before the row's ``at``; null if there is none.

    ``events`` has ``key`` and ``event``, a struct that begins with the event's
    time and orders events of one time by its other fields. Rows and events are
    merged in time order within slices. What a slice needs of all earlier ones
    is one event, their greatest, carried over a table with one row for each key
    and slice.
    """
    event_type = events.schema["event"].dataType
    event_at = F.col("event").getField(event_type.names[0])
    nothing = F.lit(None).cast(event_type)
    by_row = rows.withColumn("_slice", time_slice(F.col(at), slice_seconds))
    by_event = events.select(key, "event", time_slice(event_at, slice_seconds).alias("_slice"))
    slices = (by_event.unionByName(by_row.select(key, "_slice", nothing.alias("event")))
              .groupBy(key, "_slice").agg(F.max("event").alias("event")))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = slices.select(key, "_slice", F.max("event").over(earlier).alias("event")).filter("event is not null")
    row = F.struct(*[F.col(c) for c in rows.columns])
    merged = (by_row.select(key, "_slice", F.col(at).alias("_at"), F.lit(1).alias("_turn"), row.alias("_row"), nothing.alias("event"))
              .unionByName(by_event.select(key, "_slice", event_at.alias("_at"), F.lit(2).alias("_turn"),
                                           F.lit(None).cast(by_row.select(row.alias("r")).schema["r"].dataType).alias("_row"), "event"))
              .unionByName(carried.select(key, "_slice", F.lit(None).cast("timestamp").alias("_at"), F.lit(0).alias("_turn"),
                                          F.lit(None).cast(by_row.select(row.alias("r")).schema["r"].dataType).alias("_row"), "event")))
    # Missing times sort first, so the carried event opens the slice; rows come
    # before events of the same time, which are not earlier.
    so_far = Window.partitionBy(key, "_slice").orderBy("_at", "_turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (merged.withColumn("latest", F.max("event").over(so_far)).filter("_turn = 1").select("_row.*", "latest"))


def message_tones(labels: DataFrame) -> DataFrame:
    """(message_key, tone): the tone with the greatest sum of frequencies, ties
    to the smallest."""
    sums = (labels.filter(F.col("category") == TONE_CATEGORY).groupBy("message_key", "subcategory")
            .agg(F.sum("frequency").alias("weight")))
    return (sums.groupBy("message_key").agg(F.min(F.struct(-F.col("weight"), "subcategory")).alias("main"))
            .select("message_key", F.col("main.subcategory").alias("tone")))


def recipient_last_tone(edges: DataFrame, messages: DataFrame, labels: DataFrame) -> DataFrame:
    """Each dated edge with the tone of the latest earlier message that its
    recipient sent, to anyone."""
    toned = (messages.filter("sender is not null and sent_at is not null").join(message_tones(labels), "message_key")
             .select(F.col("sender").alias("recipient"), F.struct("sent_at", "path", "tone").alias("event")))
    rows = edges.filter("sent_at is not null").select("path", "recipient", "sender", "sent_at")
    return join_latest_before(rows, toned, "recipient").select(
        "path", "recipient", "sender", "sent_at", F.col("latest.tone").alias("last_tone"),
        F.col("latest.path").alias("last_tone_path"), F.col("latest.sent_at").alias("last_tone_at"))


def overlapping_sessions(sessions: DataFrame, edges: DataFrame, bin_seconds: int = 21_600) -> DataFrame:
    """Pairs of sessions of two correspondents that overlap or touch, with the
    seconds they share.

    A session is listed in each time bin it touches. For two correspondents, the
    bins of the one with fewer are looked up among the other's, and a pair of
    sessions counts in the bin where the later of them starts, so once.
    """
    binned = sessions.select("sender", F.col("session_start").alias("start"), F.col("session_end").alias("end"), F.explode(F.sequence(
        time_slice(F.col("session_start"), bin_seconds), time_slice(F.col("session_end"), bin_seconds))).alias("bin"))
    sizes = binned.groupBy("sender").agg(F.count("*").alias("n"))
    pairs = (edges.filter("sender != recipient")
             .select(F.least("sender", "recipient").alias("user1"), F.greatest("sender", "recipient").alias("user2")).distinct()
             .join(sizes.select(F.col("sender").alias("user1"), F.col("n").alias("n1")), "user1")
             .join(sizes.select(F.col("sender").alias("user2"), F.col("n").alias("n2")), "user2"))
    first = F.col("n1") <= F.col("n2")
    asked = pairs.select(F.when(first, F.col("user1")).otherwise(F.col("user2")).alias("sender"),
                         F.when(first, F.col("user2")).otherwise(F.col("user1")).alias("other"))
    fewer = asked.join(binned, "sender").select(F.col("sender").alias("one"), F.col("other").alias("sender"), "bin",
                                                F.col("start").alias("start_one"), F.col("end").alias("end_one"))
    later, sooner = F.greatest("start_one", "start"), F.least("end_one", "end")
    met = fewer.join(binned, ["sender", "bin"]).filter((later <= sooner) & (time_slice(later, bin_seconds) == F.col("bin")))
    swap = F.col("one") > F.col("sender")
    return met.select(F.least("one", "sender").alias("user1"), F.greatest("one", "sender").alias("user2"),
                      F.when(swap, F.col("start")).otherwise(F.col("start_one")).alias("start1"),
                      F.when(swap, F.col("start_one")).otherwise(F.col("start")).alias("start2"),
                      F.floor((F.unix_micros(sooner) - F.unix_micros(later)) / 1_000_000).cast("long").alias("overlap_seconds"))
