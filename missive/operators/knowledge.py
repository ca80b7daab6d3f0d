"""Who could have learned of something by mail, and since when."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.functions.addresses import address_key
from missive.session import checkpoint_root

START = dt.datetime(2001, 1, 1, tzinfo=dt.timezone.utc)


def who_could_know(edges: DataFrame, source: str, start: dt.datetime = START) -> DataFrame:
    """(address, known_since, message_path) of everyone whom mail links to
    ``source`` forward in time from ``start``.

    A message passes on what its sender knew strictly before it was sent. Each
    round follows only the mail of people who learned something new or sooner in
    the round before, and is checkpointed; the driver reads whether there were any.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    mail = (edges.filter(F.col("sent_at") > F.lit(start))
            .select(address_key(F.col("sender")).alias("src"), address_key(F.col("recipient")).alias("dst"), "sent_at", "path")
            .persist(StorageLevel.MEMORY_AND_DISK))
    known = spark.createDataFrame([(source, start)], "address string, since timestamp")
    news = known
    while True:
        passed = lambda who: mail.join(who.select(F.col("address").alias("src"), "since"), "src").filter("sent_at > since")
        told = passed(news).groupBy(F.col("dst").alias("address")).agg(F.min("sent_at").alias("told"))
        merged = known.join(told, "address", "full").select(
            "address", F.least("since", "told").alias("since"), F.coalesce(F.col("told") < F.col("since"), F.col("since").isNull()).alias("is_news")).checkpoint()
        known, news = merged.select("address", "since"), merged.filter("is_news")
        if news.isEmpty():
            break
    told = passed(known).groupBy(F.col("dst").alias("address"), F.col("sent_at").alias("since")).agg(F.min("path").alias("message_path"))
    found = known.join(told, ["address", "since"], "left").select("address", F.col("since").alias("known_since"), "message_path").checkpoint()
    mail.unpersist()
    return found
