"""Words whose use rose from one month to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from missive.operators.search import words_of


def _surprise(count: Column, expected: Column) -> Column:
    return F.when(count > 0, count * F.log(count / expected)).otherwise(0.0)


def rising_words(messages: DataFrame, k: int = 10) -> DataFrame:
    """For each month, the ``k`` words whose share of ``messages`` (sent_at,
    subject, body) rose most against all earlier months, by the log-likelihood
    ratio. The first month has none."""
    text = F.concat(F.coalesce("subject", F.lit("")), F.lit("\n"), F.coalesce("body", F.lit("")))
    dated = messages.filter("sent_at is not null").select(F.trunc("sent_at", "month").alias("month"), F.array_distinct(words_of(text)).alias("words"))
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = dated.groupBy("month").agg(F.count("*").alias("now")).withColumn("before", F.sum("now").over(earlier()))  # a row for each month
    counts = (dated.select("month", F.explode("words").alias("word")).groupBy("month", "word").agg(F.count("*").alias("n"))
              .withColumn("m", F.coalesce(F.sum("n").over(earlier("word")), F.lit(0))).join(F.broadcast(months), "month").filter("before > 0"))
    n, m, now, before = (F.col(c).cast("double") for c in ("n", "m", "now", "before"))
    p = (n + m) / (now + before)
    score = 2 * (_surprise(n, now * p) + _surprise(m, before * p) + _surprise(now - n, now * (1 - p)) + _surprise(before - m, before * (1 - p)))
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("score"), "word"))
    return (counts.filter(n * before > m * now).withColumn("score", F.round(score, 6)).withColumn("rank", rank.cast("int"))
            .filter(F.col("rank") <= k).select("month", "rank", "word", F.col("n").alias("n_messages"), "score"))
