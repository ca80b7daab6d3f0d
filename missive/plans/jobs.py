"""Whole jobs: from raw listings to written tables and text reports.

Each job takes its inputs as DataFrames and an output folder, writes its
tables there (Parquet) next to a plain-text report, and returns the result
rows. Reports are one line per result row, written as a single small text
file; the underlying tables are written in parallel.

* ``direct_broadcast_report``: the three top recipients of one-recipient
  mail and the top sender of multi-recipient mail, from one parse.
* ``fastest_responses_report``: all reply pairs as a table, and the five
  closest in time as a report.
* ``labeled_volume_report``: how labeled mail spreads over senders, as a
  ten-bucket histogram, with a check of the label join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from missive.operators import labels as L
from missive.operators import responses as R
from missive.operators import traffic as T
from missive.operators.edges import message_edges
from missive.operators.ingest import MESSAGE_COLUMNS, ingest_messages, quarantine_bad_messages


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet (replacing earlier output) and read it back."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def write_report(rows: DataFrame, line: Column, path: str, *order) -> None:
    """Write a text report with a ``line`` for each row, sorted by ``order``.

    Reports hold a handful of result rows (top-k lists, histogram
    buckets), so they are sorted and written by one task.
    """
    rows.repartition(1).sortWithinPartitions(*order).select(line.alias("value")).write.mode("overwrite").text(path)


def read_report(spark, path: str) -> list[str]:
    return [r[0] for r in spark.read.text(path).collect()]


def write_messages(mail_files: DataFrame, out_dir: str) -> DataFrame:
    """Parse the archive once: write the messages table and its quarantine."""
    messages = write_table(ingest_messages(mail_files).select(*MESSAGE_COLUMNS), f"{out_dir}/messages")
    write_table(quarantine_bad_messages(messages), f"{out_dir}/quarantine")
    return messages


def direct_broadcast_report(mail_files: DataFrame, out_dir: str, k_direct: int = 3,
                            k_broadcast: int = 1) -> DataFrame:
    """Top recipients of direct mail and top senders of broadcasts, written out."""
    messages = write_messages(mail_files, out_dir)
    ranking = write_table(T.direct_broadcast_ranking(messages, k_direct, k_broadcast), f"{out_dir}/ranking")
    line = F.format_string("%s #%d: %s (%d messages)", F.when(F.col("kind") == "direct_recipient",
                                                             F.lit("Top recipient of direct mail"))
                           .otherwise(F.lit("Top sender of broadcast mail")), "rank", "address", "n_messages")
    write_report(ranking, line, f"{out_dir}/ranking_report", F.desc("kind"), "rank")
    return ranking.select("kind", "rank", "address", "n_messages")


def write_ranking_report(mail_files: DataFrame, out_dir: str, k: int = 3) -> DataFrame:
    """Write the direct-recipient ranking and the reply pairs as tables and
    text reports; returns the ranking as read back."""
    messages = write_messages(mail_files, out_dir)
    ranking = write_table(T.top_direct_recipients(messages, k)
                          .select("rank", F.col("recipient").alias("address"), "n_messages"),
                          f"{out_dir}/direct_recipient_ranking")
    line = F.format_string("%d. %s (%d direct messages)", "rank", "address", "n_messages")
    write_report(ranking, line, f"{out_dir}/direct_recipient_report", "rank")
    write_reply_report(R.reply_pairs(message_edges(messages)), out_dir)
    return ranking.orderBy("rank")


def write_reply_report(pairs: DataFrame, out_dir: str) -> DataFrame:
    """Write all reply pairs as a table and as a report of one JSON object a
    line, which keeps any text exactly; returns the pairs read from the report.

    The report repeats most of its text from line to line, so it is compressed.
    """
    columns = ["initial_path", "subject", "sender", "recipient", "response_path", "response_seconds"]
    written = write_table(pairs, f"{out_dir}/reply_pairs").select(*columns)
    (written.select(F.to_json(F.struct(*columns)).alias("value"))
     .write.mode("overwrite").option("compression", "gzip").option("maxRecordsPerFile", 1_000_000).text(f"{out_dir}/reply_report"))
    lines = pairs.sparkSession.read.schema("value string").text(f"{out_dir}/reply_report")
    return lines.select(F.from_json("value", written.schema).alias("pair")).select("pair.*")


def fastest_responses_report(mail_files: DataFrame, out_dir: str, k: int = 5) -> DataFrame:
    """Write every reply pair, then report the k closest in time."""
    messages = write_messages(mail_files, out_dir)
    edges = write_table(message_edges(messages), f"{out_dir}/edges")
    pairs = write_table(R.reply_pairs(edges), f"{out_dir}/responses")
    fastest = write_table(R.fastest_responses(pairs, k), f"{out_dir}/fastest_responses")
    line = F.format_string("%d. original %s (subject '%s', %s to %s) answered by %s after %d seconds",
                           "rank", "initial_path", F.coalesce("subject", F.lit("")), "sender", "recipient",
                           "response_path", "response_seconds")
    write_report(fastest, line, f"{out_dir}/fastest_responses_report", "rank")
    return fastest.select("rank", "initial_path", "response_path", "subject", "sender", "recipient",
                          "response_seconds")


def labeled_volume_report(mail_files: DataFrame, label_files: DataFrame, out_dir: str,
                          buckets: int = 10) -> tuple[DataFrame, dict]:
    """Histogram of labeled messages per sender, plus a check of the label join.

    Returns the histogram rows and a summary (whether the join is empty and
    how many sender groups it has), which is also written as a table.
    """
    messages = write_messages(mail_files, out_dir)
    labeled = L.labeled_messages(messages, label_files)
    per_sender = write_table(L.labeled_counts_per_sender(labeled), f"{out_dir}/labeled_counts")
    coverage = write_table(L.label_coverage(messages, label_files), f"{out_dir}/label_coverage")
    histogram = write_table(L.equal_width_histogram(per_sender, "n_messages", buckets), f"{out_dir}/histogram")
    check = coverage.first().asDict()
    header = per_sender.sparkSession.createDataFrame(
        [(-1, f"labeled messages empty? {check['is_empty']}; sender groups: {check['n_users']}")], "bucket int, text string")
    lines = histogram.select("bucket", F.format_string("[%s - %s): %d", "lower_bound", "upper_bound", "n_users").alias("text"))
    write_report(header.unionByName(lines), F.col("text"), f"{out_dir}/histogram_report", "bucket")
    return histogram.orderBy("bucket"), check


def monthly_message_archive(messages: DataFrame, out_dir: str) -> DataFrame:
    """Write messages partitioned by UTC send month ('undated' when unknown).

    Each run replaces the whole table, so a message that changed its month
    is not left behind in the old one. Returns rows per partition.
    """
    month = F.coalesce(F.date_format("sent_at", "yyyy-MM"), F.lit("undated"))
    spark = messages.sparkSession
    # Sorting within tasks (no shuffle) lets each task write one file per
    # month it holds; a busy month is dealt over all tasks.
    (messages.withColumn("month", month).sortWithinPartitions("month")
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("month").parquet(f"{out_dir}/messages_by_month"))
    written = spark.read.option("basePath", f"{out_dir}/messages_by_month").parquet(f"{out_dir}/messages_by_month")
    as_date = F.when(F.col("month").cast("string") == "undated", F.lit(None).cast("date")).otherwise(
        F.to_date(F.concat(F.col("month").cast("string"), F.lit("-01"))))
    return written.groupBy("month").agg(F.count(F.lit(1)).alias("n_messages")).select(
        as_date.alias("month"), "n_messages")
