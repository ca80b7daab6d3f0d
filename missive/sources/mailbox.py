"""Mailbox files: many messages in one text file, as mail programs keep them.

A line that starts with ``From `` precedes each message and an empty line
follows it. Lines of a message that start with ``From ``, or with any number of
``>`` and then ``From ``, get one more ``>``. So a line end and ``From `` occur
together only between messages, and Spark can read one large file in many tasks
with that as the record separator.

The separator line names the message's path and its length, so a message without
a final line end, or with empty last lines, comes back exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missive.sources.archive import folder_of

SENT = "Thu Jan  1 00:00:00 1970"  # mail programs expect a date there; the real one is in the headers


def write_mailboxes(messages: DataFrame, path: str) -> None:
    """Write ``messages`` (path, content) as mailbox files below ``path``, a
    folder for each archive folder; earlier files there are replaced."""
    text = F.regexp_replace("content", r"(?md)^(>*From )", ">$1")
    head = F.format_string(f"From %s/%d {SENT}\n", F.url_encode("path"), F.length(text))
    ended = F.when(text.endswith("\n"), "").otherwise("\n")
    (messages.select(folder_of(F.col("path")).alias("folder"), F.concat(head, text, ended).alias("value"))
     .write.mode("overwrite").partitionBy("folder").text(path))


def read_mailboxes(spark: SparkSession, path: str) -> DataFrame:
    """(path, folder, content) of each message in the mailbox files below ``path``."""
    records = spark.read.option("lineSep", "\nFrom ").schema("value string").text(f"{path}/*")
    head = F.substring_index("value", "\n", 1)
    place = F.regexp_extract(head, r"^(?:From )?([^ /]*)/(\d+) ", 1)
    size = F.regexp_extract(head, r"^(?:From )?([^ /]*)/(\d+) ", 2).cast("int")
    text = F.substring(F.col("value"), F.length(head) + 2, size)
    found = records.select(F.url_decode(place).alias("path"), F.regexp_replace(text, r"(?md)^>(>*From )", "$1").alias("content"))
    return found.select("path", folder_of(F.col("path")).alias("folder"), "content")
