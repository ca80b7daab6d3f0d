"""Who mails whom: direct mail, broadcasts and their rankings.

A message's *entries* are its To, Cc and Bcc entries together, counted as
written (not de-duplicated): one person in both Cc and Bcc makes two
entries. A *direct* message has exactly one entry; a *broadcast* has two
or more entries and a known sender, and counts once however many
recipients it has.

All counts are plain ``groupBy`` aggregations, so Spark combines them
map-side before the shuffle: a sender that writes a tenth of the archive
costs one partial count per task, not a hot partition. Rankings use
``orderBy(...).limit(k)``, which plans as a top-k (``TakeOrderedAndProject``)
instead of a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from missive.functions import addresses as A
from missive.operators.ingest import all_entries
from missive.sources.archive import folder_of


def n_entries(messages: DataFrame):
    return F.size(all_entries(messages))


def is_direct():
    return F.size(F.concat("to_addrs", "cc_addrs", "bcc_addrs")) == 1


def is_broadcast():
    return (F.size(F.concat("to_addrs", "cc_addrs", "bcc_addrs")) > 1) & F.col("sender").isNotNull()


def direct_messages(messages: DataFrame) -> DataFrame:
    """Messages with exactly one recipient entry, with that entry as written."""
    return (messages.filter(is_direct())
            .select("path", "sender",
                    F.get(all_entries(messages), 0).alias("recipient"),
                    "sent_at"))


def broadcast_messages(messages: DataFrame) -> DataFrame:
    """Messages with a sender and two or more recipient entries."""
    entries = all_entries(messages)
    keys = F.transform(entries, A.address_key)
    return (messages.filter(is_broadcast())
            .select("path", "sender",
                    F.size(entries).alias("n_entries"),
                    F.size(F.array_distinct(keys)).alias("n_distinct")))


def message_counts(rows: DataFrame, by: str) -> DataFrame:
    """Rows per distinct value of ``by`` (null is a group of its own)."""
    return rows.groupBy(by).agg(F.count(F.lit(1)).alias("n_messages"))


def direct_recipient_counts(messages: DataFrame) -> DataFrame:
    return message_counts(direct_messages(messages), "recipient")


def broadcast_sender_counts(messages: DataFrame) -> DataFrame:
    return message_counts(broadcast_messages(messages), "sender")


def top_k(counts: DataFrame, key: str, k: int, value: str = "n_messages") -> DataFrame:
    """The k rows with the largest ``value``; ties to the smaller ``key``.

    Ranks are assigned after the top-k limit, so the window only ever
    sees k rows.
    """
    top = counts.orderBy(F.desc(value), F.asc(key)).limit(k)
    rank = F.row_number().over(Window.orderBy(F.desc(value), F.asc(key))).cast("int")
    return top.select(rank.alias("rank"), key, value)


def top_direct_recipients(messages: DataFrame, k: int = 3) -> DataFrame:
    return top_k(direct_recipient_counts(messages), "recipient", k)


def top_broadcast_senders(messages: DataFrame, k: int = 1) -> DataFrame:
    return top_k(broadcast_sender_counts(messages), "sender", k)


def direct_broadcast_ranking(messages: DataFrame, k_direct: int = 3, k_broadcast: int = 1) -> DataFrame:
    """Both rankings of the first job in one table (kind, rank, address, n_messages).

    The caller should persist ``messages`` (or read it from the written
    messages table) so that the archive is parsed once for both rankings.
    """
    direct = top_direct_recipients(messages, k_direct).select(
        F.lit("direct_recipient").alias("kind"), "rank", F.col("recipient").alias("address"), "n_messages")
    broadcast = top_broadcast_senders(messages, k_broadcast).select(
        F.lit("broadcast_sender").alias("kind"), "rank", F.col("sender").alias("address"), "n_messages")
    return direct.unionByName(broadcast)


def direct_and_broadcast_senders(messages: DataFrame) -> DataFrame:
    """Per sender, how many direct and broadcast messages it sent."""
    kinds = (messages.filter(F.col("sender").isNotNull())
             .select("sender", is_direct().alias("d"), is_broadcast().alias("b"))
             .filter(F.col("d") | F.col("b")))
    counts = kinds.groupBy("sender").agg(
        F.count_if(F.col("d")).alias("n_direct"), F.count_if(F.col("b")).alias("n_broadcast"))
    group = (F.when((F.col("n_direct") > 0) & (F.col("n_broadcast") > 0), F.lit("both"))
             .when(F.col("n_direct") > 0, F.lit("direct_only")).otherwise(F.lit("broadcast_only")))
    return counts.select("sender", "n_direct", "n_broadcast", group.alias("group"))


def recipient_fanout_distribution(messages: DataFrame) -> DataFrame:
    """How many messages carry each total of recipient entries."""
    return (messages.select(n_entries(messages).alias("n_entries"), "sender")
            .groupBy("n_entries")
            .agg(F.count(F.lit(1)).alias("n_messages"), F.count("sender").alias("n_with_sender")))


def folder_message_counts(messages: DataFrame) -> DataFrame:
    """Messages per folder by kind: direct, broadcast, no recipients, malformed."""
    size = F.size(F.concat("to_addrs", "cc_addrs", "bcc_addrs"))
    return (messages.select(folder_of(F.col("path")).alias("folder"), size.alias("n"), "sender", "parse_error")
            .groupBy("folder")
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.count_if(F.col("n") == 1).alias("n_direct"),
                 F.count_if((F.col("n") > 1) & F.col("sender").isNotNull()).alias("n_broadcast"),
                 F.count_if(F.col("n") == 0).alias("n_no_recipients"),
                 F.count_if(F.col("parse_error").isNotNull()).alias("n_parse_error")))


def header_completeness(messages: DataFrame) -> DataFrame:
    """Per folder, how many messages lack or garble each header."""
    size = F.size(F.concat("to_addrs", "cc_addrs", "bcc_addrs"))
    placeholder_limit = F.lit("1990-01-01 00:00:00").cast("timestamp")
    return (messages.withColumn("folder", folder_of(F.col("path")))
            .groupBy("folder")
            .agg(F.count(F.lit(1)).alias("n_messages"),
                 F.count_if(F.col("sender").isNull()).alias("n_no_sender"),
                 F.count_if(F.col("sent_at").isNull()).alias("n_no_date"),
                 F.count_if(F.col("sent_at") < placeholder_limit).alias("n_placeholder_date"),
                 F.count_if(F.col("subject").isNull()).alias("n_no_subject"),
                 F.count_if(F.col("subject") == "").alias("n_empty_subject"),
                 F.count_if(size == 0).alias("n_no_recipients"),
                 F.count_if(F.col("parse_error").isNotNull()).alias("n_parse_error")))


def top_direct_recipients_per_folder(messages: DataFrame, k: int = 3) -> DataFrame:
    """The k top recipients of direct mail within each folder.

    Counts are aggregated first (map-side combined), so the ranking
    window only sees one row per (folder, recipient).
    """
    counts = (direct_messages(messages)
              .select(folder_of(F.col("path")).alias("folder"), "recipient")
              .groupBy("folder", "recipient").agg(F.count(F.lit(1)).alias("n_messages")))
    rank = F.row_number().over(Window.partitionBy("folder").orderBy(F.desc("n_messages"), F.asc("recipient")))
    return (counts.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k)
            .select("folder", "rank", "recipient", "n_messages"))


def recipient_role_mix(messages: DataFrame) -> DataFrame:
    """For each lower-cased bare address, how often it is listed in To, Cc and Bcc."""
    def role(col, name):
        return F.transform(F.array_distinct(F.transform(F.col(col), A.address_key)),
                           lambda a: F.struct(a.alias("address"), F.lit(name).alias("role")))
    listed = messages.select("path", F.explode(F.concat(role("to_addrs", "to"), role("cc_addrs", "cc"),
                                                        role("bcc_addrs", "bcc"))).alias("x"))
    per_message = (listed.select("path", "x.address", "x.role")
                   .groupBy("address", "path")
                   .agg(F.max((F.col("role") == "to").cast("int")).alias("t"),
                        F.max((F.col("role") == "cc").cast("int")).alias("c"),
                        F.max((F.col("role") == "bcc").cast("int")).alias("b")))
    return per_message.groupBy("address").agg(
        F.sum("t").cast("bigint").alias("n_to"), F.sum("c").cast("bigint").alias("n_cc"),
        F.sum("b").cast("bigint").alias("n_bcc"), F.count(F.lit(1)).alias("n_messages"))


def cross_folder_copies(mail_files: DataFrame) -> DataFrame:
    """Message ids filed in more than one folder, and whether the copies agree.

    Content is reduced to a digest where it is read, so only digests are
    shuffled. An id's group holds one row per folder, so it stays small;
    whether the copies agree is a min/max comparison of their digests,
    combined map-side, so no set of digests is kept.
    """
    from missive.operators.ingest import latest_by_path, message_files
    digests = message_files(mail_files).select("path", F.sha2("content", 256).alias("digest"), "modified_at")
    current = latest_by_path(digests, ["path", "digest", "modified_at"])
    ids = current.select(F.regexp_extract("path", r"([^/]+)\.txt$", 1).alias("message_id"),
                         folder_of(F.col("path")).alias("folder"), "digest")
    grouped = ids.groupBy("message_id").agg(F.array_sort(F.collect_set("folder")).alias("folders"),
                                            (F.min("digest") == F.max("digest")).alias("same_content"))
    return (grouped.filter(F.size("folders") >= 2)
            .select("message_id", F.size("folders").cast("bigint").alias("n_folders"), "folders",
                    "same_content"))


# Reference statement of ``cross_folder_copies`` over the raw listing table.
CROSS_FOLDER_COPIES_SQL = """
WITH current_files AS (
    SELECT path, arg_max(content, modified_at) AS content
    FROM mail_files WHERE suffix(path, '.txt') GROUP BY path
), copies AS (
    SELECT regexp_extract(path, '([^/]+)\\.txt$', 1) AS message_id,
           regexp_extract(path, '([^/]+)/[^/]+$', 1) AS folder,
           content
    FROM current_files
)
SELECT message_id,
       count(DISTINCT folder) AS n_folders,
       list_sort(list_distinct(list(folder))) AS folders,
       count(DISTINCT content) = 1 AS same_content
FROM copies
GROUP BY message_id
HAVING count(DISTINCT folder) >= 2
"""
