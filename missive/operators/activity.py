"""When and how much people mail: time series, sessions and summaries.

Per-sender time series are aggregated to (sender, day) first. A sender has
at most one row per calendar day, so windows over a sender's days are
bounded by the length of the archive period, not by its message count,
even for a sender who writes a large share of all mail.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from missive.functions import addresses as A
from missive.functions.headers import body_text, normalize_newlines
from missive.operators.ingest import latest_by_path, message_files
from missive.operators.labels import equal_width_histogram
from missive.operators.traffic import is_broadcast, is_direct
from missive.sources.archive import folder_of

SESSION_GAP_SECONDS = 1800


def dated(messages: DataFrame) -> DataFrame:
    return messages.filter(F.col("sent_at").isNotNull())


def daily_message_volume(messages: DataFrame) -> DataFrame:
    """Messages per UTC day, split into direct, broadcast and other."""
    return (dated(messages).select(F.to_date("sent_at").alias("day"), is_direct().alias("d"), is_broadcast().alias("b"))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("n_messages"), F.count_if("d").alias("n_direct"),
                 F.count_if("b").alias("n_broadcast"), F.count_if(~F.col("d") & ~F.col("b")).alias("n_other")))


def weekday_hour_volume(messages: DataFrame) -> DataFrame:
    """Messages and distinct senders per UTC weekday (1 = Monday) and hour; all 168 cells."""
    weekday = ((F.dayofweek("sent_at") + 5) % 7 + 1).cast("int")
    counts = (dated(messages).select(weekday.alias("weekday"), F.hour("sent_at").cast("int").alias("hour"), "sender")
              .groupBy("weekday", "hour")
              .agg(F.count(F.lit(1)).alias("n_messages"), F.count_distinct("sender").alias("n_senders")))
    spark = messages.sparkSession
    grid = spark.range(1, 8).select(F.col("id").cast("int").alias("weekday")).crossJoin(
        spark.range(0, 24).select(F.col("id").cast("int").alias("hour")))
    return (grid.join(counts, ["weekday", "hour"], "left")
            .select("weekday", "hour", F.coalesce("n_messages", F.lit(0)).cast("bigint").alias("n_messages"),
                    F.coalesce("n_senders", F.lit(0)).cast("bigint").alias("n_senders")))


def sender_days(messages: DataFrame) -> DataFrame:
    """(sender, UTC day, n_messages) for messages with sender and send time."""
    return (dated(messages).filter(F.col("sender").isNotNull())
            .groupBy("sender", F.to_date("sent_at").alias("day")).agg(F.count(F.lit(1)).alias("n_messages")))


def cumulative_sender_volume(messages: DataFrame) -> DataFrame:
    """Daily counts per sender with the running total up to each day."""
    running = F.sum("n_messages").over(
        Window.partitionBy("sender").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return sender_days(messages).withColumn("cumulative_messages", running.cast("bigint"))


def sender_volume_spikes(messages: DataFrame, min_days: int = 5, threshold: float = 3.0) -> DataFrame:
    """Days on which a sender's count exceeds its mean plus ``threshold`` standard deviations."""
    days = sender_days(messages)
    stats = (days.groupBy("sender")
             .agg(F.count(F.lit(1)).alias("_days"), F.avg("n_messages").alias("mean_daily"),
                  F.stddev_pop("n_messages").alias("_sd"))
             .filter((F.col("_days") >= min_days) & (F.col("_sd") > 0)))
    return (days.join(stats, "sender")
            .filter(F.col("n_messages") > F.col("mean_daily") + threshold * F.col("_sd"))
            .select("sender", "day", "n_messages", "mean_daily",
                    ((F.col("n_messages") - F.col("mean_daily")) / F.col("_sd")).alias("z_score")))


def sender_activity_span(messages: DataFrame) -> DataFrame:
    """Per sender: messages, first and last send time, and active days."""
    return (messages.filter(F.col("sender").isNotNull())
            .groupBy("sender")
            .agg(F.count(F.lit(1)).alias("n_messages"), F.min("sent_at").alias("first_sent_at"),
                 F.max("sent_at").alias("last_sent_at"),
                 F.count_distinct(F.to_date("sent_at")).alias("active_days")))


def monthly_top_senders(messages: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest senders of each UTC month."""
    counts = (dated(messages).filter(F.col("sender").isNotNull())
              .groupBy(F.trunc("sent_at", "month").alias("month"), "sender")
              .agg(F.count(F.lit(1)).alias("n_messages")))
    rank = F.row_number().over(Window.partitionBy("month").orderBy(F.desc("n_messages"), F.asc("sender")))
    return (counts.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k)
            .select("month", "rank", "sender", "n_messages"))


def sender_sessions(messages: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Bursts of a sender's mail: a gap over ``gap_seconds`` starts a new session.

    Send times are cut into slots ``gap_seconds`` wide. Two messages in one
    slot are less than the gap apart, so a slot never splits a session, and
    each (sender, slot) is first reduced to its first time, last time and
    count by a map-side combined aggregation. Sessions are then stitched
    across a sender's slots in time order: a slot starts a new session when
    its first message comes more than the gap after the previous slot's
    last. That window sees at most one row per slot of the archive period,
    however many messages a sender writes. A gap of exactly ``gap_seconds``
    stays in the session.
    """
    gap = gap_seconds * 1_000_000
    micros = F.unix_micros("sent_at")
    slot = ((micros - F.pmod(micros, F.lit(gap))) / F.lit(gap)).cast("bigint")
    slots = (dated(messages).filter(F.col("sender").isNotNull())
             .groupBy("sender", slot.alias("slot"))
             .agg(F.min("sent_at").alias("first"), F.max("sent_at").alias("last"),
                  F.count(F.lit(1)).alias("n")))
    by_time = Window.partitionBy("sender").orderBy("slot")
    previous_last = F.lag("last").over(by_time)
    starts = (previous_last.isNull()
              | (F.unix_micros("first") - F.unix_micros(previous_last) > gap)).cast("int")
    numbered = (slots.withColumn("starts", starts)
                .withColumn("session", F.sum("starts").over(by_time.rowsBetween(Window.unboundedPreceding, 0))))
    return (numbered.groupBy("sender", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"),
                 F.sum("n").cast("bigint").alias("n_messages"))
            .select("sender", "session_start", "session_end", "n_messages"))


def strip_reply_prefixes(subject):
    """Base subject: leading re:/fw:/fwd: removed repeatedly, white space collapsed, lower-cased."""
    base = F.regexp_replace(subject, r"(?i)^\s*(?:(?:re|fwd?):\s*)+", "")
    return F.lower(F.trim(F.regexp_replace(base, r"\s+", " ")))


def subject_threads(messages: DataFrame) -> DataFrame:
    """Conversations grouped by base subject."""
    return (messages.filter(F.col("subject").isNotNull())
            .select(strip_reply_prefixes(F.col("subject")).alias("base_subject"), "sender", "sent_at")
            .filter(F.col("base_subject") != "")
            .groupBy("base_subject")
            .agg(F.count(F.lit(1)).alias("n_messages"), F.count_distinct("sender").alias("n_senders"),
                 F.min("sent_at").alias("first_sent_at"), F.max("sent_at").alias("last_sent_at")))


def body_word_counts(mail_files: DataFrame) -> DataFrame:
    """(path, n_words, size_bytes) of each message: words are runs of
    non-white-space in its current body. They are counted where the files are
    read, so only numbers are shuffled."""
    body = body_text(normalize_newlines(F.col("content")))
    counted = message_files(mail_files).select("path", "size_bytes", "modified_at",
                                               F.regexp_count(body, F.lit(r"\S+")).alias("n_words"))
    return latest_by_path(counted, ["path", "n_words", "size_bytes"])


def body_length_stats(mail_files: DataFrame) -> DataFrame:
    """Per folder: message count, word count statistics and bytes.

    The median is the lower middle value (``percentile_disc``), kept as a
    count per distinct value, so it stays small for any folder size.
    """
    words = body_word_counts(mail_files).withColumn("folder", folder_of(F.col("path")))
    return (words.groupBy("folder")
            .agg(F.count(F.lit(1)).alias("n_messages"), F.min("n_words").cast("bigint").alias("min_words"),
                 F.max("n_words").cast("bigint").alias("max_words"), F.avg("n_words").alias("mean_words"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY n_words)").cast("bigint").alias("median_words"),
                 F.sum("size_bytes").cast("bigint").alias("total_bytes")))


def folder_audit_sample(messages: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Reproducible Bernoulli sample of messages for manual review.

    Each message is kept when a seeded hash of its path falls below
    ``fraction``, so the choice depends only on the path and the seed, not
    on partitioning or order.
    """
    u = (F.abs(F.xxhash64(F.col("path"), F.lit(seed))) % 1_000_000_007) / 1_000_000_007.0
    return (messages.filter(u < fraction)
            .select("path", folder_of(F.col("path")).alias("folder"), "sender", "subject", "sent_at"))


def approx_distinct_senders_per_day(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact messages and estimated distinct senders per UTC day (HyperLogLog++)."""
    return (dated(messages).filter(F.col("sender").isNotNull())
            .groupBy(F.to_date("sent_at").alias("day"))
            .agg(F.count(F.lit(1)).alias("n_messages"), F.approx_count_distinct("sender", rsd).alias("n_senders")))


def sender_volume(messages: DataFrame, include_null: bool = True) -> DataFrame:
    rows = messages if include_null else messages.filter(F.col("sender").isNotNull())
    return rows.groupBy("sender").agg(F.count(F.lit(1)).alias("n_messages"))


def approx_sender_volume_quantiles(messages: DataFrame, quantiles=(0.25, 0.5, 0.75, 0.9, 0.99),
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of messages per sender (rank error 1/accuracy)."""
    qs = [float(q) for q in quantiles]
    stats = sender_volume(messages, include_null=False).agg(
        F.percentile_approx("n_messages", qs, accuracy).alias("v"))
    zipped = F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("v").alias("n"))
    return (stats.filter(F.col("v").isNotNull()).select(F.explode(zipped).alias("x"))
            .select(F.col("x.q").alias("q"), F.col("x.n").cast("bigint").alias("n_messages")))


def sender_volume_histogram(messages: DataFrame, buckets: int = 20) -> DataFrame:
    """Equal-width histogram of messages per sender (null sender is one group)."""
    return equal_width_histogram(sender_volume(messages), "n_messages", buckets)


def approx_distinct_correspondents(edges: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct recipients per sender (HyperLogLog++).

    A sketch takes some 13 KB for each sender, however few people they wrote to.
    Senders are dealt over the tasks first, so each has one sketch in one task.
    """
    tasks = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    written = edges.select("sender", "recipient").distinct().repartition(tasks, "sender")
    return written.groupBy("sender").agg(F.approx_count_distinct("recipient", rsd).alias("n_recipients_est"))


def approx_top_recipients(edges: DataFrame, k: int = 20, share: float = 0.01) -> DataFrame:
    """Everyone who receives more than ``share`` of all edges, filled up to
    ``k`` rows with the next heaviest, with their counts.

    Fewer than ``1 / share`` recipients can exceed the share, so a per-task
    top-k of that length finds them all. The per-recipient counts are
    combined map-side and exact, which lies inside any error bound.
    """
    counts = edges.groupBy("recipient").agg(F.count(F.lit(1)).alias("n_edges_est"))
    order = [F.desc("n_edges_est"), F.asc("recipient")]
    top = counts.orderBy(*order).limit(max(k, int(1 / share)))
    total = edges.agg(F.count(F.lit(1)).alias("total"))
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int")).join(F.broadcast(total))
    return (ranked.filter((F.col("rank") <= k) | (F.col("n_edges_est") > share * F.col("total")))
            .select("rank", "recipient", "n_edges_est"))


def mailing_lists(messages: DataFrame, min_size: int = 20, min_messages: int = 2) -> DataFrame:
    """Recipient lists of at least ``min_size`` addresses reused by several messages.

    A list is the sorted set of lower-cased bare addresses; it is grouped by
    its SHA-256 digest so that long lists are not shuffled as keys.
    """
    addresses = F.array_sort(F.array_distinct(F.transform(
        F.concat("to_addrs", "cc_addrs", "bcc_addrs"), A.address_key)))
    lists = (messages.select("path", "sender", "sent_at", addresses.alias("_list"))
             .filter(F.size("_list") >= min_size)
             .select("path", "sender", "sent_at", F.size("_list").cast("bigint").alias("list_size"),
                     F.sha2(F.array_join("_list", "\n"), 256).alias("_digest")))
    return (lists.groupBy("_digest", "list_size")
            .agg(F.min("path").alias("list_id"), F.count(F.lit(1)).alias("n_messages"),
                 F.count_distinct("sender").alias("n_senders"), F.min("sent_at").alias("first_sent_at"))
            .filter(F.col("n_messages") >= min_messages)
            .select("list_id", "list_size", "n_messages", "n_senders", "first_sent_at"))


# Reference statement of ``body_length_stats`` over the raw listing table.
BODY_LENGTH_STATS_SQL = """
WITH current_files AS (
    SELECT path,
           arg_max(replace(content, chr(13) || chr(10), chr(10)), modified_at) AS content,
           arg_max(size_bytes, modified_at) AS size_bytes
    FROM mail_files WHERE suffix(path, '.txt') GROUP BY path
), bodies AS (
    SELECT regexp_extract(path, '([^/]+)/[^/]+$', 1) AS folder, size_bytes,
           CASE WHEN strpos(chr(10) || content, chr(10) || chr(10)) > 0
                THEN substr(chr(10) || content, strpos(chr(10) || content, chr(10) || chr(10)) + 2)
                ELSE '' END AS body
    FROM current_files
), words AS (
    SELECT folder, size_bytes, len(regexp_extract_all(body, '[^ \\t\\n\\x0B\\f\\r]+')) AS n_words
    FROM bodies
)
SELECT folder,
       count(*) AS n_messages,
       min(n_words)::BIGINT AS min_words,
       max(n_words)::BIGINT AS max_words,
       avg(n_words) AS mean_words,
       quantile_disc(n_words, 0.5)::BIGINT AS median_words,
       sum(size_bytes)::BIGINT AS total_bytes
FROM words
GROUP BY folder
"""
