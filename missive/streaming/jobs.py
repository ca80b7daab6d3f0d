"""Incremental jobs: results kept current while listing files arrive.

Every job reads listing rows as a Structured Streaming file source, keeps
its progress and state in a checkpoint folder, and writes per-batch output
to batch logs (see ``incremental``), so it can be stopped and restarted at
any point and replayed batches change nothing. Each job function processes
whatever input is available, then returns the current result table.

Repeated listings of a path are dropped with streaming de-duplication on
the path; its state is kept in the checkpoint and is partitioned by path
across the cluster.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupStateTimeout

from missive.functions import addresses as A
from missive.operators import labels as L
from missive.operators import responses as R
from missive.operators import traffic as TR
from missive.operators.edges import EDGE_COLUMNS, message_edges
from missive.operators.ingest import MESSAGE_COLUMNS, parse_messages
from missive.sources.archive import LABEL_SUFFIX, MESSAGE_SUFFIX, stem
from missive.streaming.incremental import BATCH_COLUMN, BatchLog, listing_stream, run_until_caught_up

# Reference statement (DuckDB SQL over label_files and label_codes) stating
# what the incremental label jobs end with: once every batch is merged, in
# any order, the label table equals the batch label ingest of the whole
# listing. The tests compare the jobs with it.
MERGED_LABELS_SQL = L.INGEST_LABELS_SQL

MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_key", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("sent_at", T.TimestampType()), T.StructField("sender", T.StringType()),
    T.StructField("subject", T.StringType()), T.StructField("to_addrs", T.ArrayType(T.StringType())),
    T.StructField("cc_addrs", T.ArrayType(T.StringType())), T.StructField("bcc_addrs", T.ArrayType(T.StringType())),
    T.StructField("parse_error", T.StringType()),
])


def message_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Parsed messages from a listing stream, each path once."""
    listing = listing_stream(spark, source, max_files_per_trigger)
    parsed = parse_messages(listing.filter(F.col("path").endswith(MESSAGE_SUFFIX)).select("path", "content", "modified_at"))
    return parsed.dropDuplicates(["path"])


def incremental_ingest_messages(spark, source, out_dir, checkpoint, max_files_per_trigger=None) -> DataFrame:
    """Append newly seen messages to the messages table; returns the table."""
    log = BatchLog(spark, f"{out_dir}/messages", MESSAGE_SCHEMA)
    stream = message_stream(spark, source, max_files_per_trigger).select(*MESSAGE_COLUMNS)
    run_until_caught_up(stream, checkpoint, lambda df, bid: log.write(df, bid))
    return log.read().select(*MESSAGE_COLUMNS)


def _counts_job(spark, stream: DataFrame, key: str, out_dir: str, checkpoint: str) -> DataFrame:
    """Running counts per key (update mode) logged per batch; returns current counts."""
    schema = T.StructType([T.StructField(key, T.StringType()), T.StructField("n_messages", T.LongType())])
    log = BatchLog(spark, f"{out_dir}/counts", schema)
    counts = stream.groupBy(key).agg(F.count(F.lit(1)).alias("n_messages"))
    run_until_caught_up(counts, checkpoint, lambda df, bid: log.write(df, bid), output_mode="update")
    return log.latest([key])


def streaming_direct_recipient_counts(spark, source, out_dir, checkpoint, max_files_per_trigger=None):
    direct = TR.direct_messages(message_stream(spark, source, max_files_per_trigger))
    return _counts_job(spark, direct, "recipient", out_dir, checkpoint)


def streaming_top_broadcast_sender(spark, source, out_dir, checkpoint, k: int = 1, max_files_per_trigger=None):
    broadcast = TR.broadcast_messages(message_stream(spark, source, max_files_per_trigger))
    counts = _counts_job(spark, broadcast, "sender", out_dir, checkpoint)
    return TR.top_k(counts, "sender", k)


def streaming_hourly_volume(spark, source, out_dir, checkpoint, max_files_per_trigger=None):
    """Messages per send hour; late files update hours already written.

    A path counts once, by its earliest listing, in whatever order the
    listings arrive.
    """
    late = (F.unix_micros("modified_at") - F.unix_micros("sent_at")) > 24 * 3600 * 1_000_000
    first = _first_listings(spark, source, out_dir, checkpoint, max_files_per_trigger)
    return (first.groupBy(F.window("sent_at", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("n_messages"), F.count_if(late).alias("n_late"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_messages", "n_late"))


def _first_listings(spark, source, out_dir, checkpoint, max_files_per_trigger) -> DataFrame:
    """(path, modified_at, sent_at): the earliest listing of each dated message."""
    listing = listing_stream(spark, source, max_files_per_trigger)
    parsed = parse_messages(listing.filter(F.col("path").endswith(MESSAGE_SUFFIX))
                            .select("path", "content", "modified_at")).filter(F.col("sent_at").isNotNull())
    first = (parsed.groupBy("path").agg(F.min("modified_at").alias("modified_at"), F.min("sent_at").alias("sent_at")))
    schema = T.StructType([T.StructField("path", T.StringType()), T.StructField("modified_at", T.TimestampType()),
                           T.StructField("sent_at", T.TimestampType())])
    log = BatchLog(spark, f"{out_dir}/first_seen", schema)
    run_until_caught_up(first, checkpoint, lambda df, bid: log.write(df, bid), output_mode="update")
    return log.latest(["path"])


def streaming_watermarked_daily_volume(spark, source, out_dir, checkpoint, lateness: str = "2 days",
                                       max_files_per_trigger=None):
    """Daily counts finalised once the newest send time is ``lateness`` past the day.

    Rows arriving after their day was finalised are dropped, so the state
    holds only the open days.
    """
    msgs = message_stream(spark, source, max_files_per_trigger).filter(F.col("sent_at").isNotNull())
    daily = (msgs.withWatermark("sent_at", lateness).groupBy(F.window("sent_at", "1 day").alias("w"))
             .agg(F.count(F.lit(1)).alias("n_messages"))
             .select(F.to_date(F.col("w.start")).alias("day"), "n_messages"))
    schema = T.StructType([T.StructField("day", T.DateType()), T.StructField("n_messages", T.LongType())])
    log = BatchLog(spark, f"{out_dir}/daily", schema)
    run_until_caught_up(daily, checkpoint, lambda df, bid: log.write(df, bid), output_mode="append")
    return log.read().select("day", "n_messages")


def streaming_late_file_report(spark, source, out_dir, checkpoint, min_lag_days: int = 30,
                               max_files_per_trigger=None):
    """Paths whose first listing came more than ``min_lag_days`` after the send time."""
    first = _first_listings(spark, source, out_dir, checkpoint, max_files_per_trigger)
    lag = F.floor((F.unix_micros("modified_at") - F.unix_micros("sent_at")) / (86400 * 1_000_000)).cast("bigint")
    return (first.select("path", "sent_at", "modified_at", lag.alias("lag_days"))
            .filter((F.unix_micros("modified_at") - F.unix_micros("sent_at")) > min_lag_days * 86400 * 1_000_000))


def streaming_new_correspondents(spark, source, out_dir, checkpoint, max_files_per_trigger=None):
    """First message between each directed pair of people; new pairs are logged as alerts."""
    edges = message_edges(message_stream(spark, source, max_files_per_trigger))
    keyed = edges.select(A.address_key(F.col("sender")).alias("sender_address"),
                         A.address_key(F.col("recipient")).alias("recipient_address"), "sent_at", "path")
    first = F.min(F.struct(F.col("sent_at").isNull().alias("undated"), "sent_at", "path"))
    pairs = (keyed.groupBy("sender_address", "recipient_address")
             .agg(first.alias("f"), F.count(F.lit(1)).alias("n_messages"))
             .select("sender_address", "recipient_address", F.col("f.sent_at").alias("first_sent_at"),
                     F.col("f.path").alias("first_path"), "n_messages"))
    schema = T.StructType([T.StructField("sender_address", T.StringType()),
                           T.StructField("recipient_address", T.StringType()),
                           T.StructField("first_sent_at", T.TimestampType()),
                           T.StructField("first_path", T.StringType()), T.StructField("n_messages", T.LongType())])
    log = BatchLog(spark, f"{out_dir}/pairs", schema)
    alerts = BatchLog(spark, f"{out_dir}/alerts", schema)

    def on_batch(df, bid):
        log.write(df, bid)
        # A pair is new when no earlier batch logged it.
        seen = log.read(before=bid).select("sender_address", "recipient_address")
        alerts.write(df.join(seen, ["sender_address", "recipient_address"], "left_anti"), bid)

    run_until_caught_up(pairs, checkpoint, on_batch, output_mode="update")
    return log.latest(["sender_address", "recipient_address"])


SESSION_STATE = T.StructType([T.StructField("starts", T.ArrayType(T.LongType())),
                              T.StructField("ends", T.ArrayType(T.LongType())),
                              T.StructField("counts", T.ArrayType(T.LongType()))])
SESSION_OUT = T.StructType([T.StructField("sender", T.StringType()),
                            T.StructField("session_start", T.TimestampType()),
                            T.StructField("session_end", T.TimestampType()),
                            T.StructField("n_messages", T.LongType())])


def _merge_sessions(starts, ends, counts, gap_micros):
    """Merge time intervals (sorted by start) whose gap is at most ``gap_micros``."""
    order = sorted(range(len(starts)), key=lambda i: (starts[i], ends[i]))
    out_s, out_e, out_c = [], [], []
    for i in order:
        if out_s and starts[i] - out_e[-1] <= gap_micros:
            out_e[-1] = max(out_e[-1], ends[i])
            out_c[-1] += counts[i]
        else:
            out_s.append(starts[i]); out_e.append(ends[i]); out_c.append(counts[i])
    return out_s, out_e, out_c


def _session_updater(gap_seconds: int):
    gap = gap_seconds * 1_000_000

    def update(key, batches, state):
        starts, ends, counts = [], [], []
        if state.exists:
            s, e, c = state.get
            starts, ends, counts = list(s), list(e), list(c)
        for pdf in batches:
            # Each Arrow chunk is first cut into its own bursts with numpy, so
            # only one interval per burst is held, however busy the sender.
            micros = np.sort((pdf["sent_at"].astype("int64") // 1000).to_numpy())
            if len(micros) == 0:
                continue
            cuts = np.flatnonzero(np.diff(micros) > gap) + 1
            first = np.concatenate(([0], cuts))
            last = np.concatenate((cuts, [len(micros)])) - 1
            starts += micros[first].tolist()
            ends += micros[last].tolist()
            counts += (last - first + 1).tolist()
        starts, ends, counts = _merge_sessions(starts, ends, counts, gap)
        state.update((starts, ends, counts))
        yield pd.DataFrame({
            "sender": [key[0]] * len(starts),
            "session_start": pd.to_datetime(starts, unit="us"),
            "session_end": pd.to_datetime(ends, unit="us"),
            "n_messages": counts,
        })
    return update


def streaming_sender_sessions(spark, source, out_dir, checkpoint, gap_seconds: int = 1800,
                              max_files_per_trigger=None):
    """Sessions per sender kept as state; a late message can merge two sessions.

    The state of a sender is its list of sessions (start, end, count), one
    entry per burst, so it is bounded by the calendar rather than by the
    number of messages. Each batch re-emits the full session list of the
    senders it touched; the current table takes each sender's newest list.
    """
    msgs = (message_stream(spark, source, max_files_per_trigger)
            .filter(F.col("sender").isNotNull() & F.col("sent_at").isNotNull()).select("sender", "sent_at"))
    sessions = msgs.groupBy("sender").applyInPandasWithState(
        _session_updater(gap_seconds), SESSION_OUT, SESSION_STATE, "update", GroupStateTimeout.NoTimeout)
    log = BatchLog(spark, f"{out_dir}/sessions", SESSION_OUT)
    run_until_caught_up(sessions, checkpoint, lambda df, bid: log.write(df, bid), output_mode="update")
    rows = log.read()
    newest = rows.groupBy("sender").agg(F.max(BATCH_COLUMN).alias("_b"))
    return (rows.join(newest, (rows["sender"] == newest["sender"]) & (rows[BATCH_COLUMN] == newest["_b"]), "left_semi")
            .select(*SESSION_OUT.names))


def streaming_fastest_responses(spark, source, out_dir, checkpoint, k: int = 5, max_files_per_trigger=None):
    """Keep the k fastest reply pairs while messages arrive in any order.

    Edges seen so far form a durable table. Each batch matches its new
    edges against all earlier edges in both directions (and among
    themselves), and the top k is merged with the previous top k, which is
    exact because the top k of a union is the top k of the parts' top k.
    """
    edge_schema = T.StructType([T.StructField(c, T.TimestampType() if c == "sent_at" else T.StringType())
                                for c in EDGE_COLUMNS])
    top_schema = T.StructType([T.StructField("initial_path", T.StringType()),
                               T.StructField("response_path", T.StringType()),
                               T.StructField("subject", T.StringType()), T.StructField("sender", T.StringType()),
                               T.StructField("recipient", T.StringType()),
                               T.StructField("response_seconds", T.LongType())])
    edges_log = BatchLog(spark, f"{out_dir}/edges", edge_schema)
    top_log = BatchLog(spark, f"{out_dir}/top", top_schema)
    stream = message_edges(message_stream(spark, source, max_files_per_trigger)).select(*EDGE_COLUMNS)

    def on_batch(df, bid):
        edges_log.write(df, bid)
        new = edges_log.read().filter(F.col(BATCH_COLUMN) == bid).drop(BATCH_COLUMN)
        old = edges_log.read(before=bid).drop(BATCH_COLUMN)
        fresh = (R.reply_pairs_between(new, new.unionByName(old))
                 .unionByName(R.reply_pairs_between(old, new)))
        previous = top_log.read(before=bid)
        last = previous.agg(F.max(BATCH_COLUMN)).first()[0]
        carried = previous.filter(F.col(BATCH_COLUMN) == last).drop(BATCH_COLUMN) if last is not None else None
        candidates = fresh.select(*top_schema.names)
        if carried is not None:
            candidates = candidates.unionByName(carried)
        top = candidates.orderBy("response_seconds", "initial_path", "response_path").limit(k)
        top_log.write(top, bid)

    run_until_caught_up(stream, checkpoint, on_batch)
    rows = top_log.read()
    last = rows.agg(F.max(BATCH_COLUMN)).first()[0]
    if last is None:
        return spark.createDataFrame([], "rank int, initial_path string, response_path string, subject string, "
                                         "sender string, recipient string, response_seconds bigint")
    fastest = rows.filter(F.col(BATCH_COLUMN) == last).drop(BATCH_COLUMN)
    ranked = R.fastest_responses(fastest, k)
    return ranked.select("rank", "initial_path", "response_path", "subject", "sender", "recipient", "response_seconds")


LABEL_VERSION_SCHEMA = T.StructType([T.StructField("path", T.StringType()),
                                     T.StructField("modified_at", T.TimestampType())])
LABEL_LINE_SCHEMA = T.StructType([
    T.StructField("message_key", T.StringType()), T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()), T.StructField("line_no", T.IntegerType()),
    T.StructField("line_text", T.StringType()), T.StructField("category", T.IntegerType()),
    T.StructField("subcategory", T.IntegerType()), T.StructField("frequency", T.IntegerType()),
    T.StructField("problem", T.StringType())])


class LabelTable:
    """A label table merged from batches of label listings, newest version winning.

    Each merge logs the batch's newest version per path and that version's
    checked lines. The current table keeps, per path, only the lines of the
    version with the latest modification time, so an older or repeated
    version changes nothing and re-merging a batch leaves it unchanged.
    """

    def __init__(self, spark: SparkSession, root: str, label_codes: DataFrame):
        self.spark = spark
        self.codes = label_codes
        self.versions = BatchLog(spark, f"{root}/versions", LABEL_VERSION_SCHEMA)
        self.lines = BatchLog(spark, f"{root}/lines", LABEL_LINE_SCHEMA)

    def merge(self, listing: DataFrame, batch_id: int) -> None:
        rows = listing.filter(F.col("path").endswith(LABEL_SUFFIX)).select("path", "content", "modified_at")
        newest = L.latest_by_path(rows, ["path", "content", "modified_at"]).persist()
        checked = L.label_lines(newest, self.codes).join(newest.select("path", "modified_at"), "path")
        self.versions.write(newest.select("path", "modified_at"), batch_id)
        self.lines.write(checked, batch_id)
        newest.unpersist()

    def _current_lines(self) -> DataFrame:
        current = self.versions.read().groupBy("path").agg(F.max("modified_at").alias("modified_at"))
        return (self.lines.read().drop(BATCH_COLUMN).dropDuplicates(["path", "modified_at", "line_no"])
                .join(current, ["path", "modified_at"], "left_semi"))

    def current(self) -> DataFrame:
        return self._current_lines().filter(F.col("problem").isNull()).select(*L.LABEL_COLUMNS)

    def quarantine(self) -> DataFrame:
        return self._current_lines().filter(F.col("problem").isNotNull()).select(
            "path", "line_no", "line_text", "problem")


def upsert_label_versions(spark, batches: list[DataFrame], root: str, label_codes: DataFrame) -> DataFrame:
    """Merge label listings arriving in ``batches`` (in that order) into one table."""
    table = LabelTable(spark, root, label_codes)
    for i, batch in enumerate(batches):
        table.merge(batch, i)
    return table.current()


def streaming_label_ingest(spark, source, label_codes: DataFrame, out_dir, checkpoint,
                           max_files_per_trigger=None) -> tuple[DataFrame, DataFrame]:
    """Stream label listings into the label table; returns (labels, quarantine)."""
    table = LabelTable(spark, out_dir, label_codes)
    run_until_caught_up(listing_stream(spark, source, max_files_per_trigger), checkpoint, table.merge)
    return table.current(), table.quarantine()


def streaming_labeled_volume(spark, mail_source, label_source, out_dir, checkpoint, max_files_per_trigger=None):
    """Labeled messages per sender while message and label files arrive in any order.

    Message keys (with sender) and label stems seen so far are durable
    tables. A batch counts the new matches: new messages against all label
    stems, and earlier messages against new stems, each match once.
    """
    mail = listing_stream(spark, mail_source, max_files_per_trigger)
    labels = listing_stream(spark, label_source, max_files_per_trigger)
    both = mail.unionByName(labels).select("path", "content", "modified_at")
    msg_schema = T.StructType([T.StructField("message_key", T.StringType()), T.StructField("sender", T.StringType())])
    stem_schema = T.StructType([T.StructField("message_key", T.StringType())])
    inc_schema = T.StructType([T.StructField("sender", T.StringType()), T.StructField("n_messages", T.LongType())])
    msg_log = BatchLog(spark, f"{out_dir}/messages", msg_schema)
    stem_log = BatchLog(spark, f"{out_dir}/stems", stem_schema)
    inc_log = BatchLog(spark, f"{out_dir}/increments", inc_schema)

    def on_batch(df, bid):
        old_msgs = msg_log.read(before=bid).select("message_key", "sender")
        old_stems = stem_log.read(before=bid).select("message_key")
        batch_msgs = (parse_messages(df.filter(F.col("path").endswith(MESSAGE_SUFFIX)))
                      .select("message_key", "sender").dropDuplicates(["message_key"])
                      .join(old_msgs, "message_key", "left_anti"))
        batch_stems = (df.filter(F.col("path").endswith(LABEL_SUFFIX)).select(stem(F.col("path")).alias("message_key"))
                       .distinct().join(old_stems, "message_key", "left_anti"))
        msg_log.write(batch_msgs, bid)
        stem_log.write(batch_stems, bid)
        new_msgs = msg_log.read().filter(F.col(BATCH_COLUMN) == bid).select("message_key", "sender")
        new_stems = stem_log.read().filter(F.col(BATCH_COLUMN) == bid).select("message_key")
        matches = (new_msgs.join(old_stems.unionByName(new_stems), "message_key", "left_semi")
                   .unionByName(old_msgs.join(new_stems, "message_key", "left_semi")))
        inc_log.write(matches.groupBy("sender").agg(F.count(F.lit(1)).alias("n_messages")), bid)

    run_until_caught_up(both, checkpoint, on_batch)
    return inc_log.read().groupBy("sender").agg(F.sum("n_messages").cast("bigint").alias("n_messages"))
