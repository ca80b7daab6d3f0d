"""Turning raw message files into typed message rows.

``parse_messages`` is a narrow (map-side) transformation: every listing is
parsed where it was read, with built-in expressions only. ``ingest_messages``
then keeps one row per path. Deduplicating *after* parsing means the
shuffle moves only small header rows, never whole message bodies.

Malformed input never fails the job. A message keeps its row, the bad
field is emptied, and ``parse_error`` says which header was at fault:

* a From (or Sender) entry that is malformed nulls the sender;
* a malformed To, Cc or Bcc entry empties all three recipient lists;
* a Date that cannot be parsed leaves ``sent_at`` null.

An entry is malformed when its quotes or angle brackets are unbalanced or
its bare address does not hold exactly one '@'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.functions import addresses as A
from missive.functions import headers as H
from missive.sources.archive import MESSAGE_SUFFIX, folder_of, strip_suffix

MESSAGE_COLUMNS = ["message_key", "path", "sent_at", "sender", "subject",
                   "to_addrs", "cc_addrs", "bcc_addrs", "parse_error"]


def _empty():
    return F.array().cast("array<string>")


def parse_messages(files: DataFrame, keep: tuple[str, ...] = ("modified_at",)) -> DataFrame:
    """Parse each listing row (``path``, ``content``) into message columns.

    Columns named in ``keep`` are carried through unchanged. No rows are
    dropped or merged here.
    """
    text = H.normalize_newlines(F.col("content"))
    block = H.header_block(text)
    stage1 = files.select(
        "path", *keep,
        block.alias("_block"),
    )
    stage2 = stage1.select(
        "path", *keep,
        A.split_entries(H.header_value(F.col("_block"), "from")).alias("_from"),
        A.split_entries(H.header_value(F.col("_block"), "sender")).alias("_sender"),
        A.split_entries(H.header_value(F.col("_block"), "to")).alias("_to"),
        A.split_entries(H.header_value(F.col("_block"), "cc")).alias("_cc"),
        A.split_entries(H.header_value(F.col("_block"), "bcc")).alias("_bcc"),
        H.header_value(F.col("_block"), "subject").alias("_subject"),
        H.header_value(F.col("_block"), "date").alias("_date"),
    )
    use_from = F.size("_from") > 0
    stage3 = stage2.select(
        "path", *keep,
        F.when(use_from, F.col("_from")).otherwise(F.col("_sender")).alias("_origin"),
        F.when(use_from, F.lit("from")).otherwise(F.lit("sender")).alias("_origin_name"),
        "_to", "_cc", "_bcc",
        A.first_malformed(F.col("_to")).alias("_bad_to"),
        A.first_malformed(F.col("_cc")).alias("_bad_cc"),
        A.first_malformed(F.col("_bcc")).alias("_bad_bcc"),
        H.strip_space(H.decode_encoded_words(F.col("_subject"))).alias("subject"),
        "_date",
        H.parse_date(F.col("_date")).alias("sent_at"),
    )
    stage4 = stage3.withColumn("_bad_from", A.first_malformed(F.col("_origin")))
    recipients_ok = F.col("_bad_to").isNull() & F.col("_bad_cc").isNull() & F.col("_bad_bcc").isNull()

    def problem(header, entry):
        return F.when(entry.isNotNull(), F.concat(header, F.lit(": malformed address "), entry))

    problems = F.array(
        problem(F.col("_origin_name"), F.col("_bad_from")),
        problem(F.lit("to"), F.col("_bad_to")),
        problem(F.lit("cc"), F.col("_bad_cc")),
        problem(F.lit("bcc"), F.col("_bad_bcc")),
        F.when(F.col("_date").isNotNull() & F.col("sent_at").isNull(),
               F.concat(F.lit("date: unparseable date '"), F.col("_date"), F.lit("'"))),
    )
    error = F.array_join(F.filter(problems, lambda p: p.isNotNull()), "; ")
    return stage4.select(
        strip_suffix(F.col("path"), MESSAGE_SUFFIX).alias("message_key"),
        "path",
        "sent_at",
        F.when(F.col("_bad_from").isNull(), F.get(F.col("_origin"), 0)).alias("sender"),
        "subject",
        F.when(recipients_ok, F.col("_to")).otherwise(_empty()).alias("to_addrs"),
        F.when(recipients_ok, F.col("_cc")).otherwise(_empty()).alias("cc_addrs"),
        F.when(recipients_ok, F.col("_bcc")).otherwise(_empty()).alias("bcc_addrs"),
        F.when(error != "", error).alias("parse_error"),
        *keep,
    )


def message_files(mail_files: DataFrame) -> DataFrame:
    """Listing rows of message files only."""
    return mail_files.filter(F.col("path").endswith(MESSAGE_SUFFIX))


def latest_by_path(rows: DataFrame, columns: list[str], order: str = "modified_at") -> DataFrame:
    """One row per path: the one with the greatest ``order`` value.

    ``max_by`` keeps this a plain aggregation with map-side partial
    aggregation, so repeated listings are merged before the shuffle and no
    per-path group is ever collected.
    """
    others = [c for c in columns if c != "path"]
    picked = F.max_by(F.struct(*others), F.col(order)).alias("_v")
    return rows.groupBy("path").agg(picked).select("path", *[F.col("_v." + c).alias(c) for c in others])


def ingest_messages(mail_files: DataFrame) -> DataFrame:
    """One typed row per distinct message path (see module docs)."""
    parsed = parse_messages(message_files(mail_files).select("path", "content", "modified_at"))
    deduped = latest_by_path(parsed, MESSAGE_COLUMNS + ["modified_at"])
    return deduped.select(*MESSAGE_COLUMNS)


def all_entries(messages: DataFrame):
    """To, Cc and Bcc entries of a message together, in order, not de-duplicated."""
    return F.concat(F.col("to_addrs"), F.col("cc_addrs"), F.col("bcc_addrs"))


def with_folder(messages: DataFrame) -> DataFrame:
    return messages.withColumn("folder", folder_of(F.col("path")))


def quarantine_bad_messages(messages: DataFrame) -> DataFrame:
    """Messages whose parse flagged a problem, with the first header at fault.

    Problems are recorded in the order from, to, cc, bcc, date, so the
    first one names the header to report.
    """
    first = F.substring_index(F.col("parse_error"), "; ", 1)
    return (messages.filter(F.col("parse_error").isNotNull())
            .select("path",
                    F.substring_index(first, ":", 1).alias("header"),
                    F.col("parse_error").alias("reason")))
