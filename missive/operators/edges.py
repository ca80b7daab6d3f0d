"""The mail graph: one edge per message and distinct recipient.

``message_edges`` fans a message out to its recipients. Two entries are the
same recipient when their lower-cased bare addresses match; the first
spelling (To before Cc before Bcc) is kept. The de-duplication happens
inside the row with a sort-based array expression, so the fan-out is a
narrow ``explode`` with no shuffle, and a list of thousands of addresses
costs n log n rather than n squared.

The pair-level summaries aggregate edges by (sender, recipient) style
keys; every one of them is a ``groupBy`` with map-side combining, so a
hot sender or a shared desk address is pre-aggregated per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.functions import addresses as A
from missive.operators.ingest import all_entries

EDGE_COLUMNS = ["message_key", "path", "sent_at", "subject", "sender", "recipient"]

# End of the archive period, the reference point for recency scores.
ARCHIVE_END = "2002-07-01 00:00:00"


def message_edges(messages: DataFrame) -> DataFrame:
    """Sender-to-recipient edges of messages with a sender and recipients."""
    entries = all_entries(messages)
    kept = (messages.filter(F.col("sender").isNotNull() & (F.size(entries) > 0))
            .select("message_key", "path", "sent_at", "subject", "sender",
                    A.distinct_by_address(entries).alias("_recipients")))
    return kept.select("message_key", "path", "sent_at", "subject", "sender",
                       F.explode("_recipients").alias("recipient"))


def participant_edges(edges: DataFrame) -> DataFrame:
    """Edges keyed by their unordered participants (binary string order)."""
    return edges.select("path", "sender", "recipient",
                        F.least("sender", "recipient").alias("user1"),
                        F.greatest("sender", "recipient").alias("user2"))


def pair_message_counts(edges: DataFrame) -> DataFrame:
    """Edges each way between two people (exact strings)."""
    p = participant_edges(edges)
    return (p.groupBy("user1", "user2")
            .agg(F.count_if(F.col("sender") == F.col("user1")).alias("n_forward"),
                 F.count_if(F.col("sender") == F.col("user2")).alias("n_backward"))
            .withColumn("reciprocal", (F.col("n_forward") > 0) & (F.col("n_backward") > 0)))


def self_mail_counts(edges: DataFrame) -> DataFrame:
    """Senders who mail themselves (exact string match), with message counts.

    A message has at most one edge whose recipient equals its sender, so
    counting edges counts distinct messages.
    """
    return (edges.filter(F.col("recipient") == F.col("sender"))
            .groupBy("sender").agg(F.count(F.lit(1)).alias("n_messages")))


def distinct_correspondents(edges: DataFrame) -> DataFrame:
    """Per address: distinct people written to, heard from, and in either role.

    Distinct counts are done as two aggregation steps (distinct pairs, then
    counts), so they combine map-side instead of building per-key sets.
    """
    directed = edges.select("sender", "recipient").distinct()
    roles = directed.select(F.col("sender").alias("address"), F.col("recipient").alias("other"),
                            F.lit(1).alias("out"), F.lit(0).alias("inc")).unionByName(
        directed.select(F.col("recipient").alias("address"), F.col("sender").alias("other"),
                        F.lit(0).alias("out"), F.lit(1).alias("inc")))
    per_other = roles.groupBy("address", "other").agg(F.max("out").alias("out"), F.max("inc").alias("inc"))
    return per_other.groupBy("address").agg(
        F.sum("out").cast("bigint").alias("n_sent_to"),
        F.sum("inc").cast("bigint").alias("n_heard_from"),
        F.count(F.lit(1)).alias("n_correspondents"))


def domain_volume(edges: DataFrame) -> DataFrame:
    """Edges and distinct messages per (sender domain, recipient domain)."""
    keyed = edges.select(A.domain_of(F.col("sender")).alias("sender_domain"),
                         A.domain_of(F.col("recipient")).alias("recipient_domain"), "path")
    per_message = keyed.groupBy("sender_domain", "recipient_domain", "path").agg(F.count(F.lit(1)).alias("n"))
    return per_message.groupBy("sender_domain", "recipient_domain").agg(
        F.sum("n").cast("bigint").alias("n_edges"), F.count(F.lit(1)).alias("n_messages"))


def address_links(edges: DataFrame) -> DataFrame:
    """Directed links between lower-cased bare addresses, with edge counts
    and the latest send time; self-links are kept (callers drop them)."""
    return (edges.select(A.address_key(F.col("sender")).alias("src"),
                         A.address_key(F.col("recipient")).alias("dst"), "sent_at")
            .groupBy("src", "dst")
            .agg(F.count(F.lit(1)).alias("n_edges")))


def mutual_correspondents(edges: DataFrame) -> DataFrame:
    """Pairs of people who both wrote to each other, with counts each way."""
    links = address_links(edges).filter(F.col("src") != F.col("dst"))
    a = F.least("src", "dst")
    pairs = links.select(a.alias("address_a"), F.greatest("src", "dst").alias("address_b"),
                         F.when(F.col("src") == a, F.col("n_edges")).otherwise(0).alias("ab"),
                         F.when(F.col("src") != a, F.col("n_edges")).otherwise(0).alias("ba"))
    return (pairs.groupBy("address_a", "address_b")
            .agg(F.sum("ab").cast("bigint").alias("n_a_to_b"), F.sum("ba").cast("bigint").alias("n_b_to_a"))
            .filter((F.col("n_a_to_b") > 0) & (F.col("n_b_to_a") > 0)))


def pair_interaction_strength(edges: DataFrame, half_life_days: float = 90.0,
                              reference_time: str = ARCHIVE_END) -> DataFrame:
    """Score unordered address pairs by volume and recency of their mail.

    Each dated edge adds 0.5 ** (age_days / half_life_days), age measured
    back from ``reference_time``.
    """
    src = A.address_key(F.col("sender"))
    dst = A.address_key(F.col("recipient"))
    end_seconds = F.unix_micros(F.lit(reference_time).cast("timestamp")) / 1e6
    age_days = (end_seconds - F.unix_micros("sent_at") / 1e6) / 86400.0
    weight = F.when(F.col("sent_at").isNotNull(), F.pow(F.lit(0.5), age_days / half_life_days))
    return (edges.select(F.least(src, dst).alias("address_a"), F.greatest(src, dst).alias("address_b"),
                         "sent_at", weight.alias("w"))
            .filter(F.col("address_a") != F.col("address_b"))
            .groupBy("address_a", "address_b")
            .agg(F.count(F.lit(1)).alias("n_edges"), F.max("sent_at").alias("last_sent_at"),
                 F.coalesce(F.sum("w"), F.lit(0.0)).alias("score")))
