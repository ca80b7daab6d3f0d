"""Matching messages to their replies.

Edge ``r`` answers edge ``i`` when

1. ``r.sender = i.recipient`` and ``r.recipient = i.sender`` (exact strings),
2. ``r.subject`` contains ``i.subject`` case-sensitively (an empty subject
   is contained in every subject), and
3. the subjects differ, or ``(i.sent_at, i.path) < (r.sent_at, r.path)``.

Every such pair is a reply pair, not only the nearest one, and the
response time is the absolute difference, so a reply stamped before its
original still counts. Edges without subject or send time never pair.

Plan. Containment is not an equality, so it cannot be a join key by
itself. Distinct (sender, recipient, subject) groups are matched first:

* two people with few subjects compare them all, a residual condition of
  the join on the pair;
* for a pair with many subjects that would be quadratic. There a reply's
  subject is cut into all its substrings of the lengths that the original
  subjects have, and joined on a hash of sender, recipient and substring, which
  finds little but true matches and spreads the pair over many tasks. The
  many substrings carry only a hash of their reply; its text follows the match;
* matched subject pairs are expanded back to edges with two equi-joins,
  which produce only true output rows (plus the equal-subject rows that
  rule 3 removes).

The joins are sort-merge equi-joins, which adaptive execution splits when
one pair of people is hot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from missive.session import scratch_dir, stored

MANY_SUBJECTS = 200  # more distinct subjects from one person to another are matched by hashes

PAIR_COLUMNS = ["initial_path", "response_path", "subject", "sender", "recipient",
                "response_subject", "initial_sent_at", "response_sent_at", "response_seconds"]


def matchable_edges(edges: DataFrame) -> DataFrame:
    return (edges.filter(F.col("subject").isNotNull() & F.col("sent_at").isNotNull())
            .select("path", "sent_at", "subject", "sender", "recipient"))


def two_way_mail(edges: DataFrame) -> DataFrame:
    """The ``edges`` between people who both wrote to each other.

    Most mail is never answered, so this leaves few edges to match. People are
    compared by a hash of both addresses; a chance hit is dropped by the later joins.
    """
    people = F.xxhash64(F.least("sender", "recipient"), F.greatest("sender", "recipient")).alias("people")
    ways = edges.select(people, (F.col("sender") <= F.col("recipient")).alias("up"), (F.col("sender") >= F.col("recipient")).alias("down"))
    both = ways.groupBy("people").agg(F.bool_or("up").alias("up"), F.bool_or("down").alias("down")).filter("up and down")
    return edges.withColumn("people", people).join(both, "people", "left_semi").drop("people")


def matching_subjects(initials: DataFrame, responses: DataFrame, many: int = MANY_SUBJECTS) -> DataFrame:
    """(sender, recipient, subject, response_subject) where a reply in the
    reversed direction has a subject containing the original's."""
    pair = ["sender", "recipient"]
    originals = initials.select(*pair, "subject").distinct()
    replies = responses.select(F.col("recipient").alias("sender"), F.col("sender").alias("recipient"),
                               F.col("subject").alias("response_subject")).distinct()
    contained = F.col("response_subject").contains(F.col("subject"))
    busy = (originals.groupBy(*pair).agg(F.count("*").alias("n"), F.collect_set(F.length("subject")).alias("lengths"))
            .filter(F.col("n") > many).select(*pair, "lengths"))
    few = originals.join(busy, pair, "left_anti").join(replies, pair).filter(contained)
    substrings = F.expr("""flatten(transform(filter(lengths, n -> n <= length(response_subject)), n ->
        transform(sequence(1, length(response_subject) - n + 1), at -> xxhash64(sender, recipient, xxhash64(substring(response_subject, at, n))))))""")
    reply = F.xxhash64(*pair, "response_subject").alias("reply")
    cut = replies.join(busy, pair).select(reply, F.explode(F.array_distinct(substrings)).alias("hash"))
    hashed = originals.join(busy, pair, "left_semi").withColumn("hash", F.xxhash64(*pair, F.xxhash64("subject")))
    found = (hashed.join(cut, "hash").select(*pair, "subject", "reply")
             .join(replies.withColumn("reply", reply), [*pair, "reply"]).filter(contained))
    columns = [*pair, "subject", "response_subject"]
    return few.select(columns).unionByName(found.select(columns))


def reply_pairs_between(initials: DataFrame, responses: DataFrame) -> DataFrame:
    """Reply pairs whose original edge is in ``initials`` and reply edge in ``responses``."""
    ie = matchable_edges(initials)
    re_ = matchable_edges(responses)
    subjects = matching_subjects(ie, re_)
    initial = ie.select(F.col("path").alias("initial_path"), F.col("sent_at").alias("initial_sent_at"),
                        "subject", "sender", "recipient")
    with_initial = subjects.join(initial, ["sender", "recipient", "subject"], "inner")
    response = re_.select(F.col("path").alias("response_path"), F.col("sent_at").alias("response_sent_at"),
                          F.col("subject").alias("response_subject"),
                          F.col("sender").alias("recipient"), F.col("recipient").alias("sender"))
    pairs = with_initial.join(response, ["sender", "recipient", "response_subject"], "inner")
    ordered = ((F.col("subject") != F.col("response_subject"))
               | (F.col("initial_sent_at") < F.col("response_sent_at"))
               | ((F.col("initial_sent_at") == F.col("response_sent_at"))
                  & (F.col("initial_path") < F.col("response_path"))))
    seconds = F.abs(F.unix_seconds("response_sent_at") - F.unix_seconds("initial_sent_at"))
    return pairs.filter(ordered).select(
        "initial_path", "response_path", "subject", "sender", "recipient", "response_subject",
        "initial_sent_at", "response_sent_at", seconds.cast("bigint").alias("response_seconds"))


def reply_pairs(edges: DataFrame) -> DataFrame:
    """All (original, reply) edge pairs with the seconds between them.

    Every join below reads the edges again, so those that can pair are kept first.
    """
    kept = stored(two_way_mail(matchable_edges(edges)), f"{scratch_dir(edges.sparkSession, 'reply_pairs')}/edges")
    return reply_pairs_between(kept, kept)


def fastest_responses(pairs: DataFrame, k: int = 5) -> DataFrame:
    """The k pairs closest in time; ties by original path, then reply path.

    ``orderBy().limit()`` plans as a per-task top-k merged on one task, so
    only k rows per task are shuffled.
    """
    order = [F.asc("response_seconds"), F.asc("initial_path"), F.asc("response_path")]
    top = pairs.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int")
    return top.select(rank.alias("rank"), "initial_path", "subject", "sender", "recipient",
                      "response_path", "response_seconds")


def with_participants(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn("user1", F.least("sender", "recipient")).withColumn(
        "user2", F.greatest("sender", "recipient"))


def fastest_response_per_pair(pairs: DataFrame) -> DataFrame:
    """For each unordered pair of people, their quickest reply pair."""
    best = F.min(F.struct("response_seconds", "initial_path", "response_path"))
    return (with_participants(pairs).groupBy("user1", "user2")
            .agg(best.alias("b"), F.count(F.lit(1)).alias("n_pairs"))
            .select("user1", "user2", "b.initial_path", "b.response_path", "b.response_seconds", "n_pairs"))


def response_time_stats_per_responder(pairs: DataFrame) -> DataFrame:
    """Reply-time statistics per responder (the original's recipient)."""
    return (pairs.groupBy(F.col("recipient").alias("responder"))
            .agg(F.count(F.lit(1)).alias("n_pairs"), F.min("response_seconds").alias("min_seconds"),
                 F.avg("response_seconds").alias("mean_seconds"), F.max("response_seconds").alias("max_seconds")))


def approx_median_response_per_pair(pairs: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median reply time per unordered pair (exact for small groups)."""
    return (with_participants(pairs).groupBy("user1", "user2")
            .agg(F.count(F.lit(1)).alias("n_pairs"),
                 F.percentile_approx("response_seconds", 0.5, accuracy).cast("bigint").alias("median_seconds")))


def approx_response_time_quantiles(pairs: DataFrame, quantiles=(0.5, 0.9, 0.99),
                                   accuracy: int = 10000) -> DataFrame:
    """Approximate reply-time percentiles over all pairs (rank error 1/accuracy)."""
    qs = list(quantiles)
    stats = pairs.agg(F.percentile_approx("response_seconds", qs, accuracy).alias("v"),
                      F.count(F.lit(1)).alias("n_pairs"))
    zipped = F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"), F.col("v").alias("value"))
    return (stats.filter(F.col("n_pairs") > 0)
            .select(F.explode(zipped).alias("x"), "n_pairs")
            .select(F.col("x.q").alias("q"), F.col("x.value").cast("bigint").alias("value_seconds"), "n_pairs"))


def response_time_histogram(pairs: DataFrame) -> DataFrame:
    """Reply pairs per doubling bucket of seconds: 0, [1,2), [2,4), ...

    The bucket of s > 0 is its bit length, which is exact for any size.
    At most 64 buckets exist, so the bucket frame is tiny by construction.
    """
    s = F.col("response_seconds")
    bucket = F.when(s == 0, F.lit(0)).otherwise(F.length(F.bin(s))).cast("int")
    counts = pairs.select(bucket.alias("bucket")).groupBy("bucket").agg(F.count(F.lit(1)).alias("n_pairs"))
    frame = counts.agg(F.max("bucket").alias("m")).filter(F.col("m").isNotNull()).select(
        F.explode(F.sequence(F.lit(0), F.col("m"))).alias("bucket"))
    lower = F.expr("CASE WHEN bucket = 0 THEN 0L ELSE shiftleft(1L, bucket - 1) END")
    upper = F.expr("shiftleft(1L, bucket)")
    return (frame.join(F.broadcast(counts), "bucket", "left")
            .select("bucket", lower.alias("lower_seconds"), upper.alias("upper_seconds"),
                    F.coalesce("n_pairs", F.lit(0)).cast("bigint").alias("n_pairs")))


def answered_edges(pairs: DataFrame) -> DataFrame:
    """(path, recipient) of edges that are the original of at least one pair."""
    return pairs.select(F.col("initial_path").alias("path"), "recipient").distinct()


def reply_rate_per_sender(edges: DataFrame, pairs: DataFrame) -> DataFrame:
    """Share of each sender's edges that got at least one answer."""
    answered = answered_edges(pairs).withColumn("answered", F.lit(1))
    marked = edges.select("path", "recipient", "sender").join(answered, ["path", "recipient"], "left")
    return (marked.groupBy("sender")
            .agg(F.count(F.lit(1)).alias("n_edges"), F.count("answered").alias("n_answered"))
            .withColumn("reply_rate", F.col("n_answered") / F.col("n_edges")))


def unanswered_direct_mail(direct: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per recipient, direct messages (with a sender) and how many got no answer."""
    answered = pairs.select(F.col("initial_path").alias("path")).distinct().withColumn("answered", F.lit(1))
    marked = direct.filter(F.col("sender").isNotNull()).select("path", "recipient").join(answered, "path", "left")
    return (marked.groupBy("recipient")
            .agg(F.count(F.lit(1)).alias("n_direct"), F.count_if(F.col("answered").isNull()).alias("n_unanswered")))


def answers_per_label(edges: DataFrame, pairs: DataFrame, labels: DataFrame, codes: DataFrame) -> DataFrame:
    """For each label of the legend, the edges of the messages that carry it,
    how many were answered, and the mean of their quickest answers.

    Edges are summed up per message before labels multiply them.
    """
    quickest = (pairs.groupBy(F.col("initial_path").alias("path"), "recipient")
                .agg(F.min("response_seconds").alias("seconds")))
    per_message = (edges.select("message_key", "path", "recipient").join(quickest, ["path", "recipient"], "left")
                   .groupBy("message_key").agg(F.count("*").alias("edges"), F.count("seconds").alias("answered"),
                                               F.sum("seconds").alias("seconds")))
    per_label = (labels.select("message_key", "category", "subcategory").distinct().join(per_message, "message_key")
                 .groupBy("category", "subcategory")
                 .agg(F.sum("edges").alias("edges"), F.sum("answered").alias("answered"), F.sum("seconds").alias("seconds")))
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    return (codes.select("category", "subcategory").join(per_label, ["category", "subcategory"], "left")
            .select("category", "subcategory", count("edges").alias("n_edges"), count("answered").alias("n_answered"),
                    F.when(F.col("answered") > 0, F.col("seconds") / F.col("answered")).alias("mean_seconds")))
