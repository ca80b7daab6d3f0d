"""Label files: parsing, validation and joins with messages.

A label file ``<folder>/<id>.cats`` sits beside its message
``<folder>/<id>.txt`` and holds lines ``category,subcategory,frequency``.
Only the latest version of a path counts (a relabelling replaces the old
lines). A line is valid when it is exactly three comma-separated integers
(blanks around them allowed), the (category, subcategory) pair is in the
label legend, and the frequency is 1 to 4. Invalid non-blank lines are
quarantined with their position and text.

The legend (``label_codes``) is a fixed table of a few dozen rows, so it is
broadcast; everything that grows with the archive is joined by key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from missive.functions.headers import strip_space
from missive.operators.ingest import latest_by_path
from missive.sources.archive import LABEL_SUFFIX, stem, strip_suffix

LABEL_COLUMNS = ["message_key", "path", "line_no", "category", "subcategory", "frequency"]
FREQUENCY_RANGE = (1, 4)
_FIELD = r"[ \t]*([+-]?[0-9]+)[ \t]*"
_LINE = "^" + ",".join([_FIELD] * 3) + "$"


def label_versions(label_files: DataFrame) -> DataFrame:
    """Current version of each label path (latest ``modified_at``)."""
    rows = label_files.filter(F.col("path").endswith(LABEL_SUFFIX)).select("path", "content", "modified_at")
    return latest_by_path(rows, ["path", "content", "modified_at"])


def label_lines(versions: DataFrame, label_codes: DataFrame) -> DataFrame:
    """Every non-blank line of the given versions, checked.

    Columns: message_key, path, line_no, line_text, category, subcategory,
    frequency and ``problem`` (null for a valid line, else 'format' or
    'range').
    """
    text = F.replace(F.col("content"), F.lit("\r\n"), F.lit("\n"))
    lines = (versions.select("path", F.posexplode(F.split(text, "\n")).alias("pos", "line_text"))
             .filter(strip_space(F.col("line_text")) != ""))
    well_formed = F.col("line_text").rlike(_LINE)

    def field(i):
        return F.when(well_formed, F.regexp_extract("line_text", _LINE, i).try_cast("bigint"))

    parsed = lines.select(
        strip_suffix(F.col("path"), LABEL_SUFFIX).alias("message_key"), "path",
        (F.col("pos") + 1).cast("int").alias("line_no"), "line_text",
        well_formed.alias("_well_formed"),
        field(1).alias("_c"), field(2).alias("_s"), field(3).alias("_f"))
    legend = F.broadcast(label_codes.select(F.col("category").cast("bigint").alias("_c"),
                                            F.col("subcategory").cast("bigint").alias("_s"),
                                            F.lit(True).alias("_known")).distinct())
    checked = parsed.join(legend, ["_c", "_s"], "left")
    in_range = (F.col("_known").isNotNull() & F.col("_f").between(*FREQUENCY_RANGE))
    problem = (F.when(~F.col("_well_formed") | F.col("_c").isNull() | F.col("_s").isNull() | F.col("_f").isNull(),
                      F.lit("format"))
               .when(~in_range, F.lit("range")))
    return checked.select("message_key", "path", "line_no", "line_text",
                          F.col("_c").try_cast("int").alias("category"),
                          F.col("_s").try_cast("int").alias("subcategory"), F.col("_f").try_cast("int").alias("frequency"), problem.alias("problem"))


def ingest_labels(label_files: DataFrame, label_codes: DataFrame) -> DataFrame:
    """One row per valid label line of each path's current version."""
    lines = label_lines(label_versions(label_files), label_codes)
    return lines.filter(F.col("problem").isNull()).select(*LABEL_COLUMNS)


def quarantine_bad_label_lines(label_files: DataFrame, label_codes: DataFrame) -> DataFrame:
    """Non-blank lines of current versions that ingest rejects, and why."""
    lines = label_lines(label_versions(label_files), label_codes)
    return lines.filter(F.col("problem").isNotNull()).select("path", "line_no", "line_text", "problem")


def label_stems(label_files: DataFrame) -> DataFrame:
    """Distinct label paths and their stems (message keys)."""
    return (label_files.filter(F.col("path").endswith(LABEL_SUFFIX)).select("path").distinct()
            .select(F.col("path").alias("label_path"), stem(F.col("path")).alias("message_key")))


def labeled_messages(messages: DataFrame, label_files: DataFrame) -> DataFrame:
    """Messages that have a label file with the same stem, whatever it holds."""
    per_key = label_stems(label_files).groupBy("message_key").agg(F.count(F.lit(1)).alias("n_label_files"))
    return messages.join(per_key, "message_key", "inner").select("message_key", "path", "sender", "n_label_files")


def unlabeled_messages(messages: DataFrame, label_files: DataFrame) -> DataFrame:
    """Messages without a label file under the same stem."""
    keys = label_stems(label_files).select("message_key")
    return messages.join(keys, "message_key", "left_anti").select("path", "message_key", "sender", "sent_at")


def labeled_counts_per_sender(labeled: DataFrame) -> DataFrame:
    """Labeled messages per sender string; a null sender is one group."""
    return labeled.groupBy("sender").agg(F.count(F.lit(1)).alias("n_messages"))


def equal_width_histogram(counts: DataFrame, value: str = "n_messages", buckets: int = 10) -> DataFrame:
    """Equal-width histogram of a count column, empty buckets included.

    Bounds run from the least value m to the greatest M in ``buckets``
    equal steps; a value falls in bucket ``min(floor((n-m)*buckets/(M-m)),
    buckets-1)`` (integer arithmetic, so the last bucket holds M). When
    m = M there is one bucket. No input rows give no output rows.

    The one-row min/max summary is joined by broadcast; it cannot grow.
    """
    stats = counts.agg(F.min(value).alias("lo"), F.max(value).alias("hi"), F.count(F.lit(1)).alias("n"))
    stats = stats.filter(F.col("n") > 0)
    b = int(buckets)
    bucket_of = F.expr(f"CASE WHEN hi = lo THEN 0 ELSE least(CAST((({value} - lo) * {b}) div (hi - lo) AS INT), {b - 1}) END")
    per_bucket = (counts.select(value).crossJoin(F.broadcast(stats))
                  .select(bucket_of.alias("bucket"))
                  .groupBy("bucket").agg(F.count(F.lit(1)).alias("n_users")))
    frame = stats.select("lo", "hi", F.explode(F.sequence(
        F.lit(0), F.when(F.col("hi") == F.col("lo"), F.lit(0)).otherwise(F.lit(b - 1)))).alias("bucket"))
    width = (F.col("hi") - F.col("lo")).cast("double")
    lower = F.when(F.col("hi") == F.col("lo"), F.col("lo").cast("double")).otherwise(
        F.col("lo") + F.col("bucket") * width / b)
    upper = F.when(F.col("hi") == F.col("lo"), F.col("hi").cast("double")).otherwise(
        F.col("lo") + (F.col("bucket") + 1) * width / b)
    return (frame.join(per_bucket, "bucket", "left")
            .select(F.col("bucket").cast("int").alias("bucket"), lower.alias("lower_bound"),
                    upper.alias("upper_bound"), F.coalesce("n_users", F.lit(0)).cast("bigint").alias("n_users"))
            .orderBy("bucket"))


def orphan_label_files(messages: DataFrame, label_files: DataFrame) -> DataFrame:
    """Label paths whose stem matches no message, with a likely moved-from path.

    ``moved_from`` is the smallest message path with the same file id in
    another folder (ids are unique per message, so each id has few paths).
    """
    orphans = label_stems(label_files).join(messages.select("message_key"), "message_key", "left_anti")
    with_id = orphans.select(F.col("label_path").alias("path"), "message_key",
                             F.regexp_extract("label_path", r"([^/]+)\.cats$", 1).alias("_id"))
    candidates = messages.select(F.regexp_extract("path", r"([^/]+)\.txt$", 1).alias("_id"),
                                 F.col("path").alias("_mpath"))
    joined = with_id.join(candidates, "_id", "left")
    return (joined.groupBy("path", "message_key").agg(F.min("_mpath").alias("moved_from")))


def label_coverage(messages: DataFrame, label_files: DataFrame) -> DataFrame:
    """One-row check of the label join (see ``labeled_volume_report``)."""
    labeled = labeled_messages(messages, label_files)
    per_sender = labeled_counts_per_sender(labeled)
    users = per_sender.agg(F.count(F.lit(1)).alias("n_users"),
                           F.coalesce(F.sum("n_messages"), F.lit(0)).cast("bigint").alias("n_labeled_messages"))
    total = messages.agg(F.count(F.lit(1)).alias("n_messages"))
    orphans = (label_stems(label_files).join(messages.select("message_key"), "message_key", "left_anti")
               .agg(F.count(F.lit(1)).alias("n_orphan_label_files")))
    return (users.crossJoin(total).crossJoin(orphans)
            .select((F.col("n_labeled_messages") == 0).alias("is_empty"), "n_users", "n_labeled_messages",
                    "n_messages", "n_orphan_label_files"))


def label_distribution(labels: DataFrame, label_codes: DataFrame) -> DataFrame:
    """Use of every legend entry: lines, files and mean frequency (zeros included)."""
    used = labels.groupBy("category", "subcategory").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("path").alias("n_files"),
        F.avg("frequency").alias("mean_frequency"))
    return (label_codes.select("category", "subcategory", "category_name", "description").distinct()
            .join(used, ["category", "subcategory"], "left")
            .select("category", "subcategory", "category_name", "description",
                    F.coalesce("n_lines", F.lit(0)).cast("bigint").alias("n_lines"),
                    F.coalesce("n_files", F.lit(0)).cast("bigint").alias("n_files"), "mean_frequency"))


def label_rollup(labels: DataFrame) -> DataFrame:
    """Line and message counts per label, per category, and in total."""
    return (labels.rollup("category", "subcategory")
            .agg(F.count(F.lit(1)).alias("n_lines"), F.count_distinct("message_key").alias("n_messages")))


def message_label_set(labels: DataFrame) -> DataFrame:
    """Distinct (message_key, category, subcategory) of valid lines."""
    return labels.select("message_key", "category", "subcategory").distinct()


def label_cooccurrence(labels: DataFrame) -> DataFrame:
    """Pairs of different label values found on the same message.

    A message carries at most one row per legend entry, so the pairs per
    message are bounded by the legend size, not by the data.
    """
    s = message_label_set(labels)
    a = s.select("message_key", F.col("category").alias("category_a"), F.col("subcategory").alias("subcategory_a"))
    b = s.select("message_key", F.col("category").alias("category_b"), F.col("subcategory").alias("subcategory_b"))
    first = F.struct("category_a", "subcategory_a") < F.struct("category_b", "subcategory_b")
    return (a.join(b, "message_key").filter(first)
            .groupBy("category_a", "subcategory_a", "category_b", "subcategory_b")
            .agg(F.count(F.lit(1)).alias("n_messages")))


def sender_label_profile(labeled: DataFrame, labels: DataFrame) -> DataFrame:
    """Labeled messages per (sender, label) and their share of the sender's labeled mail."""
    totals = labeled_counts_per_sender(labeled).select(F.col("sender").alias("_sender"), F.col("n_messages").alias("_total"))
    per_label = (labeled.select("message_key", "sender").join(message_label_set(labels), "message_key")
                 .groupBy("sender", "category", "subcategory").agg(F.count(F.lit(1)).alias("n_messages")))
    joined = per_label.join(totals, per_label["sender"].eqNullSafe(totals["_sender"]), "inner")
    return joined.select("sender", "category", "subcategory", "n_messages",
                         (F.col("n_messages") / F.col("_total")).alias("share"))


SUBJECT_STOP_WORDS = ["re", "fw", "fwd"]  # reply and forward markers, not words


def subject_terms_per_label(labeled_with_subject: DataFrame, labels: DataFrame, k: int = 10) -> DataFrame:
    """The k most frequent subject words per label value.

    Words are maximal runs of Unicode letters or digits, lower-cased, once
    per message. Counts are aggregated before ranking, and the ranking uses
    a row-number limit that Spark applies per task before the shuffle.
    """
    words = (labeled_with_subject.filter(F.col("subject").isNotNull())
             .select("message_key", F.explode(F.array_distinct(F.transform(
                 F.regexp_extract_all("subject", F.lit(r"[\p{L}\p{N}]+"), 0), F.lower))).alias("word"))
             .filter(~F.col("word").isin(*SUBJECT_STOP_WORDS)))
    counts = (words.join(message_label_set(labels), "message_key")
              .groupBy("category", "subcategory", "word").agg(F.count(F.lit(1)).alias("n_messages")))
    rank = F.row_number().over(Window.partitionBy("category", "subcategory")
                               .orderBy(F.desc("n_messages"), F.asc("word")))
    return (counts.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k)
            .select("category", "subcategory", "rank", "word", "n_messages"))


def sender_tone_timeline(messages: DataFrame, labels: DataFrame, category: int = 4) -> DataFrame:
    """Each sender's main tone in each month with such labels, and the one before.

    The main tone has the greatest sum of frequencies, ties to the smallest
    subcategory. Senders without a name are one group.
    """
    tones = (labels.filter(F.col("category") == category).groupBy("message_key", "subcategory")
             .agg(F.sum("frequency").alias("weight")).groupBy("message_key")
             .agg(F.collect_list(F.struct("subcategory", "weight")).alias("tones")))  # at most one for each legend entry
    monthly = (messages.filter("sent_at is not null").join(tones, "message_key")
               .select("sender", F.trunc("sent_at", "month").alias("month"), F.posexplode("tones").alias("at", "tone"))
               .groupBy("sender", "month", "tone.subcategory")
               .agg(F.sum("tone.weight").alias("weight"), F.count_if(F.col("at") == 0).alias("n"))
               .groupBy("sender", "month")
               .agg(F.sum("n").alias("n_messages"), F.min(F.struct(-F.col("weight"), "subcategory", "weight")).alias("main")))
    return monthly.select("sender", "month", "n_messages", F.col("main.subcategory").alias("main_tone"),
                          F.col("main.weight").alias("tone_weight"),
                          F.lag("main.subcategory").over(Window.partitionBy("sender").orderBy("month")).alias("previous_tone"))


# Reference statements (DuckDB SQL over label_files and label_codes) stating
# what the label jobs return; the tests compare the jobs with them.
CHECKED_LABEL_LINES_SQL = """
WITH current_version AS (
    SELECT path, arg_max(content, modified_at) AS content
    FROM label_files WHERE suffix(path, '.cats') GROUP BY path
), lines AS (
    SELECT v.path, CAST(l.line_no AS INTEGER) AS line_no, l.line_text
    FROM current_version v,
         unnest(string_split(replace(v.content, chr(13) || chr(10), chr(10)), chr(10)))
             WITH ORDINALITY AS l(line_text, line_no)
    WHERE trim(l.line_text, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
), parsed AS (
    SELECT path, line_no, line_text,
           regexp_full_match(line_text,
               '[ \\t]*[+-]?[0-9]+[ \\t]*,[ \\t]*[+-]?[0-9]+[ \\t]*,[ \\t]*[+-]?[0-9]+[ \\t]*') AS well_formed,
           TRY_CAST(trim(split_part(line_text, ',', 1), ' ' || chr(9)) AS BIGINT) AS c,
           TRY_CAST(trim(split_part(line_text, ',', 2), ' ' || chr(9)) AS BIGINT) AS s,
           TRY_CAST(trim(split_part(line_text, ',', 3), ' ' || chr(9)) AS BIGINT) AS f
    FROM lines
)
SELECT left(p.path, length(p.path) - 5) AS message_key, p.path, p.line_no, p.line_text,
       CAST(p.c AS INTEGER) AS category, CAST(p.s AS INTEGER) AS subcategory, CAST(p.f AS INTEGER) AS frequency,
       CASE WHEN NOT p.well_formed OR p.c IS NULL OR p.s IS NULL OR p.f IS NULL THEN 'format'
            WHEN k.category IS NULL OR p.f NOT BETWEEN 1 AND 4 THEN 'range' END AS problem
FROM parsed p
LEFT JOIN (SELECT DISTINCT category, subcategory FROM label_codes) k
       ON p.well_formed AND k.category = p.c AND k.subcategory = p.s
"""

INGEST_LABELS_SQL = f"""
SELECT message_key, path, line_no, category, subcategory, frequency
FROM ({CHECKED_LABEL_LINES_SQL}) WHERE problem IS NULL
"""

QUARANTINE_BAD_LABEL_LINES_SQL = f"""
SELECT path, line_no, line_text, problem
FROM ({CHECKED_LABEL_LINES_SQL}) WHERE problem IS NOT NULL
"""

LABEL_DISTRIBUTION_SQL = f"""
WITH used AS (
    SELECT category, subcategory, count(*) AS n_lines, count(DISTINCT path) AS n_files,
           avg(frequency) AS mean_frequency
    FROM ({INGEST_LABELS_SQL}) GROUP BY category, subcategory
)
SELECT c.category, c.subcategory, c.category_name, c.description,
       coalesce(u.n_lines, 0) AS n_lines, coalesce(u.n_files, 0) AS n_files, u.mean_frequency
FROM (SELECT DISTINCT category, subcategory, category_name, description FROM label_codes) c
LEFT JOIN used u USING (category, subcategory)
"""

LABEL_ROLLUP_SQL = f"""
SELECT category, subcategory, count(*) AS n_lines, count(DISTINCT message_key) AS n_messages
FROM ({INGEST_LABELS_SQL})
GROUP BY ROLLUP (category, subcategory)
"""

LABEL_COOCCURRENCE_SQL = f"""
WITH s AS (SELECT DISTINCT message_key, category, subcategory FROM ({INGEST_LABELS_SQL}))
SELECT a.category AS category_a, a.subcategory AS subcategory_a,
       b.category AS category_b, b.subcategory AS subcategory_b, count(*) AS n_messages
FROM s a JOIN s b ON a.message_key = b.message_key
 AND (a.category < b.category OR (a.category = b.category AND a.subcategory < b.subcategory))
GROUP BY ALL
"""


# Reference statement of ``orphan_label_files`` over the raw listing tables.
ORPHAN_LABEL_FILES_SQL = """
WITH message_paths AS (
    SELECT DISTINCT path, left(path, length(path) - 4) AS message_key,
           regexp_extract(path, '([^/]+)\\.txt$', 1) AS file_id
    FROM mail_files WHERE suffix(path, '.txt')
), label_paths AS (
    SELECT DISTINCT path, left(path, length(path) - 5) AS message_key,
           regexp_extract(path, '([^/]+)\\.cats$', 1) AS file_id
    FROM label_files WHERE suffix(path, '.cats')
)
SELECT l.path, l.message_key,
       (SELECT min(m.path) FROM message_paths m WHERE m.file_id = l.file_id) AS moved_from
FROM label_paths l
WHERE NOT EXISTS (SELECT 1 FROM message_paths m WHERE m.message_key = l.message_key)
"""
