"""Reading the mail archive.

An archive is a listing of files: one row per file seen by a crawler, with
the file's path, full text, byte size and modification time. Message files
end in ``.txt`` and label files in ``.cats``; the path without its suffix
(the *stem*, folder included) links a message to its labels.

Two ways in:

* ``read_mail_files`` / ``read_label_files`` read a listing that was
  already collected into a Parquet table.
* ``read_corpus`` reads raw files from storage, one row per file, so a folder
  tree of ``<root>/<folder>/<id>.txt`` files can be used directly.

Listings are dirty: the same path may be listed more than once. Jobs that
need one row per path call ``latest_listing`` (or ingest, which dedupes
after parsing so that only small parsed rows are shuffled).
"""

from __future__ import annotations

import os

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from missive.session import hadoop_path

LISTING_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("content", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified_at", T.TimestampType()),
])

MESSAGE_SUFFIX = ".txt"
LABEL_SUFFIX = ".cats"
BATCH_BYTES = 16 << 20  # about as much text is handed to Spark at once


def table_path(table_dir: str, name: str) -> str:
    return f"{table_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, table_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<table_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(table_dir, name))


def read_mail_files(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "mail_files")


def read_label_files(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "label_files")


def read_label_codes(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "label_codes")


def read_corpus(spark: SparkSession, glob: str) -> DataFrame:
    """Read raw files matching ``glob`` as a listing, one row per file.

    Each file becomes one row with its whole text, like the listing tables.
    Spark's file metadata supplies the path, size and modification time.
    The text reader skips files without a byte; they are added with an empty
    text, since an empty label file still labels its message.
    """
    raw = spark.read.text(glob, wholetext=True)
    files, at = hadoop_path(spark, glob)
    empty = [(f.getPath().toUri().toString(), "", 0, f.getModificationTime())
             for f in files.globStatus(at) or [] if f.isFile() and f.getLen() == 0]
    rows = spark.createDataFrame(empty, "path string, content string, size_bytes bigint, modified bigint")
    return raw.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("value").alias("content"),
        F.col("_metadata.file_size").cast("bigint").alias("size_bytes"),
        F.col("_metadata.file_modification_time").alias("modified_at"),
    ).unionByName(rows.select("path", "content", "size_bytes", F.timestamp_millis("modified").alias("modified_at")))


def read_shared_folders(spark: SparkSession, root: str) -> DataFrame:
    """(path, content) of each message and label file in the folders below
    ``root``, a folder on a disk that all executors share.

    Archives hold millions of small files. Each folder is listed by a task and the
    files are dealt over tasks by name, so no list of them passes the driver.
    """
    folders = [entry.path for entry in os.scandir(root) if entry.is_dir()]

    def names(folder):
        with os.scandir(folder) as entries:
            for entry in entries:
                if entry.name.endswith((MESSAGE_SUFFIX, LABEL_SUFFIX)) and entry.is_file():
                    yield (entry.path,)

    def contents(batches):
        for batch in batches:
            paths, texts, held = [], [], 0
            for path in batch.column(0).to_pylist():
                with open(path, "rb") as file:
                    texts.append(file.read())
                paths.append(path)
                held += len(texts[-1])
                if held > BATCH_BYTES:
                    yield pa.RecordBatch.from_pydict({"path": paths, "content": pa.array(texts, pa.binary())})
                    paths, texts, held = [], [], 0
            if paths:
                yield pa.RecordBatch.from_pydict({"path": paths, "content": pa.array(texts, pa.binary())})

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    listed = spark.sparkContext.parallelize(folders, max(len(folders), 1)).flatMap(names)
    files = spark.createDataFrame(listed, "path string").repartition(tasks, "path")
    return files.mapInArrow(contents, "path string, content binary").withColumn("content", F.col("content").cast("string"))


def read_archive(spark: SparkSession, root: str) -> DataFrame:
    """(path, kind, content, size_bytes) of each message and label file in the
    folders below ``<root>/archive``; paths start there, wherever the root is."""
    store, at = hadoop_path(spark, f"{root.rstrip('/')}/archive")
    if store.getUri().getScheme() == "file":
        files = read_shared_folders(spark, at.toUri().getPath())
    else:
        files = read_corpus(spark, f"{at}/*/*{{{MESSAGE_SUFFIX},{LABEL_SUFFIX}}}")
    path = F.regexp_extract("path", r"[^/]+/[^/]+/[^/]+$", 0)
    return files.select(path.alias("path"), file_kind(path).alias("kind"), "content",
                        F.octet_length("content").cast("bigint").alias("size_bytes"))


def strip_suffix(path: Column, suffix: str) -> Column:
    """Remove one trailing ``suffix`` from ``path``, nothing else."""
    return F.regexp_replace(path, _escape(suffix) + "$", "")


def _escape(text: str) -> str:
    return "".join("\\" + ch if not ch.isalnum() else ch for ch in text)


def file_kind(path: Column) -> Column:
    return (F.when(path.endswith(MESSAGE_SUFFIX), F.lit("message"))
            .when(path.endswith(LABEL_SUFFIX), F.lit("labels")))


def stem(path: Column) -> Column:
    """The message key of a message or label file: its path minus the suffix."""
    return (F.when(path.endswith(MESSAGE_SUFFIX), strip_suffix(path, MESSAGE_SUFFIX))
            .when(path.endswith(LABEL_SUFFIX), strip_suffix(path, LABEL_SUFFIX))
            .otherwise(path))


def folder_of(path: Column) -> Column:
    """The archive folder: the name of the directory holding the file."""
    return F.regexp_extract(path, r"([^/]+)/[^/]+$", 1)


def file_id_of(path: Column) -> Column:
    """The file name without its suffix (the message id for archive files)."""
    return F.regexp_extract(path, r"([^/]+?)(\.[^./]*)?$", 1)


def latest_listing(files: DataFrame) -> DataFrame:
    """One row per path: the listing with the latest ``modified_at``.

    ``n_listings`` counts every row of the path, exact repeats included.
    Rows equal in (path, modified_at) are copies, so the pick is unique.
    """
    latest = F.max_by(F.struct("content", "size_bytes", "modified_at"), F.col("modified_at"))
    return (files.groupBy("path")
            .agg(latest.alias("v"), F.count(F.lit(1)).alias("n_listings"))
            .select("path", "v.content", "v.size_bytes", "v.modified_at", "n_listings"))


def current_files(mail_files: DataFrame, label_files: DataFrame) -> DataFrame:
    """The archive as one row per distinct path, with its current content."""
    listing = mail_files.select(*LISTING_SCHEMA.names).unionByName(
        label_files.select(*LISTING_SCHEMA.names))
    return (latest_listing(listing)
            .select("path", file_kind(F.col("path")).alias("kind"), "content",
                    "size_bytes", "modified_at", "n_listings"))


def message_keys(mail_files: DataFrame, label_files: DataFrame) -> DataFrame:
    """Every distinct message or label path with the stem that links them."""
    paths = (mail_files.select("path").filter(F.col("path").endswith(MESSAGE_SUFFIX))
             .unionByName(label_files.select("path").filter(F.col("path").endswith(LABEL_SUFFIX)))
             .distinct())
    return paths.select("path", file_kind(F.col("path")).alias("kind"),
                        stem(F.col("path")).alias("message_key"))


# Reference statements (DuckDB SQL over the listing tables) stating what
# ``current_files`` and ``message_keys`` return; the tests compare with them.
CURRENT_FILES_SQL = """
WITH listing AS (
    SELECT path, content, size_bytes, modified_at FROM mail_files
    UNION ALL
    SELECT path, content, size_bytes, modified_at FROM label_files
)
SELECT path,
       CASE WHEN suffix(path, '.txt') THEN 'message' WHEN suffix(path, '.cats') THEN 'labels' END AS kind,
       arg_max(content, modified_at) AS content,
       arg_max(size_bytes, modified_at) AS size_bytes,
       max(modified_at) AS modified_at,
       count(*) AS n_listings
FROM listing
GROUP BY path
"""

MESSAGE_KEYS_SQL = """
SELECT DISTINCT path, 'message' AS kind, left(path, length(path) - 4) AS message_key
FROM mail_files WHERE suffix(path, '.txt')
UNION
SELECT DISTINCT path, 'labels' AS kind, left(path, length(path) - 5) AS message_key
FROM label_files WHERE suffix(path, '.cats')
"""
