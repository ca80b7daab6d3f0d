"""An archive's derived tables, built once and shared by all jobs.

Parsing message files is the expensive step of every analysis, so the
parsed tables are written once to Parquet (under the session's checkpoint
folder) and later jobs read them: ``messages`` (one row per message),
``edges`` (one row per message and recipient) and ``pairs`` (reply pairs).
Written tables also cut lineage, so a lost executor never re-parses the
archive.

``Archive.open(spark, table_dir)`` returns the same object for the same
input folder within a session, so a series of jobs parses each file once.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from missive.operators.edges import message_edges
from missive.operators.ingest import ingest_messages, quarantine_bad_messages
from missive.operators.labels import ingest_labels
from missive.operators.responses import reply_pairs
from missive.session import hadoop_path, scratch_dir
from missive.sources.archive import (read_label_codes, read_label_files, read_mail_files, table_path)

_OPEN: dict[tuple, "Archive"] = {}
_LOCK = threading.RLock()


def _fingerprint(spark: SparkSession, table_dir: str) -> tuple:
    """Size and time of every file of the tables; new data, new fingerprint."""
    found = []
    for name in ("mail_files", "label_files", "label_codes"):
        files, at = hadoop_path(spark, table_path(table_dir, name))
        if files.exists(at):
            found += [(str(f.getPath()), f.getLen(), f.getModificationTime()) for f in files.listStatus(at)]
    return tuple(found)


class Archive:
    """Lazily materialized tables of one archive folder."""

    def __init__(self, spark: SparkSession, table_dir: str):
        self.spark = spark
        self.table_dir = table_dir
        self._tables: dict[str, str] = {}
        self._work = None

    @classmethod
    def open(cls, spark: SparkSession, table_dir: str) -> "Archive":
        key = (spark.sparkContext.applicationId, table_dir, _fingerprint(spark, table_dir))
        with _LOCK:
            if key not in _OPEN:
                _OPEN[key] = cls(spark, table_dir)
            return _OPEN[key]

    # raw listings -------------------------------------------------------
    def mail_files(self) -> DataFrame:
        return read_mail_files(self.spark, self.table_dir)

    def label_files(self) -> DataFrame:
        return read_label_files(self.spark, self.table_dir)

    def label_codes(self) -> DataFrame:
        return read_label_codes(self.spark, self.table_dir)

    def work(self) -> str:
        """The folder of this archive's tables, one for the session."""
        with _LOCK:
            if self._work is None:
                self._work = scratch_dir(self.spark, "archive")
            return self._work

    # derived tables -----------------------------------------------------
    def _materialize(self, name: str, build) -> DataFrame:
        with _LOCK:
            if name not in self._tables:
                path = f"{self.work()}/{name}"
                build().write.mode("overwrite").option("compression", "zstd").parquet(path)
                self._tables[name] = path
        return self.spark.read.parquet(self._tables[name])

    def messages(self) -> DataFrame:
        return self._materialize("messages", lambda: ingest_messages(self.mail_files()))

    def quarantine(self) -> DataFrame:
        return self._materialize("quarantine", lambda: quarantine_bad_messages(self.messages()))

    def edges(self) -> DataFrame:
        return self._materialize("edges", lambda: message_edges(self.messages()))

    def pairs(self) -> DataFrame:
        return self._materialize("pairs", lambda: reply_pairs(self.edges()))

    def labels(self) -> DataFrame:
        return self._materialize("labels", lambda: ingest_labels(self.label_files(), self.label_codes()))
