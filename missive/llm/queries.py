"""The operators of this package applied to a folder of tables.

Every function takes a session and the folder, reads whole tables and
returns the whole result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from missive.llm import language, quality_classifier, quality_rules
from missive.llm.conversations import maximal_conversations
from missive.llm.mixing import mix
from missive.llm.near_duplicates import near_duplicates
from missive.llm.packing import pack_documents
from missive.llm.repeats import remove_repeats
from missive.llm.sharding import text_bytes, write_shards
from missive.llm.simhash import edit_likeness, near_counts
from missive.llm.statistics import statistics
from missive.llm.token_ids import tokenizer_spec
from missive.llm.wavelet import read_documents, write_token_shards
from missive.session import checkpoint_root


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def new_path(spark: SparkSession, name: str) -> str:
    """A path for a table of this run in the shared checkpoint folder."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def written_statistics(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents' statistics, written once to be read by fit and score."""
    path = new_path(spark, "statistics")
    rows = statistics(docs)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as searchable token-id shards and list the
    documents found in the files: place, number of ids and checksum."""
    path = new_path(spark, "token-shards")
    write_token_shards(table(spark, folder, "documents"), path, tokenizer_spec())
    return read_documents(spark, path)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into training sequences of 4096 tokens."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_spec())


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 50 bytes or more
    that an earlier document has."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs, new_path(spark, "repeats")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share three quarters of their shingles."""
    return near_duplicates(table(spark, folder, "documents"), new_path(spark, "near-duplicates"))


def quality_rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts and whether the quality rules keep it."""
    found = written_statistics(spark, table(spark, folder, "documents"))
    return quality_rules.apply_rules(found, table(spark, folder, "labels"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's quality score, learnt from four fifths of the labels."""
    found = written_statistics(spark, table(spark, folder, "documents"))
    scored = quality_classifier.score(found, quality_classifier.fit(found, table(spark, folder, "labels")))
    held_out = F.coalesce(quality_classifier.fold("doc_id", 5) == 0, F.lit(False))
    predicted = (F.col("score") >= quality_classifier.THRESHOLD).cast("int")
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    return mix(table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def fingerprint_likeness(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, how they respond to an edit, and for every
    fiftieth doc_id how many other documents have nearly the same one."""
    path = new_path(spark, "fingerprints")
    found = edit_likeness(table(spark, folder, "documents"))
    found.write.parquet(path)
    rows = spark.read.schema(found.schema).parquet(path)
    return near_counts(rows, F.coalesce(F.col("doc_id") % 50 == 0, F.lit(False))).drop("low", "high")


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The conversations worth keeping, each as one training text."""
    return maximal_conversations(table(spark, folder, "conversations"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learnt from three quarters of the documents."""
    docs = table(spark, folder, "documents")
    found = language.identify(docs, language.learn(docs, language.vocabulary()))
    held_out = F.coalesce(quality_classifier.fold("doc_id", 4) == 2, F.lit(False))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def corpus_shards(spark: SparkSession, folder: str, shards: int = 40) -> DataFrame:
    """Write all documents as shards of nearly equal size and list what lies where."""
    written = write_shards(table(spark, folder, "documents"), new_path(spark, "shards"), shards)
    return written.select("doc_id", text_bytes(F.col("text")).alias("size"),
                          F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("text_crc32"), F.lit("bytes").alias("law"),
                          "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
