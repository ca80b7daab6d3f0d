"""Keyword search over all mail, ranked by BM25."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from missive.functions.headers import body_text, normalize_newlines
from missive.operators.ingest import latest_by_path, message_files, parse_messages

SATURATION, LENGTH_SHARE = 1.2, 0.75


def words_of(text: Column) -> Column:
    """Runs of letters or digits, lower-cased."""
    return F.transform(F.regexp_extract_all(text, F.lit(r"[\p{L}\p{N}]+"), 0), F.lower)


def query_words(queries: DataFrame, text: str) -> DataFrame:
    """``queries`` with one row for each distinct word of the column ``text``."""
    return queries.withColumn("word", F.explode(F.array_distinct(words_of(F.col(text))))).drop(text)


def index_messages(mail_files: DataFrame, words: list[str]) -> DataFrame:
    """(path, length, hits): each message's number of words, and those of
    ``words`` that its subject and body hold, repeats included.

    Texts are searched where they are read, so no body is shuffled.
    """
    files = message_files(mail_files).select("path", "content", "modified_at")
    body = body_text(normalize_newlines(F.col("content")))
    found = (parse_messages(files, keep=("modified_at", "content"))
             .select("path", "modified_at", words_of(F.concat_ws("\n", "subject", body)).alias("words"))
             .select("path", "modified_at", F.size("words").alias("length"), F.filter("words", lambda w: w.isin(words)).alias("hits")))
    return latest_by_path(found, ["path", "length", "hits"])


def best_matches(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` messages of ``index`` that match each query best.

    ``queries`` has a row for each word of a query, and the columns beside
    ``word`` name the query. It is read by every task, so it must stay small,
    as typed queries are. Messages are scored where they are read, a batch at
    a time, and only the best ``k`` of a batch go on to be ranked.
    """
    names = [c for c in queries.columns if c != "word"]
    totals = index.agg(F.count("*").alias("n_all"), F.avg("length").alias("mean_length"))
    holding = index.select(F.explode(F.array_distinct("hits")).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    rarity = F.log(1 + (F.col("n_all") - F.col("n") + 0.5) / (F.col("n") + 0.5))
    weighted = (queries.join(holding, "word").crossJoin(totals)
                .select(*names, "word", "mean_length", rarity.alias("rarity")).collect())
    words = sorted({r.word for r in weighted})
    asked = {name: number for number, name in enumerate(dict.fromkeys(tuple(r[c] for c in names) for r in weighted))}
    weights = np.zeros((len(asked), len(words)))  # of each query's words; others stay 0
    for r in weighted:
        weights[asked[tuple(r[c] for c in names)], words.index(r.word)] += r.rarity
    mean_length = weighted[0].mean_length if weighted else 1.0

    def best_of_each(batches):
        for batch in batches:
            paths, hits = batch.column("path"), batch.column("hits")
            word = pc.index_in(hits.flatten(), value_set=pa.array(words, hits.type.value_type)).fill_null(-1).to_numpy()
            row = pc.list_parent_indices(hits).to_numpy()
            held, f = np.unique((row * len(words) + word)[word >= 0], return_counts=True)
            row, word = np.divmod(held, max(len(words), 1))
            share = 1 - LENGTH_SHARE + LENGTH_SHARE * batch.column("length").to_numpy()[row] / mean_length
            for number, weight in enumerate(weights):
                score = np.bincount(row, weight[word] * (SATURATION + 1) * f / (f + SATURATION * share), len(batch))
                matching = np.flatnonzero(score)
                scored = pa.RecordBatch.from_pydict({"_query": np.full(len(matching), number, np.int32),
                                                     "path": paths.take(pa.array(matching)),
                                                     "score": np.round(score[matching], 6)})
                yield scored.take(pc.select_k_unstable(scored, k, [("score", "descending"), ("path", "ascending")]))

    named = index.sparkSession.createDataFrame(
        [(*name, number) for name, number in asked.items()],
        T.StructType([queries.schema[c] for c in names] + [T.StructField("_query", T.IntegerType())]))
    scored = (index.select("path", "length", "hits").mapInArrow(best_of_each, "_query int, path string, score double")
              .join(F.broadcast(named), "_query"))
    best = Window.partitionBy(*names).orderBy(F.desc("score"), "path")
    return (scored.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
            .select(*names, "rank", "path", "score"))
