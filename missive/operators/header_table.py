"""All headers of all messages by name, whether or not another job reads them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.functions import headers as H
from missive.operators.ingest import latest_by_path, message_files
from missive.sources.archive import folder_of


def message_headers(mail_files: DataFrame) -> DataFrame:
    """(path, headers): each message's headers as a map from the lower-cased
    name to all its values in file order, as written.

    Headers are parsed where the files are read; only they are shuffled to keep
    the newest listing of a path. Lines without a name are left out together
    with their continuations.
    """
    block = H.header_block(H.normalize_newlines(F.col("content")))
    lines = F.filter(F.split(block, "\n"), lambda line: line.contains(":"))
    pairs = F.transform(lines, lambda line: F.struct(
        F.lower(H.strip_space(F.substring_index(line, ":", 1))).alias("name"),
        H.strip_space(F.regexp_replace(line, r"^[^:]*:", "")).alias("value")))
    named = F.filter(pairs, lambda pair: pair["name"] != "")
    names = F.array_distinct(F.transform(F.col("pairs"), lambda pair: pair["name"]))
    values = F.transform(names, lambda name: F.transform(
        F.filter(F.col("pairs"), lambda pair: pair["name"] == name), lambda pair: pair["value"]))
    parsed = message_files(mail_files).select("path", "modified_at", named.alias("pairs"))
    return latest_by_path(parsed, ["path", "pairs"]).select("path", F.map_from_arrays(names, values).alias("headers"))


def headers_per_folder(headers: DataFrame) -> DataFrame:
    """Which headers the messages of each folder have, and how many have only
    empty values of one or several values."""
    each = headers.select(folder_of(F.col("path")).alias("folder"), F.explode("headers").alias("header", "values"))
    return each.groupBy("folder", "header").agg(
        F.count("*").alias("n_messages"), F.count_if(F.forall("values", lambda value: value == "")).alias("n_empty"),
        F.count_if(F.size("values") > 1).alias("n_repeated"))
