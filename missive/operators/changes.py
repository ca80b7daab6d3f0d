"""What changed between two states of an archive."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.operators.graph import join_few


def archive_changes(older: DataFrame, newer: DataFrame) -> DataFrame:
    """Each path of two listings (path, content) with what became of it.

    A path in both is ``unchanged`` or ``changed``. One in a single state is
    ``moved`` if a path found only in the other has the same content; the
    smallest such path is ``other_path``. Otherwise it is ``removed`` or
    ``added``. Contents are compared by SHA-256 digests, taken where the files
    are read, so no text is shuffled. A content that very many files share has
    one row of candidates, copied for the tasks over which its files are dealt.
    """
    digest = F.sha2(F.coalesce("content", F.lit("")), 256)
    before, after = (files.select("path", digest.alias(name)) for files, name in ((older, "before"), (newer, "after")))
    both = before.join(after, "path", "full").select(
        "path", F.coalesce("before", "after").alias("digest"), F.col("before").isNotNull().alias("was"),
        F.col("after").isNotNull().alias("is"), (F.col("before") == F.col("after")).alias("same"))
    single = both.filter("not (was and is)")
    homes = single.groupBy("digest").agg(F.min(F.when(F.col("was"), F.col("path"))).alias("_from"),
                                         F.min(F.when(F.col("is"), F.col("path"))).alias("_to"))
    placed = join_few(single, homes, "digest", by="path").withColumn("other_path", F.when(F.col("was"), F.col("_to")).otherwise(F.col("_from")))
    status = (F.when(F.col("other_path").isNotNull(), "moved").when(F.col("was"), "removed").otherwise("added"))
    kept = both.filter("was and is").select("path", F.when(F.col("same"), "unchanged").otherwise("changed").alias("status"),
                                            F.lit(None).cast("string").alias("other_path"))
    return kept.unionByName(placed.select("path", status.alias("status"), "other_path"))
