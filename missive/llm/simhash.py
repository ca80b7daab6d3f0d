"""Document fingerprints whose distance tells how much two texts differ.

A SimHash fingerprint has 128 bits. Each word together with the one before it
votes on every bit with its hash, weighted by the word's length, and the
majority decides. Texts that share most of their wording differ in few bits;
unrelated ones differ in about half.

Votes are summed two bits to a number: the lower and the upper 32 bits of a
sum count the votes of one bit each. All work is done by built-in functions.

A null or empty text has no votes; all its bits are 0. Rows that share a
doc_id are fingerprinted each. An empty table gives an empty result.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
PAIR = (1 << 32) + 1
RADIUS = 3


def with_fingerprints(texts: DataFrame, keys: list[str], text: str = "text") -> DataFrame:
    """``keys`` of each row of ``texts`` with its text's fingerprint as two
    numbers, ``low`` and ``high``. The keys must tell the rows apart."""
    words = F.split(F.coalesce(text, F.lit("")), SPACES)
    terms = F.zip_with(words, F.concat(F.array(F.lit("")), words), lambda word, before: F.struct(
        F.xxhash64(before, word).alias("low"), F.xxhash64(word, before, F.lit(1)).alias("high"),
        F.coalesce(F.length(word), F.lit(0)).cast("long").alias("weight")))
    votes = texts.select(*keys, F.inline(terms))
    sums = [F.sum(F.shiftrightunsigned(half, i).bitwiseAND(F.lit(PAIR)) * F.col("weight")).alias(f"{half}_{i}")
            for half in ("low", "high") for i in range(32)]
    return (votes.groupBy(*keys).agg(F.sum("weight").alias("weight"), *sums)
            .select(*keys, *(_majority([F.col(f"{half}_{i}") for i in range(32)]).alias(half) for half in ("low", "high"))))


def _majority(sums: list[Column]) -> Column:
    bits = []
    for i, both in enumerate(sums):
        for votes, place in ((both.bitwiseAND(F.lit((1 << 32) - 1)), i), (F.shiftrightunsigned(both, 32), i + 32)):
            bits.append(F.when(2 * votes > F.col("weight"), F.shiftleft(F.lit(1).cast("long"), place)).otherwise(F.lit(0).cast("long")))
    return F.aggregate(F.array(*bits), F.lit(0).cast("long"), lambda a, b: a.bitwiseOR(b))


def distance(low_a: str, high_a: str, low_b: str, high_b: str) -> Column:
    """In how many bits two fingerprints differ."""
    return F.bit_count(F.col(low_a).bitwiseXOR(F.col(low_b))) + F.bit_count(F.col(high_a).bitwiseXOR(F.col(high_b)))


def as_text(low: str, high: str) -> Column:
    return F.concat(*(F.lpad(F.lower(F.hex(half)), 16, "0") for half in (high, low)))


def near_fingerprints(queries: DataFrame, fingerprints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All ``fingerprints`` (low, high) within ``radius`` bits of a query.

    The bits are cut into ``radius`` + 2 blocks, of which two fingerprints
    within the radius share at least two. There is a table for every pair of
    blocks, in which such fingerprints meet. Equal fingerprints are one.
    Returns (query_low, query_high, low, high, bits).
    """
    blocks = radius + 2
    edges = [128 * i // blocks for i in range(blocks + 1)]

    def block(i: int) -> Column:
        parts = []
        for half, start in (("low", 0), ("high", 64)):
            a, b = max(edges[i], start) - start, min(edges[i + 1], start + 64) - start
            if a < b:
                parts.append(F.shiftrightunsigned(half, a).bitwiseAND(F.lit((1 << (b - a)) - 1 if b - a < 64 else -1)))
        return F.xxhash64(*parts)

    def tabled(df: DataFrame) -> DataFrame:
        keys = [F.struct(F.lit(k).alias("table"), F.xxhash64(block(i), block(j)).alias("key"))
                for k, (i, j) in enumerate(combinations(range(blocks), 2))]
        return df.select("low", "high").distinct().select("low", "high", F.inline(F.array(*keys)))

    asked = tabled(queries).withColumnsRenamed({"low": "query_low", "high": "query_high"})
    return (asked.join(tabled(fingerprints), ["table", "key"])
            .withColumn("bits", distance("query_low", "query_high", "low", "high")).filter(F.col("bits") <= radius)
            .select("query_low", "query_high", "low", "high", "bits").distinct())


def near_counts(rows: DataFrame, asked: Column, radius: int = RADIUS) -> DataFrame:
    """``rows`` (low, high and others) with ``n_near``: for the rows that are
    ``asked``, how many other rows are within ``radius`` bits; null for others.

    Three of 128 bits differ between texts that are the same but for a few words;
    at a shingle similarity of 0.75 it is some 14 to 22, which takes more tables.
    """
    queries = rows.filter(asked).select("low", "high").distinct()
    held = rows.groupBy("low", "high").agg(F.count("*").alias("held"))
    near = (near_fingerprints(queries, held, radius).join(held, ["low", "high"]).groupBy("query_low", "query_high")
            .agg((F.sum("held") - 1).alias("n_near")))
    at_query = (F.col("low") == F.col("query_low")) & (F.col("high") == F.col("query_high")) & asked
    return rows.join(near, at_query, "left").drop("query_low", "query_high")


def with_next_text(docs: DataFrame) -> DataFrame:
    """``docs`` (doc_id, text) in descending order of doc_id, each with the
    text of the next one; after the last comes the first.

    Rows are dealt into ranges of ids. The first row of each range is also
    dealt to the range before it (``borrowed``), where it is the last one's
    next. Returns (part, place, borrowed, doc_id, text, next_text).
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    cuts = sorted(set(docs.approxQuantile("doc_id", [i / parts for i in range(1, parts)], 0.2 / parts))) or [0.0]
    above = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut > F.col("doc_id")))
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"), F.coalesce(F.when(F.col("doc_id").isNotNull(), above), F.lit(len(cuts) + 1)).alias("part"))
    # At most one row for each range.
    heads = docs.groupBy("part").agg(F.max(F.struct("doc_id", "text_key")).alias("head"))
    last = F.max("part").over(Window.partitionBy())
    heads = heads.select("head.*", F.coalesce(F.lag("part").over(Window.orderBy("part")), last).alias("to"))
    same = F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.col("d.text_key") == F.col("h.text_key"))
    borrowed = (docs.alias("d").join(F.broadcast(heads.alias("h")), same)
                .select("d.doc_id", "d.text", "d.text_key", F.col("to").alias("part")).dropDuplicates(["part"]))
    order = Window.partitionBy("part").orderBy("borrowed", F.col("doc_id").desc_nulls_last(), F.desc("text_key"))
    return (docs.withColumn("borrowed", F.lit(False)).unionByName(borrowed.withColumn("borrowed", F.lit(True)))
            .select("part", F.row_number().over(order).alias("place"), "borrowed", "doc_id", "text",
                    F.lead("text").over(order).alias("next_text")))


def edit_likeness(docs: DataFrame) -> DataFrame:
    """How near each fingerprint is to that of an edited text and of the next
    document. The edit replaces the last half of the text by the beginning of
    the next document's. ``low`` and ``high`` are the fingerprint as numbers."""
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half), F.substring(F.col("next_text"), F.lit(1), half))
    texts = with_next_text(docs).select(
        "part", "place", "borrowed", "doc_id", F.length("text").cast("long").alias("n_chars"), "text",
        F.when(~F.col("borrowed"), edited).alias("edited"))
    both = texts.select("part", "place", "borrowed", "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
                        F.posexplode(F.array("text", "edited")).alias("is_edited", "text"))
    keys = ["part", "place", "borrowed", "doc_id", "n_chars", "edited_sha256"]
    found = with_fingerprints(both, [*keys, "is_edited"])
    of = lambda half, which: F.max(F.when(F.col("is_edited") == which, F.col(half)))
    rows = found.groupBy(*keys).agg(of("low", 0).alias("low"), of("high", 0).alias("high"),
                                    of("low", 1).alias("edited_low"), of("high", 1).alias("edited_high"))
    order = Window.partitionBy("part").orderBy("place")
    likeness = lambda a, b: 1 - distance("low", "high", a, b) / 128
    return (rows.withColumn("next_low", F.lead("low").over(order)).withColumn("next_high", F.lead("high").over(order))
            .filter("not borrowed")
            .select("doc_id", "n_chars", "edited_sha256", as_text("low", "high").alias("fingerprint"),
                    as_text("edited_low", "edited_high").alias("edited_fingerprint"),
                    likeness("edited_low", "edited_high").alias("near_edited"), likeness("next_low", "next_high").alias("near_next"),
                    "low", "high"))
