"""Near-duplicate message bodies with MinHash locality-sensitive hashing.

A body is the text after the header block, lower-cased and split into
words on white space. Its shingles are the runs of 5 consecutive words (a
body under 5 words is one shingle of all its words), and two bodies are
similar by the Jaccard index of their shingle sets.

Plan, in built-in expressions and joins except one vectorised step:

1. Shingles are hashed to 64-bit values inside each row.
2. Bodies with exactly the same shingle set are grouped by a digest, so
   exact copies are compared once, whatever their number.
3. For each distinct set, ``BANDS * ROWS`` MinHash values are computed
   (a vectorised pandas function over Arrow batches: numpy evaluates all
   hash functions on a set at once) and cut into bands; sets sharing a
   band value become candidates (an equi-join on (band, value)).
4. Every candidate gets its exact Jaccard index; pairs at or above the
   threshold are kept and expanded back to message paths, and copies of
   the same set are reported with similarity 1.

Distinct sets, their bands and the candidates are written once and carry a
number in place of the digest, so that no join computes or moves them again.

With 20 bands of 6 rows a pair at similarity 0.8 becomes a candidate with
probability above 0.99, and one at 0.3 with probability about 0.015.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from missive.functions.headers import body_text, normalize_newlines
from missive.session import scratch_dir, stored

SHINGLE_WORDS = 5
BANDS = 20
ROWS = 6


def _hash_parameters(n: int, seed: int = 20020701):
    rng = np.random.default_rng(seed)
    salts = rng.integers(0, 2**63, size=n, dtype=np.uint64)
    mults = rng.integers(0, 2**63, size=n, dtype=np.uint64) | np.uint64(1)
    return salts, mults


_SALTS, _MULTS = _hash_parameters(BANDS * ROWS)


@F.pandas_udf(ArrayType(LongType()))
def minhash_signature(shingles: pd.Series) -> pd.Series:
    """MinHash signature of each set: for every hash h(x) = (x xor salt) * mult
    (mod 2^64, an odd multiplier), the smallest value over the set."""
    def one(values):
        x = np.asarray(values, dtype=np.int64).view(np.uint64)
        if x.size == 0:
            return np.zeros(len(_SALTS), dtype=np.int64)
        hashed = (x[:, None] ^ _SALTS[None, :]) * _MULTS[None, :]
        return hashed.min(axis=0).view(np.int64)
    return shingles.apply(one)


def shingle_sets(listing: DataFrame, k: int = SHINGLE_WORDS) -> DataFrame:
    """(path, shingles): distinct 64-bit hashes of each body's k-word shingles."""
    words = F.filter(F.split(F.lower(body_text(normalize_newlines(F.col("content")))), r"\s+"),
                     lambda w: w != "")
    with_words = listing.select("path", words.alias("w"))
    n = F.size("w")
    starts = F.sequence(F.lit(1), F.greatest(n - k + 1, F.lit(1)))
    shingles = F.transform(starts, lambda i: F.xxhash64(F.array_join(F.slice("w", i, k), " ")))
    return with_words.select("path", F.array_sort(F.array_distinct(shingles)).alias("shingles"))


def near_duplicate_messages(listing: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs of distinct message paths whose bodies have Jaccard similarity >= threshold."""
    path = scratch_dir(listing.sparkSession, "near_duplicate_messages")
    sets = shingle_sets(listing).withColumn("digest", F.unhex(F.sha2(F.concat_ws(",", "shingles"), 256))).persist()
    distinct_sets = stored(sets.groupBy("digest").agg(F.first("shingles").alias("shingles"))
                           .withColumn("id", F.monotonically_increasing_id()), f"{path}/sets")
    bands = stored(distinct_sets.select("id", minhash_signature("shingles").alias("mh")).select("id", F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(BANDS - 1)),
        lambda b: F.xxhash64(b, F.slice("mh", b * ROWS + 1, ROWS)))).alias("band")), f"{path}/bands")
    a, b = (bands.select(F.col("id").alias(name), "band") for name in ("ia", "ib"))
    candidates = stored(a.join(b, "band").filter("ia < ib").select("ia", "ib").distinct(), f"{path}/candidates")
    sa, sb = (distinct_sets.select(F.col("id").alias(f"i{x}"), F.col("digest").alias(f"d{x}"), F.col("shingles").alias(f"s{x}")) for x in "ab")
    inter = F.size(F.array_intersect("sa", "sb"))
    jaccard = inter / (F.size("sa") + F.size("sb") - inter)
    similar = (candidates.join(sa, "ia").join(sb, "ib")
               .select("da", "db", jaccard.alias("similarity"))
               .filter(F.col("similarity") >= threshold))
    pa = sets.select(F.col("digest").alias("da"), F.col("path").alias("pa"))
    pb = sets.select(F.col("digest").alias("db"), F.col("path").alias("pb"))
    across = similar.join(pa, "da").join(pb, "db").select(
        F.least("pa", "pb").alias("path_a"), F.greatest("pa", "pb").alias("path_b"), "similarity")
    copies = (pa.join(pb, pa["da"] == pb["db"]).filter(F.col("pa") < F.col("pb"))
              .select(F.col("pa").alias("path_a"), F.col("pb").alias("path_b"), F.lit(1.0).alias("similarity")))
    return across.unionByName(copies)
