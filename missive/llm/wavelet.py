"""Token-id files that can be searched: one wavelet matrix for each shard.

``write_token_shards`` encodes a corpus in ascending order of doc_id and
writes one compressed Parquet file for each shard. A file holds the shard's
ids as succinct bit-planes with counts of ones, so ``WaveletMatrix`` reads a
token at any place, counts an id in any range and finds its occurrences
without unpacking the rest. ``read_documents`` gives each document's place
and checksum from the files alone.

Rows without a doc_id come first; rows that share one are ordered by a hash
of their texts. A null text is an empty document, which still has its end id.
An empty table gives no shards and no documents.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from missive.llm.text import pieces
from missive.llm.token_ids import encoder

SHARD_TOKENS = 4 << 20
BLOCK_BYTES = 64

SHARDS = ("part int, place int, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
          "planes array<struct<zeros: long, bits: binary, ones: binary>>")
DOCUMENTS = "part int, place int, doc_id long, before long, n_tokens long, ids_crc32 long"
_SHARDS_ARROW = pa.schema([
    ("part", pa.int32()), ("place", pa.int32()), ("n_tokens", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("doc_tokens", pa.list_(pa.int64())),
    ("planes", pa.list_(pa.struct([("zeros", pa.int64()), ("bits", pa.binary()), ("ones", pa.binary())])))])


class WaveletMatrix:
    """Bit-planes of a sequence of ids, highest bit first.

    Each plane orders the ids by the bits above it: zeros before ones, else
    as before. ``ones`` counts the set bits before each block of 64 bytes.
    """

    def __init__(self, n: int, planes: list[dict]):
        self.n = n
        self.zeros = [p["zeros"] for p in planes]
        self.bits = [np.frombuffer(p["bits"], np.uint8) for p in planes]
        self.ones = [np.frombuffer(p["ones"], np.uint32) for p in planes]

    @staticmethod
    def planes(ids: np.ndarray) -> list[dict]:
        ids = ids.astype(np.uint16 if len(ids) == 0 or ids.max() < 65536 else np.uint32)
        planes = []
        for level in reversed(range(ids.dtype.itemsize * 8)):
            bit = (ids >> ids.dtype.type(level)) & ids.dtype.type(1) == 1
            bits = np.packbits(bit)
            counts = np.add.reduceat(np.bitwise_count(bits), np.arange(0, len(bits), BLOCK_BYTES), dtype=np.uint32) \
                if len(bits) else np.zeros(0, np.uint32)
            ones = np.concatenate([np.zeros(1, np.uint32), np.cumsum(counts, dtype=np.uint32)])
            ids = np.concatenate([ids[~bit], ids[bit]])
            planes.append({"zeros": int(len(bit) - ones[-1]), "bits": bits.tobytes(), "ones": ones.tobytes()})
        return planes

    def _ones_before(self, level: int, i: int) -> int:
        block = i // 8 // BLOCK_BYTES
        rest = self.bits[level][block * BLOCK_BYTES:(i + 7) // 8]
        count = int(self.ones[level][block]) + int(np.bitwise_count(rest).sum(dtype=np.int64))
        return count - (int(rest[-1] & (0xFF >> (i % 8))).bit_count() if i % 8 else 0)

    def access(self, i: int) -> int:
        """The id at place ``i``."""
        value = 0
        for level, zeros in enumerate(self.zeros):
            bit = int(self.bits[level][i // 8]) >> (7 - i % 8) & 1
            ones = self._ones_before(level, i)
            i = zeros + ones if bit else i - ones
            value = value * 2 + bit
        return value

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        for level, zeros in enumerate(self.zeros):
            a, b = self._ones_before(level, start), self._ones_before(level, end)
            one = token >> (len(self.zeros) - 1 - level) & 1
            start, end = (zeros + a, zeros + b) if one else (start - a, end - b)
        return start, end

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often ``token`` occurs in places start to end (exclusive)."""
        if token >> len(self.zeros):
            return 0
        a, b = self._range(token, start, self.n if end is None else end)
        return b - a

    def _select(self, level: int, bit: int, k: int) -> int:
        """The place of the k-th (from 0) ``bit`` in a plane."""
        low, high = 0, self.n
        while low < high:
            middle = (low + high) // 2
            ones = self._ones_before(level, middle + 1)
            low, high = (low, middle) if (ones if bit else middle + 1 - ones) > k else (middle + 1, high)
        return low

    def find(self, token: int, k: int = 0) -> int:
        """The place of the k-th (from 0) occurrence of ``token``; -1 if none."""
        if k >= self.count(token):
            return -1
        place = self._range(token, 0, self.n)[0] + k
        for level in reversed(range(len(self.zeros))):
            bit = token >> (len(self.zeros) - 1 - level) & 1
            place = self._select(level, bit, place - self.zeros[level] if bit else place)
        return place

    def decode(self) -> np.ndarray:
        """All ids in order, as unsigned 32-bit integers."""
        ids = np.zeros(self.n, np.uint16 if len(self.zeros) <= 16 else np.uint32)
        for level in reversed(range(len(self.zeros))):
            bit = np.unpackbits(self.bits[level], count=self.n).view(bool)
            above = np.empty_like(ids)
            above[~bit] = ids[:self.zeros[level]]
            above[bit] = ids[self.zeros[level]:] | ids.dtype.type(1 << (len(self.zeros) - 1 - level))
            ids = above
        return ids.astype(np.uint32)


def write_token_shards(docs: DataFrame, path: str, spec: str, end_id: int = 1,
                       shard_tokens: int = SHARD_TOKENS) -> None:
    """Write ``docs`` (doc_id, text) to ``path``, one file for each shard of
    about ``shard_tokens`` ids; documents are never split."""

    def shards(batches):
        part, place = TaskContext.get().partitionId(), 0
        held: list[tuple] = []

        def shard():
            ids = np.concatenate([h[1] for h in held])
            row = {"part": part, "place": place, "n_tokens": len(ids), "planes": WaveletMatrix.planes(ids),
                   "doc_ids": [i for h in held for i in h[0]], "doc_tokens": [n for h in held for n in h[2]]}
            return pa.RecordBatch.from_pylist([row], _SHARDS_ARROW)

        for rows, data, bounds in pieces(batches):
            ids, ends = encoder(spec).encode(data, bounds, end_id)
            held.append((rows.column("doc_id").to_pylist(), ids.astype(np.uint16 if end_id < 65536 > ids.max() else np.uint32),
                         np.diff(ends).tolist()))
            if sum(len(h[1]) for h in held) >= shard_tokens:
                yield shard()
                held, place = [], place + 1
        if held:
            yield shard()

    key = F.xxhash64("text").alias("text_key")
    (docs.select(F.col("doc_id").cast("long"), F.col("text"), key).repartitionByRange("doc_id", "text_key")
     .sortWithinPartitions("doc_id", "text_key").select("doc_id", "text").mapInArrow(shards, SHARDS)
     .write.option("maxRecordsPerFile", 1).option("compression", "zstd").parquet(path))


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, start, n_tokens, ids_crc32) of every document in the shards."""

    def documents(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                ids = WaveletMatrix(row["n_tokens"], row["planes"]).decode()
                ends = np.cumsum(row["doc_tokens"]).tolist()
                starts = [0, *ends[:-1]]
                n = len(ends)
                yield pa.RecordBatch.from_pydict({
                    "part": pa.array([row["part"]] * n, pa.int32()), "place": pa.array([row["place"]] * n, pa.int32()),
                    "doc_id": pa.array(row["doc_ids"], pa.int64()), "before": pa.array(starts, pa.int64()),
                    "n_tokens": pa.array(row["doc_tokens"], pa.int64()),
                    "ids_crc32": pa.array([zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)], pa.int64())})

    shards = spark.read.schema(SHARDS).parquet(path)
    earlier = Window.orderBy("part", "place").rowsBetween(Window.unboundedPreceding, -1)  # one row for each shard
    offsets = shards.select("part", "place", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0)).alias("offset"))
    return (shards.mapInArrow(documents, DOCUMENTS).join(offsets, ["part", "place"])
            .select("doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"))
