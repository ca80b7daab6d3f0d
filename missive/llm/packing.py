"""Packing instruction examples into sequences under several limits at once.

An example has a number of tokens and a number of loss-bearing tokens. A
sequence may hold so many tokens, segments and loss-bearing tokens. The next
segment of a sequence is the waiting example whose demands point most in the
direction of the room that is left (the largest dot product). When no waiting
example fits whole, the best one is cut and its rest goes on waiting, so only
the last sequence of a task is padded.

Each task packs the documents that it reads; it keeps at most ``POOL``
examples waiting. A null text is an empty document: its end id alone. An
empty table gives no pieces. Rows that share a doc_id are packed each.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from missive.llm.text import pieces
from missive.llm.token_ids import encoder

POOL = 512
PIECES = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "loss_tokens long")


class Packer:
    """Fills sequences from waiting examples, one sequence at a time.

    ``limits`` are (tokens, segments, loss-bearing tokens) of a sequence. An
    example's loss-bearing tokens are its last ones.
    """

    def __init__(self, limits: tuple[int, int, int], pool: int = POOL):
        self.limits = np.array(limits, np.int64)
        self.pool = pool
        self.examples: list = []
        self.demands = np.zeros((pool, 3), np.int64)
        self.room, self.sequence = self.limits.copy(), 0

    def add(self, example, tokens: int, loss_tokens: int):
        """Let an example wait; yields the pieces placed to make way for it."""
        self.demands[len(self.examples)] = tokens, 1, loss_tokens
        self.examples.append([example, 0])
        while len(self.examples) == self.pool:
            yield self._place()

    def finish(self):
        while self.examples:
            yield self._place()

    def _place(self):
        """(example, start, length, loss-bearing tokens, sequence, offset)."""
        demands = self.demands[:len(self.examples)]
        scores = (demands / self.limits) @ (self.room / self.limits)
        fits = (demands <= self.room).all(axis=1)
        if fits.any():
            best = int(np.where(fits, scores, -1.0).argmax())
            length = int(demands[best, 0])
        else:
            # The longest head that keeps within both token limits.
            plain = demands[:, 0] - demands[:, 2]
            heads = np.minimum(self.room[0], plain + self.room[2]) * (self.room[1] > 0)
            best = int(np.where(heads > 0, scores, -1.0).argmax())
            length = int(heads[best])
            if length <= 0:
                self.room, self.sequence = self.limits.copy(), self.sequence + 1
                return self._place()
        example, start = self.examples[best]
        tokens, _, loss = (int(x) for x in demands[best])
        used = max(0, length - (tokens - loss))
        piece = (example, start, length, used, self.sequence, int(self.limits[0] - self.room[0]))
        self.room -= (length, 1, used)
        if length < tokens:
            self.examples[best][1] += length
            demands[best] = tokens - length, 1, loss - used
        else:
            demands[best] = demands[-1]
            self.examples[best] = self.examples[-1]
            self.examples.pop()
        return piece


def pack_documents(docs: DataFrame, spec: str, end_id: int = 2, max_tokens: int = 4096, max_segments: int = 256,
                   max_loss_tokens: int = 4096, loss_tokens: str | None = None) -> DataFrame:
    """Pack ``docs`` (doc_id, text); one row for each piece. ``sequence_id`` is
    unique over all tasks.

    The column named by ``loss_tokens`` says how many of a document's last
    tokens bear loss, such as those of an answer; all do if it is null or larger
    than the document, or if no column is named.
    """

    def pack(batches):
        first = TaskContext.get().partitionId() << 32
        packer = Packer((max_tokens, max_segments, max_loss_tokens))

        def rows(placed):
            table = []
            for (doc_id, ids), start, length, loss, sequence, offset in placed:
                table.append((doc_id, start, length, zlib.crc32(ids[start:start + length]), len(ids),
                              first + sequence, offset, loss))
            names = [field.split()[0] for field in PIECES.split(", ")]
            columns = zip(*table) if table else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

        for part, data, bounds in pieces(batches):
            ids, ends = encoder(spec).encode(data, bounds, end_id)
            placed = []
            bearing = part.column("loss").to_pylist()
            for doc_id, loss, a, b in zip(part.column("doc_id").to_pylist(), bearing, ends[:-1].tolist(), ends[1:].tolist()):
                placed += packer.add((doc_id, ids[a:b].copy()), b - a, b - a if loss is None else min(max(loss, 0), b - a))
            yield rows(placed)
        yield rows(packer.finish())

    loss = F.col(loss_tokens) if loss_tokens else F.lit(None)
    return docs.select(F.col("doc_id").cast("long"), "text", loss.cast("long").alias("loss")).mapInArrow(pack, PIECES)
