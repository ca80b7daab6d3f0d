"""Which language a text is written in.

Each language has a probability for every piece of a fixed public vocabulary.
A word can be cut into pieces in many ways; its probability sums over all of
them with a forward pass, and a text's is the product over its words. The
pieces' probabilities are learnt by expectation maximisation from at most
``SAMPLE`` labelled documents of each language, those with the smallest hashes
of their ids, so that rare languages are learnt too.

Only letters count, in lower case. Runs of over ``LONGEST`` letters are scored
in parts of that length. A null text, or one without a letter, is ``und`` with
score 0, as is every text if nothing could be learnt. Ties go to the language
that sorts first.
"""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from missive.llm.quality_classifier import fold
from missive.llm.text import LOWER_ASCII, detach_stops, find_words, pieces, prefix_sums, span_hashes

VOCABULARY = "piece_bpe_32k.model"
SAMPLE = 1_000
PARTS = 256
ROUNDS = 2
LONGEST = 24
PIECE_LETTERS = 16  # of the vocabulary's longest pieces
KEPT_WORDS = 400_000
START = "▁"
UNKNOWN = 1e-7
PIECE_BASE = np.uint64(0x9E3779B97F4A7C15)


def vocabulary(folder: str | None = None, name: str = VOCABULARY) -> list[str]:
    """Pieces of letters in lower case; ``START`` marks a word's beginning."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(folder or os.environ["TOKENIZER_DIR"], name))
    found = {model.id_to_piece(i).lower() for i in range(model.get_piece_size())}
    return sorted(p for p in found if len(p) <= PIECE_LETTERS and p.removeprefix(START).isalpha() or p == START)


def letter_runs(word: str) -> list[str]:
    word = word.lower()
    letters = word if word.isalpha() else "".join(c if c.isalpha() else " " for c in word)
    runs = [START + run for run in letters.split()]
    return [run[i:i + LONGEST] for run in runs for i in range(0, len(run), LONGEST)]


def piece_hash(piece: str) -> int:
    value = 0
    for letter in piece:
        value = (value * int(PIECE_BASE) + ord(letter)) % 2**64
    return value


class PieceModel:
    """Piece probabilities of several languages: a row for each piece and a
    last one for any letter outside the vocabulary."""

    def __init__(self, pieces_: list[str], languages: list[str], chances: np.ndarray):
        self.languages, self.chances = languages, chances
        self.pieces = pieces_
        hashes = np.array([piece_hash(p) for p in pieces_], np.uint64)
        self.places = np.argsort(hashes)
        self.hashes = hashes[self.places]
        self.clear()

    def clear(self) -> None:
        self.known: dict[int, int] = {}
        self.scores = np.zeros((0, len(self.languages) + 1))

    def lattice(self, runs: list[str]) -> np.ndarray:
        """For runs of one length: the piece of each length that ends at each
        letter, -1 if there is none."""
        letters = np.array(runs).view(np.uint32).reshape(len(runs), -1).astype(np.uint64)
        found = np.full((*letters.shape, PIECE_LETTERS), -1, np.int32)
        hashes = np.zeros_like(letters)
        for size in range(1, min(PIECE_LETTERS, letters.shape[1]) + 1):
            hashes = hashes[:, :letters.shape[1] - size + 1] * PIECE_BASE + letters[:, size - 1:]
            at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
            found[:, size - 1:, size - 1] = np.where(self.hashes[at] == hashes, self.places[at], len(self.pieces) if size == 1 else -1)
        return found

    def forward(self, lattice: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(chance of each beginning, chance of each piece) for each language."""
        table = np.vstack([self.chances, np.zeros(len(self.languages))])
        chance = table[lattice]
        total = np.zeros((len(lattice), lattice.shape[1] + 1, len(self.languages)))
        total[:, 0] = 1
        for end in range(1, total.shape[1]):
            for size in range(1, min(end, PIECE_LETTERS) + 1):
                total[:, end] += total[:, end - size] * chance[:, end - 1, size - 1]
        return total, chance

    def expected(self, runs: list[str], weights: np.ndarray) -> np.ndarray:
        """Expected uses of each piece over all ways to cut the runs."""
        lattice = self.lattice(runs)
        total, chance = self.forward(lattice)
        after = np.zeros_like(total)
        after[:, -1] = weights / np.maximum(total[:, -1], 1e-300)
        uses = np.zeros((len(self.chances) + 1, len(self.languages)))
        for end in range(total.shape[1] - 1, 0, -1):
            for size in range(1, min(end, PIECE_LETTERS) + 1):
                share = after[:, end] * chance[:, end - 1, size - 1]
                after[:, end - size] += share
                np.add.at(uses, lattice[:, end - 1, size - 1], share * total[:, end - size])
        return uses[:-1]

    def log_chances(self, words: list[str]) -> np.ndarray:
        """Log probability of each word in each language, and its letters."""
        scores = np.zeros((len(words), len(self.languages) + 1))
        by_length = defaultdict(list)
        for i, word in enumerate(words):
            for run in letter_runs(word):
                by_length[len(run)].append((i, run))
        for found in by_length.values():
            step = max(1, 20_000 // max(1, len(self.languages)))
            for part in (found[i:i + step] for i in range(0, len(found), step)):
                at, runs = zip(*part)
                total, _ = self.forward(self.lattice(list(runs)))
                np.add.at(scores, list(at), np.column_stack([np.log(np.maximum(total[:, -1], 1e-300)), [len(r) for r in runs]]))
        return scores

    def texts(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Log probability of each text in each language, and its letters."""
        if len(self.known) > KEPT_WORDS:
            self.clear()
        data = LOWER_ASCII[data]
        words = detach_stops(data, find_words(data, bounds))
        keys, sample, which = np.unique(span_hashes(prefix_sums(data), words.starts, words.ends), return_index=True, return_inverse=True)
        keys = keys.tolist()
        at = np.fromiter((self.known.get(k, -1) for k in keys), np.int64, len(keys))
        missing = np.flatnonzero(at < 0)
        if len(missing):
            raw = data.tobytes()
            new = [raw[a:b].decode("utf-8") for a, b in zip(words.starts[sample[missing]].tolist(), words.ends[sample[missing]].tolist())]
            at[missing] = np.arange(len(new)) + len(self.scores)
            self.scores = np.concatenate([self.scores, self.log_chances(new)])
            self.known.update((keys[i], a) for i, a in zip(missing.tolist(), at[missing].tolist()))
        each = self.scores[at[which]]
        sums = np.concatenate([np.zeros((1, each.shape[1])), np.cumsum(each, axis=0)])
        return sums[words.first[1:]] - sums[words.first[:-1]]


def learn(docs: DataFrame, pieces_: list[str]) -> PieceModel:
    """Learn from the labelled ``docs`` (doc_id, text, lang) outside fold 2 of 4."""
    known = docs.select("doc_id", "text", "lang").dropna().filter(fold("doc_id", 4) != 2)
    # First within many small groups, so that no task gets all of a language.
    chosen = known.select("doc_id", "lang").withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(PARTS)))
    for keys in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= SAMPLE)
    chosen = chosen.select("doc_id", "lang")

    def words(batches):
        for part, data, bounds in pieces(batches):
            count = Counter()
            raw = data.tobytes()
            for lang, a, b in zip(part.column("lang").to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                count.update((lang, run) for word in raw[a:b].decode("utf-8").split() for run in letter_runs(word))
            yield pa.RecordBatch.from_arrays([pa.array([k[0] for k in count], pa.string()), pa.array([k[1] for k in count], pa.string()),
                                              pa.array(count.values(), pa.int64())], ["lang", "run", "n"])

    counts = (known.join(F.broadcast(chosen), ["doc_id", "lang"], "left_semi").select("text", "lang")
              .mapInArrow(words, "lang string, run string, n long").groupBy("lang", "run").agg(F.sum("n").alias("n")).toPandas())
    languages = sorted(counts["lang"].unique())
    even = np.full((len(pieces_) + 1, 1), 1 / (len(pieces_) + 1))
    model, learnt = PieceModel(pieces_, ["one at a time"], even), [even[:, :0]]
    for lang in languages:
        own = counts[counts["lang"] == lang]
        uses, sizes = own[["n"]].to_numpy(float), own["run"].str.len().to_numpy()
        model.chances = even
        for _ in range(ROUNDS):
            total = np.zeros_like(even)
            for size in np.unique(sizes):
                at = np.flatnonzero(sizes == size)
                for part in np.split(at, range(5000, len(at), 5000)):
                    total += model.expected(own["run"].iloc[part].tolist(), uses[part])
            model.chances = np.maximum(total / np.maximum(total.sum(axis=0), 1), UNKNOWN)
        learnt.append(model.chances)
    return PieceModel(pieces_, languages, np.hstack(learnt))


def identify(docs: DataFrame, model: PieceModel) -> DataFrame:
    """(doc_id, lang_pred, score) of each of ``docs`` (doc_id, text)."""
    pieces_, languages, chances = model.pieces, model.languages, model.chances

    def rows(batches):
        own = PieceModel(pieces_, languages, chances)
        for part, data, bounds in pieces(batches):
            found = own.texts(data, bounds)
            some = (found[:, -1] > 0) & (len(languages) > 0)
            best, score = np.zeros(len(found), np.int64), np.zeros(len(found))
            if some.any():
                logs = found[:, :-1]
                best = logs.argmax(axis=1)
                score = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
            names = [languages[b] if s else "und" for b, s in zip(best.tolist(), some.tolist())]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(names, pa.string()), pa.array(np.where(some, score, 0.0))],
                                             ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, lang_pred string, score double")
