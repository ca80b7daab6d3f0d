"""Token ids of whole texts from a public tokenizer file.

The tokenizer (``word_bpe_49k.json``) ignores letter case and never joins
characters across white space, so a text's ids are its words' ids in a row.
Each distinct word is encoded once by the tokenizers library and then looked
up, which is several times faster than encoding every text from scratch.
"""

from __future__ import annotations

import os
import unicodedata
from array import array

import numpy as np

from missive.llm.text import LOWER_ASCII, detach_stops, find_words, prefix_sums, span_hashes

WORD_TOKENIZER = "word_bpe_49k.json"
KEPT_WORDS = 400_000
JOINED = 200


def tokenizer_spec(folder: str | None = None, name: str = WORD_TOKENIZER) -> str:
    """The tokenizer file's content, to be sent along with the tasks."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def stays_letters(word: str) -> bool:
    """Whether a word is letters alone, also once the tokenizer has normalised
    it, which makes a letter and a mark of some letters, such as U+0130."""
    return word.isalpha() and (word.isascii() or unicodedata.normalize("NFC", word).lower().isalpha())


class WordEncoder:
    """Encodes texts word by word. After ``KEPT_WORDS`` distinct words the
    memory of words starts anew, so it stays bounded."""

    def __init__(self, spec: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(spec)
        self.word_ends = {i for token, i in self.tokenizer.get_vocab().items() if token.endswith("</w>")}
        self.clear()

    def clear(self) -> None:
        self.keys, self.entries = np.zeros(0, np.uint64), np.zeros(0, np.int64)  # sorted hashes and the words' numbers
        self.starts, self.lengths, self.ids = array("q"), array("q"), array("I")

    def _add(self, ids) -> int:
        self.starts.append(len(self.ids))
        self.lengths.append(len(ids))
        self.ids.extend(ids)
        return len(self.starts) - 1

    def _codes(self, words: list[str]):
        """(position, ids) of each word. Words that stay letters alone are
        encoded many at a time: each ends with the only id marked as a word's
        end."""
        alone = [stays_letters(word) for word in words]
        plain = [i for i, letters in enumerate(alone) if letters]
        rest = [i for i, letters in enumerate(alone) if not letters]
        for line in (plain[i:i + JOINED] for i in range(0, len(plain), JOINED)):
            at, ids = iter(line), []
            for token in self.tokenizer.encode(" ".join([words[i] for i in line]), add_special_tokens=False).ids:
                ids.append(token)
                if token in self.word_ends:
                    yield next(at), ids
                    ids = []
        for some in (rest[i:i + JOINED] for i in range(0, len(rest), JOINED)):
            codes = self.tokenizer.encode_batch_fast([words[i] for i in some], add_special_tokens=False)
            yield from ((i, code.ids) for i, code in zip(some, codes))

    def encode(self, data: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts, each followed by ``end_id``, as unsigned 32-bit
        integers, and the texts' bounds in them."""
        if len(self.entries) > KEPT_WORDS:
            self.clear()
        raw = data.tobytes()
        if b"<|" not in raw:  # special tokens are told apart by case
            data = LOWER_ASCII[data]
            raw = data.tobytes()
        words = detach_stops(data, find_words(data, bounds))
        keys, sample, which = np.unique(span_hashes(prefix_sums(data), words.starts, words.ends),
                                        return_index=True, return_inverse=True)
        places = np.searchsorted(self.keys, keys)
        known = np.append(self.keys, np.uint64(0))[places] == keys
        known &= places < len(self.keys)
        found = np.append(self.entries, -1)[places]
        missing = np.flatnonzero(~known)
        if len(missing):
            spans = zip(words.starts[sample[missing]].tolist(), words.ends[sample[missing]].tolist())
            texts = [raw[a:b].decode("utf-8") for a, b in spans]
            for i, ids in self._codes(texts):
                found[missing[i]] = self._add(ids)
            self.keys = np.insert(self.keys, places[missing], keys[missing])
            self.entries = np.insert(self.entries, places[missing], found[missing])
        end = self._add([end_id])
        entry = np.insert(found[which], words.first[1:], end)
        starts, lengths = np.array(self.starts), np.array(self.lengths)[entry]
        total = np.concatenate([np.zeros(1, np.int64), np.cumsum(lengths)])
        at = np.repeat(starts[entry] - total[:-1], lengths) + np.arange(total[-1])
        text_ends = words.first[1:] + np.arange(1, len(bounds))
        return np.array(self.ids, np.uint32)[at], np.concatenate([np.zeros(1, np.int64), total[text_ends]])


_encoders: dict[int, WordEncoder] = {}


def encoder(spec: str) -> WordEncoder:
    """This worker's encoder for the tokenizer; kept between tasks."""
    key = hash(spec)
    if key not in _encoders:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        _encoders[key] = WordEncoder(spec)
    return _encoders[key]
