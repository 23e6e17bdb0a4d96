"""Token ids of many texts at once, with each distinct word given to the tokenizer only once.

For tokenizers that drop white space and never join what it separates: the ids of a text are
then those of its words, one after the other.
"""

from __future__ import annotations

from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa

from tillwise.llm.words import SEGMENT, RollingHash, text_bytes, word_spans

#: Known words are forgotten beyond this number, so that a worker's memory stays bounded.
MOST_WORDS = 1_000_000

_CLOSING = np.isin(np.arange(256), list(b".,!?;:"))
_PLAIN = np.isin(np.arange(256), list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"))


def _units(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the words, with closing marks after a letter or digit apart."""
    starts, ends = word_spans(data, bounds)
    cores = ends.copy()
    while (closing := (cores > starts) & _CLOSING[data[cores - 1]]).any():
        cores[closing] -= 1
    cut = (cores > starts) & (cores < ends) & _PLAIN[data[cores - 1]]
    cores = np.where(cut, cores, ends)
    keep = np.stack([np.ones(len(cut), bool), cut], axis=1).ravel()
    return np.stack([starts, cores], axis=1).ravel()[keep], np.stack([cores, ends], axis=1).ravel()[keep]


def _lower(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The bytes with A-Z as a-z, but for words that have other than ASCII characters: there,
    the case of a letter may decide how it joins with the mark after it."""
    wide = np.concatenate(([0], np.cumsum(data >= 128)))
    kept = np.zeros(len(data) + 1, np.int8)
    other = wide[ends] > wide[starts]
    kept[starts[other]] += 1
    kept[ends[other]] -= 1
    upper = (data >= 65) & (data <= 90) & (np.cumsum(kept[:-1], dtype=np.int8) == 0)
    return data + upper * np.uint8(32)


class WordTokens:
    """The ids of words, kept as they are met: known hashes in order, each with its place in the
    list of starts, and all ids end to end."""

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self._forget()

    def _forget(self) -> None:
        self.known, self.place = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.ids, self.starts = array("i"), array("q", [0])

    def _encode(self, words: list[str]) -> list[list[int]]:
        """Words of ASCII letters are one piece before merging, so the merges alone will do."""
        model = self.tokenizer.model
        other = [w for w in words if not (w.isascii() and w.isalpha())]
        rest = iter(self.tokenizer.encode_batch_fast(other, add_special_tokens=False))
        return [[t.id for t in model.tokenize(w.lower())] if w.isascii() and w.isalpha() else next(rest).ids for w in words]

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        at = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, at, hashes)
        self.place = np.insert(self.place, at, np.arange(len(hashes)) + len(self.starts) - 1)
        encoded = self._encode(words)
        for ids in encoded:
            self.ids.extend(ids)
        ends = np.cumsum([len(ids) for ids in encoded], dtype=np.int64) + self.starts[-1]
        self.starts.frombytes(ends.tobytes())

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids of a text column, end to end, and the len + 1 bounds between texts.

        A null counts as an empty text, which has no ids."""
        data, bounds = text_bytes(column)
        starts, ends = _units(data, bounds)
        if not len(starts):
            return np.zeros(0, np.int32), np.zeros(len(column) + 1, np.int64)
        lower, hashes, at = _lower(data, starts, ends), np.empty(len(starts), np.uint64), 0
        while at < len(starts):
            to = max(at + 1, int(np.searchsorted(ends, starts[at] + SEGMENT, "right")))
            rolling = RollingHash(lower[starts[at] : ends[to - 1]])
            hashes[at:to] = rolling.of(starts[at:to] - starts[at], ends[at:to] - starts[at])
            at = to
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        if len(self.known) + len(distinct) > MOST_WORDS:
            self._forget()
        at = np.searchsorted(self.known, distinct)
        new = np.flatnonzero((at == len(self.known)) | (np.append(self.known, np.uint64(0))[at] != distinct))
        if len(new):
            raw = data.tobytes()
            places = zip(starts[first[new]].tolist(), ends[first[new]].tolist())
            self._learn(distinct[new], [raw[a:b].decode() for a, b in places])
        place = self.place[np.searchsorted(self.known, distinct)]
        all_starts, all_ids = np.frombuffer(self.starts, np.int64), np.frombuffer(self.ids, np.int32)
        begin, count = all_starts[place], all_starts[place + 1] - all_starts[place]
        begin, count = begin[which], count[which]
        total = np.concatenate(([0], np.cumsum(count)))
        ids = all_ids[np.repeat(begin - total[:-1], count) + np.arange(total[-1])]
        return ids, total[np.searchsorted(starts, bounds)]


@lru_cache(maxsize=1)
def word_tokens(tokenizer_json: str) -> WordTokens:
    """One set of known words for each worker process, shared by its tasks."""
    return WordTokens(tokenizer_json)
