"""Packing documents into training sequences of equal length, in the order of the table.

A partition's documents form one stream of tokens. It is cut into sequences at document or
sentence ends, so that padding and the penalties for cut documents add up to the least. The
cheapest way to reach an end extends the cheapest way to an earlier one within a sequence's
length. A monotone queue keeps the earlier ends that can still be the best, so each is
considered in constant time. Sequences whose length is a power of two need no padding.
"""

from __future__ import annotations

from collections import deque

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tillwise.llm.tokens import word_tokens
from tillwise.llm.words import slices

#: Tokens of padding that a cut is worth: at a sentence end, and within a sentence.
SENTENCE_CUT, WORD_CUT = 16, 256
#: Tokens planned at once; each plan but the last leaves up to one sequence to the next.
PLANNED = 1 << 18
#: Within a sentence longer than this, every so many tokens may be cut after.
LONG_SENTENCE = 512
#: The shortest sequence that is left short before the end of the stream.
SHORTEST = 256

PIECES = "start long, ids binary, doc_tokens long, sequence_id long, offset long"


def plan(ends: np.ndarray, penalties: np.ndarray, length: int, last: bool) -> list[int]:
    """Where to cut a stream whose possible cuts are `ends` (ascending, at most `length` apart,
    0 first), each with a penalty: the chosen ends but 0.

    If the stream goes on, the plan stops where it is cheapest to go on from, within one
    sequence's length of the end."""
    at, penalty = ends.tolist(), penalties.tolist()
    # Earlier ends at a distance that needs no padding; few have any.
    exact: dict[int, list[int]] = {}
    size = SHORTEST
    while size < length:
        found = np.searchsorted(ends, ends - size)
        for j in np.flatnonzero(ends[found] == ends - size).tolist():
            exact.setdefault(j, []).append(int(found[j]))
        size *= 2
    cost, before = [0.0] * len(at), [0] * len(at)
    # cost - (what follows is filled up) is least at the front; later and cheaper ends push out
    # earlier ones.
    queue = deque([0])
    for j in range(1, len(at)):
        here = at[j]
        while here - at[queue[0]] > length:
            queue.popleft()
        best = queue[0]
        least = cost[best] + length - here + at[best]
        for i in exact.get(j, ()):
            if cost[i] < least:
                best, least = i, cost[i]
        cost[j], before[j] = least + penalty[j], best
        worth = cost[j] + here
        while queue and cost[queue[-1]] + at[queue[-1]] >= worth:
            queue.pop()
        queue.append(j)
    j = len(at) - 1
    if last:
        # What is left over may also be cut into lengths that need no padding.
        reach = range(int(np.searchsorted(ends, at[j] - length)), j)
        left = lambda i: min(length - at[j] + at[i], WORD_CUT * ((at[j] - at[i]).bit_count() - 1))
        before[j] = min(reach, key=lambda i: cost[i] + left(i))
    else:
        j = min(range(int(np.searchsorted(ends, at[j] - length, "right")), j + 1), key=lambda i: cost[i] + at[i])
    cuts = []
    while j:
        cuts.append(at[j])
        j = before[j]
    cuts.reverse()
    if last and cuts:
        start = cuts[-2] if len(cuts) > 1 else 0
        rest = cuts[-1] - start
        if length - rest > WORD_CUT * (rest.bit_count() - 1):
            bits = [1 << k for k in reversed(range(rest.bit_length())) if rest >> k & 1]
            cuts[-1:] = (start + np.cumsum(bits)).tolist()
    return cuts


def possible_cuts(ids: np.ndarray, document_ends: np.ndarray, closes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """0 and the places after which the stream may be cut, with their penalties.

    `closes` tells for every token whether a sentence may end with it."""
    most = max(1, min(LONG_SENTENCE, length // 8))
    sentence = closes[ids]
    sentence[document_ends - 1] = True
    ends = np.concatenate(([0], np.flatnonzero(sentence) + 1, [len(ids)]))
    extra = [np.arange(ends[i] + most, ends[i + 1], most) for i in np.flatnonzero(np.diff(ends) > most)]
    inside = np.concatenate([np.zeros(0, np.int64), *extra])
    every = np.unique(np.concatenate((ends, inside)))
    penalties = np.where(np.isin(every, inside), WORD_CUT, SENTENCE_CUT)
    penalties[np.isin(every, document_ends)] = 0
    return every, penalties


def pack(documents: DataFrame, tokenizer_json: str, end_token: int, length: int = 4096, key: str = "doc_id") -> DataFrame:
    """Pack documents(key, text, ...) into sequences of at most `length` tokens.

    Returns the pieces that the documents are cut into: the key, the piece's `start` in its
    document, its `ids` (unsigned 32-bit numbers, little end first), the document's number of
    tokens `doc_tokens`, and the piece's place: `sequence_id` and `offset` in the sequence.

    `tokenizer_json` is a tokenizer of the tokenizers library that drops white space. Every
    document ends with `end_token`, so a null, empty or blank text is one piece of one token.
    Documents keep the order of their partition, and each partition has sequences of its own.
    Rows that repeat, and rows whose key is null, are documents of their own. Other columns are
    not carried along. Memory is bounded by the longest text."""
    kind = documents.schema[key].dataType.simpleString()

    def run(batches):
        words = word_tokens(tokenizer_json)
        names = [words.tokenizer.id_to_token(i) or "" for i in range(words.tokenizer.get_vocab_size())]
        closes = np.array([n.removesuffix("</w>").endswith((".", "!", "?")) and n.endswith("</w>") for n in names])
        sequence = TaskContext.get().partitionId() << 33
        ids, keys, ends, starts = np.zeros(0, np.int32), [], np.zeros(0, np.int64), np.zeros(0, np.int64)

        def settle(last: bool):
            """Cut what has gathered; keep what the next plan goes on with."""
            nonlocal ids, keys, ends, starts, sequence
            cuts = np.array(plan(*possible_cuts(ids, ends, closes, length), length, last), np.int64)
            done = cuts[-1]
            # Pieces lie between neighbours of all cuts and document ends; starts[i] is where
            # document i begins, before the gathered tokens if part of it is done.
            bounds = np.unique(np.concatenate(([0], cuts, ends[ends < done])))
            of = np.searchsorted(ends, bounds[:-1], "right")
            window = np.searchsorted(cuts, bounds[:-1], "right")
            begin = np.concatenate(([0], cuts))[window]
            raw = ids.astype("<u4").tobytes()
            columns = [
                pa.array(keys, key_type).take(pa.array(of)),
                pa.array(bounds[:-1] - starts[of]),
                pa.array([raw[4 * a : 4 * b] for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist())], pa.binary()),
                pa.array(ends[of] - starts[of]),
                pa.array(sequence + window),
                pa.array(bounds[:-1] - begin),
            ]
            sequence += len(cuts)
            left = int(np.searchsorted(ends, done, "right"))
            ids, keys, ends, starts = ids[done:], keys[left:], ends[left:] - done, starts[left:] - done
            return pa.RecordBatch.from_arrays(columns, [key, "start", "ids", "doc_tokens", "sequence_id", "offset"])

        for batch in batches:
            key_type, at = batch[key].type, 0
            for part in slices(batch["text"], most_bytes=1 << 20):
                own = batch[key].slice(at, len(part)).to_pylist()
                at += len(part)
                found, bounds = words.encode(part)
                # Each document's end token goes behind its last token.
                new = np.insert(found, bounds[1:], end_token)
                new_ends = bounds[1:] + np.arange(1, len(part) + 1) + len(ids)
                starts = np.concatenate((starts, [len(ids)], new_ends[:-1]))
                ids, keys, ends = np.concatenate((ids, new)), keys + own, np.concatenate((ends, new_ends))
                if len(ids) >= max(PLANNED, 16 * length):
                    yield settle(last=False)
        if len(ids):
            yield settle(last=True)

    return documents.select(key, "text").mapInArrow(run, f"`{key}` {kind}, {PIECES}")
