"""Sparse text features for the linear classifiers, and bounded labelled samples to fit them.

A text's features are the set of its words, word pairs, word beginnings and word endings,
each hashed to one of DIMENSIONS slots. Sets, not counts: a repeated word counts once.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

from tillwise.llm.words import lower_ascii, RollingHash, SEGMENT, mix, shingles, slices, text_bytes, word_spans

BITS = 20
DIMENSIONS = 1 << BITS
#: Bytes of a word's beginning and of its ending that make features of their own.
BEGINNING, ENDING = 6, 3


def text_features(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature slots of a text column with the index of their text; a slot may repeat."""
    data, bounds = text_bytes(column)
    starts, ends = word_spans(data, bounds)
    words, heads, tails = (np.empty(len(starts), np.uint64) for _ in range(3))
    at = 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + SEGMENT, "right")))
        s, e = starts[at:to] - starts[at], ends[at:to] - starts[at]
        rolling = RollingHash(lower_ascii(data[starts[at] : ends[to - 1]]))
        words[at:to] = rolling.of(s, e)
        heads[at:to] = rolling.of(s, np.minimum(s + BEGINNING, e)) + np.uint64(1)
        tails[at:to] = rolling.of(np.maximum(e - ENDING, s), e) + np.uint64(2)
        at = to
    word_bounds = np.searchsorted(starts, bounds)
    pairs, pair_bounds = shingles(words, word_bounds, 2)
    owner = np.repeat(np.arange(len(column)), np.diff(word_bounds))
    pair_owner = np.repeat(np.arange(len(column)), np.diff(pair_bounds))
    slots = np.concatenate((words, mix(heads), mix(tails), pairs)) >> np.uint64(64 - BITS)
    return slots.astype(np.int64), np.concatenate((owner, owner, owner, pair_owner))


@F.arrow_udf(ArrayType(IntegerType()))
def feature_slots(text: pa.Array) -> pa.Array:
    """The distinct feature slots of each text, ascending."""
    out = []
    for part in slices(text):
        slots, owner = text_features(part)
        both = np.unique((owner << BITS) | slots)
        owner, slots = both >> BITS, both & (DIMENSIONS - 1)
        bounds = np.searchsorted(owner, np.arange(len(part) + 1)).astype(np.int32)
        out.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(slots.astype(np.int32))))
    return pa.concat_arrays(out) if out else pa.array([], pa.list_(pa.int32()))


def linear_scores(text: pa.Array, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each text, the sum of its distinct features' weights and how many are not 0."""
    sums, counts = [np.zeros(0)], [np.zeros(0)]
    used = np.flatnonzero(weights)
    column = np.full(DIMENSIONS, len(used), np.int32)
    column[used] = np.arange(len(used))
    for part in slices(text):
        slots, owner = text_features(part)
        has = np.zeros((len(part), len(used) + 1), bool)
        has[owner, column[slots]] = True
        owner, found = np.nonzero(has[:, :-1])
        sums.append(np.bincount(owner, weights[used[found]], len(part)))
        counts.append(np.bincount(owner, minlength=len(part)))
    return np.concatenate(sums), np.concatenate(counts)


@dataclass
class Sample:
    """Labelled texts as a sparse 0/1 matrix: `slots` row after row, cut at `bounds`."""

    slots: np.ndarray
    bounds: np.ndarray
    labels: np.ndarray

    @property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.labels)), np.diff(self.bounds))


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, most_rows: int) -> Sample:
    """Features of at most `most_rows` labelled documents, chosen by a hash of their id.

    The bound makes the sample fit the driver, and a broadcast, at any size of the tables.
    Rows without an id, a label or a document do not take part."""
    chosen = (
        labels.select(F.col("doc_id").alias("_id"), F.col(label).cast("int").alias("_label"))
        .where("_id IS NOT NULL AND _label IS NOT NULL")
        .orderBy(F.xxhash64("_id"), "_id", "_label")
        .limit(most_rows)
    )
    rows = (
        documents.select(F.col("doc_id").alias("_id"), F.col("text").alias("_text"))
        .join(F.broadcast(chosen), "_id")
        .select("_id", "_label", feature_slots("_text").alias("_slots"))
        .toArrow()
        .sort_by([("_id", "ascending"), ("_label", "ascending")])
        .combine_chunks()
    )
    if rows.num_rows == 0:
        return Sample(np.zeros(0, np.int64), np.zeros(1, np.int64), np.zeros(0, np.int64))
    slots = rows["_slots"].combine_chunks()
    bounds = np.concatenate(([0], np.cumsum(np.diff(slots.offsets.to_numpy()))))
    return Sample(slots.flatten().to_numpy(), bounds, rows["_label"].to_numpy().astype(np.int64))
