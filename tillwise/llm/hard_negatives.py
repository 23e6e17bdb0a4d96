"""Hard negatives: for each anchor and similar row of its label, the rows of other labels that
score just below.

Blocks of anchors meet blocks of rows. Each score becomes one key of anchor, falling score and
id, whose byte order is the order of the search. Keys are dealt to partitions by anchor and
sorted there. One pass over a partition then opens a window at each positive and fills it with
the negatives that follow, holding no more than the open windows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

#: Most rows of a block, and most anchors that meet it at once.
ROWS, ANCHORS = 1 << 16, 1 << 14
#: Scores worked on at once.
CELLS = 1 << 21

#: Byte order equals the order of anchor, falling score, positives before negatives, id.
KEY = np.dtype([("anchor", ">u8"), ("fall", ">u8"), ("negative", "u1"), ("id", ">u8")])
SIGN, TOP = np.uint64(1 << 63), np.uint64(2**63 - 1)

FOUND = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"


def whole_numbers(vectors: pa.ChunkedArray, scale: int) -> np.ndarray:
    """floor(scale * x) of every component, one row a vector."""
    flat = pa.concat_arrays([c.flatten() for c in vectors.chunks]) if vectors.num_chunks else pa.array([], pa.float64())
    values = np.floor(flat.to_numpy(zero_copy_only=False).astype(np.float64) * scale)
    return values.reshape(len(vectors), -1) if len(vectors) and len(values) else np.zeros((len(vectors), 0))


def products(a: np.ndarray, b: np.ndarray):
    """A function from a slice of `a` to its exact inner products with all of `b`.

    No partial sum exceeds the product of two lengths, which decides how many bits they need."""
    most = max((float(np.linalg.norm(x, axis=1).max(initial=0)) for x in (a, b)), default=0) ** 2
    kind = np.float32 if most < 2**24 else np.float64 if most < 2**53 else np.int64
    a, b = a.astype(kind), b.astype(kind).T
    return lambda part: a[part] @ b


def candidates(anchors: pa.Table, rows: pa.Table, scale: int, positives: int, negatives: int, low: float) -> np.ndarray:
    """Keys of all pairs of these blocks that can be in the result.

    A positive among an anchor's best scores no less than the last of the best in any one
    block, and a window holds nothing below `low` times its positive's score, nor anything
    below 0. Of rows with equal scores, only the first few ids can be chosen."""
    a_ids, r_ids = (t["id"].to_numpy().astype(np.int64) for t in (anchors, rows))
    a_labels, r_labels = (t["label"].to_numpy() for t in (anchors, rows))
    order = np.argsort(r_ids, kind="stable")
    r_ids, r_labels = r_ids[order], r_labels[order]
    score = products(whole_numbers(anchors["vector"], scale), whole_numbers(rows["vector"], scale)[order])
    out, step = [], max(1, CELLS // max(1, len(r_ids)))
    for start in range(0, len(a_ids), step):
        part = slice(start, start + step)
        scores = score(part)
        same = a_labels[part, None] == r_labels[None, :]
        positive = same & (a_ids[part, None] != r_ids[None, :])
        least = np.zeros((len(scores), 1))
        if len(r_ids) >= positives:
            best = np.partition(np.where(positive, scores, -1), -positives, axis=1)
            least = np.maximum(best[:, [-positives]], 0)
        # A little less than `low`, so that rounding loses nothing; the windows are exact.
        near = scores >= np.where(same, least, least * (low - 1e-4))
        a, r = np.nonzero(near & (positive | ~same) & (scores >= 0))
        found = scores[a, r].astype(np.int64)
        negative = ~same[a, r]
        # Rows are in the order of their ids, and this sort keeps that among equals.
        place = np.lexsort((negative, found, a))
        a, r, found, negative = a[place], r[place], found[place], negative[place]
        new = np.ones(len(a), bool)
        new[1:] = (a[1:] != a[:-1]) | (found[1:] != found[:-1]) | (negative[1:] != negative[:-1])
        begin = np.flatnonzero(new)
        nth = np.arange(len(a)) - np.repeat(begin, np.diff(np.append(begin, len(a))))
        few = nth < np.where(negative, negatives, positives)
        keys = np.empty(int(few.sum()), KEY)
        keys["anchor"] = a_ids[part][a[few]].view(np.uint64) ^ SIGN
        keys["fall"] = TOP - found[few].astype(np.uint64)
        keys["negative"] = negative[few]
        keys["id"] = r_ids[r[few]].view(np.uint64) ^ SIGN
        out.append(keys)
    # Joined arrays would take on this machine's byte order.
    return np.concatenate([np.empty(0, KEY), *out], dtype=KEY)


def windows(positives: int, negatives: int, low: int, high: int):
    """A function over sorted keys that yields each positive's first negatives.

    Only the open windows are held: [positive, score, negatives found]."""

    def run(batches):
        anchor, seen, still = None, 0, []
        for batch in batches:
            raw = batch.column(0).cast(pa.large_binary())
            bounds = np.frombuffer(raw.buffers()[1], np.int64)[raw.offset : raw.offset + len(raw) + 1]
            keys = np.frombuffer(raw.buffers()[2], np.uint8)[bounds[0] : bounds[-1]].view(KEY)
            columns = [
                (keys["anchor"].astype(np.uint64) ^ SIGN).view(np.int64).tolist(),
                (TOP - keys["fall"].astype(np.uint64)).astype(np.int64).tolist(),
                keys["negative"].tolist(),
                (keys["id"].astype(np.uint64) ^ SIGN).view(np.int64).tolist(),
            ]
            found = []
            for a, score, negative, i in zip(*columns):
                if a != anchor:
                    anchor, seen, still = a, 0, []
                if not negative:
                    if seen < positives:
                        seen += 1
                        still.append([i, score, 0])
                elif still:
                    ended = False
                    for window in still:
                        if 100 * score < low * window[1] or window[2] == negatives:
                            ended = True
                        elif 100 * score <= high * window[1]:
                            window[2] += 1
                            found.append((a, window[0], window[2], i, window[1], score))
                    if ended:
                        still = [w for w in still if 100 * score >= low * w[1] and w[2] < negatives]
            if found:
                kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                arrays = [pa.array(column, kind) for column, kind in zip(zip(*found), kinds)]
                yield pa.RecordBatch.from_arrays(arrays, [field.split()[0] for field in FOUND.split(", ")])

    return run


def mine_hard_negatives(
    rows: DataFrame,
    is_anchor: Column,
    key: str = "vec_id",
    vector: str = "embedding",
    label: str = "label",
    scale: int = 256,
    positives: int = 5,
    negatives: int = 5,
    low: int = 80,
    high: int = 100,
) -> DataFrame:
    """For every row that `is_anchor` selects: its `positives` best other rows of the same label,
    and for each of these the first `negatives` rows of other labels that score `low` to `high`
    per cent of what it does.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score, negative_score.
    A score is the inner product of vectors whose components are floor(scale * x); it must fit
    into 64 bits. Higher scores come first, and equal ones by smaller key. A positive without
    such negatives has no rows.

    Rows with a null key, label or vector, or with a null or non-finite component, take no
    part. Of rows that share a key, the one with the smallest label and vector counts. Vectors
    meet others of their own length only. Other columns are ignored."""
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    known = rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & F.col(vector).isNotNull() & sound)
    one = known.groupBy(F.col(key).cast("long").alias("id")).agg(
        F.min(F.struct(F.col(label).alias("label"), F.col(vector).alias("vector"), is_anchor.alias("anchor"))).alias("row")
    )
    one = one.select("id", "row.*", F.size("row.vector").alias("length"))
    count = known.agg(F.count("*"), F.count_if(is_anchor)).first()
    row_blocks = max(-(-count[0] // ROWS), min(64, -(-count[0] // 4096)), 1)
    anchor_blocks = max(-(-count[1] // ANCHORS), 1)

    def dealt(side: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other)
        return side.select("id", "label", "vector", "length", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own), every)

    meeting = ["length", "row_block", "anchor_block"]
    left = dealt(one.where("anchor"), "anchor_block", anchor_blocks, "row_block", row_blocks).groupBy(*meeting)
    right = dealt(one, "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy(*meeting)

    def score(anchors: pa.Table, others: pa.Table) -> pa.Table:
        if not len(anchors) or not len(others):
            return pa.table({"key": pa.array([], pa.binary())})
        keys = candidates(anchors, others, scale, positives, negatives, low / 100)
        fixed = pa.FixedSizeBinaryArray.from_buffers(pa.binary(KEY.itemsize), len(keys), [None, pa.py_buffer(keys.tobytes())])
        return pa.table({"key": fixed.cast(pa.binary())})

    keys = left.cogroup(right).applyInArrow(score, "key binary")
    ordered = keys.repartition(F.substring("key", 1, 8)).sortWithinPartitions("key")
    return ordered.mapInArrow(windows(positives, negatives, low, high), FOUND)
