"""Remove every stretch of text that already occurred earlier in the corpus.

All stretches of `length` bytes ("windows") of all documents are compared. A suffix array
finds equal windows: sorted, they are neighbours. Sorting every byte's suffix would move each
byte of the corpus dozens of times, so the corpus is first reduced, without loss:

1. Each window has an anchor, the 32 bytes within it whose hash is smallest. Equal windows
   have equal anchors at the same place. Windows that share an anchor's position form a block.
2. A block whose anchor occurs in no other text cannot repeat. One that equals an earlier
   block repeats whole. What is left are blocks with the same anchor in different text.
3. Those go, grouped by anchor, through the difference-cover suffix sort, and neighbours in
   its order are compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, Window
from pyspark.sql.types import ArrayType, BinaryType, LongType, StringType, StructField, StructType

from tillwise.llm.links import keep
from tillwise.llm.suffix_array import equal_prefixes, suffix_array
from tillwise.llm.words import RollingHash, mix, slices, text_bytes

ANCHOR = 32
#: Window starts of a document handled at once.
SEGMENT = (1 << 20) - 4096
#: Bytes gathered before they are sorted, so many rows more at most. Sorting takes over a hundred
#: times as much memory.
SORTED_BYTES = 1 << 20
SORTED_ROWS = 1000
#: An anchor in more different blocks than this has its windows dealt out one by one.
CROWDED = 5_000
#: Blocks to look up are broadcast up to this many (16 bytes each), and joined by a shuffle beyond.
MOST_BROADCAST_ROWS = 2_000_000
SPAN = StructType([StructField("start", LongType()), StructField("end", LongType())])


def text_blocks(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor hash, content hash, first window start and number of windows of each block."""
    parts = []
    for at in range(0, max(0, len(data) - length + 1), SEGMENT):
        piece = data[at : at + SEGMENT + length - 1]
        rolling = RollingHash(piece)
        grams = rolling.every(ANCHOR)
        # The position in the low bits makes the leftmost of equal hashes the smallest.
        low = np.uint64(21)
        keys = (grams >> low << low) | np.arange(len(grams), dtype=np.uint64)
        width, have = length - ANCHOR + 1, 1
        least = keys
        while have * 2 <= width:
            least = np.minimum(least[:-have], least[have:])
            have *= 2
        windows = len(piece) - length + 1
        least = np.minimum(least[:windows], least[width - have : width - have + windows])
        anchors = (least & np.uint64((1 << 21) - 1)).astype(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        count = np.diff(np.append(first, windows))
        anchor = anchors[first]
        shape = ((anchor - first) << 21 | count).astype(np.uint64)
        parts.append((grams[anchor], mix(rolling.of(first, first + count + length - 1) + shape), first + at, count))
    if not parts:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(column) for column in zip(*parts))


def numbered(documents: DataFrame) -> DataFrame:
    """documents with a text that is not null and a place in the corpus, _doc and _nth.

    _doc is the doc_id, with nulls first. Rows that share one are told apart by _nth, in the
    order of their texts."""
    named = documents.withColumns({"text": F.coalesce("text", F.lit("")), "_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))})
    if named.groupBy("_doc").count().where("count > 1").isEmpty():
        return named.withColumn("_nth", F.lit(0))
    return named.withColumn("_nth", F.row_number().over(Window.partitionBy("_doc").orderBy("text")))


def block_rows(length: int):
    """From batches of (_doc, _nth, text) to one row for each block.

    Of equal blocks in a batch, all but the earliest are known to repeat. They get a random
    anchor, so that a text with very many copies does not crowd one task later."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in slices(batch["text"]):
                doc, nth = (batch[c].slice(at, len(part)).to_numpy() for c in ("_doc", "_nth"))
                at += len(part)
                data, bounds = text_bytes(part)
                order = np.lexsort((nth, doc))
                found = [text_blocks(data[bounds[i] : bounds[i + 1]], length) for i in order]
                anchor, block, first, count = (np.concatenate(c) for c in zip(*found))
                owner = np.repeat(order, [len(f[0]) for f in found])
                repeats = np.ones(len(block), bool)
                repeats[np.unique(block, return_index=True)[1]] = False
                anchor = np.where(repeats, mix(block + np.arange(len(block), dtype=np.uint64)), anchor)
                columns = [(anchor >> np.uint64(1)).astype(np.int64), block.view(np.int64), doc[owner], nth[owner].astype(np.int32), first, count.astype(np.int32), repeats]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "block", "_doc", "_nth", "first", "count", "repeats"])

    return run


BLOCKS = "anchor long, block long, _doc long, _nth int, first long, count int, repeats boolean"


def sort_blocks(blocks: DataFrame) -> DataFrame:
    """Blocks that repeat whole (repeats) and those that only a closer look can judge, with
    their anchor and whether it is crowded."""
    # Hashed and sorted by anchor once, for both windows.
    dealt = blocks.repartition(F.col("anchor"))
    same = Window.partitionBy("anchor", "block").orderBy("_doc", "_nth", "first")
    judged = dealt.withColumn("nth_copy", F.row_number().over(same))
    different = F.sum(F.when(F.col("nth_copy") == 1, 1).otherwise(0)).over(Window.partitionBy("anchor"))
    judged = judged.withColumn("different", different).where("repeats OR nth_copy > 1 OR different > 1")
    return judged.select("anchor", "_doc", "_nth", "first", "count", (F.col("repeats") | (F.col("nth_copy") > 1)).alias("repeats"), (F.col("different") > CROWDED).alias("crowded"))


def unit_rows(length: int):
    """From documents with the blocks to look at, to the bytes of those blocks.

    A crowded anchor's blocks come as single windows, keyed by their content."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                text = row["text"].encode()
                keys, firsts, pieces = [], [], []
                for b in row["blocks"]:
                    starts = range(b["first"], b["first"] + b["count"]) if b["crowded"] else [b["first"]]
                    size = length if b["crowded"] else b["count"] + length - 1
                    for start in starts:
                        piece = text[start : start + size]
                        pieces.append(piece)
                        firsts.append(start)
                        keys.append(int.from_bytes(hashlib.blake2b(piece, digest_size=8).digest()) >> 1 if b["crowded"] else b["anchor"])
                n = len(keys)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(keys, pa.int64()), pa.array([row["_doc"]] * n, pa.int64()), pa.array([row["_nth"]] * n, pa.int32()), pa.array(firsts, pa.int64()), pa.array(pieces, pa.binary())],
                    ["anchor", "_doc", "_nth", "first", "bytes"],
                )

    return run


def repeated_runs(length: int):
    """From blocks' bytes, sorted by anchor, to the stretches that repeat an earlier window."""

    def judge(table: pa.Table) -> pa.RecordBatch:
        table = table.sort_by([("_doc", "ascending"), ("_nth", "ascending"), ("first", "ascending")])
        doc, nth, first = (table[c].to_numpy() for c in ("_doc", "_nth", "first"))
        column = table["bytes"].combine_chunks().cast(pa.large_binary())
        bounds = np.frombuffer(column.buffers()[1], np.int64)[: len(column) + 1]
        data = np.frombuffer(column.buffers()[2], np.uint8)[: bounds[-1]]
        sizes = np.diff(bounds)
        window = np.zeros(len(data), bool)
        counts = sizes - length + 1
        starts = np.repeat(bounds[:-1] - np.concatenate(([0], np.cumsum(counts)[:-1])), counts) + np.arange(counts.sum())
        window[starts] = True
        order = suffix_array(data.astype(np.int64) + 1)
        order = order[window[order]]
        group = np.concatenate(([0], np.flatnonzero(~equal_prefixes(data, order[:-1], order[1:], length)) + 1))
        # Blocks stand in corpus order, so the smallest position of a group is its earliest.
        window[np.minimum.reduceat(order, group)] = False
        again = np.flatnonzero(window)
        owner = np.searchsorted(bounds, again, "right") - 1
        opens = np.flatnonzero((np.diff(again, prepend=-2) != 1) | (np.diff(owner, prepend=-1) != 0))
        closes = np.append(opens[1:], len(again)) - 1
        begin = first[owner[opens]] + again[opens] - bounds[owner[opens]]
        columns = [doc[owner[opens]], nth[owner[opens]], begin, (closes - opens + 1).astype(np.int32)]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["_doc", "_nth", "first", "count"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for rows in (batch.slice(at, SORTED_ROWS) for batch in batches for at in range(0, len(batch), SORTED_ROWS)):
            held.append(pa.Table.from_batches([rows]))
            if sum(t.nbytes for t in held) < SORTED_BYTES:
                continue
            table = pa.concat_tables(held).combine_chunks()
            keys = table["anchor"].to_numpy()
            last = int(np.searchsorted(keys, keys[-1]))
            if last and table.slice(last).nbytes < SORTED_BYTES:
                yield judge(table.slice(0, last))
                held = [table.slice(last)]
            else:
                # Only a crowded key is as large as this. Its windows are all the same and come
                # in corpus order, so the first stands for all when the rest is judged.
                yield judge(table)
                held = [table.slice(last, 1)]
        if held:
            yield judge(pa.concat_tables(held))

    return run


def cut_out(as_text: bool):
    """The part of each text outside the spans, and the spans joined where they touch.

    The part is bytes or, with `as_text`, text without the characters that a span cuts in two."""
    kept_type = pa.string() if as_text else pa.binary()
    result = pa.struct([("kept", kept_type), ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))])

    @F.arrow_udf(StructType([StructField("kept", StringType() if as_text else BinaryType()), StructField("removed", ArrayType(SPAN))]))
    def run(text: pa.Array, spans: pa.Array) -> pa.Array:
        parts, at = [], 0
        for part in slices(text):
            out = []
            for one, found in zip(part, spans.slice(at, len(part))):
                data = one.as_py().encode()
                merged: list[list[int]] = []
                for span in sorted((s["start"], s["end"]) for s in found.as_py() or ()):
                    if merged and span[0] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], span[1])
                    else:
                        merged.append(list(span))
                edges = [0, *(edge for span in merged for edge in span), len(data)]
                pieces = [data[a:b] for a, b in zip(edges[::2], edges[1::2])]
                kept = "".join(piece.decode(errors="ignore") for piece in pieces) if as_text else b"".join(pieces)
                out.append({"kept": kept, "removed": [{"start": a, "end": b} for a, b in merged]})
            parts.append(pa.array(out, result))
            at += len(part)
        return pa.concat_arrays(parts) if parts else pa.array([], result)

    # A deterministic function would run again, in workers of its own, for each filter on its result.
    return run.asNondeterministic()


def cut_repeats(documents: DataFrame, length: int = 100, as_text: bool = False) -> DataFrame:
    """Add `cut` to documents(doc_id, text, ...): the struct (kept, removed).

    `removed` lists the stretches, as (start, end) in UTF-8 bytes, that are covered by strings
    of `length` bytes (64 or more) which also start earlier: in a document with a smaller
    doc_id or earlier in the same one; they may overlap. All strings are judged on the input.
    `kept` has the remaining bytes; a cut may fall within a character. With `as_text`, it is text,
    and such characters are left out.

    A null text counts as empty. A null doc_id comes before all others. Rows that share a
    doc_id come in the order of their texts, so that of repeated rows one keeps its text. An
    existing column `cut` is replaced, others pass through."""
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be {2 * ANCHOR} or more")
    texts = numbered(documents.select("doc_id", "text")).select("_doc", "_nth", "text")
    judged = keep(sort_blocks(texts.mapInArrow(block_rows(length), BLOCKS)), "repeated-blocks")
    unclear = judged.where("NOT repeats")
    wanted = unclear.groupBy("_doc", "_nth").agg(F.collect_list(F.struct("anchor", "first", "count", "crowded")).alias("blocks"))
    if unclear.count() <= MOST_BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    units = texts.join(wanted, ["_doc", "_nth"]).mapInArrow(unit_rows(length), "anchor long, _doc long, _nth int, first long, bytes binary")
    sorted_units = units.repartition(F.col("anchor")).sortWithinPartitions("anchor", "_doc", "_nth", "first")
    again = sorted_units.mapInArrow(repeated_runs(length), "_doc long, _nth int, first long, count int")
    runs = judged.where("repeats").select("_doc", "_nth", "first", "count").unionByName(again)
    span = F.struct(F.col("first").alias("start"), (F.col("first") + F.col("count") + (length - 1)).alias("end"))
    spans = runs.groupBy(F.col("_doc").alias("_d"), F.col("_nth").alias("_n")).agg(F.collect_list(span).alias("_spans"))
    rows = numbered(documents)
    joined = rows.join(spans, (F.col("_doc") == F.col("_d")) & (F.col("_nth") == F.col("_n")), "left")
    return joined.withColumn("cut", cut_out(as_text)("text", "_spans")).drop("_doc", "_nth", "_d", "_n", "_spans")
