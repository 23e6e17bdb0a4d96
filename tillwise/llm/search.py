"""Ranked search of many queries over all documents, without scoring every document.

A segment of documents has one posting list for each query term, with every posting's share of
the score. A sparse table over each list gives the largest share within any interval of
documents. Their sum over a query's terms bounds all scores of the interval, so intervals are
searched best first: the document with the largest single share is scored and the interval is
split there, until no bound reaches the scores already found.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute
import pyspark.sql.functions as F
from pyspark.sql import DataFrame, Window

from tillwise.llm.links import keep
from tillwise.llm.words import SEGMENT, RollingHash, lower_ascii, slices, text_bytes

#: Postings of a segment.
SEGMENT_POSTINGS = 1 << 20
#: Queries whose terms go to every task at once, and their bytes; more are searched in turns.
QUERIES, QUERY_BYTES = 20_000, 16 << 20
#: Intervals of a query that are looked at together.
FRONT = 64

#: Bytes of terms: digits, ASCII letters and everything beyond ASCII.
_IN_TERM = np.isin(np.arange(256), [*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)])


def terms(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms of a text column, and the len + 1 bounds between texts in terms."""
    data, bounds = text_bytes(column)
    inside = np.zeros(len(data) + len(bounds), bool)
    # A gap between texts keeps their terms apart.
    shift = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside[np.arange(len(data)) + shift] = _IN_TERM[data]
    edges = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    gaps = bounds[:-1] + np.arange(len(bounds) - 1)
    text = np.searchsorted(gaps, edges[::2], "right") - 1
    starts, ends = edges[::2] - text, edges[1::2] - text
    hashes, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        to = max(at + 1, int(np.searchsorted(ends, starts[at] + SEGMENT, "right")))
        rolling = RollingHash(lower_ascii(data[starts[at] : ends[to - 1]]))
        hashes[at:to] = rolling.of(starts[at:to] - starts[at], ends[at:to] - starts[at])
        at = to
    return hashes, np.searchsorted(text, np.arange(len(bounds)))


class Postings:
    """Posting lists of one segment, end to end, ordered by term and document.

    `strength` is a posting's share of the score before the term's weight. `best[k]` has, for
    each posting, the place of the strongest of the 2^k postings from there on; it is only read
    within one list."""

    def __init__(self, documents: int, term: np.ndarray, document: np.ndarray, strength: np.ndarray, terms: int):
        order = np.argsort(term, kind="stable")
        self.documents, self.document, self.strength = documents, document[order], strength[order]
        self.bounds = np.searchsorted(term[order], np.arange(terms + 1))
        self.keys = term[order].astype(np.int64) * documents + self.document
        self.best = [np.arange(len(order), dtype=np.int32)]
        longest, size = int(np.diff(self.bounds).max(initial=0)), 1
        while 2 * size <= longest:
            a, b = self.best[-1][:-size], self.best[-1][size:]
            self.best.append(np.where(self.strength[a] >= self.strength[b], a, b))
            size *= 2
        self.levels = np.concatenate(([0], np.floor(np.log2(np.arange(1, longest + 1))))).astype(np.int64)
        self.offsets = np.cumsum([0, *map(len, self.best)])[:-1]
        self.table = np.concatenate(self.best)

    def strongest(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The place of the strongest posting in each range; any place if it is empty."""
        level = self.levels[np.maximum(end - start, 0)]
        at = self.offsets[level]
        last = np.maximum(end - (1 << level), 0)
        a, b = self.table[at + np.minimum(start, len(self.keys) - 1)], self.table[at + last]
        return np.where(self.strength[a] >= self.strength[b], a, b)

    def search(self, terms: np.ndarray, weights: np.ndarray, most: int, worst: tuple[int, int]) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores of a query of these terms, as far as they can be among the `most`
        best: `worst` is the lowest score that can still do so, and the last document with it.

        An interval is a row of `starts` and `ends`, the range of postings that each term has
        in it, with the places of the strongest ones, their shares, and its first document."""
        filled = self.bounds[terms] < self.bounds[terms + 1]
        terms, weights = terms[filled], weights[filled]
        found, scores = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(terms):
            return found, scores
        lists = self.bounds[terms][None, :], self.bounds[terms + 1][None, :]
        front = [*lists, *self._shares(*lists, weights), np.zeros(1, np.int64)]
        while len(front[0]):
            bound = front[3].sum(axis=1)
            open_ = (bound > worst[0]) | ((bound == worst[0]) & (front[4] <= worst[1]))
            front, bound = [column[open_] for column in front], bound[open_]
            now = np.zeros(len(bound), bool)
            now[np.argpartition(-bound, FRONT)[:FRONT] if len(bound) > FRONT else slice(None)] = True
            starts, ends, top, shares, first = (column[now] for column in front)
            # Each interval is split at the document with the largest share of its bound.
            split = self.document[top[np.arange(len(top)), shares.argmax(axis=1)]] if len(top) else first
            at = np.clip(np.searchsorted(self.keys, terms[None, :] * self.documents + split[:, None]), starts, ends)
            own = np.minimum(at, len(self.keys) - 1)
            hit = (at < ends) & (self.document[own] == split[:, None])
            found = np.concatenate((found, split))
            scores = np.concatenate((scores, (np.where(hit, self.strength[own], 0) * weights).sum(axis=1)))
            best = np.lexsort((found, -scores))[:most]
            found, scores = found[best], scores[best]
            if len(found) == most and (scores[-1], -found[-1]) > (worst[0], -worst[1]):
                worst = int(scores[-1]), int(found[-1])
            halves = np.concatenate((starts, at + hit)), np.concatenate((at, ends))
            new = [*halves, *self._shares(*halves, weights), np.concatenate((first, split + 1))]
            front = [np.concatenate((column[~now], more)) for column, more in zip(front, new)]
        able = (scores > worst[0]) | ((scores == worst[0]) & (found <= worst[1]))
        return found[able], scores[able]

    def _shares(self, starts: np.ndarray, ends: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each term's strongest posting in each interval, and the most it adds to a score."""
        top = self.strongest(starts, ends)
        return top, np.where(starts < ends, self.strength[top] * weights, 0)


def query_blocks(queries: DataFrame, key: str):
    """The queries' keys and texts, in turns of a bounded number and size."""
    known = queries.where(F.col(key).isNotNull()).groupBy(F.col(key).cast("long").alias("id")).agg(F.min("text").alias("text"))
    known = known.where("text IS NOT NULL")
    count, size = known.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    turns = max(-(-count // QUERIES), -(-size // QUERY_BYTES), 1)
    for turn in range(turns):
        yield known.where(F.pmod(F.xxhash64("id"), F.lit(turns)) == turn).toArrow()


def index(documents: DataFrame, vocabulary: np.ndarray, key: str) -> DataFrame:
    """Each document's number of terms `n`, and which terms of the vocabulary it has how often."""

    def run(batches):
        for batch in batches:
            at = 0
            for part in slices(batch["text"]):
                hashes, bounds = terms(part)
                place = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[place] == hashes
                document = np.repeat(np.arange(len(part)), np.diff(bounds))[known]
                pairs, counts = np.unique(document * len(vocabulary) + place[known], return_counts=True)
                lists = pa.array(np.searchsorted(pairs, np.arange(len(part) + 1) * len(vocabulary)), pa.int32())
                columns = [
                    batch["id"].slice(at, len(part)),
                    pa.array(np.diff(bounds), pa.int64()),
                    pa.ListArray.from_arrays(lists, pa.array(pairs % len(vocabulary), pa.int32())),
                    pa.ListArray.from_arrays(lists, pa.array(counts, pa.int32())),
                ]
                at += len(part)
                yield pa.RecordBatch.from_arrays(columns, ["id", "n", "terms", "counts"])

    known = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), "text")
    return known.mapInArrow(run, "id long, n long, terms array<int>, counts array<int>")


def segments(batches):
    """Postings of consecutive documents, few enough to hold: ids in order, their lengths, and
    each posting's document, term and count."""
    for batch in batches:
        counts = pa.compute.list_value_length(batch["terms"]).to_numpy()
        bounds = np.concatenate(([0], np.cumsum(counts)))
        part = bounds[1:] // SEGMENT_POSTINGS
        for i in np.unique(part):
            a, b = np.searchsorted(part, [i, i + 1])
            rows = batch.slice(a, b - a)
            ids = rows["id"].to_numpy()
            order = np.argsort(ids, kind="stable")
            place = np.empty(len(ids), np.int64)
            place[order] = np.arange(len(ids))
            document = np.repeat(place, counts[a:b])
            by_document = np.argsort(document, kind="stable")
            term, count = (rows[name].flatten().to_numpy()[by_document].astype(np.int64) for name in ("terms", "counts"))
            yield ids[order], rows["n"].to_numpy()[order], document[by_document], term, count


def rank_documents(documents: DataFrame, queries: DataFrame, most: int = 20, key: str = "doc_id", query_key: str = "item_id") -> DataFrame:
    """The `most` best documents(key, text, ...) for each of queries(query_key, text, ...).

    Returns the query's key, rank (from 1), the document's key and score (above 0, best first;
    equal scores by ascending key). Terms are runs of ASCII letters and digits and of all other
    than ASCII characters; only A-Z count as a-z. Rare terms weigh more, and each further
    occurrence in a document, or in a longer one, adds less. Terms that a query repeats count
    again. Scores are whole numbers, so they do not depend on the order of sums.

    Null, empty and blank texts have no terms: such documents and queries are never in the
    result. Rows with a null key take no part. Of queries that share a key, the one with the
    smallest text counts; documents that share a key are ranked one by one. Other columns are
    ignored. Terms are told apart by 64-bit hashes."""
    results = []
    for block in query_blocks(queries, query_key):
        hashes, bounds = terms(block["text"].combine_chunks())
        vocabulary = np.unique(hashes)
        if not len(vocabulary):
            vocabulary = np.zeros(1, np.uint64)
        postings = keep(index(documents, vocabulary, key), "postings")
        total, length = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
        having = np.zeros(len(vocabulary))
        for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            having[row["term"]] = row["count"]
        weight = np.floor(1000 * np.log((2 * total + 2) / (2 * having + 1))).astype(np.int64)
        wanted = []
        for i, a, b in zip(block["id"].to_pylist(), bounds[:-1], bounds[1:]):
            term, times = np.unique(np.searchsorted(vocabulary, hashes[a:b]), return_counts=True)
            useful = weight[term] > 0
            wanted.append((i, term[useful], (weight[term] * times)[useful]))
        results.append(postings.mapInArrow(searcher(wanted, len(vocabulary), total, length, most), "query long, id long, score long"))
    found = reduce(DataFrame.unionAll, results)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
    return ranked.select(F.col("query").alias(query_key), "rank", F.col("id").alias(key), "score")


def searcher(wanted: list, vocabulary: int, total: int, length: int, most: int):
    """A function from a task's postings to the best documents it has for each query.

    What one segment has found narrows the search in the next."""

    def run(batches):
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64)) for _ in wanted]
        for ids, n, document, term, count in segments(batches):
            longer = 75 + 25 * n * total // max(length, 1)
            lists = Postings(len(ids), term, document, 10**9 * count // (1000 * count + 12 * longer[document]), vocabulary)
            for q, (_, own, weights) in enumerate(wanted):
                known, scores = best[q]
                worst = 1, len(ids)
                if len(known) == most:
                    # Documents of this segment with the same score count if their ids are smaller.
                    worst = int(scores[-1]), int(np.searchsorted(ids, known[-1])) - 1
                found, more = lists.search(own, weights, most, worst)
                known, scores = np.concatenate((known, ids[found])), np.concatenate((scores, more))
                order = np.lexsort((known, -scores))[:most]
                best[q] = known[order], scores[order]
        queries = np.repeat([i for i, *_ in wanted], [len(known) for known, _ in best]).astype(np.int64)
        columns = [queries, *(np.concatenate([np.zeros(0, np.int64), *column]) for column in zip(*best))] if best else [np.zeros(0, np.int64)] * 3
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["query", "id", "score"])

    return run
