"""Subword pieces of texts, with several sampled segmentations for each text.

The lattice of a text has every piece of the vocabulary wherever its characters stand. A
segmentation's weight falls with the ranks of its pieces. Sampling is without replacement: every segmentation's log
probability gets Gumbel noise, and the largest sums win. They are found by a best-first
search over sets of segmentations, whose bounds are exact: a set's largest noisy value can be
drawn from its total probability alone.
"""

from __future__ import annotations

import heapq
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from tillwise.llm.words import mix, slices

MODEL = "piece_bpe_32k.model"
#: How pieces write a space.
SPACE = "\u2581"
#: Text whose lattice is held at once.
SLICE_BYTES = 1 << 19
#: Beyond all characters.
FIRST_SPECIAL = 0x110000


def processor(model_file: str | None):
    """The SentencePiece model; by default the one in the folder that TOKENIZER_DIR names."""
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model_file or os.path.join(os.environ["TOKENIZER_DIR"], MODEL))


class Vocabulary:
    """The model, its pieces by the hash of their characters, and the pieces' weights."""

    def __init__(self, model_file: str | None, smoothing: float):
        self.model = processor(model_file)
        size = self.model.get_piece_size()
        special = [self.model.is_control(i) or self.model.is_unknown(i) or self.model.is_byte(i) for i in range(size)]
        names = self.model.id_to_piece(list(range(size)))
        # A special piece counts as one character of its own, which no other piece contains.
        codes = [[FIRST_SPECIAL + i] if special[i] else list(map(ord, name)) for i, name in enumerate(names)]
        self.lengths = np.array(list(map(len, codes)))
        self.begins = np.cumsum(self.lengths) - self.lengths
        self.codes = np.concatenate(codes).astype(np.uint64)
        self.special = np.array(special)
        self.opens = np.array([name.startswith(SPACE) for name in names])
        self.blank = np.array([name.endswith(SPACE) for name in names])
        self.weight = -smoothing * np.log(np.arange(size) + 2.0)
        hashes = np.zeros(size, np.uint64)
        for nth in range(self.lengths.max()):
            on = np.flatnonzero(self.lengths > nth)
            hashes[on] = longer(hashes[on], self.codes[self.begins[on] + nth])
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[hashes >> np.uint64(42)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which hashes are those of pieces, and of which."""
        likely = np.flatnonzero(self.maybe[hashes >> np.uint64(42)])
        place = np.minimum(np.searchsorted(self.hashes, hashes[likely]), len(self.hashes) - 1)
        right = self.hashes[place] == hashes[likely]
        return likely[right], self.order[place[right]]


def longer(hashes: np.ndarray, codes: np.ndarray) -> np.ndarray:
    """Hashes of strings with one more character each."""
    return mix(hashes * np.uint64(31) + codes + np.uint64(1))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All numbers of several ranges, one after the other."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


class Lattice:
    """Every way to write some texts with the vocabulary, given their plain encodings.

    No piece reaches from one word into the next, so each different word has its part of the
    lattice once. A node is a character of a word, an edge a piece that starts there, and
    `chance` the share of an edge in all ways to write the rest of the word. `words` are the
    first nodes of each text's words."""

    def __init__(self, vocabulary: Vocabulary, plain: list[np.ndarray]):
        v, sizes = vocabulary, np.array([len(ids) for ids in plain], np.int64)
        flat = np.concatenate([np.zeros(0, np.int32), *plain]).astype(np.int64)
        new = v.special[flat] | v.opens[flat]
        new[1:] = (v.special[flat[1:]] | v.special[flat[:-1]]) | (v.opens[flat[1:]] & ~v.blank[flat[:-1]])
        new[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
        begins = np.flatnonzero(new)
        lengths = np.diff(np.append(begins, len(flat)))
        # Words are told apart by a hash of their pieces and places.
        factors = np.multiply.accumulate(np.full(lengths.max(initial=0), 0x9E3779B97F4A7C15, np.uint64))
        hashes = np.add.reduceat(mix(flat.astype(np.uint64)) * factors[ranges(np.zeros(len(lengths), np.int64), lengths)], begins) if len(begins) else np.zeros(0, np.uint64)
        _, one, word = np.unique(hashes, return_index=True, return_inverse=True)
        pieces = flat[ranges(begins[one], lengths[one])]
        codes = v.codes[ranges(v.begins[pieces], v.lengths[pieces])]
        sums = np.concatenate(([0], np.cumsum(v.lengths[pieces])))
        ends = sums[np.cumsum(lengths[one])]
        first = np.concatenate(([0], ends[:-1])).astype(np.int64)[: len(ends)]
        left = np.repeat(ends, ends - first) - np.arange(len(codes))  # characters to the end of the word

        found = []
        at, hashes = np.arange(len(codes)), np.zeros(len(codes), np.uint64)
        for length in range(1, int(v.lengths.max()) + 1):
            on = left[at] >= length
            at, hashes = at[on], hashes[on]
            hashes = longer(hashes, codes[at + length - 1])
            which, piece = v.find(hashes)
            found.append((at[which], np.full(len(which), length), piece))
        node, length, piece = (np.concatenate(column) for column in zip(*found))
        # From the ends of the words to their starts: the log of the sum over all ways to go on.
        order = np.lexsort((-length, node, left[node]))
        node, length, piece = node[order], length[order], piece[order]
        value, total = v.weight[piece], np.zeros(len(codes) + 1)
        to = np.where(length < left[node], node + length, len(codes))
        cuts = np.flatnonzero(np.diff(left[node], prepend=0, append=0))
        for a, b in zip(cuts[:-1], cuts[1:]):
            value[a:b] += total[to[a:b]]
            heads = np.flatnonzero(np.diff(node[a:b], prepend=-1))
            total[node[a:b][heads]] = np.logaddexp.reduceat(value[a:b], heads)
        order = np.argsort(node, kind="stable")
        self.node, self.piece, self.to = node[order], piece[order], np.where(to == len(codes), -1, to)[order]
        self.chance = np.exp(value - total[node])[order]
        self.starts = np.searchsorted(self.node, np.arange(len(codes) + 1))
        # Running sums over all edges; those of node i lie between i and i + 1.
        so_far = np.concatenate(([0.0], np.cumsum(self.chance)))
        self.sums = self.node + so_far[1:] - so_far[self.starts[self.node]]
        bounds = np.searchsorted(begins, np.concatenate(([0], np.cumsum(sizes))))
        self.words = [first[word[a:b]] for a, b in zip(bounds[:-1], bounds[1:])]

    def draw(self, nodes: np.ndarray, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
        """Edges from each node to the end of its word, by their chance, and whose they are."""
        owner, edges, owners = np.arange(len(nodes)), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        while len(nodes):
            at = random.random(len(nodes))
            edge = self.starts[nodes]
            # Most words stay whole, which is their first edge; only the others need a search.
            cut = np.flatnonzero(at >= self.chance[edge])
            found = np.searchsorted(self.sums, nodes[cut] + at[cut], "right")
            edge[cut] = np.clip(found, edge[cut], self.starts[nodes[cut] + 1] - 1)
            edges.append(edge)
            owners.append(owner)
            nodes = self.to[edge]
            on = nodes >= 0
            nodes, owner = nodes[on], owner[on]
        owner = np.concatenate(owners)
        order = np.argsort(owner, kind="stable")
        return np.concatenate(edges)[order], owner[order]

    def sample(self, words: np.ndarray, count: int, random: np.random.Generator) -> list[tuple[np.ndarray, float, float]]:
        """Up to `count` different segmentations: the pieces, the log probability, and the log of
        the chance that a segmentation of this probability is among the samples.

        A set on the heap has all segmentations that start like `edges` before place `at`, and
        there take none of the edges `barred`. Its bound is its largest noisy log probability."""
        bounds = [(-random.gumbel(), 0, None, None, 0, ())]
        found, serial = [], 0
        while bounds and len(found) < count:
            bound, _, edges, owner, at, barred = heapq.heappop(bounds)
            if edges is None:
                edges, owner = self.draw(words, random)
            else:
                node, word = self.node[edges[at]], owner[at]
                options = np.setdiff1d(np.arange(self.starts[node], self.starts[node + 1]), barred)
                taken = random.choice(options, p=self.chance[options] / self.chance[options].sum())
                inside = [self.to[taken]] if self.to[taken] >= 0 else []
                more, whose = self.draw(np.concatenate((inside, words[word + 1 :])).astype(np.int64), random)
                edges = np.concatenate((edges[:at], [taken], more))
                owner = np.concatenate((owner[: at + 1], whose + word + 1 - len(inside)))
            chance = self.chance[edges]
            log_before = np.concatenate(([0.0], np.cumsum(np.log(chance))))
            found.append((self.piece[edges], log_before[-1]))
            # The rest of the set, parted by the first place that differs from the new one.
            left = 1 - chance[at:]
            if barred:
                left[0] = self.chance[options[options != taken]].sum()
            open_places = np.flatnonzero(left > 0)
            mass = log_before[at + open_places] + np.log(left[open_places])
            # Gumbel noise around each part's mass, limited by the bound of the whole set.
            noisy = mass - np.log(random.exponential(size=len(mass)) + np.exp(np.minimum(mass + bound, 700)))
            for i in np.argsort(-noisy, kind="stable")[:count]:
                place, serial = int(at + open_places[i]), serial + 1
                used = (*barred, int(edges[place])) if place == at else (int(edges[place]),)
                heapq.heappush(bounds, (-noisy[i], serial, edges, owner, place, used))
        # The best segmentation left out is the threshold that the samples passed.
        limit = -bounds[0][0] if bounds else -np.inf
        return [(pieces, log_p, float(np.log(-np.expm1(-np.exp(min(log_p - limit, 700))))) if log_p - limit > -30 else log_p - limit) for pieces, log_p in found]


@lru_cache(maxsize=1)
def vocabulary(model_file: str | None, smoothing: float) -> Vocabulary:
    """Built once in each worker process."""
    return Vocabulary(model_file, smoothing)


SAMPLES = "array<struct<ids:array<int>,log_probability:double,log_inclusion:double>>"


def lists(flat: np.ndarray, lengths) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(lengths))).astype(np.int32)), flat)


def encode(documents: DataFrame, key: str = "doc_id", samples: int = 2, smoothing: float = 1.0, seed: int = 0, model_file: str | None = None) -> DataFrame:
    """Add `pieces` to documents(text, ...): the plain encoding of each text (`ids`) and up to
    `samples` different sampled segmentations (`samples`), which decode to the same text.

    Each sample has its log probability and the log of its chance to be among the samples, to
    weigh it by. Higher `smoothing` favours frequent pieces. The column `key` and `seed` seed
    a row's samples, so a rerun repeats them; rows with the same key and text, and rows whose
    key is null, get equal samples for equal texts. A text with only one segmentation has one
    sample. Null and empty texts have no pieces and one empty sample. Whole texts are encoded.
    An existing column `pieces` is replaced, others pass through."""
    rows = documents.drop("pieces").withColumn("_seed", F.xxhash64(F.lit(seed), key))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.drop("_seed").schema)
    columns = [c for c in rows.columns if c != "_seed"]

    def run(batches):
        known = vocabulary(model_file, smoothing)
        for batch in batches:
            at = 0
            # A word's part of the lattice is built once in a slice. Larger slices save no time,
            # and a lattice takes some 200 bytes for each byte of text.
            for part in slices(batch["text"], most_bytes=SLICE_BYTES):
                own = batch.slice(at, len(part))
                at += len(part)
                plain = [np.array(ids, np.int32) for ids in known.model.encode(part.fill_null("").to_pylist(), num_threads=1)]
                lattice = Lattice(known, plain)
                found, chances, inclusions, counts = [], [], [], []
                for words, start in zip(lattice.words, own["_seed"].to_numpy()):
                    drawn = lattice.sample(words, samples, np.random.default_rng(int(start) & (2**63 - 1)))
                    for ids, log_p, inclusion in drawn:
                        found.append(ids.astype(np.int32))
                        chances.append(log_p)
                        inclusions.append(inclusion)
                    counts.append(len(drawn))
                joined = lambda arrays: lists(pa.array(np.concatenate([np.zeros(0, np.int32), *arrays])), [len(a) for a in arrays])
                sampled = pa.StructArray.from_arrays([joined(found), pa.array(chances, pa.float64()), pa.array(inclusions, pa.float64())], ["ids", "log_probability", "log_inclusion"])
                pieces = pa.StructArray.from_arrays([joined(plain), lists(sampled, counts)], ["ids", "samples"])
                yield pa.RecordBatch.from_arrays([*(own[c] for c in columns), pieces], [*columns, "pieces"])

    return rows.mapInArrow(run, f"{schema}, pieces struct<ids:array<int>,samples:{SAMPLES}>")


def decode(model_file: str | None = None):
    """A function from a column of piece ids to the texts they stand for; null stays null."""

    @F.arrow_udf("string")
    def run(ids: pa.Array) -> pa.Array:
        model = vocabulary(model_file, 1.0).model
        # Row by row: a whole batch as Python numbers would take ten times its size.
        return pa.array([model.decode(one.as_py()) if one.is_valid else None for one in ids], pa.string())

    return run
