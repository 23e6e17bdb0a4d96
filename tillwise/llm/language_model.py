"""How likely texts are, by a log-bilinear neural language model.

Frequent words, the end of a text and groups of rarer words with the same ending are the
model's symbols. The vectors of the two symbols before a place predict a vector, and its
products with all symbols' output vectors give the logits of the next one. The model learns
by telling real next symbols from noise, which needs no normalising; scores are normalised.
A rare word's probability is its symbol's times its share of that symbol's words, from counts
over all training documents, so the probabilities of all known words and one unknown word for
each ending add up to one.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyspark.sql.functions as F
from pyspark.sql import Column, DataFrame

from tillwise.llm.links import keep
from tillwise.llm.words import slices, words_and_endings

ENDING = 3
#: Contexts whose normalisation a worker keeps (12 bytes each).
CONTEXTS = 1 << 21
END_OF_TEXT = 1  # the hash that stands for the end of a text among the words


@dataclass
class Symbols:
    """The word symbols by ascending hash, then `rare` symbols for endings; symbol 0 is the
    end of a text."""

    words: np.ndarray
    rare: int = 255

    def __len__(self) -> int:
        return 1 + len(self.words) + self.rare

    def of(self, words: np.ndarray, endings: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1) if len(self.words) else np.zeros(len(words), np.int64)
        known = self.words[at] == words if len(self.words) else np.zeros(len(words), bool)
        return np.where(known, 1 + at, 1 + len(self.words) + (endings % np.uint64(self.rare)).astype(np.int64))


@dataclass
class LanguageModel:
    symbols: Symbols
    inputs: np.ndarray
    mixing: np.ndarray
    outputs: np.ndarray
    bias: np.ndarray
    places: int = 0  # that each pass learned from
    name: str = field(default_factory=lambda: uuid.uuid4().hex)

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.mixing, self.outputs, self.bias]

    def predicted(self, contexts: np.ndarray) -> np.ndarray:
        return self.inputs[contexts[:, 0]] @ self.mixing[0] + self.inputs[contexts[:, 1]] @ self.mixing[1]

    def log_probabilities(self, contexts: np.ndarray, following: np.ndarray) -> np.ndarray:
        """Natural log probability of each following symbol."""
        n = len(self.symbols)
        distinct, which = np.unique(contexts[:, 0] * n + contexts[:, 1], return_inverse=True)
        vectors = self.predicted(np.stack((distinct // n, distinct % n), axis=1))
        # Contexts come back throughout the corpus, so a worker keeps what it has normalised.
        codes, totals = remembered(self.name)
        slot = distinct % len(codes)
        total, new = totals[slot], np.flatnonzero(codes[slot] != distinct)
        total[new] = self.log_totals(vectors[new])
        codes[slot[new]], totals[slot[new]] = distinct[new], total[new]
        return np.einsum("ij,ij->i", vectors[which], self.outputs[following]) + self.bias[following] - total[which]

    def log_totals(self, vectors: np.ndarray, batch: int = 512) -> np.ndarray:
        """Log of the sum of all symbols' exponentiated logits, for each predicted vector."""
        out = np.empty(len(vectors), np.float32)
        for at in range(0, len(vectors), batch):
            logits = vectors[at : at + batch] @ self.outputs.T
            logits += self.bias
            most = logits.max(axis=1, keepdims=True)
            logits -= most
            out[at : at + batch] = most[:, 0] + np.log(np.exp(logits, out=logits).sum(axis=1))
        return out


@lru_cache(maxsize=1)
def remembered(name: str) -> tuple[np.ndarray, np.ndarray]:
    """A worker's normalised contexts of the model of this name: codes, and logs of the totals.
    A context has one place, which it may lose to another."""
    return np.full(CONTEXTS, -1), np.zeros(CONTEXTS, np.float32)


def with_contexts(part: pa.Array, symbols: Symbols) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes with an end after each text, their symbols, the two symbols before each
    place, and the text that each belongs to. Before a text's start stand ends."""
    words, endings, bounds = words_and_endings(part, ENDING)
    words = np.insert(words >> np.uint64(1), bounds[1:], np.uint64(END_OF_TEXT))
    symbol = np.insert(symbols.of(np.delete(words, bounds[1:] + np.arange(len(part))), endings), bounds[1:], 0)
    owner = np.repeat(np.arange(len(part)), np.diff(bounds) + 1)
    one = np.concatenate(([0], symbol[:-1]))
    two = np.where(one == 0, 0, np.concatenate(([0], one[:-1])))
    return words, symbol, np.stack((two, one), axis=1), owner


def word_counts(documents: DataFrame, rare: int) -> DataFrame:
    """word, ending and count over all texts; the end of a text is the word END_OF_TEXT."""

    def run(batches):
        for batch in batches:
            for part in slices(batch["text"]):
                words, endings, _ = words_and_endings(part, ENDING)
                found, first, count = np.unique(words >> np.uint64(1), return_index=True, return_counts=True)
                ending = (endings[first] % np.uint64(rare)).astype(np.int32)
                columns = [np.append(found.astype(np.int64), END_OF_TEXT), np.append(ending, -1).astype(np.int32), np.append(count, len(part))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "ending", "count"])

    counted = documents.select("text").mapInArrow(run, "word long, ending int, count long")
    return keep(counted.groupBy("word", "ending").agg(F.sum("count").alias("count")), "word-counts")


def summed(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows, and the sum of the values of each."""
    order = np.argsort(rows, kind="stable")
    ordered = rows[order]
    starts = np.flatnonzero(np.diff(ordered, prepend=-1))
    return ordered[starts], np.add.reduceat(values[order], starts)


def chance(logits: np.ndarray) -> np.ndarray:
    """The logistic function, in place."""
    logits *= np.float32(0.5)
    np.tanh(logits, out=logits)
    logits += np.float32(1)
    logits *= np.float32(0.5)
    return logits


def learn(model: LanguageModel, squares: list[np.ndarray], events: np.ndarray, spread: np.ndarray, random: np.random.Generator, noise: int = 64, batch: int = 2048, rate: float = 0.3) -> None:
    """One pass of noise-contrastive estimation with Adagrad over events (symbol before the
    last, last symbol, next symbol); noise comes from the symbols' frequencies. Each step
    changes only the rows of symbols that occur in it."""
    inputs, mixing, outputs, bias = model.parameters()
    log_noise, steps = np.log(spread * noise).astype(np.float32), np.cumsum(spread)

    def change(nth: int, rows, slope: np.ndarray) -> None:
        own, square = model.parameters()[nth], squares[nth]
        slope = slope / np.float32(len(a))
        square[rows] += slope * slope
        own[rows] -= np.float32(rate) * slope / np.sqrt(square[rows])

    order = random.permutation(len(events))
    for at in range(0, len(order), batch):
        a, b, c = events[order[at : at + batch]].T
        vectors = (inputs @ mixing[0])[a] + (inputs @ mixing[1])[b]
        # One set of noise symbols serves the whole batch, so its logits are one product.
        false = np.minimum(np.searchsorted(steps, random.random(noise), "right"), len(bias) - 1)
        right = outputs[c]
        real = np.einsum("ij,ij->i", vectors, right) + (bias - log_noise)[c]
        other = vectors @ outputs[false].T
        other += (bias - log_noise)[false]
        real_slope, other_slope = chance(real) - np.float32(1), chance(other)
        to_vector = real_slope[:, None] * right + other_slope @ outputs[false]
        by_a, by_b = summed(a, to_vector), summed(b, to_vector)
        to_mixing = np.stack([inputs[rows].T @ sums for rows, sums in (by_a, by_b)])
        rows, sums = summed(np.concatenate((by_a[0], by_b[0])), np.concatenate((by_a[1] @ mixing[0].T, by_b[1] @ mixing[1].T)))
        change(0, rows, sums)
        change(1, slice(None), to_mixing)
        # The bias is learned as one more column of the output vectors.
        to_outputs = np.column_stack((real_slope[:, None] * vectors, real_slope))
        to_false = np.column_stack((other_slope.T @ vectors, other_slope.sum(axis=0)))
        rows, sums = summed(np.concatenate((c, false)), np.concatenate((to_outputs, to_false)))
        change(2, rows, sums[:, :-1])
        change(3, rows, sums[:, -1])


#: Values of the model's arrays that are added up together.
CHUNK = 1024
#: Texts are learned in this many parts, a few at a time: the arrays of the first few are soon
#: put together, so the many that follow start from a common model.
PARTS, ROUNDS = 8, ((0,), (1,), (2, 3), (4, 5, 6, 7))


def fit(documents: DataFrame, symbols: Symbols, frequency: np.ndarray, size: int = 32, passes: int = 1) -> LanguageModel:
    """Learn from every place of all texts.

    In each round every partition learns from its own texts, and the arrays of all partitions
    are averaged by their numbers of places. The bias starts at the log frequencies, so an
    untrained model is the unigram model."""
    random = np.random.default_rng(3)
    n = len(symbols)
    spread = frequency / frequency.sum()
    inputs, outputs = (random.standard_normal((n, size), np.float32) * np.float32(0.1) for _ in range(2))
    params = [inputs, np.stack([np.eye(size, dtype=np.float32)] * 2), outputs, np.log(spread).astype(np.float32)]
    shapes = [p.shape for p in params] * 2
    bounds = np.cumsum([0, *(int(np.prod(shape)) for shape in shapes)])
    state = np.concatenate([p.ravel() for p in [*params, *(np.full_like(p, 1e-2) for p in params)]])
    arrays = lambda flat: [flat[a:b].reshape(shape) for a, b, shape in zip(bounds, bounds[1:], shapes)]

    def one_round(state: np.ndarray, nth: int):
        def run(batches):
            own, seen = state.copy(), 0
            parts = arrays(own)
            model = LanguageModel(symbols, *parts[:4])
            for batch in batches:
                for part in slices(batch["text"], most_bytes=2 << 20):
                    _, symbol, contexts, _ = with_contexts(part, symbols)
                    learn(model, parts[4:], np.column_stack((contexts, symbol)), spread, np.random.default_rng((nth, len(symbol))))
                    seen += len(symbol)
            if seen:
                chunks = np.array_split(own.astype(np.float64) * seen, range(CHUNK, len(own), CHUNK))
                columns = [pa.array(np.arange(len(chunks), dtype=np.int32)), pa.array(chunks), pa.array(np.full(len(chunks), seen))]
                yield pa.RecordBatch.from_arrays(columns, ["chunk", "values", "places"])

        return run

    def added(rows: pa.Table) -> pa.Table:
        values = rows["values"].combine_chunks().flatten().to_numpy().reshape(len(rows), -1).sum(axis=0)
        return pa.table({"chunk": rows["chunk"][:1], "values": pa.array([values]), "places": [sum(rows["places"].to_pylist())]})

    schema = "chunk int, values array<double>, places long"
    part, places = F.pmod(F.xxhash64("text"), F.lit(PARTS)), 0
    for nth, parts in enumerate(ROUNDS * passes):
        learned = documents.select("text").where(part.isin(*parts)).mapInArrow(one_round(state, nth), schema)
        table = learned.groupBy("chunk").applyInArrow(added, schema).toArrow().sort_by("chunk")
        if len(table):
            seen = table["places"][0].as_py()
            places += seen
            state = (table["values"].combine_chunks().flatten().to_numpy() / seen).astype(np.float32)
    return LanguageModel(symbols, *arrays(state)[:4], places // passes)


def score_texts(documents: DataFrame, training: Column, word_symbols: int = 256, dictionary: int = 200_000) -> DataFrame:
    """Score documents(doc_id, text, ...) by a model learned from the rows where `training`.

    Adds `likelihood`, a struct: n_tokens (words and the end), n_known (tokens that training
    texts have), train_tokens, base_score and score, the log10 probability of the whole text
    by smoothed word frequencies and by the model.

    Counts and the neural part cover all training texts. The most frequent words have symbols
    of their own: `word_symbols`, or the square root of the number of distinct words if that
    is more. Counts of the `dictionary` most frequent words go to every task,
    those of other words are joined. A null or empty text has one token, its end. Rows,
    repeated or not, are scored one by one; a null `training` leaves a row out of training.
    Without any training text all words are unknown. An existing column `likelihood` is
    replaced, others pass through."""
    symbols = Symbols(np.zeros(0, np.uint64))
    learned = documents.where(training)
    counts = word_counts(learned, symbols.rare)
    total, distinct = counts.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    word_symbols = max(word_symbols, math.isqrt(distinct))
    frequent = counts.orderBy(F.desc("count"), "word").limit(dictionary).toArrow().sort_by([("count", "descending"), ("word", "ascending")])
    words, endings, numbers = (frequent[c].to_numpy() for c in ("word", "ending", "count"))
    top = np.flatnonzero(endings >= 0)[:word_symbols]
    symbols = Symbols(np.sort(words[top]).astype(np.uint64))

    # Tokens and distinct words behind each ending's symbol, without the words that have their own.
    sizes = np.zeros((symbols.rare, 2))
    for row in counts.where("ending >= 0").groupBy("ending").agg(F.sum("count").alias("count"), F.count("*").alias("words")).collect():
        sizes[row["ending"]] = row["count"], row["words"]
    np.subtract.at(sizes, endings[top], np.stack((numbers[top], np.ones(len(top))), axis=1))
    frequency = np.concatenate((numbers[endings < 0][:1] if (endings < 0).any() else [0], numbers[top][np.argsort(words[top])], sizes[:, 0])) + 1.0
    model = fit(learned, symbols, frequency)
    within = np.concatenate((np.zeros(1 + len(top)), -np.log10(sizes.sum(axis=1) + 1)))

    order = np.argsort(words)
    words, logs = words[order].astype(np.uint64), np.log10(numbers[order] + 1.0)
    own = 1 + len(top)

    @F.arrow_udf("struct<n:long,known:long,base:double,score:double,others:array<long>>")
    def score(text: pa.Array) -> pa.Array:
        out = []
        for part in slices(text, most_bytes=2 << 20):
            tokens, symbol, contexts, owner = with_contexts(part, model.symbols)
            at = np.minimum(np.searchsorted(words, tokens), max(len(words) - 1, 0))
            known = words[at] == tokens if len(words) else np.zeros(len(tokens), bool)
            log_count = np.where(known, logs[at], 0.0) if len(words) else np.zeros(len(tokens))
            neural = model.log_probabilities(contexts, symbol) / np.log(10) + within[symbol]
            neural += np.where(symbol >= own, log_count, 0.0)
            n = len(part)
            others = np.concatenate(([0], np.cumsum(np.bincount(owner, ~known, n)))).astype(np.int32)
            columns = [
                pa.array(np.bincount(owner, minlength=n)),
                pa.array(np.bincount(owner, known, n).astype(np.int64)),
                pa.array(np.bincount(owner, log_count, n)),
                pa.array(np.bincount(owner, neural, n)),
                pa.ListArray.from_arrays(pa.array(others), pa.array(tokens[~known].astype(np.int64))),
            ]
            out.append(pa.StructArray.from_arrays(columns, ["n", "known", "base", "score", "others"]))
        empty = pa.struct([("n", pa.int64()), ("known", pa.int64()), ("base", pa.float64()), ("score", pa.float64()), ("others", pa.list_(pa.int64()))])
        return pa.concat_arrays(out) if out else pa.array([], empty)

    scored = keep(documents.withColumn("likelihood", score("text")).withColumn("_row", F.monotonically_increasing_id()), "scored")
    rare = scored.select(F.col("_row").alias("_of"), F.explode("likelihood.others").alias("word")).join(counts, "word")
    rare = rare.groupBy("_of").agg(F.count("*").alias("_known"), F.sum(F.log10(F.col("count") + 1)).alias("_log"))
    log_count = F.coalesce("_log", F.lit(0.0))
    n = F.col("likelihood.n")
    result = F.struct(
        n.alias("n_tokens"),
        (F.col("likelihood.known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("likelihood.base") + log_count - n * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("likelihood.score") + log_count).alias("score"),
    )
    return scored.join(rare, F.col("_row") == F.col("_of"), "left").withColumn("likelihood", result).drop("_row", "_of", "_known", "_log")
