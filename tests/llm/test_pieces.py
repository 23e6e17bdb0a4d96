"""Sampled segmentations: exact round trips, and frequencies against full enumeration."""

from __future__ import annotations

import tracemalloc
from collections import Counter

import numpy as np

from corpus_pipeline import into_pieces
from tillwise.llm.pieces import SLICE_BYTES, Lattice, decode, encode, vocabulary

SCHEMA = "doc_id long, text string, pieces string, extra int"


def test_all_segmentations_decode_to_the_text(spark):
    texts = [None, "", " ", "  two  spaces ", "a", "Hello world, hello again!\n\tNew line", "Größe déjà vu ñandú 你好 🙂 \u0001", "word " * 3000]
    rows = [(i, t, "old", i) for i, t in enumerate(texts)] + [(5, texts[5], "old", 9)]
    found = encode(spark.createDataFrame(rows, SCHEMA), samples=3)
    for r in found.select("text", "extra", "pieces", decode()("pieces.ids").alias("plain")).collect():
        assert r.plain == (r.text or "")
        sampled = [tuple(s.ids) for s in r.pieces.samples]
        assert len(set(sampled)) == len(sampled) >= 1
        model = vocabulary(None, 1.0).model
        assert {model.decode(list(ids)) for ids in sampled} == {r.text or ""}
        assert all(s.log_inclusion <= 1e-9 and s.log_probability <= 1e-9 for s in r.pieces.samples)
    assert encode(spark.createDataFrame([], SCHEMA)).count() == 0


def all_ways(model, text: str) -> list[tuple[int, ...]]:
    """Every sequence of pieces that spells the text, found by trying all."""
    ids = {model.id_to_piece(i): i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))}

    def ways(left: str) -> list[tuple[int, ...]]:
        starts = [n for n in range(1, len(left) + 1) if left[:n] in ids]
        return [(ids[left[:n]], *rest) for n in starts for rest in ways(left[n:])] if left else [()]

    return ways(text)


def test_samples_follow_their_probabilities():
    """First samples are drawn by probability, and pairs as drawing without replacement has it."""
    known = vocabulary(None, 1.0)
    lattice = Lattice(known, [np.array(known.model.encode("then ing"))])
    options = all_ways(known.model, "\u2581then\u2581ing")
    chance = {o: np.exp(known.weight[list(o)].sum()) for o in options}
    total = sum(chance.values())
    chance = {o: c / total for o, c in chance.items()}
    draws = 4000
    first, pairs = Counter(), Counter()
    for i in range(draws):
        one, two = (tuple(map(int, w)) for w, _, _ in lattice.sample(lattice.words[0], 2, np.random.default_rng(i)))
        assert one != two
        first[one] += 1
        pairs[one, two] += 1
    for o in sorted(options, key=chance.get)[-5:]:
        assert abs(first[o] / draws - chance[o]) < 4 * np.sqrt(chance[o] / draws)
        for other in sorted(options, key=chance.get)[-4:]:
            if other != o:
                expected = chance[o] * chance[other] / (1 - chance[o])
                assert abs(pairs[o, other] / draws - expected) < 4 * np.sqrt(expected / draws) + 0.002
    everything = lattice.sample(lattice.words[0][:1], 10_000, np.random.default_rng(1))
    assert len(everything) == len(all_ways(known.model, "\u2581then"))
    assert all(inclusion == 0 for _, _, inclusion in everything)


def test_every_segmentation_can_be_drawn():
    """Also those with pieces across the plain encoding's boundaries, or with more than three
    pieces for one of its own; each with its exact probability."""
    known = vocabulary(None, 1.0)
    for text in ("unhappily", "  tokenized", "xqzthe"):
        plain = np.array(known.model.encode(text))
        lattice = Lattice(known, [np.zeros(0, np.int32), plain, plain[:1]])
        options = all_ways(known.model, "\u2581" + text.replace(" ", "\u2581"))
        total = np.log(sum(np.exp(known.weight[list(o)].sum()) for o in options))
        drawn = {tuple(map(int, ids)): log_p for ids, log_p, _ in lattice.sample(lattice.words[1], 100_000, np.random.default_rng(5))}
        assert set(drawn) == set(options) and tuple(map(int, plain)) in drawn
        assert all(abs(log_p - known.weight[list(o)].sum() + total) < 1e-6 for o, log_p in drawn.items())


def test_pipeline_samples_pieces_across_plain_ones(spark):
    """The pipeline's last stage draws pieces that reach over a boundary of the plain encoding."""
    docs = spark.createDataFrame([(i, "unhappily tokenized") for i in range(300)], "doc_id long, text string")
    model, across = vocabulary(None, 1.0).model, 0

    def ends(ids) -> set[int]:
        return set(np.cumsum([len(model.id_to_piece(i)) for i in ids]).tolist())

    for row in into_pieces(spark, docs, "").collect():
        across += sum(not ends(row.ids) <= ends(sample.ids) for sample in row.samples)
    assert across > 0


def test_a_slice_of_different_words_takes_little_memory():
    """Even if no word comes twice, the lattice of the text that is held at once stays small."""
    random = np.random.default_rng(0)  # the words are made up for the test
    text = " ".join("".join(w) for w in random.choice(list("aeioulnrst"), (SLICE_BYTES // 8, 7)))
    known = vocabulary(None, 1.0)
    plain = [np.array(known.model.encode(text), np.int32)]
    tracemalloc.start()
    Lattice(known, plain)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 300 << 20
