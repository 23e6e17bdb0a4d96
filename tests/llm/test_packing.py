"""Packing: every token in exactly one place, plans against all ways to cut, and tokens of
words against those of whole texts."""

from __future__ import annotations

import itertools
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tillwise.llm.packing import WORD_CUT, pack, plan
from tillwise.llm.queries import packed_sequences
from tillwise.llm.tokens import WordTokens

END = 2


@pytest.fixture(scope="module")
def tokenizer_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def test_words_have_the_tokens_of_whole_texts(tokenizer_json):
    # Made up for the test: marks that join with letters, joined words, marks of all kinds.
    texts = [None, "", " \n", "It's H̱x ẖx, don'ts!! ;: ... a.b. 3.14.", "x<|endoftext|>.  ab\u0085c", "ΑΣ. ΣΑΣ́ İstanbul, 你好。 🙂!", "Word " * 3000]
    words, whole = WordTokens(tokenizer_json), Tokenizer.from_str(tokenizer_json)
    for _ in range(2):  # new words first, then known ones
        ids, bounds = words.encode(pa.array(texts, pa.string()))
        for i, text in enumerate(texts):
            assert ids[bounds[i] : bounds[i + 1]].tolist() == whole.encode(text or "", add_special_tokens=False).ids


def waste(known, cuts, length):
    """Padding and penalties of a way to cut; cuts at other places are within a sentence."""
    sizes = [b - a for a, b in zip([0, *cuts], cuts)]
    padding = sum(length - size if size & (size - 1) else 0 for size in sizes)
    return padding + sum(known.get(c, WORD_CUT) for c in cuts[:-1]) if max(sizes) <= length else float("inf")


def test_plans_cost_no_more_than_any_other_way_to_cut():
    rnd = random.Random(4)
    for _ in range(60):
        ends = [0, *itertools.accumulate(rnd.choice([130, 256, 300, 511, 600]) for _ in range(9))]
        known = {end: rnd.choice([0, 16, 256]) for end in ends}
        cuts = plan(np.array(ends), np.array(list(known.values())), 1000, last=True)
        ways = ([*c, ends[-1]] for n in range(9) for c in itertools.combinations(ends[1:-1], n))
        assert cuts[-1] == ends[-1] and waste(known, cuts, 1000) <= min(waste(known, way, 1000) for way in ways)


@pytest.mark.parametrize("length", [16, 4096])
def test_every_token_lies_in_one_place(spark, tokenizer_json, length):
    texts = [None, "", "One. Two three!", "word " * 9000, "Same. Text.", "Same. Text.", *(f"Sentence {i}. " * i for i in range(200))]
    rows = [(None if i == 2 else i, t, 1, "own") for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "doc_id long, text string, start int, ids string").repartition(3)
    pieces, whole = pack(table, tokenizer_json, END, length).collect(), Tokenizer.from_str(tokenizer_json)
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        ids = np.frombuffer(bytes(p.ids), "<u4").tolist()
        documents[p.doc_id].append((p.start, ids, p.doc_tokens))
        sequences[p.sequence_id].append((p.offset, len(ids)))
    for i, text, *_ in rows:
        expected, found = [*whole.encode(text or "", add_special_tokens=False).ids, END], sorted(documents[i])
        assert sum((ids for _, ids, _ in found), []) == expected and {n for *_, n in found} == {len(expected)}
        assert [start for start, *_ in found] == [0, *itertools.accumulate(len(ids) for _, ids, _ in found)][:-1]
    padding = 0
    for places in sequences.values():
        places.sort()
        assert [at for at, _ in places] == [0, *itertools.accumulate(n for _, n in places)][:-1]
        total = sum(n for _, n in places)
        assert 0 < total <= length
        padding += length - total if total & (total - 1) else 0
    assert padding <= 0.02 * sum(len(p.ids) / 4 for p in pieces) or length == 16
    assert pack(table.limit(0), tokenizer_json, END).count() == 0


def test_checksums_of_a_table(spark, data_root, tokenizer_json):
    found = packed_sequences(spark, f"{data_root}/odd")
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/odd/documents.parquet").collect()}
    whole, seen = Tokenizer.from_str(tokenizer_json), 0
    for r in found.collect():
        ids = [*whole.encode(texts[r.doc_id], add_special_tokens=False).ids, END]
        assert len(ids) == r.doc_tokens
        assert zlib.crc32(np.array(ids[r.start : r.start + r.length], "<u4").tobytes()) == r.ids_crc32
        seen += r.length
    assert seen == sum(r.doc_tokens for r in found.where("start = 0").collect())
