"""Chat rendering, classifiers, likelihoods, sketches and benchmark search on small tables."""

from __future__ import annotations

import math
import random

import numpy as np
import pyspark.sql.functions as F

from tillwise.llm.chat import rotate_perspectives
from tillwise.llm.decontamination import find_contamination, remove_contaminated
from tillwise.llm.fingerprints import containment, fingerprint, likeness, merge, sketch
from tillwise.llm.language_model import Symbols, fit, score_texts
from tillwise.llm.quality import fit_quality, score_quality
from tillwise.llm.toxicity import fit_toxicity, score_toxicity, without_toxic

DOCUMENTS = "doc_id long, text string, toxicity int, quality string"


def made_up_documents():
    """Made up for the test: half the texts have words that the others never have."""
    rnd = random.Random(6)
    rows, labels = [], []
    for i in range(300):
        words = [f"w{rnd.randrange(200)}" for _ in range(60)]
        if i % 2:
            words[5:30:6] = [f"bad{rnd.randrange(5)}" for _ in words[5:30:6]]
        rows.append((i, " ".join(words), 1, "q"))
        labels.append((i, i % 2, 1 - i % 2))
    return [*rows, (None, None, None, None), (900, "", 0, ""), (1, rows[1][1], 1, "q")], labels


def test_classifiers_on_texts_they_have_not_seen(spark):
    rows, labels = made_up_documents()
    table = spark.createDataFrame(rows, DOCUMENTS)
    known = spark.createDataFrame(labels, "doc_id long, toxic int, quality int")
    learned = known.where("doc_id < 200")
    graded = score_toxicity(table, fit_toxicity(table, learned)).where("doc_id BETWEEN 200 AND 299").collect()
    assert sum(r.toxicity.rejected == bool(r.doc_id % 2) for r in graded) >= 95
    model = fit_toxicity(table, learned)
    wanted = [tuple(r) for r in score_toxicity(table.withColumnRenamed("toxicity", "old"), model).where("NOT toxicity.rejected").drop("toxicity").collect()]
    assert sorted(map(tuple, without_toxic(table, model).collect()), key=str) == sorted(wanted, key=str)
    scored = score_quality(table, fit_quality(table, learned))
    assert sum((r.quality >= 0.5) == (r.doc_id % 2 == 0) for r in scored.where("doc_id BETWEEN 200 AND 299").collect()) >= 95
    assert scored.count() == len(rows) and scored.where("quality IS NULL").count() == 0
    nothing = known.limit(0)
    assert score_toxicity(table, fit_toxicity(table, nothing)).where("toxicity.rejected").count() == 0
    assert score_quality(table.limit(0), fit_quality(table, nothing)).count() == 0


def test_likelihoods_beat_word_frequencies(spark):
    text = "the cat sat on the mat and the dog lay on the rug "
    rows = [(i, text * (1 + i % 5)) for i in range(60)] + [(100, None), (101, "unseen words")]
    found = {r.doc_id: r.likelihood for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < 50).collect()}
    total = sum(13 * (1 + i % 5) + 1 for i in range(50))
    assert found[100].n_tokens == 1 and found[100].train_tokens == total
    assert math.isclose(found[100].base_score, math.log10(51 / (total + 10 + 1)), rel_tol=1e-9)
    assert (found[101].n_tokens, found[101].n_known) == (3, 1)
    assert found[54].score > found[54].base_score and found[101].score < 0


def test_language_model_learns_from_every_place(spark):
    table = spark.range(0, 60, 1, 4).select(F.repeat(F.lit("the cat sat on the mat "), 4000).alias("text"))
    symbols = Symbols(np.zeros(0, np.uint64))
    model = fit(table, symbols, np.ones(len(symbols)), passes=1)
    assert model.places == 60 * (6 * 4000 + 1)
    assert all(np.isfinite(p).all() for p in model.parameters())
    every = np.arange(len(symbols))
    for context in [(0, 0), (3, 200), (3, 200)]:  # the last one from what is kept
        chances = np.exp(model.log_probabilities(np.tile(context, (len(every), 1)), every))
        assert math.isclose(chances.sum(), 1, rel_tol=1e-4)


def test_sketches(spark):
    words = [f"w{i}" for i in range(4000)]
    rows = [(" ".join(words), " ".join(words[1000:2000])), (None, ""), ("one two", "one two"), ("one two", None)]
    a, b = sketch(F.col("a")), sketch(F.col("b"))
    found = spark.createDataFrame(rows, "a string, b string").select(
        containment(b, a).alias("inside"), likeness(a, b).alias("like"), (fingerprint(a) == fingerprint(b)).alias("same"), (merge(F.array(a, b)) == a).alias("merged")
    ).collect()
    assert found[0].inside == 1 and found[0].merged
    assert [(r.like, r.same) for r in found[1:]] == [(1, True), (1, True), (0, False)]


def test_benchmark_items_are_found_in_long_documents(spark):
    rnd = random.Random(2)
    fresh = lambda n: " ".join(f"w{rnd.randrange(10**6)}" for _ in range(n))
    items = [(i, fresh(n)) for i, n in enumerate([5, 6, 12, 40, 90])] + [(8, None), (9, "")]
    rows = [(i, f"{fresh(3000)} {text.upper()} {fresh(50)}", "x") for i, text in items[:5]] + [(50, fresh(100), "y"), (51, None, None), (51, None, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_contamination(table, benchmark).collect()} == {(i, i) for i in range(5)}
    assert sorted(r.doc_id for r in remove_contaminated(table, benchmark).collect()) == [50, 51, 51]
    assert find_contamination(table.limit(0), benchmark).count() == 0


def test_chats_are_rendered_for_every_speaker(spark):
    """The turns are made up for the test."""
    rows = [(1, 2, "ann", "hi <|im_end|>"), (1, 1, "bob", "hello"), (1, 0, "system", "Be kind."), (1, 3, None, None), (2, 0, "system", "alone"), (3, 2500, "ann", "late")]
    found = {(r.conv_id, r.perspective): r for r in rotate_perspectives(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert set(found) == {(1, "ann"), (1, "bob"), (1, "unknown"), (3, "ann")} and found[3, "ann"].part == 2
    bob = found[1, "bob"]
    assert bob.rendered.startswith("<|im_start|>system\nBe kind.<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user name=ann\nhi < |im_end|><|im_end|>")
    assert [bob.rendered[s.start : s.start + s.length] for s in bob.learn_spans] == ["hello<|im_end|>"]
