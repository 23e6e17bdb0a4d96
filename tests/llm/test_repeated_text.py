"""Cutting out repeated text, against a plain search through all windows."""

from __future__ import annotations

import random

import numpy as np
import pyspark.sql.functions as F
import pyarrow as pa
import pytest

from tillwise.llm import repeated_text
from tillwise.llm.repeated_text import cut_repeats
from tillwise.llm.suffix_array import suffix_array


def cut_by_search(rows, length):
    seen, out = set(), []
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            window = data[i : i + length]
            if window in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(window)
        out.append((doc_id, bytes(b for b, g in zip(data, gone) if not g), sum(gone)))
    return sorted(out, key=str)


def made_up_rows(seed):
    """Texts of shared passages, near copies, periodic runs and characters of several bytes."""
    rnd = random.Random(seed)
    passages = ["".join(rnd.choices("abcdé ß", k=rnd.choice([60, 99, 120, 400]))) for _ in range(8)]
    rows = []
    for i in range(60):
        text = "".join(rnd.choice([rnd.choice(passages), "".join(rnd.choices("xyz ö", k=rnd.randrange(150)))]) for _ in range(rnd.randrange(5)))
        if rnd.random() < 0.2:
            text += "ab" * rnd.randrange(200)
        rows.append((i * 7 % 61, text))
    return rows + [(70, None), (71, ""), (72, "a" * 1000), (72, "a" * 1000), (72, "b"), (None, passages[3] * 2), (None, "a" * 120)]


def cuts(table, length):
    found = cut_repeats(table, length).collect()
    return sorted(((r.doc_id, bytes(r.cut.kept), sum(s.end - s.start for s in r.cut.removed)) for r in found), key=str)


@pytest.mark.parametrize("seed,length", [(1, 100), (2, 64)])
def test_cuts_equal_those_of_a_plain_search(spark, seed, length):
    rows = made_up_rows(seed)
    assert cuts(spark.createDataFrame(rows, "doc_id long, text string"), length) == cut_by_search(rows, length)


def test_crowded_anchors_and_long_texts_are_split(spark, monkeypatch):
    """With tiny limits, every part that large inputs take is used."""
    monkeypatch.setattr(repeated_text, "CROWDED", 1)
    monkeypatch.setattr(repeated_text, "MOST_BROADCAST_ROWS", 0)
    rows = made_up_rows(3)
    assert cuts(spark.createDataFrame(rows, "doc_id long, text string"), 100) == cut_by_search(rows, 100)


def test_odd_tables(spark):
    schema = "doc_id long, text string, first int, cut string"
    assert cut_repeats(spark.createDataFrame([], schema)).count() == 0
    one = cut_repeats(spark.createDataFrame([(1, "short", 5, "old")], schema)).first()
    assert (one.first, bytes(one.cut.kept), one.cut.removed) == (5, b"short", [])


def test_suffix_array_sorts_all_suffixes():
    rnd = np.random.default_rng(5)
    for n in [*range(1, 30), 400]:
        for letters in (1, 2, 9):
            text = rnd.integers(1, letters + 1, n)
            assert list(suffix_array(text)) == sorted(range(n), key=lambda i: tuple(text[i:]))


def test_a_large_batch_is_sorted_in_parts(monkeypatch):
    """Made-up letters: 10,000 rows of 168 bytes, each text twice, 20 rows to an anchor."""
    rnd, n, sizes, sort = np.random.default_rng(1), 10_000, [], repeated_text.suffix_array
    texts = [bytes(rnd.integers(97, 123, 168, dtype=np.uint8)) for _ in range(n // 2)]
    columns = [np.arange(n) // 20, np.arange(n), np.zeros(n, np.int32), np.zeros(n, np.int64), [t for t in texts for _ in range(2)]]
    batch = pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "_doc", "_nth", "first", "bytes"])
    monkeypatch.setattr(repeated_text, "suffix_array", lambda data: sizes.append(len(data)) or sort(data))
    found = pa.Table.from_batches(repeated_text.repeated_runs(100)([batch])).to_pylist()
    assert max(sizes) <= repeated_text.SORTED_BYTES * 5 / 4
    assert sorted((r["_doc"], r["first"], r["count"]) for r in found) == [(i, 0, 69) for i in range(1, n, 2)]


def test_texts_are_cut_once_for_a_filter_and_a_column(spark):
    """Made-up texts; the second cut falls within a character, which goes as well."""
    shared = "".join(random.Random(7).choices("abcdefghij", k=100))
    rows = [(1, shared + "\u00e9"), (2, shared + "\u00e8 left"), (3, shared), (4, None)]
    cut = cut_repeats(spark.createDataFrame(rows, "doc_id long, text string"), as_text=True)
    left = cut.withColumn("text", F.col("cut.kept")).where("size(cut.removed) = 0 OR text <> ''").select("doc_id", "text", F.size("cut.removed").alias("cuts"))
    assert {r.doc_id: (r.text, r.cuts) for r in left.collect()} == {1: (rows[0][1], 0), 2: (" left", 1), 4: ("", 0)}
    assert left._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1
