"""Find benchmark items inside training documents.

An item may be a few sentences within a very long document, so the two are compared by
containment: the share of the item's word shingles that the document has. Items are sketched
by their smallest shingle hashes. How many that takes depends on an item's size, so items are
partitioned by size, and each partition has one sketch length that misses nothing.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame

from tillwise.llm.shingles import SHINGLE_WORDS, shingle_hashes, shingle_texts

#: Sketches are broadcast up to this many rows (16 bytes each), and joined by a shuffle beyond.
MOST_BROADCAST_ROWS = 500_000


def item_sketches(benchmark: DataFrame, least: float, size: int) -> DataFrame:
    """One row (item, least_shingles, hash) for each hash in an item's sketch.

    A document with a share `least` of an item's n shingles lacks at most n - least * n of
    them, so it has one of any that are more than that. The sketch length follows from the
    upper end of the item's size partition (1, 2-3, 4-7, 8-15, ... shingles)."""
    items = benchmark.select("item_id", F.array_sort(F.array_distinct(shingle_hashes(F.col("text"), size))).alias("hashes"))
    sized = items.where(F.size("hashes") > 0).withColumn("below", F.pow(F.lit(2), F.floor(F.log2(F.size("hashes"))) + 1))
    length = (F.col("below") - F.ceil(F.col("below") * least) + 1).cast("int")
    return sized.select(
        "item_id",
        F.ceil(F.col("below") / 2 * least).alias("least_shingles"),
        F.explode(F.slice("hashes", F.lit(1), length)).alias("hash"),
    ).distinct()


def find_contamination(documents: DataFrame, benchmark: DataFrame, least: float = 0.8, size: int = SHINGLE_WORDS) -> DataFrame:
    """Each pair of a document and a benchmark item it contains: doc_id, item_id, containment.

    Takes documents(doc_id, text) and benchmark(item_id, text); other columns are ignored.
    An item counts as contained when a document has at least the share `least` of its
    distinct shingles, wherever they stand. An item of fewer than `size` words is a single
    shingle of all its words, and is found only in a document that is nothing else. Null,
    empty and blank texts match nothing. Repeated rows of either table give one row, with the
    best containment of the texts that share the ids. Null ids are ids like any other."""
    sketches = item_sketches(benchmark, least, size)
    if sketches.limit(MOST_BROADCAST_ROWS + 1).count() <= MOST_BROADCAST_ROWS:
        sketches = F.broadcast(sketches)
    hashed = documents.select("doc_id", shingle_hashes(F.col("text"), size).alias("hashes"))
    candidates = (
        hashed.select("doc_id", F.size("hashes").alias("n"), F.explode("hashes").alias("hash"))
        .join(sketches, "hash")
        .where("n >= least_shingles")
        .groupBy(F.col("doc_id").alias("_doc"), "item_id")
        .agg(F.count("*").alias("_hits"))
    )
    items = benchmark.select(F.col("item_id").alias("_item"), shingle_texts(F.col("text"), size).alias("_wanted"))
    pairs = candidates.join(items, F.col("item_id").eqNullSafe(F.col("_item"))).groupBy("_doc").agg(
        F.collect_set(F.struct("item_id", "_wanted")).alias("_items")
    )
    contained = F.size(F.array_intersect("item._wanted", "_has")) / F.size("item._wanted")
    return (
        documents.select("doc_id", "text")
        .join(pairs, F.col("doc_id").eqNullSafe(F.col("_doc")))
        .select("doc_id", "_items", shingle_texts(F.col("text"), size).alias("_has"))
        .select("doc_id", "_has", F.explode("_items").alias("item"))
        .select("doc_id", "item.item_id", contained.alias("containment"))
        .where(F.col("containment") >= least)
        .groupBy("doc_id", "item_id")
        .agg(F.max("containment").alias("containment"))
    )


def remove_contaminated(documents: DataFrame, benchmark: DataFrame, least: float = 0.8) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns.

    Rows that share a doc_id stay or go together."""
    found = find_contamination(documents, benchmark, least).select(F.col("doc_id").alias("_found")).distinct()
    return documents.join(found, documents["doc_id"].eqNullSafe(F.col("_found")), "left_anti")
