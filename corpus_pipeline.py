"""From raw documents to pieces for language-model training, one stage after another.

Each stage takes (spark, docs, tables_dir) and keeps or changes documents; its result is
written as Parquet, and the next stage reads that. All stages but the last return the columns
of the documents.
"""

from __future__ import annotations

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from tillwise.llm.decontamination import remove_contaminated
from tillwise.llm.jaccard_join import one_of_each_group
from tillwise.llm.links import keep
from tillwise.llm.pieces import encode
from tillwise.llm.repeated_text import cut_repeats
from tillwise.llm.toxicity import fit_toxicity, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    return without_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{tables_dir}/labels.parquet")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group with similar word shingles: that with the smallest id."""
    return one_of_each_group(docs)


def drop_repeated_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the text that an earlier one has, and their new lengths.

    A character cut in two goes as well. Documents of which nothing is left are dropped;
    those that were empty before stay as they are."""
    cut = cut_repeats(docs, as_text=True)
    changed = cut.withColumn("text", F.col("cut.kept")).where(F.expr("size(cut.removed) = 0 OR text <> ''"))
    if "n_chars" in docs.columns:
        length = F.when(F.size("cut.removed") > 0, F.length("text")).otherwise(F.col("n_chars"))
        changed = changed.withColumn("n_chars", length.cast(docs.schema["n_chars"].dataType))
    return changed.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return remove_contaminated(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def into_pieces(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The subword pieces of every document, with sampled segmentations."""
    return encode(docs).select("doc_id", "pieces.*")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeated_text", drop_repeated_text),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("pieces", into_pieces),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents of a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, tables_dir), name)
    return docs
