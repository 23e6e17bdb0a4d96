"""The jobs of this package over the tables of one folder, each a function of (spark, folder)."""

from __future__ import annotations

import os

import pyspark.sql.functions as F
from pyspark.sql import DataFrame, SparkSession

from tillwise.llm.chat import rotate_perspectives
from tillwise.llm.decontamination import find_contamination
from tillwise.llm.jaccard_join import similar_documents
from tillwise.llm.language_model import score_texts
from tillwise.llm.packing import pack
from tillwise.llm.pieces import decode, encode
from tillwise.llm.quality import fit_quality, score_quality
from tillwise.llm.repeated_text import cut_repeats
from tillwise.llm.search import rank_documents
from tillwise.llm.toxicity import fit_toxicity, score_toxicity


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def fold(of: int):
    """A document's fold, from its id alone."""
    return F.crc32(F.col("doc_id").cast("string")) % of


def chat_perspectives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation as training examples, one for each speaker."""
    return rotate_perspectives(read(spark, tables_dir, "conversations"))


def toxicity_grades(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected severity of every document, and whether it should be rejected."""
    documents = read(spark, tables_dir, "documents")
    model = fit_toxicity(documents, read(spark, tables_dir, "labels"))
    return score_toxicity(documents, model).select("doc_id", "toxicity.*")


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels of four folds in five."""
    documents = read(spark, tables_dir, "documents")
    model = fit_quality(documents, read(spark, tables_dir, "labels").where(fold(5) != 0))
    score = F.col("quality")
    return score_quality(documents.select("doc_id", "text"), model).select(
        "doc_id",
        (fold(5) == 0).alias("held_out"),
        score.alias("score"),
        (score >= 0.3).cast("int").alias("predicted"),
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item that a document contains."""
    return find_contamination(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85 % or more of their four-word shingles."""
    return similar_documents(read(spark, tables_dir, "documents"), size=4, percent=85)


def repeated_text_cuts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once text that occurred earlier is cut out."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    removed = F.aggregate("cut.removed", F.lit(0).cast("long"), lambda total, s: total + s.end - s.start)
    return cut_repeats(documents).select(
        "doc_id",
        F.octet_length("text").cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        F.size("cut.removed").cast("long").alias("n_spans"),
        F.sha2("cut.kept", 256).alias("kept_sha256"),
    )


def text_likelihoods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is, by a language model that has not seen one fold in seven."""
    documents = read(spark, tables_dir, "documents").select("doc_id", "text")
    return score_texts(documents, fold(7) != 2).select("doc_id", (fold(7) == 2).alias("held_out"), "likelihood.*")


def subword_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and two sampled segmentations, with the text that one of these
    decodes to."""
    encoded = encode(read(spark, tables_dir, "documents").select("doc_id", "text"))
    last = F.element_at("pieces.samples", -1)["ids"]
    return encoded.select("doc_id", "pieces.*", decode()(last).alias("decoded"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in training sequences of 4096 tokens: which piece lies where, with a
    checksum of its tokens."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        pieces = pack(read(spark, tables_dir, "documents"), file.read(), end_token=2)
    return pieces.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty documents that best match each benchmark item."""
    return rank_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
