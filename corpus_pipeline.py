"""From raw documents to training tokens: five stages, each written as Parquet before the next one reads it.

``STAGES`` lists the stages in order. Each takes (spark, documents, data folder) and returns the documents it keeps with their
columns unchanged; the last one returns piece ids. ``run`` applies them to the documents of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch.llm import decontamination, line_dedup, near_duplicates, quality_rules, sentence_pieces
from ledgerwatch.llm.tables import read_table, written


def _unused(documents: DataFrame, name: str) -> str:
    """``name``, made longer until no column has it."""
    while name in documents.columns:
        name += "_"
    return name


def drop_low_quality(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that break the quality rules."""
    verdict = _unused(documents, "quality_verdict")
    judged = quality_rules.with_quality(documents, quality_rules.language_references(documents), out=verdict)
    return judged.where(F.col(verdict)["kept"]).select(*documents.columns)


def drop_repeated_lines(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Remove lines that repeat an earlier line, and documents of which nothing is left."""
    cleaned = line_dedup.without_repeated_lines(documents)
    return cleaned.where(F.trim("text") != "")


def drop_near_duplicates(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, once."""
    groups = near_duplicates.near_duplicate_groups(documents)
    # The list of copies grows with the corpus, so it is never broadcast.
    copies = groups.where("doc_id != component_id").select("doc_id").distinct().hint("merge")
    kept = documents.join(copies, "doc_id", "left_anti").select(*documents.columns)
    repeated = kept.groupBy("doc_id").count().where("count > 1 AND doc_id IS NOT NULL").select("doc_id")
    once = kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*documents.columns)
    return kept.join(repeated, "doc_id", "left_anti").select(*documents.columns).unionByName(once)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Remove documents that quote test questions or answers."""
    leaks = _unused(documents, "benchmark_leaks")
    scanned = decontamination.with_leaks(documents, read_table(spark, data_dir, "benchmark"), out=leaks)
    return scanned.where(F.col(leaks)["n_hit"] == 0).select(*documents.columns)


def encode_pieces(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """The SentencePiece ids of every document that is left."""
    return sentence_pieces.encode_documents(documents, sentence_pieces.read_model())


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("sentence pieces", encode_pieces),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of ``data_dir``."""
    documents = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        documents = written(stage(spark, documents, data_dir), f"corpus-{name.replace(' ', '-')}")
    return documents
