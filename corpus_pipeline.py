"""Prepare a corpus of documents for language-model training.

Each stage takes (spark, docs, tables_dir) and returns what it keeps.  All but
the last return the columns of ``documents``.  A stage's result is written to
the shared work folder, and the next stage reads it from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import byte_pairs, decontamination, language_id, line_dedup, near_duplicates
from cinerank.llm.tables import read_text_table, save_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents without a language: null texts and texts without a letter.

    Without any labelled text no language can be told, but the same texts go.
    """
    model = language_id.fit_language_model(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify_language(spark, model, F.col("text"))["lang"]
    return docs.where(found != language_id.UNDETERMINED)


def without_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one occurrence of each line; drop documents that have nothing else."""
    deduped = line_dedup.dedupe_lines(docs).where("trim(text) <> ''")
    return deduped.withColumn("n_chars", F.length("text").cast("long"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the least id of each group of near duplicates."""
    copies = near_duplicates.near_duplicate_groups(docs).where("NOT kept").select("id").distinct()
    return docs.join(copies, docs["doc_id"] == copies["id"], "left_anti")


def without_benchmark_items(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that contain an item of the benchmark."""
    return decontamination.without_items(docs, read_text_table(spark, tables_dir, "benchmark"))


def token_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts: doc_id, ids and n_tokens."""
    ids = byte_pairs.encode_text(spark, byte_pairs.load_codec(), F.col("text"))
    return docs.select("doc_id", ids.alias("ids")).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language ID", known_language),
    ("line dedup", without_repeated_lines),
    ("MinHash near-dedup", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_items),
    ("byte-level BPE encoding", token_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = read_text_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = save_table(stage(spark, docs, tables_dir), name.lower().replace(" ", "-"))
    return docs
