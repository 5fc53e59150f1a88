"""From raw documents to token files: filter, deduplicate, decontaminate, mix and pack a text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm import decontamination, mixing, near_duplicates, quality_rules, token_files
from orderlake.llm.store import documents, materialize
from orderlake.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that the quality rules reject."""
    return quality_rules.good_documents(docs, read_table(spark, root, "labels"))


def keep_first_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest doc_id, nulls last.

    Rows that repeat its doc_id and text go too, but for one.
    """
    first = near_duplicates.first_copies(docs).select(F.col("doc_id").alias("first_id"), F.col("text_hash").alias("first_hash"))
    named = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), F.col("doc_id").cast("long").alias("own_id"),
                        F.xxhash64("text").alias("own_hash"))
    kept = named.join(first, F.col("own_id").eqNullSafe(F.col("first_id")) & (F.col("own_hash") == F.col("first_hash")), "left_semi")
    return kept.groupBy("own_id", "own_hash").agg(F.first("row").alias("row")).select("row.*")


def drop_leaks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that contain a benchmark item, but not others with the same doc_id."""
    leaks = decontamination.leaked_texts(docs, read_table(spark, root, "benchmark"))
    found = materialize(leaks.select(F.col("doc_id").alias("leaked_id"), F.col("text_hash").alias("leaked_hash")).distinct(),
                        "leaked-documents")
    return docs.join(found, F.col("doc_id").eqNullSafe(F.col("leaked_id")) & (F.xxhash64("text") == F.col("leaked_hash")),
                     "left_anti")


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights; rows are written in training order.

    Null texts have no words, null sources are one source. Documents with
    equal training positions are sorted by doc_id; repeated rows are taken
    equally often.
    """
    return mixing.mix_documents(docs)


def pack(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the token files, documents in the order in which the stage before has stored them, and return their index.

    Null and empty texts give the closing token alone; repeated rows are kept.
    """
    stored = docs.metadataColumn("_metadata")
    number = F.regexp_extract(stored["file_name"], r"part-(\d+)", 1).cast("long")
    rows = docs.select(docs["doc_id"], docs["text"], number.alias("file"), stored["row_index"].alias("row"))
    return token_files.pack_documents(rows, order=("file", "row"))


STAGES = [
    ("quality rules", keep_good),
    ("near duplicates", keep_first_copies),
    ("decontamination", drop_leaks),
    ("source mix", mix),
    ("token files", pack),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under ``root``; each works on what the one before it has written."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
