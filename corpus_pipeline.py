"""From raw documents to training tokens, one stored table per stage.

Every row is a document of its own: rows without a doc_id, and rows that share
one, pass each stage by their own merits. Stages number the rows of the stored
table they read and join the operators' decisions by that number. An empty table
stays empty; a null text counts as empty. Columns besides those of the document
table travel along.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gleaner.llm import bpe, exact_dedup, mixing, quality, simhash
from gleaner.llm.tables import corpus_table, written
from gleaner.session import broadcast_if_small


def _numbered(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``docs`` with a number for every row, and the same with that number as doc_id.

    Both scans of a stored table number its rows alike.
    """
    rows = docs.withColumn("_row", F.monotonically_increasing_id())
    return rows, rows.withColumn("doc_id", F.col("_row"))


def _without(rows: DataFrame, dropped: DataFrame, label: str) -> DataFrame:
    """``rows`` but those whose number is a doc_id of ``dropped``. Few numbers go
    to all tasks; beyond a million, both sides are shuffled."""
    numbers = written(dropped.select(F.col("doc_id").alias("_row")), label)
    return rows.join(broadcast_if_small(numbers), "_row", "left_anti").drop("_row")


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop what the quality classifier rejects. A label counts for all rows of its doc_id."""
    rows, by_row = _numbered(docs)
    labels = corpus_table(spark, data_dir, "labels").select("doc_id", "quality")
    labels = rows.select("doc_id", "_row").join(labels, "doc_id").select(F.col("_row").alias("doc_id"), "quality")
    return _without(rows, quality.classify_documents(by_row, labels).filter("not accepted"), "rejected-documents")


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    rows, by_row = _numbered(docs)
    return _without(rows, exact_dedup.duplicate_groups(by_row).filter("not kept"), "repeated-documents")


def dissimilar_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate group."""
    rows, by_row = _numbered(docs)
    return _without(rows, simhash.near_duplicate_groups(by_row).filter("doc_id != component_id"), "similar-documents")


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or drop documents as the source weights ask."""
    rows, by_row = _numbered(docs)
    copies = mixing.mix_documents(by_row).filter("copies > 0").select(F.col("doc_id").alias("_row"), "copies")
    repeated = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return rows.join(copies, "_row").select(*docs.columns, repeated.alias("_copy")).drop("_copy")


def tokenised_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document; decoding them is checked on the way."""
    return bpe.encode_documents(docs).select("doc_id", "n_tokens", "ids")


STAGES = [
    ("quality", good_documents),
    ("exact duplicates", distinct_documents),
    ("near duplicates", dissimilar_documents),
    ("mix", mixed_documents),
    ("tokens", tokenised_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the document table; each reads what the one before stored."""
    docs = corpus_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
