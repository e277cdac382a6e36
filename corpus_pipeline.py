"""Turns raw documents into packed training sequences, in four stages.

Each stage takes (spark, docs, folder) and works on everything its predecessor kept; the folder
holds the labels. Stages are stored between one another, so a lost executor never costs more
than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenwise.llm import compression, near_copies, rules
from listenwise.llm.jobs import GOOD_QUALITY, fit_quality_model, pack_documents
from listenwise.session import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality classifier scores below its threshold.

    Null and empty texts have a learned score, too. Repeated rows get the same verdict.
    """
    model = fit_quality_model(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return docs.where(compression.quality_score(F.col("text"), model) >= GOOD_QUALITY)


def keep_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that fail a rule of the current policy, as null and empty texts do; repeated rows fail alike."""
    return rules.keep_passing(docs, policy=2)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each class of near copies; repeated rows count once.

    Rows with a null id are only compared with rows of the same text. Null and empty texts are no copies of
    one another. All columns stay, whatever their names.
    """
    classes = near_copies.near_copy_classes(docs)
    keepers = classes.select(F.col("class_id").alias("doc_id")).distinct()
    kept = docs.join(keepers, docs["doc_id"].eqNullSafe(keepers["doc_id"]), "left_semi")
    # Rows travel as one column, so that no helper can clash with a column of theirs.
    rows = kept.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    return rows.dropDuplicates(["id", "hash"]).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Places of the remaining documents' tokens in sequences of 2048 tokens.

    Null and empty texts are an end of text only. Repeated rows are packed each; no documents give no rows.
    """
    return pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("quality rules", keep_by_rules),
    ("near duplicates", keep_one_of_near_copies),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the packed pieces."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, folder), "stage")
    return STAGES[-1][1](spark, docs, folder)
