"""Jobs that apply the text operators to whole tables in a folder: each takes (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenwise.llm import (
    articles,
    centroids,
    compression,
    filter_audit,
    language,
    language_model,
    near_copies,
    nearest,
    packing,
    rules,
    segmentation,
    toxicity,
    urls,
)
from listenwise.llm.learning import agreed_labels, in_fold
from listenwise.session import materialize

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
GOOD_QUALITY = 0.3
QUALITY_FOLDS = 5
TOXIC = 0.7
TOXICITY_FOLDS = 3
LANGUAGE_FOLDS = 5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def rule_ledger_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measurements and bits of every document, and whether the current policy keeps it."""
    return rules.ledger(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~rules.passes(1)).alias("base_failed"), rules.passes(2).alias("kept"), "failed",
    )


def near_copy_classes_job(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_copies.near_copy_classes(_table(spark, folder, "documents"))


def fit_quality_model(docs: DataFrame, labels: DataFrame) -> compression.CompressionModel:
    """A quality model learned from the labelled documents outside the held-out fold."""
    return compression.fit_quality(docs, agreed_labels(labels, "quality").where(~in_fold(F.col("doc_id"), QUALITY_FOLDS, 0)))


def quality_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document by example compression; a fifth of the labels is held out."""
    docs = _table(spark, folder, "documents")
    model = fit_quality_model(docs, _table(spark, folder, "labels"))
    return docs.select(
        "doc_id",
        in_fold(F.col("doc_id"), QUALITY_FOLDS, 0).alias("held_out"),
        compression.quality_score(F.col("text"), model).alias("score"),
    ).withColumn("predicted", (F.col("score") >= GOOD_QUALITY).cast("int"))


def packed_sequences_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's tokens, cut and packed into training sequences of 2048 tokens."""
    return pack_documents(_table(spark, folder, "documents"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Places of all token pieces; a checksum stands for the ids, which need not be shuffled."""
    pieces = packing.token_pieces(docs, tokenizer_path(WORD_TOKENIZER))
    digests = pieces.select(
        "doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), F.monotonically_increasing_id().alias("salt")
    )
    return packing.pack(materialize(digests, "pieces"))


def url_verdicts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's address is allowed or blocked, by host rule or else by the learned model."""
    return urls.judge_urls(_table(spark, folder, "pages"), urls.fit_url_model(spark))


def toxicity_scores_job(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document by clause grammar; a third of the labels is held out."""
    docs = _table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), TOXICITY_FOLDS, 1)
    model = toxicity.fit_toxicity(docs, agreed_labels(_table(spark, folder, "labels"), "toxic").where(~held_out))
    return docs.select(
        "doc_id", held_out.alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score")
    ).withColumn("predicted", (F.col("score") >= TOXIC).cast("int"))


def languages_job(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of the rows is held out from learning."""
    docs = _table(spark, folder, "documents")
    held_out = in_fold(F.col("doc_id"), LANGUAGE_FOLDS, 0)
    model = language.fit_language(docs, docs.select("doc_id", F.col("lang").alias("label")).where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language.predict_language(F.col("text"), model).alias("p"))
    return found.select("doc_id", "held_out", F.col("p.lang").alias("lang_pred"), "p.score", "p.accepted")


def nearest_vectors_job(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding, by Euclidean distance."""
    return nearest.nearest_vectors(_table(spark, folder, "embeddings"))


def main_texts_job(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return articles.main_texts(_table(spark, folder, "pages"))


def sampled_pieces_job(spark: SparkSession, folder: str) -> DataFrame:
    """Two sampled segmentations of every document into subword pieces, for regularised training.

    A checksum of the text that the pieces decode to shows that nothing was lost.
    """
    return segmentation.sampled_pieces(_table(spark, folder, "documents"), tokenizer_path(PIECE_MODEL))


def filter_audit_job(spark: SparkSession, folder: str) -> DataFrame:
    """What five text filters remove from each source, in every order, and how much of it the others remove too."""
    return filter_audit.filter_audit(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def text_probabilities_job(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is under a trigram model of the corpus; a fifth of it is held out."""
    return language_model.score_texts(_table(spark, folder, "documents"))


def centroid_clusters_job(spark: SparkSession, folder: str) -> DataFrame:
    """The cluster of every embedding, out of 16, by exact integer distances."""
    return centroids.centroid_clusters(_table(spark, folder, "embeddings"))
