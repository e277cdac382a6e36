"""Small shared pieces for the learned text operators: folds, bounded labelled samples, calibration."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Labelled rows per label that a fit may bring to the driver, with their whole texts.
SAMPLE_ROWS = 2000


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id as text, modulo ``folds``, is ``fold``; a null id is in no fold."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_ROWS) -> pd.DataFrame:
    """Texts of ``docs`` (doc_id, text) with their label, for at most ``per_label`` ids of each label.

    Ids are chosen by hash from ``labels`` (doc_id, label) before any text is read, so that only a
    table of a known size is joined to the documents and only the chosen texts move. Texts are whole; a null
    text is an empty one. Repeated texts are one row, and ``times`` says how often they occur.
    """
    known = labels.where(F.col("doc_id").isNotNull() & F.col("label").isNotNull())
    known = known.withColumn("_order", F.xxhash64("doc_id"))
    values = sorted(r[0] for r in known.select("label").distinct().collect())
    if not values:
        return pd.DataFrame({"text": [], "label": [], "times": []})
    ids = [
        (r["doc_id"], value)
        for value in values
        for r in known.where(F.col("label") == value).orderBy("_order", "doc_id").limit(per_label).collect()
    ]
    kinds = {f.name: f.dataType.simpleString() for f in known.schema}
    chosen = docs.sparkSession.createDataFrame(ids, f"doc_id {kinds['doc_id']}, label {kinds['label']}").distinct()
    return (
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(chosen), "doc_id")
        .groupBy("text", "label").agg(F.count("*").alias("times"))
        .toPandas()
        .sort_values(["text", "label"], key=lambda c: pd.util.hash_array(c.to_numpy(dtype=object)) if c.name == "text" else c)
        .reset_index(drop=True)
    )


def agreed_labels(labels: DataFrame, label: str) -> DataFrame:
    """One row (doc_id, label) per labelled document; documents with contradicting labels are left out."""
    return (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("_most"))
        .where(F.col("label") == F.col("_most")).drop("_most")
    )


def sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(z, -30.0, 30.0)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, prior: np.ndarray | None = None) -> np.ndarray:
    """Weights (last: intercept) of a ridge logistic regression towards ``prior``, by Newton steps.

    Classes count equally in total. With one class or no rows the prior comes back.
    """
    x1 = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x1.shape[1]) if prior is None else prior.astype(float)
    start = w.copy()
    positives = int(y.sum())
    if positives in (0, len(y)):
        return w
    weight = np.where(y == 1, 0.5 / positives, 0.5 / (len(y) - positives)) * len(y)
    ridge = np.full(x1.shape[1], penalty)
    ridge[-1] = 1e-6
    for _ in range(50):
        p = sigmoid(x1 @ w)
        gradient = x1.T @ (weight * (p - y)) + ridge * (w - start)
        hessian = (x1 * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x1 + np.diag(ridge)
        step = np.linalg.solve(hessian, gradient)
        w = w - step * min(1.0, 5.0 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w
