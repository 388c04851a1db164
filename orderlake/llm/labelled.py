"""Bounded samples of labelled texts for fitting classifiers, and their calibration."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_ROWS = 4000
MAX_CHARS = 16_000_000


def labelled_sample(
    documents: DataFrame, labels: DataFrame, label: str, max_rows: int = MAX_ROWS, max_chars: int = MAX_CHARS
) -> tuple[list[str], np.ndarray]:
    """Whole texts and their 0/1 labels, a seeded sample of at most max_rows rows and max_chars characters.

    labels has doc_id and the label column. Rows without a label or a text are left
    out, and so is a text that the characters left have no room for; later ones that
    fit still come in. The same rows are drawn each time, whatever their order.
    """
    known = labels.where(F.col(label).isNotNull()).groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
    texts = documents.select("doc_id", "text").where(F.length("text") <= max_chars)
    order = F.xxhash64(F.lit("sample"), F.col("doc_id").cast("string"))
    drawn = (
        texts.select("doc_id", F.length("text").alias("size"))
        .join(known, "doc_id")
        .withColumn("place", order)
        .orderBy("place", "doc_id")
        .limit(max_rows)
    )
    # At most max_rows ids: small enough to collect and to send to every task.
    fitting, room = [], max_chars
    for row in drawn.collect():
        if row["size"] <= room:
            fitting.append(row)
            room -= row["size"]
    chosen = documents.sparkSession.createDataFrame(fitting, drawn.schema).drop("size")
    rows = texts.join(F.broadcast(chosen), "doc_id").orderBy("place", "doc_id").select("text", "label").collect()
    return [row.text for row in rows], np.array([row.label for row in rows], int)


def fit_logistic(features: np.ndarray, labels: np.ndarray, penalty: float = 1e-2) -> np.ndarray:
    """Weights of a logistic regression, the intercept last; Newton's method with a ridge penalty."""
    x = np.column_stack([features, np.ones(len(labels))])
    weights = np.zeros(x.shape[1])
    ridge = np.diag(np.append(np.full(x.shape[1] - 1, penalty), 1e-3))
    for _ in range(50):
        chance = predict_logistic(weights, features)
        slope = x.T @ (labels - chance) - ridge @ weights
        curve = (x * (chance * (1 - chance))[:, None]).T @ x + ridge
        step = np.linalg.solve(curve, slope)
        weights = weights + step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return weights


def predict_logistic(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ weights[:-1] + weights[-1], -30, 30)))
