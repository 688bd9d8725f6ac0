"""Labelled rows for fitting classifiers, the held-out quarter, and a plain logistic regression."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the quarter of documents whose labels are kept for measuring: crc32(doc_id) mod 4 is 2."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """(doc_id, text, label, part) of at most ``rows`` labelled documents that are not held out.

    Repeated labels of a document count once, a 1 before a 0. ``part`` is 0 to 3, for splitting the sample.
    The sample is a fixed pseudo-random choice, so reruns agree; its bound allows the broadcast.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max(label).cast("int").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows)
              .withColumn("part", F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(4)).cast("int")))
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def logistic(x: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probability of label 1 for rows of features; the last weight is the constant."""
    return 1 / (1 + np.exp(-np.clip(x @ weights[:-1] + weights[-1], -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights by Newton's method; with no rows, or one class only, the constant alone follows the labels."""
    full = np.hstack((x, np.ones((len(x), 1))))
    weights = np.zeros(full.shape[1])
    pull = np.full(len(weights), ridge)
    for _ in range(30):
        p = logistic(x, weights)
        slope = full.T @ (p - y) + pull * weights
        curve = (full * (p * (1 - p))[:, None]).T @ full + np.diag(pull)
        weights -= np.linalg.solve(curve, slope)
    return weights
