"""Bounded sampling of labelled documents, and numerical helpers shared by the classifiers."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit, xxhash64

from terrace.operators.loads import dedupe_first


def in_fold(id_col: str, num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the id as a string, modulo ``num_folds``, equals ``fold``. Null ids are in no fold."""
    return coalesce(crc32(col(id_col).cast("string")) % num_folds == fold, lit(False))


def stratified_sample(
    docs: DataFrame, labels: DataFrame, label: str, rows_per_class: int
) -> DataFrame:
    """Sample each class deterministically by lowest id hash. Return ``doc_id``, ``text``, ``label`` and the hash, ``lot``.

    Labels other than 0 and 1 are ignored, as are labels without a matching document. Ids are deduplicated, keeping
    the highest label and the first text in sort order, so the result has at most ``2 * rows_per_class`` rows.
    """
    valid_labels = labels.select(
        "doc_id", col(label).try_cast("int").alias("label")
    ).filter("label IN (0, 1)")
    matched_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs, "doc_id", "left_semi")
    )
    candidates = matched_labels.withColumn("lot", xxhash64("doc_id"))
    negative, positive = (
        candidates.filter(col("label") == value).orderBy("lot").limit(rows_per_class)
        for value in (0, 1)
    )
    sample = docs.select("doc_id", "text").join(
        broadcast(negative.union(positive)), "doc_id"
    )
    return dedupe_first(sample, "doc_id", "text")


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflowing on large magnitudes."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def balanced_sample_weights(labels: np.ndarray) -> np.ndarray:
    """Return row weights that give both classes the same total, so that scores do not depend on the sampling ratio."""
    return len(labels) / (2 * np.bincount(labels, minlength=2)[labels])


def fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    l2_penalty: float = 0.1,
    num_iterations: int = 30,
) -> np.ndarray:
    """Fit a class-balanced logistic regression on a few features by Newton's method and return its coefficients."""
    weights = balanced_sample_weights(labels)
    coefficients = np.zeros(features.shape[1])
    for _ in range(num_iterations):
        scores = sigmoid(features @ coefficients)
        gradient = (
            features.T @ (weights * (labels - scores)) - l2_penalty * coefficients
        )
        hessian = (
            features.T * (weights * scores * (1 - scores))
        ) @ features + l2_penalty * np.eye(len(coefficients))
        coefficients += np.linalg.solve(hessian, gradient)
    return coefficients
