"""Shared utilities for the learned filters: fold assignment, labelled document sampling and probability calibration."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``, is ``fold``. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Return ``text`` and ``label`` for a deterministic sample of up to ``max_examples`` labelled documents.

    ``lot`` is the id hash used for sampling. Labels other than 0 or 1 are ignored, as are ids with conflicting labels.
    Duplicate ids resolve to the maximum text. The bounded sample is broadcast to avoid shuffling the corpus.
    """
    binary_labels = labels.select(
        "doc_id", F.col(label_col).cast("int").alias("label")
    ).filter("label IN (0, 1)")
    label_ranges = binary_labels.groupBy("doc_id").agg(
        F.min("label").alias("label"), F.max("label").alias("highest")
    )
    eligible = label_ranges.filter("label = highest").select(
        "doc_id", "label", F.xxhash64("doc_id").alias("lot")
    )
    # Labels may cover far more documents than these, so filter to the available ids before applying the limit.
    sample = (
        eligible.join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy("lot")
        .limit(max_examples)
    )
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(sample), "doc_id"
    )
    return texts.groupBy("lot", "label").agg(F.max("text").alias("text"))


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return np.exp(-np.logaddexp(0, -logits))


def fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression on a few features using damped Newton steps; return the intercept and coefficients.

    Label smoothing (Platt, 1999) keeps the weights finite when the classes are separable or one is absent.
    With empty input, the model predicts a probability of 0.5.
    """
    positives = labels.sum()
    negatives = len(labels) - labels.sum()
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    design = np.column_stack([np.ones(len(labels)), features])
    ridge = 1e-3

    def loss(trial_weights: np.ndarray) -> float:
        logits = design @ trial_weights
        return (
            np.logaddexp(0, logits) - targets * logits
        ).sum() + ridge / 2 * trial_weights @ trial_weights

    weights = np.zeros(design.shape[1])
    for _ in range(50):
        probabilities = sigmoid(design @ weights)
        hessian = design.T * (
            probabilities * (1 - probabilities)
        ) @ design + ridge * np.eye(len(weights))
        step = np.linalg.solve(
            hessian, design.T @ (probabilities - targets) + ridge * weights
        )
        weights = min((weights - step / 2**halvings for halvings in range(8)), key=loss)
        if np.abs(step).max() < 1e-8:
            break
    return weights
