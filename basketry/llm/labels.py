"""Labelled documents for the classifiers, and calibration of their scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: str | Column, folds: int) -> Column:
    """A stable fold number from 0 to ``folds - 1``; a row without an id falls into the fold of an empty id."""
    key = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return (F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds).cast("int")


def clear_labels(labels: DataFrame, label: str) -> DataFrame:
    """One row (doc_id, label 0/1) for each id; ids without a label or with contradicting ones are left out."""
    return (labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1))
            .groupBy("doc_id").agg(F.min(label).cast("int").alias("label"), F.max(label).cast("int").alias("_other"))
            .where("label = _other").drop("_other"))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, learn: Column, max_rows: int) -> DataFrame:
    """Up to about ``max_rows`` labelled documents (doc_id, text, label) that satisfy ``learn``.

    Ids are chosen by a hash of the id at a rate that the number of labels
    sets, so the sample is the same on every run and spread over all ids.
    """
    known = clear_labels(labels, label).where(learn)
    total = known.count()
    if total > max_rows:
        keep = int(max_rows / total * 1_000_000)
        known = known.where(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_000)) < keep)
    # the ids are at most about max_rows, so they may go to every task
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .join(F.broadcast(known), "doc_id").dropDuplicates(["doc_id"]))


def sigmoid(x):
    return 1.0 / (1.0 + np.exp(-np.clip(x, -40, 40)))


def fit_calibration(x: np.ndarray, positive: np.ndarray, negative: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through raw scores ``x`` with counts of either label.

    Two pseudo-counts at the outer scores keep the slope finite when the labels separate fully.
    """
    if not positive.sum() or not negative.sum():
        return 1.0, 0.0
    scale = max(float(np.abs(x).max()), 1e-9)
    z = np.concatenate([x / scale, [-1.0, 1.0]])
    pos, neg = np.concatenate([positive, [0.5, 0.5]]), np.concatenate([negative, [0.5, 0.5]])
    design, weights = np.stack([z, np.ones_like(z)], 1), np.array([1.0, 0.0])
    for _ in range(60):
        p = sigmoid(design @ weights)
        gradient = design.T @ (pos - (pos + neg) * p) - 1e-3 * weights
        hessian = (design * ((pos + neg) * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        weights = weights + np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-9:
            break
    return float(max(weights[0], 0.0) / scale), float(weights[1])
