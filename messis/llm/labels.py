"""Bounded samples of labelled documents, and a small logistic fit for turning measurements into probabilities."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(folds: int) -> Column:
    """Stable fold of a document, from 0, by the CRC-32 of its id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def labelled_ids(labels: DataFrame, label: str, each: int, learn: Column | None = None) -> tuple[dict[int, int], float]:
    """0/1 labels by doc_id of up to ``each`` documents of either label, chosen by a hash of their ids,
    and the share of label 1 among all labels.

    ``learn`` is a condition on doc_id that rows must meet.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col(label).cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    known = known.groupBy("doc_id").agg(F.min("label").alias("label"))
    if learn is not None:
        known = known.where(learn)
    rows = [r for value in (0, 1) for r in known.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(each).collect()]
    return {r.doc_id: r.label for r in rows}, known.agg(F.avg("label")).first()[0] or 0.0


def rows_of(docs: DataFrame, chosen: dict[int, int]) -> DataFrame:
    """(doc_id, text, label) of a bounded number of documents."""
    ids = docs.sparkSession.createDataFrame(list(chosen.items()), "doc_id long, label int")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.join(F.broadcast(ids), "doc_id")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, each: int, learn: Column | None = None) -> tuple[list[str], np.ndarray, float]:
    """Texts and labels of the documents that ``labelled_ids`` chooses, and the share of label 1.

    Only the chosen documents' texts are moved.
    """
    labels_of, share = labelled_ids(labels, label, each, learn)
    found = _fetch(docs, list(labels_of))
    return [text for _, text in found], np.array([labels_of[doc_id] for doc_id, _ in found], np.int64), share


def _fetch(docs: DataFrame, ids: list[int]) -> list[tuple[int, str]]:
    """(doc_id, text) of a bounded number of documents, in order of their ids."""
    found = rows_of(docs, dict.fromkeys(ids, 0)).collect()
    return sorted({r.doc_id: r.text or "" for r in sorted(found, key=lambda r: r.text or "")}.items())


def fit_logistic(features: np.ndarray, labels: np.ndarray, share: float, ridge: float = 1e-2) -> np.ndarray:
    """Weights (mean, spread, coefficients and intercept) of a logistic regression, with ``share`` of all weight on label 1."""
    mean, spread = features.mean(0), features.std(0) + 1e-9
    x = np.column_stack([(features - mean) / spread, np.ones(len(features))])
    weight = np.where(labels == 1, share / max(1, labels.sum()), (1 - share) / max(1, (1 - labels).sum())) * len(labels)
    coef = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ coef, -30, 30)))
        slope = x.T @ (weight * (labels - p)) - ridge * len(labels) * coef / 10
        step = np.linalg.solve((x * (weight * p * (1 - p))[:, None]).T @ x + ridge * len(labels) / 10 * np.eye(x.shape[1]), slope)
        coef += step
        if np.abs(step).max() < 1e-8:
            break
    return np.stack([np.append(mean, 0), np.append(spread, 1), coef])


def probability(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Probability of label 1."""
    x = np.column_stack([features, np.ones(len(features))])
    return 1 / (1 + np.exp(-np.clip((x - weights[0]) / weights[1] @ weights[2], -30, 30)))
