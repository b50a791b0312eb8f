"""Judge the quality of documents by the votes of their nearest labelled neighbours.

A text becomes counts of how it is written: short sequences of character kinds (letter, capital, digit, each
punctuation mark) and how soon its words come back. A singular value decomposition of labelled texts gives the latent
space. The labelled vectors are broadcast, every document is compared with all of them in blocks, and the nearest vote,
weighted by cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from messis.llm.arrays import NOT_SPACE, find_words, text_pieces
from messis.llm.labels import fold, labelled_sample
from messis.sources.tables import read_table

#: Labelled documents of each kind that are broadcast, neighbours that vote, and dimensions of the latent space.
SAMPLE, NEIGHBOURS, DIMENSIONS = 2500, 15, 48
TERMS = 2048
#: Distances to the last use of a word, in words, that count apart.
DISTANCES = (1, 2, 4, 8, 32, 128, 512)

_KINDS = np.arange(256, dtype=np.uint32) + 16
_KINDS[[*range(97, 123), *range(128, 256)]] = 1
_KINDS[65:91], _KINDS[48:58], _KINDS[32], _KINDS[[10, 13]] = 2, 3, 4, 5


def term_counts(offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    """Counts of TERMS hashed terms for each text."""
    n = len(offsets) - 1
    text = np.repeat(np.arange(n), np.diff(offsets))
    kinds = _KINDS[data]
    terms = kinds.copy()
    for back in (1, 2, 3):
        terms[back:] = terms[back:] + kinds[:-back] * np.uint32((2654435761, 2246822519, 3266489917)[back - 1])
    terms = (terms * np.uint32(2654435769) >> np.uint32(21)).astype(np.int64)
    inside = np.arange(len(data)) - offsets[text] >= 3
    counts = np.bincount((text * TERMS + terms)[inside], minlength=n * TERMS).reshape(n, TERMS).astype(np.float32)
    words = find_words(offsets, data, NOT_SPACE)
    owner = np.repeat(np.arange(n), np.diff(words.bounds))
    order = np.lexsort((owner, words.hashes))
    again = np.zeros(len(order), bool)
    again[1:] = (words.hashes[order][1:] == words.hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])
    gap = np.diff(order, prepend=0)[again]
    soon = np.searchsorted(DISTANCES, gap)
    repeats = np.bincount(owner[order][again] * (len(DISTANCES) + 1) + soon, minlength=n * (len(DISTANCES) + 1)).reshape(n, -1)
    counts[:, : len(DISTANCES) + 1] = 4 * repeats
    return counts


class LatentNeighbours:
    """A latent space, and the labelled vectors in it."""

    def __init__(self, texts: list[str], labels: np.ndarray, share: float) -> None:
        column = pa.array(texts, pa.string())
        counts = np.concatenate([term_counts(offsets, data) for _, offsets, data in text_pieces(column)])
        self.rarity = np.log((1 + len(texts)) / (1 + (counts > 0).sum(0))).astype(np.float32) + 1
        weighted = self._weigh(counts)
        values, axes = np.linalg.eigh(weighted.T @ weighted)
        self.axes = axes[:, np.argsort(-values)[:DIMENSIONS]].astype(np.float32)
        self.vectors, self.labels, self.share = self._place(weighted), labels, share
        self.votes = np.where(labels == 1, share / labels.mean(), (1 - share) / (1 - labels.mean())).astype(np.float32)

    def _weigh(self, counts: np.ndarray) -> np.ndarray:
        """Frequencies within each text, damped and weighted by rarity, as unit rows."""
        out = np.sqrt(counts / np.maximum(counts.sum(1, keepdims=True), 1)) * self.rarity
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def _place(self, weighted: np.ndarray) -> np.ndarray:
        out = weighted @ self.axes
        return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)

    def scores(self, column: pa.Array) -> np.ndarray:
        """Share of label 1 in the weighted votes of each text's nearest neighbours, or of all if it has no terms."""
        out = [np.zeros(0)]
        for _, offsets, data in text_pieces(column):
            counts = term_counts(offsets, data)
            near = self._place(self._weigh(counts)) @ self.vectors.T
            best = np.argpartition(-near, min(NEIGHBOURS, near.shape[1] - 1), axis=1)[:, :NEIGHBOURS]
            weight = np.maximum(np.take_along_axis(near, best, axis=1), 0.05) ** 8 * self.votes[best]
            # sums in single precision can pass 1 by a rounding error
            votes = np.minimum((weight * self.labels[best]).sum(1) / weight.sum(1), 1.0)
            out.append(np.where(counts.any(axis=1), votes, self.share))
        return np.concatenate(out)


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["doc_id"], pa.array(shared.value.scores(batch["text"]), pa.float64())], names=["doc_id", "score"])

    return run


def quality_scores(docs: DataFrame, labels: DataFrame, learn: Column | None = None) -> DataFrame:
    """Return (doc_id, score) for every row of ``docs`` (doc_id, text): how far its neighbours are good texts, from 0 to 1.

    Up to SAMPLE documents of each kind that ``labels`` (doc_id, quality) marks and that meet the condition ``learn`` on
    doc_id are the neighbours. Null and empty texts have no terms and score the share of good texts among the labelled ones. Repeated rows keep a row
    each, null ids are kept, and other columns are ignored. Without labels of both kinds every score is 0.5.
    """
    texts, marks, share = labelled_sample(docs, labels, "quality", SAMPLE, learn)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    if len(np.unique(marks)) < 2:
        return rows.select("doc_id", F.lit(0.5).alias("score"))
    return rows.mapInArrow(_score(docs.sparkSession.sparkContext.broadcast(LatentNeighbours(texts, marks, share))), "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, by labelled neighbours that one in three labelled documents is held out from."""
    held_out = fold(3) == 1
    scores = quality_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
