"""Count the tokens of documents under a unigram vocabulary, with work shared between words.

The distinct pre-tokens of a piece of text form a trie. Its nodes are solved level by level: the best
segmentation of a prefix extends that of a shorter one by one vocabulary piece, so pre-tokens that begin alike share
all scores of what they share. The counts found at their last nodes are then looked up for every occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from messis.llm.arrays import prefix_hashes, span_hashes, text_pieces
from messis.llm.vocabulary import read_ranks, vocabulary_path
from messis.sources.tables import read_table

#: Longer runs of one kind of character are cut into pre-tokens of this many bytes.
LONGEST = 64
_KIND = np.zeros(256, np.uint8)
_KIND[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_KIND[48:58] = 2
_KIND[[32, *range(9, 14)]] = 3


def pre_tokens(offsets: np.ndarray, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the pre-tokens of all texts.

    A pre-token is a run of letters, of digits, of white space or of other characters. The space before
    a run belongs to it, not to the white space.
    """
    kind = _KIND[data]
    first = np.ones(len(data), bool)
    first[1:] = kind[1:] != kind[:-1]
    first[offsets[:-1][offsets[:-1] < len(data)]] = True
    own = np.ones(len(data) + 1, bool)
    own[offsets] = False
    led = np.flatnonzero(first[1:] & own[1:-1] & (data[:-1] == 32) & (kind[1:] != 3))
    first[led + 1] = False
    first[led] = True
    starts = np.flatnonzero(first)
    sizes = np.diff(starts, append=len(data))
    parts = -(-sizes // LONGEST)
    starts = np.repeat(starts, parts) + LONGEST * (np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts))
    return starts, np.append(starts, len(data))[1:]


class Unigram:
    """Vocabulary pieces by hash, with log probabilities that fall with their rank."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        pieces = [p for p in ranks if len(p) <= LONGEST]
        data = np.frombuffer(b"".join(pieces), np.uint8)
        ends = np.cumsum([len(p) for p in pieces])
        starts = np.concatenate(([0], ends[:-1]))
        hashes = span_hashes(prefix_hashes(data), starts, ends)
        rank = np.array([ranks[p] for p in pieces], np.float64)
        order = np.argsort(hashes)
        self.hashes, self.scores = hashes[order], -np.log((rank + 10) * np.log(len(ranks) / 10 + 1))[order].astype(np.float32)
        self.sizes = np.unique(ends - starts)
        self.maybe = np.zeros(1 << 22, bool)
        self.maybe[(hashes >> np.uint64(42)).astype(np.int64)] = True

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of the hashes that are pieces, and the scores of these."""
        at = np.flatnonzero(self.maybe[(hashes >> np.uint64(42)).astype(np.int64)])
        where = np.minimum(np.searchsorted(self.hashes, hashes[at]), len(self.hashes) - 1)
        right = self.hashes[where] == hashes[at]
        return at[right], self.scores[where[right]]

    def counts(self, hashes: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Pieces in the likeliest segmentation of each span; ``hashes`` are running hashes of the text.

        Bytes outside the vocabulary are pieces of their own with a very low score. Of equally likely
        segmentations the one with the shortest last piece wins.
        """
        order = np.argsort(-sizes, kind="stable")
        starts, sizes = starts[order], sizes[order]
        out = np.zeros(len(starts), np.int64)
        # One entry for each depth: the node of each span, and the nodes' best scores and piece counts.
        levels = [(np.zeros(len(starts), np.int64), np.zeros(1, np.float32), np.zeros(1, np.int64))]
        for depth in range(1, int(sizes[0]) + 1 if len(sizes) else 1):
            n = int(np.searchsorted(-sizes, -depth, "right"))
            _, first, node = np.unique(span_hashes(hashes, starts[:n], starts[:n] + depth), return_index=True, return_inverse=True)
            end = starts[first] + depth
            parent, scores, pieces = levels[depth - 1]
            best, count = scores[parent[first]] - np.float32(30), pieces[parent[first]] + 1
            for size in self.sizes[self.sizes <= depth]:
                at, score = self.look_up(span_hashes(hashes, end - size, end))
                parent, scores, pieces = levels[depth - size]
                before = parent[first[at]]
                total = scores[before] + score
                better = total > best[at]
                best[at[better]], count[at[better]] = total[better], pieces[before[better]] + 1
            levels.append((node, best, count))
            done = sizes[:n] == depth
            out[:n][done] = count[node[done]]
        result = np.empty(len(out), np.int64)
        result[order] = out
        return result


def _count(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unigram = Unigram(shared.value)
        for batch in batches:
            for row, offsets, data in text_pieces(batch["text"], 1 << 23):
                counts = np.zeros(len(offsets) - 1, np.int64)
                if len(data):
                    starts, ends = pre_tokens(offsets, data)
                    hashes = prefix_hashes(data)
                    _, first, which = np.unique(span_hashes(hashes, starts, ends), return_index=True, return_inverse=True)
                    each = unigram.counts(hashes, starts[first], (ends - starts)[first])[which]
                    sums = np.concatenate(([0], np.cumsum(each)))
                    counts = np.diff(sums[np.searchsorted(starts, offsets)])
                yield pa.record_batch([batch["doc_id"].slice(row, len(counts)), pa.array(counts)], names=["doc_id", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Return (doc_id, n_tokens) for every row of ``docs`` (doc_id, text).

    ``vocabulary`` is a file of ranked byte pieces, by default that of the folder TOKENIZER_DIR names. Null and empty texts
    have no tokens. Repeated rows and null ids keep a row each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(read_ranks(vocabulary_path(vocabulary)))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_count(shared), "doc_id long, n_tokens long")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of all documents."""
    return count_tokens(read_table(spark, data_dir, "documents"))
