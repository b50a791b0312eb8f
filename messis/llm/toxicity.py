"""Score toxicity by compression: text that a dictionary of toxic text compresses better than one of ordinary text.

Two zstandard dictionaries are trained, each on the words that one kind of text uses more than the other. A
document is cut into one-word windows, each of which is compressed with both. Both dictionaries know the
fixed bytes put after a window, which keeps zstandard's fixed costs per block out of the comparison. How many windows
save more than each of a few thresholds is weighed by a logistic fit.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from messis.llm.arrays import LOWER, NOT_SPACE, Words, find_words, text_pieces
from messis.llm.labels import fit_logistic, fold, labelled_ids, probability, rows_of
from messis.sources.tables import read_table

#: Bytes of each dictionary.
DICTIONARY = 8192
#: Labelled documents of each kind that the dictionaries and weights are learnt from.
SAMPLE = 3000
#: Share of a kind's documents that a word must occur in, and how many times the other kind's share that must be.
COMMON, TYPICAL = 0.01, 30.0
#: Share of its bytes that the toxic dictionary has to save for a window to count, one feature each.
SAVINGS = (0.2, 0.3, 0.375, 0.42, 0.5, 0.6)
#: Distinct words whose savings a task remembers.
RECENT = 2_000_000
_FRAME = bytes(x for pair in zip(range(1, 9), range(14, 22)) for x in pair)


def window(word: bytes) -> bytes:
    """A word with the spaces around it."""
    return b" " + word + b" "


def distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the distinct words, where each occurs first, and which one each word is."""
    return np.unique(words.hashes, return_index=True, return_inverse=True)


class ToxicityModel:
    """Two dictionaries, and the weights of what documents save with the toxic one."""

    def __init__(self, texts: list[str], toxic: np.ndarray, share: float) -> None:
        column = pa.array(texts, pa.string())
        sizes = np.maximum(np.bincount(toxic, minlength=2), 1)
        typical = self._typical(column, toxic, sizes)
        samples: list[list[bytes]] = [[], []]
        for row, offsets, data in text_pieces(column):
            data = LOWER[data]
            words, raw = find_words(offsets, data, NOT_SPACE), data.tobytes()
            kind = toxic[row + np.repeat(np.arange(len(offsets) - 1), np.diff(words.bounds))]
            for own, sample in enumerate(samples):
                at = np.flatnonzero((kind == own) & np.isin(words.hashes, typical[own]))
                at = at[np.random.default_rng(row).permutation(len(at))[: 200_000 * len(data) // column.nbytes + 1]]
                sample.extend(window(raw[a:b]) for a, b in zip(words.starts[at].tolist(), words.ends[at].tolist(), strict=True))
        self.dictionaries = [self._train(sample) for sample in samples]
        self.recent = self._nothing()
        self.weights = fit_logistic(self.features(column), toxic, share) if len(np.unique(toxic)) == 2 else None
        self.recent = self._nothing()

    @staticmethod
    def _typical(column: pa.Array, toxic: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
        """Hashes of the words that either kind of text uses more than the other."""
        found: list[list[np.ndarray]] = [[], []]
        for row, offsets, data in text_pieces(column):
            words = find_words(offsets, data, NOT_SPACE)
            for i, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:], strict=True)):
                found[toxic[row + i]].append(np.unique(words.hashes[a:b]))
        names, which = np.unique(np.concatenate([x for kind in found for x in kind]), return_inverse=True)
        cut = sum(map(len, found[0]))
        shares = [np.bincount(part, minlength=len(names)) for part in (which[:cut], which[cut:])]
        out = []
        for kind, times in ((0, 1.0), (1, TYPICAL)):
            own, other = shares[kind], shares[1 - kind]
            enough = own >= max(3, COMMON * sizes[kind])
            out.append(names[enough & (own / sizes[kind] > times * (other + 0.5) / sizes[1 - kind])])
        return out

    @staticmethod
    def _train(samples: list[bytes]) -> bytes:
        """A dictionary of typical words. The most frequent of those that training leaves out fill the rest of it."""
        order = np.random.default_rng(1).permutation(len(samples))
        try:
            trained = zstandard.train_dictionary(DICTIONARY, [samples[i] for i in order], k=32, d=6).as_bytes()
        except zstandard.ZstdError:  # too few samples to train on
            trained = b""
        missing = [w for w, _ in Counter(samples).most_common() if w not in trained]
        return b"".join(missing)[: DICTIONARY - len(trained)] + trained

    def savings(self, windows: list[bytes]) -> np.ndarray:
        """Share of its bytes that each window saves with the toxic dictionary over the ordinary one."""
        sizes = np.array([len(w) for w in windows], np.uint64) + np.uint64(len(_FRAME))
        segments = np.stack([np.cumsum(sizes) - sizes, sizes], axis=1)
        framed = zstandard.BufferWithSegments(b"".join(w + _FRAME for w in windows), segments.tobytes())
        lengths = []
        for content in self.dictionaries:
            known = zstandard.ZstdCompressionDict(content + _FRAME, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            settings = zstandard.ZstdCompressionParameters(window_log=14, hash_log=13, chain_log=13, search_log=5, min_match=4, strategy=zstandard.STRATEGY_GREEDY, write_content_size=0, format=zstandard.FORMAT_ZSTD1_MAGICLESS)
            known.precompute_compress(compression_params=settings)
            packed = zstandard.ZstdCompressor(dict_data=known, compression_params=settings).multi_compress_to_buffer(framed)
            lengths.append(np.fromiter(map(len, packed), np.int64, len(packed)))
        return (lengths[0] - lengths[1]) / np.array([len(w) for w in windows])

    def _known_savings(self, words: Words, data: bytes) -> np.ndarray:
        """Savings of each word; only words that recent pieces did not have are compressed."""
        names, first, which = distinct_words(words)
        known, values = self.recent
        at = np.minimum(np.searchsorted(known, names), len(known) - 1)
        new = known[at] != names
        saved = values[at]
        if new.any():
            spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)
            saved[new] = self.savings([window(data[a:b]) for a, b in spans])
            if len(known) > RECENT:
                known, values = self._nothing()
            merged = np.concatenate([known, names[new]])
            order = np.argsort(merged, kind="stable")
            self.recent = merged[order], np.concatenate([values, saved[new]])[order]
        return saved[which]

    @staticmethod
    def _nothing() -> tuple[np.ndarray, np.ndarray]:
        return np.zeros(1, np.uint64), np.zeros(1)

    def features(self, column: pa.Array) -> np.ndarray:
        """For each text the number of words that save at least each of SAVINGS, in logarithms, and whether any does."""
        out = [np.zeros((0, 2 * len(SAVINGS)))]
        for _, offsets, data in text_pieces(column):
            data = LOWER[data]
            words = find_words(offsets, data, NOT_SPACE)
            n = len(offsets) - 1
            hits = np.zeros((n, len(SAVINGS)))
            if len(words.hashes):
                saved = self._known_savings(words, data.tobytes())
                text = np.repeat(np.arange(n), np.diff(words.bounds))
                hits = np.stack([np.bincount(text[saved >= least], minlength=n) for least in SAVINGS], axis=1)
            out.append(np.concatenate([np.log1p(hits), hits > 0], axis=1))
        return np.concatenate(out)


def _score(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            found = probability(model.features(batch["text"]), model.weights)
            yield pa.record_batch([batch["doc_id"], pa.array(found, pa.float64())], names=["doc_id", "score"])

    return run


def _reject(shared):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in batches:
            yield batch.filter(pa.array(probability(model.features(batch["text"]), model.weights) < 0.5))

    return run


def _fit(share: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = {r["doc_id"]: (r["text"] or "", r["label"]) for r in sorted((r for batch in batches for r in batch.to_pylist()), key=lambda r: (r["doc_id"], r["text"] or ""))}
        toxic = np.array([label for _, label in rows.values()], np.int64)
        if len(np.unique(toxic)) == 2:
            model = ToxicityModel([text for text, _ in rows.values()], toxic, share)
            yield pa.record_batch([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    return run


def _learn(docs: DataFrame, labels: DataFrame, learn: Column | None):
    """A broadcast model, or None without labels of both kinds.

    One task learns from the bounded sample, so that its texts do not pass through the driver.
    """
    chosen, share = labelled_ids(labels, "toxic", SAMPLE, learn)
    fitted = rows_of(docs, chosen).repartition(1).mapInArrow(_fit(share), "model binary").first()
    return docs.sparkSession.sparkContext.broadcast(pickle.loads(fitted.model)) if fitted else None


def toxicity_scores(docs: DataFrame, labels: DataFrame, learn: Column | None = None) -> DataFrame:
    """Return (doc_id, score) for every row of ``docs`` (doc_id, text): the probability that the text is toxic.

    The model learns from up to SAMPLE documents of each kind that ``labels`` (doc_id, toxic) marks and that meet the
    condition ``learn`` on doc_id. A null or empty text scores as one without any toxic window. Repeated rows keep a
    row each, null ids are kept, and other columns are ignored. Without labels of both kinds every score is 0.
    """
    model = _learn(docs, labels, learn)
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(_score(model), "doc_id long, score double") if model else rows.select("doc_id", F.lit(0.0).alias("score"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text scores below 0.5 by ``toxicity_scores``."""
    model = _learn(docs, labels, None)
    return docs.mapInArrow(_reject(model), docs.schema) if model else docs


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, by a model that one in five labelled documents is held out from."""
    held_out = fold(5) == 0
    scores = toxicity_scores(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
