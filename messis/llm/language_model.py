"""Score texts with a language model that mixes causal self-attention over subwords with the corpus's word counts.

The attention model gives every word a probability from its subwords and what precedes them. It learns from all training
documents in tasks that start from the same weights, which are averaged after each round. The share that the word
has of all training words is mixed in. Frequent words' counts are broadcast; the rest, however many there are,
are joined by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from messis.llm.arrays import LOWER, NOT_SPACE, Words, find_words, spread, text_pieces
from messis.llm.attention import RATE, AttentionModel, Learner
from messis.llm.labels import fold
from messis.llm.vocabulary import encoding, read_ranks, vocabulary_path
from messis.session import cut_lineage
from messis.sources.tables import read_table

#: Parts of the training documents; the tasks' weights are averaged after each.
ROUNDS = 4
#: Subwords to learn from at least: fewer are gone over again, up to PASSES times. A task gets SHARE of them or more.
LEAST, PASSES, SHARE = 4_000_000, 200, 1_000_000
#: Weight of the word counts in the mixture.
COUNTED = 0.2
#: Most words whose counts are broadcast (16 bytes each).
FREQUENT = 1_000_000
#: Distinct words whose subwords a task remembers.
RECENT = 1_000_000
#: Stands for the end of a text among word hashes.
END = np.uint64(1)
_COUNT = np.dtype([("word", "u8"), ("count", "u4")])
_RARE = np.dtype([("word", "u8"), ("row", "i8"), ("score", "f4")])


class Subwords:
    """Subword ids of words, remembered from one piece of text to the next."""

    def __init__(self, path: str) -> None:
        self.path, self.end = path, encoding(path).n_vocab
        self._forget()

    def _forget(self) -> None:
        self.words, self.first, self.sizes = np.array([END]), np.zeros(1, np.int64), np.ones(1, np.int64)
        self.ids = np.array([self.end], np.int64)

    def _remember(self, names: np.ndarray, first: np.ndarray, words: Words, data: bytes) -> None:
        """Find the ids of words that are new; ``first`` is a place of each name among the words."""
        if len(self.words) > RECENT:
            self._forget()
        at = np.searchsorted(self.words, names)
        new = self.words[np.minimum(at, len(self.words) - 1)] != names
        encode = encoding(self.path).encode_ordinary
        spans = zip(words.starts[first[new]].tolist(), words.ends[first[new]].tolist(), strict=True)
        found = [encode(" " + data[a:b].decode("utf-8", "replace")) for a, b in spans]
        if found:
            sizes = np.fromiter(map(len, found), np.int64, len(found))
            self.first = np.insert(self.first, at[new], len(self.ids) + np.cumsum(sizes) - sizes)
            self.words, self.sizes = np.insert(self.words, at[new], names[new]), np.insert(self.sizes, at[new], sizes)
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.int64, int(sizes.sum()))])

    def _ids(self, names: np.ndarray, which: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the remembered words ``names[which]``, and how many each has."""
        at = np.searchsorted(self.words, names)[which]
        sizes = self.sizes[at]
        return self.ids[np.repeat(self.first[at], sizes) + spread(sizes)], sizes

    def sequence(self, words: Words, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all texts with an end mark after each, ids per word or mark, distinct hashes of these, and which of them each has."""
        names, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        self._remember(names, first, words, data)
        names, which = np.append(names, END), np.insert(which, words.bounds[1:], len(names))
        return *self._ids(names, which), names, which

    def count(self, words: Words, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct word hashes, how often each occurs, and how often each id does; without end marks."""
        names, first, counts = np.unique(words.hashes, return_index=True, return_counts=True)
        self._remember(names, first, words, data)
        ids, sizes = self._ids(names, slice(None))
        return names, counts, np.bincount(ids, np.repeat(counts, sizes), self.end + 1)


def _blobs(rows: np.ndarray, tasks: int) -> tuple[np.ndarray, list[bytes]]:
    """Rows as bytes for each bucket of words."""
    bucket = (rows["word"] % np.uint64(tasks)).astype(np.int64)
    rows = rows[np.argsort(bucket, kind="stable")]
    cuts = np.concatenate(([0], np.cumsum(np.bincount(bucket, minlength=tasks))))
    full = np.flatnonzero(np.diff(cuts))
    return full, [rows[cuts[i] : cuts[i + 1]].tobytes() for i in full]


def _count_words(tasks: int, path: str):
    """Counts of words by bucket, and of subword ids in as many further buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        subwords = Subwords(path)
        for batch in batches:
            words, counts = [np.array([END])], [np.array([batch.num_rows])]
            ids = np.zeros(subwords.end + 1)
            ids[subwords.end] = batch.num_rows
            for _, offsets, data in text_pieces(batch["text"]):
                names, number, more = subwords.count(find_words(offsets, data, NOT_SPACE), LOWER[data].tobytes())
                words.append(names)
                counts.append(number)
                ids += more
            names, which = np.unique(np.concatenate(words), return_inverse=True)
            for first, kinds, number in ((0, names, np.bincount(which, np.concatenate(counts))), (tasks, np.flatnonzero(ids), ids[ids > 0])):
                rows = np.empty(len(kinds), _COUNT)
                rows["word"], rows["count"] = kinds, number
                full, blobs = _blobs(rows, tasks)
                yield pa.record_batch([pa.array(first + full, pa.int64()), pa.array(blobs, pa.binary())], names=["bucket", "words"])

    return run


_TOTALS = "bucket long, words binary, total long, distinct_words long, sizes array<long>"


def _add_counts(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    """Counts of a bucket's words, and how many words have a count of at least 1, 2, 4, ..."""
    rows = np.concatenate([np.frombuffer(x.as_buffer(), _COUNT) for x in table["words"].combine_chunks()])
    names, which = np.unique(rows["word"], return_inverse=True)
    counts = np.bincount(which, rows["count"]).astype(np.int64)
    out = np.empty(len(names), np.dtype([("word", "u8"), ("count", "i8")]))
    out["word"], out["count"] = names, counts
    sizes = [int((counts >= 1 << i).sum()) for i in range(48)]
    return pa.table({"bucket": pa.array([key[0].as_py()], pa.int64()), "words": pa.array([out.tobytes()], pa.binary()), "total": [int(counts.sum())], "distinct_words": [len(names)], "sizes": pa.array([sizes], pa.list_(pa.int64()))})


_LONG_COUNT = np.dtype([("word", "u8"), ("count", "i8")])


def _at_least(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for blob in batch["words"]:
                rows = np.frombuffer(blob.as_buffer(), _LONG_COUNT)
                yield pa.record_batch([pa.array([rows[rows["count"] >= least].tobytes()], pa.binary())], names=["words"])

    return run


_CHANGES = "part long, task long, changes binary"


def _learn(shared, parts: int, passes: int, rate: float):
    """What a task changes in the weights by learning from its texts, cut into parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, path = shared.value
        learner, subwords = Learner(model.copy()), Subwords(path)
        for batch in batches:
            for _, offsets, data in text_pieces(batch["text"]):
                words = find_words(offsets, data, NOT_SPACE)
                ids, each, *_ = subwords.sequence(words, LOWER[data].tobytes())
                sizes = np.diff(np.cumsum(each)[np.cumsum(np.diff(words.bounds) + 1) - 1], prepend=0)
                for _ in range(passes):
                    learner.learn(ids, sizes, rate)
        if learner.steps:
            blobs = [x.tobytes() for x in np.array_split(learner.changes(), parts)]
            task = np.full(parts, TaskContext.get().partitionId())
            yield pa.record_batch([pa.array(np.arange(parts)), pa.array(task), pa.array(blobs, pa.binary())], names=["part", "task", "changes"])

    return run


def _add_changes(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
    total = np.sum([np.frombuffer(x.as_buffer(), np.float32) for x in table.sort_by("task")["changes"]], axis=0, dtype=np.float64)
    return pa.table({"part": pa.array([key[0].as_py()], pa.int64()), "changes": pa.array([total.astype(np.float32).tobytes()], pa.binary())})


def _train(training: DataFrame, counts: np.ndarray, path: str, parts: int) -> AttentionModel:
    """Learn from all rows of ``training`` (doc_id, text), in which the subword ids occur ``counts`` times.

    The number of steps grows with the texts. Only weights pass through the driver, already added up.
    """
    end = len(counts) - 1
    begins = np.zeros(len(counts), bool)
    begins[end] = True
    for piece, rank in read_ranks(path).items():
        begins[rank] = piece[:1] == b" "
    model = AttentionModel.untrained(counts, begins, end)
    total = int(counts.sum())
    passes = min(PASSES, -(-LEAST // max(total, 1)))
    for number in range(ROUNDS if total else 0):
        shared = training.sparkSession.sparkContext.broadcast((model, path))
        texts = training.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == number).select("text").coalesce(max(1, total // SHARE))
        changes = texts.mapInArrow(_learn(shared, parts, passes, RATE * min(1.0, 2 * (1 - (number + 0.5) / ROUNDS))), _CHANGES)
        found = changes.groupBy("part").applyInArrow(_add_changes, "part long, changes binary").collect()
        shared.destroy()
        if found:
            model.move(np.concatenate([np.frombuffer(r.changes, np.float32) for r in sorted(found, key=lambda r: r.part)]))
    return model


def _mixed(counts: np.ndarray, scores: np.ndarray, total: int, distinct: int) -> tuple[np.ndarray, np.ndarray]:
    """Base and model log10 probabilities of words with these counts and natural log scores of their subwords."""
    base = np.log10((counts + 0.1) / (total + 0.1 * (distinct + 1)))
    return base, np.log10(COUNTED * counts / max(total, 1) + (1 - COUNTED) * np.exp(np.maximum(scores.astype(np.float64), -600)))


_SCORED = "doc_id long, row_key long, n_tokens long, n_known long, base double, score double, bucket long, words binary"


def _score(shared, tasks: int):
    names = [x.split()[0] for x in _SCORED.split(", ")]
    kinds = [pa.int64()] * 4 + [pa.float64()] * 2 + [pa.int64(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, path, frequent, total, distinct = shared.value
        subwords, listed = Subwords(path), np.ascontiguousarray(frequent["word"])
        for batch in batches:
            keys = batch["row_key"].to_numpy()
            for row, offsets, data in text_pieces(batch["text"]):
                words = find_words(offsets, data, NOT_SPACE)
                ids, sizes, hashes, which = subwords.sequence(words, LOWER[data].tobytes())
                n_words = np.diff(words.bounds) + 1
                last = np.cumsum(n_words)
                ends = np.cumsum(sizes)
                scores, starts = model.score(ids, np.diff(ends[last - 1], prepend=0))
                follows = np.append(starts[ends[:-1]], np.float32(0))
                follows[last - 1] = 0
                said = np.add.reduceat(scores, ends - sizes) - starts[ends - sizes] + follows
                at = np.minimum(np.searchsorted(listed, hashes), len(listed) - 1)
                known = (listed[at] == hashes)[which]
                base, mixed = _mixed(frequent["count"][at][which], said, total, distinct)
                text = np.repeat(np.arange(len(n_words)), n_words)
                n = len(n_words)
                sums = [np.bincount(text[known], x[known], n).astype(np.float64) for x in (np.ones(len(text)), base, mixed)]
                none = pa.nulls(n)
                columns = [batch["doc_id"].slice(row, n), batch["row_key"].slice(row, n), pa.array(n_words), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2]), none.cast(pa.int64()), none.cast(pa.binary())]
                yield pa.record_batch(columns, names=names)
                rare = np.empty(int((~known).sum()), _RARE)
                rare["word"], rare["row"], rare["score"] = hashes[which[~known]], keys[row + text[~known]], said[~known]
                full, blobs = _blobs(rare, tasks)
                yield pa.record_batch([*(pa.nulls(len(full), kind) for kind in kinds[:6]), pa.array(full, pa.int64()), pa.array(blobs, pa.binary())], names=names)

    return run


def _score_rare(total: int, distinct: int):
    def run(table: pa.Table) -> pa.Table:
        parts = table["words"].combine_chunks()
        counted = table["counted"].to_pylist()
        known = np.concatenate([np.zeros(1, _LONG_COUNT), *(np.frombuffer(x.as_buffer(), _LONG_COUNT) for x, c in zip(parts, counted, strict=True) if c)])
        rare = np.concatenate([np.zeros(0, _RARE), *(np.frombuffer(x.as_buffer(), _RARE) for x, c in zip(parts, counted, strict=True) if not c)])
        at = np.minimum(np.searchsorted(known["word"], rare["word"]), len(known) - 1)
        counts = np.where(known["word"][at] == rare["word"], known["count"][at], 0)
        base, mixed = _mixed(counts, rare["score"], total, distinct)
        rows, which = np.unique(rare["row"], return_inverse=True)
        sums = [np.bincount(which, x, len(rows)).astype(np.float64) for x in (counts > 0, base, mixed)]
        return pa.table([pa.array(rows), pa.array(sums[0].astype(np.int64)), pa.array(sums[1]), pa.array(sums[2])], names=["row_key", "more_known", "more_base", "more_score"])

    return run


def text_probabilities(docs: DataFrame, learn: Column | None = None, vocabulary: str | None = None) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, train_tokens, base_score, score) for every row of ``docs`` (doc_id, text).

    Tokens are words that end at ASCII white space, with A-Z lower-cased, and one end mark for each text. ``score`` is the
    log10 probability of the text, ``base_score`` that of smoothed word counts alone, ``n_known`` the tokens seen in
    training and ``train_tokens`` all tokens trained on. Rows that meet the condition ``learn`` on doc_id (by default
    all) are the training documents. Null and empty texts consist of the end mark. Repeated rows and null ids keep
    a row each, and other columns are ignored. ``vocabulary`` is a file of ranked byte pieces.
    """
    spark = docs.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions")) * 2
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    training = docs if learn is None else docs.where(learn)
    path = vocabulary_path(vocabulary)
    counted = cut_lineage(training.select("text").mapInArrow(_count_words(tasks, path), "bucket long, words binary").groupBy("bucket").applyInArrow(_add_counts, _TOTALS))
    counts = counted.where(F.col("bucket") < tasks)
    totals = counts.select("total", "distinct_words", "sizes").collect()
    total, distinct = sum(r.total for r in totals), sum(r.distinct_words for r in totals)
    sizes = np.sum([r.sizes for r in totals], axis=0) if totals else np.zeros(48)
    least = 1 << int(np.argmax(sizes <= FREQUENT))
    parts = [r.words for r in counts.select("words").mapInArrow(_at_least(least), "words binary").collect()]
    frequent = np.concatenate([np.zeros(1, _LONG_COUNT), *(np.frombuffer(x, _LONG_COUNT) for x in parts)])
    frequent = frequent[np.argsort(frequent["word"])]

    subwords = np.zeros(encoding(path).n_vocab + 1)
    for r in counted.where(F.col("bucket") >= tasks).select("words").collect():
        found = np.frombuffer(r.words, _LONG_COUNT)
        subwords[found["word"].astype(np.int64)] = found["count"]
    model = _train(training, subwords, path, tasks)

    shared = spark.sparkContext.broadcast((model, path, frequent, total, distinct))
    scored = cut_lineage(docs.withColumn("row_key", F.xxhash64("doc_id", "text")).mapInArrow(_score(shared, tasks), _SCORED))
    both = scored.where("bucket is not null").select("bucket", "words", F.lit(False).alias("counted")).unionByName(counts.select("bucket", "words", F.lit(True).alias("counted")))
    rare = both.groupBy("bucket").applyInArrow(_score_rare(total, distinct), "row_key long, more_known long, more_base double, more_score double")
    rare = rare.groupBy("row_key").agg(*[F.sum(c).alias(c) for c in ("more_known", "more_base", "more_score")])
    rows = scored.where("bucket is null").withColumn("copies", F.count("*").over(Window.partitionBy("row_key"))).join(rare, "row_key", "left")
    add = lambda own, more: F.col(own) + F.coalesce(F.col(more), F.lit(0)) / F.col("copies")
    return rows.select(
        "doc_id",
        "n_tokens",
        F.round(add("n_known", "more_known")).cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        add("base", "more_base").alias("base_score"),
        add("score", "more_score").alias("score"),
    )


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probabilities of all documents, by a model that one document in ten is held out from."""
    held_out = fold(10) == 0
    scores = text_probabilities(read_table(spark, data_dir, "documents"), ~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
