"""Find benchmark passages in training documents by winnowing.

Every window of ``WIDTH`` words is represented by the smallest hash of its ``GRAM``-word sequences,
so a span of that many shared words always shares a fingerprint. Windows whose fingerprint occurs in
the benchmark are then compared as a whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from messis.llm.arrays import ALPHANUMERIC, Words, find_words, spread, text_pieces
from messis.session import cut_lineage
from messis.sources.tables import read_table

WIDTH, GRAM = 10, 5
#: Benchmark windows that one broadcast may hold (24 bytes each); more are matched block by block.
BLOCK = 2_000_000
_FILTER_BITS = 24


def fingerprints(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """For each window of WIDTH words the smallest hash of its GRAM-word runs, and whether it lies within one text."""
    runs, _ = words.runs(GRAM)
    low = np.full(len(runs), np.iinfo(np.uint64).max, np.uint64)
    n = len(runs) - WIDTH + 1
    if n > 0:
        low[:n] = runs[:n]
        for j in range(1, WIDTH - GRAM + 1):
            np.minimum(low[:n], runs[j : n + j], out=low[:n])
    inside = np.arange(len(runs)) + WIDTH <= np.repeat(words.bounds[1:], np.diff(words.bounds))
    return low, inside


def _item_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("item_id", pa.string()), ("size", pa.int32()), ("fingerprint", pa.int64()), ("window", pa.int64())])
    for batch in batches:
        names = batch["item_id"]
        for row, offsets, data in text_pieces(batch["text"]):
            words = find_words(offsets, data, ALPHANUMERIC)
            counts = np.diff(words.bounds)
            owner = np.repeat(np.arange(len(counts)), counts)
            low, inside = fingerprints(words)
            for size in np.unique(np.minimum(counts[counts > 0], WIDTH)):
                runs, _ = words.runs(int(size))
                at = np.flatnonzero(inside) if size == WIDTH else words.bounds[:-1][counts == size]
                yield pa.record_batch(
                    [names.take(pa.array(owner[at] + row)), pa.array(np.full(len(at), size), pa.int32()), pa.array((low if size == WIDTH else runs)[at].view(np.int64)), pa.array(runs[at].view(np.int64))], schema=schema
                )


class _Benchmark:
    """Windows of one block of the benchmark, sorted by hash for each window size."""

    def __init__(self, rows: pa.Table) -> None:
        names = rows["item_id"].combine_chunks().dictionary_encode()
        self.names = names.dictionary.to_pylist()
        sizes, item = rows["size"].to_numpy(), names.indices.to_numpy()
        window, low = rows["window"].to_numpy().view(np.uint64), rows["fingerprint"].to_numpy().view(np.uint64)
        self.windows = {}
        for size in np.unique(sizes):
            own = np.flatnonzero(sizes == size)
            own = own[np.argsort(window[own], kind="stable")]
            self.windows[int(size)] = window[own], item[own]
        own = np.unique(low[sizes == WIDTH])
        self.fingerprints, self.filter = own, np.zeros(1 << _FILTER_BITS, bool)
        self.filter[(own >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] = True

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First word, number of words and item of every benchmark window in the texts."""
        found = [np.zeros((3, 0), np.int64)]
        for size, (windows, items) in self.windows.items():
            runs, inside = words.runs(size)
            if size == WIDTH:
                low, inside = fingerprints(words)
                at = np.flatnonzero(self.filter[(low >> np.uint64(64 - _FILTER_BITS)).astype(np.int64)] & inside)
                at = at[np.isin(low[at], self.fingerprints)]
            else:
                at = np.flatnonzero(inside)
            first, last = np.searchsorted(windows, runs[at], "left"), np.searchsorted(windows, runs[at], "right")
            hits = last - first
            which = np.repeat(first, hits) + spread(hits)
            found.append(np.stack([np.repeat(at, hits), np.full(len(which), size), items[which]]))
        return tuple(np.concatenate(found, axis=1))


_FOUND = "doc_id long, text_key long, n_words long, hits array<struct<first:long,last:long>>, items array<string>"


def _search(shared):
    spans = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
    schema = pa.schema([("doc_id", pa.int64()), ("text_key", pa.int64()), ("n_words", pa.int64()), ("hits", spans), ("items", pa.list_(pa.string()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        benchmark = _Benchmark(pa.ipc.open_stream(shared.value).read_all())
        for batch in batches:
            for row, offsets, data in text_pieces(batch["text"]):
                words = find_words(offsets, data, ALPHANUMERIC)
                first, size, item = benchmark.find(words)
                n = len(words.bounds) - 1
                owner = np.searchsorted(words.bounds, first, "right") - 1
                hits, items = [[] for _ in range(n)], [set() for _ in range(n)]
                for at, long, which, text in zip(*(x.tolist() for x in (first, size, item, owner)), strict=True):
                    begin = at - int(words.bounds[text])
                    hits[text].append((begin, begin + long))
                    items[text].add(benchmark.names[which])
                joined = [[{"first": a, "last": b} for a, b in merge_spans(x)] for x in hits]
                yield pa.record_batch([batch["doc_id"].slice(row, n), batch["text_key"].slice(row, n), pa.array(np.diff(words.bounds)), pa.array(joined, spans), pa.array([sorted(x) for x in items], pa.list_(pa.string()))], schema=schema)

    return run


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Join overlapping and touching [first, last) spans."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = out[-1][0], max(last, out[-1][1])
        else:
            out.append((first, last))
    return out


def _merge_lists(lists):
    return merge_spans([(x.first, x.last) for part in lists for x in part])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Return (doc_id, text_key, n_words, hits, items) for every row of ``docs`` (doc_id, text).

    A window is ``WIDTH`` consecutive words of a benchmark item (item_id, text), or all words of a
    shorter one. ``hits`` lists the word spans of the document that lie in windows, merged and
    in order; ``items`` the ids of the items they come from, as sorted text; ``text_key`` is
    the 64-bit hash of the text. Words are runs of digits,
    letters and characters beyond ASCII, with A-Z lower-cased. Null and empty texts have no words, an item
    without an id counts under the empty id, and other columns of either table are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).withColumn("text_key", F.xxhash64("text"))
    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), F.col("text").cast("string").alias("text"))
    windows = cut_lineage(items.mapInArrow(_item_windows, "item_id string, size int, fingerprint long, window long").distinct())
    blocks = max(1, -(-windows.count() // BLOCK))
    parts = []
    for i in range(blocks):
        rows = windows if blocks == 1 else windows.where(F.pmod("window", F.lit(blocks)) == i)
        table = rows.toArrow()
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, table.schema) as out:
            out.write_table(table)
        part = docs.mapInArrow(_search(docs.sparkSession.sparkContext.broadcast(sink.getvalue().to_pybytes())), _FOUND)
        parts.append(part if blocks == 1 else cut_lineage(part.where("size(hits) > 0") if i else part))
    if blocks == 1:
        return parts[0]
    more = parts[1]
    for part in parts[2:]:
        more = more.unionByName(part)
    more = more.groupBy("doc_id", "text_key").agg(F.collect_list("hits").alias("more_hits"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("more_items"))
    same = F.col("one.doc_id").eqNullSafe(F.col("two.doc_id")) & (F.col("one.text_key") == F.col("two.text_key"))
    both = parts[0].alias("one").join(more.alias("two"), same, "left")
    none = F.array().cast("array<array<struct<first:long,last:long>>>")
    merged = F.udf(_merge_lists, "array<struct<first:long,last:long>>")
    return both.select(
        "one.doc_id",
        "one.text_key",
        "n_words",
        merged(F.concat(F.array("hits"), F.coalesce("more_hits", none))).alias("hits"),
        F.array_sort(F.array_union("items", F.coalesce("more_items", F.array().cast("array<string>")))).alias("items"),
    )


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text holds no passage of ``benchmark``."""
    found = benchmark_passages(docs, benchmark).where("size(hits) > 0").select("text_key").distinct()
    return docs.join(found, F.xxhash64(docs["text"]) == found["text_key"], "left_anti")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document lie in benchmark passages, and a digest of the items they come from."""
    found = benchmark_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, x: n + x["last"] - x["first"])
    return found.select("doc_id", "n_words", hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.size("hits") > 0).alias("contaminated"))
