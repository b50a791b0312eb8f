"""Find groups of documents whose sets of word n-grams nearly coincide.

Two documents link when the Jaccard similarity of their shingle sets reaches a threshold. Documents
with equal sets are one class and are compared once. Classes that share a min-hash key become
candidates; the keys miss a pair at the threshold about once in ten million pairs. Each connected
set of candidates is compared exactly in tiles: documents are ordered into size bands, since sets
of very different size cannot reach the threshold, hashed bitmaps bound each overlap from above,
and only pairs within the bound have their sorted arrays intersected.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from messis.llm.arrays import NOT_SPACE, PIECE_BYTES, Words, find_words, mix, spread, text_pieces
from messis.llm.components import connected_components
from messis.session import cut_lineage
from messis.sources.tables import read_table

BANDS, ROWS = 32, 4
#: Shingles that one side of a tile may hold.
BLOCK = 1 << 20
BITS = 512
_SEEDS = np.random.default_rng(7).integers(1, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingle_sets(words: Words, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, one after the other, and where each set begins.

    A text of fewer than k words has its whole word sequence as its one shingle; a text without
    words has an empty set.
    """
    runs, inside = words.runs(k)
    sets = []
    for start, end in zip(words.bounds[:-1], words.bounds[1:], strict=True):
        if end - start >= k:
            found = np.sort(runs[start : end - k + 1])
            sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
        elif end > start:
            sets.append(mix(np.array([int.from_bytes(blake2b(words.hashes[start:end].tobytes(), digest_size=8).digest())], np.uint64)))
        else:
            sets.append(np.zeros(0, np.uint64))
    return np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def min_hash_keys(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One row of band keys for each non-empty set."""
    heads = bounds[:-1][bounds[:-1] < bounds[1:]]
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(heads), BANDS * ROWS), np.uint32)
    for i, seed in enumerate(_SEEDS):
        least[:, i] = np.minimum.reduceat(short * seed, heads)
    keys = np.zeros((len(heads), BANDS), np.uint64)
    for i in range(ROWS):
        keys = mix(keys * np.uint64(31) + least[:, i::ROWS] + np.arange(BANDS, dtype=np.uint64))
    return keys


def _describe(k: int):
    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()), ("keys", pa.list_(pa.int64()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_pieces(batch["text"], PIECE_BYTES // 2):
                shingles, bounds = shingle_sets(find_words(offsets, data, NOT_SPACE), k)
                sizes = np.diff(bounds)
                full = sizes > 0
                names = [blake2b(shingles[a:b].tobytes(), digest_size=16).digest() if b > a else None for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                keys = min_hash_keys(shingles, bounds) if full.any() else np.zeros((0, BANDS), np.uint64)
                lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(full) * BANDS)), pa.int32()), pa.array(keys.ravel().view(np.int64)))
                yield pa.record_batch([batch["doc_id"].slice(row, len(sizes)), pa.array(sizes, pa.int64()), pa.array(names, pa.binary()), lists], schema=schema)

    return run


def _shingles(k: int):
    schema = pa.schema([("doc_id", pa.int64()), ("shingles", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_pieces(batch["text"]):
                shingles, bounds = shingle_sets(find_words(offsets, data, NOT_SPACE), k)
                sets = [shingles[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                yield pa.record_batch([batch["doc_id"].slice(row, len(sets)), pa.array(sets, pa.binary())], schema=schema)

    return run


def bitmaps(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Hashed bitmap signature of each set, as rows of 64-bit words."""
    marks = np.zeros((len(bounds) - 1, BITS), np.uint8)
    marks[np.repeat(np.arange(len(bounds) - 1), np.diff(bounds)), (shingles % np.uint64(BITS)).astype(np.int64)] = 1
    return np.packbits(marks, axis=1).view(np.uint64)


def tile_links(ids: np.ndarray, sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Links that join the documents of a tile into the groups that their similarities make.

    Pairs already joined through other links of the tile are not compared again. With bitmaps A
    and B, a set A shares at most |A| minus the bits that only A's bitmap has with B.
    """
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sets = ids[order], [sets[i] for i in order]
    sizes = np.array([len(s) for s in sets])
    bounds = np.concatenate(([0], np.cumsum(sizes)))
    everything = np.concatenate(sets)
    marks = bitmaps(everything, bounds)
    _, names = np.unique(everything, return_inverse=True)
    seen = np.zeros(int(names.max()) + 1, bool)
    group = np.arange(len(sets))
    for i in range(len(sets) - 1):
        last = int(np.searchsorted(percent * sizes, 100 * sizes[i], "right"))
        others = np.arange(i + 1, last)
        others = others[group[others] != group[i]]
        if not len(others):
            continue
        most = np.minimum(sizes[i] - np.bitwise_count(marks[i] & ~marks[others]).sum(1, dtype=np.int64), sizes[others] - np.bitwise_count(marks[others] & ~marks[i]).sum(1, dtype=np.int64))
        others = others[100 * most >= percent * (sizes[i] + sizes[others] - most)]
        if not len(others):
            continue
        own = names[bounds[i] : bounds[i + 1]]
        seen[own] = True
        lengths = sizes[others]
        where = np.repeat(bounds[others], lengths) + spread(lengths)
        shared = np.add.reduceat(seen[names[where]], np.cumsum(lengths) - lengths, dtype=np.int64)
        seen[own] = False
        for j in others[100 * shared >= percent * (sizes[i] + lengths - shared)]:
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                yield int(ids[i]), int(ids[j])


def _compare(percent: int):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        tiles = table["tile"].to_numpy()
        order = np.argsort(tiles, kind="stable")
        ids = table["doc_id"].to_numpy()[order]
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"].combine_chunks().take(pa.array(order))]
        cuts = np.flatnonzero(np.diff(tiles[order])) + 1
        links = []
        for a, b in zip([0, *cuts], [*cuts, len(ids)], strict=True):
            links.extend(tile_links(ids[a:b], sets[a:b], percent))
        found = np.array(links, np.int64).reshape(-1, 2)
        return pa.table([pa.array(found[:, 0]), pa.array(found[:, 1])], schema=schema)

    return run


def _tiles(candidates: DataFrame, percent: int) -> DataFrame:
    """Give each candidate document the tiles it is compared in.

    A component within one block is one tile. A larger one is cut into size bands, and these into
    blocks by a hash of the id; blocks of the same or the next band form a tile. Sizes whose
    ratio reaches the threshold lie at most one band apart.
    """
    band = F.floor(F.log(F.col("n_shingles")) / F.log(F.lit(100.0 / percent)) + F.lit(1e-9)).cast("long")
    rows = candidates.withColumn("band", band)
    blocks = rows.groupBy("component", "band").agg(F.sum("n_shingles").alias("n"))
    large = blocks.groupBy("component").agg(F.sum("n").alias("n"), F.map_from_entries(F.collect_list(F.struct("band", F.ceil(F.col("n") / BLOCK).alias("blocks")))).alias("blocks")).where(F.col("n") > BLOCK).drop("n")
    rows = rows.join(large, "component", "left")
    count = lambda step: F.coalesce(F.try_element_at("blocks", F.col("band") + step), F.lit(0))
    own = F.pmod(F.xxhash64("doc_id"), count(0))
    name = lambda band, first, second: F.xxhash64("component", band, first, second)
    upto = lambda n, f: F.transform(F.when(n > 0, F.sequence(F.lit(0).cast("long"), n - 1)).otherwise(F.array().cast("array<long>")), f)
    many = F.concat(
        upto(count(0), lambda j: name(F.col("band") * 2, F.least(own, j), F.greatest(own, j))),
        upto(count(1), lambda j: name(F.col("band") * 2 + 1, own, j)),
        upto(count(-1), lambda j: name(F.col("band") * 2 - 1, j, own)),
    )
    return rows.select("doc_id", F.explode(F.when(F.col("blocks").isNull(), F.array(F.xxhash64("component"))).otherwise(many)).alias("tile"))


def similar_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Return (doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Documents link when 100 * |intersection| >= percent * |union| of their sets of distinct
    ``words``-grams (A-Z lower-cased, words end at ASCII white space). ``component_id`` is the
    smallest doc_id reachable by links. A null, empty or blank text has an empty set and links with
    nothing. Repeated rows of one doc_id count as one document and each keep their row; a row
    with a null doc_id is returned as its own group, with a null component_id. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    about = cut_lineage(docs.mapInArrow(_describe(words), "doc_id long, n_shingles long, set_key binary, keys array<long>"))
    known = about.where("set_key is not null and doc_id is not null")
    classes = known.groupBy("set_key").agg(F.min("doc_id").alias("first_id"))
    copies = known.select("doc_id", "set_key").join(classes, "set_key").where("doc_id != first_id").select(F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    first = known.join(classes, "set_key").where("doc_id = first_id").select("doc_id", "n_shingles", "keys").dropDuplicates(["doc_id", "n_shingles"])
    keyed = first.select("doc_id", F.explode("keys").alias("key"))
    leaders = keyed.groupBy("key").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).where("leader < last").select("key", "leader")
    shared = keyed.join(leaders, "key").where("doc_id != leader").select("doc_id", "leader").distinct()
    candidates = first.select("doc_id", "n_shingles").join(connected_components(shared, "doc_id", "leader").withColumnRenamed("id", "doc_id"), "doc_id")
    tiles = _tiles(candidates, percent)
    sets = docs.join(candidates.select("doc_id").distinct(), "doc_id", "left_semi").mapInArrow(_shingles(words), "doc_id long, shingles binary")
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    links = sets.join(tiles, "doc_id").withColumn("bucket", F.pmod("tile", F.lit(tasks))).groupBy("bucket").applyInArrow(_compare(percent), "a long, b long")
    groups = connected_components(links.unionByName(copies), "a", "b").withColumnRenamed("id", "doc_id")
    return about.select("doc_id", "n_shingles").join(groups, "doc_id", "left").select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """One row of ``docs``, with all its columns, for each group of ``similar_groups``: the one with the smallest doc_id.

    Repeated rows of a doc_id count once. Rows with a null doc_id all stay.
    """
    first = similar_groups(docs, words, percent).where("doc_id = component_id").select("doc_id").distinct()
    return docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).unionByName(docs.where("doc_id is null"))


def document_similarity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-identical documents: sets of 4-word shingles that overlap by 85 %."""
    return similar_groups(read_table(spark, data_dir, "documents"), words=4, percent=85)
