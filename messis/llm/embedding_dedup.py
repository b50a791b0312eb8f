"""Link near-identical embeddings found through multi-index Hamming tables.

Iterative quantisation rotates the vectors so that their signs make balanced binary codes. Each table
keys the codes by some of their bits; vectors of one bucket are compared by their exact cosine.
The number of bits follows the number of vectors, so buckets keep their size, and the number of
tables follows from how often such a key separates two vectors at the threshold.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from messis.llm.components import connected_components
from messis.session import cut_lineage
from messis.sources.tables import read_table

CODE_BITS = 64
#: Vectors that the rotation is learnt from; all vectors are indexed.
SAMPLE = 20_000
#: Share of the pairs at the threshold that the tables are built to find.
RECALL = 0.99
#: Vectors that one side of a tile may hold.
BLOCK = 2048


def _numbers(vectors: np.ndarray) -> np.ndarray:
    """Unit rows in double precision."""
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def learn_rotation(vectors: np.ndarray, rounds: int = 30, seed: int = 5) -> np.ndarray:
    """A matrix whose product with unit vectors has signs that are balanced and keep their angles.

    Alternates between the codes that fit the rotation and the rotation that fits the codes.
    """
    size = vectors.shape[1]
    rng = np.random.default_rng(seed)
    if size < CODE_BITS:
        widen = np.linalg.qr(rng.normal(size=(CODE_BITS, CODE_BITS)))[0][:size]
    else:
        values, axes = np.linalg.eigh(np.cov(vectors.T))
        widen = axes[:, np.argsort(-values)[:CODE_BITS]]
    flat = vectors @ widen
    turn = np.linalg.qr(rng.normal(size=(CODE_BITS, CODE_BITS)))[0]
    for _ in range(rounds):
        left, _, right = np.linalg.svd(np.sign(flat @ turn).T @ flat)
        turn = (left @ right).T
    return widen @ turn


def codes(vectors: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """One 64-bit code per row; rows of another length than the rotation's are padded or cut for the code only."""
    fit = np.zeros((len(vectors), len(rotation)))
    size = min(vectors.shape[1], len(rotation))
    fit[:, :size] = vectors[:, :size]
    return np.packbits(fit @ rotation > 0, axis=1).view(np.uint64).ravel()


def table_masks(n: int, flip: float, seed: int = 3) -> np.ndarray:
    """Bit masks of the tables for n vectors, when a bit differs with probability ``flip`` at the threshold."""
    bits = min(28, max(6, math.ceil(math.log2(max(n, 1) / 64 + 1))))
    together = (1 - flip) ** bits
    tables = math.ceil(math.log(1 - RECALL) / math.log(1 - together))
    rng = np.random.default_rng(seed)
    order = np.concatenate([rng.permutation(CODE_BITS) for _ in range(tables * bits // CODE_BITS + 2)])
    chosen = [order[i * bits : (i + 1) * bits] for i in range(tables)]
    return np.array([sum(1 << int(b) for b in set(x.tolist())) for x in chosen], np.uint64)


def _clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep usable vectors, as raw doubles."""
    for batch in batches:
        ids, labels, values = [], [], []
        for vec_id, label, vector in zip(batch["vec_id"].to_pylist(), batch["label"].to_pylist(), batch["embedding"], strict=True):
            if vec_id is None or label is None or not vector.is_valid or vector.values.null_count:
                continue
            x = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
            if np.isfinite(x).all() and x.any():
                ids.append(vec_id)
                labels.append(label)
                values.append(x.tobytes())
        yield pa.record_batch([pa.array(ids, pa.int64()), pa.array(labels, pa.string()), pa.array(values, pa.binary())], names=["vec_id", "label", "vector"])


def _stack(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """(positions, matrix) of the vectors of each length."""
    parts = [np.frombuffer(x.as_buffer()) for x in column]
    lengths = np.array([len(x) for x in parts])
    return [(at, np.array([parts[i] for i in at])) for at in (np.flatnonzero(lengths == n) for n in np.unique(lengths))]


def _index(rotation: np.ndarray, masks: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, vectors in _stack(batch["vector"]):
                code = codes(_numbers(vectors), rotation)
                keys = (code[:, None] & masks).view(np.int64)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(at) + 1) * len(masks), pa.int32()), pa.array(keys.ravel()))
                rows = batch.take(pa.array(at))
                yield pa.record_batch([rows["vec_id"], rows["label"], rows["n"], rows["vector"], pa.array(code.view(np.int64)), lists], names=["vec_id", "label", "n", "vector", "code", "keys"])

    return run


def tile_links(ids, copies, vectors, code, side, table: int, masks: np.ndarray, least: float):
    """Count the linked vectors of each id in one tile, and give links that join its groups.

    ``side`` tells the two blocks of a tile apart; within one block all rows have side 0. A pair
    counts only in the first table that holds it.
    """
    counts, links = np.zeros(len(ids), np.int64), []
    unit = _numbers(vectors)
    left = np.flatnonzero(side == 0)
    right = np.flatnonzero(side == 1) if side.any() else left
    group = np.arange(len(ids))
    for start in range(0, len(left), 512):
        rows = left[start : start + 512]
        a, b = np.nonzero(unit[rows] @ unit[right].T >= least)
        a, b = rows[a], right[b]
        keep = a < b if right is left else np.ones(len(a), bool)
        for mask in masks[:table]:
            keep &= (code[a] ^ code[b]) & mask != 0
        a, b = a[keep], b[keep]
        np.add.at(counts, a, copies[b])
        np.add.at(counts, b, copies[a])
        while len(a):
            apart = group[a] != group[b]
            a, b = a[apart], b[apart]
            if len(a):
                links.append((ids[a[0]], ids[b[0]]))
                group[group == group[b[0]]] = group[a[0]]
    return counts, links


def _compare(masks: np.ndarray, least: float):
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("n", pa.int64())])

    def run(table: pa.Table) -> pa.Table:
        tiles = table["tile"].to_numpy()
        order = np.argsort(tiles, kind="stable")
        table = table.take(pa.array(order)).combine_chunks()
        ids, copies, code, side, number = (table[c].to_numpy() for c in ("vec_id", "n", "code", "side", "number"))
        code = code.view(np.uint64)
        cuts = np.flatnonzero(np.diff(tiles[order])) + 1
        out = [np.zeros((0, 3), np.int64)]
        for a, b in zip([0, *cuts], [*cuts, len(ids)], strict=True):
            if b - a < 2:
                continue
            for at, vectors in _stack(table["vector"].slice(a, b - a).combine_chunks()):
                at = at + a
                counts, links = tile_links(ids[at], copies[at], vectors, code[at], side[at], int(number[a]), masks, least)
                some = np.flatnonzero(counts)
                out.append(np.stack([ids[at][some], ids[at][some], counts[some]], axis=1))
                out.append(np.array([(x, y, 0) for x, y in links], np.int64).reshape(-1, 3))
        found = np.concatenate(out)
        return pa.table([pa.array(found[:, i]) for i in range(3)], schema=schema)

    return run


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Return (vec_id, n_links, component_id, kept) for every row of ``vectors`` (vec_id, embedding, label).

    Vectors of one label link when their cosine, in double precision, is at least ``least``. ``n_links`` counts the
    vectors linked directly, ``component_id`` is the smallest vec_id reachable by links, and ``kept`` marks
    that one. Null labels, null or zero vectors and vectors with null or non-finite components link with nothing, nor do
    vectors of different lengths. Equal vectors are compared once and count as often as they occur;
    repeated rows of one vec_id keep their row each. A null vec_id stays alone, with a null component. Other columns are ignored.
    """
    tidy = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"), F.col("embedding").cast("array<double>").alias("embedding"))
    usable = cut_lineage(tidy.mapInArrow(_clean, "vec_id long, label string, vector binary").dropDuplicates(["vec_id"]))
    classes = usable.groupBy("label", "vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("n"))
    sample = [np.frombuffer(r.vector) for r in usable.orderBy(F.xxhash64("vec_id")).select("vector").limit(SAMPLE).collect()]
    results = tidy.select("vec_id")
    if not sample:
        return results.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.col("vec_id").isNotNull().alias("kept"))
    longest = max({len(x) for x in sample}, key=[len(x) for x in sample].count)
    rotation = learn_rotation(_numbers(np.array([x for x in sample if len(x) == longest])))
    masks = table_masks(usable.count(), math.acos(least) / math.pi)
    columns = "vec_id long, label string, n long, vector binary, code long, keys array<long>"
    indexed = cut_lineage(classes.select(F.col("first_id").alias("vec_id"), "label", "n", "vector").mapInArrow(_index(rotation, masks), columns))
    keyed = indexed.select("vec_id", "label", F.posexplode("keys").alias("number", "key")).withColumn("bucket", F.xxhash64("label", "number", "key"))
    buckets = keyed.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1").select("bucket", F.ceil(F.col("size") / BLOCK).alias("blocks"))
    own = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    tile = lambda j: F.struct(F.xxhash64("bucket", F.least(own, j), F.greatest(own, j)).alias("tile"), (own > j).cast("int").alias("side"))
    tiles = keyed.join(buckets, "bucket").select("vec_id", "number", F.explode(F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), tile)).alias("at")).select("vec_id", "number", "at.*")
    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 4
    rows = indexed.drop("keys", "label").join(tiles, "vec_id").withColumn("part", F.pmod("tile", F.lit(tasks)))
    found = cut_lineage(rows.groupBy("part").applyInArrow(_compare(masks, least), "a long, b long, n long"))
    members = usable.join(classes.withColumnRenamed("n", "copies"), ["label", "vector"]).select("vec_id", "first_id", "copies")
    copies = members.where("vec_id != first_id").select(F.col("vec_id").alias("a"), F.col("first_id").alias("b"))
    groups = connected_components(found.where("a != b").select("a", "b").unionByName(copies), "a", "b").withColumnRenamed("id", "vec_id")
    counts = found.where("a = b").groupBy(F.col("a").alias("first_id")).agg(F.sum("n").alias("others"))
    linked = members.join(counts, "first_id", "left").select("vec_id", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component = F.coalesce("component", "vec_id")
    return (
        results.join(linked, "vec_id", "left")
        .join(groups, "vec_id", "left")
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.coalesce(F.col("vec_id") == component, F.lit(False)).alias("kept"))
    )


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings of one label whose cosine is at least 0.93."""
    return near_duplicate_vectors(read_table(spark, data_dir, "embeddings"))
