"""Mine hard negatives: rows of another label that score nearly as high as an anchor's best rows of its own label.

Vectors become whole numbers, so scores are exact. Every row stores its angles to a few reference directions. By the
triangle inequality these bound the angle between an anchor and a whole tile of rows, and with the norms
they bound the scores, rounded outwards. A tile is scored only if its bounds overlap a window in which the anchor still
looks for rows.

Anchors and rows meet in blocks of bounded size, first to find each anchor's positives, then for its negatives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from messis.session import cut_lineage

REFERENCES = 16
#: Rows that the reference directions are chosen from; any directions give right results.
SAMPLE = 1024
#: Numbers that the vectors of one block may hold, and the most vectors in it.
BLOCK_NUMBERS, BLOCK_ROWS = 1 << 21, 16_384
TILE = 128
#: Norms below this keep every score of whole numbers exact in double precision.
LARGEST_NORM = 2.0**26
#: A score beyond all others.
_NEVER = 1 << 62


def choose_references(vectors: np.ndarray, count: int = REFERENCES) -> np.ndarray:
    """Unit vectors far from each other: each is the vector farthest from those before it."""
    unit = vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
    chosen, nearest = [0], unit @ unit[0]
    while len(chosen) < min(count, len(unit)):
        chosen.append(int(np.argmin(nearest)))
        nearest = np.maximum(nearest, unit @ unit[chosen[-1]])
    return unit[chosen]


def _index(references: np.ndarray, scale: float):
    """Turn vectors into whole numbers, with their norms and their angles to the references of the same length."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch["vector"]
            sizes = np.diff(column.offsets.to_numpy())
            starts = np.cumsum(sizes) - sizes
            values = np.floor(scale * column.flatten().to_numpy(zero_copy_only=False))
            norms = np.sqrt(np.bincount(np.repeat(np.arange(len(sizes)), sizes), values**2, len(sizes)))
            if (norms >= LARGEST_NORM).any():
                raise ValueError("vectors are too long for exact scores: scale them down")
            angles = [b""] * len(sizes)
            for i in np.flatnonzero(sizes == references.shape[1]):
                cosines = references @ values[starts[i] : starts[i] + sizes[i]] / max(norms[i], 1.0)
                angles[i] = np.arccos(np.clip(cosines, -1, 1)).astype(np.float32).tobytes()
            vectors = [values[a : a + n].astype(np.int32).tobytes() for a, n in zip(starts, sizes, strict=True)]
            columns = [batch["vec_id"], batch["label"], pa.array(sizes, pa.int32()), pa.array(norms), pa.array(vectors, pa.binary()), pa.array(angles, pa.binary())]
            yield pa.record_batch(columns, names=["vec_id", "label", "size", "norm", "vector", "angles"])

    return run


def _side(table: pa.Table) -> dict[str, np.ndarray]:
    """One side of a block as arrays; its vectors have one length."""
    matrix = lambda name, kind: np.array([np.frombuffer(x.as_py(), kind) for x in table[name]], np.float64)
    ids, labels, norms = (table[name].to_numpy() for name in ("vec_id", "label", "norm"))
    return {"ids": ids, "labels": labels, "norms": norms, "vectors": matrix("vector", np.int32), "angles": matrix("angles", np.float32)}


def score_bounds(norms: np.ndarray, angles: np.ndarray, tile_norms: np.ndarray, tile_angles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can have with any row of a tile."""
    low, high = tile_angles.min(axis=0), tile_angles.max(axis=0)
    nearest = np.maximum(np.maximum(low - angles, angles - high), 0).max(axis=1, initial=0)
    farthest = np.minimum(angles + high, 2 * np.pi - angles - low).clip(max=np.pi).min(axis=1, initial=np.pi)
    greatest, least = np.cos(nearest), np.cos(farthest)
    ends = tile_norms.min(), tile_norms.max()
    slack = 1 + 1e-6 * norms * ends[1]
    return norms * np.minimum(least * ends[0], least * ends[1]) - slack, norms * np.maximum(greatest * ends[0], greatest * ends[1]) + slack


def best_in_windows(anchors: dict[str, np.ndarray], rows: dict[str, np.ndarray], low: np.ndarray, high: np.ndarray, k: int, same_label: bool):
    """(anchor, window, row id, score) of the k best rows of each window [low, high] of each anchor.

    Higher scores come first, then smaller ids. Rows have the anchor's label or, without ``same_label``, another one.
    """
    angles = rows["angles"] if rows["angles"].size else np.zeros((len(rows["ids"]), 1))
    order = np.lexsort((angles.min(axis=1), angles.argmin(axis=1), rows["labels"]))
    rows = {name: values[order] for name, values in rows.items()}
    windows = low.shape[1]
    floor = low.copy()
    best = np.zeros((0, 3), np.int64)
    for start in range(0, len(order), TILE):
        tile = {name: values[start : start + TILE] for name, values in rows.items()}
        least, greatest = score_bounds(anchors["norms"], anchors["angles"], tile["norms"], tile["angles"])
        first, last = tile["labels"][0], tile["labels"][-1]
        if same_label:
            some = (anchors["labels"] >= first) & (anchors["labels"] <= last)
        else:
            some = (anchors["labels"] != first) | (anchors["labels"] != last)
        open_windows = (greatest[:, None] >= floor) & (least[:, None] <= high)
        at = np.flatnonzero(some & open_windows.any(axis=1))
        if not len(at):
            continue
        scores = (anchors["vectors"][at] @ tile["vectors"].T).astype(np.int64)
        fits = (anchors["labels"][at, None] == tile["labels"]) == same_label
        fits &= anchors["ids"][at, None] != tile["ids"]
        found = [best]
        for w in range(windows):
            a, b = np.nonzero(fits & (scores >= floor[at, w, None]) & (scores <= high[at, w, None]))
            found.append(np.stack([at[a] * windows + w, scores[a, b], tile["ids"][b]], axis=1))
        best = np.concatenate(found)
        if len(best) == len(found[0]):
            continue
        best = best[np.lexsort((best[:, 2], -best[:, 1], best[:, 0]))]
        heads = np.flatnonzero(np.diff(best[:, 0], prepend=-1))
        rank = np.arange(len(best)) - np.repeat(heads, np.diff(heads, append=len(best)))
        best = best[rank < k]
        full = best[rank[rank < k] == k - 1]
        floor[full[:, 0] // windows, full[:, 0] % windows] = full[:, 1]
    return best[:, 0] // windows, best[:, 0] % windows, best[:, 2], best[:, 1]


def _search(k: int, same_label: bool):
    schema = pa.schema([("anchor_id", pa.int64()), ("window", pa.int32()), ("row_id", pa.int64()), ("score", pa.int64())])

    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        if not len(left) or not len(right):
            return schema.empty_table()
        windows = left["windows"].to_pylist()
        low = np.full((len(left), max(map(len, windows))), _NEVER)
        high = -low
        for i, limits in enumerate(windows):
            low[i, : len(limits)] = [x["low"] for x in limits]
            high[i, : len(limits)] = [x["high"] for x in limits]
        anchors = _side(left)
        at, window, ids, scores = best_in_windows(anchors, _side(right), low, high, k, same_label)
        return pa.table([anchors["ids"][at], window.astype(np.int32), ids, scores], schema=schema)

    return run


def _best(anchors: DataFrame, rows: DataFrame, k: int, same_label: bool) -> DataFrame:
    """The k best rows for every window of every anchor, with their ``place`` from 1.

    Every block of anchors meets every block of rows; ids are hashed to blocks, so no label or copy fills one.
    """
    n, most = rows.agg(F.count("*"), F.max("size")).first()
    full = max(1, min(BLOCK_ROWS, BLOCK_NUMBERS // max(most or 1, 1)))
    row_blocks, anchor_blocks = (max(1, -(-count // full)) for count in (n, anchors.count()))
    block = lambda count, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(count)).cast("int").alias
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias
    keys = ["size", "anchor_block", "row_block"]
    left = anchors.toDF(*anchors.columns).select("*", block(anchor_blocks, 0)("anchor_block"), every(row_blocks)("row_block")).groupBy(*keys)
    right = rows.select("*", block(row_blocks, 1)("row_block"), every(anchor_blocks)("anchor_block")).groupBy(*keys)
    found = left.cogroup(right).applyInArrow(_search(k, same_label), "anchor_id long, window int, row_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "row_id")
    return found.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 3, least: int = 50, most: int = 95, scale: float = 256.0) -> DataFrame:
    """Return (anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, a whole number as label, and embedding; ``anchor`` tells by these which rows are anchors. Components
    are multiplied by ``scale`` and rounded down, and a score is the inner product of two such vectors. An anchor's
    positives are its best ``positives`` other rows of its label. For each of them the best ``negatives`` rows
    of other labels return that score ``least`` to ``most`` percent of what the positive does. Higher scores
    come first, then smaller ids.

    Rows with a null id, label or vector, or a null or non-finite component take no part. Of rows that share a vec_id
    one counts, that with the least label and vector. Only vectors of one length are compared, and vectors too
    long for exact scores raise an error. Anchors without positives or negatives are absent, and other columns are ignored.
    """
    tidy = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = tidy.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    single = usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    sample = [r.vector for r in usable.orderBy(F.xxhash64("vec_id")).select("vector").limit(SAMPLE).collect()]
    sample = [x for x in sample if len(x) == max(map(len, sample))]
    references = choose_references(np.array(sample)) if sample else np.zeros((0, 0))
    indexed = cut_lineage(single.mapInArrow(_index(references, scale), "vec_id long, label long, size int, norm double, vector binary, angles binary"))
    anchors = indexed.where(anchor)
    all_scores = F.array(F.struct(F.lit(-_NEVER).alias("low"), F.lit(_NEVER).alias("high")))
    own = _best(anchors.withColumn("windows", all_scores), indexed, positives, same_label=True)
    own = cut_lineage(own.select("anchor_id", (F.col("place") - 1).alias("window"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score")))
    # a negative score leaves no room between its shares, so that its window is empty
    low = F.when(F.col("positive_score") < 0, _NEVER).otherwise(F.expr(f"(positive_score * {least} + 99) div 100"))
    window = F.struct("window", low.alias("low"), F.expr(f"positive_score * {most} div 100").alias("high"))
    windows = own.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(window)).alias("windows"))
    others = _best(anchors.join(windows, "vec_id"), indexed, negatives, same_label=False)
    return others.join(own, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", F.col("place").cast("int").alias("rank"), F.col("row_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
