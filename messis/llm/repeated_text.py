"""Remove every passage of a given length in bytes that occurs more than once in a corpus.

A sparse suffix array holds the suffixes that start at anchors. Each string of that length chooses as its
anchor the smallest hash among the strings half as long in it, so equal strings choose the same place.
Suffixes whose anchors agree are sorted, and the prefixes shared by neighbours tell how far a repeat
reaches to the right; the reversed text before the anchors tells how far it reaches to the left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from messis.llm.arrays import prefix_hashes, scale, span_hashes, text_pieces
from messis.llm.suffix_sort import deep_shallow_sort
from messis.session import cut_lineage_and_shuffles
from messis.sources.tables import read_table

LENGTH = 400
#: Passages of more than WORDS words are long, however short the words; SHORTEST is the least number of bytes they take.
WORDS = 50
SHORTEST = 2 * WORDS + 1
_ANCHOR = np.dtype([("gram", "u8"), ("around", "u8"), ("doc", "i8"), ("first", "i4"), ("last", "i4"), ("left", "i2"), ("right", "i2")])


def find_anchors(offsets: np.ndarray, data: np.ndarray, length: int = LENGTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchors of all ``length``-byte strings within the texts, the text each lies in, and running hashes."""
    gram, before = length // 2, length - length // 2
    hashes = prefix_hashes(data)
    n = len(data) - gram + 1
    if n <= before:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), hashes
    bits = np.uint64(max(21, len(data).bit_length()))
    width = before + 1
    keys = np.full(-(-n // width) * width + width, np.iinfo(np.uint64).max, np.uint64)
    grams = hashes[gram:] - hashes[:n]
    grams *= scale(len(hashes))[:n]
    keys[:n] = (grams >> bits << bits) | np.arange(n, dtype=np.uint64)
    blocks = keys.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks, axis=1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    chosen = (np.minimum(behind[: n - before], ahead[before:n]) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    sizes = np.maximum(np.diff(offsets) - length + 1, 0)
    text = np.repeat(np.arange(len(sizes)), sizes)
    start = np.repeat(offsets[:-1], sizes) + np.arange(len(text)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    chosen = chosen[start]
    new = np.ones(len(chosen), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (text[1:] != text[:-1])
    return chosen[new], text[new], hashes


def _anchors(tasks: int, length: int):
    gram, before = length // 2, length - length // 2
    schema = pa.schema([("bucket", pa.int32()), ("anchors", pa.binary())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["row_key"].to_numpy()
            found = []
            for row, offsets, data in text_pieces(batch["text"]):
                at, text, hashes = find_anchors(offsets, data, length)
                if not len(at):
                    continue
                left, right = np.minimum(at - offsets[text], before), np.minimum(offsets[text + 1] - at, length)
                rows = np.empty(len(at), _ANCHOR)
                rows["gram"] = span_hashes(hashes, at, at + gram)
                rows["around"] = span_hashes(hashes, at - left, at + right) + left.astype(np.uint64)
                rows["doc"], rows["left"], rows["right"] = keys[row + text], left, right
                rows["first"] = rows["last"] = at - offsets[text]
                same = np.zeros(len(at), bool)
                same[1:] = (rows["around"][1:] == rows["around"][:-1]) & (rows["gram"][1:] == rows["gram"][:-1]) & (text[1:] == text[:-1])
                heads = np.flatnonzero(~same)
                last = rows["last"][np.append(heads[1:], len(at)) - 1]
                rows = rows[heads]
                rows["last"] = last
                found.append(rows)
            if found:
                rows = np.concatenate(found)
                bucket = (rows["gram"] % np.uint64(tasks)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                cuts = np.searchsorted(bucket[order], np.arange(tasks + 1))
                rows = rows[order]
                full = np.flatnonzero(np.diff(cuts))
                yield pa.record_batch([pa.array(full, pa.int32()), pa.array([rows[cuts[i] : cuts[i + 1]].tobytes() for i in full], pa.binary())], schema=schema)

    return run


_MEMBERS = "gram long, around long, row_key long, first int, last int, left int, right int, whole boolean, asked boolean"


def _repeated(table: pa.Table) -> pa.Table:
    """Anchors whose own bytes occur again. ``whole``: all text around it does. ``asked``: the text around it has to be compared."""
    rows = np.concatenate([np.frombuffer(x.as_buffer(), _ANCHOR) for x in table["anchors"].combine_chunks()])
    rows = rows[np.lexsort((rows["around"], rows["gram"]))]
    new_gram = np.concatenate(([True], rows["gram"][1:] != rows["gram"][:-1]))
    new_class = new_gram | np.concatenate(([True], rows["around"][1:] != rows["around"][:-1]))
    gram, kind = np.cumsum(new_gram) - 1, np.cumsum(new_class) - 1
    members = np.bincount(kind, weights=1 + (rows["last"] > rows["first"]))
    kinds = np.bincount(gram[new_class])
    whole = members[kind] > 1
    asked = new_class & (kinds[gram] > 1)
    keep = whole | (kinds[gram] > 1)
    rows = rows[keep]
    columns = [np.ascontiguousarray(rows["gram"]).view(np.int64), np.ascontiguousarray(rows["around"]).view(np.int64), rows["doc"], rows["first"], rows["last"], rows["left"].astype(np.int32), rows["right"].astype(np.int32), whole[keep], asked[keep]]
    names = [x.split()[0] for x in _MEMBERS.split(", ")]
    return pa.table([pa.array(np.ascontiguousarray(c)) for c in columns], names=names)


def _cut_out(length: int):
    reach = length - length // 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Text before and after each asked anchor."""
        for batch in batches:
            grams, around, before, after = [], [], [], []
            texts = batch["text"].cast(pa.large_binary())
            for text, asked in zip(texts, batch["asked"], strict=True):
                data = text.as_buffer().to_pybytes()
                for x in asked.as_py():
                    grams.append(x["gram"])
                    around.append(x["around"])
                    before.append(data[max(0, x["first"] - reach) : x["first"]][::-1])
                    after.append(data[x["first"] : x["first"] + length])
            yield pa.record_batch([pa.array(grams, pa.int64()), pa.array(around, pa.int64()), pa.array(before, pa.binary()), pa.array(after, pa.binary())], names=["gram", "around", "before", "after"])

    return run


def _ranks(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of strings that may be equal, what each shares with the one before it, and the place of each."""
    names: dict[bytes, list[int]] = {}
    for i, s in enumerate(strings):
        names.setdefault(s, []).append(i)
    distinct = list(names)
    order, shared = deep_shallow_sort(distinct)
    out, depths = [], []
    for i, depth in zip(order.tolist(), shared.tolist(), strict=True):
        own = names[distinct[i]]
        out += own
        depths += [depth] + [len(distinct[i])] * (len(own) - 1)
    place = np.empty(len(out), np.int64)
    place[out] = np.arange(len(out))
    return np.array(out), np.array(depths), place


def reaches(before: list[bytes], after: list[bytes], length: int = LENGTH) -> tuple[np.ndarray, np.ndarray]:
    """How many bytes to the left and right of each anchor lie in a ``length``-byte string that another anchor has as well.

    ``before`` is the reversed text in front of each anchor, ``after`` the text from it on. Two anchors
    share such a string if what they share on both sides adds up to ``length``.
    """
    sides = [_ranks(before), _ranks(after)]
    best = [np.zeros(len(before), np.int64), np.zeros(len(before), np.int64)]
    for side in (0, 1):
        _, shared, place = sides[side]
        _, other, other_place = sides[1 - side]
        for depth in np.unique(shared[1:]):
            if depth == 0 and side == 0:
                continue
            near = np.cumsum(shared < depth)[place]
            far = np.cumsum(other < length - depth)[other_place]
            _, which, count = np.unique(near * (len(before) + 1) + far, return_inverse=True, return_counts=True)
            best[side][count[which] > 1] = depth
    return best[0], best[1]


def _extend(length: int):
    def run(table: pa.Table) -> pa.Table:
        grams = table["gram"].to_numpy()
        order = np.argsort(grams, kind="stable")
        table = table.take(pa.array(order))
        before, after = table["before"].to_pylist(), table["after"].to_pylist()
        cuts = np.flatnonzero(np.diff(grams[order])) + 1
        left, right = np.zeros(len(grams), np.int32), np.zeros(len(grams), np.int32)
        for a, b in zip([0, *cuts], [*cuts, len(grams)], strict=True):
            if b - a > 1:
                left[a:b], right[a:b] = reaches(before[a:b], after[a:b], length)
        return pa.table([table["gram"], table["around"], pa.array(left), pa.array(right)], names=["gram", "around", "reach_left", "reach_right"])

    return run


def _remove(whole_characters: bool, words: int):
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, offsets, data in text_pieces(batch["text"]):
                removed, kept = [], []
                for i, found in enumerate(batch["spans"].slice(row, len(offsets) - 1)):
                    text = data[offsets[i] : offsets[i + 1]]
                    out: list[list[int]] = []
                    if found.is_valid:
                        pairs = np.array([found.values.field("start").to_numpy(), found.values.field("end").to_numpy()]).T
                        for start, end in pairs[np.argsort(pairs[:, 0], kind="stable")].tolist():
                            if out and start <= out[-1][1]:
                                out[-1][1] = max(end, out[-1][1])
                            else:
                                out.append([start, end])
                    out = [[a, b] for a, b in out if b - a >= LENGTH or len(text[a:b].tobytes().split()) > words]
                    if whole_characters:
                        inner = lambda at, step: next(j for j in range(at, at + 8 * step, step) if j >= len(text) or text[j] & 0xC0 != 0x80)
                        out = [[inner(a, 1), inner(b, -1)] for a, b in out]
                    edges = [0, *(x for span in out for x in span), len(text)]
                    kept.append(b"".join(text[a:b].tobytes() for a, b in zip(edges[::2], edges[1::2], strict=True)))
                    removed.append([{"start": a, "end": b} for a, b in out])
                yield pa.record_batch([batch["row"].slice(row, len(kept)), pa.array(removed, spans), pa.array(kept, pa.binary())], names=["row", "removed", "kept"])

    return run


def remove_repeats(docs: DataFrame, length: int = LENGTH, whole_characters: bool = False, words: int = 0) -> DataFrame:
    """Return (row, removed, kept) for every row of ``docs`` (doc_id, text).

    Texts are UTF-8 bytes. ``removed`` lists the [start, end) byte spans, in order and apart from each other, that
    are covered by ``length``-byte strings which also start elsewhere, in the same or another text; ``kept`` is
    the rest. With ``whole_characters`` a span that cuts a character leaves it in, so ``kept`` stays valid text.
    Spans that are shorter than LENGTH and have no more than ``words`` words, cut ones included, stay in.
    A null text is empty and nothing is removed from it. Repeated rows are texts of their own, so long ones lose
    everything. ``row`` holds all other columns as they came.
    """
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")) * 2
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    docs = docs.select(rest.alias("row"), F.col("text").cast("string").alias("text"), F.xxhash64("doc_id", "text").alias("row_key"))
    anchors = docs.select("row_key", "text").mapInArrow(_anchors(tasks, length), "bucket int, anchors binary")
    members = cut_lineage_and_shuffles(anchors.groupBy("bucket").applyInArrow(_repeated, _MEMBERS))
    asked = members.where("asked").groupBy("row_key").agg(F.collect_list(F.struct("gram", "around", "first")).alias("asked"))
    around = docs.select("row_key", "text").join(asked.hint("shuffle_hash"), "row_key").select("text", "asked").mapInArrow(_cut_out(length), "gram long, around long, before binary, after binary")
    reach = around.withColumn("bucket", F.pmod("gram", F.lit(tasks))).groupBy("bucket").applyInArrow(_extend(length), "gram long, around long, reach_left int, reach_right int")
    reach = cut_lineage_and_shuffles(reach.where("reach_left + reach_right > 0").groupBy("gram", "around").agg(F.max("reach_left").alias("reach_left"), F.max("reach_right").alias("reach_right")))
    far = members.join(reach, ["gram", "around"], "left")
    left, right = (F.when(F.col("whole"), F.col(side)).otherwise(F.col(f"reach_{side}")) for side in ("left", "right"))
    span = F.struct((F.col("first") - left).alias("start"), (F.col("last") + right).alias("end"))
    spans = far.select("row_key", span.alias("span")).where("span.start < span.end").groupBy("row_key").agg(F.collect_set("span").alias("spans"))
    joined = docs.join(spans.hint("shuffle_hash"), "row_key", "left").drop("row_key")
    return joined.mapInArrow(_remove(whole_characters, words), f"row {docs.schema['row'].dataType.simpleString()}, removed array<struct<start:long,end:long>>, kept binary")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, less their repeated passages; ``n_chars`` is brought up to date.

    Passages of more than WORDS words and those of LENGTH bytes are removed. Shorter ones that adjoin or overlap count as one.
    """
    found = remove_repeats(docs, SHORTEST, whole_characters=True, words=WORDS).select("row.*", F.col("kept").cast("string").alias("text"))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(*[f"`{c}`" for c in docs.columns])


def repeated_text_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sizes and digests of all documents after their repeated passages are removed."""
    found = remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return found.select(F.col("row.doc_id").cast("long").alias("doc_id"), (F.octet_length("kept") + removed).cast("long").alias("n_bytes"), removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
