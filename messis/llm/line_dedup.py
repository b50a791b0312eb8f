"""Drop lines that another document has already brought, by range-partitioned line hashes.

Lines travel as 128-bit hashes with their document and position, never as text. They are partitioned by ranges of
the hash and sorted by document and position, so the first occurrence of a line streams past before its repeats.
What comes back per document is a compressed bitmap of the lines to keep.

A line that very many documents share would fill one task, so the first pass finds the first occurrence within
slices of the documents, and a second pass compares only the winners of the slices.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from messis.session import cut_lineage
from messis.sources.tables import read_table

SPACE = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(bare: Column) -> Column:
    """The text with A-Z in lower case."""
    ascii_only = F.octet_length(bare) == F.char_length(bare)
    return F.when(ascii_only, F.lower(bare)).otherwise(F.translate(bare, UPPER, UPPER.lower()))


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text.cast("string"), F.lit("")), "\n")


def _text_key(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text.cast("string"), F.lit("")))


def keep_bitmaps(docs: DataFrame, shortest: int = 10) -> DataFrame:
    """Return (doc_id, text_key, n_dropped, keep) for the documents of ``docs`` (doc_id, text) that lose lines.

    ``keep`` lists (block, bits) for the blocks of 64 lines that lose some: bit i tells whether line 64 * block + i
    stays. Blocks that are not listed stay whole. ``text_key`` is the 64-bit hash of the text.

    Lines count as equal without ASCII white space at their ends and with A-Z in lower case. Those of at least ``shortest`` code
    points that occur in several documents stay only in the document with the smallest doc_id; there all of them stay. Rows that share a doc_id are one document, rows
    without a doc_id take no part, a null or empty text is one empty line, and other columns are ignored.
    """
    lines = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), _text_key(docs["text"]).alias("text_key"), F.posexplode(_lines(docs["text"])).alias("position", "line"))
    bare = lines.withColumn("line", F.btrim("line", F.lit(SPACE))).where(F.char_length("line") >= shortest)
    keyed = bare.select("doc_id", "text_key", "position", lower_ascii(F.col("line")).alias("key"))
    slices = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hashed = keyed.select(
        F.xxhash64("key").alias("hash"),
        F.xxhash64(F.lit(1), "key").alias("more_hash"),
        F.pmod(F.xxhash64("doc_id"), F.lit(slices)).cast("int").alias("slice"),
        "doc_id",
        "text_key",
        "position",
    )
    # finding the ranges reads the hashes once more, which is cheaper than reading the texts again
    ranged = cut_lineage(hashed).repartitionByRange("hash", "more_hash", "slice")
    line = ["hash", "more_hash", "slice"]
    first = F.first("doc_id").over(Window.partitionBy(*line).orderBy("doc_id", "position"))
    sliced = ranged.withColumn("first_doc", first)
    # winners of all slices meet under a null slice; the others stay apart and keep the winner they lost to
    met = sliced.withColumn("slice", F.when(F.col("doc_id") > F.col("first_doc"), F.col("slice")))
    first = F.first("first_doc").over(Window.partitionBy(*line).orderBy("doc_id", "position"))
    dropped = met.withColumn("first_doc", first).where("doc_id > first_doc")
    bit = F.expr("shiftleft(1L, position % 64)")
    blocks = dropped.groupBy("doc_id", "text_key", F.expr("position div 64").cast("int").alias("block")).agg(F.bit_or(bit).alias("lost"))
    return blocks.groupBy("doc_id", "text_key").agg(
        F.sum(F.bit_count("lost")).cast("long").alias("n_dropped"),
        F.sort_array(F.collect_list(F.struct("block", F.bitwise_not("lost").alias("bits")))).alias("keep"),
    )


def _all_blocks(keep: Column) -> Column:
    """The bits of every block up to the last listed one, so that a line finds its block by position."""
    gap = lambda x, i: x["block"] - F.coalesce(F.get(keep, i - 1)["block"], F.lit(-1)) - 1
    return F.flatten(F.transform(keep, lambda x, i: F.concat(F.array_repeat(F.lit(-1).cast("long"), gap(x, i)), F.array(x["bits"]))))


def without_repeated_lines(docs: DataFrame, shortest: int = 10) -> DataFrame:
    """Every row of ``docs`` with repeated lines taken out of ``text``, and its ``n_lines`` and ``n_dropped``.

    See ``keep_bitmaps`` for which lines go. Remaining lines are joined by line feeds; other columns stay, but columns
    named n_lines and n_dropped are replaced.
    """
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    text = F.coalesce(F.col("row.text").cast("string"), F.lit(""))
    bitmaps = keep_bitmaps(docs, shortest).select("doc_id", "text_key", "n_dropped", _all_blocks(F.col("keep")).alias("bits"))
    same = (F.col("row.doc_id").cast("long") == F.col("doc_id")) & (_text_key(text) == F.col("text_key"))
    joined = rows.join(bitmaps.hint("shuffle_hash"), same, "left")
    bits = lambda i: F.coalesce(F.get("bits", F.floor(i / 64).cast("int")), F.lit(-1).cast("long"))
    stays = lambda _, i: F.call_function("getbit", bits(i), i % 64) == 1
    left = F.when(F.col("n_dropped").isNull(), text).otherwise(F.array_join(F.filter(_lines(text), stays), "\n"))
    counts = F.size(_lines(text)).cast("long").alias("n_lines"), F.coalesce("n_dropped", F.lit(0)).cast("long").alias("n_dropped")
    others = [F.col(f"row.`{c}`") for c in docs.columns if c.lower() not in ("text", "n_lines", "n_dropped")]
    return joined.select("row", F.struct(left.alias("text"), *counts).alias("new")).select(*others, "new.*")


def repeated_lines_dropped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how many lines it has and loses, and a digest of the text that is left."""
    kept = without_repeated_lines(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
