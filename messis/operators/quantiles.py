"""Exact quantiles of groups of any size, found by rank instead of by gathering a group's values.

Distinct values are counted first, then laid out in ranges of (group, value). The sizes of the ranges tell which range
holds a wanted rank, and only these ranges are searched, so a task never sees more than one range of a group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from messis.session import cut_lineage


def ranged_counts(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Return (group, value, n, part): how often each non-null value occurs in each group, and the range it lies in.

    ``group`` is a struct of the key columns, so null keys form a group of their own.
    """
    rows = df.where(F.col(value).isNotNull()).select(F.struct(*keys).alias("group"), F.col(value).cast("double").alias("value"))
    counts = rows.groupBy("group", "value").agg(F.count("*").alias("n"))
    # ranges are drawn anew in every run, so rows keep the number of the range they got
    return cut_lineage(counts.repartitionByRange("group", "value").withColumn("part", F.spark_partition_id()))


def quantiles(counts: DataFrame, probs: list[float]) -> DataFrame:
    """Return (group, n, quantiles) for counts made by ``ranged_counts``, linear between neighbouring values."""
    parts = counts.groupBy("group", "part").agg(F.sum("n").alias("size"))
    ordered = Window.partitionBy("group").orderBy("part")
    placed = parts.select("group", "part", "size", (F.sum("size").over(ordered) - F.col("size")).alias("before"), F.sum("size").over(Window.partitionBy("group")).alias("total"))
    position = lambda p: F.lit(p) * (F.col("total") - 1)
    ranks = F.array_distinct(F.array(*[end(position(p)).cast("bigint") for p in probs for end in (F.floor, F.ceil)]))
    held = F.filter(ranks, lambda r: (r >= F.col("before")) & (r < F.col("before") + F.col("size")))
    wanted = placed.select("group", "part", "before", "total", held.alias("ranks")).where("size(ranks) > 0")
    running = Window.partitionBy("group", "part").orderBy("value")
    searched = counts.join(wanted, ["group", "part"]).withColumn("after", F.col("before") + F.sum("n").over(running))
    hit = F.filter("ranks", lambda r: (r < F.col("after")) & (r >= F.col("after") - F.col("n")))
    found = searched.select("group", "total", "value", F.explode(hit).alias("rank"))
    values = found.groupBy("group", "total").agg(F.map_from_entries(F.collect_list(F.struct("rank", "value"))).alias("at"))

    def between(p: float) -> Column:
        low, high = (F.element_at("at", end(position(p)).cast("bigint")) for end in (F.floor, F.ceil))
        return low + (high - low) * (position(p) - F.floor(position(p)))

    return values.select("group", F.col("total").alias("n"), F.array(*[between(p) for p in probs]).alias("quantiles"))
