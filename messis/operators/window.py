"""Window operators over ordered series: linear interpolation and shortest covering prefixes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def interpolate_linear(long: DataFrame, key: str, time: str, value: str) -> DataFrame:
    """Fill gaps by linear interpolation by position within each series.

    Leading gaps stay null; trailing gaps repeat the last value. Adds
    ``interpolated`` (true where a value was filled). Windows are partitioned by
    series, each bounded by its calendar.
    """
    w = Window.partitionBy(key).orderBy(time)
    before = w.rowsBetween(Window.unboundedPreceding, 0)
    after = w.rowsBetween(0, Window.unboundedFollowing)
    df = long.withColumn("_pos", F.row_number().over(w)).withColumn(
        "_vp", F.when(F.col(value).isNotNull(), F.col("_pos"))
    )
    df = df.select(
        *long.columns,
        "_pos",
        F.last(value, ignorenulls=True).over(before).alias("_prev"),
        F.last("_vp", ignorenulls=True).over(before).alias("_prev_pos"),
        F.first(value, ignorenulls=True).over(after).alias("_next"),
        F.first("_vp", ignorenulls=True).over(after).alias("_next_pos"),
    )
    between = F.col("_prev") + (F.col("_next") - F.col("_prev")) * (F.col("_pos") - F.col("_prev_pos")) / (
        F.col("_next_pos") - F.col("_prev_pos")
    )
    filled = F.when(F.col("_next").isNotNull() & F.col("_prev").isNotNull(), between).when(
        F.col("_next").isNull(), F.col("_prev")
    )
    out = F.coalesce(F.col(value), filled)
    return df.select(
        *[c for c in long.columns if c != value],
        out.alias(value),
        (F.col(value).isNull() & out.isNotNull()).alias("interpolated"),
    )


def shortest_cover(shares: DataFrame, group: str, item: str, value: str, cover: float = 90.0,
                   strict: bool = False) -> DataFrame:
    """Per group, the fewest items (largest ``value`` first, ties by item) whose sum exceeds ``cover``.

    A group that never passes the mark keeps all its items, unless ``strict``.
    Adds ``rank`` and ``cumulative``.
    """
    w = Window.partitionBy(group).orderBy(F.col(value).desc(), F.col(item))
    ranked = shares.select(
        "*",
        F.row_number().over(w).cast("int").alias("rank"),
        F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cumulative"),
    )
    kept = ranked.where((F.col("cumulative") - F.col(value)) <= cover)
    if strict:
        passing = ranked.groupBy(group).agg(F.max("cumulative").alias("_t")).where(F.col("_t") > cover)
        kept = kept.join(passing.select(group), group, "left_semi")
    return kept
