"""Profiling and distribution operators: describe, quantiles, histograms,
densities, box statistics, frequency tables, seasonal profiles, top entities.

All are aggregations with map-side partial combining. Scalar statistics a later
step needs (a minimum, a bandwidth) are joined back as a one-row broadcast
table, so nothing leaves the cluster.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from messis.operators.quantiles import quantiles, ranged_counts


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Join a one-row table of scalar statistics onto every row (broadcast, one row)."""
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(scalars.withColumn("_one", F.lit(1))), "_one").drop("_one")


def describe_by(df: DataFrame, keys: list[str], value: str) -> DataFrame:
    """count, mean, sample std (null for one value), min, exact quartiles (linear interpolation), max.

    All of it is computed from counts of distinct values, see :mod:`messis.operators.quantiles`.
    """
    counts = ranged_counts(df, keys, value)
    n, x = F.col("n"), F.col("value")
    means = counts.groupBy("group").agg((F.sum(x * n) / F.sum("n")).alias("mean"), F.min("value").alias("min"), F.max("value").alias("max"))
    spread = counts.join(means, "group").groupBy("group", "mean", "min", "max").agg(F.sum(n * (x - F.col("mean")) ** 2).alias("squares"))
    q = F.col("quantiles")
    std = F.sqrt(F.col("squares") / F.when(n > 1, n - 1))
    return quantiles(counts, [0.25, 0.5, 0.75]).join(spread, "group").select(
        "group.*", "n", "mean", std.alias("std"), "min", q[0].alias("q25"), q[1].alias("median"), q[2].alias("q75"), "max"
    )


def approx_quantiles(df: DataFrame, keys: list[str], value: str, probs=(0.5, 0.9), accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate quantiles (values of the group, rank error about n / accuracy)."""
    q = F.percentile_approx(F.col(value), list(probs), accuracy)
    agg = df.where(F.col(value).isNotNull()).groupBy(*keys).agg(F.count("*").alias("n"), q.alias("_q"))
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(f"p{int(round(p * 100))}") for i, p in enumerate(probs)])


def entity_profile(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per entity: n non-null values, mean and sample std (0 for one value, null for none)."""
    return df.groupBy(key).agg(
        F.count(value).alias("n"),
        F.avg(value).alias("mean"),
        F.when(F.count(value) == 1, F.lit(0.0)).otherwise(F.stddev_samp(value)).alias("std"),
    )


def most_frequent(df: DataFrame, key: str, value: str, alias: str) -> DataFrame:
    """Per key, the most frequent non-null value, ties to the smallest; keys without one are absent."""
    counts = df.where(F.col(value).isNotNull()).groupBy(key, value).agg(F.count("*").alias("_c"))
    best = counts.groupBy(key).agg(F.min(F.struct((-F.col("_c")).alias("_nc"), F.col(value).alias("_v"))).alias("_b"))
    return best.select(key, F.col("_b._v").alias(alias))


def table_profile(df: DataFrame) -> DataFrame:
    """Per column: Spark type, rows, nulls, exact distinct count and value range as text.

    Each column is profiled by its own aggregate over a one-column projection,
    so every branch reads a single Parquet column and the distinct count is a
    plain two-phase aggregate; the branches are unioned into one job.
    """
    parts = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        parts.append(
            df.select(c.alias("v")).agg(
                F.lit(f.name).alias("column_name"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
                F.count("*").alias("rows"),
                F.count_if(F.col("v").isNull()).cast("bigint").alias("nulls"),
                F.count_distinct("v").cast("bigint").alias("distinct_values"),
                F.min("v").cast("string").alias("min_value"),
                F.max("v").cast("string").alias("max_value"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def histogram(values: DataFrame, value: str, width: float = 500.0) -> DataFrame:
    """Bins of ``width`` starting at the minimum: bin, lower, upper and count."""
    v = values.where(F.col(value).isNotNull())
    withmin = attach_scalars(v, v.agg(F.min(value).alias("_m")))
    b = F.floor((F.col(value) - F.col("_m")) / F.lit(width)).cast("bigint")
    agg = withmin.groupBy(b.alias("bin")).agg(F.count("*").alias("product_months"), F.first("_m").alias("_m"))
    lower = F.col("_m") + F.lit(width) * F.col("bin")
    return agg.select("bin", lower.alias("lower"), (lower + F.lit(width)).alias("upper"), "product_months")


def density_curve(values: DataFrame, value: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density on a grid of ``points``, Scott bandwidth s * n^(-1/5).

    Values are first counted by distinct value; each distinct value then adds
    its kernel to every grid point, and Spark sums the grid map-side, so the
    shuffle carries at most ``points`` rows per task.
    """
    v = values.where(F.col(value).isNotNull())
    counts = v.groupBy(F.col(value).alias("_x")).agg(F.count("*").alias("_w"))
    stats = v.agg(
        F.count("*").alias("_n"),
        F.stddev_samp(value).alias("_s"),
        F.min(value).alias("_lo"),
        F.max(value).alias("_hi"),
    ).where((F.col("_n") >= 2) & (F.col("_s") > 0))
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    joined = attach_scalars(counts, stats)
    point = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    grid = joined.select("_x", "_w", "_n", "_h", "_lo", "_hi", point)
    x = F.col("_lo") - 3 * F.col("_h") + F.col("point") * (F.col("_hi") - F.col("_lo") + 6 * F.col("_h")) / F.lit(points - 1)
    u = (x - F.col("_x")) / F.col("_h")
    kern = F.col("_w") * F.exp(-u * u / 2.0)
    agg = grid.groupBy("point").agg(
        F.first(x).alias("x"),
        F.sum(kern).alias("_k"),
        F.first("_n").alias("_n"),
        F.first("_h").alias("_h"),
    )
    dens = F.col("_k") / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))
    return agg.select(F.col("point").cast("int").alias("point"), "x", dens.alias("density"))


def box_stats(values: DataFrame, key: str, value: str) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier counts per group of observed values."""
    counts = ranged_counts(values, [key], value)
    q = F.col("quantiles")
    boxes = quantiles(counts, [0.25, 0.5, 0.75]).select("group", F.col("n").alias("total"), q[0].alias("q1"), q[1].alias("median"), q[2].alias("q3"))
    low, high = (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))), (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    x = F.col("value")
    inside = (x >= low) & (x <= high)
    return counts.join(boxes, "group").groupBy("group", "total", "q1", "median", "q3").agg(
        F.min(F.when(x >= low, x)).alias("whisker_low"),
        F.max(F.when(x <= high, x)).alias("whisker_high"),
        F.coalesce(F.sum(F.when(~inside, F.col("n"))), F.lit(0)).cast("bigint").alias("outliers"),
    ).select("group.*", F.col("total").alias("n"), "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")


def length_distribution(lengths: DataFrame, length: str, label: str = "products", cutoff: float = 80.0) -> DataFrame:
    """How many entities have each length, with the cumulative percent up to it.

    The result is bounded by the number of distinct lengths, so the running sum
    is a single small window.
    """
    counts = lengths.groupBy(length).agg(F.count("*").alias(label))
    w = Window.orderBy(length).rowsBetween(Window.unboundedPreceding, 0)
    total = Window.partitionBy()
    pct = 100.0 * F.sum(label).over(w) / F.sum(label).over(total)
    return counts.select(
        F.col(length).cast("bigint").alias(length),
        F.col(label).cast("bigint").alias(label),
        pct.alias("cumulative_pct"),
    ).withColumn("below_80" if cutoff == 80.0 else "below_cutoff", F.col("cumulative_pct") < cutoff)


def top_entities(df: DataFrame, key: str, value: str, k: int) -> DataFrame:
    """The ``k`` keys with the largest totals, ties to the smaller key, with rank and total.

    Spark plans ``orderBy().limit()`` as a per-partition top-k followed by a
    merge, so only k rows per task move.
    """
    totals = df.groupBy(key).agg(F.coalesce(F.sum(value), F.lit(0.0)).alias("total"))
    top = totals.orderBy(F.col("total").desc(), F.col(key).asc()).limit(k)
    w = Window.orderBy(F.col("total").desc(), F.col(key).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int"))


def sum_or_zero(c) -> Column:
    """Sum of the non-null values, 0 when there are none."""
    return F.coalesce(F.sum(c), F.lit(0.0)).cast("double")
