"""Pearson, Spearman, lagged and cross-correlation operators.

All statistics are aggregates, so Spark combines them map-side and a pair of
series costs one shuffle by its grouping keys. Correlations with a constant
side or too few pairs are null rather than errors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType


def numeric_columns(df: DataFrame) -> list[str]:
    """Names of the columns that hold numbers, in order."""
    return [field.name for field in df.schema.fields if isinstance(field.dataType, NumericType)]


def pearson(x, y) -> Column:
    """Null-safe Pearson correlation aggregate: null when a side is constant."""
    xc = F.col(x) if isinstance(x, str) else x
    yc = F.col(y) if isinstance(y, str) else y
    return F.try_divide(F.covar_pop(xc, yc), F.sqrt(F.var_pop(xc) * F.var_pop(yc)))


def with_average_ranks(df: DataFrame, keys: list[str], cols: list[str]) -> DataFrame:
    """Add ``<col>_rank``: the average rank of each value within ``keys`` (ties share their mean rank)."""
    out = df
    for c in cols:
        w = Window.partitionBy(*keys).orderBy(c)
        ties = Window.partitionBy(*keys, c)
        out = out.withColumn(f"{c}_rank", F.rank().over(w) + (F.count("*").over(ties) - 1) / 2.0)
    return out


def pearson_spearman(pairs: DataFrame, keys: list[str], x: str = "x", y: str = "y", min_n: int = 3) -> DataFrame:
    """Per group of ``keys``: n, Pearson and Spearman (Pearson of average ranks).

    ``pairs`` holds complete (x, y) pairs. Both statistics are null below
    ``min_n`` pairs or when a side is constant. Ranking sorts within each
    group; a group here is one series pair, bounded by its calendar.
    """
    ranked = with_average_ranks(pairs, keys, [x, y])
    agg = ranked.groupBy(*keys).agg(
        F.count("*").alias("n"),
        pearson(x, y).alias("pearson"),
        pearson(f"{x}_rank", f"{y}_rank").alias("spearman"),
    )
    enough = F.col("n") >= min_n
    return agg.select(
        *keys,
        "n",
        F.when(enough, F.col("pearson")).alias("pearson"),
        F.when(enough, F.col("spearman")).alias("spearman"),
    )


def lag_correlation(
    target: DataFrame,
    drivers: DataFrame,
    max_lag: int = 12,
    time: str = "month",
    target_value: str = "demand",
    key: str = "measure",
    value: str = "value",
    min_n: int = 3,
) -> DataFrame:
    """Correlate target(m) with each driver at m minus k calendar months, k = 0..max_lag.

    ``target``: (time, target_value); ``drivers``: (key, time, value).
    One row per (key, lag) for every driver and lag, with n, pearson, spearman.
    """
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag")
    shifted = drivers.where(F.col(value).isNotNull()).select(key, lags, F.col(time).alias("_t"), F.col(value).alias("x"))
    shifted = shifted.withColumn(time, F.add_months(F.col("_t"), F.col("lag"))).drop("_t")
    tgt = target.where(F.col(target_value).isNotNull()).select(time, F.col(target_value).alias("y"))
    pairs = shifted.join(tgt, time)
    stats = pearson_spearman(pairs, [key, "lag"], "x", "y", min_n)
    grid = drivers.select(key).distinct().select(key, lags)
    return grid.join(stats, [key, "lag"], "left").select(
        key,
        F.col("lag").cast("int").alias("lag"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "pearson",
        "spearman",
    )


def group_lag_correlation(target: DataFrame, drivers: DataFrame, group: str, key: str = "driver", values=("y", "adjusted"), max_lag: int = 12, min_n: int = 3) -> DataFrame:
    """Correlate several values of each group's series with the drivers of that group 0..max_lag calendar months earlier.

    ``target`` has (group, month, *values) and ``drivers`` (group, key, month, value). There is one row per (group, driver, lag) for every driver
    of every group of ``target``, with the number of pairs n and ``pearson_<value>`` and ``spearman_<value>`` for each of
    ``values``, null for under ``min_n`` pairs or a constant side.
    """
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag")
    shifted = drivers.where(F.col("value").isNotNull()).select(group, key, lags, "month", F.col("value").alias("x"))
    pairs = shifted.withColumn("month", F.add_months("month", F.col("lag"))).join(target, [group, "month"])
    keys = [group, key, "lag"]
    ranked = with_average_ranks(pairs, keys, ["x", *values])
    varies = lambda v: (F.count("*") >= min_n) & (F.min("x") < F.max("x")) & (F.min(v) < F.max(v))
    stats = ranked.groupBy(*keys).agg(
        F.count("*").alias("n"),
        *[F.when(varies(v), pearson("x", v)).alias(f"pearson_{v}") for v in values],
        *[F.when(varies(v), pearson("x_rank", f"{v}_rank")).alias(f"spearman_{v}") for v in values],
    )
    grid = target.select(group).distinct().join(drivers.select(group, key).distinct(), group).select(group, key, lags)
    return grid.join(stats, keys, "left").withColumn("n", F.coalesce("n", F.lit(0)))


def cross_correlation(
    target: DataFrame,
    drivers: DataFrame,
    max_lag: int = 12,
    threshold: float = 0.3,
    time: str = "month",
    target_value: str = "demand",
    key: str = "measure",
    value: str = "value",
) -> DataFrame:
    """CCF of each driver with the later target at lags 0..max_lag, by position.

    Per driver, months where both are non-null are numbered t = 0..n-1;
    ccf(k) = sum_{t<n-k} (y[t+k]-my)(x[t]-mx) / ((n-k) sy sx) with population
    standard deviations over the n months. ``selected`` flags |ccf| > threshold.
    """
    both = drivers.where(F.col(value).isNotNull()).join(
        target.where(F.col(target_value).isNotNull()).select(time, target_value), time
    )
    w = Window.partitionBy(key).orderBy(time)
    whole = Window.partitionBy(key)
    pos = both.select(
        key,
        (F.row_number().over(w) - 1).alias("t"),
        F.col(value).alias("x"),
        F.col(target_value).alias("y"),
        F.count("*").over(whole).alias("n"),
        F.avg(value).over(whole).alias("mx"),
        F.avg(target_value).over(whole).alias("my"),
        F.stddev_pop(value).over(whole).alias("sx"),
        F.stddev_pop(target_value).over(whole).alias("sy"),
    )
    lagged = pos.select(key, "t", "x", "n", "mx", "my", "sx", "sy", F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"))
    lagged = lagged.where(F.col("lag") < F.col("n"))
    ahead = pos.select(F.col(key).alias("_key2"), F.col("t").alias("_t2"), F.col("y").alias("y_ahead"))
    joined = lagged.join(
        ahead, (F.col(key) == F.col("_key2")) & (F.col("_t2") == F.col("t") + F.col("lag")), "left"
    )
    prod = (F.col("y_ahead") - F.col("my")) * (F.col("x") - F.col("mx"))
    agg = joined.groupBy(key, "lag").agg(
        F.sum(F.when(F.col("y_ahead").isNotNull(), prod)).alias("s"),
        F.first("n").alias("n"),
        F.first("sx").alias("sx"),
        F.first("sy").alias("sy"),
    )
    ccf = F.try_divide(F.coalesce("s", F.lit(0.0)), (F.col("n") - F.col("lag")) * F.col("sx") * F.col("sy"))
    ccf = F.when((F.col("sx") > 0) & (F.col("sy") > 0), ccf)
    return agg.select(
        key,
        F.col("lag").cast("int").alias("lag"),
        ccf.alias("ccf"),
        F.coalesce(F.abs(ccf) > threshold, F.lit(False)).alias("selected"),
    )


def correlation_ranking(
    target: DataFrame,
    drivers: DataFrame,
    threshold: float = 0.4,
    time: str = "month",
    target_value: str = "demand",
    key: str = "measure",
    value: str = "value",
) -> DataFrame:
    """Pearson correlation of each driver with the target over common months, ranked by |r|."""
    pairs = drivers.where(F.col(value).isNotNull()).join(
        target.where(F.col(target_value).isNotNull()).select(time, target_value), time
    )
    stats = pairs.groupBy(key).agg(F.count("*").alias("n"), pearson(value, target_value).alias("r"))
    stats = drivers.select(key).distinct().join(stats, key, "left").select(
        key,
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        F.when(F.col("n") >= 2, F.col("r")).alias("r"),
    )
    w = Window.orderBy(F.abs("r").desc_nulls_last(), F.col(key))
    return stats.select(
        key,
        "n",
        "r",
        F.row_number().over(w).cast("int").alias("rank"),
        F.coalesce(F.abs("r") > threshold, F.lit(False)).alias("selected"),
    )


def spearman_matrix(wide: DataFrame, variables: list[str] | None = None) -> DataFrame:
    """Pairwise-complete Spearman correlation between every pair of columns.

    ``wide`` has one row per time point and one column per variable; without a list of
    ``variables`` these are all columns that hold numbers. Each row is unpivoted into
    its column pairs var1 < var2 with a literal array, incomplete pairs are
    dropped, and ranks are taken within each pair.
    """
    names = sorted(numeric_columns(wide) if variables is None else variables)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1 :]]
    if not pairs:
        schema = "var1 string, var2 string, n bigint, rho double"
        return wide.sparkSession.createDataFrame([], schema)
    cells = F.array(
        *[
            F.struct(
                F.lit(a).alias("var1"),
                F.lit(b).alias("var2"),
                F.col(f"`{a}`").cast("double").alias("x"),
                F.col(f"`{b}`").cast("double").alias("y"),
            )
            for a, b in pairs
        ]
    )
    long = wide.select(F.explode(cells).alias("c")).select("c.*").where("x is not null and y is not null")
    stats = pearson_spearman(long, ["var1", "var2"], "x", "y", min_n=2)
    grid = wide.sparkSession.createDataFrame(pairs, "var1 string, var2 string")
    return grid.join(stats, ["var1", "var2"], "left").select(
        "var1", "var2", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"), F.col("spearman").alias("rho")
    )
