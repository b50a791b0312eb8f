"""Per-series time-series analysis on dense monthly series stored as arrays.

Each series is one row ``(key, y array<double>)`` over a shared calendar (see
``panel.product_series``). Autocorrelation and the Ljung-Box test are Spark
higher-order-function expressions over the array; STL and the partial
autocorrelations run in ``mapInPandas``, where each Arrow batch of series is
stacked into one matrix and decomposed with vectorised NumPy. Series are
spread over the cluster by an explicit repartition on the key, so the heavy
Python step is never coalesced into a few tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from messis.functions.regression import pacf_ols_batch, pacf_yule_walker_batch
from messis.functions.stl import stl_batch

BAND_Z = 1.959964
CHUNK = 512


def spread(series: DataFrame, key: str) -> DataFrame:
    """Repartition series by key over all cores (explicit count, so AQE keeps it).

    Spark drops a repartition by the key itself where an aggregation has just dealt the rows that way, and then merges
    the aggregation's small partitions into a few tasks; a hash of the key avoids this.
    """
    parts = max(1, series.sparkSession.sparkContext.defaultParallelism * 2)
    return series.repartition(parts, F.xxhash64(key))


def _constant(y: Column) -> Column:
    return F.array_max(y) == F.array_min(y)


def with_acf(series: DataFrame, key: str, max_lag, extra: list[str] | None = None) -> DataFrame:
    """Add ``_n`` and ``_r``: r_k = sum (x_t - m)(x_{t+k} - m) / sum (x_t - m)^2 for k = 0..max_lag.

    m is the whole-series mean. The centred array is materialised as a column
    first, so each lag is one pass over it. A constant series gets nulls.
    """
    extra = extra or []
    lag_col = max_lag if isinstance(max_lag, Column) else F.lit(max_lag)
    n = F.size("y")
    step1 = series.select(key, "y", *extra, n.alias("_n"),
                          (F.aggregate("y", F.lit(0.0), lambda acc, v: acc + v) / n).alias("_m"))
    step2 = step1.select(key, "y", *extra, "_n", F.transform("y", lambda v: v - F.col("_m")).alias("_c"))
    step3 = step2.select(key, "y", *extra, "_n", "_c",
                         F.aggregate("_c", F.lit(0.0), lambda acc, v: acc + v * v).alias("_den"))
    c = F.col("_c")
    r = F.transform(
        F.sequence(F.lit(0), F.greatest(lag_col, F.lit(0))),
        lambda k: F.when(
            k < F.col("_n"),
            F.try_divide(
                F.aggregate(F.sequence(F.lit(0), F.greatest(F.col("_n") - 1 - k, F.lit(0))), F.lit(0.0), lambda acc, t: acc + c[t] * c[t + k]),
                F.col("_den"),
            ),
        ).otherwise(F.lit(0.0)),
    )
    nulls = F.transform(F.sequence(F.lit(0), F.greatest(lag_col, F.lit(0))), lambda k: F.lit(None).cast("double"))
    return step3.select(key, "y", *extra, "_n", F.when(~_constant(F.col("y")), r).otherwise(nulls).alias("_r"))


def bands_array(r: Column, n: Column) -> Column:
    """95% Bartlett bands: 0 at lag 0, else 1.959964 sqrt((1 + 2 sum_{0<j<k} r_j^2) / n)."""
    return F.transform(
        r,
        lambda _v, k: F.when(k == 0, F.lit(0.0)).otherwise(
            F.lit(BAND_Z)
            * F.sqrt(
                (1.0 + 2.0 * F.aggregate(F.slice(r, 2, F.greatest(k - 1, F.lit(0))), F.lit(0.0), lambda a, v: a + v * v))
                / n
            )
        ),
    )


def acf(series: DataFrame, key: str, max_lag: int = 24) -> DataFrame:
    """Autocorrelation and 95% bands per series at lags 0..min(max_lag, n - 2)."""
    k = F.least(F.lit(max_lag), F.size("y") - 2)
    with_r = with_acf(series, key, k)
    with_b = with_r.select(key, "_r", bands_array(F.col("_r"), F.col("_n")).alias("_b"))
    return with_b.select(key, F.posexplode(F.arrays_zip(F.col("_r").alias("acf"), F.col("_b").alias("band")))).select(
        key, F.col("pos").cast("int").alias("lag"), F.col("col.acf").alias("acf"), F.col("col.band").alias("band")
    )


def acf_pattern(series: DataFrame, key: str, max_lag: int = 24) -> DataFrame:
    """Label each series: noise, persistent, alternating, seasonal or moderate (first rule that holds).

    ``significant`` counts the lags from 1 on whose autocorrelation lies outside its band.
    """
    k = F.least(F.lit(max_lag), F.size("y") - 2)
    r = with_acf(series, key, k)
    r = r.select(key, "_r", bands_array(F.col("_r"), F.col("_n")).alias("_b"))
    lags = F.arrays_zip(F.col("_r").alias("r"), F.col("_b").alias("b"))
    sig = F.aggregate(
        F.slice(lags, 2, F.greatest(F.size(lags) - 1, F.lit(0))),
        F.lit(0),
        lambda acc, e: acc + F.when(F.abs(e["r"]) > e["b"], 1).otherwise(0),
    )
    r = r.select(
        key,
        F.when(F.size("_r") > 1, F.col("_r")[1]).alias("r1"),
        F.when(F.size("_r") > 2, F.col("_r")[2]).alias("r2"),
        sig.cast("int").alias("significant"),
    )
    pattern = (
        F.when(F.col("significant") == 0, "noise")
        .when(F.col("r1") > 0.6, "persistent")
        .when(F.col("r1") < -0.3, "alternating")
        .when(F.col("significant") > 4, "seasonal")
        .otherwise("moderate")
    )
    return r.select(key, "r1", "r2", "significant", pattern.alias("pattern"))


def chi2_sf_even(x: Column, df: int) -> Column:
    """Upper tail of the chi-square law with an even number of degrees of freedom (closed form)."""
    half = x / 2.0
    terms = [F.pow(half, F.lit(float(j))) / F.lit(float(math.factorial(j))) for j in range(df // 2)]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return F.exp(-half) * total


def ljung_box(series: DataFrame, key: str, lags: int = 12, min_n: int = 14) -> DataFrame:
    """Ljung-Box Q up to ``lags`` and its chi-square p-value, for series with at least ``min_n`` points."""
    r = with_acf(series.where(F.size("y") >= min_n), key, lags).withColumnRenamed("_n", "n")
    q = (
        F.col("n")
        * (F.col("n") + 2)
        * F.aggregate(
            F.sequence(F.lit(1), F.lit(lags)),
            F.lit(0.0),
            lambda acc, k: acc + F.col("_r")[k] * F.col("_r")[k] / (F.col("n") - k),
        )
    )
    out = r.select(key, F.col("n").cast("bigint").alias("n"), q.alias("q_stat"))
    return out.select(key, "n", "q_stat", chi2_sf_even(F.col("q_stat"), lags).alias("p_value"))


def _stack(pdf: pd.DataFrame) -> np.ndarray:
    return np.vstack([np.asarray(v, dtype=float) for v in pdf["y"].to_numpy()])


def _decompose_batches(key: str, min_len: int, with_parts: bool):
    """Decompose the series of each batch that have the same length as one matrix."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            lengths = pdf["y"].map(len)
            for _, same in pdf[lengths >= min_len].groupby(lengths):
                for start in range(0, len(same), CHUNK):
                    yield _decompose(same.iloc[start : start + CHUNK], key, with_parts)

    return run


def _decompose(part: pd.DataFrame, key: str, with_parts: bool) -> pd.DataFrame:
    y = _stack(part)
    seasonal, trend, resid = stl_batch(y)
    var_r = resid.var(axis=1)
    var_sr = (seasonal + resid).var(axis=1)
    denom = seasonal.var(axis=1) + var_r
    with np.errstate(divide="ignore", invalid="ignore"):
        a = np.where(var_sr > 0, 1.0 - var_r / var_sr, np.nan)
        b = np.where(denom > 0, np.clip(1.0 - var_r / denom, 0.0, 1.0), 0.0)
    b = np.where((y > 0).sum(axis=1) < 6, 0.0, b)
    out = {key: part[key].to_numpy(), "strength_a": a, "strength_b": b}
    if with_parts:
        out.update(seasonal=list(seasonal), trend=list(trend), resid=list(resid))
    return pd.DataFrame(out)


def stl_arrays(series: DataFrame, key: str, min_len: int = 24, with_parts: bool = True) -> DataFrame:
    """Robust STL (period 12; spans 7, 23, 13; 2 inner, 15 outer passes) of every series of ``min_len`` or more.

    Returns (key, strength_a, strength_b[, seasonal, trend, resid arrays]).
    """
    ktype = dict((f.name, f.dataType.simpleString()) for f in series.schema.fields)[key]
    schema = f"`{key}` {ktype}, strength_a double, strength_b double"
    if with_parts:
        schema += ", seasonal array<double>, trend array<double>, resid array<double>"
    return spread(series.select(key, "y"), key).mapInPandas(_decompose_batches(key, min_len, with_parts), schema)


def stl_decompose(series: DataFrame, key: str, months: list, min_len: int = 24) -> DataFrame:
    """One row per (key, month): y, trend, seasonal, resid and adjusted = y - seasonal."""
    parts = stl_arrays(series, key, min_len, with_parts=True).join(series.select(key, "y"), key)
    cal = F.array(*[F.lit(m) for m in months])
    z = F.arrays_zip(
        cal.alias("month"), F.col("y").alias("y"), F.col("trend").alias("trend"),
        F.col("seasonal").alias("seasonal"), F.col("resid").alias("resid"),
    )
    return parts.select(key, F.explode(z).alias("p")).select(
        key,
        F.col("p.month").alias("month"),
        F.col("p.y").alias("y"),
        F.col("p.trend").alias("trend"),
        F.col("p.seasonal").alias("seasonal"),
        F.col("p.resid").alias("resid"),
        (F.col("p.y") - F.col("p.seasonal")).alias("adjusted"),
    )


def seasonally_adjust(values: DataFrame, key: str, value: str = "y", min_len: int = 24) -> DataFrame:
    """Return (key, month, y, adjusted) for every month of each series, from its own first month to its last.

    ``values`` has one row per (key, month). Months without a row count as 0. ``adjusted`` leaves out the seasonal part of the robust
    decomposition; series under ``min_len`` months keep their values.
    """
    found = values.groupBy(key).agg(
        F.sequence(F.min("month"), F.max("month"), F.expr("INTERVAL 1 MONTH")).alias("months"),
        F.map_from_entries(F.collect_list(F.struct("month", F.col(value).alias("v")))).alias("at"),
    )
    series = found.select(key, "months", F.transform("months", lambda m: F.coalesce(F.element_at("at", m), F.lit(0.0))).alias("y"))
    seasonal = stl_arrays(series, key, min_len).select(key, "seasonal")
    pairs = F.arrays_zip(F.col("months").alias("month"), F.col("y").alias("y"), F.coalesce("seasonal", F.transform("y", lambda _: F.lit(0.0))).alias("s"))
    return series.join(seasonal, key, "left").select(key, F.explode(pairs).alias("p")).select(key, "p.month", "p.y", (F.col("p.y") - F.col("p.s")).alias("adjusted"))


def seasonal_strength(series: DataFrame, key: str, min_len: int = 24) -> DataFrame:
    """Two seasonal-strength variants per series from robust STL (see module docs).

    strength_a = 1 - var(R)/var(S+R) (null if var(S+R) = 0 or no decomposition);
    strength_b = 1 - var(R)/(var(S)+var(R)) clipped to [0, 1]; 0 with a zero
    denominator, fewer than 6 positive months or under ``min_len`` months.
    """
    st = stl_arrays(series, key, min_len, with_parts=False)
    return series.select(key).join(st, key, "left").select(
        key, "strength_a", F.coalesce("strength_b", F.lit(0.0)).alias("strength_b")
    )


def _pacf_batches(key: str, method: str, max_lag: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), CHUNK):
                part = pdf.iloc[start : start + CHUNK]
                if len(part) == 0:
                    continue
                lengths = part["y"].map(len)
                for n_len, grp in part.groupby(lengths):
                    y = _stack(grp)
                    vals = pacf_ols_batch(y, max_lag) if method == "ols" else pacf_yule_walker_batch(y, max_lag)
                    vals = np.where(np.isfinite(vals), vals, np.nan)
                    yield pd.DataFrame({key: grp[key].to_numpy(), "pacf": [list(v) for v in vals]})

    return run


def pacf(series: DataFrame, key: str, method: str = "ols", max_lag: int = 20) -> DataFrame:
    """Partial autocorrelation per series at lags 1..min(max_lag, n // 2 - 1), by OLS or Yule-Walker."""
    ktype = dict((f.name, f.dataType.simpleString()) for f in series.schema.fields)[key]
    res = spread(series.select(key, "y"), key).mapInPandas(
        _pacf_batches(key, method, max_lag), f"`{key}` {ktype}, pacf array<double>"
    )
    return res.select(key, F.posexplode("pacf")).select(
        key, (F.col("pos") + 1).cast("int").alias("lag"), F.when(~F.isnan("col"), F.col("col")).alias("pacf")
    )


def temporal_features(series: DataFrame, key: str, min_len: int = 24) -> DataFrame:
    """mean, population std, lag-12 autocorrelation (0 if unavailable) and clipped seasonal strength."""
    r = with_acf(series, key, 12)
    r = r.select(key, "_n", "_r", (F.aggregate("y", F.lit(0.0), lambda a, v: a + v) / F.col("_n")).alias("mean"), "y")
    var = F.aggregate("y", F.lit(0.0), lambda a, v: a + (v - F.col("mean")) * (v - F.col("mean"))) / F.col("_n")
    acf12 = F.when((F.col("_n") - 2 >= 12) & ~_constant(F.col("y")), F.col("_r")[12]).otherwise(F.lit(0.0))
    feats = r.select(key, "mean", F.sqrt(var).alias("std"), F.coalesce(acf12, F.lit(0.0)).alias("acf12"))
    strength = seasonal_strength(series, key, min_len).select(key, F.col("strength_b").alias("season_strength"))
    return feats.join(strength, key)
