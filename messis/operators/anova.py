"""One-way analysis of variance and Tukey's honest-significant-difference test.

Group moments (count, mean, sum of squared deviations) are one aggregation
with map-side combining; the tests then work on one row per group. Tail
probabilities run in Arrow-batched pandas functions.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from messis.functions.distributions import f_sf, qtukey, tukey_sf
from messis.operators.profile import attach_scalars


@F.pandas_udf(T.DoubleType())
def f_upper_tail(f: pd.Series, d1: pd.Series, d2: pd.Series) -> pd.Series:
    """P(F > f) for F(d1, d2), element-wise."""
    return pd.Series(
        [None if pd.isna(a) or pd.isna(b) or pd.isna(c) else f_sf(float(a), float(b), float(c)) for a, b, c in zip(f, d1, d2)],
        dtype="float64",
    )


@F.pandas_udf(T.DoubleType())
def studentized_range_upper_tail(q: pd.Series, k: pd.Series, df: pd.Series) -> pd.Series:
    """P(Q > q) for the studentized range with k groups and df degrees of freedom."""
    return pd.Series(
        [None if pd.isna(a) or pd.isna(b) or pd.isna(c) else tukey_sf(float(a), int(b), float(c)) for a, b, c in zip(q, k, df)],
        dtype="float64",
    )


@F.pandas_udf(T.DoubleType())
def studentized_range_quantile(p: pd.Series, k: pd.Series, df: pd.Series) -> pd.Series:
    """Quantile of the studentized range, element-wise (cached per distinct (p, k, df))."""
    cache: dict = {}
    out = []
    for a, b, c in zip(p, k, df):
        if pd.isna(a) or pd.isna(b) or pd.isna(c):
            out.append(None)
            continue
        key = (float(a), int(b), float(c))
        if key not in cache:
            cache[key] = qtukey(*key)
        out.append(cache[key])
    return pd.Series(out, dtype="float64")


def group_moments(obs: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: n, mean and within-group sum of squared deviations."""
    return obs.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.count("*").alias("n"),
        F.avg(value).alias("mean"),
        (F.var_pop(value) * F.count("*")).alias("ss"),
    )


def anova_oneway(obs: DataFrame, group: str, value: str) -> DataFrame:
    """F statistic and p-value of a one-way ANOVA of ``value`` across ``group``."""
    g = group_moments(obs, group, value)
    total = g.agg(
        F.count("*").alias("groups"),
        F.sum("n").alias("n"),
        (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("_grand"),
        F.sum("ss").alias("ssw"),
    )
    ssb = attach_scalars(g, total.select("_grand")).agg(
        F.sum(F.col("n") * (F.col("mean") - F.col("_grand")) ** 2).alias("ssb")
    )
    both = attach_scalars(total, ssb)
    k, n = F.col("groups"), F.col("n")
    valid = (k >= 2) & (n > k) & (F.col("ssw") > 0)
    f = F.when(valid, (F.col("ssb") / (k - 1)) / (F.col("ssw") / (n - k)))
    return both.select(
        k.cast("int").alias("groups"),
        n.cast("bigint").alias("n"),
        f.alias("f_stat"),
        F.when(valid, f_upper_tail(f, (k - 1).cast("double"), (n - k).cast("double"))).alias("p_value"),
    )


def tukey_hsd(obs: DataFrame, group: str, value: str, alpha: float = 0.05) -> DataFrame:
    """All pairwise group comparisons: mean difference, adjusted p, interval and reject flag."""
    g = group_moments(obs, group, value)
    total = g.agg(F.count("*").alias("k"), F.sum("n").alias("n_all"), F.sum("ss").alias("ssw"))
    a = g.select(F.col(group).alias("group1"), F.col("n").alias("n1"), F.col("mean").alias("m1"))
    b = g.select(F.col(group).alias("group2"), F.col("n").alias("n2"), F.col("mean").alias("m2"))
    # one row per pair of groups; bounded by the number of groups, not by the data
    pairs = attach_scalars(a.join(F.broadcast(b), F.col("group1") < F.col("group2")), total)
    df = (F.col("n_all") - F.col("k")).cast("double")
    mse = F.try_divide(F.col("ssw"), df)
    se = F.when(mse > 0, F.sqrt(mse / 2.0 * (1.0 / F.col("n1") + 1.0 / F.col("n2"))))
    out = pairs.select(
        "group1",
        "group2",
        (F.col("m2") - F.col("m1")).alias("meandiff"),
        se.alias("_se"),
        F.col("k").cast("double").alias("_k"),
        df.alias("_df"),
    )
    q = F.when(F.col("_se") > 0, F.abs(F.col("meandiff")) / F.col("_se"))
    crit = studentized_range_quantile(F.lit(1.0 - alpha), F.col("_k"), F.col("_df"))
    out = out.select(
        "group1", "group2", "meandiff", "_se",
        studentized_range_upper_tail(q, F.col("_k"), F.col("_df")).alias("p_adj"),
        crit.alias("_q"),
    )
    return out.select(
        "group1",
        "group2",
        "meandiff",
        "p_adj",
        (F.col("meandiff") - F.col("_q") * F.col("_se")).alias("lower"),
        (F.col("meandiff") + F.col("_q") * F.col("_se")).alias("upper"),
        (F.col("p_adj") < alpha).alias("reject"),
    )
