"""Granger tests, VAR order selection and stepwise lag selection per series pair.

Rows are first aligned in Spark (months where target and driver are both
present, ascending); each (group, driver) pair is then one call of a small
least-squares kernel in a grouped Arrow function. A pair is bounded by its
calendar, and the number of pairs is what grows.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from messis.functions.regression import granger_one, rfe_ranking, var_order_one


def aligned_pairs(target: DataFrame, drivers: DataFrame, keys: list[str], time: str = "month",
                  target_value: str = "demand", driver_key: str = "measure", value: str = "value") -> DataFrame:
    """Rows (keys..., driver_key, time, y, x) where target and driver are both non-null.

    Without ``keys``, every driver also has a row that is otherwise null, so that one that shares no month with the target still gets its results.
    """
    t = target.where(F.col(target_value).isNotNull()).select(*keys, time, F.col(target_value).alias("y"))
    d = drivers.where(F.col(value).isNotNull()).select(driver_key, time, F.col(value).alias("x"))
    pairs = t.join(d, time)
    if keys:
        return pairs
    return pairs.unionByName(drivers.select(driver_key).distinct(), allowMissingColumns=True)


_GRANGER_SCHEMA = "n bigint, f_stat double, p_f double, chi2 double, p_chi2 double, lag int"


def granger_tests(pairs: DataFrame, group_keys: list[str], lags=range(1, 7), time: str = "month",
                  min_rows: int = 0) -> DataFrame:
    """SSR F and chi-square Granger tests of x on y for every group and lag.

    ``pairs``: (group_keys..., time, y, x). Lags count rows, not months.
    Statistics are null where a test fails (no residual degrees of freedom,
    zero residual or a singular fit). Groups with ``min_rows`` rows or fewer
    are skipped.
    """
    lags = list(lags)
    key_types = {f.name: f.dataType.simpleString() for f in pairs.schema.fields if f.name in group_keys}
    schema = ", ".join(f"`{k}` {key_types[k]}" for k in group_keys) + ", lag int, n bigint, f_stat double, p_f double, chi2 double, p_chi2 double"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        group = pdf[group_keys].iloc[0]
        pdf = pdf.dropna(subset=["y", "x"]).sort_values(time)
        if min_rows and len(pdf) <= min_rows:
            return pd.DataFrame({c: [] for c in [*group_keys, "lag", "n", "f_stat", "p_f", "chi2", "p_chi2"]}).astype(
                {"lag": "int32", "n": "int64", "f_stat": "float64", "p_f": "float64", "chi2": "float64", "p_chi2": "float64"}
            )
        y = pdf["y"].to_numpy(dtype=float)
        x = pdf["x"].to_numpy(dtype=float)
        rows = granger_one(y, x, lags)
        out = pd.DataFrame(rows)
        for k in group_keys:
            out[k] = group[k]
        return out[[*group_keys, "lag", "n", "f_stat", "p_f", "chi2", "p_chi2"]].astype(
            {"lag": "int32", "n": "int64", "f_stat": "float64", "p_f": "float64", "chi2": "float64", "p_chi2": "float64"}
        )

    return pairs.select(*group_keys, time, "y", "x").groupBy(*group_keys).applyInPandas(run, schema)


def granger_screen(tests: DataFrame, key: str = "measure", max_lag: int = 4, alpha: float = 0.1) -> DataFrame:
    """Keep a driver when any F-test p below ``alpha`` at lags 1..max_lag; results keyed by driver."""
    t = tests.where(F.col("lag") <= max_lag)
    best = t.groupBy(key).agg(
        F.min(F.when(F.col("p_f").isNotNull(), F.struct("p_f", "lag"))).alias("b")
    )
    return best.select(
        key,
        F.col("b.p_f").alias("min_p"),
        F.col("b.lag").alias("best_lag"),
        F.coalesce(F.col("b.p_f") < alpha, F.lit(False)).alias("kept"),
    )


def granger_optimal_lag(tests: DataFrame, key: str = "measure") -> DataFrame:
    """The lag with the least F-test p per driver (smallest lag on ties); failed lags skipped."""
    ok = tests.where(F.col("p_f").isNotNull())
    best = ok.groupBy(key).agg(F.min(F.struct("p_f", "lag", "f_stat")).alias("b"))
    return best.select(key, F.col("b.lag").alias("best_lag"), F.col("b.p_f").alias("p_f"), F.col("b.f_stat").alias("f_stat"))


def granger_drivers(tests: DataFrame, group_key: str, key: str = "measure", alpha: float = 0.05, top: int = 6) -> DataFrame:
    """Per group, drivers whose least chi-square p (over lags) is below ``alpha``; best ``top`` by p."""
    ok = tests.where(F.col("p_chi2").isNotNull())
    best = ok.groupBy(group_key, key).agg(F.min(F.struct("p_chi2", "lag")).alias("b")).select(
        group_key, key, F.col("b.lag").alias("best_lag"), F.col("b.p_chi2").alias("p_min")
    )
    kept = best.where(F.col("p_min") < alpha)
    w = Window.partitionBy(group_key).orderBy("p_min", key)
    return kept.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)


def var_order(pairs: DataFrame, key: str = "measure", max_order: int = 6, time: str = "month") -> DataFrame:
    """AIC, BIC, HQIC and FPE of bivariate VARs of order 0..max_order per driver, and each criterion's pick."""
    key_type = dict((f.name, f.dataType.simpleString()) for f in pairs.schema.fields)[key]
    schema = f"`{key}` {key_type}, order int, aic double, bic double, hqic double, fpe double"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        driver = pdf[key].iloc[0]
        pdf = pdf.dropna(subset=["y", "x"]).sort_values(time)
        rows = var_order_one(pdf["y"].to_numpy(float), pdf["x"].to_numpy(float), max_order)
        out = pd.DataFrame(rows)
        out[key] = driver
        return out[[key, "order", "aic", "bic", "hqic", "fpe"]].astype(
            {"order": "int32", "aic": "float64", "bic": "float64", "hqic": "float64", "fpe": "float64"}
        )

    crit = pairs.select(key, time, "y", "x").groupBy(key).applyInPandas(run, schema)
    out = crit
    for c in ("aic", "bic", "hqic", "fpe"):
        best = crit.where(F.col(c).isNotNull()).groupBy(key).agg(F.min(F.struct(c, "order")).alias("_b")).select(
            key, F.col("_b.order").alias(f"_best_{c}")
        )
        out = out.join(best, key, "left").withColumn(
            f"best_{c}", F.coalesce(F.col("order") == F.col(f"_best_{c}"), F.lit(False))
        ).drop(f"_best_{c}")
    return out


def lag_matrix(long: DataFrame, lags=range(1, 5), time: str = "month", key: str = "variable", value: str = "value",
               first_position: int = 5) -> DataFrame:
    """Lags by position of every variable: (time, variable, lag, value) from ``first_position`` on.

    ``long`` must hold every (variable, time) of the calendar, value null where missing.
    """
    w = Window.partitionBy(key).orderBy(time)
    lagged = long.select(
        key,
        time,
        F.row_number().over(w).alias("_pos"),
        F.array(*[F.struct(F.lit(k).alias("lag"), F.lag(value, k).over(w).alias("value")) for k in lags]).alias("_l"),
    )
    return lagged.where(F.col("_pos") >= first_position).select(
        time, key, F.explode("_l").alias("_c")
    ).select(time, key, F.col("_c.lag").cast("int").alias("lag"), F.col("_c.value").cast("double").alias("value"))


def rfe_lags(matrix: DataFrame, target: DataFrame, keep: int = 10, time: str = "month",
             target_value: str = "demand", key: str = "variable") -> DataFrame:
    """Backward stepwise selection of lagged features for one target series.

    ``matrix``: (time, variable, lag, value) from :func:`lag_matrix`. Feature
    names are ``<variable>_lag<k>``. Rows are months with the target and all
    features present. The single series is bounded by its calendar, so the
    elimination runs as one grouped Arrow call.
    """
    feats = matrix.select(time, F.concat(F.col(key), F.lit("_lag"), F.col("lag").cast("string")).alias("feature"), "value")
    rows = feats.join(target.select(time, F.col(target_value).alias("_y")), time)
    rows = rows.withColumn("_g", F.lit(0))

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        wide = pdf.pivot(index=time, columns="feature", values="value")
        names = sorted(pdf["feature"].unique())
        wide = wide.reindex(columns=names)
        y = pdf.groupby(time)["_y"].first().reindex(wide.index)
        complete = wide.notna().all(axis=1) & y.notna()
        x = wide[complete].to_numpy(float)
        ranks = rfe_ranking(x, names, y[complete].to_numpy(float), keep)
        return pd.DataFrame({"feature": list(ranks), "rank": list(ranks.values())}).astype({"rank": "int32"})

    res = rows.groupBy("_g").applyInPandas(run, "feature string, rank int")
    return res.withColumn("selected", F.col("rank") == 1)


