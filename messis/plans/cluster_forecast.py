"""Cluster products by temporal pattern, forecast each cluster from lagged indicator drivers
and allocate the cluster forecasts back to products.

Stages: dense product series -> temporal features -> k-means clusters ->
cluster monthly totals -> interpolated indicators on complete months ->
Granger chi-square driver choice per cluster -> seasonal ARIMA with the lagged
drivers per cluster -> shares of the last six months -> product forecasts.
Cluster series are bounded by the calendar, so the per-cluster fits are grouped
Arrow calls; the product side stays distributed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from messis.functions.sarima import sarimax_forecast
from messis.operators import causality
from messis.operators.panel import product_series, series_rows
from messis.plans.clusters import pattern_clusters, pattern_features
from messis.plans.indicators import indicator_interpolation
from messis.session import cut_lineage, scratch_path
from messis.sources.tables import read_table, write_csv

STEPS = 3
MIN_ROWS_WITH_DRIVERS = 18


def product_clusters(series: DataFrame) -> DataFrame:
    """(codigo, mean, std, acf12, season_strength, cluster) of dense monthly series."""
    feats = pattern_features(series)
    labels = pattern_clusters(feats)
    return feats.join(labels.select("codigo", "cluster"), "codigo")


def indicator_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolated indicators, where they have a value. A measure without any changes nothing for the others."""
    return indicator_interpolation(spark, data_dir).where(F.col("value").isNotNull())


def cluster_series(panel: DataFrame, clusters: DataFrame) -> DataFrame:
    """Monthly total demand per cluster."""
    return panel.join(clusters.select("codigo", "cluster"), "codigo").groupBy("cluster", "month").agg(
        F.sum("y").alias("y")
    )


def cluster_drivers(cseries: DataFrame, indicators: DataFrame, max_lag: int = 6, top: int = 6,
                    alpha: float = 0.05) -> DataFrame:
    """Per cluster, up to ``top`` indicators whose least chi-square Granger p (lags 1..max_lag) is below alpha."""
    pairs = causality.aligned_pairs(cseries, indicators, keys=["cluster"], time="month", target_value="y")
    tests = causality.granger_tests(pairs, ["cluster", "measure"], lags=range(1, max_lag + 1), min_rows=max_lag + 5)
    return causality.granger_drivers(tests, "cluster", "measure", alpha=alpha, top=top)


def _forecast_cluster(steps: int):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        cluster = pdf["cluster"].iloc[0]
        target = pdf.drop_duplicates("month").sort_values("month")[["month", "y"]].reset_index(drop=True)
        drivers = pdf.dropna(subset=["measure"])
        frame = target.copy()
        cols = []
        for (measure, lag), grp in drivers.groupby(["measure", "lag"]):
            vals = grp.drop_duplicates("month").set_index("month")["value"].reindex(frame["month"]).to_numpy()
            shifted = np.concatenate([np.full(int(lag), np.nan), vals[: len(vals) - int(lag)]])
            name = f"{measure}_lag{int(lag)}"
            frame[name] = shifted
            cols.append(name)
        frame[cols] = frame[cols].ffill()
        frame = frame.dropna(subset=cols).reset_index(drop=True)
        use = cols if (cols and len(frame) >= MIN_ROWS_WITH_DRIVERS) else []
        y = frame["y"].to_numpy(float) if use else target["y"].to_numpy(float)
        exog = frame[use].to_numpy(float) if use else None
        future = np.tile(frame[use].tail(3).mean().to_numpy(float), (steps, 1)) if use else None
        pred, status = sarimax_forecast(y, exog, future, steps)
        last = pd.Timestamp(target["month"].iloc[-1])
        ds = [(last + pd.DateOffset(months=h)).date() for h in range(1, steps + 1)]
        return pd.DataFrame({"cluster": cluster, "ds": ds, "step": list(range(1, steps + 1)),
                             "y_pred": pred.astype(float), "drivers": len(use), "status": status})

    return run


def forecast_clusters(cseries: DataFrame, indicators: DataFrame, drivers: DataFrame, steps: int = STEPS) -> DataFrame:
    """Seasonal ARIMA forecast of each cluster's total, with its lagged drivers as regressors.

    Only the months that a cluster's own drivers do not reach back to are left out; a cluster without drivers is
    fitted on all its months. A driver that ends early keeps its last value.
    """
    ind = indicators.join(drivers.select("cluster", "measure", F.col("best_lag").alias("lag")), "measure")
    rows = cseries.join(ind, ["cluster", "month"], "left").select("cluster", "month", "y", "measure", "lag", "value")
    ctype = dict((f.name, f.dataType.simpleString()) for f in cseries.schema.fields)["cluster"]
    schema = f"cluster {ctype}, ds date, step int, y_pred double, drivers int, status string"
    return rows.groupBy("cluster").applyInPandas(_forecast_cluster(steps), schema)


def recent_shares(panel: DataFrame, clusters: DataFrame, recent: int = 6) -> DataFrame:
    """Each product's mean over the last ``recent`` panel months / sum of those means in its cluster (0/0 is 0)."""
    months = [r[0] for r in panel.select("month").distinct().orderBy(F.col("month").desc()).limit(recent).collect()]
    means = panel.where(F.col("month").isin(months)).groupBy("codigo").agg(F.avg("y").alias("recent_mean"))
    per = means.join(clusters.select("codigo", "cluster"), "codigo")
    tot = per.groupBy("cluster").agg(F.sum("recent_mean").alias("_t"))
    share = F.when(F.col("_t") != 0, F.col("recent_mean") / F.col("_t")).otherwise(F.lit(0.0))
    return per.join(F.broadcast(tot), "cluster").select("codigo", "cluster", "recent_mean", share.alias("share"), "_t")


def allocate(cluster_fc: DataFrame, shares: DataFrame) -> DataFrame:
    """Product forecast = cluster forecast x product share; clusters whose shares sum to 0 are left out."""
    live = shares.where(F.col("_t") != 0)
    return live.join(cluster_fc.select("cluster", "ds", F.col("y_pred").alias("_c")), "cluster").select(
        "codigo", "cluster", "ds", "share", (F.col("_c") * F.col("share")).alias("y_pred")
    )


def _run(spark: SparkSession, data_dir: str):
    series, months = product_series(read_table(spark, data_dir, "product_sales"))
    series = cut_lineage(series)
    panel = series_rows(series, months)
    clusters = cut_lineage(product_clusters(series))
    cseries = cut_lineage(cluster_series(panel, clusters))
    indicators = indicator_values(spark, data_dir)
    drivers = cut_lineage(cluster_drivers(cseries, indicators))
    fc = cut_lineage(forecast_clusters(cseries, indicators, drivers))
    shares = recent_shares(panel, clusters)
    return clusters, drivers, fc, allocate(fc, shares)


def sarimax_cluster_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-month forecast of each product cluster's total demand, with fit status."""
    _, _, fc, _ = _run(spark, data_dir)
    return fc


def top_down_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster forecasts split over products by their share of the last six months."""
    _, _, _, alloc = _run(spark, data_dir)
    return alloc


def cluster_forecast_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the whole chain and write clusters, drivers, cluster forecasts and product forecasts as CSV.

    They go to ``output_dir`` or a fresh folder under the session's checkpoint folder. Returns the cluster forecasts, read back,
    with the grand total as cluster ``total``.
    """
    clusters, drivers, fc, alloc = _run(spark, data_dir)
    total = fc.groupBy("ds", "step").agg(F.sum("y_pred").alias("y_pred")).withColumn("cluster", F.lit("total"))
    summary = fc.select(F.col("cluster").cast("string").alias("cluster"), "ds", "step", "y_pred").unionByName(total)
    root = (output_dir or scratch_path(spark, "cluster-forecast")).rstrip("/")
    write_csv(clusters.select(F.col("codigo").alias("produto"), "mean", "std", "acf12", "season_strength", "cluster"), f"{root}/product_clusters")
    write_csv(drivers.select("cluster", F.col("measure").alias("variavel"), F.col("best_lag").alias("lag_ideal"), "p_min"), f"{root}/drivers")
    write_csv(alloc.where(F.col("y_pred").isNotNull()), f"{root}/product_forecast")
    write_csv(summary, f"{root}/cluster_forecast")
    return spark.read.schema(summary.schema).option("header", True).csv(f"{root}/cluster_forecast")
