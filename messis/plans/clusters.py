"""Clustering of branches and products."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from messis.operators import cluster, profile, timeseries
from messis.operators.panel import product_month_demand, product_series
from messis.session import cut_lineage
from messis.sources.invoices import current_lines
from messis.sources.tables import read_table

BRANCH_FEATURES = ["mean_qcom", "std_qcom", "n"]
PATTERN_FEATURES = ["mean", "std", "acf12", "season_strength"]


def branch_features(lines: DataFrame) -> DataFrame:
    """Per branch: mean, sample std (0 for one line) and count of its non-null line quantities."""
    prof = profile.entity_profile(lines.where(F.col("qcom").isNotNull()), "codfil", "qcom")
    return prof.select(
        "codfil",
        F.col("mean").alias("mean_qcom"),
        F.col("std").alias("std_qcom"),
        F.col("n").cast("bigint").alias("n"),
    )


def label_branches(lines: DataFrame, k: int = 3) -> DataFrame:
    """Branch features with a k-means cluster label on standardised features."""
    feats = branch_features(lines)
    z = cluster.standardize(feats.withColumn("n_d", F.col("n").cast("double")), ["mean_qcom", "std_qcom", "n_d"])
    labels, _, _ = cluster.kmeans(z, "codfil", ["mean_qcom_z", "std_qcom_z", "n_d_z"], k)
    return feats.join(labels, "codfil").select("codfil", "mean_qcom", "std_qcom", "n", "cluster")


def cluster_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three branch groups by line-quantity profile (mean, spread, count)."""
    lines = current_lines(read_table(spark, data_dir, "invoice_lines"), columns=["codfil", "qcom"])
    return label_branches(lines, 3)


def product_profiles(sales: DataFrame) -> DataFrame:
    """Per product: mean, sample std (0 for one month) and number of its observed monthly demands."""
    demand = product_month_demand(sales)
    prof = profile.entity_profile(demand, "codigo", "y")
    return prof.select("codigo", "mean", "std", F.col("n").cast("double").alias("n"))


def seasonal_profile_by_cluster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean product demand per calendar month for three product clusters by demand level, spread and history."""
    demand = cut_lineage(product_month_demand(read_table(spark, data_dir, "product_sales")))
    profiles = profile.entity_profile(demand, "codigo", "y").select("codigo", "mean", "std", F.col("n").cast("double").alias("n"))
    z = cluster.standardize(profiles, ["mean", "std", "n"])
    labels, _, _ = cluster.kmeans(z, "codigo", ["mean_z", "std_z", "n_z"], 3)
    centres = cluster_centres(profiles.join(labels, "codigo"), ["mean", "std", "n"])
    months = demand.join(labels, "codigo").groupBy("cluster", F.month("month").alias("calendar_month"))
    return months.agg(F.count("*").alias("product_months"), F.avg("y").alias("mean_demand")).join(centres, "cluster")


def cluster_centres(labelled: DataFrame, features: list[str]) -> DataFrame:
    """Per cluster the means of three unstandardised features, as centre_mean, centre_std and centre_n."""
    return labelled.groupBy("cluster").agg(*[F.avg(c).alias(name) for c, name in zip(features, ("centre_mean", "centre_std", "centre_n"), strict=True)])


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Within-cluster sum of squares for k = 1..10 on standardised product profiles."""
    prof = product_profiles(read_table(spark, data_dir, "product_sales"))
    z = cluster.standardize(prof, ["mean", "std", "n"])
    return cluster.elbow(z, ["mean_z", "std_z", "n_z"], range(1, 11))


def pattern_features(series: DataFrame) -> DataFrame:
    """Temporal features of each product, stored because clustering reads them several times and each decomposition is costly."""
    return cut_lineage(timeseries.temporal_features(series, "codigo", 24))


def pattern_clusters(features: DataFrame, key: str = "codigo") -> DataFrame:
    """k-means on standardised temporal features: k = 3 with 6+ entities, else min(2, count)."""
    count = features.count()
    k = 3 if count >= 6 else min(2, count)
    z = cluster.standardize(features, PATTERN_FEATURES)
    zcols = [f"{c}_z" for c in PATTERN_FEATURES]
    if k <= 1:
        return z.select(key, F.lit(k).cast("int").alias("k"), F.lit(0).alias("cluster"))
    labels, _, _ = cluster.kmeans(z, key, zcols, k)
    return labels.select(key, F.lit(k).cast("int").alias("k"), F.col("cluster").cast("int"))


def cluster_by_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products grouped into (up to) three temporal-pattern clusters."""
    series, _ = product_series(read_table(spark, data_dir, "product_sales"))
    return pattern_clusters(pattern_features(cut_lineage(series)))
