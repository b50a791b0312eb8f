"""Model feature table per branch-product monthly series."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from messis.operators import forecast
from messis.operators.profile import attach_scalars
from messis.plans.clusters import label_branches
from messis.session import cut_lineage
from messis.sources.invoices import current_lines, with_utc_calendar
from messis.sources.tables import read_table, save_output


def inverse_frequency_weights(df: DataFrame, key: str) -> DataFrame:
    """Weight per key: total rows / rows of that key (rare keys weigh more)."""
    counts = df.groupBy(key).agg(F.count("*").alias("_c"))
    total = df.agg(F.count("*").alias("_t"))
    return attach_scalars(counts, total).select(key, (F.col("_t") / F.col("_c")).cast("double").alias("sample_weight"))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch cluster, rarity weight, lags 1/2/3/7 and rolling means 3/7 per (branch, product, month)."""
    current = current_lines(read_table(spark, data_dir, "invoice_lines"), columns=["dh_emi", "codfil", "cod", "qcom"])
    # branches are clustered by line and series are monthly, so both start from the stored current lines
    lines = cut_lineage(with_utc_calendar(current).where("qcom IS NOT NULL").select("codfil", "cod", "month", "qcom"))
    monthly = cut_lineage(lines.groupBy("codfil", "cod", "month").agg(F.sum("qcom").alias("y")))
    weights = inverse_frequency_weights(monthly, "cod")
    clusters = label_branches(lines, 3).select("codfil", F.col("cluster").alias("branch_cluster"))
    series_key = F.concat_ws("\u0001", "codfil", "cod")
    keyed = monthly.withColumn("_sid", series_key)
    lagged = forecast.lag_features(keyed, lags=(1, 2, 3, 7), key="_sid", time="month", value="y", prefix="lag_")
    rolled = forecast.rolling_means(lagged, windows=(3, 7), key="_sid", time="month", value="y")
    return (
        rolled.join(weights, "cod")
        .join(clusters, "codfil", "left")
        .select(
            "codfil", "cod", "month", "y", "sample_weight",
            "lag_1", "lag_2", "lag_3", "lag_7", "rolling_mean_3", "rolling_mean_7",
            F.col("branch_cluster").cast("int").alias("branch_cluster"),
        )
    )


def feature_table_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build, write and return the table ``feature_table``."""
    return save_output(feature_table(spark, data_dir), "feature_table", output_dir)
