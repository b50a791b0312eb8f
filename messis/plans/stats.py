"""Statistical tests over sales: month effects and commodity price lags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from messis.functions.text import commodity_of
from messis.operators import anova
from messis.operators.correlation import pearson_spearman
from messis.operators.profile import sum_or_zero
from messis.sources.crops import PRICE_DATE_FORMATS
from messis.functions.dates import month_of_text
from messis.sources.invoices import current_lines, with_utc_calendar
from messis.sources.tables import read_table


def _monthly_net(spark: SparkSession, data_dir: str) -> DataFrame:
    sales = read_table(spark, data_dir, "product_sales").where(F.col("codigo").isNotNull())
    return sales.groupBy("codigo", "ano", "mes").agg(sum_or_zero("venda").alias("net"))


def month_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """Does signed product-month sales differ across calendar months? One-way ANOVA."""
    return anova.anova_oneway(_monthly_net(spark, data_dir), "mes", "net")


def month_tukey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey HSD comparison of signed product-month sales between every pair of calendar months."""
    return anova.tukey_hsd(_monthly_net(spark, data_dir).withColumn("mes", F.col("mes").cast("int")), "mes", "net")


def type_tukey(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tukey HSD comparison of current line quantities between every pair of product types."""
    lines = current_lines(read_table(spark, data_dir, "invoice_lines"), columns=["tipo", "qcom"])
    return anova.tukey_hsd(lines.where(F.col("tipo").isNotNull()), "tipo", "qcom")


def commodity_price_lag_correlation(spark: SparkSession, data_dir: str, max_lag: int = 6) -> DataFrame:
    """Each commodity's monthly quantity against its own mean price 0..6 months earlier."""
    lines = with_utc_calendar(current_lines(read_table(spark, data_dir, "invoice_lines"), columns=["dh_emi", "xprod", "qcom"]))
    qty = (
        lines.withColumn("commodity", commodity_of("xprod"))
        .where(F.col("commodity").isNotNull())
        .groupBy("commodity", "month")
        .agg(sum_or_zero("qcom").alias("y"))
    )
    prices = read_table(spark, data_dir, "crop_prices")
    price = (
        prices.where(F.col("preco").isNotNull())
        .withColumn("month", month_of_text("data", PRICE_DATE_FORMATS))
        .where(F.col("month").isNotNull())
        .groupBy("commodity", "month")
        .agg(F.avg("preco").alias("x"))
    )
    eligible = price.groupBy("commodity").agg(F.count("*").alias("_pm")).where(F.col("_pm") >= 3).select("commodity")
    lags = F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag")
    shifted = price.join(eligible, "commodity", "left_semi").select("commodity", lags, F.col("month").alias("_m"), "x")
    shifted = shifted.withColumn("month", F.add_months("_m", F.col("lag"))).drop("_m")
    pairs = shifted.join(qty, ["commodity", "month"])
    stats = pearson_spearman(pairs, ["commodity", "lag"], "x", "y", min_n=3)
    grid = eligible.select("commodity", lags)
    return grid.join(stats, ["commodity", "lag"], "left").select(
        "commodity",
        F.col("lag").cast("int").alias("lag"),
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
        "pearson",
        "spearman",
    )
