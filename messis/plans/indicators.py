"""Which economic indicators move with, and lead, total monthly demand.

Total demand D(month) is the sum over products of the magnitude of each
product's net monthly sales. Indicators come from the raw feed lines. Both are
bounded by the calendar, so the joins between them are small; the heavy part
is the aggregation of the sales table into D, which Spark combines map-side.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from messis.functions.stl import stl_batch
from messis.operators import causality, correlation
from messis.operators.window import interpolate_linear
from messis.operators.panel import calendar, product_month_demand, total_monthly_demand
from messis.sources.indicators import indicator_values
from messis.sources.tables import read_table, save_output


def demand_and_indicators(spark: SparkSession, data_dir: str):
    """(D as (month, demand), indicators as (measure, month, value), product_sales)."""
    sales = read_table(spark, data_dir, "product_sales")
    feed = read_table(spark, data_dir, "indicator_feed")
    return total_monthly_demand(sales), indicator_values(feed), sales


def indicator_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson and Spearman of D(m) with each indicator at m - k months, k = 0..12."""
    demand, ind, _ = demand_and_indicators(spark, data_dir)
    return correlation.lag_correlation(demand, ind, max_lag=12)


def indicator_pearson_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators ranked by |Pearson r| with D; ``selected`` when |r| > 0.4."""
    demand, ind, _ = demand_and_indicators(spark, data_dir)
    return correlation.correlation_ranking(demand, ind, threshold=0.4)


def indicator_cross_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """CCF of each indicator with later D at lags 0..12; ``selected`` when |ccf| > 0.3."""
    demand, ind, _ = demand_and_indicators(spark, data_dir)
    return correlation.cross_correlation(demand, ind, max_lag=12, threshold=0.3)


def _measures(ind: DataFrame) -> list[str]:
    return sorted(r[0] for r in ind.select("measure").distinct().collect())


def with_indicators(sales: DataFrame, ind: DataFrame, measures: list[str]) -> DataFrame:
    """``sales``, of any grain that has a month, with one column per measure, null where a month has no value.

    A measure with several values for one month would repeat sales rows or pick one at random, so that raises an error.
    """
    once = F.when(F.count("value") > 1, F.raise_error(F.concat(F.lit("several values in one month: "), F.max("measure")))).otherwise(F.max("value"))
    months = ind.groupBy("month", "measure").agg(once.cast("double").alias("value"))
    return sales.join(months.groupBy("month").pivot("measure", measures).agg(F.first("value")), "month", "left")


def product_sales_with_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly demand of every product beside all economic indicators of that month."""
    _, ind, sales = demand_and_indicators(spark, data_dir)
    return with_indicators(product_month_demand(sales), ind, _measures(ind))


def indicator_spearman_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman rho between every pair among D ('demand') and the indicators."""
    demand, ind, _ = demand_and_indicators(spark, data_dir)
    return correlation.spearman_matrix(with_indicators(demand, ind, _measures(ind)))


def indicator_long_over_sales_months(spark: SparkSession, data_dir: str, with_demand: bool = False) -> DataFrame:
    """(variable, month, value) for every measure over every sales month, null where absent."""
    demand, ind, sales = demand_and_indicators(spark, data_dir)
    months = calendar(sales)
    measures = _measures(ind)
    names = (["demand"] if with_demand else []) + measures
    grid = spark.createDataFrame([(m,) for m in names], "variable string").select(
        "variable", F.explode(F.array(*[F.lit(d) for d in months])).alias("month")
    )
    values = ind.select(F.col("measure").alias("variable"), "month", "value")
    if with_demand:
        values = values.unionByName(demand.select(F.lit("demand").alias("variable"), "month", F.col("demand").alias("value")))
    return grid.join(values, ["variable", "month"], "left")


def indicator_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicator values over the sales months, gaps filled linearly by position.

    Before a measure's first value the result is null; after its last value the
    last value repeats. ``interpolated`` tells which values were filled.
    """
    long = indicator_long_over_sales_months(spark, data_dir)
    filled = interpolate_linear(long, "variable", "month", "value")
    return filled.select(F.col("variable").alias("measure"), "month", "value", "interpolated")


def indicator_lag_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lags 1-4 by position of D and of every indicator, from the fifth sales month on."""
    long = indicator_long_over_sales_months(spark, data_dir, with_demand=True)
    return causality.lag_matrix(long, lags=range(1, 5))


def _pairs(spark: SparkSession, data_dir: str, target: DataFrame | None = None) -> DataFrame:
    demand, ind, _ = demand_and_indicators(spark, data_dir)
    t = target if target is not None else demand
    return causality.aligned_pairs(t, ind, keys=[], time="month", target_value="demand")


def granger_tests(spark: SparkSession, data_dir: str, lags=range(1, 7)) -> DataFrame:
    """Granger F and chi-square tests of each indicator on D at lags 1..6."""
    return causality.granger_tests(_pairs(spark, data_dir), ["measure"], lags=lags).select(
        "measure", "lag", "n", "f_stat", "p_f", "chi2", "p_chi2"
    )


def granger_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators kept when any Granger F-test on D at lags 1..4 has p < 0.1."""
    return causality.granger_screen(granger_tests(spark, data_dir, lags=range(1, 5)), max_lag=4, alpha=0.1)


def granger_optimal_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per indicator, the lag in 1..8 with the least Granger F-test p."""
    return causality.granger_optimal_lag(granger_tests(spark, data_dir, lags=range(1, 9)))


def var_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Information criteria of VAR(0..6) of D with each indicator, and each criterion's order."""
    return causality.var_order(_pairs(spark, data_dir), key="measure", max_order=6)


def rfe_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward stepwise choice of the ten strongest lagged predictors of D."""
    demand, _, _ = demand_and_indicators(spark, data_dir)
    matrix = indicator_lag_matrix(spark, data_dir)
    return causality.rfe_lags(matrix, demand, keep=10)


def seasonally_adjusted_demand(demand: DataFrame, min_months: int = 24) -> DataFrame:
    """D minus the seasonal part of its robust STL decomposition (D itself under 24 months).

    D is one series bounded by the calendar, so the decomposition is one
    grouped Arrow call.
    """

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("month")
        y = pdf["demand"].to_numpy(float)
        if len(y) >= min_months:
            seasonal, _, _ = stl_batch(y[None, :])
            adjusted = y - seasonal[0]
        else:
            adjusted = y
        return pd.DataFrame({"month": pdf["month"].to_numpy(), "demand": adjusted})

    return demand.withColumn("_g", F.lit(0)).groupBy("_g").applyInPandas(run, "month date, demand double")


def seasonally_adjusted_lag_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lag correlation (0..12) of seasonally adjusted D with each indicator."""
    demand, ind, _ = demand_and_indicators(spark, data_dir)
    return correlation.lag_correlation(seasonally_adjusted_demand(demand), ind, max_lag=12)


def granger_drivers_by_type(spark: SparkSession, data_dir: str, top: int = 6, alpha: float = 0.05) -> DataFrame:
    """Up to six leading indicators per product type by Granger chi-square test, with their best lag.

    The type series are monthly totals of current invoice lines; each (type,
    indicator) pair with more than 11 common months is tested at lags 1..6.
    """
    from messis.operators.profile import sum_or_zero
    from messis.sources.invoices import current_lines, with_utc_calendar

    lines = with_utc_calendar(current_lines(read_table(spark, data_dir, "invoice_lines"), columns=["dh_emi", "tipo", "qcom"]))
    target = (
        lines.where(F.col("tipo").isNotNull())
        .groupBy("tipo", "month")
        .agg(sum_or_zero("qcom").alias("y"))
    )
    ind = indicator_values(read_table(spark, data_dir, "indicator_feed"))
    pairs = causality.aligned_pairs(target, ind, keys=["tipo"], time="month", target_value="y")
    tests = causality.granger_tests(pairs, ["tipo", "measure"], lags=range(1, 7), min_rows=11)
    return causality.granger_drivers(tests, "tipo", "measure", alpha=alpha, top=top).select(
        "tipo", "measure", "best_lag", "p_min", "rank"
    )


def driver_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per indicator summarising how it moves with and leads total demand.

    Combines the Pearson ranking, the strongest lagged correlation (0..12),
    the strongest cross-correlation, the Granger screen (lags 1..4) and optimal
    lag (1..8), the VAR orders chosen by AIC and BIC, and how many of its lags
    the stepwise selection kept.
    """
    demand, ind, _ = demand_and_indicators(spark, data_dir)
    rank = correlation.correlation_ranking(demand, ind, 0.4).select(
        "measure", F.col("r").alias("pearson_r"), F.col("rank").alias("pearson_rank"),
        F.col("selected").alias("pearson_selected"),
    )
    lagc = correlation.lag_correlation(demand, ind, 12).where(F.col("pearson").isNotNull())
    best_lag = lagc.groupBy("measure").agg(F.min(F.struct(-F.abs("pearson"), "lag", "pearson")).alias("_b")).select(
        "measure", F.col("_b.lag").alias("best_corr_lag"), F.col("_b.pearson").alias("best_corr")
    )
    ccf = correlation.cross_correlation(demand, ind, 12, 0.3).where(F.col("ccf").isNotNull())
    best_ccf = ccf.groupBy("measure").agg(F.min(F.struct(-F.abs("ccf"), "lag", "ccf")).alias("_b")).select(
        "measure", F.col("_b.lag").alias("best_ccf_lag"), F.col("_b.ccf").alias("best_ccf")
    )
    pairs = causality.aligned_pairs(demand, ind, keys=[], time="month", target_value="demand")
    tests = causality.granger_tests(pairs, ["measure"], lags=range(1, 9))
    screen = causality.granger_screen(tests, max_lag=4, alpha=0.1).select(
        "measure", F.col("kept").alias("granger_kept"), F.col("min_p").alias("granger_min_p_1_4")
    )
    optimal = causality.granger_optimal_lag(tests).select(
        "measure", F.col("best_lag").alias("granger_best_lag"), F.col("p_f").alias("granger_best_p")
    )
    var = causality.var_order(pairs, key="measure", max_order=6)
    orders = var.groupBy("measure").agg(
        F.max(F.when(F.col("best_aic"), F.col("order"))).alias("var_order_aic"),
        F.max(F.when(F.col("best_bic"), F.col("order"))).alias("var_order_bic"),
    )
    rfe = rfe_lags(spark, data_dir).where("selected").select(
        F.regexp_extract("feature", r"^(.*)_lag\d+$", 1).alias("measure")
    ).groupBy("measure").agg(F.count("*").alias("rfe_lags_kept"))
    out = rank
    for part in (best_lag, best_ccf, screen, optimal, orders, rfe):
        out = out.join(part, "measure", "left")
    return out.withColumn("rfe_lags_kept", F.coalesce("rfe_lags_kept", F.lit(0)).cast("bigint"))


def driver_report_job(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Build, write and return the table ``driver_report``."""
    return save_output(driver_report(spark, data_dir), "driver_report", output_dir)
