"""Per-product monthly time-series analysis over the sales calendar.

Each product's demand (the magnitude of its net monthly sales, 0 in months
without rows) is laid over every month of the sales table as one array row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from messis.operators import timeseries
from messis.operators.panel import product_series
from messis.sources.tables import read_table


def series(spark: SparkSession, data_dir: str):
    """(DataFrame(codigo, y array), months)."""
    return product_series(read_table(spark, data_dir, "product_sales"))


def acf_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation of each product's monthly demand at lags 0..24 with 95% bands."""
    s, _ = series(spark, data_dir)
    return timeseries.acf(s, "codigo", 24)


def acf_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Autocorrelation pattern label per product."""
    s, _ = series(spark, data_dir)
    return timeseries.acf_pattern(s, "codigo", 24)


def ljung_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ljung-Box test at lag 12 per product."""
    s, _ = series(spark, data_dir)
    return timeseries.ljung_box(s, "codigo", 12, 14)


def pacf_ols(spark: SparkSession, data_dir: str) -> DataFrame:
    """PACF per product by successive least-squares autoregressions."""
    s, _ = series(spark, data_dir)
    return timeseries.pacf(s, "codigo", "ols", 20)


def pacf_yule_walker(spark: SparkSession, data_dir: str) -> DataFrame:
    """PACF per product from the Yule-Walker equations."""
    s, _ = series(spark, data_dir)
    return timeseries.pacf(s, "codigo", "yw", 20)


def stl_decompose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Robust STL of each product's monthly demand, with the seasonally adjusted series."""
    s, months = series(spark, data_dir)
    return timeseries.stl_decompose(s, "codigo", months, 24)


def seasonal_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two seasonal-strength variants per product."""
    s, _ = series(spark, data_dir)
    return timeseries.seasonal_strength(s, "codigo", 24)


def product_temporal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """mean, spread, 12-month autocorrelation and seasonal strength per product."""
    s, _ = series(spark, data_dir)
    return timeseries.temporal_features(s, "codigo", 24)
