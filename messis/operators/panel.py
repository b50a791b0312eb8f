"""Monthly and daily demand panels built from the sales tables.

Facts are always aggregated to (series, period) first; a series is then
bounded by the calendar, and only the number of series grows with the data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from messis.functions.dates import calendar_features, month_from_parts

# Upper bound on the number of distinct months a monthly job expects; the
# calendar is shipped to every task as a literal, so it must stay small.
MAX_CALENDAR_MONTHS = 5000


def product_month_net(sales: DataFrame, key: str = "codigo", value: str = "venda") -> DataFrame:
    """Signed net quantity per (product, month): sum of non-null values, 0 if none."""
    return (
        sales.where(F.col(key).isNotNull())
        .groupBy(key, month_from_parts("ano", "mes").alias("month"))
        .agg(F.coalesce(F.sum(value), F.lit(0.0)).cast("double").alias("net"))
    )


def product_month_demand(sales: DataFrame, key: str = "codigo", value: str = "venda") -> DataFrame:
    """Demand per (product, month): magnitude of the net monthly sum (returns net out first)."""
    return product_month_net(sales, key, value).select(key, "month", F.abs("net").alias("y"))


def sales_months(sales: DataFrame) -> DataFrame:
    """Distinct months having any sales row."""
    return sales.select(month_from_parts("ano", "mes").alias("month")).where("month is not null").distinct()


def calendar(sales: DataFrame) -> list[dt.date]:
    """The ascending list of months having sales rows; bounded by the calendar."""
    months = sorted(r[0] for r in sales_months(sales).collect())
    if len(months) > MAX_CALENDAR_MONTHS:
        raise ValueError(f"{len(months)} distinct months exceed the calendar bound")
    return months


def _month_array(months: list[dt.date]) -> Column:
    return F.array(*[F.lit(m) for m in months]) if months else F.array().cast("array<date>")


def total_monthly_demand(sales: DataFrame, key: str = "codigo", value: str = "venda") -> DataFrame:
    """D(month): sum over products of the magnitude of their net monthly sum.

    One row per month having sales rows; months whose rows all lack a product
    get 0. Bounded by the calendar.
    """
    per_month = product_month_demand(sales, key, value).groupBy("month").agg(F.sum("y").alias("demand"))
    return (
        sales_months(sales)
        .join(per_month, "month", "left")
        .select("month", F.coalesce("demand", F.lit(0.0)).alias("demand"))
    )


def product_series(sales: DataFrame, months: list[dt.date] | None = None, key: str = "codigo", value: str = "venda"):
    """Dense monthly demand series per product as arrays over the sales calendar.

    Returns (DataFrame(key, y array<double>), months). Each product's months are
    gathered into a map (bounded by the calendar) and laid over the calendar
    array, so no join is needed to fill gaps with 0.
    """
    if months is None:
        months = calendar(sales)
    demand = product_month_demand(sales, key, value)
    per_product = demand.groupBy(key).agg(F.map_from_entries(F.collect_list(F.struct("month", "y"))).alias("m"))
    cal = _month_array(months)
    y = F.transform(cal, lambda mo: F.coalesce(F.element_at(F.col("m"), mo), F.lit(0.0)))
    return per_product.select(key, y.alias("y")), months


def dense_panel(sales: DataFrame, key: str = "codigo", value: str = "venda") -> DataFrame:
    """Every product x every month seen in any product; demand, 0 in gaps."""
    return series_rows(*product_series(sales, key=key, value=value), key=key)


def series_rows(series: DataFrame, months: list[dt.date], key: str = "codigo") -> DataFrame:
    """One row (key, month, y) per product and month of the series made by ``product_series``."""
    cal = _month_array(months)
    return series.select(
        key, F.explode(F.arrays_zip(cal.alias("month"), F.col("y").alias("v"))).alias("p")
    ).select(key, F.col("p.month").alias("month"), F.col("p.v").alias("y"))


def resample_monthly(sales: DataFrame, key: str = "codigo", value: str = "venda") -> DataFrame:
    """Gap-free monthly signed net series per product, first to last month with rows.

    ``observed`` tells whether the month had rows. The month range of one
    product is bounded by the calendar.
    """
    net = product_month_net(sales, key, value)
    per_product = net.groupBy(key).agg(
        F.min("month").alias("first"),
        F.max("month").alias("last"),
        F.map_from_entries(F.collect_list(F.struct("month", "net"))).alias("m"),
    )
    months = F.sequence(F.col("first"), F.col("last"), F.expr("INTERVAL 1 MONTH"))
    exploded = per_product.select(key, "m", F.explode(months).alias("month"))
    got = F.element_at(F.col("m"), F.col("month"))
    return exploded.select(
        key,
        "month",
        F.coalesce(got, F.lit(0.0)).alias("y"),
        got.isNotNull().alias("observed"),
    )


def daily_panel(lines: DataFrame, key: str = "cod", value: str = "qcom", with_calendar: bool = True) -> DataFrame:
    """Daily demand per product (``unique_id``, ``ds``, ``y``) over days with lines.

    ``lines`` must carry the UTC date ``ds``. y is the sum of non-null values, 0 if all are null.
    """
    panel = lines.groupBy(F.col(key).alias("unique_id"), "ds").agg(
        F.coalesce(F.sum(value), F.lit(0.0)).cast("double").alias("y")
    )
    if not with_calendar:
        return panel
    feats = calendar_features("ds")
    return panel.select("unique_id", "ds", "y", *[c.alias(n) for n, c in feats.items()])
