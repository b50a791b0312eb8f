"""Indicators beside demand: drivers without common months, joined tables, and the outputs that jobs write."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from messis.operators import causality
from messis.operators.correlation import numeric_columns
from messis.plans import cluster_forecast, features, indicators, regional
from tests.helpers import duck


def test_driver_without_common_months_keeps_its_rows(spark):
    """A made-up target and two drivers, of which one ends before the target begins."""
    rng = random.Random(2)
    month = lambda i: dt.date(2010 + i // 12, i % 12 + 1, 1)
    target = spark.createDataFrame([(month(i), rng.random()) for i in range(60, 110)], "month date, demand double")
    drivers = spark.createDataFrame([("early", month(i), 1.0 * i) for i in range(40)] + [("usual", month(i), rng.random()) for i in range(110)], "measure string, month date, value double")
    pairs = causality.aligned_pairs(target, drivers, keys=[])
    tests = causality.granger_tests(pairs, ["measure"], range(1, 5))
    found = {(r.measure, r.lag): (r.n, r.p_f) for r in tests.collect()}
    assert len(found) == 8
    assert all(found["early", lag] == (0, None) and found["usual", lag][0] == 50 and found["usual", lag][1] is not None for lag in range(1, 5))
    screen = {r.measure: (r.min_p, r.best_lag, r.kept) for r in causality.granger_screen(tests).collect()}
    assert screen["early"] == (None, None, False) and screen["usual"][0] is not None
    assert {r.measure for r in causality.granger_optimal_lag(tests).collect()} == {"usual"}
    orders = causality.var_order(pairs).collect()
    assert len(orders) == 14 and all(r.aic is None and not r.best_aic for r in orders if r.measure == "early")


def test_every_product_month_has_all_indicators(spark, sf0001):
    table = indicators.product_sales_with_indicators(spark, sf0001)
    rows = table.collect()
    con = duck(sf0001)
    assert len(rows) == con.sql("SELECT count(*) FROM (SELECT DISTINCT codigo, ano, mes FROM product_sales WHERE codigo IS NOT NULL)").fetchall()[0][0]
    assert len(numeric_columns(table)) == 22 and "month" not in numeric_columns(table)
    values = {(r.measure, r.month): r.value for r in indicators.indicator_values(spark.read.parquet(f"{sf0001}/indicator_feed.parquet")).collect()}
    measures = {m for m, _ in values}
    assert all(row[m] == values.get((m, row.month)) for row in rows for m in measures)


def test_repeated_months_are_an_error(spark):
    sales = spark.createDataFrame([(1, dt.date(2024, 1, 1))], "codigo long, month date")
    twice = spark.createDataFrame([("a", dt.date(2024, 1, 1), 1.0), ("a", dt.date(2024, 1, 1), 2.0)], "measure string, month date, value double")
    with pytest.raises(Exception, match="several values in one month: a"):
        indicators.with_indicators(sales, twice, ["a"]).collect()


@pytest.mark.parametrize(
    ("job", "outputs"),
    [
        (regional.regional_enrichment_job, ["enriched_sales"]),
        (features.feature_table_job, ["feature_table"]),
        (indicators.driver_report_job, ["driver_report"]),
        (cluster_forecast.cluster_forecast_job, ["product_clusters", "drivers", "product_forecast", "cluster_forecast"]),
    ],
)
def test_jobs_write_what_they_return(spark, sf0001, scratch_dir, job, outputs):
    returned = job(spark, sf0001, output_dir=scratch_dir)
    for name in outputs:
        path = f"{scratch_dir}/{name}"
        stored = spark.read.parquet(path) if len(outputs) == 1 else spark.read.option("header", True).csv(path)
        assert stored.count() > 0
    assert stored.count() == returned.count() and stored.columns == returned.columns
    assert job(spark, sf0001).count() == returned.count()
