"""Physical plans: lookups are broadcast, scans are pruned, no row-at-a-time Python."""

from __future__ import annotations

from messis.plans import indicators, regional, sales, series


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_enrichment_broadcasts_lookups_and_uses_no_python_rows(spark, sf001):
    plan = _plan(regional.regional_enrichment(spark, sf001))
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan


def test_indicator_correlation_stays_in_the_jvm(spark, sf001):
    plan = _plan(indicators.indicator_lag_correlation(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_invoice_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(sales.top_products_monthly(spark, sf001))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "invoice_lines" in line][0]
    assert "xprod" not in scan and "vuncom" not in scan and "xfantemit" not in scan


def test_series_kernels_run_batched(spark, sf001):
    plan = _plan(series.stl_decompose(spark, sf001))
    assert "MapInPandas" in plan
    assert "BatchEvalPython" not in plan
