"""Patterns and lag tables recomputed from their definitions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from messis.functions.distributions import chi2_sf, f_sf
from messis.operators.correlation import cross_correlation
from messis.operators.timeseries import acf_pattern, temporal_features


def test_significant_lags_start_at_one(spark):
    rng = np.random.default_rng(4)
    series = {i: rng.normal(size=60) + (i % 3) * np.sin(np.arange(60) / 2) for i in range(20)}
    rows = [(i, [float(v) for v in y]) for i, y in series.items()]
    found = {r.codigo: r for r in acf_pattern(spark.createDataFrame(rows, "codigo int, y array<double>"), "codigo").collect()}
    for i, y in series.items():
        c = y - y.mean()
        r = [float(c[: 60 - k] @ c[k:] / (c @ c)) for k in range(25)]
        bands = [1.959964 * math.sqrt((1 + 2 * sum(x * x for x in r[1:k])) / 60) for k in range(1, 25)]
        assert found[i].significant == sum(abs(x) > b for x, b in zip(r[1:], bands, strict=True))
    assert any(r.pattern == "noise" for r in found.values())


def test_short_series_have_features(spark):
    rows = [(1, [float(v) for v in range(10)]), (2, [1.0, 2.0])]
    found = temporal_features(spark.createDataFrame(rows, "codigo int, y array<double>"), "codigo", 24).collect()
    assert {(r.codigo, r.acf12) for r in found} == {(1, 0.0), (2, 0.0)}


def test_cross_correlation_has_one_row_per_measure_and_lag(spark):
    target = spark.createDataFrame([(m, float(m % 5)) for m in range(30)], "month int, demand double")
    drivers = spark.createDataFrame([(m, name, float((m * n) % 7)) for n, name in ((2, "a"), (3, "b")) for m in range(30)], "month int, measure string, value double")
    found = [(r.measure, r.lag) for r in cross_correlation(target, drivers).collect()]
    assert sorted(found) == [(name, lag) for name in "ab" for lag in range(13)]


@pytest.mark.parametrize("x", [1e-6, 0.3, 2.0, 9.0, 60.0])
def test_tails_match_closed_forms(x):
    assert chi2_sf(x, 4) == pytest.approx(math.exp(-x / 2) * (1 + x / 2), rel=1e-12)
    assert f_sf(x, 1, 1) == pytest.approx(1 - 2 / math.pi * math.atan(math.sqrt(x)), rel=1e-7)
    assert f_sf(x, 1, 2) == pytest.approx(1 - math.sqrt(x / (2 + x)), rel=1e-7)
    assert f_sf(x, 4, 2) == pytest.approx(1 - (2 * x / (1 + 2 * x)) ** 2, rel=1e-10)
    assert f_sf(x, 3, 10**9) == pytest.approx(chi2_sf(3 * x, 3), rel=1e-5)
