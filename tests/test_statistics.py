"""Profiles, correlations and decompositions against pandas and against series with known answers."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from messis.functions.dates import format_day_first
from messis.functions.regression import pacf_yule_walker_batch
from messis.functions.text import significance_label
from messis.operators import causality, correlation, profile, timeseries
from messis.plans.features import inverse_frequency_weights

MONTHS = [dt.date(2020 + i // 12, i % 12 + 1, 1) for i in range(60)]


def test_labels_and_dates(spark):
    row = spark.range(1).select(
        format_day_first(F.lit(dt.date(2024, 3, 9))).alias("day"), *[significance_label(F.lit(p)).alias(f"p{i}") for i, p in enumerate((0.009, 0.01, 0.05, 0.1))]
    ).first()
    assert tuple(row) == ("09/03/2024", "***", "**", "*", "")


def test_table_profile_counts_nulls_and_values(spark):
    table = spark.createDataFrame([(1, "b"), (1, None), (3, "a"), (None, "")], "n int, `odd name` string")
    got = {r.column_name: tuple(r)[1:] for r in profile.table_profile(table).collect()}
    assert got == {"n": ("int", 4, 1, 2, "1", "3"), "odd name": ("string", 4, 1, 3, "", "b")}


def test_density_is_a_sum_of_kernels(spark):
    x = np.random.default_rng(1).gamma(2, 3, 300).round(1)
    rows = profile.density_curve(spark.createDataFrame([(float(v),) for v in x], "v double"), "v", 50).orderBy("point").collect()
    h = x.std(ddof=1) * len(x) ** -0.2
    want = [np.exp(-(((r.x - x) / h) ** 2) / 2).sum() / (len(x) * h * math.sqrt(2 * math.pi)) for r in rows]
    np.testing.assert_allclose([r.density for r in rows], want, rtol=1e-9)
    assert rows[0].x == pytest.approx(x.min() - 3 * h) and rows[-1].x == pytest.approx(x.max() + 3 * h)
    assert profile.density_curve(spark.createDataFrame([(2.0,), (2.0,)], "v double"), "v").count() == 0


def test_lag_matrix_counts_positions(spark):
    rows = [(v, m, None if i == 2 else float(10 * k + i)) for k, v in enumerate("ab") for i, m in enumerate(MONTHS[:7])]
    got = {(r.variable, r.month, r.lag): r.value for r in causality.lag_matrix(spark.createDataFrame(rows, "variable string, month date, value double")).collect()}
    assert len(got) == 2 * 3 * 4
    assert all(got["b", MONTHS[i], lag] == (None if i - lag == 2 else 10.0 + i - lag) for i in (4, 5, 6) for lag in range(1, 5))


def test_weights_are_inverse_to_frequency(spark):
    got = inverse_frequency_weights(spark.createDataFrame([("a",)] * 3 + [("b",)], "cod string"), "cod")
    assert {r.cod: r.sample_weight for r in got.collect()} == pytest.approx({"a": 4 / 3, "b": 4.0})


@pytest.fixture(scope="module")
def drivers() -> pd.DataFrame:
    """Made-up monthly values with gaps and ties."""
    rng = np.random.default_rng(6)
    frame = pd.DataFrame({name: rng.integers(0, 12, 60).astype(float) for name in ("demand", "p", "q")}, index=MONTHS)
    frame.loc[MONTHS[5:9], "p"] = np.nan
    frame["flat"] = 0.1
    return frame


def test_correlations_match_pandas(spark, drivers):
    long = [(n, m, None if np.isnan(v) else float(v)) for n in ("p", "q", "flat") for m, v in drivers[n].items()]
    table = spark.createDataFrame(long, "measure string, month date, value double")
    demand = spark.createDataFrame([(m, float(v)) for m, v in drivers.demand.items()], "month date, demand double")
    ranking = {r.measure: r for r in correlation.correlation_ranking(demand, table, threshold=0.05).collect()}
    wants = {n: drivers.demand.corr(drivers[n]) for n in ("p", "q")}
    assert {n: ranking[n].r for n in wants} == pytest.approx(wants)
    assert ranking["p"].n == 56 and ranking["flat"].rank == 3 and not ranking["flat"].selected
    assert min(wants, key=lambda n: -abs(wants[n])) == next(n for n, r in ranking.items() if r.rank == 1)
    wide = spark.createDataFrame([tuple(None if np.isnan(v) else float(v) for v in row) for row in drivers[["demand", "p", "q"]].to_numpy()], "demand double, p double, q double")
    for r in correlation.spearman_matrix(wide).collect():
        pair = drivers[[r.var1, r.var2]].dropna().rank()
        assert r.n == len(pair) and r.rho == pytest.approx(np.corrcoef(pair.T)[0, 1])


def test_cross_correlation_values(spark, drivers):
    table = spark.createDataFrame([("q", m, float(v)) for m, v in drivers.q.items()], "measure string, month date, value double")
    demand = spark.createDataFrame([(m, float(v)) for m, v in drivers.demand.items()], "month date, demand double")
    x, y = drivers.q - drivers.q.mean(), drivers.demand - drivers.demand.mean()
    for r in correlation.cross_correlation(demand, table).collect():
        n = 60 - r.lag
        assert r.ccf == pytest.approx((y.to_numpy()[r.lag :] * x.to_numpy()[:n]).sum() / (n * x.std(ddof=0) * y.std(ddof=0)))


def test_partial_autocorrelation_of_an_autoregression():
    """A long made-up series that depends on its last value only has one partial autocorrelation."""
    rng = np.random.default_rng(9)
    y = np.zeros(5000)
    for t in range(1, len(y)):
        y[t] = 0.7 * y[t - 1] + rng.normal()
    found = pacf_yule_walker_batch(y[None], 5)[0]
    assert found[0] == pytest.approx(0.7, abs=0.03) and np.abs(found[1:]).max() < 0.05


def test_decomposition_finds_trend_season_and_outlier(spark):
    """A line plus a fixed yearly pattern comes apart into just these, with an outlier left in the remainder."""
    t = np.arange(60)
    season = np.tile(np.r_[np.arange(6), -np.arange(6)] - 0.0, 5)
    y = 20 + 0.5 * t + season
    y[30] += 40
    table = spark.createDataFrame([(1, y.tolist()), (2, season.tolist())], "codigo int, y array<double>")
    parts = timeseries.stl_decompose(table.where("codigo = 1"), "codigo", MONTHS).orderBy("month").toPandas()
    np.testing.assert_allclose(parts.trend + parts.seasonal + parts.resid, y)
    np.testing.assert_allclose(parts.seasonal, season - season.mean(), atol=0.3)
    assert parts.resid.abs().idxmax() == 30 and parts.resid[30] == pytest.approx(40, abs=1)
    strength = {r.codigo: r for r in timeseries.seasonal_strength(table, "codigo").collect()}
    assert strength[2].strength_a > 0.99 and strength[2].strength_b > 0.99 and strength[1].strength_b < 0.6
