"""Numerical kernels against closed forms, published values and independent fits."""

from __future__ import annotations

import math

import numpy as np
import pytest

from messis.functions.distributions import chi2_sf, f_sf, qtukey, tukey_sf
from messis.functions.regression import granger_one, pacf_ols_batch, pacf_yule_walker_batch, rfe_ranking, var_order_one
from messis.functions.sarima import sarimax_forecast


def test_tails_match_closed_forms():
    # chi-square with 2 degrees of freedom: exp(-x/2)
    assert chi2_sf(3.0, 2) == pytest.approx(math.exp(-1.5), rel=1e-12)
    # F(1, d) tail equals the two-sided t tail; F(2, 10) at 3 from the Beta closed form
    d = 10.0
    assert f_sf(3.0, 2, d) == pytest.approx((1 + 2 * 3.0 / d) ** (-d / 2), rel=1e-10)
    assert chi2_sf(3.841458820694124, 1) == pytest.approx(0.05, abs=1e-9)


def test_studentized_range_table_values():
    assert qtukey(0.95, 3, 10) == pytest.approx(3.877, abs=2e-3)
    assert qtukey(0.95, 2, 5) == pytest.approx(3.635, abs=2e-3)
    assert tukey_sf(qtukey(0.95, 4, 20), 4, 20) == pytest.approx(0.05, abs=1e-6)


def test_two_group_tukey_equals_t_test():
    # with two groups q = sqrt(2) |t| and the Tukey p equals the two-sided t-test p
    t, df = 2.2, 14
    p_t = f_sf(t * t, 1, df)
    assert tukey_sf(math.sqrt(2) * t, 2, df) == pytest.approx(p_t, abs=1e-6)


def test_pacf_ols_matches_lstsq_and_ar1_cuts_off():
    rng = np.random.default_rng(42)
    n = 2000
    x = np.zeros(n)
    for i in range(1, n):
        x[i] = 0.8 * x[i - 1] + rng.normal()
    ols = pacf_ols_batch(x[None, :], 5)[0]
    for k in range(1, 6):
        design = np.column_stack([np.ones(n - k)] + [x[k - j : n - j] for j in range(1, k + 1)])
        coef = np.linalg.lstsq(design, x[k:], rcond=None)[0]
        assert ols[k - 1] == pytest.approx(coef[k], abs=1e-8)
    assert ols[0] == pytest.approx(0.8, abs=0.05)
    # beyond lag 1 the PACF of an AR(1) stays within the sampling band
    assert np.all(np.abs(ols[1:]) < 3 / math.sqrt(n))
    yw = pacf_yule_walker_batch(x[None, :], 5)[0]
    assert yw[0] == pytest.approx(0.8, abs=0.05)


def test_constant_series_gives_no_pacf():
    assert np.all(np.isnan(pacf_ols_batch(np.ones((1, 40)), 5)))
    assert np.all(np.isnan(pacf_yule_walker_batch(np.ones((1, 40)), 5)))


def test_granger_finds_planted_lead():
    rng = np.random.default_rng(42)
    x = rng.normal(size=120)
    y = np.zeros(120)
    y[3:] = 0.8 * x[:-3] + 0.3 * rng.normal(size=117)
    z = rng.normal(size=120)
    res_x = {r["lag"]: r for r in granger_one(y, x, range(1, 7))}
    res_z = {r["lag"]: r for r in granger_one(y, z, range(1, 7))}
    assert res_x[3]["p_chi2"] < 1e-10
    assert min(r["p_f"] for r in res_z.values()) > 0.001


def test_granger_lag_one_matches_partial_correlation_form():
    rng = np.random.default_rng(7)
    x = rng.normal(size=60)
    y = np.concatenate([[0.0], 0.5 * x[:-1]]) + rng.normal(size=60)
    res = granger_one(y, x, [1])[0]
    t = y[1:]
    xr = np.column_stack([np.ones(59), y[:-1]])
    xu = np.column_stack([xr, x[:-1]])
    ssr_r = np.sum((t - xr @ np.linalg.lstsq(xr, t, rcond=None)[0]) ** 2)
    ssr_u = np.sum((t - xu @ np.linalg.lstsq(xu, t, rcond=None)[0]) ** 2)
    f = (ssr_r - ssr_u) / (ssr_u / (59 - 3))
    assert res["f_stat"] == pytest.approx(f, rel=1e-9)


def test_var_bic_picks_order_two():
    rng = np.random.default_rng(42)
    n = 400
    data = np.zeros((n, 2))
    a1 = np.array([[0.5, 0.1], [0.0, 0.4]])
    a2 = np.array([[-0.3, 0.0], [0.2, -0.3]])
    for t in range(2, n):
        data[t] = a1 @ data[t - 1] + a2 @ data[t - 2] + rng.normal(size=2)
    rows = var_order_one(data[:, 0], data[:, 1], 6)
    best = min(rows, key=lambda r: r["bic"])
    assert best["order"] == 2


def test_rfe_keeps_informative_feature():
    rng = np.random.default_rng(42)
    x = rng.normal(size=(80, 12))
    y = 5 * x[:, 3] + 0.01 * rng.normal(size=80)
    ranks = rfe_ranking(x, [f"f{i:02d}" for i in range(12)], y, keep=1)
    assert ranks["f03"] == 1
    assert sorted(ranks.values()) == list(range(1, 13))


def test_sarimax_tracks_seasonal_series_and_short_series_fall_back():
    t = np.arange(60)
    y = 100 + 10 * np.sin(2 * np.pi * t / 12)
    fc, status = sarimax_forecast(y, None, None, 3)
    truth = 100 + 10 * np.sin(2 * np.pi * np.arange(60, 63) / 12)
    assert np.allclose(fc, truth, atol=1.0)
    assert status == "ok_no_regressors"
    fc, status = sarimax_forecast(y[:20], None, None, 3)
    assert status == "seasonal_naive" and np.allclose(fc, y[8:11])
