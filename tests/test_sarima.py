"""Seasonal ARIMA: exact likelihood, recovered parameters and forecasts on simulated series."""

from __future__ import annotations

import numpy as np

from messis.functions.sarima import _nelder_mead, autocovariances, fit_errors, sarimax_forecast

TRUE = np.array([0.5, 0.3, 0.6, -0.5])


def simulate(rng, n: int, params=TRUE, season: int = 12) -> np.ndarray:
    """The process by its recursion, after a long run-in."""
    ar, ma, sar, sma = params
    e, u = rng.normal(size=n + 600), np.zeros(n + 600)
    for t in range(season + 1, len(u)):
        u[t] = ar * u[t - 1] + sar * u[t - season] - ar * sar * u[t - season - 1] + e[t] + ma * e[t - 1] + sma * e[t - season] + ma * sma * e[t - season - 1]
    return u[600:]


def squares(params: np.ndarray, u: np.ndarray, season: int = 12) -> float:
    """Sum of squared shocks when everything before the series is taken as 0."""
    ar, ma, sar, sma = params
    past = lambda x, t, lag: x[t - lag] if t >= lag else 0.0
    e = np.zeros(len(u))
    for t in range(len(u)):
        e[t] = u[t] - ar * past(u, t, 1) - sar * past(u, t, season) + ar * sar * past(u, t, season + 1)
        e[t] -= ma * past(e, t, 1) + sma * past(e, t, season) + ma * sma * past(e, t, season + 1)
    return float(e @ e)


def test_autocovariances_of_known_processes():
    np.testing.assert_allclose(autocovariances(np.array([0.8, 0, 0, 0]), 12, 5), 0.8 ** np.arange(5) / (1 - 0.64), atol=1e-9)
    seasonal = autocovariances(np.array([0, 0.5, 0, 0.4]), 12, 14)
    want = np.zeros(14)
    want[[0, 1, 11, 12, 13]] = 1.25 * 1.16, 0.5 * 1.16, 0.4 * 0.5, 0.4 * 1.25, 0.4 * 0.5
    np.testing.assert_allclose(seasonal, want, atol=1e-9)


def test_parameters_come_closer_than_by_conditional_squares():
    rng = np.random.default_rng(12)
    exact, conditional = [], []
    for _ in range(12):
        u = simulate(rng, 67)
        exact.append(fit_errors(u, np.zeros((67, 0))).params - TRUE)
        conditional.append(np.tanh(_nelder_mead(lambda p, u=u: squares(np.tanh(p), u), np.zeros(4))) - TRUE)
    assert np.mean(np.square(exact)) < 0.9 * np.mean(np.square(conditional))


def test_regression_coefficient_and_forecast():
    rng = np.random.default_rng(5)
    x = np.cumsum(rng.normal(size=103))
    u = simulate(rng, 103 - 13)
    fit = fit_errors(u + 3.0 * (x[13:] - x[:-13]), (x[13:] - x[:-13])[:, None])
    assert abs(fit.beta[0] - 3.0) < 0.3
    months = np.arange(103)
    y = 50 + 0.5 * months + 10 * np.sin(months * np.pi / 6) + 3.0 * x + 0.1 * rng.normal(size=103)
    made, status = sarimax_forecast(y[:100], x[:100, None], x[100:, None], 3)
    assert status == "ok" and np.abs(made - y[100:]).max() < 1.0
