"""Seasonal ARIMA (1,1,1)(1,1,1)_s with regressors, fitted by exact maximum likelihood.

The series and its regressors are differenced once and once seasonally. What the regressors leave follows a
stationary ARMA(1,1)(1,1)_s process, whose autocovariances give the joint density of all observations, the
first ones included. Regression coefficients and the variance follow from the four ARMA parameters by generalised least squares, so
only these four are searched. Forecasts are the expected values given the whole series.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: Points of the spectrum; autocovariances of processes within LARGEST are exact to about 1e-6.
GRID = 1 << 14
#: Largest absolute value of an ARMA parameter, which keeps the process stationary and invertible.
LARGEST = 0.99


def _difference(x: np.ndarray, season: int) -> np.ndarray:
    d1 = x[1:] - x[:-1]
    return d1[season:] - d1[:-season]


def autocovariances(params: np.ndarray, season: int, count: int) -> np.ndarray:
    """Autocovariances at lags 0..count-1 of the process with unit shocks and the parameters (ar, ma, seasonal ar, seasonal ma)."""
    ar, ma, seasonal_ar, seasonal_ma = params
    turn = 2 * np.pi * np.arange(GRID // 2 + 1) / GRID
    gain = lambda c, lag: 1 + c * c + 2 * c * np.cos(lag * turn)
    spectrum = gain(ma, 1) * gain(seasonal_ma, season) / (gain(-ar, 1) * gain(-seasonal_ar, season))
    return np.fft.irfft(spectrum)[:count]


def _covariance(gamma: np.ndarray, rows: int, columns: int, ahead: int = 0) -> np.ndarray:
    """Covariances between observations 0..columns-1 and rows that start ``ahead`` places later."""
    return gamma[np.abs(np.arange(rows)[:, None] + ahead - np.arange(columns))]


@dataclass
class ErrorFit:
    """ARMA parameters, regression coefficients and the mean log likelihood of a fit."""

    params: np.ndarray
    beta: np.ndarray
    likelihood: float


def _evaluate(params: np.ndarray, w: np.ndarray, x: np.ndarray, season: int) -> ErrorFit:
    n = len(w)
    root = np.linalg.cholesky(_covariance(autocovariances(params, season, n), n, n))
    white = np.linalg.solve(root, np.column_stack([w, x]))
    beta = np.linalg.lstsq(white[:, 1:], white[:, 0], rcond=None)[0] if x.shape[1] else np.zeros(0)
    variance = np.mean((white[:, 0] - white[:, 1:] @ beta) ** 2)
    return ErrorFit(params, beta, -0.5 * np.log(max(variance, 1e-300)) - np.mean(np.log(np.diag(root))))


def fit_errors(w: np.ndarray, x: np.ndarray, season: int = 12) -> ErrorFit:
    """Maximum likelihood fit of a differenced series on differenced regressors (one column each, possibly none)."""
    bounded = lambda free: LARGEST * np.tanh(free)
    free = _nelder_mead(lambda p: -_evaluate(bounded(p), w, x, season).likelihood, np.zeros(4))
    return _evaluate(bounded(free), w, x, season)


def _nelder_mead(f, x0: np.ndarray, iters: int = 400, step: float = 0.3) -> np.ndarray:
    dim = len(x0)
    simplex = [x0] + [x0 + step * np.eye(dim)[i] for i in range(dim)]
    values = [f(x) for x in simplex]
    for _ in range(iters):
        order = np.argsort(values)
        simplex = [simplex[i] for i in order]
        values = [values[i] for i in order]
        centroid = np.mean(simplex[:-1], axis=0)
        worst = simplex[-1]
        xr = centroid + (centroid - worst)
        fr = f(xr)
        if fr < values[0]:
            xe = centroid + 2.0 * (centroid - worst)
            fe = f(xe)
            simplex[-1], values[-1] = (xe, fe) if fe < fr else (xr, fr)
        elif fr < values[-2]:
            simplex[-1], values[-1] = xr, fr
        else:
            xc = centroid + 0.5 * (worst - centroid)
            fc = f(xc)
            if fc < values[-1]:
                simplex[-1], values[-1] = xc, fc
            else:
                best = simplex[0]
                simplex = [best] + [best + 0.5 * (s - best) for s in simplex[1:]]
                values = [values[0]] + [f(s) for s in simplex[1:]]
        if np.std(values) < 1e-9 * (1.0 + abs(values[0])):
            break
    return simplex[int(np.argmin(values))]


def sarimax_forecast(y: np.ndarray, exog: np.ndarray | None, future_exog: np.ndarray | None, steps: int,
                     season: int = 12):
    """Fit and forecast ``steps`` ahead. Returns (forecast array, status text).

    Falls back to a seasonal naive forecast (same month last year) when the
    series is too short to difference and fit.
    """
    y = np.asarray(y, dtype=float)
    n = len(y)
    if n < 2 * season + 4:
        if n >= season:
            base = [y[n - season + (h % season)] for h in range(steps)]
            return np.array(base, dtype=float), "seasonal_naive"
        return np.full(steps, y[-1] if n else np.nan), "last_value"
    regressed = exog is not None and exog.shape[1] > 0
    scale = np.std(_difference(y, season)) or 1.0
    w = _difference(y, season) / scale
    x = np.column_stack([_difference(c, season) for c in np.vstack([exog, future_exog]).T]) if regressed else np.zeros((len(w) + steps, 0))
    size = np.where(x.std(axis=0) > 0, x.std(axis=0), 1.0)
    x = x / size
    fit = fit_errors(w, x[: len(w)], season)
    gamma = autocovariances(fit.params, season, len(w) + steps)
    left = np.linalg.solve(_covariance(gamma, len(w), len(w)), w - x[: len(w)] @ fit.beta)
    ahead = (_covariance(gamma, steps, len(w), len(w)) @ left + x[len(w) :] @ fit.beta) * scale
    hist = list(y)
    for change in ahead:
        hist.append(change + hist[-1] + hist[-season] - hist[-season - 1])
    return np.array(hist[n:]), "ok" if regressed else "ok_no_regressors"
