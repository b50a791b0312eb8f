"""Least-squares kernels for per-series statistics (PACF, Granger, VAR, RFE).

Each function works on plain NumPy arrays of one or many equal-length series and
returns NaN where a fit has no unique solution; the Spark operators turn NaN
into SQL NULL.
"""

from __future__ import annotations

import math

import numpy as np

from messis.functions.distributions import chi2_sf, f_sf


def lstsq_full_rank(x: np.ndarray, y: np.ndarray):
    """Least squares of y on x for stacked systems, with a rank check.

    x: (B, m, p), y: (B, m). Returns (coef (B, p), ssr (B,), full_rank (B,)).
    """
    u, s, vt = np.linalg.svd(x, full_matrices=False)
    smax = s[:, :1]
    tol = max(x.shape[1], x.shape[2]) * np.finfo(float).eps * smax
    rank_ok = (s > tol).all(axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        sinv = np.where(s > tol, 1.0 / s, 0.0)
    uty = np.einsum("bmp,bm->bp", u, y)
    coef = np.einsum("bpq,bq->bp", np.transpose(vt, (0, 2, 1)), sinv * uty)
    resid = y - np.einsum("bmp,bp->bm", x, coef)
    return coef, (resid**2).sum(axis=1), rank_ok


def pacf_ols_batch(x: np.ndarray, max_lag: int = 20) -> np.ndarray:
    """PACF by successive autoregressions with an intercept.

    x: (B, n). For k = 1..K, K = min(max_lag, n // 2 - 1), fit x_t on 1 and
    x_{t-1..t-k} over t = k+1..n; the PACF at k is the coefficient of x_{t-k}.
    Returns (B, K).
    """
    bsz, n = x.shape
    kmax = min(max_lag, n // 2 - 1)
    out = np.full((bsz, max(kmax, 0)), np.nan)
    for k in range(1, kmax + 1):
        target = x[:, k:]
        cols = [np.ones_like(target)] + [x[:, k - j : n - j] for j in range(1, k + 1)]
        design = np.stack(cols, axis=2)
        coef, _, ok = lstsq_full_rank(design, target)
        out[:, k - 1] = np.where(ok, coef[:, k], np.nan)
    return out


def pacf_yule_walker_batch(x: np.ndarray, max_lag: int = 20) -> np.ndarray:
    """PACF from the Yule-Walker equations with autocovariances divided by n - j.

    Returns (B, K), K = min(max_lag, n // 2 - 1); NaN for constant series or a
    singular system.
    """
    bsz, n = x.shape
    kmax = min(max_lag, n // 2 - 1)
    out = np.full((bsz, max(kmax, 0)), np.nan)
    if kmax < 1:
        return out
    xc = x - x.mean(axis=1, keepdims=True)
    gamma = np.stack([(xc[:, : n - j] * xc[:, j:]).sum(1) / (n - j) for j in range(kmax + 1)], axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        rho = gamma / gamma[:, :1]
    for k in range(1, kmax + 1):
        idx = np.abs(np.arange(k)[:, None] - np.arange(k)[None, :])
        mat = rho[:, idx]
        rhs = rho[:, 1 : k + 1]
        for b in range(bsz):
            if not np.all(np.isfinite(mat[b])):
                continue
            try:
                cond = np.linalg.cond(mat[b])
                if not np.isfinite(cond) or cond > 1e13:
                    continue
                out[b, k - 1] = np.linalg.solve(mat[b], rhs[b])[-1]
            except np.linalg.LinAlgError:
                continue
    return out


def _lag_block(v: np.ndarray, lag: int, start: int) -> list[np.ndarray]:
    n = v.shape[0]
    return [v[start - j : n - j] for j in range(1, lag + 1)]


def granger_one(y: np.ndarray, x: np.ndarray, lags) -> list[dict]:
    """Granger tests of x on y at each lag (SSR F and chi-square forms).

    Rows t = L+1..n; the restricted model regresses y_t on an intercept and
    y_{t-1..t-L}, the unrestricted one adds x_{t-1..t-L}.
    """
    n = y.shape[0]
    rows = []
    for lag in lags:
        m = n - lag
        df = m - 2 * lag - 1
        res = {"lag": lag, "n": n, "f_stat": None, "p_f": None, "chi2": None, "p_chi2": None}
        if m <= 0 or df <= 0:
            rows.append(res)
            continue
        target = y[lag:]
        ones = np.ones(m)
        xr = np.column_stack([ones] + _lag_block(y, lag, lag))
        xu = np.column_stack([xr] + _lag_block(x, lag, lag))
        _, ssr_r, ok_r = lstsq_full_rank(xr[None], target[None])
        _, ssr_u, ok_u = lstsq_full_rank(xu[None], target[None])
        ssr_r, ssr_u = float(ssr_r[0]), float(ssr_u[0])
        scale = float(np.sum((target - target.mean()) ** 2)) + float(np.sum(target**2))
        if not (ok_r[0] and ok_u[0]) or ssr_u <= 1e-14 * max(scale, 1e-300):
            rows.append(res)
            continue
        g = (ssr_r - ssr_u) / ssr_u
        f_stat = g * df / lag
        chi2 = m * g
        res.update(f_stat=f_stat, p_f=f_sf(f_stat, lag, df), chi2=chi2, p_chi2=chi2_sf(chi2, lag))
        rows.append(res)
    return rows


def var_order_one(y: np.ndarray, x: np.ndarray, max_order: int = 6) -> list[dict]:
    """Information criteria of bivariate VARs of order 0..max_order on common rows."""
    data = np.column_stack([y, x])
    n, k = data.shape
    t_rows = n - max_order
    rows = []
    for p in range(max_order + 1):
        q = p * k * k + k
        d = k * p + 1
        res = {"order": p, "aic": None, "bic": None, "hqic": None, "fpe": None}
        if t_rows <= d or t_rows <= 0:
            rows.append(res)
            continue
        target = data[max_order:]
        cols = [np.ones(t_rows)]
        for j in range(1, p + 1):
            cols.append(data[max_order - j : n - j])
        design = np.column_stack(cols)
        coef, *_ = np.linalg.lstsq(design, target, rcond=None)
        resid = target - design @ coef
        sigma = resid.T @ resid / t_rows
        det = float(np.linalg.det(sigma))
        if not det > 0:
            rows.append(res)
            continue
        ld = math.log(det)
        res.update(
            aic=ld + 2.0 * q / t_rows,
            bic=ld + q * math.log(t_rows) / t_rows,
            hqic=ld + 2.0 * q * math.log(math.log(t_rows)) / t_rows if t_rows > 1 else None,
            fpe=((t_rows + d) / (t_rows - d)) ** k * det,
        )
        rows.append(res)
    return rows


def rfe_ranking(features: np.ndarray, names: list[str], target: np.ndarray, keep: int = 10) -> dict[str, int]:
    """Backward elimination by smallest |coefficient| of a minimum-norm fit.

    Returns each feature's rank: 1 for the ``keep`` survivors, 2 for the last
    one dropped, 3 for the one before, and so on. Ties go to the smaller name.
    """
    active = list(range(len(names)))
    dropped: list[int] = []
    while len(active) > keep:
        design = np.column_stack([np.ones(len(target))] + [features[:, i] for i in active])
        coef = np.linalg.pinv(design) @ target
        mags = np.abs(coef[1:])
        order = sorted(range(len(active)), key=lambda i: (mags[i], names[active[i]]))
        victim = active.pop(order[0])
        dropped.append(victim)
    ranks = {names[i]: 1 for i in active}
    for pos, i in enumerate(reversed(dropped)):
        ranks[names[i]] = pos + 2
    return ranks
