"""Upper-tail probabilities of the F, chi-square and studentized range laws.

Spark has no such functions, so these small NumPy/``math`` kernels run inside Arrow-batched pandas
functions. The chi-square tail is a finite sum, since degrees of freedom are whole numbers here. The F and
studentized range tails are Gauss-Legendre quadratures of integrals given beside them.
"""

from __future__ import annotations

import math

import numpy as np

_GL_Z, _GL_ZW = np.polynomial.legendre.leggauss(32)


def _composite_nodes(edges: np.ndarray):
    half = (edges[1:] - edges[:-1]) / 2.0
    mid = (edges[1:] + edges[:-1]) / 2.0
    nodes = (mid[:, None] + half[:, None] * _GL_Z[None, :]).ravel()
    weights = (half[:, None] * _GL_ZW[None, :]).ravel()
    return nodes, weights


def f_sf(f: float, d1: float, d2: float) -> float | None:
    """P(F > f) for the F(d1, d2) law.

    With a = d1/2, b = d2/2 and y = d2 / (d2 + d1 f) the tail is the integral of v^(b-1) (1-v)^(a-1) / B(a, b) over
    [0, y]. Putting v = y exp(-r^2 / b) leaves y^b / (b B(a, b)) times the integral of
    2 r exp(-r^2) (1 - y exp(-r^2 / b))^(a-1) over r > 0, which is smooth and keeps small tails exact.
    """
    if f is None or d1 is None or d2 is None:
        return None
    if not (math.isfinite(f) and d1 > 0 and d2 > 0):
        return None
    if f <= 0:
        return 1.0
    a, b = d1 / 2.0, d2 / 2.0
    log_y = -math.log1p(d1 * f / d2)
    r, weights = _composite_nodes(np.append(0.0, np.geomspace(1e-6, 9.0 + math.sqrt(a), 24)))
    inner = 2.0 * r * np.exp(-r * r + (a - 1.0) * np.log(-np.expm1(log_y - r * r / b)))
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return min(1.0, math.exp(b * log_y - math.log(b) - log_beta) * float(weights @ inner))


def chi2_sf(x: float, df: int) -> float | None:
    """P(X > x) for the chi-square law with a whole number ``df`` of degrees of freedom.

    Integration by parts takes two degrees off at a time, down to exp(-x/2) for 2 or erfc(sqrt(x/2)) for 1.
    """
    if x is None or df is None or not math.isfinite(x) or df <= 0:
        return None
    if x <= 0:
        return 1.0
    half = x / 2.0
    tail = math.exp(-half) if df % 2 == 0 else math.erfc(math.sqrt(half))
    for k in range(2 - int(df) % 2, int(df), 2):
        tail += math.exp(k / 2.0 * math.log(half) - half - math.lgamma(k / 2.0 + 1.0))
    return min(1.0, tail)


# --- studentized range -----------------------------------------------------

_erfc = np.vectorize(math.erfc, otypes=[float])


def _norm_cdf(z: np.ndarray) -> np.ndarray:
    return 0.5 * _erfc(-z / math.sqrt(2.0))


_Z_NODES, _Z_WEIGHTS = _composite_nodes(np.linspace(-8.5, 8.5, 9))
_PHI_Z = np.exp(-0.5 * _Z_NODES**2) / math.sqrt(2.0 * math.pi)
_CDF_Z = _norm_cdf(_Z_NODES)


def _range_cdf_normal(w: np.ndarray, k: int) -> np.ndarray:
    """P(range of k standard normals <= w), for each w."""
    w = np.atleast_1d(np.asarray(w, dtype=float))
    diff = _CDF_Z[None, :] - _norm_cdf(_Z_NODES[None, :] - w[:, None])
    diff = np.clip(diff, 0.0, 1.0)
    vals = k * (_PHI_Z[None, :] * diff ** (k - 1)) @ _Z_WEIGHTS
    return np.clip(np.where(w <= 0, 0.0, vals), 0.0, 1.0)


def ptukey(q: float, k: int, df: float) -> float:
    """CDF of the studentized range for k groups and ``df`` error degrees of freedom."""
    if q <= 0:
        return 0.0
    if not math.isfinite(df) or df > 50000:
        return float(_range_cdf_normal(np.array([q]), k)[0])
    # s = sqrt(chi2_df / df): integrate the range CDF at q*s against its density
    sd = 1.0 / math.sqrt(2.0 * df)
    lo = max(1e-12, 1.0 - 14.0 * sd) if df > 30 else 1e-12
    hi = 1.0 + 14.0 * sd if df > 30 else math.sqrt((df + 40.0 * math.sqrt(df) + 120.0) / df)
    s, ws = _composite_nodes(np.linspace(lo, hi, 13))
    logdens = (
        (df / 2.0) * math.log(df)
        - math.lgamma(df / 2.0)
        - (df / 2.0 - 1.0) * math.log(2.0)
        + (df - 1.0) * np.log(s)
        - df * s * s / 2.0
    )
    dens = np.exp(logdens)
    return float(np.clip(np.sum(ws * dens * _range_cdf_normal(q * s, k)), 0.0, 1.0))


def tukey_sf(q: float, k: int, df: float) -> float | None:
    """Upper tail P(Q > q) of the studentized range."""
    if q is None or not math.isfinite(q) or k < 2 or df is None or df <= 0:
        return None
    return float(min(1.0, max(0.0, 1.0 - ptukey(abs(q), k, df))))


def qtukey(p: float, k: int, df: float) -> float | None:
    """Quantile of the studentized range: the q with ptukey(q) = p, by bisection."""
    if k < 2 or df is None or df <= 0:
        return None
    lo, hi = 0.0, 1.0
    while ptukey(hi, k, df) < p:
        hi *= 2.0
        if hi > 1e4:
            return None
    for _ in range(48):
        mid = (lo + hi) / 2.0
        if ptukey(mid, k, df) < p:
            lo = mid
        else:
            hi = mid
    return (lo + hi) / 2.0
