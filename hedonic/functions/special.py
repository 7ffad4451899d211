"""Distribution tails for test statistics.

These run on a handful of numbers per fitted model or test, never on data rows.
The F tail is integrated numerically on a logarithmic scale and divided by the
integral of the whole density, so no gamma functions of huge arguments cancel:
tail probabilities hold their relative precision at any number of rows. Student's
t follows from it, as its square has an F distribution.
"""

from __future__ import annotations

import math

import numpy as np

_NODES, _WEIGHTS = np.polynomial.legendre.leggauss(24)


def _log_rise(share: float, rest: float, v: np.ndarray) -> np.ndarray:
    """log(rest + share * exp(v)) for v >= 0, where share + rest = 1."""
    near = np.log1p(share * np.expm1(np.minimum(v, 30.0)))
    far = v + math.log(share) + np.log1p(rest / share * np.exp(-np.maximum(v, 30.0)))
    return np.where(v < 30.0, near, far)


def _log_drop(share: float, rest: float, v: np.ndarray) -> np.ndarray:
    """log(share + rest * exp(-v)) for v >= 0; the first form keeps small changes, the second small results."""
    if rest <= 0.5 or v[-1] < 1.0:
        return np.log1p(rest * np.expm1(-v))
    return np.log(share + rest * np.exp(-v))


def _beyond(start: float, d1: float, d2: float) -> float:
    """Integral from ``start`` >= 0 on of the density of log F, relative to its peak at 0.

    The density falls from 0 on, at least exponentially, so panels are added
    until one no longer counts. Their width follows the density's own scale.
    """
    share, rest = d1 / (d1 + d2), d2 / (d1 + d2)

    def density(v: np.ndarray) -> np.ndarray:
        return np.exp(-0.5 * (d2 * _log_rise(share, rest, v) + d1 * _log_drop(share, rest, v)))

    odds = d1 / d2 * math.exp(min(start, 700.0))
    fall = 0.5 * abs(d2 * odds - d1) / (1.0 + odds)
    width = min(1.0, math.sqrt(2.0 / d1 + 2.0 / d2), 1.0 / fall if fall else 1.0)
    total, left = 0.0, start
    while True:
        panel = 0.5 * width * float(_WEIGHTS @ density(left + 0.5 * width * (_NODES + 1.0)))
        total += panel
        left += width
        if panel <= 1e-17 * total:
            return total


def f_upper_tail(f: float | None, d1: float, d2: float) -> float | None:
    """P(F > f) for an F(d1, d2) variable."""
    if f is None or d1 <= 0 or d2 <= 0 or math.isnan(f):
        return None
    if math.isinf(f):
        return 0.0
    if f <= 0:
        return 1.0
    above, below = _beyond(0.0, d1, d2), _beyond(0.0, d2, d1)
    if f >= 1:
        return _beyond(math.log(f), d1, d2) / (above + below)
    return 1.0 - _beyond(-math.log(f), d2, d1) / (above + below)


def t_two_sided_p(t: float | None, df: float | None) -> float | None:
    """Two-sided p-value of Student's t, whose square is an F(1, df) variable."""
    if t is None or df is None or df <= 0 or math.isnan(t):
        return None
    return f_upper_tail(t * t, 1.0, df)


def t_quantile(q: float, df: float) -> float | None:
    """The q quantile (q > 0.5) of Student's t with df degrees of freedom.

    Found by bisection on the two-sided tail, which is monotone in |t|.
    """
    if df is None or df <= 0:
        return None
    target = 2.0 * (1.0 - q)
    lo, hi = 0.0, 1.0
    while t_two_sided_p(hi, df) > target:
        hi *= 2.0
        if hi > 1e12:
            return float("inf")
    for _ in range(200):
        mid = 0.5 * (lo + hi)
        if t_two_sided_p(mid, df) > target:
            lo = mid
        else:
            hi = mid
        if hi - lo <= 1e-15 * max(1.0, hi):
            break
    return 0.5 * (lo + hi)


def chi2_2df_survival(stat: float | None) -> float | None:
    """Upper tail of a chi-squared variable with 2 degrees of freedom."""
    if stat is None or math.isnan(stat):
        return None
    return math.exp(-stat / 2.0)


def skew_z(skew: float, n: int) -> float | None:
    """Normal score of the sample skewness (D'Agostino 1970): a Johnson curve with the
    variance and kurtosis that the skewness of a normal sample of this size has."""
    if n < 8:
        return None
    variance = 6.0 * (n - 2) / ((n + 1) * (n + 3))
    tails = 3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2) * (n + 5) * (n + 7) * (n + 9))
    spread = math.sqrt(2.0 * tails - 2.0) - 2.0
    return math.asinh(skew * math.sqrt(spread / (2.0 * variance))) / math.sqrt(0.5 * math.log1p(spread))


def kurtosis_z(kurtosis: float, n: int) -> float | None:
    """Normal score of the sample kurtosis (Anscombe and Glynn 1983).

    Its distribution in normal samples is matched, up to the third moment, by the
    reciprocal of a chi-squared variable, whose cube root is close to normal.
    """
    if n < 8:
        return None
    variance = 24.0 * n * (n - 2) * (n - 3) / ((n + 1) ** 2 * (n + 3) * (n + 5))
    lean = 6.0 * (n * n - 5 * n + 2) / ((n + 7) * (n + 9)) * math.sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2) * (n - 3)))
    freedom = 6.0 + (16.0 + 8.0 * math.hypot(lean, 2.0)) / lean**2
    standard = (kurtosis - 3.0 * (n - 1) / (n + 1)) / math.sqrt(variance)
    reciprocal = 1.0 + standard * math.sqrt(2.0 / (freedom - 4.0))
    if reciprocal == 0:
        return None
    unit = 2.0 / (9.0 * freedom)
    return (1.0 - unit - math.cbrt((1.0 - 2.0 / freedom) / reciprocal)) / math.sqrt(unit)


def omnibus_k2(skew: float, kurtosis: float, n: int) -> float | None:
    """D'Agostino-Pearson K^2 = z_skew^2 + z_kurtosis^2; needs n >= 8."""
    zs = skew_z(skew, n)
    zk = kurtosis_z(kurtosis, n)
    if zs is None or zk is None:
        return None
    return zs * zs + zk * zk
