"""Coefficient table and model summary against exact arithmetic that shares nothing with the library."""

from __future__ import annotations

import math
from decimal import Decimal, localcontext
from fractions import Fraction

import numpy as np
import pytest

from hedonic.plans import jobs
from hedonic.sources.schemas import FEATURES, TARGET


def t_upper_tail(t: float, df: int) -> float:
    """P(T > t) for t >= 0, by the finite sum that holds for whole degrees of freedom."""
    with localcontext() as context:
        context.prec = 60
        t = Decimal(t)
        cos2 = Decimal(df) / (df + t * t)
        sin = (1 - cos2).sqrt()
        term = Decimal(1) if df % 2 == 0 else cos2.sqrt()
        total = Decimal(0)
        for k in range(1 if df % 2 else 2, df, 2) if df % 2 else range(0, df - 1, 2):
            total += term
            term *= cos2 * (k + 1) / (k + 2)
        if df % 2 == 0:
            return float((1 - sin * total) / 2)
        # Odd: the angle itself comes in; double precision is enough for it.
        return 0.5 - (math.atan2(float(sin), float(cos2.sqrt())) + float(sin * total)) / math.pi


def solved(matrix: list[list[Fraction]], right: list[list[Fraction]]) -> list[list[Fraction]]:
    """Gauss-Jordan elimination in fractions."""
    rows = [[*a, *b] for a, b in zip(matrix, right, strict=True)]
    for k in range(len(rows)):
        pivot = next(i for i in range(k, len(rows)) if rows[i][k])
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [v / rows[k][k] for v in rows[k]]
        for i in range(len(rows)):
            if i != k and rows[i][k]:
                rows[i] = [v - rows[i][k] * w for v, w in zip(rows[i], rows[k], strict=True)]
    return [r[len(rows) :] for r in rows]


@pytest.fixture(scope="module")
def exact_fit(spark, small_dir):
    """Everything about the fit, from fractions of the scaled values."""
    rows = jobs.clean_cohort(spark, small_dir).select(*FEATURES, TARGET).toPandas().to_numpy()
    q1, median, q3 = np.quantile(rows, [0.25, 0.5, 0.75], axis=0)
    scaled = (rows - median) / np.where(q3 == q1, 1.0, q3 - q1)
    x = [[Fraction(1), *map(Fraction, r[:-1])] for r in scaled.tolist()]
    y = [Fraction(r[-1]) for r in scaled.tolist()]
    p = len(x[0])
    cross = [[sum(r[i] * r[j] for r in x) for j in range(p)] for i in range(p)]
    unit = [[Fraction(int(i == j)) for j in range(p)] for i in range(p)]
    both = solved(cross, [[sum(r[i] * v for r, v in zip(x, y, strict=True)), *unit[i]] for i in range(p)])
    beta, inverse = [r[0] for r in both], [r[1:] for r in both]
    sse = sum((v - sum(b * w for b, w in zip(beta, r, strict=True))) ** 2 for r, v in zip(x, y, strict=True))
    mean = sum(y) / len(y)
    return len(y), beta, inverse, sse, sum((v - mean) ** 2 for v in y)


def test_tails_of_few_degrees_of_freedom():
    assert t_upper_tail(1.0, 1) == pytest.approx(0.25) and t_upper_tail(2.0, 2) == pytest.approx((1 - 2 / math.sqrt(6)) / 2)
    assert t_upper_tail(2.353363434801823, 3) == pytest.approx(0.05) and t_upper_tail(2.1318467863266495, 4) == pytest.approx(0.05)


def test_coefficient_table(spark, small_dir, exact_fit):
    n, beta, inverse, sse, _ = exact_fit
    df = n - len(beta)
    low, high = 1.9, 2.1  # the 97.5 % quantile
    while high - low > 1e-13:
        middle = (low + high) / 2
        low, high = (middle, high) if t_upper_tail(middle, df) > 0.025 else (low, middle)
    got = {r["term"]: r for r in jobs.ols_coefficients(spark, small_dir).collect()}
    assert set(got) == {"const", *FEATURES}
    for k, term in enumerate(["const", *FEATURES]):
        estimate, error = float(beta[k]), math.sqrt(sse / df * inverse[k][k])
        want = [estimate, error, estimate / error, 2 * t_upper_tail(abs(estimate / error), df), estimate - low * error, estimate + low * error]
        assert list(got[term])[1:] == pytest.approx(want, rel=1e-8, abs=1e-14)


def test_model_summary(spark, small_dir, exact_fit):
    n, beta, _, sse, sst = exact_fit
    df = n - len(beta)
    r2 = float(1 - sse / sst)
    f = float((sst - sse) / 4 / (sse / df))
    part = df / (df + 4 * f)
    tail = part ** (df / 2) * (1 + df / 2 * (1 - part))  # closed form for four features
    likelihood = -n / 2 * (math.log(2 * math.pi * float(sse) / n) + 1)
    want = [n, 4, df, r2, 1 - (1 - r2) * (n - 1) / df, f, tail, likelihood, 10 - 2 * likelihood, 5 * math.log(n) - 2 * likelihood]
    (got,) = jobs.ols_summary(spark, small_dir).collect()
    assert list(got) == pytest.approx(want, rel=1e-8)
