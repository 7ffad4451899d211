"""Inputs at the edge of what fits and transforms can take, with values worked out by hand or by brute force."""

from __future__ import annotations

import math

import numpy as np
import pytest

from hedonic.functions.special import f_upper_tail, skew_z, t_two_sided_p
from hedonic.operators import scaling


@pytest.mark.parametrize("kind, shift", [(scaling.YEO_JOHNSON, 1.0), (scaling.BOX_COX, 0.0)])
def test_exponents_far_from_zero_are_found(spark, kind, shift):
    values = [1000.0, 1001.0, 1002.0, 1010.0]
    base = np.log(np.array(values) + shift)
    base -= base.mean()
    grid = np.arange(-400, 400, 0.01)
    spread = np.array([np.exp(lam * base).var() / lam**2 if abs(lam) > 1e-9 else base.var() for lam in grid])
    found = scaling.fit_power(spark.createDataFrame([(v,) for v in values], "x double"), ["x"], kind).params["x"]["lambda"]
    assert found == pytest.approx(grid[np.argmin(np.log(spread))], abs=0.02)
    assert found < -200


def test_equal_values_end_the_search(spark):
    assert math.isfinite(scaling.fit_power(spark.createDataFrame([(5.0,)] * 4, "x double"), ["x"]).params["x"]["lambda"])


def test_no_skew_scores_zero():
    assert skew_z(0.0, 100) == 0


@pytest.mark.parametrize("t", [0.01, 1.96, 3.0, 8.0])
def test_p_values_keep_their_precision_at_a_trillion_rows(t):
    # to first order in 1 / df, Student's tail exceeds the normal one by this much
    extra = t * (t * t + 1) / 4e12 * 2 * math.exp(-t * t / 2) / math.sqrt(2 * math.pi)
    assert t_two_sided_p(t, 1e12) == pytest.approx(math.erfc(t / math.sqrt(2)) + extra, rel=1e-9)


def test_tails_with_closed_forms():
    for t in (0.1, 1.0, 12.0, 1e6):
        assert t_two_sided_p(t, 1) == pytest.approx(2 / math.pi * math.atan(1 / t), rel=1e-11)
        assert f_upper_tail(t, 2, 7) == pytest.approx((1 + 2 * t / 7) ** -3.5, rel=1e-11)
