"""Linear functions of the features below which a wanted share of the target lies.

A quantile fit minimizes the mean of ``q * e`` over errors ``e >= 0`` and ``(q - 1) * e`` over the others. The kink at zero
is smoothed over a width that shrinks while Newton steps follow the minimum. One aggregate over the rows gives what a step
needs: loss, slope and curvature, as many figures as there are pairs of features. The share of each row's error that the
smoothed slope counts also gives a lower bound of the smallest possible loss, so the fit ends once it is provably close.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.operators.regression import LinearModel, complete_rows, compute_moments, fit_from_moments
from hedonic.session import materialize


@dataclass
class _Search:
    """Where the fit of one quantile stands, in scaled units."""

    q: float
    beta: np.ndarray
    width: float
    best: float | None = None  # smoothed loss where the last step began
    step: np.ndarray | None = None
    done: bool = False

    def move(self, row, p: int, tolerance: float) -> None:
        """Take the next step, given the sums at the present point."""
        if self.best is not None and row["smooth"] > self.best * (1.0 + 1e-12):  # too far: go back most of the way
            self.step = self.step / 3.0
            self.beta = self.beta - 2.0 * self.step
            return
        slope = np.array([row[f"g{i}"] for i in range(p)])
        curve = np.array([[row[f"h{min(i, j)}_{max(i, j)}"] for j in range(p)] for i in range(p)]) / self.width
        step = np.linalg.lstsq(curve, slope, rcond=1e-12)[0]
        gain, loss, gap = float(slope @ step), row["loss"], row["gap"]
        close = gap <= tolerance / 2.0 * loss
        if loss <= 1e-12 or (close and gain <= tolerance / 4.0 * loss):
            self.done = True
        elif not close and gain <= tolerance * loss:
            self.width, self.best = self.width / 2.0, None
        else:
            self.best, self.step, self.beta = row["smooth"], step, self.beta + step


def _sums(rows: DataFrame, searches: list[_Search], p: int) -> dict[int, object]:
    """Mean losses, slopes and curvatures at the present point of each search, in one pass."""
    points = [
        F.struct(
            F.lit(k).alias("k"), F.lit(s.q).alias("q"), F.lit(s.width).alias("width"), *[F.lit(float(b)).alias(f"b{i}") for i, b in enumerate(s.beta)]
        )
        for k, s in enumerate(searches)
        if not s.done
    ]
    x = [F.lit(1.0), *[F.col(f"x{i}") for i in range(1, p)]]
    error = F.col("y") - sum(F.col(f"b{i}") * x[i] for i in range(p))
    at = rows.select("*", F.inline(F.array(*points))).withColumn("e", error).withColumn("tail", F.exp(-F.abs(F.col("e") / F.col("width"))))
    at = at.withColumn("below", F.when(F.col("e") > 0, F.col("tail")).otherwise(1.0) / (1.0 + F.col("tail")))
    e, q, below = F.col("e"), F.col("q"), F.col("below")
    loss = F.when(e >= 0, q * e).otherwise((q - 1.0) * e)
    figures = [F.avg(loss).alias("loss"), F.avg(loss - (q - below) * e).alias("gap"), F.avg(loss + F.col("width") * F.log1p(F.col("tail"))).alias("smooth")]
    figures += [F.avg((q - below) * x[i]).alias(f"g{i}") for i in range(p)]
    figures += [F.avg(below * (1.0 - below) * x[i] * x[j]).alias(f"h{i}_{j}") for i in range(p) for j in range(i, p)]
    return {r["k"]: r for r in at.groupBy("k").agg(*figures).collect()}


def fit_quantiles(df: DataFrame, features: Sequence[str], target: str, quantiles: Sequence[float], tolerance: float = 1e-3, passes: int = 500) -> list[LinearModel]:
    """One linear function per quantile, whose mean loss exceeds the smallest possible one by at most ``tolerance`` of it.

    Rows that lack a feature or the target take no part; repeated rows count again. Fails on zero complete rows, and if
    ``passes`` over the rows don't suffice.
    """
    m = compute_moments(df, features, target)
    start = fit_from_moments(m, features, target)
    spread = np.sqrt(np.clip(np.diag(m.cov), 0.0, None))
    spread[spread == 0.0] = 1.0
    scaled = [((F.col(c).cast("double") - float(a)) / float(s)) for c, a, s in zip(m.names, m.mean, spread, strict=True)]
    names = [*[f"x{i + 1}" for i in range(len(features))], "y"]
    p = len(features) + 1
    slopes = start.coef * spread[:-1] / spread[-1]
    error = float(np.sqrt(start.sse / start.n)) / spread[-1]
    if error < 1e-7:  # all rows lie on one plane, but for rounding, so it is every quantile's
        return [replace(start.model(), meta={"quantile": q}) for q in quantiles]
    rows = materialize(complete_rows(df, m.names).select(*[c.alias(name) for c, name in zip(scaled, names, strict=True)]))
    searches = [_Search(q, np.array([error * NormalDist().inv_cdf(q), *slopes]), error / 4.0) for q in quantiles]
    for _ in range(passes):
        for k, row in _sums(rows, searches, p).items():
            searches[k].move(row, p, tolerance)
        if all(s.done for s in searches):
            break
    else:
        raise RuntimeError(f"quantile fit not within {tolerance} of the smallest loss after {passes} passes")
    models = []
    for s in searches:
        coef = s.beta[1:] * spread[-1] / spread[:-1]
        models.append(LinearModel(list(features), float(m.mean[-1] + s.beta[0] * spread[-1] - coef @ m.mean[:-1]), [float(b) for b in coef], target, {"quantile": s.q}))
    return models
