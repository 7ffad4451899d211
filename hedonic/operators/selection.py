"""Feature selection from one moments aggregate.

K-best scoring, backward elimination and recursive feature elimination all
refit many feature subsets. Each refit is a small solve on the moments of
``regression.compute_moments``, so the whole search costs one Spark job.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from hedonic.functions.special import t_two_sided_p
from hedonic.operators.regression import Moments, fit_from_moments


def f_scores(m: Moments, features: Sequence[str], target: str) -> list[dict]:
    """Univariate correlation and F score of each feature with the target."""
    yi = m.index(target)
    out = []
    for pos, f in enumerate(features, start=1):
        i = m.index(f)
        sxx, syy, sxy = m.cov[i, i], m.cov[yi, yi], m.cov[i, yi]
        r = None
        if m.n >= 2 and sxx > 0 and syy > 0:
            r = float(max(-1.0, min(1.0, sxy / math.sqrt(sxx * syy))))
        f_score = None
        if r is not None:
            f_score = math.inf if abs(r) >= 1 else float((m.n - 2) * r * r / (1.0 - r * r))
        out.append({"feature": f, "position": pos, "r": r, "f_score": f_score})
    return out


def select_k_best(m: Moments, features: Sequence[str], target: str, k: int) -> list[dict]:
    """Rank by F score (rank 1 best; later feature first on a tie; NULL last)."""
    rows = f_scores(m, features, target)
    order = sorted(
        rows,
        key=lambda r: (r["f_score"] is None, -(r["f_score"] or 0.0), -r["position"]),
    )
    for rank, r in enumerate(order, start=1):
        r["rank"] = rank
        r["selected"] = rank <= k
    return rows


def backward_elimination(
    m: Moments, features: Sequence[str], target: str, alpha: float = 0.05, intercept: bool = False
) -> list[dict]:
    """Drop the feature with the largest p-value while it exceeds ``alpha``.

    The earlier feature is dropped on a tie. Each row: feature, dropped_at
    (None if kept), p_value (in the fit that dropped it, or the final fit),
    selected.
    """
    remaining = list(features)
    result = {f: {"feature": f, "dropped_at": None, "p_value": None, "selected": False} for f in features}
    step = 0
    while remaining:
        fit = fit_from_moments(m, remaining, target, intercept)
        pvals = []
        for i, f in enumerate(remaining):
            se = None if fit.se is None else fit.se[i]
            p = t_two_sided_p(fit.coef[i] / se, fit.dof) if se else None
            if se == 0 and fit.coef[i] != 0:
                p = 0.0  # a perfect fit leaves no doubt
            pvals.append(1.0 if p is None else float(p))
        worst = max(range(len(remaining)), key=lambda i: (pvals[i], -i))
        if pvals[worst] > alpha:
            step += 1
            f = remaining.pop(worst)
            result[f]["dropped_at"] = step
            result[f]["p_value"] = pvals[worst]
            continue
        for i, f in enumerate(remaining):
            result[f]["p_value"] = pvals[i]
            result[f]["selected"] = True
        break
    return [result[f] for f in features]


@dataclass
class EliminationPath:
    """Recursive elimination: drop order, coefficients and the R^2 curve."""

    features: list[str]
    drop_order: dict[str, int]
    drop_coefficient: dict[str, float]
    kept: dict[int, list[str]]
    r2: dict[int, float | None]

    @property
    def best_count(self) -> int | None:
        # the smallest count reaching the highest R^2, if that is above 0
        best_n, best = None, 0.0
        for n in sorted(self.r2):
            r2 = self.r2[n]
            if r2 is not None and r2 > best:
                best_n, best = n, r2
        return best_n


def recursive_elimination(
    m: Moments, features: Sequence[str], target: str, intercept: bool = True
) -> EliminationPath:
    """Refit, drop the smallest absolute coefficient (earlier on a tie), repeat."""
    remaining = list(features)
    drop_order: dict[str, int] = {}
    drop_coef: dict[str, float] = {}
    kept: dict[int, list[str]] = {}
    r2: dict[int, float | None] = {}
    step = 0
    while remaining:
        fit = fit_from_moments(m, remaining, target, intercept)
        kept[len(remaining)] = list(remaining)
        r2[len(remaining)] = fit.r2
        mags = np.abs(fit.coef)
        weakest = min(range(len(remaining)), key=lambda i: (mags[i], i))
        step += 1
        f = remaining.pop(weakest)
        drop_order[f] = step
        drop_coef[f] = float(fit.coef[weakest])
    return EliminationPath(list(features), drop_order, drop_coef, kept, r2)
