"""Invertible feature scalers fitted on one set of rows and applied to any.

Fitting is one or a few aggregate jobs; the fitted parameters are a few
numbers per column, which become literals in a projection, so applying a
scaler is a narrow ``select`` inside whole-stage code generation, on batch or
streaming DataFrames alike. Parameters can be saved and loaded as a small
JSON table, and every scaler but the quantile one has an exact inverse.

Missing values (NULL or NaN) are ignored when fitting and stay NULL.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.columns import missing_as_null
from hedonic.operators.quantiles import DEFAULT_ACCURACY, column_quantiles
from hedonic.sources.sinks import read_current, write_version

STANDARD = "standard"
MINMAX = "minmax"
ROBUST = "robust"
UNIFORM = "uniform"
YEO_JOHNSON = "yeo_johnson"
BOX_COX = "box_cox"


@dataclass
class FittedScaler:
    """A fitted scaler: its kind and, per column, its parameters."""

    kind: str
    params: dict[str, dict] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return list(self.params)

    # -- expressions -------------------------------------------------------
    def scale_expr(self, column: str, x: Column | None = None) -> Column:
        x = missing_as_null(F.col(column).cast("double")) if x is None else x
        p = self.params[column]
        if self.kind == STANDARD:
            return (x - F.lit(p["mu"])) / F.lit(p["sigma"])
        if self.kind == MINMAX:
            return F.lit(p["lo"]) + (x - F.lit(p["min"])) / F.lit(p["range"]) * F.lit(p["hi"] - p["lo"])
        if self.kind == ROBUST:
            return (x - F.lit(p["median"])) / F.lit(p["iqr"])
        if self.kind == UNIFORM:
            return _uniform_expr(x, p["landmarks"])
        if self.kind == YEO_JOHNSON:
            return yeo_johnson(x, p["lambda"])
        if self.kind == BOX_COX:
            return box_cox(x, p["lambda"])
        raise ValueError(f"unknown scaler {self.kind!r}")

    def inverse_expr(self, column: str, z: Column | None = None) -> Column:
        z = missing_as_null(F.col(column).cast("double")) if z is None else z
        p = self.params[column]
        if self.kind == STANDARD:
            return z * F.lit(p["sigma"]) + F.lit(p["mu"])
        if self.kind == MINMAX:
            return F.lit(p["min"]) + (z - F.lit(p["lo"])) * F.lit(p["range"]) / F.lit(p["hi"] - p["lo"])
        if self.kind == ROBUST:
            return z * F.lit(p["iqr"]) + F.lit(p["median"])
        if self.kind == UNIFORM:
            return _uniform_inverse_expr(z, p["landmarks"])
        if self.kind == YEO_JOHNSON:
            return yeo_johnson_inverse(z, p["lambda"])
        if self.kind == BOX_COX:
            return box_cox_inverse(z, p["lambda"])
        raise ValueError(f"unknown scaler {self.kind!r}")

    # -- frames ------------------------------------------------------------
    def transform(self, df: DataFrame) -> DataFrame:
        """Replace each fitted column by its scaled value; other columns pass through."""
        cols = [c for c in self.columns if c in df.columns]
        if self.kind != UNIFORM:
            return df.withColumns({c: self.scale_expr(c) for c in cols})
        # Landmark ranks first, in a projection of their own, so each search
        # tree is evaluated once per row and the generated code stays small.
        ranked = df.withColumns(
            {
                name: expr
                for c in cols
                for name, expr in _uniform_ranks(c, self.params[c]["landmarks"]).items()
            }
        )
        scaled = ranked.withColumns(
            {
                c: _uniform_from_ranks(
                    missing_as_null(F.col(c).cast("double")),
                    self.params[c]["landmarks"],
                    F.col(f"__lo_{c}"),
                    F.col(f"__hi_{c}"),
                )
                for c in cols
            }
        )
        return scaled.drop(*[f"__{side}_{c}" for c in cols for side in ("lo", "hi")])

    def inverse_transform(self, df: DataFrame) -> DataFrame:
        """Map scaled columns back to original units."""
        return df.withColumns({c: self.inverse_expr(c) for c in self.columns if c in df.columns})

    # -- persistence -------------------------------------------------------
    def to_rows(self) -> list[tuple[str, str, str]]:
        return [(self.kind, c, json.dumps(p)) for c, p in self.params.items()]

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the parameters as a new version of a small table at ``path``."""
        rows = [(i, k, c, p) for i, (k, c, p) in enumerate(self.to_rows())]
        table = spark.createDataFrame(rows, "position int, kind string, column_name string, params string")
        write_version(table, path, partitions=1)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FittedScaler":
        rows = sorted(read_current(spark, path).collect(), key=lambda r: r["position"])
        if not rows:
            raise ValueError(f"no scaler parameters at {path}")
        return cls(rows[0]["kind"], {r["column_name"]: json.loads(r["params"]) for r in rows})


# -- fitting -----------------------------------------------------------------


def fit_standard(df: DataFrame, columns: Sequence[str]) -> FittedScaler:
    """Mean and population standard deviation; a zero deviation becomes 1."""
    aggs = []
    for c in columns:
        x = missing_as_null(F.col(c).cast("double"))
        aggs += [F.avg(x).alias(f"mu__{c}"), F.stddev_pop(x).alias(f"sd__{c}")]
    row = df.agg(*aggs).first()
    params = {}
    for c in columns:
        sd = row[f"sd__{c}"]
        params[c] = {"mu": row[f"mu__{c}"], "sigma": 1.0 if not sd else sd}
    return FittedScaler(STANDARD, params)


def fit_minmax(df: DataFrame, columns: Sequence[str], lo: float = 0.0, hi: float = 1.0) -> FittedScaler:
    """Minimum and maximum; a zero range becomes 1, so a constant maps to ``lo``."""
    aggs = []
    for c in columns:
        x = missing_as_null(F.col(c).cast("double"))
        aggs += [F.min(x).alias(f"mn__{c}"), F.max(x).alias(f"mx__{c}")]
    row = df.agg(*aggs).first()
    params = {}
    for c in columns:
        mn, mx = row[f"mn__{c}"], row[f"mx__{c}"]
        rng = None if mn is None else (mx - mn or 1.0)
        params[c] = {"min": mn, "range": rng, "lo": float(lo), "hi": float(hi)}
    return FittedScaler(MINMAX, params)


def robust_parameters(
    df: DataFrame, columns: Sequence[str], exact: bool = True, accuracy: int = DEFAULT_ACCURACY
) -> DataFrame:
    """Per column: q25, median, q75 and iqr (0 replaced by 1)."""
    q = column_quantiles(
        df, columns, [0.25, 0.5, 0.75], ["q25", "median", "q75"], exact=exact, accuracy=accuracy
    )
    iqr = F.col("q75") - F.col("q25")
    return q.select("column_name", "q25", "median", "q75", F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias("iqr"))


def fit_robust(
    df: DataFrame, columns: Sequence[str], exact: bool = True, accuracy: int = DEFAULT_ACCURACY
) -> FittedScaler:
    """Median and interquartile range (exact interpolated quartiles by default)."""
    rows = {r["column_name"]: r for r in robust_parameters(df, columns, exact, accuracy).collect()}
    params = {}
    for c in columns:
        r = rows.get(c)
        params[c] = {
            "q25": None if r is None else r["q25"],
            "median": None if r is None else r["median"],
            "q75": None if r is None else r["q75"],
            "iqr": 1.0 if r is None else r["iqr"],
        }
    return FittedScaler(ROBUST, params)


def fit_uniform(df: DataFrame, columns: Sequence[str], n_quantiles: int = 100) -> FittedScaler:
    """``min(n_quantiles, n)`` interpolated landmarks per column, made non-decreasing."""
    counts = df.agg(*[F.count(missing_as_null(F.col(c))).alias(c) for c in columns]).first()
    big = [c for c in columns if counts[c] >= n_quantiles]
    small = [c for c in columns if 0 < counts[c] < n_quantiles]
    landmarks: dict[str, list[float]] = {}
    if big:
        probs = [i / (n_quantiles - 1) for i in range(n_quantiles)]
        names = [f"l{i}" for i in range(n_quantiles)]
        for r in column_quantiles(df, big, probs, names).collect():
            landmarks[r["column_name"]] = [r[nm] for nm in names]
    for c in small:
        # fewer values than landmarks: every sorted value is a landmark
        vals = (
            df.select(missing_as_null(F.col(c).cast("double")).alias("v"))
            .where(F.col("v").isNotNull())
            .orderBy("v")
            .limit(n_quantiles)
            .collect()
        )
        landmarks[c] = [r["v"] for r in vals]
    params = {}
    for c in columns:
        q = landmarks.get(c, [])
        run = []
        for v in q:
            run.append(v if not run else max(run[-1], v))
        params[c] = {"landmarks": run}
    return FittedScaler(UNIFORM, params)


def _landmark_ranks(x: Column, q: list[float]) -> tuple[Column, Column]:
    """Landmarks strictly below x, and at or below x, by binary search."""
    if not q:
        return F.lit(0), F.lit(0)
    arr = F.array(*[F.lit(float(v)) for v in q])
    steps = F.array(*[F.lit(1 << k) for k in range(len(q).bit_length() - 1, -1, -1)])

    def rank(before) -> Column:
        further = lambda found, step: F.when(
            (found + step <= len(q)) & before(F.get(arr, found + step - 1)), found + step
        ).otherwise(found)
        return F.aggregate(steps, F.lit(0), further)

    return rank(lambda e: e < x), rank(lambda e: e <= x)


def _uniform_ranks(column: str, q: list[float]) -> dict[str, Column]:
    """The two landmark ranks of a column's value, as two columns."""
    lo, hi = _landmark_ranks(missing_as_null(F.col(column).cast("double")), q)
    return {f"__lo_{column}": lo, f"__hi_{column}": hi}


def _uniform_expr(x: Column, q: list[float]) -> Column:
    lo, hi = _landmark_ranks(x, q)
    return _uniform_from_ranks(x, q, lo, hi)


def _uniform_from_ranks(x: Column, q: list[float], lo: Column, hi: Column) -> Column:
    """Piecewise-linear position of x among the landmarks, from its two ranks."""
    m = len(q)
    if m == 0:
        return F.lit(None).cast("double")
    if m == 1:
        return F.when(x <= q[0], 0.0).when(x >= q[0], 1.0)
    arr = F.array(*[F.lit(float(v)) for v in q])
    q_prev = F.element_at(arr, lo)  # Q[lo-1], 1-based
    q_next = F.element_at(arr, lo + 1)  # Q[lo]
    inside = F.when(hi > lo, (lo + hi - 1) / (2.0 * (m - 1))).otherwise(
        (lo - 1 + (x - q_prev) / (q_next - q_prev)) / (m - 1)
    )
    return F.when(x.isNull(), F.lit(None)).when(x <= q[0], 0.0).when(x >= q[-1], 1.0).otherwise(inside)


def _uniform_inverse_expr(u: Column, q: list[float]) -> Column:
    m = len(q)
    if m == 0:
        return F.lit(None).cast("double")
    if m == 1:
        return F.when(u.isNotNull(), F.lit(float(q[0])))
    arr = F.array(*[F.lit(float(v)) for v in q])
    pos = F.least(F.greatest(u, F.lit(0.0)), F.lit(1.0)) * (m - 1)
    i = F.least(F.floor(pos), F.lit(m - 2)).cast("int")
    a = F.element_at(arr, i + 1)
    b = F.element_at(arr, i + 2)
    # greatest() skips NULLs, so a missing value is passed through explicitly
    return F.when(u.isNotNull(), a + (pos - i) * (b - a))


# -- power transforms ----------------------------------------------------------


def yeo_johnson(x: Column, lam: float | None) -> Column:
    """Yeo-Johnson transform at a fixed exponent; NULL without one, as after a fit on no values."""
    if lam is None:
        return F.lit(None).cast("double")
    if abs(lam) < 1e-12:
        pos = F.log1p(x)
    else:
        pos = (F.pow(x + 1.0, F.lit(lam)) - 1.0) / lam
    if abs(lam - 2.0) < 1e-12:
        neg = -F.log1p(-x)
    else:
        neg = -(F.pow(1.0 - x, F.lit(2.0 - lam)) - 1.0) / (2.0 - lam)
    return F.when(x >= 0, pos).otherwise(neg)


def yeo_johnson_inverse(z: Column, lam: float | None) -> Column:
    if lam is None:
        return F.lit(None).cast("double")
    if abs(lam) < 1e-12:
        pos = F.expm1(z)
    else:
        pos = F.pow(z * lam + 1.0, F.lit(1.0 / lam)) - 1.0
    if abs(lam - 2.0) < 1e-12:
        neg = -F.expm1(-z)
    else:
        neg = 1.0 - F.pow(1.0 - (2.0 - lam) * z, F.lit(1.0 / (2.0 - lam)))
    return F.when(z >= 0, pos).otherwise(neg)


def box_cox(x: Column, lam: float | None) -> Column:
    """Box-Cox transform at a fixed exponent (positive input); NULL without one."""
    if lam is None:
        return F.lit(None).cast("double")
    if abs(lam) < 1e-12:
        return F.log(x)
    return (F.pow(x, F.lit(lam)) - 1.0) / lam


def box_cox_inverse(z: Column, lam: float | None) -> Column:
    if lam is None:
        return F.lit(None).cast("double")
    if abs(lam) < 1e-12:
        return F.exp(z)
    return F.pow(z * lam + 1.0, F.lit(1.0 / lam))


def _power_and_slope(u: Column, lam: float) -> tuple[Column, Column]:
    """``(exp(lam * u) - 1) / lam`` and its derivative by ``lam``, also where ``lam * u`` is near 0."""
    a = u * lam
    value = F.expm1(a) / lam if lam else u
    series = F.lit(0.0)
    for k in range(6, -1, -1):
        series = series * a + 1.0 / ((k + 2) * math.factorial(k))
    direct = (a * F.exp(a) - F.expm1(a)) / (a * a)
    return value, u * u * F.when(F.abs(a) < 0.05, series).otherwise(direct)


def _transformed(kind: str, x: Column, lam: float, one_sign: bool, center: float) -> tuple[Column, Column]:
    """psi(x) and its derivative by ``lam``, both divided by ``exp(lam * center)`` for values of one sign."""
    if kind == BOX_COX:
        return _power_and_slope(F.log(x) - center, lam)
    above = _power_and_slope(F.log1p(x) - center, lam)
    if one_sign:
        return above
    value, slope = _power_and_slope(F.log1p(-x), 2.0 - lam)
    return F.when(x >= 0, above[0]).otherwise(-value), F.when(x >= 0, above[1]).otherwise(slope)


class NonPositiveInputError(ValueError):
    """Box-Cox was asked to fit a column holding a zero or negative value."""


def _next_exponent(known: dict[float, float], tolerance: float) -> float | None:
    """Where to look next for the zero of a falling function, given some of its values; None once it is found.

    While all values have one sign, the search moves out in growing steps. After that the zero lies in a bracket. The
    secant through its ends is tried, a little to the far side so that both ends close in, and now and then the middle.
    """
    below = max((x for x, y in known.items() if y > 0), default=None)
    above = min((x for x, y in known.items() if y <= 0), default=None)
    if above is None:
        return below + 2.0 * max(1.0, abs(below))
    if below is None:
        return above - 2.0 * max(1.0, abs(above))
    width, tolerance = above - below, tolerance * max(1.0, abs(below))
    if width <= tolerance:
        return None
    low, high = known[below], known[above]
    if len(known) % 4 == 3 or not math.isfinite(low - high):
        return (below + above) / 2.0
    near = below + width * low / (low - high)
    near += math.copysign(tolerance / 2.0, (below + above) / 2.0 - near)
    return min(max(near, below + tolerance / 4.0), above - tolerance / 4.0)


def fit_power(
    df: DataFrame,
    columns: Sequence[str],
    kind: str = YEO_JOHNSON,
    tolerance: float = 1e-6,
) -> FittedScaler:
    """Maximum-likelihood exponent per column for Yeo-Johnson or Box-Cox.

    The likelihood ``-n/2 ln var(psi) + (lambda - 1) * S`` peaks where its
    derivative ``S - n * cov(psi, psi') / var(psi)`` is zero. A round is one job
    that computes these two moments for every column at one exponent each; the
    next one follows from the secant, kept inside a bracket. Columns of one sign
    are taken relative to their geometric mean, so even large exponents neither
    overflow nor vanish. A constant column keeps its values up to a shift
    (exponent 1), and one without values has no exponent.
    """
    cols = list(columns)
    clean = df.select(*[missing_as_null(F.col(c).cast("double")).alias(c) for c in cols])
    first = []
    for c in cols:
        x = F.col(c)
        s = F.sum(F.log(x) if kind == BOX_COX else F.signum(x) * F.log1p(F.abs(x)))
        first += [F.count(x).alias(f"n__{c}"), F.min(x).alias(f"min__{c}"), F.max(x).alias(f"max__{c}"), s.alias(f"s__{c}")]
    clean = clean.persist()
    try:
        base = clean.agg(*first).first()
        for c in cols:
            if kind == BOX_COX and base[f"min__{c}"] is not None and base[f"min__{c}"] <= 0:
                raise NonPositiveInputError(
                    f"box-cox needs strictly positive values; column {c!r} has minimum {base[f'min__{c}']}"
                )
        best = {c: 1.0 for c in cols if base[f"n__{c}"] and base[f"min__{c}"] == base[f"max__{c}"]}
        slopes: dict[str, dict[float, float]] = {c: {} for c in cols if base[f"n__{c}"] and c not in best}
        ask = {c: [-1.0, 0.0, 1.0, 2.0] for c in slopes}
        while ask:
            sums, places = [], []
            for c, exponents in ask.items():
                one_sign = kind == BOX_COX or base[f"min__{c}"] >= 0
                mean = base[f"s__{c}"] / base[f"n__{c}"]
                for lam in exponents:
                    psi, slope = _transformed(kind, F.col(c), lam, one_sign, mean if one_sign else 0.0)
                    sums += [F.covar_pop(psi, slope), F.var_pop(psi)]
                    places.append((c, lam, 0.0 if one_sign else mean))
            row = clean.agg(*sums).first()
            for k, (c, lam, shift) in enumerate(places):
                cov, var = row[2 * k], row[2 * k + 1]
                if cov is None or not math.isfinite(cov) or not var > 0 or not math.isfinite(var):
                    slopes[c][lam] = -math.copysign(math.inf, lam)  # too far out to compute
                else:
                    slopes[c][lam] = shift - cov / var
            ask = {}
            for c, known in slopes.items():
                if c in best:
                    continue
                following = _next_exponent(known, tolerance)
                if following is None:
                    best[c] = min(known, key=lambda x: abs(known[x]))
                else:
                    ask[c] = [following]
    finally:
        clean.unpersist()
    return FittedScaler(kind, {c: {"lambda": best.get(c)} for c in cols})


def fit(df: DataFrame, columns: Sequence[str], kind: str, **kw) -> FittedScaler:
    """Fit a scaler of the given kind on ``df``."""
    if kind == STANDARD:
        return fit_standard(df, columns)
    if kind == MINMAX:
        return fit_minmax(df, columns, **kw)
    if kind == ROBUST:
        return fit_robust(df, columns, **kw)
    if kind == UNIFORM:
        return fit_uniform(df, columns, **kw)
    if kind in (YEO_JOHNSON, BOX_COX):
        return fit_power(df, columns, kind, **kw)
    raise ValueError(f"unknown scaler {kind!r}")
