"""Least squares from cross-product moments.

One Spark aggregate returns, per group, the row count, the means and the
population covariances of the features and the target. Every fit, every
feature subset of a selection search and every statistic below is then
solved from that ``(p+1) x (p+1)`` summary, whose size depends on the number
of columns only. Predictions are a projection with the coefficients as
literals.

With an intercept the centred cross products ``C = n * covar_pop`` are used;
without one, the uncentred ``C + n * mu mu'``. Solves run on the
correlation scale; a singular design falls back to the minimum-norm
solution and reports its rank.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.columns import all_present, missing_as_null
from hedonic.functions.special import f_upper_tail, t_quantile, t_two_sided_p
from hedonic.sources.sinks import read_current, write_version

RANK_TOLERANCE = 1e-10


@dataclass
class Moments:
    """Count, means and population covariance of ``names`` (features, then target)."""

    names: list[str]
    n: int
    mean: np.ndarray
    cov: np.ndarray

    def index(self, name: str) -> int:
        return self.names.index(name)

    def affine(self, shift: dict[str, float], scale: dict[str, float]) -> "Moments":
        """Moments of ``(x - shift) / scale``, per column, without another pass."""
        a = np.array([shift.get(c, 0.0) for c in self.names], dtype=float)
        s = np.array([scale.get(c, 1.0) for c in self.names], dtype=float)
        return Moments(list(self.names), self.n, (self.mean - a) / s, self.cov / np.outer(s, s))


def moment_columns(names: Sequence[str]) -> list[Column]:
    cols = [missing_as_null(F.col(c).cast("double")) for c in names]
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.avg(x).alias(f"_m{i}") for i, x in enumerate(cols)]
    for i in range(len(cols)):
        for j in range(i, len(cols)):
            aggs.append(F.covar_pop(cols[i], cols[j]).alias(f"_c{i}_{j}"))
    return aggs


def _moments_from_row(row, names: Sequence[str]) -> Moments:
    p = len(names)
    n = int(row["_n"] or 0)
    mean = np.array([row[f"_m{i}"] if row[f"_m{i}"] is not None else np.nan for i in range(p)], dtype=float)
    cov = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            v = row[f"_c{i}_{j}"]
            cov[i, j] = cov[j, i] = np.nan if v is None else v
    return Moments(list(names), n, mean, cov)


def complete_rows(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.where(all_present(list(names)))


def compute_moments(df: DataFrame, features: Sequence[str], target: str) -> Moments:
    """Moments over rows complete in all features and the target."""
    names = [*features, target]
    row = complete_rows(df, names).agg(*moment_columns(names)).first()
    return _moments_from_row(row, names)


def compute_grouped_moments(
    df: DataFrame, features: Sequence[str], target: str, by: Sequence[str]
) -> dict[tuple, Moments]:
    """Moments per group; one row per group reaches the driver."""
    names = [*features, target]
    rows = complete_rows(df, names).groupBy(*by).agg(*moment_columns(names)).collect()
    return {tuple(r[b] for b in by): _moments_from_row(r, names) for r in rows}


def pooled_moments(groups: DataFrame, names: Sequence[str]) -> Moments:
    """Overall means, and covariances around each group's own means, from a row of ``moment_columns`` per group."""
    total = F.sum("_n")
    figures = [c for c in groups.columns if c[:2] in ("_m", "_c")]
    row = groups.agg(total.alias("_n"), *[(F.sum(F.col("_n") * F.col(c)) / total).alias(c) for c in figures]).first()
    return _moments_from_row(row, names)


def merged_moments(parts: Sequence[Moments]) -> Moments:
    """Moments of all rows together, from those of at least one group of them."""
    n = sum(p.n for p in parts)
    mean = sum(p.n / n * p.mean for p in parts)
    cov = sum(p.n / n * (p.cov + np.outer(p.mean - mean, p.mean - mean)) for p in parts)
    return Moments(list(parts[0].names), n, mean, cov)


@dataclass
class OlsFit:
    """A least-squares fit with its inference."""

    features: list[str]
    target: str
    intercept: bool
    n: int
    rank: int
    coef: np.ndarray
    b0: float
    se: np.ndarray | None
    se_b0: float | None
    sse: float
    sst: float
    dof: int
    s2: float | None
    xtx_inv: np.ndarray | None
    mean_x: np.ndarray
    mean_y: float

    @property
    def k(self) -> int:
        return self.rank + (1 if self.intercept else 0)

    @property
    def r2(self) -> float | None:
        return None if self.sst <= 0 else 1.0 - self.sse / self.sst

    def terms(self) -> list[tuple[str, float, float | None]]:
        out = []
        if self.intercept:
            out.append(("const", self.b0, self.se_b0))
        for i, f in enumerate(self.features):
            out.append((f, float(self.coef[i]), None if self.se is None else float(self.se[i])))
        return out

    def coefficient_rows(self, const_name: str = "const") -> list[tuple]:
        """term, estimate, std_error, t, p, ci_lower, ci_upper."""
        t975 = t_quantile(0.975, self.dof) if self.dof > 0 else None
        rows = []
        for name, est, se in self.terms():
            if name == "const":
                name = const_name
            t = None if not se else est / se
            p = None if t is None else t_two_sided_p(t, self.dof)
            lo = None if (se is None or t975 is None) else est - t975 * se
            hi = None if (se is None or t975 is None) else est + t975 * se
            rows.append((name, float(est), se, t, p, lo, hi))
        return rows

    def summary(self) -> dict:
        n, k = self.n, self.k
        c = 1 if self.intercept else 0
        df_model = self.rank
        df_resid = n - k
        r2 = self.r2
        adj = None if (r2 is None or df_resid <= 0) else 1.0 - (1.0 - r2) * (n - c) / df_resid
        f = fp = None
        if df_resid > 0 and df_model > 0 and self.sse > 0:
            f = ((self.sst - self.sse) / df_model) / (self.sse / df_resid)
            fp = f_upper_tail(f, df_model, df_resid)
        ll = None if self.sse <= 0 or n == 0 else -n / 2.0 * (math.log(2.0 * math.pi * self.sse / n) + 1.0)
        aic = None if ll is None else 2.0 * k - 2.0 * ll
        bic = None if ll is None else k * math.log(n) - 2.0 * ll
        return {
            "n": n,
            "df_model": df_model,
            "df_resid": df_resid,
            "r2": r2,
            "adj_r2": adj,
            "f_stat": f,
            "f_pvalue": fp,
            "log_likelihood": ll,
            "aic": aic,
            "bic": bic,
        }

    def model(self) -> "LinearModel":
        return LinearModel(self.features, float(self.b0), [float(b) for b in self.coef], self.target)


def _cross_products(m: Moments, idx: list[int], yi: int, intercept: bool):
    n = m.n
    cp = m.cov * n
    if not intercept:
        cp = cp + n * np.outer(m.mean, m.mean)
    cxx = cp[np.ix_(idx, idx)]
    cxy = cp[idx, yi]
    cyy = cp[yi, yi]
    return cxx, cxy, cyy


def _solve(cxx: np.ndarray, cxy: np.ndarray):
    """Coefficients, rank and inverse (None when singular) of the normal equations."""
    p = cxx.shape[0]
    if p == 0:
        return np.zeros(0), 0, np.zeros((0, 0))
    d = np.sqrt(np.clip(np.diag(cxx), 0.0, None))
    live = d > 0
    scale = np.where(live, d, 1.0)
    r = cxx / np.outer(scale, scale)
    r[~live, :] = 0.0
    r[:, ~live] = 0.0
    w, v = np.linalg.eigh(r)
    top = max(w.max(), 0.0)
    keep = w > top * RANK_TOLERANCE if top > 0 else np.zeros_like(w, dtype=bool)
    rank = int(keep.sum())
    if rank == p:
        rinv = (v / w) @ v.T
        beta = (rinv @ (cxy / scale)) / scale
        inv = rinv / np.outer(scale, scale)
        return beta, rank, inv
    # Minimum-norm solution in original units over the non-null eigenspace.
    w2, v2 = np.linalg.eigh(cxx)
    order = np.argsort(w2)[::-1][:rank]
    vv = v2[:, order]
    ww = w2[order]
    beta = vv @ ((vv.T @ cxy) / ww) if rank else np.zeros(p)
    return beta, rank, None


def fit_from_moments(
    m: Moments, features: Sequence[str], target: str, intercept: bool = True
) -> OlsFit:
    """Least squares of ``target`` on ``features`` from precomputed moments."""
    if m.n == 0:
        raise ValueError("cannot fit a linear model on zero complete rows")
    idx = [m.index(f) for f in features]
    yi = m.index(target)
    cxx, cxy, cyy = _cross_products(m, idx, yi, intercept)
    beta, rank, inv = _solve(cxx, cxy)
    sse = float(cyy - 2.0 * beta @ cxy + beta @ cxx @ beta) if len(idx) else float(cyy)
    sse = max(sse, 0.0)
    k = rank + (1 if intercept else 0)
    dof = m.n - k
    s2 = sse / dof if dof > 0 else None
    mean_x = m.mean[idx] if idx else np.zeros(0)
    b0 = float(m.mean[yi] - beta @ mean_x) if intercept else 0.0
    se = se_b0 = None
    if inv is not None and s2 is not None:
        se = np.sqrt(np.clip(np.diag(inv) * s2, 0.0, None))
        if intercept:
            se_b0 = float(math.sqrt(max(s2 * (1.0 / m.n + mean_x @ inv @ mean_x), 0.0)))
    return OlsFit(
        list(features), target, intercept, m.n, rank, np.asarray(beta, dtype=float), b0, se, se_b0,
        sse, float(cyy), dof, s2, inv, mean_x, float(m.mean[yi]),
    )


def fit_ols(df: DataFrame, features: Sequence[str], target: str, intercept: bool = True) -> OlsFit:
    """Least squares over the complete rows of ``df`` (one aggregate job)."""
    return fit_from_moments(compute_moments(df, features, target), features, target, intercept)


@dataclass
class LinearModel:
    """Fitted coefficients, applied as a projection; saved as a JSON table."""

    features: list[str]
    intercept: float
    coefficients: list[float]
    target: str | None = None
    meta: dict = field(default_factory=dict)

    def prediction(self) -> Column:
        expr = F.lit(float(self.intercept))
        for f, b in zip(self.features, self.coefficients):
            expr = expr + F.lit(float(b)) * missing_as_null(F.col(f).cast("double"))
        return expr

    def predict(self, df: DataFrame, output: str = "prediction") -> DataFrame:
        return df.withColumn(output, self.prediction())

    def save(self, spark: SparkSession, path: str) -> None:
        payload = json.dumps(
            {"features": self.features, "intercept": self.intercept, "coefficients": self.coefficients,
             "target": self.target, "meta": self.meta}
        )
        write_version(spark.createDataFrame([(payload,)], "model string"), path, partitions=1)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        rows = read_current(spark, path).collect()
        if not rows:
            raise ValueError(f"no model at {path}")
        d = json.loads(rows[0]["model"])
        return cls(d["features"], d["intercept"], d["coefficients"], d.get("target"), d.get("meta") or {})


def coefficient_table(spark: SparkSession, fit: OlsFit, const_name: str = "const") -> DataFrame:
    return spark.createDataFrame(
        fit.coefficient_rows(const_name),
        "term string, estimate double, std_error double, t double, p double, ci_lower double, ci_upper double",
    )


def summary_table(spark: SparkSession, fit: OlsFit) -> DataFrame:
    s = fit.summary()
    return spark.createDataFrame(
        [(s["n"], s["df_model"], s["df_resid"], s["r2"], s["adj_r2"], s["f_stat"], s["f_pvalue"],
          s["log_likelihood"], s["aic"], s["bic"])],
        "n bigint, df_model int, df_resid bigint, r2 double, adj_r2 double, f_stat double, "
        "f_pvalue double, log_likelihood double, aic double, bic double",
    )


def condition_number(m: Moments, features: Sequence[str]) -> float | None:
    """sqrt(max/min eigenvalue) of the uncentred X'X with a constant column."""
    idx = [m.index(f) for f in features]
    n = m.n
    mu = m.mean[idx]
    u = m.cov[np.ix_(idx, idx)] * n + n * np.outer(mu, mu)
    p = len(idx)
    xtx = np.empty((p + 1, p + 1))
    xtx[0, 0] = n
    xtx[0, 1:] = xtx[1:, 0] = n * mu
    xtx[1:, 1:] = u
    w = np.linalg.eigvalsh(xtx)
    if w.min() <= 0:
        return None
    return float(math.sqrt(w.max() / w.min()))


def simple_residuals(
    df: DataFrame, features: Sequence[str], target: str, keys: Sequence[str]
) -> DataFrame:
    """Residuals of one-feature fits ``y = a + b x``: feature, keys..., x, residual.

    Slopes and intercepts of all features come from one aggregate of
    ``regr_slope`` and ``regr_intercept``.
    """
    y = missing_as_null(F.col(target).cast("double"))
    aggs = []
    for i, f in enumerate(features):
        x = missing_as_null(F.col(f).cast("double"))
        aggs += [F.regr_slope(y, x).alias(f"b{i}"), F.regr_intercept(y, x).alias(f"a{i}")]
    row = df.agg(*aggs).first()
    structs = []
    for i, f in enumerate(features):
        x = missing_as_null(F.col(f).cast("double"))
        a, b = row[f"a{i}"], row[f"b{i}"]
        res = y - (F.lit(a) + F.lit(b) * x) if a is not None else F.lit(None).cast("double")
        structs.append(F.struct(F.lit(f).alias("feature"), x.alias("x"), res.alias("residual")))
    out = df.select(*keys, F.inline(F.array(*structs)))
    return out.where(F.col("x").isNotNull() & F.col("residual").isNotNull()).select(
        "feature", *keys, "x", "residual"
    )


def prediction_interval(
    df: DataFrame, x: str, y: str, keys: Sequence[str], level: float = 0.95
) -> DataFrame:
    """Through-origin fit ``y = b x`` with a prediction band per row.

    half-width = t(1 - (1-level)/2, n-1) * sqrt(s2 * (1 + x^2 / sum x^2)).
    """
    xx = missing_as_null(F.col(x).cast("double"))
    yy = missing_as_null(F.col(y).cast("double"))
    rows = df.select(*keys, xx.alias("x"), yy.alias("y")).where(
        F.col("x").isNotNull() & F.col("y").isNotNull()
    )
    s = rows.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"),
        F.sum(F.col("y") * F.col("y")).alias("syy"),
    ).first()
    n, sxx, sxy, syy = int(s["n"]), s["sxx"], s["sxy"], s["syy"]
    if n < 2 or not sxx:
        raise ValueError("prediction interval needs at least two rows with nonzero x")
    b = sxy / sxx
    sse = max(syy - 2 * b * sxy + b * b * sxx, 0.0)
    s2 = sse / (n - 1)
    tq = t_quantile(1.0 - (1.0 - level) / 2.0, n - 1)
    fitted = F.lit(b) * F.col("x")
    half = F.lit(tq) * F.sqrt(F.lit(s2) * (1.0 + F.col("x") * F.col("x") / F.lit(sxx)))
    return rows.select(
        *keys, "x", "y", fitted.alias("fitted"), (fitted - half).alias("lower"), (fitted + half).alias("upper")
    )
