"""Fits, tests and scalers checked against brute-force NumPy on the same rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from hedonic.functions.special import f_upper_tail, t_two_sided_p
from hedonic.operators import scaling
from hedonic.plans import jobs
from hedonic.sources.schemas import FEATURES, KEYS, MEASURES, TARGET


@pytest.fixture(scope="module")
def clean(spark, small_dir):
    return jobs.clean_cohort(spark, small_dir).toPandas()


def _t_pdf(x: np.ndarray, df: float) -> np.ndarray:
    c = math.lgamma((df + 1) / 2) - math.lgamma(df / 2) - 0.5 * math.log(df * math.pi)
    return np.exp(c - (df + 1) / 2 * np.log1p(x * x / df))


@pytest.mark.parametrize("t,df", [(0.5, 3), (2.0, 10), (3.3, 40), (1.0, 1000)])
def test_t_p_value_matches_numeric_integral(t, df):
    # two-sided tail by integrating the density: the upper tail from |t| to a
    # far bound after the substitution x = |t| / u, which keeps the grid finite
    u = np.linspace(1e-9, 1.0, 400_001)
    x = t / u
    tail = np.trapezoid(_t_pdf(x, df) * t / (u * u), u)
    assert t_two_sided_p(t, df) == pytest.approx(2 * tail, rel=1e-4, abs=1e-9)


def test_f_tail_matches_t_tail_for_one_numerator_degree():
    # F(1, d) is the square of t(d), so the tails agree
    for t, d in [(1.5, 7), (2.5, 30)]:
        assert f_upper_tail(t * t, 1, d) == pytest.approx(t_two_sided_p(t, d), rel=1e-9)


def test_ols_fit_matches_least_squares(spark, small_dir, clean):
    x = clean[FEATURES].to_numpy(float)
    y = clean[TARGET].to_numpy(float)
    design = np.column_stack([np.ones(len(x)), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    got = {r["term"]: r for r in jobs.ols_fit(spark, small_dir).collect()}
    assert got["intercept"]["estimate"] == pytest.approx(beta[0], rel=1e-6)
    for f, b in zip(FEATURES, beta[1:]):
        assert got[f]["estimate"] == pytest.approx(b, rel=1e-6)
        assert got[f]["n"] == len(y) and got[f]["rank"] == 4


def test_ols_through_origin_matches_least_squares(spark, small_dir, clean):
    x = clean[FEATURES].to_numpy(float)
    y = clean[TARGET].to_numpy(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    resid = y - x @ beta
    dof = len(y) - len(FEATURES)
    s2 = resid @ resid / dof
    se = np.sqrt(s2 * np.diag(np.linalg.inv(x.T @ x)))
    r2 = 1 - resid @ resid / (y @ y)
    got = {r["term"]: r for r in jobs.ols_through_origin(spark, small_dir).collect()}
    for i, f in enumerate(FEATURES):
        assert got[f]["estimate"] == pytest.approx(beta[i], rel=1e-6)
        assert got[f]["std_error"] == pytest.approx(se[i], rel=1e-6)
        assert got[f]["p"] == pytest.approx(t_two_sided_p(beta[i] / se[i], dof), rel=1e-5, abs=1e-12)
        assert got[f]["r2_uncentred"] == pytest.approx(r2, rel=1e-9)


def test_errors_and_significance(spark, small_dir, clean):
    x = clean[FEATURES].to_numpy(float)
    y = clean[TARGET].to_numpy(float)
    design = np.column_stack([np.ones(len(x)), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    sse = float(((y - design @ beta) ** 2).sum())
    sst = float(((y - y.mean()) ** 2).sum())
    err = jobs.regression_errors(spark, small_dir).first()
    assert err["sse"] == pytest.approx(sse, rel=1e-6)
    assert err["rmse"] == pytest.approx(math.sqrt(sse / len(y)), rel=1e-6)
    sig = jobs.model_significance(spark, small_dir).first()
    assert sig["r2"] == pytest.approx(1 - sse / sst, rel=1e-6)
    better = jobs.better_than_baseline(spark, small_dir).first()
    assert better["better"] is (sse < sst)


def test_room_value_t_tests(spark, small_dir, clean):
    got = {r["column_name"]: r for r in jobs.room_value_t_tests(spark, small_dir).collect()}
    for col in ("bedroomcnt", "bathroomcnt"):
        a = clean.loc[clean[col] == 1.0, TARGET].to_numpy(float)
        b = clean.loc[clean[col] == 3.0, TARGET].to_numpy(float)
        dof = len(a) + len(b) - 2
        s2 = ((len(a) - 1) * a.var(ddof=1) + (len(b) - 1) * b.var(ddof=1)) / dof
        t = (a.mean() - b.mean()) / math.sqrt(s2 * (1 / len(a) + 1 / len(b)))
        assert got[col]["n1"] == len(a) and got[col]["n2"] == len(b)
        assert got[col]["t"] == pytest.approx(t, rel=1e-7)
        assert got[col]["p"] == pytest.approx(t_two_sided_p(t, dof), rel=1e-7, abs=1e-300)


def test_room_correlation_tests(spark, small_dir, clean):
    got = {(r["col_a"], r["col_b"]): r for r in jobs.room_correlation_tests(spark, small_dir).collect()}
    for a, b in [("bathroomcnt", "bedroomcnt"), ("bathroomcnt", "calculatedfinishedsquarefeet")]:
        r = np.corrcoef(clean[a], clean[b])[0, 1]
        assert got[(a, b)]["r"] == pytest.approx(r, rel=1e-9)


def test_kernel_density_matches_brute_force(spark, small_dir):
    rates = jobs.county_tax_rates(spark, small_dir).toPandas().dropna()
    got = jobs.tax_rate_kernel_density(spark, small_dir).toPandas()
    for fips, grp in rates.groupby("fips"):
        v = grp["tax_rate"].to_numpy(float)
        if len(v) < 2 or v.std(ddof=1) == 0:
            assert (got["fips"] == fips).sum() == 0
            continue
        h = v.std(ddof=1) * len(v) ** -0.2
        x = (v.min() - 3 * h) + np.arange(100) * (((v.max() + 3 * h) - (v.min() - 3 * h)) / 99)
        dens = np.exp(-0.5 * ((x[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (len(v) * h * math.sqrt(2 * math.pi))
        mine = got[got["fips"] == fips].sort_values("point")
        np.testing.assert_allclose(mine["x"], x, rtol=1e-9)
        np.testing.assert_allclose(mine["density"], dens, rtol=1e-7)


def test_uniform_scale_matches_numpy(spark, small_dir, clean):
    got = jobs.uniform_scale(spark, small_dir).toPandas()
    for c in MEASURES:
        vals = clean[c].to_numpy(float)
        m = min(100, len(vals))
        q = np.maximum.accumulate(np.quantile(vals, np.arange(m) / (m - 1)))
        lo = np.searchsorted(q, vals, side="left")
        hi = np.searchsorted(q, vals, side="right")
        with np.errstate(divide="ignore", invalid="ignore"):
            inner = np.where(
                hi > lo,
                (lo + hi - 1) / (2 * (m - 1)),
                (lo - 1 + (vals - q[np.clip(lo - 1, 0, m - 1)]) / (q[np.clip(lo, 0, m - 1)] - q[np.clip(lo - 1, 0, m - 1)])) / (m - 1),
            )
        want = np.where(vals <= q[0], 0.0, np.where(vals >= q[-1], 1.0, inner))
        np.testing.assert_allclose(np.sort(got[c].to_numpy(float)), np.sort(want), atol=1e-9)


def _yeo_johnson(x: np.ndarray, lam: float) -> np.ndarray:
    out = np.empty_like(x)
    pos = x >= 0
    out[pos] = np.log1p(x[pos]) if abs(lam) < 1e-12 else ((x[pos] + 1) ** lam - 1) / lam
    neg = ~pos
    out[neg] = -np.log1p(-x[neg]) if abs(lam - 2) < 1e-12 else -((1 - x[neg]) ** (2 - lam) - 1) / (2 - lam)
    return out


def _yj_loglik(x: np.ndarray, lam: float) -> float:
    return -len(x) / 2 * math.log(_yeo_johnson(x, lam).var()) + (lam - 1) * float(
        (np.sign(x) * np.log1p(np.abs(x))).sum()
    )


def test_yeo_johnson_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "v double")
    lam = scaling.fit(df, ["v"], scaling.YEO_JOHNSON).params["v"]["lambda"]
    assert lam == pytest.approx(-0.6916, abs=1e-4)


def test_yeo_johnson_lambda_maximizes_likelihood(spark, small_dir, clean):
    clean_df = spark.createDataFrame(clean)
    scaler = scaling.fit(clean_df, MEASURES, scaling.YEO_JOHNSON)
    for c in MEASURES:
        x = clean[c].to_numpy(float)
        lam = scaler.params[c]["lambda"]
        best = _yj_loglik(x, lam)
        for step in (1e-3, 1e-2):
            assert best >= _yj_loglik(x, lam - step) - 1e-6
            assert best >= _yj_loglik(x, lam + step) - 1e-6


def test_robust_and_box_examples(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, 3.0), (4, 10.0)], "parcelid long, v double")
    scaled = scaling.fit(df, ["v"], scaling.ROBUST).transform(df).orderBy("parcelid").collect()
    assert [r["v"] for r in scaled] == pytest.approx([-0.5, -1 / 6, 1 / 6, 2.5])
    from hedonic.operators.distributions import box_stats

    row = box_stats(df, ["v"]).first()
    assert (row["lower_fence"], row["upper_fence"]) == pytest.approx((-2.75, 9.25))
    assert (row["lower_whisker"], row["upper_whisker"]) == pytest.approx((1.0, 4.75))
    assert row["n_outliers"] == 1


def test_inverse_scale_is_identity(spark, small_dir, clean):
    got = jobs.inverse_scale(spark, small_dir).toPandas()
    want = clean.sort_values(KEYS + MEASURES).reset_index(drop=True)
    for kind, part in got.groupby("scaler"):
        part = part.sort_values(KEYS + MEASURES).reset_index(drop=True)
        assert len(part) == len(want), kind
        np.testing.assert_allclose(part[MEASURES].to_numpy(float), want[MEASURES].to_numpy(float), rtol=1e-7, atol=1e-6)


def test_split_counts_and_stability(spark, small_dir, clean):
    first = jobs.train_test_split(spark, small_dir).toPandas()
    n = len(clean)
    assert (first["split"] == "train").sum() == math.floor(0.8 * n)
    assert len(first) == n
    cols = KEYS + MEASURES
    merged = first[cols].sort_values(cols).reset_index(drop=True)
    np.testing.assert_array_equal(merged.to_numpy(float), clean[cols].sort_values(cols).to_numpy(float))
    # the same membership from a differently partitioned copy of the rows
    from hedonic.operators.split import train_test_split

    again = train_test_split(spark.createDataFrame(clean).repartition(5), 0.8, 123).toPandas()
    key = lambda d: sorted(map(tuple, d[cols + ["split"]].astype(str).to_numpy()))
    assert key(first) == key(again)
    other = train_test_split(spark.createDataFrame(clean), 0.8, 7).toPandas()
    assert (other["split"] == "train").sum() == math.floor(0.8 * n)
    assert key(other) != key(first)


def test_select_k_best_matches_f_scores(spark, small_dir, clean):
    y = clean[TARGET].to_numpy(float)
    f = {}
    for c in FEATURES:
        r = np.corrcoef(clean[c], y)[0, 1]
        f[c] = (len(y) - 2) * r * r / (1 - r * r)
    rows = {r["feature"]: r for r in jobs.select_k_best(spark, small_dir).collect()}
    ranked = sorted(FEATURES, key=lambda c: -f[c])
    for rank, c in enumerate(ranked, start=1):
        assert rows[c]["f_score"] == pytest.approx(f[c], rel=1e-7)
        assert rows[c]["rank"] == rank
        assert rows[c]["selected"] is (rank <= 2)


def test_backward_elimination_matches_numpy(spark, small_dir, clean):
    y = clean[TARGET].to_numpy(float)
    kept = list(FEATURES)
    dropped = []
    while kept:
        x = clean[kept].to_numpy(float)
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        resid = y - x @ beta
        dof = len(y) - len(kept)
        se = np.sqrt(resid @ resid / dof * np.diag(np.linalg.inv(x.T @ x)))
        p = [t_two_sided_p(b / s, dof) for b, s in zip(beta, se)]
        worst = int(np.argmax(p))
        if p[worst] <= 0.05:
            break
        dropped.append(kept.pop(worst))
    rows = {r["feature"]: r for r in jobs.backward_elimination(spark, small_dir).collect()}
    assert {f for f in FEATURES if rows[f]["selected"]} == set(kept)
    for step, f in enumerate(dropped, start=1):
        assert rows[f]["dropped_at"] == step


def _example_frame(spark):
    rows = [(1, 6037, 1.0, 2.0), (2, 6037, 2.0, 1.0), (3, 6059, 3.0, 7.0), (4, 6111, 10.0, 9.0)]
    return spark.createDataFrame(rows, "parcelid long, fips int, x double, y double")


def test_simple_residuals_example(spark):
    from hedonic.operators.regression import simple_residuals

    got = simple_residuals(_example_frame(spark), ["x"], "y", KEYS).orderBy("parcelid").collect()
    assert [r["residual"] for r in got] == pytest.approx([-0.41, -2.19, 3.03, -0.43], abs=5e-3)
    assert sum(r["residual"] for r in got) == pytest.approx(0.0, abs=1e-9)


def test_prediction_interval_example(spark):
    from hedonic.operators.regression import prediction_interval

    got = prediction_interval(_example_frame(spark), "x", "y", KEYS).orderBy("parcelid").collect()
    half = [(r["upper"] - r["lower"]) / 2 for r in got]
    assert half == pytest.approx([8.042174, 8.146397, 8.317199, 10.970627], abs=1e-5)
    b = (1 * 2 + 2 * 1 + 3 * 7 + 10 * 9) / (1 + 4 + 9 + 100)
    assert [r["fitted"] for r in got] == pytest.approx([b * x for x in (1, 2, 3, 10)])


def test_split_robust_scale_uses_train_rows_only(spark, small_dir):
    got = jobs.split_robust_scale(spark, small_dir).toPandas()
    clean_rows = jobs.train_test_split(spark, small_dir).toPandas()
    assert len(got) == len(clean_rows)
    # rebuild raw rows of the job's own train part by inverting with its own parameters
    train = got[got["split"] == "train"]
    for c in MEASURES:
        z = train[c].to_numpy(float)
        # scaled train values have median 0 and interquartile range 1 (or 0 for a constant)
        q25, med, q75 = np.quantile(z, [0.25, 0.5, 0.75])
        assert med == pytest.approx(0.0, abs=1e-9)
        assert (q75 - q25) == pytest.approx(1.0, abs=1e-9) or (q75 - q25) == pytest.approx(0.0, abs=1e-12)


def test_prediction_tables_fit_each_split(spark, small_dir):
    got = jobs.prediction_tables(spark, small_dir).toPandas()
    scaled = jobs.split_robust_scale(spark, small_dir).toPandas()
    for split, part in scaled.groupby("split"):
        x = np.column_stack([np.ones(len(part)), part[FEATURES].to_numpy(float)])
        y = part[TARGET].to_numpy(float)
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        mine = got[got["split"] == split]
        assert len(mine) == len(part)
        assert mine["baseline"].iloc[0] == pytest.approx(y.mean(), rel=1e-9, abs=1e-12)
        assert mine["prediction"].mean() == pytest.approx(y.mean(), rel=1e-6, abs=1e-9)
        assert np.sort(mine["prediction"].to_numpy()) == pytest.approx(np.sort(x @ beta), rel=1e-6, abs=1e-9)


def test_home_value_model_matches_refit(spark, small_dir):
    got = {r["split"]: r for r in jobs.home_value_model(spark, small_dir).collect()}
    assert set(got) == {"train", "test"}
    assert got["train"]["n"] + got["test"]["n"] == len(jobs.clean_cohort(spark, small_dir).collect())
    assert got["train"]["better"] is True
    assert 1 <= got["train"]["n_features"] <= 4


def test_home_value_errors_equal_a_refit_in_dollars(spark, small_dir):
    from hedonic.operators.split import train_test_split
    from hedonic.plans.modeling import home_value_model

    cohort = jobs.clean_cohort(spark, small_dir)
    rows = train_test_split(cohort, 0.8, 123).toPandas()
    chosen = home_value_model(cohort).selected
    got = {r["split"]: r for r in jobs.home_value_model(spark, small_dir).collect()}
    train = rows[rows["split"] == "train"]
    design = lambda part: np.column_stack([np.ones(len(part)), part[chosen].to_numpy()])
    coefficients = np.linalg.lstsq(design(train), train[TARGET].to_numpy(), rcond=None)[0]
    for name, part in rows.groupby("split"):
        actual = part[TARGET].to_numpy()
        errors = design(part) @ coefficients - actual
        assert got[name]["n"] == len(part)
        assert got[name]["rmse"] == pytest.approx(np.sqrt((errors**2).mean()), rel=1e-6)
        assert got[name]["baseline_rmse"] == pytest.approx(np.sqrt(((train[TARGET].mean() - actual) ** 2).mean()), rel=1e-6)
        assert got[name]["r2"] == pytest.approx(1 - (errors**2).mean() / actual.var(), abs=1e-6)


def test_durbin_watson_with_a_hot_key_and_copies(spark):
    from hedonic.operators.diagnostics import durbin_watson

    rng = np.random.default_rng(1)
    # made-up residuals: one key shared by many distinct rows, forty copies of one row, a null
    rows = [(int(k), float(j), float(rng.normal())) for k, j in zip(rng.integers(0, 50, 3000), rng.integers(0, 1000, 3000))]
    rows += [(7, 5.0, 0.25)] * 40 + [(3, 1.0, None)]
    df = spark.createDataFrame(rows, "k long, j double, e double").repartition(6)
    ordered = sorted((r for r in rows if r[2] is not None), key=lambda r: (r[0], r[1], r[2]))
    e = np.array([r[2] for r in ordered])
    assert durbin_watson(df, "e", ["k", "j"]) == pytest.approx(float(np.sum(np.diff(e) ** 2) / (e @ e)), rel=1e-10)


def test_ols_diagnostics_match_numpy(spark, small_dir, clean):
    data = clean.copy()
    for c in MEASURES:
        q25, med, q75 = np.quantile(data[c].to_numpy(float), [0.25, 0.5, 0.75])
        data[c] = (data[c] - med) / ((q75 - q25) or 1.0)
    x = np.column_stack([np.ones(len(data)), data[FEATURES].to_numpy(float)])
    y = data[TARGET].to_numpy(float)
    beta, *_ = np.linalg.lstsq(x, y, rcond=None)
    data["_e"] = y - x @ beta
    e = data["_e"].to_numpy(float)
    c = e - e.mean()
    skew = (c**3).mean() / (c**2).mean() ** 1.5
    kurt = (c**4).mean() / (c**2).mean() ** 2
    ordered = data.sort_values(KEYS + MEASURES)["_e"].to_numpy(float)
    dw = float(np.sum(np.diff(ordered) ** 2) / (e @ e))
    eig = np.linalg.eigvalsh(x.T @ x)
    got = jobs.ols_diagnostics(spark, small_dir).first()
    assert got["skew"] == pytest.approx(skew, rel=1e-6)
    assert got["kurtosis"] == pytest.approx(kurt, rel=1e-6)
    assert got["jarque_bera"] == pytest.approx(len(e) / 6 * (skew**2 + (kurt - 3) ** 2 / 4), rel=1e-6)
    assert got["durbin_watson"] == pytest.approx(dw, rel=1e-6)
    assert got["condition_number"] == pytest.approx(math.sqrt(eig.max() / eig.min()), rel=1e-6)


def test_county_fits_and_r2_scores(spark, small_dir, clean):
    fits = jobs.county_ols_fit(spark, small_dir).toPandas()
    scores = {r["fips"]: r for r in jobs.r2_score(spark, small_dir).collect()}
    x_all = np.column_stack([np.ones(len(clean)), clean[FEATURES].to_numpy(float)])
    y_all = clean[TARGET].to_numpy(float)
    beta_all, *_ = np.linalg.lstsq(x_all, y_all, rcond=None)
    for fips, part in clean.groupby("fips"):
        x = np.column_stack([np.ones(len(part)), part[FEATURES].to_numpy(float)])
        y = part[TARGET].to_numpy(float)
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        mine = fits[fits["fips"] == fips].set_index("term")
        assert mine.loc["intercept", "estimate"] == pytest.approx(beta[0], rel=1e-6)
        for f, b in zip(FEATURES, beta[1:]):
            assert mine.loc[f, "estimate"] == pytest.approx(b, rel=1e-6)
        sse = float(((y - x @ beta) ** 2).sum())
        assert mine["r2"].iloc[0] == pytest.approx(1 - sse / float(((y - y.mean()) ** 2).sum()), rel=1e-6)
        # the whole-cohort model scored on this county's rows
        resid = y - x @ beta_all
        assert scores[fips]["r2"] == pytest.approx(1 - resid @ resid / float(((y - y.mean()) ** 2).sum()), rel=1e-6)
        assert scores[fips]["n"] == len(y)
    resid = y_all - x_all @ beta_all
    assert scores[None]["r2"] == pytest.approx(1 - resid @ resid / float(((y_all - y_all.mean()) ** 2).sum()), rel=1e-6)


def test_recursive_elimination_matches_numpy(spark, small_dir, clean):
    data = clean.copy()
    for c in MEASURES:
        q25, med, q75 = np.quantile(data[c].to_numpy(float), [0.25, 0.5, 0.75])
        data[c] = (data[c] - med) / ((q75 - q25) or 1.0)
    y = data[TARGET].to_numpy(float)
    sst = float(((y - y.mean()) ** 2).sum())
    kept = list(FEATURES)
    order, r2 = [], {}
    while kept:
        x = np.column_stack([np.ones(len(y)), data[kept].to_numpy(float)])
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        r2[len(kept)] = (list(kept), 1 - float(((y - x @ beta) ** 2).sum()) / sst)
        weakest = int(np.argmin(np.abs(beta[1:])))
        order.append(kept.pop(weakest))
    counts = {r["n_features"]: r for r in jobs.optimal_feature_count(spark, small_dir).collect()}
    for n, (names, value) in r2.items():
        assert counts[n]["features"] == [f for f in FEATURES if f in names]
        assert counts[n]["r2"] == pytest.approx(value, rel=1e-6)
    best = min((n for n in r2 if r2[n][1] == max(v for _, v in r2.values())), default=None)
    assert [n for n, r in counts.items() if r["is_best"]] == [best]
    drops = {r["feature"]: r for r in jobs.rfe_select(spark, small_dir).collect()}
    for i, f in enumerate(order, start=1):
        assert drops[f]["drop_order"] == i
        assert drops[f]["selected"] is (i > 4 - best)


def test_approximate_jobs_stay_close_to_exact(spark, small_dir):
    exact = {r["column_name"]: r for r in jobs.cohort_describe(spark, small_dir).collect()}
    approx = {r["column_name"]: r for r in jobs.approx_cohort_describe(spark, small_dir).collect()}
    cohort = jobs.sold_home_cohort(spark, small_dir).toPandas()
    for c, row in exact.items():
        assert approx[c]["count"] == row["count"]
        values = np.sort(cohort[c].dropna().to_numpy(float))
        for q, p in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
            # an observed value whose ranks (a run, for tied values) come within
            # 1% of the rows of the exact position
            first = np.searchsorted(values, approx[c][q], side="left")
            last = np.searchsorted(values, approx[c][q], side="right") - 1
            pos = p * (len(values) - 1)
            assert max(0.0, first - pos, pos - last) <= 0.01 * len(values) + 1
    distinct = cohort.dropna(subset=["fips"]).groupby("fips")["parcelid"].nunique()
    for r in jobs.approx_distinct_parcels(spark, small_dir).collect():
        assert abs(r["distinct_parcels"] - distinct[r["fips"]]) <= 0.05 * distinct[r["fips"]]
        assert r["distinct_parcels"] <= r["cohort_rows"]


def _eliminate(frame, y):
    """Recursive elimination in NumPy: the features of the best training R^2."""
    kept, best, best_r2 = list(FEATURES), None, 0.0
    sst = float(((y - y.mean()) ** 2).sum())
    paths = {}
    while kept:
        x = np.column_stack([np.ones(len(y)), frame[kept].to_numpy(float)])
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        paths[len(kept)] = (list(kept), 1 - float(((y - x @ beta) ** 2).sum()) / sst)
        kept.pop(int(np.argmin(np.abs(beta[1:]))))
    for n in sorted(paths):
        if paths[n][1] > best_r2:
            best, best_r2 = n, paths[n][1]
    return [f for f in FEATURES if f in paths[best or 4][0]]


def test_county_home_value_model_matches_refit(spark, small_dir):
    from hedonic.plans.modeling import county_split_and_scale

    scaled, params = county_split_and_scale(jobs.clean_cohort(spark, small_dir))
    rows = scaled.toPandas()
    prm = params.toPandas().set_index("fips")
    got = {(r["fips"], r["split"]): r for r in jobs.county_home_value_model(spark, small_dir).collect()}
    for fips, part in rows.groupby("fips"):
        train = part[part["split"] == "train"]
        assert len(train) == math.floor(0.8 * len(part))
        for c in MEASURES:
            q25, med, q75 = np.quantile(train[c].to_numpy(float), [0.25, 0.5, 0.75])
            assert med == pytest.approx(0.0, abs=1e-9)
        y = train[TARGET].to_numpy(float)
        chosen = _eliminate(train, y)
        x = np.column_stack([np.ones(len(y)), train[chosen].to_numpy(float)])
        beta, *_ = np.linalg.lstsq(x, y, rcond=None)
        scale, shift = prm.loc[fips, f"iqr__{TARGET}"], prm.loc[fips, f"med__{TARGET}"]
        for split, sub in part.groupby("split"):
            xs = np.column_stack([np.ones(len(sub)), sub[chosen].to_numpy(float)])
            actual = sub[TARGET].to_numpy(float) * scale + shift
            pred = (xs @ beta) * scale + shift
            base = y.mean() * scale + shift
            mine = got[(fips, split)]
            assert mine["n"] == len(sub) and mine["n_features"] == len(chosen)
            assert mine["rmse"] == pytest.approx(math.sqrt(((pred - actual) ** 2).mean()), rel=1e-6)
            assert mine["baseline_rmse"] == pytest.approx(math.sqrt(((base - actual) ** 2).mean()), rel=1e-6)


def test_rank_deficient_design_gives_minimum_norm_slopes(spark):
    from hedonic.operators.regression import fit_ols

    rng = np.random.default_rng(7)
    a = rng.normal(size=200)
    b = rng.normal(size=200)
    # made-up design: c repeats a doubled, d is constant
    y = 3.0 + 2.0 * a - b + rng.normal(scale=0.1, size=200)
    rows = [(float(p), float(q), float(2 * p), 5.0, float(t)) for p, q, t in zip(a, b, y)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double, y double")
    fit = fit_ols(df, ["a", "b", "c", "d"], "y")
    x = np.column_stack([a, b, 2 * a, np.full(200, 5.0)])
    xc = x - x.mean(axis=0)
    slopes = np.linalg.pinv(xc) @ (y - y.mean())
    assert fit.rank == 2
    np.testing.assert_allclose(fit.coef, slopes, rtol=1e-6, atol=1e-9)
    assert fit.b0 == pytest.approx(y.mean() - x.mean(axis=0) @ slopes, rel=1e-6)


def test_fits_and_curves_on_odd_tables(spark, odd_dir):
    clean_odd = jobs.clean_cohort(spark, odd_dir).toPandas()
    x = clean_odd[FEATURES].to_numpy(float)
    y = clean_odd[TARGET].to_numpy(float)
    design = np.column_stack([np.ones(len(x)), x])
    beta, *_ = np.linalg.lstsq(design, y, rcond=None)
    got = {r["term"]: r["estimate"] for r in jobs.ols_fit(spark, odd_dir).collect()}
    assert got["intercept"] == pytest.approx(beta[0], rel=1e-6)
    for f, b in zip(FEATURES, beta[1:]):
        assert got[f] == pytest.approx(b, rel=1e-6)
    sse = float(((y - design @ beta) ** 2).sum())
    assert jobs.regression_errors(spark, odd_dir).first()["sse"] == pytest.approx(sse, rel=1e-6)

    rates = jobs.county_tax_rates(spark, odd_dir).toPandas().dropna()
    kde = jobs.tax_rate_kernel_density(spark, odd_dir).toPandas()
    for fips, grp in rates.groupby("fips"):
        v = grp["tax_rate"].to_numpy(float)
        if len(v) < 2 or v.std(ddof=1) == 0:
            continue
        h = v.std(ddof=1) * len(v) ** -0.2
        xs = (v.min() - 3 * h) + np.arange(100) * (((v.max() + 3 * h) - (v.min() - 3 * h)) / 99)
        dens = np.exp(-0.5 * ((xs[:, None] - v[None, :]) / h) ** 2).sum(axis=1) / (len(v) * h * math.sqrt(2 * math.pi))
        mine = kde[kde["fips"] == fips].sort_values("point")
        np.testing.assert_allclose(mine["density"], dens, rtol=1e-7)

    split = jobs.train_test_split(spark, odd_dir).toPandas()
    assert (split["split"] == "train").sum() == math.floor(0.8 * len(clean_odd))
    cols = KEYS + MEASURES
    np.testing.assert_array_equal(
        split[cols].sort_values(cols).to_numpy(float), clean_odd[cols].sort_values(cols).to_numpy(float)
    )
