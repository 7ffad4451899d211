"""Follow-up studies against NumPy recomputations over the same rows."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from hedonic.plans import jobs, studies
from hedonic.session import output_folder
from hedonic.sources.schemas import FEATURES, KEYS, MEASURES, TARGET
from hedonic.sources.sinks import read_current


@pytest.fixture(scope="module")
def roll(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/parcels.parquet").toPandas()


@pytest.fixture(scope="module")
def feed(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/parcel_transactions.parquet").toPandas()


@pytest.fixture(scope="module")
def scaled(spark, small_dir):
    return jobs.split_robust_scale(spark, small_dir).toPandas()


def _sold(roll, feed, start="2017-05-01", end="2017-06-30"):
    dates = pd.to_datetime(feed["transactiondate"])
    return feed[(dates >= start) & (dates <= end)].merge(roll[roll["propertylandusetypeid"] == 261], on="parcelid")


def _fit(x, y):
    design = np.column_stack([np.ones(len(x)), x])
    return np.linalg.lstsq(design, y, rcond=None)[0]


def _apply(beta, x):
    return beta[0] + np.asarray(x, float) @ beta[1:]


def _rmse(a, b):
    return float(np.sqrt(np.mean((np.asarray(a, float) - b) ** 2)))


def test_scaled_k_best_scores_training_rows_only(spark, small_dir, scaled):
    train = scaled[scaled["split"] == "train"]
    got = {r["feature"]: r for r in studies.scaled_select_k_best(spark, small_dir).collect()}
    r = {f: np.corrcoef(train[f], train[TARGET])[0, 1] for f in FEATURES}
    for f in FEATURES:
        assert got[f]["f_score"] == pytest.approx((len(train) - 2) * r[f] ** 2 / (1 - r[f] ** 2), rel=1e-8)
    assert {f for f in FEATURES if got[f]["selected"]} == set(sorted(FEATURES, key=lambda f: -abs(r[f]))[:2])


def test_reduced_frames_hold_the_wanted_number_of_features(spark, small_dir, scaled):
    got = studies.rfe_reduced_frames(spark, small_dir, 2).toPandas()
    kept = [f for f in FEATURES if got[f].notna().any()]
    assert len(kept) == 2 and len(got) == len(scaled)
    order = ["split", *KEYS, *kept, TARGET]
    pd.testing.assert_frame_equal(
        got[order].sort_values(order, ignore_index=True), scaled[order].sort_values(order, ignore_index=True)
    )
    train = read_current(spark, f"{output_folder(spark, small_dir, 'rfe_reduced_frames')}/train")
    assert set(train.columns) == {*KEYS, *kept, TARGET} and train.count() == (scaled["split"] == "train").sum()


def test_rate_frequencies_follow_count_then_rate(spark, small_dir):
    rates = jobs.county_tax_rates(spark, small_dir).toPandas().dropna(subset=["fips", "tax_rate"])
    want = rates.groupby(["fips", "tax_rate"]).size().reset_index(name="n").sort_values(["fips", "n", "tax_rate"], ascending=[True, False, True])
    want["rank"] = want.groupby("fips").cumcount() + 1
    got = studies.county_tax_rate_frequencies(spark, small_dir).toPandas()
    np.testing.assert_array_equal(got.to_numpy(float), want.to_numpy(float))


def test_unassessed_homes_get_an_interval(spark, small_dir, roll):
    clean = jobs.clean_cohort(spark, small_dir).toPandas()
    x, y = clean[FEATURES].to_numpy(float), clean[TARGET].to_numpy(float)
    beta = _fit(x, y)
    s2 = ((y - _apply(beta, x)) ** 2).sum() / (len(y) - 5)
    inverse = np.linalg.inv((x - x.mean(0)).T @ (x - x.mean(0)))
    homes = roll[(roll["propertylandusetypeid"] == 261) & roll[TARGET].isna()].set_index("parcelid").sort_index()
    got = studies.unassessed_home_estimates(spark, small_dir).toPandas().set_index("parcelid").sort_index()
    assert list(got.index) == list(homes.index) and len(got)
    value = _apply(beta, homes[FEATURES])
    away = homes[FEATURES].to_numpy(float) - x.mean(0)
    error = np.sqrt(s2 * (1 + 1 / len(y) + np.einsum("ij,jk,ik->i", away, inverse, away)))
    np.testing.assert_allclose(got["estimated_value"], value, rtol=1e-7)
    t = ((got["upper"] - got["lower"]) / 2 / error).dropna()
    assert t.min() == pytest.approx(t.max(), rel=1e-7) and 1.95 < t.min() < 2.1


def test_error_drivers(spark, small_dir, roll, feed):
    sold = _sold(roll, feed).dropna(subset=["logerror"])
    got = studies.estimate_error_drivers(spark, small_dir).toPandas().set_index(["driver", "level"]).sort_index()
    for driver in ("fips", *FEATURES):
        rows = sold.dropna(subset=[driver])
        level = rows[driver].astype(float)
        if "square" in driver:
            level = 1.0 + sum((level > q).astype(float) for q in np.quantile(level, [0.25, 0.5, 0.75]))
        want = rows["logerror"].groupby(level).agg(["size", "mean", lambda e: e.abs().mean()])
        np.testing.assert_allclose(got.loc[driver].to_numpy(float), want.to_numpy(float), rtol=1e-9, atol=1e-12)


def test_later_sales_use_the_saved_model(spark, small_dir, roll, feed, scaled):
    clean = jobs.train_test_split(spark, small_dir).toPandas()
    train = clean[clean["split"] == "train"]
    selected = [f for f in FEATURES if studies.rfe_reduced_frames(spark, small_dir).where(f"{f} IS NOT NULL").count()]
    beta = _fit(train[selected].to_numpy(float), train[TARGET].to_numpy(float))
    later = _sold(roll, feed, "2017-07-01", "2100-01-01").dropna(subset=[*KEYS, *MEASURES])
    month = pd.to_datetime(later["transactiondate"]).dt.strftime("%Y-%m-01")
    got = {str(r["month"]): r for r in studies.later_sales_validation(spark, small_dir).collect()}
    assert set(got) == set(month) and got
    for name, rows in later.groupby(month):
        assert got[name]["n"] == len(rows)
        assert got[name]["rmse"] == pytest.approx(_rmse(rows[TARGET], _apply(beta, rows[selected])), rel=1e-6)
        assert got[name]["baseline_rmse"] == pytest.approx(_rmse(rows[TARGET], train[TARGET].mean()), rel=1e-6)


def test_selection_and_scaler_comparisons(spark, small_dir):
    rows = jobs.train_test_split(spark, small_dir).toPandas()
    train, test = rows[rows["split"] == "train"], rows[rows["split"] == "test"]
    methods = studies.feature_selection_comparison(spark, small_dir).collect()
    assert [r["method"] for r in methods] == ["all", "backward", "k_best", "rfe"]
    for r in methods:
        beta = _fit(train[r["features"]].to_numpy(float), train[TARGET].to_numpy(float))
        assert r["train_rmse"] == pytest.approx(_rmse(train[TARGET], _apply(beta, train[r["features"]])), rel=1e-7)
        assert r["test_rmse"] == pytest.approx(_rmse(test[TARGET], _apply(beta, test[r["features"]])), rel=1e-7)
    assert [r["is_best"] for r in methods].count(True) == 1
    scalers = {r["scaler"]: r for r in studies.scaler_comparison(spark, small_dir).collect()}
    assert set(scalers) == {"standard", "minmax", "robust", "uniform", "yeo_johnson"}
    for kind in ("standard", "minmax", "robust"):
        assert scalers[kind]["test_rmse"] == pytest.approx(methods[0]["test_rmse"], rel=1e-7)


def test_location_levels_match_a_fit_with_a_constant_per_area(spark, small_dir, roll, feed):
    names = [*FEATURES, "yearbuilt"]
    sold = _sold(roll, feed).dropna(subset=[*names, TARGET, "regionidzip"])
    x, y = sold[names].astype(float), sold[TARGET].astype(float)
    area = sold["regionidzip"].astype(int)
    inner = x - x.groupby(area).transform("mean")
    slopes = np.linalg.lstsq(inner.to_numpy(), (y - y.groupby(area).transform("mean")).to_numpy(), rcond=None)[0]
    want = y.groupby(area).mean() - (x.groupby(area).mean() - x.mean()) @ slopes
    got = studies.location_value_levels(spark, small_dir).toPandas().set_index("regionidzip").sort_index()
    np.testing.assert_allclose(got["level"], want.sort_index(), rtol=1e-6)
    assert got["n"].sum() == len(sold)
