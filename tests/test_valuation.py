"""Checks of the home-value model beyond the study, against NumPy and pandas over the same rows."""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
import pytest

from hedonic.operators.area_levels import AreaModel
from hedonic.operators.quantile_regression import fit_quantiles
from hedonic.operators.samples import compare_samples
from hedonic.plans import jobs, valuation
from hedonic.session import output_folder
from hedonic.sources.schemas import FEATURES, KEYS, MEASURES, TARGET
from hedonic.sources.sinks import read_current

AREA = "calculatedfinishedsquarefeet"


@pytest.fixture(scope="module")
def roll(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/parcels.parquet").toPandas()


@pytest.fixture(scope="module")
def feed(spark, small_dir):
    return spark.read.parquet(f"{small_dir}/parcel_transactions.parquet").toPandas()


def _sold(roll, feed, start="2017-05-01", end="2017-06-30"):
    dates = pd.to_datetime(feed["transactiondate"])
    found = feed[(dates >= start) & (dates <= end)].merge(roll[roll["propertylandusetypeid"] == 261], on="parcelid")
    return found.dropna(subset=[*KEYS, *MEASURES])


def _design(x):
    return np.column_stack([np.ones(len(x)), np.asarray(x, float)])


def _r2(x, y):
    error = y - x @ np.linalg.lstsq(x, y, rcond=None)[0]
    return 1 - (error**2).sum() / ((y - y.mean()) ** 2).sum()


def test_audit_splits_the_roll(spark, small_dir, roll):
    uses = set(spark.read.parquet(f"{small_dir}/land_use_types.parquet").toPandas()["propertylandusetypeid"])
    value = roll[TARGET]
    rules = {
        "empty": roll.drop(columns="parcelid").isna().all(axis=1),
        "land_use": roll["propertylandusetypeid"].notna() & ~roll["propertylandusetypeid"].isin(uses),
        "tax": (roll["taxamount"] > 0) & (value == 0),
        "total": (roll["structuretaxvaluedollarcnt"] + roll["landtaxvaluedollarcnt"] - value).abs() > 1,
        "year": roll["yearbuilt"] > roll["assessmentyear"],
    }
    want = {p: names for p, *flags in zip(roll["parcelid"], *rules.values()) if (names := [n for n, f in zip(rules, flags) if f])}
    assert {r["parcelid"]: r["faults"] for r in valuation.roll_audit(spark, small_dir).collect()} == want
    out = output_folder(spark, small_dir, "roll_audit")
    kept = read_current(spark, f"{out}/parcels").toPandas().sort_values("parcelid", ignore_index=True)
    pd.testing.assert_frame_equal(kept, roll[~roll["parcelid"].isin(want)].sort_values("parcelid", ignore_index=True), check_dtype=False)
    assert set(read_current(spark, f"{out}/quarantine").columns) == {*roll.columns, "faults"}


def test_sold_homes_against_unsold_ones(spark, small_dir, roll, feed):
    dates = pd.to_datetime(feed["transactiondate"])
    sold = set(feed["parcelid"][(dates >= "2017-05-01") & (dates <= "2017-06-30")])
    homes = roll[(roll["propertylandusetypeid"] == 261) & roll["fips"].notna()]
    got = valuation.sold_home_representativeness(spark, small_dir).collect()
    assert len(got) == homes["fips"].nunique() * len(MEASURES)
    for r in got:
        rows = homes[(homes["fips"] == r["fips"]) & homes[r["measure"]].notna()]
        mine = rows["parcelid"].isin(sold)
        a, b = np.sort(rows[r["measure"]][mine]), np.sort(rows[r["measure"]][~mine])
        at = np.concatenate([a, b])
        gap = np.abs(np.searchsorted(a, at, "right") / len(a) - np.searchsorted(b, at, "right") / len(b)).max()
        assert (r["n_sold"], r["n_unsold"]) == (len(a), len(b))
        assert [r["median_sold"], r["median_unsold"], r["max_gap"]] == pytest.approx([np.median(a), np.median(b), gap])


def test_equal_distributions_have_no_gap(spark):
    rows = [(g, float(v), v % 3 == 0) for g in (1, 2) for v in (0, 3, 3, 6)] + [(1, float(v), False) for v in (0, 3, 3, 6) for _ in range(3)]
    found = compare_samples(spark.createDataFrame(rows, "g int, x double, mine boolean"), ["x"], "mine", ["g"]).collect()
    assert [(r["g"], r["n_chosen"], r["n_other"], r["max_gap"]) for r in found] == [(1, 4, 12, 0.0)]


def test_fit_by_load_month(spark, small_dir, roll, feed):
    zone = spark.conf.get("spark.sql.session.timeZone")
    sold = _sold(roll, feed)
    month = pd.to_datetime(sold["recorded_at"]).dt.strftime("%Y-%m-01")
    want = {}
    for name in sorted(set(month)):
        rows = sold[month <= name]
        x, y = _design(rows[FEATURES]), rows[TARGET].to_numpy()
        unique = np.linalg.matrix_rank(x / x.max(0)) == x.shape[1]
        want[name] = [len(rows), len(rows) / len(sold), y.mean(), *(np.linalg.lstsq(x, y, rcond=None)[0] if unique else []), *([_r2(x, y)] if unique else [])]
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
        got = {str(r[0]): [v for v in r[1:] if v is not None] for r in valuation.study_by_load_month(spark, small_dir).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert set(got) == set(want) and got
    for name, figures in want.items():
        assert got[name] == pytest.approx(figures, rel=1e-6), name


def test_driver_shares_average_over_all_orders(spark, small_dir, roll, feed):
    sold = _sold(roll, feed).dropna(subset=["yearbuilt"])
    y = sold[TARGET].to_numpy()
    county = pd.get_dummies(sold["fips"].astype(int)).to_numpy(float)[:, 1:]
    scaled = lambda *names: (sold[list(names)] / sold[list(names)].max()).to_numpy()
    drivers = {"age": scaled("yearbuilt"), "area": scaled(AREA), "county": county, "lot": scaled("lotsizesquarefeet"), "rooms": scaled("bathroomcnt", "bedroomcnt")}
    known = {}

    def r2(names):
        key = frozenset(names)
        if key not in known:
            known[key] = _r2(np.column_stack([np.ones(len(y)), *[drivers[n] for n in key]]), y) if key else 0.0
        return known[key]

    orders = list(permutations(drivers))
    got = {r["driver"]: r for r in valuation.value_driver_shares(spark, small_dir).collect()}
    assert set(got) == set(drivers)
    for d in drivers:
        share = np.mean([r2(o[: o.index(d) + 1]) - r2(o[: o.index(d)]) for o in orders])
        want = [r2([d]), r2(drivers) - r2(set(drivers) - {d}), share]
        assert [got[d]["alone"], got[d]["added_last"], got[d]["share"]] == pytest.approx(want, rel=1e-6, abs=1e-9)


def test_interval_coverage(spark, small_dir, roll, feed):
    clean, later = _sold(roll, feed), _sold(roll, feed, "2017-07-01", "2100-01-01")
    x, y = _design(clean[FEATURES]), clean[TARGET].to_numpy()
    beta = np.linalg.lstsq(x, y, rcond=None)[0]
    s2 = ((y - x @ beta) ** 2).sum() / (len(y) - 5)
    at = _design(later[FEATURES])
    half = 1.9616 * np.sqrt(s2 * (1 + np.einsum("ij,jk,ik->i", at, np.linalg.inv(x.T @ x), at)))  # t for about 1,400 rows
    inside = np.abs(later[TARGET] - at @ beta) <= half
    level = 1 + sum((later[AREA] > q).astype(int) for q in np.quantile(later[AREA], [0.25, 0.5, 0.75]))
    got = {(r["fips"], r["size_level"]): r for r in valuation.interval_coverage(spark, small_dir).collect()}
    groups = inside.groupby([later["fips"].astype(int), level])
    assert set(got) == set(groups.groups)
    for key, rows in groups:
        assert got[key]["n"] == len(rows)
        assert got[key]["coverage"] == pytest.approx(rows.mean())
        assert got[key]["mean_width"] == pytest.approx(2 * half[inside.index.isin(rows.index)].mean(), rel=1e-3)


def _loss(error, q):
    return np.where(error >= 0, q * error, (q - 1) * error).mean()


def test_quantile_fits_reach_the_smallest_loss(spark):
    """With one feature, some best line runs through two of the points, so trying all pairs finds the smallest loss."""
    rng = np.random.default_rng(5)
    x = np.round(rng.uniform(0, 10, 60), 1)
    y = 5e4 * x + rng.exponential(1e5, 60) * (1 + x)
    rows = [(float(a), float(b)) for a, b in zip(x, y)]
    df = spark.createDataFrame([*rows, (None, 1.0), (float("nan"), 2.0)], "x double, y double")
    for q, model in zip((0.1, 0.5, 0.9), fit_quantiles(df, ["x"], "y", [0.1, 0.5, 0.9])):
        best = min(
            _loss(y - (y[i] + (x - x[i]) * (y[j] - y[i]) / (x[j] - x[i])), q) for i in range(60) for j in range(i) if x[i] != x[j]
        )
        assert best * (1 - 1e-9) <= _loss(y - model.intercept - model.coefficients[0] * x, q) <= 1.001 * best


def test_quantile_fit_of_exact_and_constant_columns(spark):
    df = spark.createDataFrame([(float(i), 7.0, 3.0 * i + 2) for i in range(20)], "x double, same double, y double")
    (model,) = fit_quantiles(df, ["x", "same"], "y", [0.9])
    assert model.intercept + 7 * model.coefficients[1] == pytest.approx(2, abs=1e-6) and model.coefficients[0] == pytest.approx(3)


def test_value_ranges_hold_the_wanted_shares(spark, small_dir, roll, feed):
    got = valuation.value_range_estimates(spark, small_dir).toPandas().set_index("parcelid")
    homes = roll[roll["propertylandusetypeid"] == 261].set_index("parcelid")
    assert len(got) == len(homes)
    assert (got["low"].isna() == homes[FEATURES].isna().any(axis=1).reindex(got.index)).all()
    sold = _sold(roll, feed)
    for name, q in (("low", 0.025), ("middle", 0.5), ("high", 0.975)):
        assert (sold[TARGET] < sold["parcelid"].map(got[name])).mean() == pytest.approx(q, abs=0.01)


def test_age_and_location_improve_estimates_of_later_sales(spark, small_dir):
    got = valuation.second_phase_value_model(spark, small_dir).toPandas()
    clean = jobs.clean_cohort(spark, small_dir).toPandas()
    assert got["parcelid"].is_unique and not set(got["parcelid"]) & set(clean["parcelid"]) and got.notna().all(axis=None)
    error = lambda c: np.sqrt(((got[c] - got["assessed_value"]) ** 2).mean())
    assert error("estimated_value") < 1.02 * error("linear_value")


def test_area_levels_are_found_and_saved(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = [(int(c), int(c * 10 + z), float(x), float(5 * x + 100 * c + 40 * z + rng.normal())) for c in (1, 2) for z in (0, 1) for x in rng.uniform(0, 9, 40)]
    df = spark.createDataFrame(rows, "county int, zip int, x double, y double")
    AreaModel.fit(df, ["x"], "y", ["county", "zip"]).save(spark, str(tmp_path))
    model = AreaModel.load(spark, str(tmp_path))
    for r in model.predict(df, "value").collect():
        assert r["value"] == pytest.approx(r["y"], abs=6)
    odd = spark.createDataFrame([(None, None, None), (1, 99, float("nan"))], "county int, zip int, x double")
    assert all(r["value"] is not None and np.isfinite(r["value"]) for r in model.predict(odd, "value").collect())
