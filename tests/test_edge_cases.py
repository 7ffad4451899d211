"""Edge cases on small made-up frames: empty and null groups, refusals, scoring."""

from __future__ import annotations

import numpy as np
import pytest

from hedonic.operators import profile, scaling
from hedonic.operators.regression import LinearModel
from hedonic.operators.split import grouped_train_test_split
from hedonic.plans import jobs
from hedonic.plans.modeling import score_parcels
from hedonic.plans.tax_report import county_tax_report
from hedonic.sources.schemas import EXTRACT


def test_tax_report_null_only_county_and_single_value(spark):
    # made-up rates: county 1 has only null rates, county 2 a single rate
    rates = spark.createDataFrame(
        [(10, 1, None), (11, 1, None), (12, 2, 0.0125), (13, None, 0.5)],
        "parcelid long, fips int, tax_rate double",
    )
    rows = {r["fips"]: r for r in county_tax_report(rates).collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["count"] == 0 and rows[1]["mean"] is None and rows[1]["median"] is None
    assert rows[1]["mode"] is None
    assert rows[2]["count"] == 1 and rows[2]["std"] is None
    assert rows[2]["q25"] == rows[2]["median"] == rows[2]["q75"] == rows[2]["mode"] == 0.0125


def test_mode_prefers_the_smallest_value_on_a_tie(spark):
    df = spark.createDataFrame([(1, 3.0), (1, 3.0), (1, 2.0), (1, 2.0), (1, 9.0), (2, 7.0)], "g int, v double")
    rows = {r["g"]: r for r in profile.mode(df, "v", by=["g"]).collect()}
    assert (rows[1]["mode"], rows[1]["n"]) == (2.0, 2)
    assert (rows[2]["mode"], rows[2]["n"]) == (7.0, 1)


def test_empty_cohort_profile_keeps_seven_rows(spark):
    empty = spark.createDataFrame(
        [], "parcelid long, fips int, bathroomcnt double, bedroomcnt double, "
        "calculatedfinishedsquarefeet double, lotsizesquarefeet double, taxvaluedollarcnt double"
    )
    rows = profile.table_profile(empty).collect()
    assert [r["column_name"] for r in rows] == EXTRACT
    assert all(r["n_rows"] == 0 and r["n_columns"] == 7 for r in rows)
    described = {r["column_name"]: r for r in profile.describe(empty, EXTRACT).collect()}
    assert all(described[c]["count"] == 0 and described[c]["mean"] is None for c in EXTRACT)


def test_box_cox_refuses_nonpositive_input(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (3.0,)], "v double")
    with pytest.raises(ValueError, match="v"):
        scaling.fit(df, ["v"], scaling.BOX_COX)


def test_box_cox_lambda_maximizes_likelihood(spark):
    x = np.array([1.0, 2.0, 3.0, 10.0, 4.5, 7.25])
    df = spark.createDataFrame([(float(v),) for v in x], "v double")
    lam = scaling.fit(df, ["v"], scaling.BOX_COX).params["v"]["lambda"]

    def loglik(l):
        t = np.log(x) if abs(l) < 1e-12 else (x**l - 1) / l
        return -len(x) / 2 * np.log(t.var()) + (l - 1) * np.log(x).sum()

    assert loglik(lam) >= max(loglik(lam - 1e-3), loglik(lam + 1e-3)) - 1e-9


def test_scaler_round_trip_through_storage(spark, tmp_path):
    df = spark.createDataFrame([(1, 1.0, None), (2, 2.0, 4.0), (3, 3.0, 8.0), (4, 10.0, 9.0)], "k long, a double, b double")
    for kind in (scaling.STANDARD, scaling.MINMAX, scaling.ROBUST, scaling.YEO_JOHNSON, scaling.UNIFORM):
        fitted = scaling.fit(df, ["a", "b"], kind)
        fitted.save(spark, str(tmp_path / kind))
        loaded = scaling.FittedScaler.load(spark, str(tmp_path / kind))
        back = loaded.inverse_transform(loaded.transform(df)).orderBy("k").collect()
        for row, src in zip(back, df.orderBy("k").collect()):
            assert row["b"] is None if src["b"] is None else row["b"] == pytest.approx(src["b"], rel=1e-9)
            assert row["a"] == pytest.approx(src["a"], rel=1e-9)


def test_scoring_gives_null_for_missing_features_and_one_row_per_parcel(spark):
    # made-up parcels: one with a missing feature, one of another land use
    parcels = spark.createDataFrame(
        [(1, 261, 6037, 2.0, 3.0, 1500.0, 5000.0, 400000.0),
         (2, 261, 6037, None, 3.0, 1200.0, 4000.0, float("nan")),
         (3, 266, 6059, 1.0, 1.0, 900.0, 1000.0, 200000.0)],
        "parcelid long, propertylandusetypeid int, fips int, bathroomcnt double, bedroomcnt double, "
        "calculatedfinishedsquarefeet double, lotsizesquarefeet double, taxvaluedollarcnt double",
    )
    model = LinearModel(
        ["bathroomcnt", "bedroomcnt", "calculatedfinishedsquarefeet", "lotsizesquarefeet"],
        1000.0, [10.0, 20.0, 100.0, 1.0],
    )
    rows = {r["parcelid"]: r for r in score_parcels(parcels, model).collect()}
    assert set(rows) == {1, 2}
    assert rows[1]["estimated_value"] == pytest.approx(1000 + 20 + 60 + 150000 + 5000)
    assert rows[2]["estimated_value"] is None and rows[2]["assessed_value"] is None


def test_approximate_tax_report_is_close_to_exact(spark, small_dir):
    exact = {r["fips"]: r for r in jobs.county_tax_report(spark, small_dir).collect()}
    approx = {r["fips"]: r for r in jobs.approx_county_tax_report(spark, small_dir).collect()}
    rates = jobs.county_tax_rates(spark, small_dir).toPandas().dropna()
    assert set(exact) == set(approx)
    for fips, row in approx.items():
        assert row["count"] == exact[fips]["count"]
        assert row["mean"] == pytest.approx(exact[fips]["mean"], rel=1e-9)
        values = np.sort(rates[rates["fips"] == fips]["tax_rate"].to_numpy(float))
        for q, p in (("q25", 0.25), ("median", 0.5), ("q75", 0.75)):
            first = np.searchsorted(values, row[q], side="left")
            last = np.searchsorted(values, row[q], side="right") - 1
            pos = p * (len(values) - 1)
            assert max(0.0, first - pos, pos - last) <= 0.01 * len(values) + 1


def test_power_scalers_of_an_empty_frame_return_no_rows(spark):
    df = spark.createDataFrame([(None,), (float("nan"),)], "v double")
    for kind in (scaling.YEO_JOHNSON, scaling.BOX_COX):
        scaler = scaling.fit(df.limit(0), ["v"], kind)
        assert scaler.transform(df.limit(0)).isEmpty() and scaler.inverse_transform(df.limit(0)).isEmpty()
        assert [r["v"] for r in scaling.fit(df, ["v"], kind).transform(df).collect()] == [None, None]


def test_split_within_thousands_of_groups(spark):
    # made-up rows: most groups have 10 rows, one holds copies of a single row
    rows = spark.range(30_000).selectExpr("id % 3000 AS g", "id AS v").union(spark.range(5_000).selectExpr("-1 AS g", "7 AS v"))
    split = grouped_train_test_split(rows, ["g"], 0.75).groupBy("g", "split").count().collect()
    counts = {(r["g"], r["split"]): r["count"] for r in split}
    assert counts[-1, "train"] == 3750 and counts[-1, "test"] == 1250
    assert all(counts[g, "train"] == 7 and counts[g, "test"] == 3 for g in range(3000))
