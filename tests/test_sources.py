"""Readers keep declared types, turn NaN into NULL and refuse broken input.

The tables here are small made-up rows written by the test, including odd
ones: a NaN measure, a repeated sale record, a null date.
"""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from hedonic.plans import jobs
from hedonic.sources import schemas
from hedonic.sources.tables import DataValidationError, SchemaError


def _parcel_rows(n: int = 3) -> dict:
    cols = {}
    for f in schemas.PARCELS.fields:
        t = f.dataType.simpleString()
        if t == "bigint":
            cols[f.name] = pa.array(list(range(1, n + 1)), pa.int64())
        elif t == "int":
            cols[f.name] = pa.array([261] * n, pa.int32())
        elif t == "double":
            cols[f.name] = pa.array([float("nan")] + [2.0] * (n - 1), pa.float64())
        else:
            cols[f.name] = pa.array([" a "] * n, pa.string())
    return cols


def _feed_rows() -> dict:
    # made-up sale records: id 2 is delivered twice, id 3 has no date
    return {
        "id": pa.array([1, 2, 2, 3], pa.int64()),
        "parcelid": pa.array([1, 2, 2, 3], pa.int64()),
        "logerror": pa.array([0.1, float("nan"), float("nan"), 0.0], pa.float64()),
        "transactiondate": pa.array([dt.date(2017, 5, 1), dt.date(2017, 6, 30), dt.date(2017, 6, 30), None], pa.date32()),
        "recorded_at": pa.array([dt.datetime(2017, 5, 2)] * 4, pa.timestamp("us")),
    }


def _folder(parcels: dict, feed: dict | None = None) -> str:
    folder = tempfile.mkdtemp(prefix="tables-")
    pq.write_table(pa.table(parcels), os.path.join(folder, "parcels.parquet"))
    pq.write_table(pa.table(feed or _feed_rows()), os.path.join(folder, "parcel_transactions.parquet"))
    return folder


def test_load_parcels_keeps_rows_and_turns_nan_into_null(spark):
    folder = _folder(_parcel_rows())
    rows = jobs.load_parcels(spark, folder).orderBy("parcelid").collect()
    assert len(rows) == 3
    assert rows[0]["bathroomcnt"] is None and rows[1]["bathroomcnt"] == 2.0
    assert rows[0]["propertyzoningdesc"] == " a "
    assert jobs.load_parcels(spark, folder).schema == schemas.PARCELS


def test_missing_and_mistyped_columns_are_named(spark):
    cols = _parcel_rows()
    del cols["fips"]
    with pytest.raises(SchemaError, match="fips"):
        jobs.load_parcels(spark, _folder(cols))
    cols = _parcel_rows()
    cols["bedroomcnt"] = pa.array(["3", "2", "1"], pa.string())
    with pytest.raises(SchemaError, match="bedroomcnt"):
        jobs.load_parcels(spark, _folder(cols))


def test_repeated_or_null_parcelid_fails(spark):
    cols = _parcel_rows()
    cols["parcelid"] = pa.array([1, 1, 2], pa.int64())
    with pytest.raises(DataValidationError, match="parcelid"):
        jobs.load_parcels(spark, _folder(cols))
    cols["parcelid"] = pa.array([1, None, 2], pa.int64())
    with pytest.raises(DataValidationError, match="parcelid"):
        jobs.load_parcels(spark, _folder(cols))


def test_feed_keeps_copies_and_null_dates_and_needs_ids(spark):
    folder = _folder(_parcel_rows())
    rows = jobs.load_parcel_transactions(spark, folder).collect()
    assert len(rows) == 4
    assert sum(r["transactiondate"] is None for r in rows) == 1
    feed = _feed_rows()
    feed["id"] = pa.array([1, None, 2, 3], pa.int64())
    with pytest.raises(DataValidationError, match="id"):
        jobs.load_parcel_transactions(spark, _folder(_parcel_rows(), feed))


def test_cohort_keeps_repeats_and_both_period_ends(spark):
    folder = _folder(_parcel_rows())
    rows = jobs.sold_home_cohort(spark, folder).collect()
    # parcel 1 sold on May 1, parcel 2 delivered twice on June 30, parcel 3 undated
    assert sorted(r["parcelid"] for r in rows) == [1, 2, 2]
    assert all(r["bathroomcnt"] is None or not math.isnan(r["bathroomcnt"]) for r in rows)
    assert len(jobs.clean_cohort(spark, folder).collect()) == 2


def test_non_numeric_measure_is_refused_before_any_scan(spark):
    from hedonic.plans.cohort import sold_home_cohort

    parcels = spark.createDataFrame([(1, 261, 6037, "x", 1.0, 1.0, 1.0, 1.0)],
                                    "parcelid long, propertylandusetypeid int, fips int, bathroomcnt string, "
                                    "bedroomcnt double, calculatedfinishedsquarefeet double, "
                                    "lotsizesquarefeet double, taxvaluedollarcnt double")
    sales = spark.createDataFrame([(1, 1, dt.date(2017, 5, 1))], "id long, parcelid long, transactiondate date")
    with pytest.raises(Exception, match="bathroomcnt"):
        sold_home_cohort(parcels, sales)
