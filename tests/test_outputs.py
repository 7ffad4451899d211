"""What jobs leave behind: found again by later runs, replaced whole, and never read half-written."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hedonic.operators.regression import LinearModel
from hedonic.operators.scaling import FittedScaler
from hedonic.plans import jobs
from hedonic.session import output_folder
from hedonic.sources.sinks import MissingTableError, read_batch_before, read_current, write_attempt, write_version
from tests.compare import assert_same_rows


def test_a_rerun_without_rows_empties_the_table(spark):
    path = tempfile.mkdtemp(prefix="table-")
    write_version(spark.range(3), path)
    write_version(spark.range(0), path)
    assert read_current(spark, path).count() == 0
    assert read_current(spark, path).columns == ["id"]


def test_half_finished_writes_are_not_read(spark):
    path = tempfile.mkdtemp(prefix="table-")
    spark.range(9).write.parquet(f"{path}/version=v9")  # a run that stopped before it noted its version
    with pytest.raises(MissingTableError):
        read_current(spark, path)
    write_version(spark.range(3), path)
    assert read_current(spark, path).count() == 3

    batches = tempfile.mkdtemp(prefix="batches-")
    spark.range(1).write.parquet(f"{batches}/batch_id=0/attempt=v0")
    write_attempt(spark.range(4), batches, 0)
    write_attempt(spark.range(4), batches, 0)
    assert read_batch_before(spark, batches, 1).count() == 4
    assert read_batch_before(spark, batches, 0) is None and read_batch_before(spark, f"{batches}/other", 5) is None


def test_scoring_uses_the_saved_model(spark, small_dir):
    jobs.ols_fit(spark, small_dir)
    saved = LinearModel.load(spark, output_folder(spark, small_dir, "ols_fit"))
    changed = LinearModel.load(spark, output_folder(spark, small_dir, "ols_fit"))
    changed.intercept = saved.intercept + 1000.0
    first = jobs.batch_value_scoring(spark, small_dir).agg(F.sum("estimated_value"), F.count("estimated_value")).first()
    changed.save(spark, output_folder(spark, small_dir, "ols_fit"))
    second = jobs.batch_value_scoring(spark, small_dir).agg(F.sum("estimated_value")).first()
    saved.save(spark, output_folder(spark, small_dir, "ols_fit"))
    assert second[0] - first[0] == pytest.approx(1000.0 * first[1], rel=1e-6)


def test_approximate_scaling_writes_rows_that_can_be_inverted(spark, small_dir):
    jobs.approx_robust_scale(spark, small_dir)
    out = output_folder(spark, small_dir, "approx_robust_scale")
    back = FittedScaler.load(spark, f"{out}/scaler").inverse_transform(read_current(spark, f"{out}/rows"))
    clean = jobs.clean_cohort(spark, small_dir)
    assert back.count() == clean.count()
    assert back.agg(F.sum("lotsizesquarefeet")).first()[0] == pytest.approx(clean.agg(F.sum("lotsizesquarefeet")).first()[0])


def test_selection_writes_both_reduced_frames(spark, small_dir):
    chosen = [r["feature"] for r in jobs.rfe_select(spark, small_dir).collect() if r["selected"]]
    out = output_folder(spark, small_dir, "rfe_select")
    train, test = (read_current(spark, f"{out}/{part}") for part in ("train", "test"))
    n = jobs.clean_cohort(spark, small_dir).count()
    assert train.columns == test.columns == ["parcelid", "fips", *chosen]
    assert (train.count(), test.count()) == (int(0.8 * n), n - int(0.8 * n))


def test_streams_read_part_files_and_go_on_where_they_stopped(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="tables-")
    os.symlink(os.path.join(small_dir, "parcels.parquet"), f"{folder}/parcels.parquet")
    feed = pq.read_table(os.path.join(small_dir, "parcel_transactions.parquet"))
    os.mkdir(f"{folder}/parcel_transactions.parquet")
    half = feed.num_rows // 2
    for number, part in enumerate((feed.slice(0, half), feed.slice(half))):
        pq.write_table(part, f"{folder}/parcel_transactions.parquet/part-{number}.parquet")
        jobs.streaming_cohort_ingest(spark, folder)
        jobs.streaming_county_tax_report(spark, folder)
    cohort = jobs.sold_home_cohort(spark, folder)
    for _ in range(2):  # with nothing new in the feed, nothing is added
        got = jobs.streaming_cohort_ingest(spark, folder).select(*cohort.columns)
        assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in cohort.collect()])
    report = jobs.streaming_county_tax_report(spark, folder)
    assert_same_rows([tuple(r) for r in report.collect()], [tuple(r) for r in jobs.county_tax_report(spark, folder).collect()])
    assert jobs.streaming_value_scoring(spark, folder).count() == cohort.count()
