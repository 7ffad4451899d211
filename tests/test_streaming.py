"""Streaming jobs: the final tables equal the batch jobs, also across a restart.

The feed is cut into several files written by the test; the stream first
sees only some of them, stops, and is started again on the same checkpoint
after the rest arrive.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from hedonic.operators.regression import LinearModel, fit_ols
from hedonic.plans import cohort as cohort_plans
from hedonic.plans import jobs
from hedonic.plans.tax_report import county_tax_report
from hedonic.sources import tables
from hedonic.sources.sinks import read_current
from hedonic.sources.schemas import FEATURES, TARGET
from hedonic.streaming.sales_stream import (
    read_feed_stream,
    start_cohort_ingest,
    start_tax_report,
    start_value_scoring,
)
from hedonic.streaming.value_ranges import distribution_report, update_ranges
from tests.compare import assert_same_rows


@pytest.fixture
def feed_parts(small_dir):
    """The sale feed cut into four files, in a fresh folder; returns (folder, files)."""
    table = pq.read_table(os.path.join(small_dir, "parcel_transactions.parquet"))
    folder = tempfile.mkdtemp(prefix="feed-")
    step = -(-table.num_rows // 4)
    staged = []
    for i in range(4):
        part = table.slice(i * step, step)
        staged.append((part, os.path.join(folder, f"part-{i}.parquet.staged")))
    return folder, staged


def _deliver(staged, upto: int) -> None:
    """Make the first ``upto`` files visible to the stream, oldest first."""
    for part, path in staged[:upto]:
        final = path[: -len(".staged")]
        if not os.path.exists(final):
            pq.write_table(part, final)


def _run_twice(spark, folder, staged, start):
    """Run a stream over part of the feed, stop it, deliver the rest, run again."""
    _deliver(staged, 2)
    start(read_feed_stream(spark, folder, max_files_per_trigger=1)).awaitTermination()
    _deliver(staged, 4)
    start(read_feed_stream(spark, folder, max_files_per_trigger=1)).awaitTermination()


def test_cohort_ingest_equals_batch_after_restart(spark, small_dir, feed_parts):
    folder, staged = feed_parts
    out = tempfile.mkdtemp(prefix="ingest-")
    parcels = tables.read_parcels(spark, tables.table_path(small_dir, "parcels"))
    _run_twice(
        spark, folder, staged,
        lambda feed: start_cohort_ingest(parcels, feed, f"{out}/cohort", f"{out}/checkpoint"),
    )
    got = spark.read.parquet(f"{out}/cohort")
    assert got.columns[:3] == ["id", "transactiondate", "recorded_at"]
    want = jobs.sold_home_cohort(spark, small_dir)
    assert_same_rows(
        [tuple(r) for r in got.drop("id", "transactiondate", "recorded_at").collect()],
        [tuple(r) for r in want.collect()],
    )


def test_tax_report_stream_equals_batch_after_restart(spark, small_dir, feed_parts):
    folder, staged = feed_parts
    out = tempfile.mkdtemp(prefix="report-")
    parcels = tables.read_parcels(spark, tables.table_path(small_dir, "parcels"))
    _run_twice(
        spark, folder, staged,
        lambda feed: start_tax_report(parcels, feed, f"{out}/rates", f"{out}/report", f"{out}/checkpoint"),
    )
    got = read_current(spark, f"{out}/report")
    rates = cohort_plans.county_tax_rates(
        parcels, tables.read_parcel_transactions(spark, tables.table_path(small_dir, "parcel_transactions"))
    )
    want = county_tax_report(rates)
    assert_same_rows([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()])


def test_ranges_follow_batches_and_replays(spark):
    out, pick = tempfile.mkdtemp(prefix="ranges-"), np.random.default_rng(2)
    # made-up rates: ties, zeros, far outliers, a county without rates and rows without a county
    rates = [(int(f), float(r)) for f, r in zip(pick.integers(1, 4, 900), pick.lognormal(-4, 1, 900).round(4))]
    rates += [(1, 0.0), (1, -0.0), (2, 1e9), (4, None), (5, 0.5), (None, 0.1), (4, float("nan"))]
    frame = lambda rows: spark.createDataFrame(rows, "fips int, tax_rate double")
    update_ranges(frame(rates[:300]), 0, out)
    update_ranges(frame(rates[300:]), 1, out)
    touched = spark.createDataFrame([(1, 0.01)], "fips int, tax_rate double")
    update_ranges(touched, 2, out)
    index = update_ranges(touched, 2, out)  # the same batch again, as after a crash
    want = county_tax_report(frame([*rates, (1, 0.01)]).withColumn("parcelid", F.lit(1)))
    assert_same_rows([tuple(r) for r in distribution_report(index).collect()], [tuple(r) for r in want.collect()])
    # one value moves one range to a new file
    homes = index.groupBy("home").count().collect()
    assert min(r["count"] for r in homes if r["home"]) == 1


def test_value_scoring_stream_uses_the_saved_model(spark, small_dir, feed_parts):
    folder, staged = feed_parts
    out = tempfile.mkdtemp(prefix="scores-")
    parcels = tables.read_parcels(spark, tables.table_path(small_dir, "parcels"))
    model = fit_ols(jobs.clean_cohort(spark, small_dir), FEATURES, TARGET).model()
    model.save(spark, f"{out}/model")
    loaded = LinearModel.load(spark, f"{out}/model")
    _run_twice(
        spark, folder, staged,
        lambda feed: start_value_scoring(parcels, feed, loaded, f"{out}/scores", f"{out}/checkpoint"),
    )
    got = spark.read.parquet(f"{out}/scores").toPandas()
    cohort = jobs.sold_home_cohort(spark, small_dir).toPandas()
    assert len(got) == len(cohort)
    complete = cohort.dropna()
    assert got["prediction"].notna().sum() == len(complete)
    row = got.dropna().iloc[0]
    src = cohort[(cohort["parcelid"] == row["parcelid"])].dropna().iloc[0]
    expect = model.intercept + sum(b * src[f] for f, b in zip(FEATURES, model.coefficients))
    assert row["prediction"] == pytest.approx(expect, rel=1e-9)
