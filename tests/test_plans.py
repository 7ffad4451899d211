"""Plan shapes that the jobs rely on to scale: pushdown, pruning, broadcast joins."""

from __future__ import annotations

import contextlib
import io
import re

from pyspark.sql import functions as F

from hedonic.operators.quantiles import ROUNDS, _counted, _slice, ordered_bits, stack_measures
from hedonic.plans import jobs


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_cohort_filters_and_columns_reach_the_scans(spark, small_dir):
    text = plan_text(jobs.sold_home_cohort(spark, small_dir))
    pushed = " ".join(re.findall(r"PushedFilters: \[(.*?)\]", text))
    assert "EqualTo(propertylandusetypeid,261)" in pushed
    assert "GreaterThanOrEqual(transactiondate,2017-05-01)" in pushed
    assert "LessThanOrEqual(transactiondate,2017-06-30)" in pushed
    schemas = re.findall(r"ReadSchema: struct<(.*?)>", text)
    # the feed scan reads only the join key and the date
    assert "parcelid:bigint,transactiondate:date" in schemas
    assert not any("taxamount" in s or "latitude" in s for s in schemas)


def simple_plan_lines(df) -> list[str]:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue().splitlines()


def test_quantile_counts_combine_before_they_shuffle(spark, small_dir):
    rows = stack_measures(jobs.clean_cohort(spark, small_dir), ["taxvaluedollarcnt", "lotsizesquarefeet"], value_col="_v")
    rows = rows.withColumn("_key", ordered_bits(F.col("_v")))
    lines = simple_plan_lines(_counted(rows, ["column_name"], F.shiftright("_key", ROUNDS[0])))
    shuffles = [i for i, line in enumerate(lines) if re.search(r"Exchange hashpartitioning\(column_name#\d+, _next#|Exchange hashpartitioning\(column_name#\d+, _group", line)]
    assert shuffles
    for i in shuffles:
        assert "HashAggregate" in lines[i + 1] and "partial_" in lines[i + 1]
    # the cells that hold a wanted rank reach the rows by broadcast
    wanted = spark.createDataFrame([("taxvaluedollarcnt", 4_000_000)], "column_name string, _cell long")
    assert "BroadcastHashJoin" in plan_text(_slice(rows, ["column_name"], wanted, ROUNDS[0]))


def test_county_statistics_do_not_shuffle_rows_by_county(spark, small_dir):
    text = plan_text(jobs.tax_rate_kernel_density(spark, small_dir))
    assert "BroadcastHashJoin" in text
    assert not re.search(r"SortMergeJoin \[coalesce\(fips", text)
