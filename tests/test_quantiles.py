"""Exact grouped quantiles against NumPy on random data with ties and tiny groups."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from pyspark.sql import functions as F

from hedonic.operators.quantiles import grouped_quantiles, ordered_bits

PROBS = [0.0, 0.1, 0.25, 0.5, 0.75, 0.9, 1.0]

rows = st.lists(
    st.tuples(
        st.sampled_from([1, 2, 3]),
        st.one_of(st.integers(-3, 3).map(float), st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False)),
    ),
    min_size=1,
    max_size=300,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows)
def test_grouped_quantiles_match_numpy(spark, data):
    df = spark.createDataFrame(data, "g int, v double")
    names = [f"q{i}" for i in range(len(PROBS))]
    got = {r["g"]: r for r in grouped_quantiles(df, ["g"], "v", PROBS, names).collect()}
    groups = {}
    for g, v in data:
        groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, values in groups.items():
        want = np.quantile(np.array(values), PROBS)
        for name, w in zip(names, want):
            assert got[g][name] == pytest.approx(w, rel=1e-12, abs=1e-9)


def test_one_heavy_group_among_many(spark):
    rng = np.random.default_rng(3)
    # made-up values: group 0 holds most rows, with long runs of ties
    g = np.where(rng.random(20_000) < 0.7, 0, rng.integers(1, 40, 20_000))
    v = np.round(rng.normal(size=20_000), 1)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(g, v)], "g int, v double").repartition(7)
    got = {r["g"]: r for r in grouped_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75], ["a", "b", "c"]).collect()}
    for key in np.unique(g):
        want = np.quantile(v[g == key], [0.25, 0.5, 0.75])
        assert [got[int(key)][c] for c in "abc"] == pytest.approx(list(want), rel=1e-12, abs=1e-12)


def test_wide_brackets_spanning_many_sorted_partitions(spark):
    # a coarse sketch makes wide brackets; without coalescing, the slice of the
    # heavy group is spread over several sorted partitions
    rng = np.random.default_rng(11)
    g = np.where(rng.random(30_000) < 0.9, 0, 1)
    v = rng.normal(size=30_000)
    df = spark.createDataFrame([(int(a), float(b)) for a, b in zip(g, v)], "g int, v double").repartition(5)
    probs = [0.05, 0.5, 0.95]
    previous = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {r["g"]: r for r in grouped_quantiles(df, ["g"], "v", probs, ["a", "b", "c"], accuracy=200).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", previous)
    for key in (0, 1):
        want = np.quantile(v[g == key], probs)
        assert [got[key][c] for c in "abc"] == pytest.approx(list(want), rel=1e-12, abs=1e-12)


def test_bits_sort_as_the_doubles_do(spark):
    near = [s * np.nextafter(2.0**e, 2.0**e * (1 + d)) for e in range(-1021, 1024, 37) for d in (-1, 0, 1) for s in (-1, 1)]
    values = sorted({*map(float, near), 0.0, 5e-324, -5e-324, 2.0**-1022, 1.7976931348623157e308, float("inf"), -float("inf"), 0.1, 0.30000000000000004, 0.3})
    df = spark.createDataFrame([(v,) for v in values], "v double").select("v", ordered_bits(F.col("v")).alias("k"))
    got = {r["v"]: r["k"] for r in df.collect()}
    keys = [got[v] for v in values]
    assert keys == sorted(set(keys))
    assert all(got[v] == np.float64(v).view(np.int64) for v in values if v >= 0)


def test_values_that_differ_in_their_last_bits_only(spark):
    values = 1.0 + np.arange(3000) * 2.0**-52
    df = spark.createDataFrame([(1, float(v)) for v in values] + [(None, 7.0)] * 5, "g int, v double")
    got = {r["g"]: r for r in grouped_quantiles(df, ["g"], "v", [0.25, 0.5], ["a", "b"]).collect()}
    assert [got[1]["a"], got[1]["b"]] == list(np.quantile(values, [0.25, 0.5]))
    assert got[None]["a"] == got[None]["b"] == 7.0
