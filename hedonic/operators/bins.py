"""Binned counts and histograms, the tables behind bar charts.

Two closing rules are supported, matching two common plotting and table tools:

* ``right``: k equal-width bins ``(e_i, e_{i+1}]`` with the first edge lowered
  by 0.1% of the range (frequency tables of binned values);
* ``left``: k equal-width bins ``[e_i, e_{i+1})`` with the last bin closed
  (histograms).

Edges are ``e_i = a + i * ((b - a) / k)`` with ``e_k = b``. A row's bin is
estimated by division and then corrected against the actual edges, so values
on an edge land exactly where the rule puts them. Per-group ranges come from
one aggregate; counts are partially aggregated per (group, bin); empty bins
are filled in from a generated bin grid, which grows with groups times k,
never with rows.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.functions.columns import binary_search_index, missing_as_null
from hedonic.functions.joins import null_safe_join, with_group_stats
from hedonic.operators.quantiles import column_quantiles

RIGHT = "right"
LEFT = "left"


def _edge(i: Column, a: Column, b: Column, k: Column) -> Column:
    w = (b - a) / k
    return F.when(i == k, b).otherwise(a + i * w)


def _bin_of(v: Column, a: Column, b: Column, k: Column, first: Column, closed: str) -> Column:
    """Bin index of v; ``first`` is the (possibly lowered) first edge."""
    w = (b - a) / k
    kk = k - 1
    if closed == LEFT:
        est = F.least(F.greatest(F.floor((v - a) / w), F.lit(0)), kk)
        lower = _edge(est, a, b, k)
        upper = _edge(est + 1, a, b, k)
        return (
            F.when((v < lower) & (est > 0), est - 1)
            .when((v >= upper) & (est < kk), est + 1)
            .otherwise(est)
        )
    est = F.least(F.greatest(F.ceil((v - a) / w) - 1, F.lit(0)), kk)
    lower = F.when(est == 0, first).otherwise(_edge(est, a, b, k))
    upper = _edge(est + 1, a, b, k)
    return (
        F.when((v <= lower) & (est > 0), est - 1)
        .when((v > upper) & (est < kk), est + 1)
        .otherwise(est)
    )


def _range_columns(closed: str, lo: Column, hi: Column) -> tuple[Column, Column, Column]:
    """Adjusted (a, b, first edge) for the closing rule, constant ranges widened."""
    if closed == LEFT:
        same = lo == hi
        a = F.when(same, lo - 0.5).otherwise(lo)
        b = F.when(same, hi + 0.5).otherwise(hi)
        return a, b, a
    same = lo == hi
    pad_a = F.when(lo == 0, F.lit(0.001)).otherwise(F.abs(lo) * 0.001)
    pad_b = F.when(hi == 0, F.lit(0.001)).otherwise(F.abs(hi) * 0.001)
    a = F.when(same, lo - pad_a).otherwise(lo)
    b = F.when(same, hi + pad_b).otherwise(hi)
    first = F.when(same, a).otherwise(a - (b - a) * 0.001)
    return a, b, first


def _join_groups(rows: DataFrame, stats: DataFrame, by: Sequence[str]) -> DataFrame:
    return with_group_stats(rows, stats, by)


def binned_counts(
    df: DataFrame,
    value: str | Column,
    k: int | Column,
    by: Sequence[str] = (),
    closed: str = RIGHT,
    stats: DataFrame | None = None,
) -> DataFrame:
    """Counts in k equal-width bins over each group's range, empty bins included.

    Returns ``by..., bin, lower, upper, n``. ``lower`` of bin 0 is the lowered
    first edge under the right-closed rule. ``k`` may be a Column over the
    per-group statistics ``_lo, _hi, _n`` (and any extra columns of ``stats``)
    when the bin count differs per group.
    """
    v = missing_as_null(F.col(value).cast("double") if isinstance(value, str) else value.cast("double"))
    rows = df.select(*by, v.alias("_v")).where(F.col("_v").isNotNull())
    if stats is None:
        stats = rows.groupBy(*by).agg(
            F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.count(F.lit(1)).alias("_n")
        )
    k_col = F.lit(int(k)) if isinstance(k, int) else k
    a, b, first = _range_columns(closed, F.col("_lo"), F.col("_hi"))
    params = stats.select(
        *by,
        a.alias("_a"),
        b.alias("_b"),
        first.alias("_first"),
        k_col.cast("int").alias("_k"),
    )

    if by:
        joined = _join_groups(rows, params, by)
        pa, pb, pf, pk = F.col("_a"), F.col("_b"), F.col("_first"), F.col("_k")
    else:
        p = params.first()
        if p is None:
            return rows.sparkSession.createDataFrame([], "bin int, lower double, upper double, n bigint")
        joined = rows
        pa, pb, pf, pk = F.lit(p["_a"]), F.lit(p["_b"]), F.lit(p["_first"]), F.lit(p["_k"])

    counts = (
        joined.select(*by, _bin_of(F.col("_v"), pa, pb, pk, pf, closed).cast("int").alias("bin"))
        .groupBy(*by, "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )

    grid = params.select(*by, "_a", "_b", "_first", "_k", F.explode(F.sequence(F.lit(0), F.col("_k") - 1)).alias("bin"))
    i = F.col("bin")
    lower = _edge(i, F.col("_a"), F.col("_b"), F.col("_k"))
    if closed == RIGHT:
        lower = F.when(i == 0, F.col("_first")).otherwise(lower)
    grid = grid.select(
        *by,
        i.cast("int").alias("bin"),
        lower.alias("lower"),
        _edge(i + 1, F.col("_a"), F.col("_b"), F.col("_k")).alias("upper"),
    )
    keys = [*by, "bin"]
    return null_safe_join(grid, counts, keys, "left").select(
        *keys, "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def histogram(df: DataFrame, value: str, k: int, by: Sequence[str] = ()) -> DataFrame:
    """Left-closed histogram with k equal-width bins (last bin closed)."""
    return binned_counts(df, value, k, by, closed=LEFT)


def fixed_edge_histogram(df: DataFrame, value: str, edges: Sequence[float]) -> DataFrame:
    """Counts between given increasing edges, left-closed, the last bin closed.

    Values below the first or above the last edge are ignored.
    """
    edges = [float(e) for e in edges]
    k = len(edges) - 1
    v = missing_as_null(F.col(value).cast("double"))
    rows = df.select(v.alias("_v")).where(
        F.col("_v").isNotNull() & (F.col("_v") >= edges[0]) & (F.col("_v") <= edges[-1])
    )

    # bins: number of inner edges at or below v, the last edge closing the last bin
    idx = F.least(binary_search_index(F.col("_v"), edges[1:-1], strict=False), F.lit(k - 1))
    counts = rows.select(idx.cast("int").alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    grid = spark.createDataFrame(
        [(i, edges[i], edges[i + 1]) for i in range(k)], "bin int, lower double, upper double"
    )
    return grid.join(counts, "bin", "left").select(
        "bin", "lower", "upper", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n")
    )


def modal_bin(binned: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """The fullest bin per group, the lowest bin on a tie; no row for an empty input."""
    best = binned.where(F.col("n") > 0).groupBy(*by).agg(
        F.min(F.struct((-F.col("n")).alias("neg"), F.col("bin"), F.col("lower"), F.col("upper"))).alias("_b")
    )
    return best.select(
        *by,
        F.col("_b.bin").alias("bin"),
        F.col("_b.lower").alias("lower"),
        F.col("_b.upper").alias("upper"),
        (-F.col("_b.neg")).cast("bigint").alias("n"),
    )


def freedman_diaconis_bins(n: Column, lo: Column, hi: Column, iqr: Column, cap: int = 50) -> Column:
    """Automatic bin count: min(cap, ceil(range / (2 iqr n^(-1/3)))), sqrt rule when iqr is 0."""
    width = 2.0 * iqr * F.pow(n.cast("double"), F.lit(-1.0 / 3.0))
    fd = F.ceil((hi - lo) / width)
    auto = F.when(iqr > 0, F.least(F.lit(cap), fd)).otherwise(
        F.least(F.lit(cap), F.floor(F.sqrt(n.cast("double"))))
    )
    return F.when(n < 2, F.lit(1)).otherwise(F.greatest(auto, F.lit(1)))


def density_histogram(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    fixed_bins: dict | None = None,
    cap: int = 50,
) -> DataFrame:
    """Density-scaled left-closed histogram per group.

    Groups named in ``fixed_bins`` (a mapping of group key to bin count, for a
    single grouping column) use that count; the others an automatic count from
    the Freedman-Diaconis rule on exact quartiles. ``density`` is
    ``n / (count * width)``, so densities times widths add up to 1.
    """
    v = missing_as_null(F.col(value).cast("double"))
    rows = df.select(*by, v.alias(value)).where(F.col(value).isNotNull())
    basic = rows.groupBy(*by).agg(
        F.min(value).alias("_lo"), F.max(value).alias("_hi"), F.count(F.lit(1)).alias("_n")
    )
    quarts = column_quantiles(rows, [value], [0.25, 0.75], ["_q1", "_q3"], by=by).drop("column_name")
    stats = null_safe_join(basic, quarts, by, "left").select(
        *by, "_lo", "_hi", "_n", (F.col("_q3") - F.col("_q1")).alias("_iqr")
    )
    k = freedman_diaconis_bins(F.col("_n"), F.col("_lo"), F.col("_hi"), F.col("_iqr"), cap)
    for key, bins in (fixed_bins or {}).items():
        k = F.when(F.col(by[0]) == F.lit(key), F.lit(int(bins))).otherwise(k)
    stats = stats.withColumn("_kk", k)
    binned = binned_counts(rows, value, F.col("_kk"), by, closed=LEFT, stats=stats)
    totals = stats.select(*by, "_n")
    return null_safe_join(binned, totals, by).select(
        *by,
        "bin",
        "lower",
        "upper",
        "n",
        (F.col("n") / (F.col("_n") * (F.col("upper") - F.col("lower")))).alias("density"),
    )


def edges_by_step(start: float, stop: float, step: float) -> list[float]:
    """Edges start, start+step, ..., stop, computed as start + i*step."""
    k = int(math.floor((stop - start) / step + 0.5))
    return [start + i * step for i in range(k + 1)]
