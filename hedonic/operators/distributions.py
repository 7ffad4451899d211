"""Box plots, kernel density curves and pair-grid counts as tables.

Each is the data behind a chart, computed on Spark: the chart
itself is left to whatever draws it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.functions.columns import missing_as_null
from hedonic.functions.joins import with_group_stats
from hedonic.operators.bins import LEFT, _bin_of, _range_columns
from hedonic.operators.quantiles import column_quantiles, stack_measures
from hedonic.session import materialize

# Kernel density: cells to a bandwidth, sums kept for each cell, and bandwidths that a value reaches.
CELLS, MOMENTS, REACH = 4, 16, 40

def _fences(df: DataFrame, columns: Sequence[str], whisker: float) -> DataFrame:
    q = column_quantiles(df, columns, [0.25, 0.5, 0.75], ["q25", "median", "q75"])
    iqr = F.col("q75") - F.col("q25")
    return q.select(
        "column_name",
        "q25",
        "median",
        "q75",
        iqr.alias("iqr"),
        (F.col("q25") - whisker * iqr).alias("lower_fence"),
        (F.col("q75") + whisker * iqr).alias("upper_fence"),
    )


def box_stats(df: DataFrame, columns: Sequence[str], whisker: float = 1.5) -> DataFrame:
    """Quartiles, fences, whiskers and outlier count of each column.

    Whiskers reach the most extreme values inside the fences but never into
    the box. The fences are one small row per column, joined back for a
    second partially aggregated pass.
    """
    fences = materialize(_fences(df, columns, whisker))
    long_df = stack_measures(df, columns)
    j = with_group_stats(long_df, fences.select("column_name", "lower_fence", "upper_fence"), ["column_name"])
    v = F.col("value")
    tails = j.groupBy("column_name").agg(
        F.min(F.when(v >= F.col("lower_fence"), v)).alias("_lw"),
        F.max(F.when(v <= F.col("upper_fence"), v)).alias("_uw"),
        F.count_if((v < F.col("lower_fence")) | (v > F.col("upper_fence"))).alias("n_outliers"),
    )
    out = fences.join(tails, "column_name", "left")
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return out.select(
        "column_name",
        "q25",
        "median",
        "q75",
        "iqr",
        "lower_fence",
        "upper_fence",
        F.least(F.col("q25"), F.col("_lw")).alias("lower_whisker"),
        F.greatest(F.col("q75"), F.col("_uw")).alias("upper_whisker"),
        F.coalesce(F.col("n_outliers"), F.lit(0)).cast("bigint").alias("n_outliers"),
    ).orderBy(order)


def box_outliers(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str], whisker: float = 1.5
) -> DataFrame:
    """Rows strictly outside a column's fences: column_name, keys..., value."""
    fences = _fences(df, columns, whisker).select("column_name", "lower_fence", "upper_fence")
    long_df = stack_measures(df, columns, by=keys)
    j = with_group_stats(long_df, fences, ["column_name"])
    v = F.col("value")
    return j.where((v < F.col("lower_fence")) | (v > F.col("upper_fence"))).select(
        "column_name", *keys, "value"
    )


def kernel_density(
    df: DataFrame,
    value: str,
    by: Sequence[str],
    points: int = 100,
    cut: float = 3.0,
) -> DataFrame:
    """Gaussian kernel density per group on an evenly spaced grid.

    Bandwidth ``h = s * n^(-1/5)`` (Scott's rule, s the sample deviation);
    the grid runs from ``min - cut*h`` to ``max + cut*h``. Groups with fewer
    than two values or no spread give no rows.

    This is a fast Gauss transform: values are gathered in cells of a quarter
    bandwidth, and a cell keeps ``MOMENTS`` sums about its centre, which give
    its share at any point as a polynomial times one exponential. The cost is
    one aggregate over the rows and a little work for each cell, and the error
    is that of rounding.
    """
    v = missing_as_null(F.col(value).cast("double"))
    rows = df.select(*by, v.alias("_v")).where(F.col("_v").isNotNull())
    stats = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("_n"),
        F.stddev_samp("_v").alias("_s"),
        F.min("_v").alias("_lo"),
        F.max("_v").alias("_hi"),
    )
    h = F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2))
    stats = materialize(
        stats.where((F.col("_n") >= 2) & (F.col("_s") > 0))
        .select(*by, "_n", h.alias("_h"), (F.col("_lo") - cut * h).alias("_x0"), (F.col("_hi") + cut * h).alias("_x1"))
        .withColumn("_step", (F.col("_x1") - F.col("_x0")) / (points - 1))
    )
    place = (F.col("_v") - F.col("_x0")) / F.col("_h")
    placed = with_group_stats(rows, stats, by).select(*by, F.round(place * CELLS).alias("_cell"), place.alias("_p"))
    z = F.col("_p") - F.col("_cell") / CELLS
    cells = placed.select(*by, "_cell", z.alias("_z"), F.exp(-0.5 * z * z).alias("_w"))
    power, sums = F.col("_w"), []
    for k in range(MOMENTS):
        sums.append(F.sum(power).alias(f"_m{k}"))
        power = power * F.col("_z")
    cells = with_group_stats(cells.groupBy(*by, "_cell").agg(*sums), stats, by)

    # Beyond REACH bandwidths a value adds less than the smallest double.
    at = F.col("_cell") / CELLS
    first = F.greatest(F.ceil((at - REACH) * F.col("_h") / F.col("_step")), F.lit(0))
    last = F.least(F.floor((at + REACH) * F.col("_h") / F.col("_step")), F.lit(points - 1))
    near = cells.withColumns({"_first": first, "_last": last}).where("_first <= _last").withColumn("point", F.explode(F.sequence("_first", "_last")))
    near = near.withColumn("_d", F.col("point") * F.col("_step") / F.col("_h") - at)
    share = F.lit(0.0)
    for k in range(MOMENTS - 1, -1, -1):
        share = share * F.col("_d") / (k + 1) + F.col(f"_m{k}")
    shares = near.select(*by, "point", (share * F.exp(-0.5 * F.col("_d") * F.col("_d"))).alias("_k"))
    grid = stats.select(*by, F.explode(F.sequence(F.lit(0), F.lit(points - 1)).cast("array<bigint>")).alias("point"), F.lit(0.0).alias("_k"))
    curve = with_group_stats(shares.unionByName(grid).groupBy(*by, "point").agg(F.sum("_k").alias("_k")), stats, by)
    norm = F.col("_n") * F.col("_h") * math.sqrt(2.0 * math.pi)
    return curve.select(*by, F.col("point").cast("int").alias("point"), (F.col("_x0") + F.col("point") * F.col("_step")).alias("x"), (F.col("_k") / norm).alias("density"))


def pair_grid_counts(df: DataFrame, columns: Sequence[str], k: int = 10) -> DataFrame:
    """Joint bin counts for every column pair (a before or equal to b).

    Every column gets k left-closed equal-width bins over its own range. Each
    row emits its bin pair for each of the ``p(p+1)/2`` pairs, and the counts
    are partially aggregated per cell, so the shuffle carries at most
    ``pairs * k^2`` cells per task. The diagonal pairs are the histograms.
    """
    cols = list(columns)
    clean = df.select(*[missing_as_null(F.col(c).cast("double")).alias(c) for c in cols])
    ranges = clean.agg(*[F.min(c).alias(f"lo__{c}") for c in cols], *[F.max(c).alias(f"hi__{c}") for c in cols]).first()
    bins = {}
    for c in cols:
        lo, hi = ranges[f"lo__{c}"], ranges[f"hi__{c}"]
        if lo is None:
            bins[c] = F.lit(None).cast("int")
            continue
        a, b, first = _range_columns(LEFT, F.lit(lo), F.lit(hi))
        bins[c] = _bin_of(F.col(c), a, b, F.lit(k), first, LEFT).cast("int")
    binned = clean.select(*[bins[c].alias(c) for c in cols])
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    cells = F.array(
        *[
            F.struct(
                F.lit(a).alias("col_a"),
                F.lit(b).alias("col_b"),
                F.col(a).alias("bin_a"),
                F.col(b).alias("bin_b"),
            )
            for a, b in pairs
        ]
    )
    return (
        binned.select(F.inline(cells))
        .where(F.col("bin_a").isNotNull() & F.col("bin_b").isNotNull())
        .groupBy("col_a", "col_b", "bin_a", "bin_b")
        .agg(F.count(F.lit(1)).alias("n"))
    )
