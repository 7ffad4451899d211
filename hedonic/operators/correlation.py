"""Pearson correlation and two-sample tests.

All sums come from one partially aggregated Spark job; p-values are then
computed from the handful of aggregated numbers.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.columns import missing_as_null
from hedonic.functions.special import t_two_sided_p


def _pair_aggs(a: str, b: str, tag: str):
    x = missing_as_null(F.col(a).cast("double"))
    y = missing_as_null(F.col(b).cast("double"))
    # regr_* use only rows where both are present: pairwise-complete rows.
    return [
        F.regr_count(y, x).alias(f"n__{tag}"),
        F.regr_sxy(y, x).alias(f"sxy__{tag}"),
        F.regr_sxx(y, x).alias(f"sxx__{tag}"),
        F.regr_syy(y, x).alias(f"syy__{tag}"),
    ]


def _r(n, sxy, sxx, syy, same: bool):
    if n is None or n < 2 or sxx is None or syy is None or sxx <= 0 or syy <= 0:
        return None
    if same:
        return 1.0
    r = sxy / math.sqrt(sxx * syy)
    return max(-1.0, min(1.0, r))


def pair_correlations(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> list[dict]:
    """n and r for each pair, from one aggregate; r is None when undefined."""
    unique = list(dict.fromkeys(tuple(sorted(p)) if p[0] != p[1] else p for p in pairs))
    aggs = []
    for i, (a, b) in enumerate(unique):
        aggs += _pair_aggs(a, b, str(i))
    row = df.agg(*aggs).first()
    found = {}
    for i, (a, b) in enumerate(unique):
        t = str(i)
        n = row[f"n__{t}"]
        r = _r(n, row[f"sxy__{t}"], row[f"sxx__{t}"], row[f"syy__{t}"], a == b)
        found[(a, b)] = found[(b, a)] = (int(n or 0), r)
    return [
        {"col_a": a, "col_b": b, "n": found[(a, b)][0], "r": found[(a, b)][1]} for a, b in pairs
    ]


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """r for every ordered pair of columns on pairwise-complete rows (long form)."""
    pairs = [(a, b) for a in columns for b in columns]
    rows = pair_correlations(df, pairs)
    return df.sparkSession.createDataFrame(
        [(x["col_a"], x["col_b"], x["n"], x["r"]) for x in rows],
        "col_a string, col_b string, n bigint, r double",
    )


def target_correlation(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """r of each column with the target, the target itself included."""
    rows = pair_correlations(df, [(c, target) for c in columns])
    return df.sparkSession.createDataFrame(
        [(x["col_a"], x["n"], x["r"]) for x in rows], "column_name string, n bigint, r double"
    )


def pearson_tests(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """r with its two-sided p-value (t with n - 2 degrees of freedom)."""
    out = []
    for x in pair_correlations(df, pairs):
        n, r = x["n"], x["r"]
        p = None
        if r is not None and n >= 3:
            if abs(r) >= 1.0:
                p = 0.0
            else:
                dof = n - 2
                t = r * math.sqrt(dof / (1.0 - r * r))
                p = t_two_sided_p(t, dof)
        else:
            r = None if n < 3 else r
        out.append((x["col_a"], x["col_b"], n, r, p))
    return df.sparkSession.createDataFrame(out, "col_a string, col_b string, n bigint, r double, p double")


def pooled_t_test(n1, m1, v1, n2, m2, v2) -> tuple[float | None, int, float | None]:
    """t, df and two-sided p of the pooled-variance two-sample t-test."""
    n1 = int(n1 or 0)
    n2 = int(n2 or 0)
    dof = n1 + n2 - 2
    if n1 == 0 or n2 == 0 or dof < 1:
        return None, dof, None
    ss = (n1 - 1) * (v1 or 0.0) + (n2 - 1) * (v2 or 0.0)
    s2 = ss / dof
    if s2 <= 0:
        return None, dof, None
    t = (m1 - m2) / math.sqrt(s2 * (1.0 / n1 + 1.0 / n2))
    return t, dof, t_two_sided_p(t, dof)


def level_t_tests(
    df: DataFrame,
    value: str,
    comparisons: Sequence[tuple[str, float, float]],
) -> DataFrame:
    """Pooled t-tests of ``value`` between two levels of a column, per comparison.

    Group sizes, means and sample variances for every comparison come from
    one aggregate of conditional statistics.
    """
    y = missing_as_null(F.col(value).cast("double"))
    aggs = []
    for i, (col, l1, l2) in enumerate(comparisons):
        c = missing_as_null(F.col(col).cast("double"))
        for g, lvl in ((1, l1), (2, l2)):
            yy = F.when(c == F.lit(float(lvl)), y)
            aggs += [
                F.count(yy).alias(f"n{g}_{i}"),
                F.avg(yy).alias(f"m{g}_{i}"),
                F.var_samp(yy).alias(f"v{g}_{i}"),
            ]
    row = df.agg(*aggs).first()
    out = []
    for i, (col, l1, l2) in enumerate(comparisons):
        n1, m1, v1 = row[f"n1_{i}"], row[f"m1_{i}"], row[f"v1_{i}"]
        n2, m2, v2 = row[f"n2_{i}"], row[f"m2_{i}"], row[f"v2_{i}"]
        t, dof, p = pooled_t_test(n1, m1, v1, n2, m2, v2)
        out.append((col, float(l1), float(l2), int(n1), int(n2), m1, m2, t, dof, p))
    spark: SparkSession = df.sparkSession
    return spark.createDataFrame(
        out,
        "column_name string, level_1 double, level_2 double, n1 bigint, n2 bigint, "
        "mean1 double, mean2 double, t double, df bigint, p double",
    )
