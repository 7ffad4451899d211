"""Profiling: shape, summaries, extremes, missing values, frequencies.

Every summary is one partially aggregated Spark job (plus the two-pass exact
quantile job where quartiles are asked for); only per-column figures leave
the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.functions.columns import is_missing, missing_as_null
from hedonic.functions.joins import null_safe_join
from hedonic.operators.quantiles import DEFAULT_ACCURACY, column_quantiles

QUARTILES = (0.25, 0.5, 0.75)
QUARTILE_NAMES = ("q25", "median", "q75")


def _unpivot(wide: DataFrame, by: Sequence[str], columns: Sequence[str], stats: Sequence[str]) -> DataFrame:
    """Turn ``<stat>__<column>`` fields of a wide row into one row per column."""
    arr = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                *[F.col(f"{s}__{c}").alias(s) for s in stats],
            )
            for c in columns
        ]
    )
    return wide.select(*by, F.inline(arr))


def describe(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    exact: bool = True,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """count, mean, sample std, min, quartiles and max of each column.

    NaN counts as missing. A column without values gets count 0 and NULLs; one
    value gives a NULL std. Quartiles interpolate at ``p * (count - 1)``;
    ``exact=False`` reads them from a sketch instead (rank error below
    ``count / accuracy``), for columns too large to rank exactly.
    """
    aggs = []
    for c in columns:
        x = missing_as_null(F.col(c).cast("double"))
        aggs += [
            F.count(x).alias(f"count__{c}"),
            F.avg(x).alias(f"mean__{c}"),
            F.stddev_samp(x).alias(f"std__{c}"),
            F.min(x).alias(f"min__{c}"),
            F.max(x).alias(f"max__{c}"),
        ]
    wide = df.groupBy(*by).agg(*aggs)
    simple = _unpivot(wide, by, columns, ["count", "mean", "std", "min", "max"])
    quarts = column_quantiles(
        df, columns, QUARTILES, QUARTILE_NAMES, by=by, exact=exact, accuracy=accuracy
    )
    keys = [*by, "column_name"]
    joined = null_safe_join(simple, quarts, keys, "left")
    return joined.select(
        *keys,
        F.col("count").cast("bigint").alias("count"),
        "mean",
        "std",
        "min",
        "q25",
        "median",
        "q75",
        "max",
    )


def extrema(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Smallest and largest non-missing value of each column, as doubles."""
    aggs = []
    for c in columns:
        x = missing_as_null(F.col(c).cast("double"))
        aggs += [F.min(x).alias(f"min__{c}"), F.max(x).alias(f"max__{c}")]
    return _unpivot(df.agg(*aggs), [], columns, ["min", "max"])


def null_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows where each column is NULL or NaN."""
    aggs = [F.count_if(is_missing(F.col(c))).alias(f"null_count__{c}") for c in columns]
    return _unpivot(df.agg(*aggs), [], columns, ["null_count"])


def table_profile(df: DataFrame) -> DataFrame:
    """One row per column: name, 1-based position, simple type, row and column counts."""
    fields = df.schema.fields
    n_rows = df.agg(F.count(F.lit(1)).alias("n_rows"))
    arr = F.array(
        *[
            F.struct(
                F.lit(f.name).alias("column_name"),
                F.lit(i + 1).cast("int").alias("position"),
                F.lit(f.dataType.simpleString()).alias("data_type"),
            )
            for i, f in enumerate(fields)
        ]
    )
    return n_rows.select(
        F.inline(arr),
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.lit(len(fields)).cast("int").alias("n_columns"),
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of a column, NULL included once if present."""
    return df.select(column).distinct()


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Frequency of each non-missing value per column: column_name, value, n.

    Ordered by column name, then value.
    """
    long_df = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        missing_as_null(F.col(c).cast("double")).alias("value"),
                    )
                    for c in columns
                ]
            )
        )
    ).where(F.col("value").isNotNull())
    return (
        long_df.groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("column_name", "value")
    )


def group_means(df: DataFrame, level_columns: Sequence[str], target: str) -> DataFrame:
    """Count and mean of ``target`` at every level of each column."""
    y = missing_as_null(F.col(target).cast("double"))
    long_df = df.select(
        y.alias("_y"),
        F.inline(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        missing_as_null(F.col(c).cast("double")).alias("level"),
                    )
                    for c in level_columns
                ]
            )
        ),
    ).where(F.col("level").isNotNull())
    return long_df.groupBy("column_name", "level").agg(
        F.count(F.lit(1)).alias("n"), F.avg("_y").alias("mean_value")
    )


def head(df: DataFrame, order: Sequence[str], n: int = 5) -> DataFrame:
    """First ``n`` rows under a total order (a top-k, not a full sort)."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in order]).limit(n)


def mode(df: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Most frequent non-missing value per group and its count; smallest on a tie.

    Counts per (group, value) are partially aggregated; the winner is then a
    second aggregate of ``min(struct(-n, value))``, so no group is sorted.
    """
    x = missing_as_null(F.col(value).cast("double"))
    counts = (
        df.select(*by, x.alias("_v"))
        .where(F.col("_v").isNotNull())
        .groupBy(*by, "_v")
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    best = counts.groupBy(*by).agg(F.min(F.struct((-F.col("_n")).alias("neg"), F.col("_v").alias("v"))).alias("_b"))
    return best.select(*by, F.col("_b.v").alias("mode"), (-F.col("_b.neg")).cast("bigint").alias("n"))
