"""Error metrics of predictions against actual values, each one aggregate."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.functions.columns import missing_as_null


def regression_errors(df: DataFrame, actual: str = "actual", prediction: str = "prediction", by: Sequence[str] = ()) -> DataFrame:
    """n, sse, mse, rmse, ess, tss = ess + sse, and sst = sum((y - mean y)^2).

    ``ess = n * (var_pop(yhat) + (mean yhat - mean y)^2)`` gives the sum of
    squares about the mean of y in the same single pass.
    """
    y = missing_as_null(F.col(actual).cast("double"))
    yh = missing_as_null(F.col(prediction).cast("double"))
    rows = df.select(*by, y.alias("_y"), yh.alias("_p")).where(F.col("_y").isNotNull() & F.col("_p").isNotNull())
    a = rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("_p") - F.col("_y")) * (F.col("_p") - F.col("_y"))).alias("sse"),
        F.var_pop("_p").alias("_vp"),
        F.avg("_p").alias("_mp"),
        F.avg("_y").alias("_my"),
        F.var_pop("_y").alias("_vy"),
    )
    n = F.col("n")
    ess = n * (F.col("_vp") + (F.col("_mp") - F.col("_my")) * (F.col("_mp") - F.col("_my")))
    mse = F.col("sse") / n
    return a.select(
        *by,
        n.cast("bigint").alias("n"),
        "sse",
        mse.alias("mse"),
        F.sqrt(mse).alias("rmse"),
        ess.alias("ess"),
        (ess + F.col("sse")).alias("tss"),
        (n * F.col("_vy")).alias("sst"),
    )


def baseline_errors(df: DataFrame, actual: str = "actual", baseline: str = "baseline") -> DataFrame:
    """sse, mse and rmse of a baseline prediction column."""
    y = missing_as_null(F.col(actual).cast("double"))
    b = missing_as_null(F.col(baseline).cast("double"))
    a = df.where(y.isNotNull() & b.isNotNull()).agg(
        F.count(F.lit(1)).alias("n"), F.sum((b - y) * (b - y)).alias("sse")
    )
    mse = F.col("sse") / F.col("n")
    return a.select(F.col("n").cast("bigint"), "sse", mse.alias("mse"), F.sqrt(mse).alias("rmse"))


def r2_scores(df: DataFrame, actual: str, prediction: str, scope: str) -> DataFrame:
    """R^2 over all rows (scope NULL) and per value of ``scope``, one grouping-sets job.

    NULL when the scored target is constant; can be negative on a subset.
    """
    y = missing_as_null(F.col(actual).cast("double"))
    yh = missing_as_null(F.col(prediction).cast("double"))
    rows = df.select(F.col(scope), y.alias("_y"), yh.alias("_p")).where(
        F.col("_y").isNotNull() & F.col("_p").isNotNull()
    )
    a = rows.rollup(scope).agg(
        F.grouping(scope).alias("_all"),
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("_y") - F.col("_p")) * (F.col("_y") - F.col("_p"))).alias("_sse"),
        F.var_pop("_y").alias("_vy"),
    )
    sst = F.col("n") * F.col("_vy")
    return a.select(
        F.when(F.col("_all") == 1, F.lit(None)).otherwise(F.col(scope)).alias(scope),
        F.col("_all"),
        F.col("n").cast("bigint").alias("n"),
        F.when(sst > 0, 1.0 - F.col("_sse") / sst).alias("r2"),
    )
