"""Residual diagnostics: moments, normality tests and Durbin-Watson.

Durbin-Watson needs residuals in a total order. Rather than one global window
(a single task), distinct rows are sorted by Spark's range-partitioned sort
and each sorted partition is differenced on its own; only one row per
partition reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.functions.special import chi2_2df_survival, omnibus_k2


def residual_moments(df: DataFrame, residual: str | Column) -> dict:
    """n, population skew and (non-excess) kurtosis of the residuals."""
    e = F.col(residual) if isinstance(residual, str) else residual
    row = df.agg(
        F.count(e).alias("n"),
        F.skewness(e).alias("skew"),
        F.kurtosis(e).alias("kurt"),
        F.sum(e * e).alias("ss"),
    ).first()
    kurt = None if row["kurt"] is None else row["kurt"] + 3.0
    return {"n": int(row["n"]), "skew": row["skew"], "kurtosis": kurt, "ss": row["ss"]}


def normality_tests(n: int, skew: float | None, kurtosis: float | None) -> dict:
    """Jarque-Bera and the D'Agostino-Pearson omnibus test with their p-values."""
    if skew is None or kurtosis is None:
        return {"jarque_bera": None, "jb_pvalue": None, "omnibus": None, "omnibus_pvalue": None}
    jb = n / 6.0 * (skew * skew + (kurtosis - 3.0) ** 2 / 4.0)
    k2 = omnibus_k2(skew, kurtosis, n) if n >= 8 else None
    return {
        "jarque_bera": jb,
        "jb_pvalue": chi2_2df_survival(jb),
        "omnibus": k2,
        "omnibus_pvalue": chi2_2df_survival(k2),
    }


def _partition_edges(batches):
    """Per sorted partition: squared differences inside it, and its first and last residual."""
    import numpy as np
    import pandas as pd
    from pyspark import TaskContext

    inner, first, last = 0.0, None, None
    for batch in batches:
        e = batch["_e"].to_numpy(dtype=float)
        if len(e) == 0:
            continue
        if last is not None:
            inner += float((e[0] - last) ** 2)
        d = np.diff(e)
        inner += float(d @ d)
        if first is None:
            first = float(e[0])
        last = float(e[-1])
    if first is not None:
        part = TaskContext.get().partitionId()
        yield pd.DataFrame({"part": [part], "inner": [inner], "first_e": [first], "last_e": [last]})


def durbin_watson(df: DataFrame, residual: str, order: Sequence[str]) -> float | None:
    """sum((e_i - e_{i-1})^2) / sum(e^2) with rows ordered by ``order``.

    Copies of a row are consecutive and add nothing to the numerator, so rows
    are first collapsed to distinct (order key, residual) pairs. Those are
    sorted globally: Spark range-partitions on the whole sort key, so even a
    leading value shared by a third of the rows is spread over several tasks
    by the columns after it. Each sorted partition is then read once, in
    Arrow batches, for its inner differences and its first and last residual;
    the differences across partition edges are added on the driver from one
    row per partition.
    """
    order = list(order)
    e = F.col(residual)
    distinct = (
        df.where(e.isNotNull())
        .groupBy(*order, residual)
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    ss = distinct.agg(F.sum(F.col("_c") * e * e)).first()[0]
    if not ss:
        return None
    ordered = distinct.orderBy(*[F.col(c).asc_nulls_first() for c in order], e.asc()).select(
        e.alias("_e")
    )
    parts = ordered.mapInPandas(
        _partition_edges, "part int, inner double, first_e double, last_e double"
    ).collect()
    num = 0.0
    prev_last = None
    for r in sorted(parts, key=lambda r: r["part"]):
        num += r["inner"]
        if prev_last is not None:
            num += (r["first_e"] - prev_last) ** 2
        prev_last = r["last_e"]
    return num / ss
