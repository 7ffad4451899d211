"""Comparison of the values that two groups of rows have."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.functions.joins import null_safe_join, with_group_stats
from hedonic.operators.quantiles import grouped_quantiles, running_counts, stack_measures
from hedonic.session import materialize


def compare_samples(df: DataFrame, columns: Sequence[str], chosen: str, by: Sequence[str]) -> DataFrame:
    """Counts, medians and the largest gap between the distributions of chosen and other rows.

    ``chosen`` names a boolean column. Returns ``by..., column_name, n_chosen, n_other, median_chosen, median_other, max_gap``
    where both sides have values. The gap is the two-sample Kolmogorov-Smirnov statistic: the largest difference, over all
    x, between the shares of values up to x.
    """
    long = materialize(stack_measures(df, columns, [*by, chosen]))
    keys = [*by, "column_name"]
    mine = F.col(chosen)
    values = materialize(long.groupBy(*keys, "value").agg(F.count_if(mine).alias("_a"), F.count_if(~mine).alias("_b")))
    sizes = values.groupBy(*keys).agg(F.sum("_a").alias("n_chosen"), F.sum("_b").alias("n_other")).where("n_chosen > 0 AND n_other > 0")
    whole = lambda c: F.col(c).cast("decimal(15,0)")
    # whole numbers, so equal distributions have a gap of exactly 0
    lead = whole("_a") * whole("n_other") - whole("_b") * whole("n_chosen")
    steps = with_group_stats(values, sizes, keys).select(*keys, F.lit(0).alias("j"), F.col("value").alias("_vk"), lead.alias("_c"))
    gaps = running_counts(steps, keys).groupBy(*keys).agg(F.max(F.abs("_cum")).cast("double").alias("_lead"))
    medians = grouped_quantiles(long, [*keys, chosen], "value", [0.5], ["_median"]).groupBy(*keys).agg(
        F.max(F.when(mine, F.col("_median"))).alias("median_chosen"), F.max(F.when(~mine, F.col("_median"))).alias("median_other")
    )
    found = null_safe_join(null_safe_join(sizes, medians, keys), gaps, keys)
    gap = F.col("_lead") / F.col("n_chosen") / F.col("n_other")
    return found.select(*keys, "n_chosen", "n_other", "median_chosen", "median_other", gap.alias("max_gap"))
