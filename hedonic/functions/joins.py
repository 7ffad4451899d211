"""Joins on grouping keys where a NULL key is a group of its own."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.session import materialize


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` with NULL matching NULL; the output keeps the left keys.

    The right keys are renamed and the left ones resolved through an alias, so
    frames derived from the same source can be joined without ambiguity.
    Spark plans ``<=>`` on keys as an equi-join, not a nested loop.
    """
    keys = list(keys)
    renamed = right.select(
        *[F.col(k).alias(f"_r_{k}") for k in keys],
        *[c for c in right.columns if c not in keys],
    )
    cond = [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r_{k}")) for k in keys]
    joined = left.alias("_l").join(renamed, cond, how)
    return joined.drop(*[f"_r_{k}" for k in keys])


# Largest per-group table sent whole to every task instead of shuffling rows.
BROADCAST_BYTES = 64 * 1024 * 1024


def bounded_broadcast(table: DataFrame, row_bytes: int, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize a per-group table; mark it for broadcast when rows * row_bytes fit.

    Counting the materialized table is a cheap job, and it proves the size
    bound before anything is broadcast. Beyond the bound the table is joined
    by a shuffle, where adaptive execution splits skewed keys.
    """
    table = materialize(table)
    if table.count() * row_bytes <= limit:
        return F.broadcast(table)
    return table


def with_group_stats(
    rows: DataFrame, stats: DataFrame, keys: Sequence[str], row_bytes: int = 128
) -> DataFrame:
    """Attach each group's statistics to its rows without shuffling the rows by group.

    Grouping keys are often few and skewed (a county may hold a third of all
    sales), so hashing the rows by them would put whole groups in one task;
    the statistics, one row per group, are broadcast instead when bounded.
    """
    return null_safe_join(rows, bounded_broadcast(stats, row_bytes), keys)
