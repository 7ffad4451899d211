"""Exact and approximate quantiles that never hold a whole group in one task.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one buffer, so a group holding a third of the rows would sit in one task's
memory. The exact path here selects by radix instead, on 64-bit integers that
sort as the doubles do:

1. one aggregate counts rows by their leading bits. Running counts over these
   cells, some thousands per group, show which cell holds each wanted rank;
2. a second scan keeps only the rows of those cells, a small slice;
3. their next bits are counted within each cell, twice, until a cell is a
   single value.

Counts combine before every shuffle, and a window only ever runs over the
cells of one count, at most 2**24 however large the group. The wanted cells
reach the rows by a size-checked broadcast, so rows are never shuffled by a
group key that may hold a third of them.

Values are interpolated linearly between the order statistics around
``p * (n - 1)``, as pandas, NumPy and DuckDB's ``quantile_cont`` do.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hedonic.functions.columns import missing_as_null
from hedonic.functions.joins import bounded_broadcast, null_safe_join
from hedonic.session import materialize

# Rank accuracy of the approximate path.
DEFAULT_ACCURACY = 50_000
# Bits still to be told apart after each count.
ROUNDS = (40, 20, 0)

_GROUP = "_qgrp"


def stack_measures(
    df: DataFrame,
    columns: Sequence[str],
    by: Sequence[str] = (),
    name_col: str = "column_name",
    value_col: str = "value",
    drop_missing: bool = True,
) -> DataFrame:
    """Long form of ``columns``: one row per input row and column, as doubles."""
    arr = F.array(
        *[
            F.struct(
                F.lit(c).alias(name_col),
                missing_as_null(F.col(c).cast("double")).alias(value_col),
            )
            for c in columns
        ]
    )
    out = df.select(*by, F.inline(arr))
    if drop_missing:
        out = out.where(F.col(value_col).isNotNull())
    return out


def _with_group(df: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    if group_cols:
        return df, list(group_cols)
    return df.withColumn(_GROUP, F.lit(0)), [_GROUP]


def ordered_bits(x: Column) -> Column:
    """A long for each double, in the same order; both zeros share one."""
    size = F.abs(x)
    exponent = F.least(F.floor(F.log2(size)), F.lit(1023))
    part = size / F.pow(F.lit(2.0), exponent)  # 1 to 2, but for a rounded logarithm
    exponent = F.when(part < 1, exponent - 1).when(part >= 2, exponent + 1).otherwise(exponent)
    part = F.when(part < 1, part * 2).when(part >= 2, part / 2).otherwise(part)
    normal = (exponent + 1023) * F.lit(1 << 52) + ((part - 1) * float(1 << 52)).cast("long")
    bits = (
        F.when(size == float("inf"), F.lit(2047 << 52))
        .when(size >= 2.0**-1022, normal)
        .otherwise((size * 2.0**537 * 2.0**537).cast("long"))
    )
    return F.when(F.isnan(x), F.lit((1 << 63) - 1)).when(x < 0, -bits).otherwise(bits)


def running_counts(inside: DataFrame, gcols: list[str]) -> DataFrame:
    """Add ``_cum``, the running count of ``_c`` in ``_vk`` order within each (group, j).

    A window over a whole (group, j) would rank a heavy group's slice in one
    task. Instead the slice is sorted globally (range partitioning splits a
    heavy (group, j) by value), each sorted partition counts its own block,
    and a small table of block totals per partition gives every block its
    offset.
    """
    ordered = materialize(
        inside.orderBy(*gcols, "j", "_vk").withColumn("_pid", F.spark_partition_id())
    )
    block_keys = ["_pid", *gcols, "j"]
    earlier = (
        Window.partitionBy(*gcols, "j").orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = (
        ordered.groupBy(*block_keys)
        .agg(F.sum("_c").alias("_bc"))
        .withColumn("_before", F.coalesce(F.sum("_bc").over(earlier), F.lit(0)))
        .drop("_bc")
    )
    within = (
        Window.partitionBy(*block_keys)
        .orderBy("_vk")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = ordered.withColumn("_run", F.sum("_c").over(within))
    joined = null_safe_join(running, blocks, block_keys)
    return joined.withColumn("_cum", F.col("_before") + F.col("_run")).drop("_pid", "_run", "_before")


def _counted(rows: DataFrame, within: list[str], cell: Column) -> DataFrame:
    """Rows per cell (``_c``), one of its values, and the rows in cells before it (``_before``)."""
    cells = rows.groupBy(*within, cell.alias("_next")).agg(F.count(F.lit(1)).alias("_c"), F.min("_v").alias("_v"))
    earlier = Window.partitionBy(*within).orderBy("_next").rowsBetween(Window.unboundedPreceding, -1)
    return cells.withColumn("_before", F.coalesce(F.sum("_c").over(earlier), F.lit(0)))


def _slice(rows: DataFrame, gcols: list[str], wanted: DataFrame, bits: int) -> DataFrame:
    """The rows that lie in a wanted cell, named ``_cell``."""
    cells = bounded_broadcast(wanted.select(*gcols, "_cell").distinct(), row_bytes=32 + 16 * len(gcols))
    named = rows.withColumn("_cell", F.shiftright("_key", bits))
    return null_safe_join(named, cells, [*gcols, "_cell"])


def rank_values(
    long_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    positions: Sequence[Column],
    interpolate: bool = True,
) -> DataFrame:
    """Values at fractional sorted positions, exactly, per group.

    Each position is a Column over the group's row count ``_n`` that gives the
    0-based place wanted. Returns ``group_cols..., j, n, value, below`` with
    ``j`` the index of the position and ``below`` the number of values smaller
    than the one at its floor. ``long_df`` must hold non-null values only.
    """
    df, gcols = _with_group(long_df, group_cols)
    rows = df.select(*gcols, F.col(value_col).cast("double").alias("_v")).withColumn("_key", ordered_bits(F.col("_v")))

    ranks = [(j, pos.cast("double"), side) for j, pos in enumerate(positions) for side in (F.floor, F.ceil)[: 1 + interpolate]]
    targets = F.array(*[
        F.struct(F.lit(j).alias("j"), pos.alias("pos"), side(pos).cast("long").alias("rank"), F.lit(side is F.ceil).alias("upper"))
        for j, pos, side in ranks
    ])
    cells = _counted(rows, gcols, F.shiftright("_key", ROUNDS[0]))
    cells = cells.withColumn("_n", F.sum("_c").over(Window.partitionBy(*gcols)))
    here = F.filter(targets, lambda t: (t["rank"] >= F.col("_before")) & (t["rank"] < F.col("_before") + F.col("_c")))
    wanted = cells.select(*gcols, "_n", F.col("_next").alias("_cell"), F.col("_before").alias("_below"), F.explode(here).alias("_t"))
    wanted = materialize(wanted.select(*gcols, "_n", "_cell", "_below", "_t.*"))

    inside = rows
    for known, bits in zip(ROUNDS, ROUNDS[1:]):
        inside = _slice(inside, gcols, wanted, known)
        if known == ROUNDS[0]:
            inside = materialize(inside)
        cells = _counted(inside, [*gcols, "_cell"], F.shiftright("_key", bits))
        found = null_safe_join(cells, wanted.drop("_v"), [*gcols, "_cell"])
        place = F.col("rank") - F.col("_below") - F.col("_before")
        found = found.where((place >= 0) & (place < F.col("_c")))
        wanted = found.select(
            *gcols, "_n", F.col("_next").alias("_cell"), (F.col("_below") + F.col("_before")).alias("_below"), "j", "pos", "rank", "upper", "_v"
        )
        wanted = materialize(wanted) if bits else wanted

    lower = lambda c: F.max(F.when(~F.col("upper"), F.col(c)))
    out = wanted.groupBy(*gcols, "j").agg(
        F.first("_n").alias("n"), F.first("pos").alias("_pos"), lower("_v").alias("_lo"), F.max(F.when(F.col("upper"), F.col("_v"))).alias("_hi"), lower("_below").alias("below")
    )
    part = F.col("_pos") - F.floor("_pos")
    between = F.when((part == 0) | F.col("_hi").isNull(), F.col("_lo")).otherwise(F.col("_lo") + (F.col("_hi") - F.col("_lo")) * part)
    return out.select(*group_cols, "j", "n", between.alias("value"), "below")


def grouped_quantiles(
    long_df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    accuracy: int = DEFAULT_ACCURACY,
    exact: bool = True,
) -> DataFrame:
    """Quantiles of ``value_col`` per group, one column per probability.

    Exact values interpolate linearly at ``p * (n - 1)``; with ``exact=False``
    each is an observed value within a rank error of ``n / accuracy``.
    """
    names = list(names) if names is not None else [f"q{i}" for i in range(len(probs))]
    v = F.col(value_col)
    if not exact:
        df, gcols = _with_group(long_df.where(v.isNotNull()), group_cols)
        out = df.groupBy(*gcols).agg(
            F.percentile_approx(v, list(probs), accuracy).alias("_q")
        )
        out = out.select(*gcols, *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])
        return out if group_cols else out.drop(_GROUP)
    positions = [F.lit(float(p)) * (F.col("_n") - 1) for p in probs]
    ranked = rank_values(long_df.where(v.isNotNull()), group_cols, value_col, positions)
    df, gcols = _with_group(ranked, group_cols)
    out = df.groupBy(*gcols).agg(
        *[F.max(F.when(F.col("j") == i, F.col("value"))).alias(nm) for i, nm in enumerate(names)]
    )
    return out if group_cols else out.drop(_GROUP)


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probs: Sequence[float],
    names: Sequence[str] | None = None,
    by: Sequence[str] = (),
    exact: bool = True,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Quantiles of several columns: ``by..., column_name, <names>``."""
    long_df = stack_measures(df, columns, by)
    return grouped_quantiles(
        long_df, [*by, "column_name"], "value", probs, names, accuracy, exact
    )
