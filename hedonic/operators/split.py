"""Seeded train/test split with an exact train size, over all rows or within groups.

Each row gets a 53-bit hash of the seed and its values, so membership does not
depend on partitioning or row order. Train takes the ``floor(ratio * n)``
rows with the smallest hashes: the cut-off hash is an exact order statistic
(see ``quantiles.rank_values``), found without sorting the data.

Rows sharing the cut-off hash are, short of a hash collision, copies of one
row, and a group of copies may be huge. They are counted, not ranked, and the
needed number of train and test copies is generated again over the cluster,
which yields the same multiset.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hedonic.functions.joins import bounded_broadcast, null_safe_join
from hedonic.operators.quantiles import rank_values
from hedonic.session import materialize

TRAIN = "train"
TEST = "test"
# Copies generated from one row at once.
COPIES = 100_000


def split_hash(columns: Sequence[str], seed: int) -> F.Column:
    """A seeded 53-bit hash of the row, exact as a double."""
    return F.shiftright(F.xxhash64(F.lit(int(seed)), *[F.col(c) for c in columns]), 11)


def train_test_split(
    df: DataFrame,
    ratio: float = 0.8,
    seed: int = 123,
    columns: Sequence[str] | None = None,
    label: str = "split",
) -> DataFrame:
    """Every row once, labelled ``train`` or ``test``; exactly floor(ratio*n) train.

    ``columns`` (default: all) feed the hash; rows equal in them are
    interchangeable.
    """
    return grouped_train_test_split(df, [], ratio, seed, columns, label)


def grouped_train_test_split(
    df: DataFrame,
    by: Sequence[str],
    ratio: float = 0.8,
    seed: int = 123,
    columns: Sequence[str] | None = None,
    label: str = "split",
) -> DataFrame:
    """The split done inside each group of ``by``, with exactly ``floor(ratio * n_g)`` train rows in each.

    The cut-offs of all groups come from one job, so no group is sorted or
    gathered; they reach the rows by a size-checked broadcast.
    """
    by, every = list(by), df.columns
    hashed = materialize(df.withColumn("_h", split_hash(list(columns or every), seed)))
    size = lambda n: F.floor(F.lit(float(ratio)) * F.col(n)).cast("long")
    cuts = rank_values(hashed, by, "_h", [F.greatest(size("_n") - 1, F.lit(0))], interpolate=False)
    cuts = cuts.select(*by, F.col("value").cast("long").alias("_cut"), (size("n") - F.col("below")).alias("_take"))
    cuts = bounded_broadcast(cuts, row_bytes=64 + 16 * len(by))
    rows = null_safe_join(hashed, cuts, by) if by else hashed.crossJoin(cuts)
    rest = rows.where("_h <> _cut").select(*every, F.when(F.col("_h") < F.col("_cut"), TRAIN).otherwise(TEST).alias(label))

    ties = rows.where("_h = _cut").groupBy(*every).agg(F.count(F.lit(1)).alias("_copies"), F.first("_take").alias("_take"))
    # Distinct rows with one hash take their turns; there is hardly ever more than one.
    earlier = Window.partitionBy(*(by or [F.lit(0)])).orderBy(*every).rowsBetween(Window.unboundedPreceding, -1)
    ties = ties.withColumn("_take", F.col("_take") - F.coalesce(F.sum("_copies").over(earlier), F.lit(0)))
    starts = ties.withColumn("_from", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1, F.lit(COPIES)))).repartition(*every, "_from")
    last = F.least(F.col("_from") + COPIES, F.col("_copies")) - 1
    copies = starts.withColumn("_k", F.explode(F.sequence("_from", last)))
    return rest.unionByName(copies.select(*every, F.when(F.col("_k") < F.col("_take"), TRAIN).otherwise(TEST).alias(label)))
