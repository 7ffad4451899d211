"""Numbers the rows of a table in a given order, however many of them share a key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.session import materialize


def numbered(rows: DataFrame, *order: str | Column, name: str = "at") -> DataFrame:
    """The rows with their position, from 0, in ascending order of `order`, as the column `name`.

    A sort over all tasks splits even a key that holds most rows; the driver sees one count for each task.
    """
    sorted_ = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = materialize(sorted_.withColumn("__place", F.monotonically_increasing_id()))
    part = F.shiftright("__place", 33)
    sizes = sorted(map(tuple, placed.groupBy(part.alias("part")).count().collect()))
    starts, total = [], 0
    for part_id, size in sizes:
        starts.append((part_id, total))
        total += size
    table = rows.sparkSession.createDataFrame(starts, "__part long, __before long")
    within = F.col("__place").bitwiseAND(F.lit((1 << 33) - 1))
    joined = placed.join(F.broadcast(table), part == F.col("__part"))
    return joined.withColumn(name, F.col("__before") + within).drop("__place", "__part", "__before")
