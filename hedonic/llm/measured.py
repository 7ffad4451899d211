"""A broadcast for tables of arrays, whose rows have no fixed size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.functions.joins import BROADCAST_BYTES
from hedonic.session import materialize


def measured_broadcast(table: DataFrame, *arrays: str, item_bytes: int = 8, limit: int = BROADCAST_BYTES) -> DataFrame:
    """Materializes a table and marks it for broadcast if its rows and all items of `arrays` fit in `limit` bytes."""
    table = materialize(table)
    items = sum((F.greatest(F.size(x), F.lit(0)) for x in arrays), F.lit(0))
    size = table.agg(F.sum(F.lit(64) + item_bytes * items.cast("long"))).first()[0] or 0
    return F.broadcast(table) if size <= limit else table
