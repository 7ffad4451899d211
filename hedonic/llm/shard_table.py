"""Constant-time placement of documents on shards by a filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized table, a stride permutation drawn from the
shard's name. The shards take turns, each claiming its next free slot, until the table is full. All shards then hold
an equal number of slots, give or take one, and when a shard joins or leaves, few slots change hands. A document's
slot is a hash of its key, so placement is one join with a table whose size is fixed.
"""

from __future__ import annotations

from collections.abc import Sequence

import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Slots; a prime, at least a hundred for each shard, and small enough to send to every task.
SLOTS = 65_537


def fill_table(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The shard, by its position in `shards`, of every slot."""
    if not shards or len(set(shards)) < len(shards) or len(shards) > slots:
        raise ValueError("shards must be between one and the number of slots, with no name twice")
    if any(slots % d == 0 for d in range(2, int(slots**0.5) + 1)):
        raise ValueError(f"{slots} slots: only with a prime number does every stride reach all slots")
    place = [xxhash.xxh64_intdigest(s, seed=1) % slots for s in shards]
    stride = [1 + xxhash.xxh64_intdigest(s, seed=2) % (slots - 1) for s in shards]
    owner, free = [-1] * slots, slots
    while free:
        for k in range(min(len(shards), free)):
            while owner[place[k]] >= 0:
                place[k] = (place[k] + stride[k]) % slots
            owner[place[k]] = k
            free -= 1
    return owner


def place(docs: DataFrame, shards: Sequence[str], *, key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Every row of `docs` with its slot and shard, in columns of these names, which replace any the rows had.

    Rows with equal keys get the same shard; a null key counts as a key of its own.
    """
    spark = docs.sparkSession
    table = spark.createDataFrame([(s, shards[k]) for s, k in enumerate(fill_table(shards, slots))], "slot int, shard string")
    slot = F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int")
    return docs.drop("shard").withColumn("slot", slot).join(F.broadcast(table), "slot")


def write_shards(docs: DataFrame, path: str, shards: Sequence[str], *, key: str = "doc_id", slots: int = SLOTS) -> None:
    """Writes the rows with their slot to a new folder `path`, one subfolder for each shard.

    Rows are dealt to tasks by slot, so a shard is written by a few tasks at once and each of them writes few files.
    """
    placed = place(docs, shards, key=key, slots=slots)
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64("shard"), F.lit(tasks))
    placed.repartition(part, F.col("slot") % 4).write.partitionBy("shard").parquet(path)
