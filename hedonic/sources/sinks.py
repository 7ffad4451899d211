"""Tables that are replaced whole on every run without deleting anything.

A run writes a new version below the table's folder (``version=<n>``, where a
later run has a larger ``n``) and, once all of it is there, notes it in the small
table ``finished`` beside it. Readers take the newest version noted, also when it
has no rows, so they never see half a table. Nothing a caller points at is ever
removed; old versions are left for whatever retention the storage applies.

Streaming jobs whose batches may be replayed write each attempt of a batch to
its own folder (``batch_id=<b>/attempt=<a>``) and read one attempt per batch,
which makes a replay harmless without deleting the earlier attempt. Finished
attempts are noted in the same way, and only those are read.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def new_version() -> str:
    """A version name that sorts after every earlier one of this clock.

    The leading letter keeps partition discovery from reading it as a number.
    """
    return f"v{time.time_ns():020d}{uuid.uuid4().hex[:8]}"


def write_version(df: DataFrame, path: str, partitions: int | None = None) -> str:
    """Write ``df`` as a new complete version of the table at ``path``; returns it."""
    version = new_version()
    out = df.coalesce(partitions) if partitions else df
    base = path.rstrip("/")
    out.write.mode("errorifexists").parquet(f"{base}/version={version}")
    _note_finished(df.sparkSession, base, "version string", (version,))
    return version


def _note_finished(spark: SparkSession, base: str, schema: str, row: tuple) -> None:
    spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{base}/finished")


class MissingTableError(FileNotFoundError):
    """No run has finished writing the table yet."""


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the table at ``path``, without its version column."""
    base = path.rstrip("/")
    try:
        newest = spark.read.schema("version string").parquet(f"{base}/finished").agg(F.max("version")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        newest = None
    if newest is None:
        raise MissingTableError(f"no finished version of a table at {base}")
    return spark.read.parquet(f"{base}/version={newest}")


def write_attempt(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one attempt of a stream batch to a folder of its own."""
    attempt = new_version()
    base = path.rstrip("/")
    df.write.mode("errorifexists").parquet(f"{base}/batch_id={int(batch_id)}/attempt={attempt}")
    _note_finished(df.sparkSession, base, "batch_id bigint, attempt string", (int(batch_id), attempt))


def read_batch_before(spark: SparkSession, path: str, batch_id: int) -> DataFrame | None:
    """What the last batch before ``batch_id`` wrote with ``write_attempt``, from its earliest finished attempt.

    None if there is no such batch.
    """
    base = path.rstrip("/")
    try:
        finished = spark.read.schema("batch_id bigint, attempt string").parquet(f"{base}/finished")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    last = finished.where(F.col("batch_id") < batch_id).groupBy("batch_id").agg(F.min("attempt").alias("attempt")).orderBy(F.desc("batch_id")).first()
    return None if last is None else spark.read.parquet(f"{base}/batch_id={last['batch_id']}/attempt={last['attempt']}")
