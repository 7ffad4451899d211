"""Session settings and shared output folders.

Jobs that must leave files behind (models, report tables, streaming sinks and
their progress) write to a fixed place below the folder that the setting
``spark.hedonic.output.dir`` names, or else below the cluster's shared checkpoint
folder, never to a machine-local temporary folder.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark import StorageLevel
from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    # checkpoints go once the tables that read them are gone
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def build_session(app_name: str = "hedonic", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with adaptive execution on and the UI off."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of the session, if one is set.

    A folder named only in the ``spark.checkpoint.dir`` setting is also
    registered with the SparkContext, so reliable checkpoints can use it.
    """
    found = spark.sparkContext.getCheckpointDir()
    if found:
        return found
    conf = spark.conf.get("spark.checkpoint.dir", None) or None
    if conf:
        spark.sparkContext.setCheckpointDir(conf)
    return conf


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, below the shared checkpoint folder."""
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            "no shared folder: set spark.checkpoint.dir (or SparkContext.setCheckpointDir) "
            "or pass explicit output paths"
        )
    return f"{base.rstrip('/')}/hedonic-runs/{name}-{uuid.uuid4().hex[:12]}"


def output_folder(spark: SparkSession, source: str, name: str) -> str:
    """Where the job ``name`` keeps its outputs for the input tables in ``source``.

    The same on every run, so a rerun replaces a table, a stream resumes, and a
    later job finds a fitted model. Inputs in another folder have their own outputs.
    """
    base = spark.conf.get("spark.hedonic.output.dir", None) or checkpoint_dir(spark)
    if not base:
        raise RuntimeError("no place for outputs: set spark.hedonic.output.dir or spark.checkpoint.dir")
    source = source.rstrip("/")
    label = f"{source.rsplit('/', 1)[-1]}-{hashlib.sha256(source.encode()).hexdigest()[:12]}"
    return f"{base.rstrip('/')}/hedonic/{label}/{name}"


def materialize(df):
    """Cut the lineage of a DataFrame that several jobs reuse.

    A reliable checkpoint in the shared folder when the session has one, so a
    lost executor does not replay the upstream joins; a cache otherwise.
    """
    if checkpoint_dir(df.sparkSession):
        # cached first, so writing the checkpoint reads the cache instead of
        # computing the input a second time
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        out = cached.checkpoint(eager=True)
        cached.unpersist(blocking=False)
        return out
    return df.persist(StorageLevel.MEMORY_AND_DISK)
