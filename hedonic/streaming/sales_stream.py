"""The sale feed as a stream: incremental cohort, live tax report, live scoring.

New feed files are picked up in arrival order (file modification time) and each
micro-batch is joined to the static parcel roll with the cohort filter. The
period filter runs on the stream before the join and the land-use filter on the
roll's scan, so only cohort candidates reach the join; Spark plans the
stream-static join per batch (a broadcast of the batch or a shuffle join of the
pruned roll, as adaptive execution decides).

Every query keeps its progress in a checkpoint folder and writes through a sink
that commits each batch once:

* the cohort and the scores go to Parquet file sinks, whose commit log makes a
  batch that is replayed after a crash invisible until it is committed once;
* the tax report is updated by ``foreachBatch``: the batch's rates are counted
  in stored value ranges, of which only those it falls into are read (see
  :mod:`hedonic.streaming.value_ranges`), and the report is written as a new
  version of its table. A replayed batch starts from the ranges as they were.

Late records are never dropped: there is no watermark, since every query is a
join with a static table or an exact count, not a windowed state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from hedonic.functions.columns import missing_as_null, tax_rate
from hedonic.operators.regression import LinearModel
from hedonic.plans.cohort import cohort_join
from hedonic.plans.tax_report import write_report
from hedonic.sources import schemas
from hedonic.streaming.value_ranges import distribution_report, update_ranges

FEED_COLUMNS = ["id", "transactiondate", "recorded_at"]


def read_feed_stream(
    spark: SparkSession,
    path: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The feed table at ``path``, a file or a folder of part files, as a stream.

    Files are read with the declared schema, oldest first; a file that lands
    in the folder later is read by a later batch.
    """
    reader = (
        spark.readStream.schema(schemas.PARCEL_TRANSACTIONS)
        .option("latestFirst", "false")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(int(max_files_per_trigger)))
    # Spark streams a plain path only if it is a folder, but a pattern also if it matches one file.
    return reader.parquet(f"{path.rstrip('/')[:-1]}[{path.rstrip('/')[-1]}]")


def cohort_stream(parcels: DataFrame, feed: DataFrame) -> DataFrame:
    """Feed records of the cohort: id, transactiondate, recorded_at, then the extract.

    ``parcels`` is the static roll; NaN in a measure becomes NULL.
    """
    joined = cohort_join(
        parcels.select(*schemas.EXTRACT, "propertylandusetypeid"),
        feed.select("parcelid", *FEED_COLUMNS),
    )
    measures = [missing_as_null(c).alias(c) for c in schemas.MEASURES]
    return joined.select(*FEED_COLUMNS, "parcelid", "fips", *measures)


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_cohort_ingest(
    parcels: DataFrame,
    feed: DataFrame,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the cohort rows of each batch to a Parquet table."""
    rows = cohort_stream(parcels, feed)
    writer = (
        rows.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    return _start(writer, available_now)


def start_tax_report(
    parcels: DataFrame,
    feed: DataFrame,
    ranges_path: str,
    report_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the county tax-rate report table current after every batch.

    The report is exact, quartiles and mode included, and equals that of all
    rates so far; a batch's cost depends on its own size and on how far rates
    spread.
    """
    joined = cohort_join(
        parcels.select("parcelid", "propertylandusetypeid", "fips", "taxamount", "taxvaluedollarcnt"),
        feed.select("parcelid", "transactiondate"),
    )
    rates = joined.select("parcelid", "fips", tax_rate().alias("tax_rate"))

    def update(batch: DataFrame, batch_id: int) -> None:
        write_report(distribution_report(update_ranges(batch, batch_id, ranges_path)), report_path)

    writer = rates.writeStream.foreachBatch(update).option("checkpointLocation", checkpoint_path)
    return _start(writer, available_now)


def score_stream(parcels: DataFrame, feed: DataFrame, model: LinearModel) -> DataFrame:
    """id, recorded_at, parcelid, fips, actual and prediction of each cohort record.

    The prediction is NULL when the actual value or any feature is missing.
    """
    cohort = cohort_stream(parcels, feed)
    actual = F.col(schemas.TARGET)
    complete = actual.isNotNull()
    for f in model.features:
        complete = complete & F.col(f).isNotNull()
    return cohort.select(
        "id",
        "recorded_at",
        "parcelid",
        "fips",
        actual.alias("actual"),
        F.when(complete, model.prediction()).alias("prediction"),
    )


def start_value_scoring(
    parcels: DataFrame,
    feed: DataFrame,
    model: LinearModel,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append the score of each arriving cohort record; the model is fixed."""
    writer = (
        score_stream(parcels, feed, model)
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint_path)
        .outputMode("append")
    )
    return _start(writer, available_now)
