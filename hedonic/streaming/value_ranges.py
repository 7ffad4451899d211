"""Exact distribution reports that follow a stream without rereading its history.

Values are counted in ranges, given by the leading bits of a number
(:func:`hedonic.operators.quantiles.ordered_bits`). Two tables are kept:

* the counts of every distinct value, in files that hold whole ranges;
* an index with one row per group and range: how many values it has, their mean
  and spread, its extremes and most frequent value, and which file holds it.

A batch reads and rewrites only the ranges that its values fall into. The report
follows from the index, whose size depends on how far values spread and not on how
many there are, and from the few ranges that hold a quartile. Every batch adds a
new index, so a batch that is replayed starts again from the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hedonic.functions.columns import missing_as_null
from hedonic.functions.joins import bounded_broadcast, null_safe_join
from hedonic.operators.quantiles import ROUNDS, ordered_bits
from hedonic.plans.tax_report import REPORT_COLUMNS
from hedonic.session import materialize
from hedonic.sources.sinks import new_version, read_batch_before, write_attempt

QUARTILES = {"q25": 0.25, "median": 0.5, "q75": 0.75}


def _read(spark: SparkSession, places: DataFrame, by: str) -> DataFrame | None:
    """The counted values of ranges (by, range, home), from the files that hold them; None if there are none."""
    homes = [r["home"] for r in places.select("home").distinct().collect()]
    if not homes:
        return None
    stored = spark.read.parquet(*homes)
    return stored.join(bounded_broadcast(places, 256), [by, "range", "home"])


def _summary(counts: DataFrame, by: str) -> DataFrame:
    """The index rows of some ranges, from their counted values (by, range, home, value, n)."""
    mean = (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean")
    means = counts.groupBy(by, "range", "home").agg(
        F.sum("n").alias("total"), mean, F.min("value").alias("min"), F.max("value").alias("max"),
        F.max(F.struct("n", (-F.col("value")).alias("minus"))).alias("top"),
    )
    away = F.col("value") - F.col("mean")
    spread = counts.join(means.select(by, "range", "mean"), [by, "range"]).groupBy(by, "range").agg(F.sum(F.col("n") * away * away).alias("m2"))
    return means.join(spread, [by, "range"]).select(by, "range", "home", "total", "mean", "m2", "min", "max", "top")


def update_ranges(batch: DataFrame, batch_id: int, path: str, by: str = "fips", value: str = "tax_rate") -> DataFrame:
    """Counts the values of a batch in the tables below ``path`` and returns the index as it is now.

    Groups with only missing values are kept in it without a range; rows without a group are left out.
    """
    spark, base = batch.sparkSession, path.rstrip("/")
    v = missing_as_null(F.col(value).cast("double")) + 0.0
    rows = batch.where(F.col(by).isNotNull()).select(by, v.alias("value"))
    fresh = rows.withColumn("range", F.shiftright(ordered_bits(F.col("value")), ROUNDS[0]))
    fresh = materialize(fresh.groupBy(by, "range", "value").agg(F.count("value").alias("n")))
    touched = fresh.where("n > 0").select(by, "range").distinct()
    before = read_batch_before(spark, f"{base}/index", batch_id)

    counted = fresh.where("n > 0")
    if before is not None:
        earlier = _read(spark, before.where("range IS NOT NULL").join(touched, [by, "range"]).select(by, "range", "home"), by)
        if earlier is not None:
            counted = counted.unionByName(earlier.select(*counted.columns))
    home = f"{base}/counts/{new_version()}"
    merged = counted.groupBy(by, "range", "value").agg(F.sum("n").alias("n")).withColumn("home", F.lit(home))
    merged.sortWithinPartitions(by, "range").write.parquet(home)
    index = _summary(spark.read.schema(merged.schema).parquet(home), by)

    groups = fresh.select(by).distinct()
    if before is not None:
        index = index.unionByName(before.where("range IS NOT NULL").join(touched, [by, "range"], "left_anti"))
        groups = groups.union(before.where("range IS NULL").select(by)).distinct()
    index = materialize(index.unionByName(groups, allowMissingColumns=True))
    write_attempt(index, f"{base}/index", batch_id)
    return index


def distribution_report(index: DataFrame, by: str = "fips") -> DataFrame:
    """Count, mean, spread, quartiles, extremes and most frequent value of every group, from an index."""
    every = index.groupBy(by).agg(
        F.coalesce(F.sum("total"), F.lit(0)).alias("count"), (F.sum(F.col("total") * F.col("mean")) / F.sum("total")).alias("mean"),
        F.min("min").alias("min"), F.max("max").alias("max"), F.max("top").alias("top"),
    )
    away = F.col("mean") - F.col("all")
    m2 = index.join(every.select(by, F.col("mean").alias("all")), by).groupBy(by).agg(F.sum(F.col("m2") + F.col("total") * away * away).alias("m2"))

    # Which range holds each wanted place, and where in it.
    earlier = Window.partitionBy(by).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = index.where("range IS NOT NULL").withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0)))
    ranges = ranges.withColumn("count", F.sum("total").over(Window.partitionBy(by)))
    places = F.array(*[
        F.struct(F.lit(name).alias("name"), F.lit(upper).alias("upper"), (F.ceil if upper else F.floor)(p * (F.col("count") - 1)).alias("rank"))
        for name, p in QUARTILES.items() for upper in (False, True)
    ])
    here = F.filter(places, lambda x: (x["rank"] >= F.col("before")) & (x["rank"] < F.col("before") + F.col("total")))
    wanted = materialize(ranges.select(by, "range", "home", "before", F.explode(here).alias("x")).select(by, "range", "home", "x.name", "x.upper", (F.col("x.rank") - F.col("before")).alias("place")))
    values = _read(index.sparkSession, wanted.select(by, "range", "home").distinct(), by)
    if values is None:
        quartiles = every.select(by, *[F.lit(None).cast("double").alias(name) for name in QUARTILES])
    else:
        upto = Window.partitionBy(by, "range").orderBy("value").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        found = values.withColumn("upto", F.sum("n").over(upto)).join(wanted.drop("home"), [by, "range"])
        found = found.where((F.col("place") < F.col("upto")) & (F.col("place") >= F.col("upto") - F.col("n")))
        quartiles = found.join(every.select(by, "count"), by).groupBy(by).agg(*[_between(name, p).alias(name) for name, p in QUARTILES.items()])
    report = null_safe_join(null_safe_join(every, m2, [by]), quartiles, [by], "left")
    std = F.when(F.col("count") > 1, F.sqrt(F.col("m2") / (F.col("count") - 1))).alias("std")
    return report.withColumn("std", std).select(by, *REPORT_COLUMNS, (-F.col("top.minus")).alias("mode"))


def _between(name: str, p: float):
    """The value at place p * (count - 1), between the two values around it."""
    low, high = (F.max(F.when((F.col("name") == name) & (F.col("upper") == upper), F.col("value"))) for upper in (False, True))
    at = p * (F.max("count") - 1)
    return low + (high - low) * (at - F.floor(at))
