"""A linear model with a level of its own for every area, such as a county, city or postal area.

Slopes come from differences within the outermost areas. What they leave open is then shared out, area column by area
column. An area with few rows says little, so its level is drawn towards zero, the more so the less the areas of that
column differ beyond chance.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.columns import missing_as_null
from hedonic.functions.joins import bounded_broadcast
from hedonic.operators.regression import LinearModel, fit_from_moments, moment_columns, pooled_moments
from hedonic.session import materialize
from hedonic.sources.sinks import read_current, write_version


def _shrunken_levels(rows: DataFrame, area: str) -> DataFrame:
    """area, id, level: the mean of ``_open`` in each area, drawn towards zero."""
    groups = materialize(
        rows.where(F.col(area).isNotNull())
        .groupBy(F.col(area).cast("long").alias("id"))
        .agg(F.count("*").alias("n"), F.avg("_open").alias("mean"), F.var_pop("_open").alias("spread"))
    )
    n, mean = F.col("n"), F.col("mean")
    total = groups.agg(
        F.count("*").alias("groups"), F.sum("n").alias("rows"), F.sum(n * F.col("spread")).alias("inner"),
        F.sum(n * mean * mean).alias("outer"), F.sum(n.cast("double") * n).alias("squares"),
    ).first()
    level = F.lit(0.0)
    if total["groups"] and total["rows"] > total["groups"]:
        chance = total["inner"] / (total["rows"] - total["groups"])
        even = total["rows"] - total["squares"] / total["rows"]
        between = max(0.0, (total["outer"] - (total["groups"] - 1) * chance) / even) if even > 0 else 0.0
        if between > 0:
            level = mean * n * between / (n * between + chance)
    return groups.select(F.lit(area).alias("area"), "id", level.alias("level"))


def _add_levels(rows: DataFrame, levels: DataFrame, areas: Sequence[str], to: str, sign: int = 1) -> DataFrame:
    """Add each row's levels to column ``to``; an unknown or missing area adds nothing."""
    for area in areas:
        named = levels.where(F.col("area") == area).select(F.col("id").alias("_id"), F.col("level").alias("_level"))
        joined = rows.join(bounded_broadcast(named, 32), F.col(area).cast("long") == F.col("_id"), "left")
        rows = joined.withColumn(to, F.col(to) + sign * F.coalesce("_level", F.lit(0.0))).drop("_id", "_level")
    return rows


@dataclass
class AreaModel:
    """Fitted slopes, the values that stand in for missing measures, and a table of levels."""

    linear: LinearModel
    levels: DataFrame

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], target: str, areas: Sequence[str]) -> "AreaModel":
        """Fit to the rows that have the target; a missing feature counts as that feature's mean."""
        known = df.where(missing_as_null(F.col(target).cast("double")).isNotNull())
        means = known.agg(*[F.avg(missing_as_null(F.col(f).cast("double"))).alias(f) for f in features]).first().asDict()
        fill = {f: 0.0 if v is None else v for f, v in means.items()}
        rows = materialize(_filled(known, fill).select(*features, target, *areas))
        names = [*features, target]
        within = pooled_moments(materialize(rows.groupBy(areas[0]).agg(*moment_columns(names))), names)
        linear = fit_from_moments(within, features, target).model()
        linear.meta = {"fill": fill, "areas": list(areas)}
        rows = rows.select(*areas, (F.col(target) - linear.prediction()).alias("_open"))
        levels = None
        for area in areas:
            found = materialize(_shrunken_levels(rows, area))
            rows = _add_levels(rows, found, [area], "_open", -1)
            levels = found if levels is None else levels.unionByName(found)
        return cls(linear, levels)

    def predict(self, df: DataFrame, output: str) -> DataFrame:
        """Add the estimate to every row, also where measures or areas are missing."""
        value = _filled(df.select(F.struct("*").alias("_row"), *self.linear.features, *self.linear.meta["areas"]), self.linear.meta["fill"])
        value = _add_levels(value.withColumn(output, self.linear.prediction()), self.levels, self.linear.meta["areas"], output)
        return value.select("_row.*", output)

    def save(self, spark: SparkSession, path: str) -> None:
        write_version(self.levels, f"{path}/levels")
        self.linear.save(spark, f"{path}/linear")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "AreaModel":
        return cls(LinearModel.load(spark, f"{path}/linear"), read_current(spark, f"{path}/levels"))


def _filled(df: DataFrame, fill: dict[str, float]) -> DataFrame:
    return df.withColumns({f: F.coalesce(missing_as_null(F.col(f).cast("double")), F.lit(float(v))) for f, v in fill.items()})
