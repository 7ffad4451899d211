"""May the home-value model be trusted beyond the study: on later sales, on unsold homes, and on a roll with faults?

Each job takes a session and the folder of the tables, like those of :mod:`hedonic.plans.jobs`.
"""

from __future__ import annotations

from itertools import combinations
from math import comb

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hedonic.functions.columns import missing_as_null
from hedonic.functions.joins import bounded_broadcast
from hedonic.operators.area_levels import AreaModel
from hedonic.operators.quantile_regression import fit_quantiles
from hedonic.operators.quantiles import column_quantiles
from hedonic.operators.regression import compute_grouped_moments, fit_from_moments, fit_ols, merged_moments, Moments
from hedonic.operators.samples import compare_samples
from hedonic.plans import cohort, jobs
from hedonic.plans.studies import interval_half_width, later_sales
from hedonic.session import materialize, output_folder
from hedonic.sources import tables
from hedonic.sources.schemas import EXTRACT, FEATURES, KEYS, MEASURES, PARCELS, SINGLE_FAMILY, TARGET
from hedonic.sources.sinks import read_current, write_version

AREA = "calculatedfinishedsquarefeet"


def _parcels(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_parcels(spark, tables.table_path(folder, "parcels"))


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_parcel_transactions(spark, tables.table_path(folder, "parcel_transactions"))


def roll_faults(parcels: DataFrame, known_use: Column) -> Column:
    """Names of a parcel's faults, in alphabetical order; a rule that lacks a value finds none.

    ``known_use`` tells whether the land-use code is in the lookup.
    """
    value = {f.name: missing_as_null(f.name) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name) for f in parcels.schema.fields}
    parts = value["structuretaxvaluedollarcnt"] + value["landtaxvaluedollarcnt"]
    rules = {
        "empty": F.coalesce(*[v.cast("string") for c, v in value.items() if c != "parcelid"]).isNull(),
        "land_use": value["propertylandusetypeid"].isNotNull() & ~known_use,
        "tax": (value["taxamount"] > 0) & (value[TARGET] == 0),
        "total": F.abs(parts - value[TARGET]) > 1,
        "year": value["yearbuilt"] > value["assessmentyear"],
    }
    return F.array_compact(F.array(*[F.when(rule, F.lit(name)) for name, rule in sorted(rules.items())]))


def roll_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Parcels whose record contradicts itself, with the names of their faults.

    They are kept whole in the table ``quarantine``, and all others, unchanged, in the table ``parcels``.
    """
    parcels = spark.read.parquet(tables.table_path(folder, "parcels"))  # as stored, NaN included
    tables.check_schema(parcels.schema, PARCELS, "parcels")
    uses = tables.read_land_use_types(spark, tables.table_path(folder, "land_use_types"))
    known = uses.select(F.col("propertylandusetypeid").alias("_use")).dropna().distinct()
    found = parcels.join(bounded_broadcast(known, 16), F.col("propertylandusetypeid") == F.col("_use"), "left")
    marked = found.withColumn("faults", roll_faults(parcels, F.col("_use").isNotNull())).drop("_use")
    out = output_folder(spark, folder, "roll_audit")
    write_version(marked.where(F.size("faults") > 0), f"{out}/quarantine")
    write_version(marked.where(F.size("faults") == 0).drop("faults"), f"{out}/parcels")
    return read_current(spark, f"{out}/quarantine").select("parcelid", "fips", "faults")


def sold_home_representativeness(spark: SparkSession, folder: str) -> DataFrame:
    """Homes sold in the study period beside all other single-family homes, per county and measure.

    A home counts once, however often it was sold. ``max_gap`` is the largest difference between the two distributions.
    """
    parcels = _parcels(spark, folder)
    homes = parcels.where((F.col("propertylandusetypeid") == SINGLE_FAMILY) & F.col("fips").isNotNull()).select(*EXTRACT)
    sold = _sales(spark, folder).where(cohort.in_period()).select("parcelid").distinct().withColumn("_found", F.lit(True))
    marked = homes.join(sold, "parcelid", "left").withColumn("sold", F.coalesce("_found", F.lit(False)))
    names = {"column_name": "measure"} | {f"{a}_{b}": f"{a}_{c}" for a in ("n", "median") for b, c in (("chosen", "sold"), ("other", "unsold"))}
    return compare_samples(marked, MEASURES, "sold", ["fips"]).withColumnsRenamed(names)


def study_by_load_month(spark: SparkSession, folder: str) -> DataFrame:
    """The study's fit on what had been loaded by the end of each month (UTC), to see when late records stop mattering.

    Every month is summed once and the sums are added up. Records without a load time take no part.
    """
    sold = cohort.cohort_join(
        _parcels(spark, folder).select(*EXTRACT, "propertylandusetypeid"), _sales(spark, folder).select("parcelid", "transactiondate", "recorded_at")
    )
    day = F.date_from_unix_date(F.floor(F.unix_seconds("recorded_at") / 86400).cast("int"))
    loaded = cohort.clean(sold, EXTRACT).withColumn("month", F.trunc(day, "month")).where("month IS NOT NULL")
    months = compute_grouped_moments(loaded, FEATURES, TARGET, ["month"])
    total, so_far, rows = sum(m.n for m in months.values()), [], []
    for (month,), m in sorted(months.items()):
        so_far = [merged_moments([*so_far, m])]
        fit = fit_from_moments(so_far[0], FEATURES, TARGET)
        figures = [None] * 6 if fit.rank < len(FEATURES) else [fit.b0, *map(float, fit.coef), fit.r2]
        rows.append((month, fit.n, fit.n / total, fit.mean_y, *figures))
    slopes = ", ".join(f"{f} double" for f in FEATURES)
    return spark.createDataFrame(rows, f"month date, n bigint, share double, mean_value double, intercept double, {slopes}, r2 double")


def value_driver_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the differences in assessed value living area, rooms, lot, age and county each explain.

    ``share`` is a driver's gain in R2, averaged over all orders in which the drivers can be added. All fits follow from
    one row of sums per county: the county's own constant leaves the differences within counties.
    """
    columns = {"age": ["yearbuilt"], "area": [AREA], "county": [], "lot": ["lotsizesquarefeet"], "rooms": ["bathroomcnt", "bedroomcnt"]}
    measures = [c for names in columns.values() for c in names]
    sold = cohort.cohort_join(_parcels(spark, folder).select(*EXTRACT, "yearbuilt", "propertylandusetypeid"), _sales(spark, folder).select("parcelid", "transactiondate"))
    counties = list(compute_grouped_moments(cohort.clean(sold, [*EXTRACT, "yearbuilt"]), measures, TARGET, ["fips"]).values())
    schema = "driver string, alone double, added_last double, share double"
    whole = merged_moments(counties) if counties else None
    spread = whole.cov[-1, -1] * whole.n if whole else 0.0
    if spread <= 0:
        return spark.createDataFrame([(driver, None, None, None) for driver in columns], schema)
    within = Moments(whole.names, whole.n, whole.mean, sum(m.n / whole.n * m.cov for m in counties))
    r2 = {
        chosen: 1.0 - fit_from_moments(within if "county" in chosen else whole, [c for d in chosen for c in columns[d]], TARGET).sse / spread
        for size in range(len(columns) + 1)
        for chosen in combinations(columns, size)
    }
    rows = []
    for driver in columns:
        gains = {chosen: value - r2[tuple(d for d in chosen if d != driver)] for chosen, value in r2.items() if driver in chosen}
        share = sum(gain / comb(len(columns) - 1, len(chosen) - 1) for chosen, gain in gains.items()) / len(columns)
        rows.append((driver, float(r2[(driver,)]), float(gains[tuple(columns)]), float(share)))
    return spark.createDataFrame(rows, schema)


def interval_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Share of later sales whose assessed value lies in the model's 95% interval, by county and size of home."""
    fit = fit_ols(jobs.clean_cohort(spark, folder), FEATURES, TARGET)
    half, value = interval_half_width(fit), fit.model().prediction()
    rows = materialize(later_sales(spark, folder).select("fips", AREA, TARGET, (value - half).alias("lower"), (value + half).alias("upper")))
    quartiles = column_quantiles(rows, [AREA], [0.25, 0.5, 0.75]).first()
    level = F.lit(1)
    for q in ("q0", "q1", "q2") if quartiles else ():
        level = level + (F.col(AREA) > quartiles[q]).cast("int")
    inside = F.col(TARGET).between(F.col("lower"), F.col("upper")).cast("double")
    return rows.groupBy("fips", level.alias("size_level")).agg(
        F.count("*").alias("n"), F.avg(inside).alias("coverage"), F.avg(F.col("upper") - F.col("lower")).alias("mean_width")
    )


def value_range_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """A low, middle and high value for every single-family home, between which 95% of the study's homes lie.

    Each is a linear function of the features, fitted as a quantile without assuming normal errors. A home that lacks a
    feature has no figures.
    """
    models = fit_quantiles(jobs.clean_cohort(spark, folder), FEATURES, TARGET, [0.025, 0.5, 0.975])
    homes = _parcels(spark, folder).where(F.col("propertylandusetypeid") == SINGLE_FAMILY)
    return homes.select(*KEYS, *[m.prediction().alias(name) for m, name in zip(models, ("low", "middle", "high"), strict=True)])


def second_phase_value_model(spark: SparkSession, folder: str) -> DataFrame:
    """Values of later sold homes estimated with age and location, beside the linear model's, which knows neither.

    The model is fitted on the study's sales and kept in the folder ``model`` for homes not yet assessed.
    """
    measures, areas = ["yearbuilt", "latitude", "longitude"], ["fips", "regionidcity", "regionidzip"]
    added = [*measures, *areas[1:]]
    sold = cohort.cohort_join(_parcels(spark, folder).select(*EXTRACT, *added, "propertylandusetypeid"), _sales(spark, folder).select("parcelid", "transactiondate"))
    train = materialize(cohort.clean(sold, EXTRACT))
    path = f"{output_folder(spark, folder, 'second_phase_value_model')}/model"
    AreaModel.fit(train, [*FEATURES, *measures], TARGET, areas).save(spark, path)
    linear = fit_ols(train, FEATURES, TARGET).model()
    later = later_sales(spark, folder, added).drop("transactiondate").dropDuplicates(["parcelid"])
    homes = AreaModel.load(spark, path).predict(later.join(train.select("parcelid"), "parcelid", "left_anti"), "estimated_value")
    return homes.select(*KEYS, F.col(TARGET).alias("assessed_value"), linear.prediction().alias("linear_value"), "estimated_value")
