"""Follow-up studies of the home-value model: what drives values and errors, and which choices hold up.

Each job takes a session and the folder of the tables, like those of :mod:`hedonic.plans.jobs`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.columns import missing_as_null
from hedonic.functions.special import t_quantile
from hedonic.operators import scaling
from hedonic.operators.nearest import nearest
from hedonic.operators.quantiles import column_quantiles, running_counts
from hedonic.operators.regression import (
    LinearModel,
    OlsFit,
    complete_rows,
    compute_moments,
    fit_from_moments,
    fit_ols,
    moment_columns,
    pooled_moments,
)
from hedonic.operators.selection import backward_elimination, recursive_elimination, select_k_best
from hedonic.operators.split import TEST, TRAIN, train_test_split
from hedonic.plans import cohort, jobs, modeling
from hedonic.session import materialize, output_folder
from hedonic.sources import tables
from hedonic.sources.schemas import FEATURES, KEYS, MEASURES, SINGLE_FAMILY, TARGET
from hedonic.sources.sinks import MissingTableError, write_version


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The property roll and the sale feed."""
    parcels = tables.read_parcels(spark, tables.table_path(folder, "parcels"))
    return parcels, tables.read_parcel_transactions(spark, tables.table_path(folder, "parcel_transactions"))


def _rmse(actual: Column, predicted: Column) -> Column:
    return F.sqrt(F.avg((predicted - actual) * (predicted - actual)))


def scaled_select_k_best(spark: SparkSession, folder: str, k: int = 2) -> DataFrame:
    """Features ranked by univariate F score on the robust-scaled training rows; the best ``k`` are selected."""
    scaled, _ = modeling.split_and_scale(jobs.clean_cohort(spark, folder))
    rows = select_k_best(compute_moments(scaled.where(F.col("split") == TRAIN), FEATURES, TARGET), FEATURES, TARGET, k)
    return spark.createDataFrame(
        [(r["feature"], r["position"], r["r"], r["f_score"], r["rank"], r["selected"]) for r in rows],
        "feature string, position int, r double, f_score double, rank int, selected boolean",
    )


def rfe_reduced_frames(spark: SparkSession, folder: str, n_features: int | None = None) -> DataFrame:
    """The scaled split with only the features that recursive elimination keeps on the training rows.

    ``n_features`` sets how many stay; by default the count with the best fit does. A dropped feature is NULL here
    and missing from the tables ``train`` and ``test``, which every run replaces.
    """
    scaled, _ = modeling.split_and_scale(jobs.clean_cohort(spark, folder))
    scaled = materialize(scaled)
    path = recursive_elimination(compute_moments(scaled.where(F.col("split") == TRAIN), FEATURES, TARGET), FEATURES, TARGET)
    kept = path.kept.get(n_features or path.best_count, [])
    out = output_folder(spark, folder, "rfe_reduced_frames")
    for part in (TRAIN, TEST):
        frame = scaled.where(F.col("split") == part)
        write_version(frame.select(*KEYS, *[f for f in FEATURES if f in kept], TARGET), f"{out}/{part}")
    features = [F.col(f) if f in kept else F.lit(None).cast("double").alias(f) for f in FEATURES]
    return scaled.select("split", *KEYS, *features, TARGET)


def county_tax_rate_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    """How often each exact tax rate occurs in each county, most frequent first, the smaller rate first on a tie."""
    rates = jobs.county_tax_rates(spark, folder).select("fips", missing_as_null("tax_rate").alias("tax_rate"))
    counts = rates.dropna().groupBy("fips", "tax_rate").agg(F.count("*").alias("n"))
    place = F.struct((-F.col("n")).alias("minus_n"), "tax_rate")
    ranked = running_counts(counts.select("fips", F.lit(0).alias("j"), place.alias("_vk"), F.lit(1).alias("_c")), ["fips"])
    ranked = ranked.select("fips", "_vk.tax_rate", (-F.col("_vk.minus_n")).alias("n"), F.col("_cum").cast("int").alias("rank"))
    return ranked.orderBy("fips", "rank")


def interval_half_width(fit: OlsFit) -> Column:
    """Half the width, in dollars, of a row's 95% prediction interval; NULL where the fit can't give one."""
    if fit.xtx_inv is None or fit.s2 is None:
        return F.lit(None).cast("double")
    away = [missing_as_null(f) - float(m) for f, m in zip(fit.features, fit.mean_x, strict=True)]
    leverage = F.lit(1.0 / fit.n)
    for i, a in enumerate(away):
        for j, b in enumerate(away):
            leverage = leverage + a * b * float(fit.xtx_inv[i, j])
    return t_quantile(0.975, fit.dof) * F.sqrt(fit.s2 * (1.0 + leverage))


def unassessed_home_estimates(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated value, with a 95% prediction interval, of every single-family home without an assessed value.

    A home that lacks a feature stays, without figures. The interval is NULL where the fit can't give one: with too
    few rows, or with features that depend on one another.
    """
    fit = fit_ols(jobs.clean_cohort(spark, folder), FEATURES, TARGET)
    parcels, _ = _tables(spark, folder)
    homes = parcels.where((F.col("propertylandusetypeid") == SINGLE_FAMILY) & missing_as_null(TARGET).isNull())
    rows = homes.select("parcelid", "fips", fit.model().prediction().alias("estimated_value"), interval_half_width(fit).alias("_half"))
    value = F.col("estimated_value")
    return rows.select("parcelid", "fips", value, (value - F.col("_half")).alias("lower"), (value + F.col("_half")).alias("upper"))


def estimate_error_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Mean and mean absolute log error of the earlier estimate at each level of county, rooms, living area and lot size.

    Areas have four levels, between their quartiles.
    """
    parcels, sales = _tables(spark, folder)
    sold = cohort.cohort_join(
        parcels.select("parcelid", "propertylandusetypeid", "fips", *FEATURES), sales.select("parcelid", "transactiondate", "logerror")
    )
    drivers = [missing_as_null(F.col(c).cast("double")).alias(c) for c in ("fips", *FEATURES)]
    rows = materialize(sold.select(missing_as_null("logerror").alias("_error"), *drivers).where("_error IS NOT NULL"))
    areas = ["calculatedfinishedsquarefeet", "lotsizesquarefeet"]
    levels = {c: F.col(c) for c in ("fips", "bathroomcnt", "bedroomcnt")}
    for r in column_quantiles(rows, areas, [0.25, 0.5, 0.75]).collect():
        area = F.col(r["column_name"])
        levels[r["column_name"]] = 1.0 + sum((area > r[q]).cast("double") for q in ("q0", "q1", "q2"))
    cells = F.array(*[F.struct(F.lit(c).alias("driver"), level.alias("level")) for c, level in levels.items()])
    return rows.select("_error", F.inline(cells)).where("level IS NOT NULL").groupBy("driver", "level").agg(
        F.count("*").alias("n"), F.avg("_error").alias("mean_error"), F.avg(F.abs("_error")).alias("mean_abs_error")
    )


def later_sales(spark: SparkSession, folder: str, added: Sequence[str] = ()) -> DataFrame:
    """Single-family homes sold after the study period, complete in keys and measures; ``added`` columns may be missing."""
    parcels, sales = _tables(spark, folder)
    sold = cohort.cohort_join(
        parcels.select(*KEYS, *MEASURES, *added, "propertylandusetypeid"), sales.select("parcelid", "transactiondate"), start="2017-07-01", end="9999-12-31"
    )
    return cohort.clean(sold, [*KEYS, *MEASURES])


def later_sales_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly errors, in dollars, of the saved home-value model on sales after the study period.

    Scaler, model and training mean are those that ``home_value_model`` saved; that job runs first if it never has.
    """
    saved = output_folder(spark, folder, "home_value_model")
    try:
        model = LinearModel.load(spark, f"{saved}/model")
    except MissingTableError:
        jobs.home_value_model(spark, folder)
        model = LinearModel.load(spark, f"{saved}/model")
    scaler = scaling.FittedScaler.load(spark, f"{saved}/scaler")
    rows = later_sales(spark, folder).withColumn("_actual", F.col(TARGET).cast("double"))
    dollars = lambda scaled: scaler.inverse_expr(TARGET, scaled)
    scored = scaler.transform(rows).select(
        F.trunc("transactiondate", "month").alias("month"),
        "_actual",
        dollars(model.prediction()).alias("_predicted"),
        dollars(F.lit(model.meta["train_mean"])).alias("_mean"),
    )
    actual, predicted = F.col("_actual"), F.col("_predicted")
    months = scored.groupBy("month").agg(
        F.count("*").alias("n"),
        _rmse(actual, predicted).alias("rmse"),
        _rmse(actual, F.col("_mean")).alias("baseline_rmse"),
        F.var_pop("_actual").alias("_spread"),
    )
    r2 = F.when(F.col("_spread") > 0, 1.0 - F.col("rmse") * F.col("rmse") / F.col("_spread"))
    return months.select("month", "n", "rmse", "baseline_rmse", r2.alias("r2"), (F.col("rmse") < F.col("baseline_rmse")).alias("better"))


def feature_selection_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Training and held-out errors, in dollars, of fits on the features that each selection method chooses."""
    scaled, scaler = modeling.split_and_scale(jobs.clean_cohort(spark, folder))
    scaled = materialize(scaled)
    m = compute_moments(scaled.where(F.col("split") == TRAIN), FEATURES, TARGET)
    path = recursive_elimination(m, FEATURES, TARGET)
    named = lambda rows: {r["feature"] for r in rows if r["selected"]}
    chosen = {
        "all": set(FEATURES),
        "backward": named(backward_elimination(m, FEATURES, TARGET)),
        "k_best": named(select_k_best(m, FEATURES, TARGET, 2)),
        "rfe": set(path.kept.get(path.best_count, [])),
    }
    features = {method: [f for f in FEATURES if f in found] for method, found in chosen.items()}
    errors = [
        (_rmse(F.col(TARGET), fit_from_moments(m, found, TARGET).model().prediction()) * scaler.params[TARGET]["iqr"]).alias(method)
        for method, found in features.items()
    ]
    by_split = {r["split"]: r for r in scaled.groupBy("split").agg(*errors).collect()}
    rmse = lambda split, method: by_split[split][method] if split in by_split else None
    tested = {tuple(found): rmse(TEST, method) for method, found in features.items()}  # equal choices tie exactly
    best = min(features, key=lambda method: (tested[tuple(features[method])] or 0.0, method))
    rows = [(method, found, rmse(TRAIN, method), tested[tuple(found)], method == best) for method, found in features.items()]
    return spark.createDataFrame(rows, "method string, features array<string>, train_rmse double, test_rmse double, is_best boolean")


def scaler_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Training and held-out errors, in dollars, of fits on features scaled in each of five ways."""
    labelled = materialize(train_test_split(jobs.clean_cohort(spark, folder), 0.8, 123))
    train, rows = labelled.where(F.col("split") == TRAIN), []
    for kind in (scaling.STANDARD, scaling.MINMAX, scaling.ROBUST, scaling.UNIFORM, scaling.YEO_JOHNSON):
        scaled = scaling.fit(train, FEATURES, kind).transform(labelled)
        fit = fit_ols(scaled.where(F.col("split") == TRAIN), FEATURES, TARGET)
        errors = scaled.groupBy("split").agg(_rmse(F.col(TARGET), fit.model().prediction()), _rmse(F.col(TARGET), F.lit(fit.mean_y)))
        found = {split: (model, mean) for split, model, mean in errors.collect()}
        tested, baseline = found.get(TEST, (None, None))
        rows.append((kind, found[TRAIN][0], tested, baseline, None if tested is None else tested < baseline))
    return spark.createDataFrame(rows, "scaler string, train_rmse double, test_rmse double, baseline_rmse double, better boolean")


def location_value_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Value level of each postal area for a home of average size, rooms, lot and age.

    One slope for each measure holds in all areas, and every area has a constant of its own. Both follow from one
    small row of sums per area, so no area's sales are gathered.
    """
    parcels, sales = _tables(spark, folder)
    measures = [*FEATURES, "yearbuilt"]
    names = [*measures, TARGET]
    sold = cohort.cohort_join(parcels.select("parcelid", "propertylandusetypeid", "regionidzip", *names), sales.select("parcelid", "transactiondate"))
    areas = materialize(complete_rows(sold, ["regionidzip", *names]).groupBy("regionidzip").agg(*moment_columns(names)))
    within = pooled_moments(areas, names)
    value = mean = F.col(f"_m{len(measures)}")
    if within.n:
        fit = fit_from_moments(within, measures, TARGET)
        for i, slope in enumerate(fit.coef):
            value = value - float(slope) * (F.col(f"_m{i}") - float(fit.mean_x[i]))
    return areas.select("regionidzip", F.col("_n").alias("n"), mean.alias("mean_value"), value.alias("level"))


def comparable_sale_values(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Each sold home's value beside the mean of its ``k`` nearest others sold in the period, to weigh location alone.

    A home counts once however often it was sold, and only with coordinates and an assessed value.
    """
    parcels, sales = _tables(spark, folder)
    place = ["latitude", "longitude", TARGET]
    sold = cohort.cohort_join(parcels.select("parcelid", "fips", "propertylandusetypeid", *place), sales.select("parcelid", "transactiondate"))
    homes = sold.select("parcelid", "fips", *[missing_as_null(c).alias(c) for c in place]).dropna(subset=place).dropDuplicates(["parcelid"])
    found = nearest(materialize(homes), k, "parcelid", TARGET)
    values = F.aggregate("nearest", F.lit(0.0), lambda total, home: total + home["value"])
    n = F.size("nearest")
    return found.select(
        "parcelid", "fips", F.col(TARGET).alias("assessed_value"), n.alias("n_comparables"),
        F.when(n > 0, values / n).alias("comparable_value"), F.array_max(F.transform("nearest", lambda home: home["km"])).alias("farthest_km"),
    )
