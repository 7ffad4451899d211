"""Ready-to-run jobs over a folder holding the three tables.

Each job takes a session and the folder with ``parcels.parquet``,
``parcel_transactions.parquet`` and ``land_use_types.parquet`` and returns a
DataFrame. They compose the operators of :mod:`hedonic.operators` with the
usual choices: the cohort of single-family sales in May and June 2017, its
five measures (four features and assessed value as target), an 80/20 split
with seed 123, robust scaling, and the mean baseline.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.columns import missing_as_null, tax_rate
from hedonic.functions.joins import bounded_broadcast, null_safe_join, with_group_stats
from hedonic.operators import bins, correlation, diagnostics, distributions, metrics, profile, scaling
from hedonic.operators.regression import (
    LinearModel,
    coefficient_table,
    compute_moments,
    condition_number,
    fit_from_moments,
    fit_ols,
    summary_table,
)
from hedonic.operators import regression
from hedonic.operators.quantiles import column_quantiles, grouped_quantiles
from hedonic.operators.selection import backward_elimination as _backward
from hedonic.operators.selection import recursive_elimination
from hedonic.operators.selection import select_k_best as _k_best
from hedonic.operators.split import train_test_split as _split
from hedonic.plans import cohort, modeling
from hedonic.plans.tax_report import county_tax_report as _tax_report
from hedonic.plans.tax_report import write_report
from hedonic.session import materialize, output_folder
from hedonic.sources.sinks import MissingTableError, read_current, write_version
from hedonic.sources import schemas
from hedonic.sources import tables
from hedonic.streaming.sales_stream import (
    read_feed_stream,
    start_cohort_ingest,
    start_tax_report,
    start_value_scoring,
)

FEATURES = schemas.FEATURES
TARGET = schemas.TARGET
MEASURES = schemas.MEASURES
KEYS = schemas.KEYS
EXTRACT = schemas.EXTRACT


# -- inputs -------------------------------------------------------------------


def _parcels(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_parcels(spark, tables.table_path(folder, "parcels"))


def _sales(spark: SparkSession, folder: str) -> DataFrame:
    return tables.read_parcel_transactions(spark, tables.table_path(folder, "parcel_transactions"))


def _cohort(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.sold_home_cohort(_parcels(spark, folder), _sales(spark, folder))


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.clean_cohort(_parcels(spark, folder), _sales(spark, folder))


def _measure(spark: SparkSession, folder: str, column: str) -> DataFrame:
    """One measure of the clean cohort, kept for several passes."""
    return materialize(_clean(spark, folder).select(column))


def _rates(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.county_tax_rates(_parcels(spark, folder), _sales(spark, folder))


def _county_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null tax rates of cohort sales with a known county."""
    return _rates(spark, folder).where(F.col("fips").isNotNull() & F.col("tax_rate").isNotNull())


def _robust_scaled(spark: SparkSession, folder: str) -> tuple[DataFrame, scaling.FittedScaler]:
    """The clean cohort robust-scaled with parameters fitted on itself."""
    clean = materialize(_clean(spark, folder))
    scaler = scaling.fit_robust(clean, MEASURES)
    return scaler.transform(clean), scaler


# -- sources and cohort ---------------------------------------------------------


def load_parcels(spark: SparkSession, folder: str) -> DataFrame:
    """Parcels with their declared schema; fails on a NULL or repeated parcelid."""
    return tables.load_parcels(spark, tables.table_path(folder, "parcels"), validate=True)


def load_parcel_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The sale feed with its declared schema; fails on a NULL id or parcelid."""
    return tables.load_parcel_transactions(
        spark, tables.table_path(folder, "parcel_transactions"), validate=True
    )


def sold_home_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return _cohort(spark, folder)


def cohort_all_columns(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.cohort_all_columns(_parcels(spark, folder), _sales(spark, folder))


def clean_cohort(spark: SparkSession, folder: str) -> DataFrame:
    return _clean(spark, folder)


def county_tax_rates(spark: SparkSession, folder: str) -> DataFrame:
    return _rates(spark, folder)


def tax_extract(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.tax_extract(_parcels(spark, folder), _sales(spark, folder))


def room_area_interaction(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.room_area_interaction(_parcels(spark, folder), _sales(spark, folder))


def cohort_join_counts(spark: SparkSession, folder: str) -> DataFrame:
    return cohort.join_counts(_parcels(spark, folder), _sales(spark, folder))


# -- tax study ------------------------------------------------------------------


def county_tax_report(spark: SparkSession, folder: str) -> DataFrame:
    """The report, written as a table that every run replaces whole."""
    out = output_folder(spark, folder, "county_tax_report")
    write_report(_tax_report(materialize(_rates(spark, folder))), out)
    return read_current(spark, out)


def approx_county_tax_report(spark: SparkSession, folder: str) -> DataFrame:
    return _tax_report(materialize(_rates(spark, folder)), exact=False, with_mode=False, accuracy=10_000)


def tax_rate_mode(spark: SparkSession, folder: str) -> DataFrame:
    return profile.mode(_county_rates(spark, folder), "tax_rate", by=["fips"])


def county_tax_rate_binned_counts(spark: SparkSession, folder: str) -> DataFrame:
    return bins.binned_counts(materialize(_county_rates(spark, folder)), "tax_rate", 50, by=["fips"], closed=bins.RIGHT)


def tax_rate_density_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return bins.density_histogram(materialize(_county_rates(spark, folder)), "tax_rate", ["fips"], fixed_bins={6037: 50})


def tax_rate_kernel_density(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.kernel_density(materialize(_county_rates(spark, folder)), "tax_rate", ["fips"])


def land_use_value_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Sales in the period per land-use type, with its description."""
    joined = cohort.cohort_join(
        _parcels(spark, folder).select(
            "parcelid", "propertylandusetypeid", "taxvaluedollarcnt", "taxamount"
        ),
        _sales(spark, folder).select("parcelid", "transactiondate"),
        land_use=None,
    )
    key = "propertylandusetypeid"
    rows = materialize(joined.select(
        key,
        "parcelid",
        missing_as_null("taxvaluedollarcnt").alias("_value"),
        tax_rate().alias("_rate"),
    ))
    agg = rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_sales"),
        F.count_distinct("parcelid").alias("n_parcels"),
        F.avg("_value").alias("mean_value"),
        F.avg("_rate").alias("mean_tax_rate"),
    )
    med = grouped_quantiles(rows.select(key, "_value"), [key], "_value", [0.5], ["median_value"])
    out = null_safe_join(agg, med.select(key, "median_value"), [key], "left")
    lookup = tables.read_land_use_types(spark, tables.table_path(folder, "land_use_types"))
    # the land-use lookup is a code list: broadcast once its size is proven
    out = null_safe_join(out, bounded_broadcast(lookup, row_bytes=256), [key], "left")
    return out.select(
        key,
        "propertylandusedesc",
        F.col("n_sales").cast("bigint"),
        F.col("n_parcels").cast("bigint"),
        "mean_value",
        "median_value",
        "mean_tax_rate",
    )


def tax_rate_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Cohort sales whose tax rate lies strictly outside its county's box-plot fences.

    Fences are 1.5 interquartile ranges beyond each county's exact quartiles;
    a rate far outside them points at an assessment or a tax bill worth a look.
    One row per such sale, repeated sales repeated: fips, parcelid, tax_rate,
    lower_fence, upper_fence.
    """
    rates = materialize(_county_rates(spark, folder))
    q = column_quantiles(rates, ["tax_rate"], [0.25, 0.75], ["_q1", "_q3"], by=["fips"])
    iqr = F.col("_q3") - F.col("_q1")
    fences = q.select(
        "fips",
        (F.col("_q1") - 1.5 * iqr).alias("lower_fence"),
        (F.col("_q3") + 1.5 * iqr).alias("upper_fence"),
    )
    rows = with_group_stats(rates, fences, ["fips"])
    rate = F.col("tax_rate")
    return rows.where((rate < F.col("lower_fence")) | (rate > F.col("upper_fence"))).select(
        "fips", "parcelid", "tax_rate", "lower_fence", "upper_fence"
    )


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Sales of the whole feed per calendar month, to place the cohort's period in its year.

    One row per month with a dated sale: month (first day), feed_rows (copies
    counted), parcels (distinct parcelid), matched (rows whose parcel is on
    the roll), single_family (matched rows with land use 261) and
    mean_value (mean assessed value of the matched rows).
    """
    parcels = _parcels(spark, folder).select(
        "parcelid",
        F.col("propertylandusetypeid").alias("_use"),
        F.col("taxvaluedollarcnt").alias("_value"),
        F.lit(True).alias("_found"),
    )
    sales = _sales(spark, folder).where(F.col("transactiondate").isNotNull()).select(
        "parcelid", F.trunc("transactiondate", "month").alias("month")
    )
    joined = sales.join(parcels, "parcelid", "left")
    found = F.col("_found").isNotNull()
    out = joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("feed_rows"),
        F.count_distinct("parcelid").alias("parcels"),
        F.count_if(found).alias("matched"),
        F.count_if(found & (F.col("_use") == schemas.SINGLE_FAMILY)).alias("single_family"),
        F.avg(F.when(found, F.col("_value"))).alias("mean_value"),
    )
    return out.select(
        "month",
        F.col("feed_rows").cast("bigint"),
        F.col("parcels").cast("bigint"),
        F.col("matched").cast("bigint"),
        F.col("single_family").cast("bigint"),
        "mean_value",
    )


def feed_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Re-delivered sale records per county and month of the whole feed.

    Copies of a record share its id, and every copy becomes another cohort
    row, so this sizes what the cohort join repeats. One row per (month,
    fips): month (first day; NULL for undated records), fips (NULL when the
    parcel is not on the roll), feed_rows, distinct_ids and repeated_rows =
    feed_rows - distinct_ids. Counting distinct ids shuffles on (group, id),
    so a heavy county or month is spread over many tasks.
    """
    parcels = _parcels(spark, folder).select("parcelid", "fips")
    sales = _sales(spark, folder).select(
        "id", "parcelid", F.trunc("transactiondate", "month").alias("month")
    )
    joined = sales.join(parcels, "parcelid", "left")
    out = joined.groupBy("month", "fips").agg(
        F.count(F.lit(1)).alias("feed_rows"), F.count_distinct("id").alias("distinct_ids")
    )
    return out.select(
        "month",
        "fips",
        F.col("feed_rows").cast("bigint"),
        F.col("distinct_ids").cast("bigint"),
        (F.col("feed_rows") - F.col("distinct_ids")).cast("bigint").alias("repeated_rows"),
    )


# -- profiling --------------------------------------------------------------------


def cohort_counties(spark: SparkSession, folder: str) -> DataFrame:
    return profile.distinct_values(_cohort(spark, folder), "fips")


def cohort_profile(spark: SparkSession, folder: str) -> DataFrame:
    return profile.table_profile(_cohort(spark, folder))


def cohort_describe(spark: SparkSession, folder: str) -> DataFrame:
    return profile.describe(materialize(_cohort(spark, folder)), EXTRACT)


def approx_cohort_describe(spark: SparkSession, folder: str) -> DataFrame:
    return profile.describe(materialize(_cohort(spark, folder)), EXTRACT, exact=False, accuracy=10_000)


def county_describe(spark: SparkSession, folder: str) -> DataFrame:
    return profile.describe(materialize(_clean(spark, folder)), MEASURES, by=["fips"])


def column_extrema(spark: SparkSession, folder: str) -> DataFrame:
    return profile.extrema(_cohort(spark, folder), EXTRACT)


def cohort_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profile.null_counts(_cohort(spark, folder), EXTRACT)


def room_count_frequencies(spark: SparkSession, folder: str) -> DataFrame:
    return profile.value_counts(_clean(spark, folder), ["bathroomcnt", "bedroomcnt"])


def value_by_room_count(spark: SparkSession, folder: str) -> DataFrame:
    return profile.group_means(_clean(spark, folder), ["bedroomcnt", "bathroomcnt"], TARGET)


def cohort_head(spark: SparkSession, folder: str) -> DataFrame:
    return profile.head(_clean(spark, folder), EXTRACT, 5)


def approx_distinct_parcels(spark: SparkSession, folder: str) -> DataFrame:
    """Sale rows per county and a HyperLogLog++ estimate of distinct parcels."""
    c = _cohort(spark, folder).where(F.col("fips").isNotNull())
    agg = c.groupBy("fips").agg(
        F.count(F.lit(1)).alias("cohort_rows"),
        F.approx_count_distinct("parcelid", rsd=0.01).alias("_d"),
    )
    return agg.select(
        "fips",
        F.col("cohort_rows").cast("bigint"),
        F.least(F.col("_d"), F.col("cohort_rows")).cast("bigint").alias("distinct_parcels"),
    )


# -- distributions ----------------------------------------------------------------


def bathroom_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return bins.fixed_edge_histogram(_clean(spark, folder), "bathroomcnt", bins.edges_by_step(0.0, 11.0, 0.5))


def bedroom_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return bins.fixed_edge_histogram(_clean(spark, folder), "bedroomcnt", bins.edges_by_step(0.0, 12.0, 1.0))


def finished_area_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return bins.histogram(_measure(spark, folder, "calculatedfinishedsquarefeet"), "calculatedfinishedsquarefeet", 70)


def lot_size_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return bins.histogram(_measure(spark, folder, "lotsizesquarefeet"), "lotsizesquarefeet", 100)


def finished_area_binned_counts(spark: SparkSession, folder: str) -> DataFrame:
    area = "calculatedfinishedsquarefeet"
    return bins.binned_counts(_measure(spark, folder, area), area, 70, closed=bins.RIGHT)


def lot_size_modal_bin(spark: SparkSession, folder: str) -> DataFrame:
    counts = bins.binned_counts(_measure(spark, folder, "lotsizesquarefeet"), "lotsizesquarefeet", 100, closed=bins.RIGHT)
    return bins.modal_bin(counts)


def box_stats(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.box_stats(materialize(_clean(spark, folder)), MEASURES)


def box_outliers(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.box_outliers(materialize(_clean(spark, folder)), MEASURES, KEYS)


def pair_grid_counts(spark: SparkSession, folder: str) -> DataFrame:
    return distributions.pair_grid_counts(materialize(_clean(spark, folder)), MEASURES, 10)


# -- correlation and tests ------------------------------------------------------------


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return correlation.correlation_matrix(_clean(spark, folder), MEASURES)


def target_correlation(spark: SparkSession, folder: str) -> DataFrame:
    return correlation.target_correlation(_clean(spark, folder), MEASURES, TARGET)


def room_value_t_tests(spark: SparkSession, folder: str) -> DataFrame:
    return correlation.level_t_tests(
        _clean(spark, folder), TARGET, [("bedroomcnt", 1.0, 3.0), ("bathroomcnt", 1.0, 3.0)]
    )


def room_correlation_tests(spark: SparkSession, folder: str) -> DataFrame:
    return correlation.pearson_tests(
        _clean(spark, folder),
        [("bathroomcnt", "bedroomcnt"), ("bathroomcnt", "calculatedfinishedsquarefeet")],
    )


# -- split and scaling ----------------------------------------------------------------


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    return _split(_clean(spark, folder), 0.8, 123)


def _scaled_by(kind: str, spark: SparkSession, folder: str, columns=MEASURES) -> DataFrame:
    """Fit a scaler on the clean cohort, keep its parameters and scale the cohort."""
    clean = materialize(_clean(spark, folder))
    scaler = scaling.fit(clean, list(columns), kind)
    scaler.save(spark, f"{output_folder(spark, folder, f'{kind}_scale')}/scaler")
    return scaler.transform(clean).select(*KEYS, *columns)


def standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    return _scaled_by(scaling.STANDARD, spark, folder)


def minmax_scale(spark: SparkSession, folder: str) -> DataFrame:
    return _scaled_by(scaling.MINMAX, spark, folder)


def robust_scale(spark: SparkSession, folder: str) -> DataFrame:
    return _scaled_by(scaling.ROBUST, spark, folder)


def uniform_scale(spark: SparkSession, folder: str) -> DataFrame:
    return _scaled_by(scaling.UNIFORM, spark, folder)


def yeo_johnson_scale(spark: SparkSession, folder: str) -> DataFrame:
    return _scaled_by(scaling.YEO_JOHNSON, spark, folder)


def box_cox_scale(spark: SparkSession, folder: str) -> DataFrame:
    return _scaled_by(
        scaling.BOX_COX, spark, folder, ["calculatedfinishedsquarefeet", "lotsizesquarefeet"]
    )


def approx_robust_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Robust-scaling parameters from sketched quartiles (rank error < 1%).

    Keeps the fitted scaler, for later scaling and inversion, and writes the
    scaled cohort as the table ``rows`` beside it.
    """
    clean = materialize(_clean(spark, folder))
    params = scaling.robust_parameters(clean, MEASURES, exact=False, accuracy=10_000)
    params = spark.createDataFrame(params.collect(), params.schema)
    scaler = scaling.FittedScaler(
        scaling.ROBUST,
        {r["column_name"]: {"q25": r["q25"], "median": r["median"], "q75": r["q75"], "iqr": r["iqr"]}
         for r in params.collect()},
    )
    out = output_folder(spark, folder, "approx_robust_scale")
    scaler.save(spark, f"{out}/scaler")
    write_version(scaler.transform(clean), f"{out}/rows")
    return params


def split_robust_scale(spark: SparkSession, folder: str) -> DataFrame:
    scaled, scaler = modeling.split_and_scale(_clean(spark, folder))
    scaler.save(spark, f"{output_folder(spark, folder, 'split_robust_scale')}/scaler")
    return scaled.select(*KEYS, "split", *MEASURES)


def inverse_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Scale the clean cohort four ways and map each back from its stored parameters.

    Each fitted scaler is saved and loaded back before inverting, so the
    inversion uses nothing but the stored parameters.
    """
    clean = materialize(_clean(spark, folder))
    out = output_folder(spark, folder, "inverse_scale")
    parts = []
    for kind in (scaling.STANDARD, scaling.MINMAX, scaling.ROBUST, scaling.YEO_JOHNSON):
        scaler = scaling.fit(clean, MEASURES, kind)
        scaled = scaler.transform(clean)
        scaler.save(spark, f"{out}/{kind}")
        scaler = scaling.FittedScaler.load(spark, f"{out}/{kind}")
        back = scaler.inverse_transform(scaled)
        parts.append(back.select(F.lit(kind).alias("scaler"), *KEYS, *MEASURES))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- models -----------------------------------------------------------------------


def _model_path(spark: SparkSession, folder: str) -> str:
    return output_folder(spark, folder, "ols_fit")


def _saved_model(spark: SparkSession, folder: str) -> LinearModel:
    """The model that ``ols_fit`` saved last; that job runs first if it never has."""
    try:
        return LinearModel.load(spark, _model_path(spark, folder))
    except MissingTableError:
        ols_fit(spark, folder)
        return LinearModel.load(spark, _model_path(spark, folder))


def ols_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Estimates of the intercept model, which is kept for the scoring jobs."""
    fit = fit_ols(_clean(spark, folder), FEATURES, TARGET)
    fit.model().save(spark, _model_path(spark, folder))
    rows = [("intercept", float(fit.b0), fit.n, fit.rank)]
    rows += [(f, float(b), fit.n, fit.rank) for f, b in zip(FEATURES, fit.coef)]
    return spark.createDataFrame(rows, "term string, estimate double, n bigint, rank int")


def ols_through_origin(spark: SparkSession, folder: str) -> DataFrame:
    fit = fit_ols(_clean(spark, folder), FEATURES, TARGET, intercept=False)
    rows = [
        (name, est, se, t, p, fit.r2)
        for name, est, se, t, p, _lo, _hi in fit.coefficient_rows()
    ]
    return spark.createDataFrame(
        rows, "term string, estimate double, std_error double, t double, p double, r2_uncentred double"
    )


def _fitted_predictions(spark: SparkSession, folder: str) -> DataFrame:
    clean = materialize(_clean(spark, folder))
    model = fit_ols(clean, FEATURES, TARGET).model()
    return clean.select(*KEYS, F.col(TARGET).alias("actual"), model.prediction().alias("prediction"))


def ols_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return _fitted_predictions(spark, folder)


def baseline_predictions(spark: SparkSession, folder: str) -> DataFrame:
    clean = _clean(spark, folder)
    mean = clean.agg(F.avg(TARGET)).first()[0]
    return clean.select(*KEYS, F.col(TARGET).alias("actual"), F.lit(mean).cast("double").alias("baseline"))


def regression_errors(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.regression_errors(_fitted_predictions(spark, folder))


def baseline_errors(spark: SparkSession, folder: str) -> DataFrame:
    return metrics.baseline_errors(baseline_predictions(spark, folder))


def better_than_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Model SSE against baseline SSE, from the moments of one aggregate."""
    fit = fit_ols(_clean(spark, folder), FEATURES, TARGET)
    return spark.createDataFrame(
        [(fit.sse, fit.sst, bool(fit.sse < fit.sst))],
        "model_sse double, baseline_sse double, better boolean",
    )


def model_significance(spark: SparkSession, folder: str) -> DataFrame:
    s = fit_ols(_clean(spark, folder), FEATURES, TARGET).summary()
    return spark.createDataFrame([(s["r2"], s["f_pvalue"])], "r2 double, f_pvalue double")


def r2_score(spark: SparkSession, folder: str) -> DataFrame:
    scored = metrics.r2_scores(_fitted_predictions(spark, folder), "actual", "prediction", "fips")
    return scored.orderBy(F.col("_all").desc(), "fips").drop("_all")


def county_ols_fit(spark: SparkSession, folder: str) -> DataFrame:
    rows = modeling.grouped_fit_rows(_clean(spark, folder), FEATURES, TARGET, "fips")
    return spark.createDataFrame(
        rows, "fips int, term string, estimate double, std_error double, p double, n bigint, r2 double"
    )


def simple_residuals(spark: SparkSession, folder: str) -> DataFrame:
    scaled, _ = _robust_scaled(spark, folder)
    return regression.simple_residuals(
        scaled, ["calculatedfinishedsquarefeet", "bedroomcnt", "bathroomcnt"], TARGET, KEYS
    )


def prediction_interval(spark: SparkSession, folder: str) -> DataFrame:
    scaled, _ = _robust_scaled(spark, folder)
    return regression.prediction_interval(scaled, "calculatedfinishedsquarefeet", TARGET, KEYS)


def _scaled_fit(spark: SparkSession, folder: str):
    clean = materialize(_clean(spark, folder))
    scaler = scaling.fit_robust(clean, MEASURES)
    m = modeling.scaled_moments(compute_moments(clean, FEATURES, TARGET), scaler)
    return clean, scaler, m, fit_from_moments(m, FEATURES, TARGET)


def ols_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    _clean_df, _scaler, _m, fit = _scaled_fit(spark, folder)
    return coefficient_table(spark, fit, "const")


def ols_summary(spark: SparkSession, folder: str) -> DataFrame:
    _clean_df, _scaler, _m, fit = _scaled_fit(spark, folder)
    return summary_table(spark, fit)


def ols_diagnostics(spark: SparkSession, folder: str) -> DataFrame:
    clean, scaler, m, fit = _scaled_fit(spark, folder)
    scaled = scaler.transform(clean)
    resid = scaled.withColumn("_e", F.col(TARGET) - fit.model().prediction())
    mom = diagnostics.residual_moments(resid, "_e")
    tests = diagnostics.normality_tests(mom["n"], mom["skew"], mom["kurtosis"])
    dw = diagnostics.durbin_watson(resid, "_e", EXTRACT)
    cond = condition_number(m, FEATURES)
    return spark.createDataFrame(
        [(mom["skew"], mom["kurtosis"], tests["jarque_bera"], tests["jb_pvalue"], tests["omnibus"],
          tests["omnibus_pvalue"], dw, cond)],
        "skew double, kurtosis double, jarque_bera double, jb_pvalue double, omnibus double, "
        "omnibus_pvalue double, durbin_watson double, condition_number double",
    )


def prediction_tables(spark: SparkSession, folder: str) -> DataFrame:
    scaled, _ = modeling.split_and_scale(_clean(spark, folder))
    return modeling.prediction_tables(scaled, FEATURES, TARGET, KEYS)


def home_value_model(spark: SparkSession, folder: str) -> DataFrame:
    result = modeling.home_value_model(
        _clean(spark, folder), output=output_folder(spark, folder, "home_value_model")
    )
    return result.metrics


def county_home_value_model(spark: SparkSession, folder: str) -> DataFrame:
    """The home-value model split, scaled, selected, fitted and judged per county."""
    return modeling.county_home_value_model(materialize(_clean(spark, folder)))


def batch_value_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score all homes with the saved model; every run replaces the table of estimates."""
    out = output_folder(spark, folder, "batch_value_scoring")
    write_version(modeling.score_parcels(_parcels(spark, folder), _saved_model(spark, folder)), out)
    return read_current(spark, out)


# -- feature selection -------------------------------------------------------------


def select_k_best(spark: SparkSession, folder: str) -> DataFrame:
    m = compute_moments(_clean(spark, folder), FEATURES, TARGET)
    rows = _k_best(m, FEATURES, TARGET, 2)
    return spark.createDataFrame(
        [(r["feature"], r["position"], r["r"], r["f_score"], r["rank"], r["selected"]) for r in rows],
        "feature string, position int, r double, f_score double, rank int, selected boolean",
    )


def backward_elimination(spark: SparkSession, folder: str) -> DataFrame:
    m = compute_moments(_clean(spark, folder), FEATURES, TARGET)
    rows = _backward(m, FEATURES, TARGET, intercept=False)
    return spark.createDataFrame(
        [(r["feature"], r["dropped_at"], r["p_value"], r["selected"]) for r in rows],
        "feature string, dropped_at int, p_value double, selected boolean",
    )


def _elimination(spark: SparkSession, folder: str):
    clean = materialize(_clean(spark, folder))
    scaler = scaling.fit_robust(clean, MEASURES)
    m = modeling.scaled_moments(compute_moments(clean, FEATURES, TARGET), scaler)
    return clean, scaler, recursive_elimination(m, FEATURES, TARGET)


def optimal_feature_count(spark: SparkSession, folder: str) -> DataFrame:
    _c, _s, path = _elimination(spark, folder)
    best = path.best_count
    rows = [
        (n, [f for f in FEATURES if f in path.kept[n]], path.r2[n], n == best)
        for n in sorted(path.kept)
    ]
    return spark.createDataFrame(rows, "n_features int, features array<string>, r2 double, is_best boolean")


def rfe_select(spark: SparkSession, folder: str) -> DataFrame:
    """Order in which elimination drops the features, and which ones stay.

    The scaled 80/20 split, reduced to keys and the features that stay, is written
    as the tables ``train`` and ``test``.
    """
    clean, _s, path = _elimination(spark, folder)
    best = path.best_count or 0
    p = len(FEATURES)
    rows = [
        (f, path.drop_order[f], path.drop_coefficient[f], path.drop_order[f] > p - best)
        for f in FEATURES
    ]
    scaled, _scaler = modeling.split_and_scale(clean)
    scaled = materialize(scaled)
    out = output_folder(spark, folder, "rfe_select")
    for part in ("train", "test"):
        reduced = scaled.where(F.col("split") == part).select(*KEYS, *[r[0] for r in rows if r[3]])
        write_version(reduced, f"{out}/{part}")
    return spark.createDataFrame(rows, "feature string, drop_order int, coefficient double, selected boolean")


# -- streaming --------------------------------------------------------------------


def _stream_parts(spark: SparkSession, folder: str, name: str):
    """Where the stream keeps its table and progress, the parcel roll, and the feed."""
    out = output_folder(spark, folder, name)
    feed = read_feed_stream(spark, tables.table_path(folder, "parcel_transactions"))
    return out, _parcels(spark, folder), feed


def streaming_cohort_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest what the feed has gained since the last run and return the whole table."""
    out, parcels, feed = _stream_parts(spark, folder, "streaming_cohort_ingest")
    start_cohort_ingest(parcels, feed, f"{out}/cohort", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/cohort")


def streaming_county_tax_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the live tax report up to the feed as it stands and return it."""
    out, parcels, feed = _stream_parts(spark, folder, "streaming_county_tax_report")
    start_tax_report(
        parcels, feed, f"{out}/ranges", f"{out}/report", f"{out}/ranges-checkpoint"
    ).awaitTermination()
    return read_current(spark, f"{out}/report")


def streaming_value_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score what the feed has gained since the last run with the saved model; returns all scores."""
    out, parcels, feed = _stream_parts(spark, folder, "streaming_value_scoring")
    model = _saved_model(spark, folder)
    start_value_scoring(parcels, feed, model, f"{out}/scores", f"{out}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{out}/scores")
