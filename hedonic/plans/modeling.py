"""The home-value study as reusable steps over the clean cohort.

Split, robust-scale with training parameters, choose features by recursive
elimination, fit least squares, and compare with a mean baseline on held-out
rows, reporting in dollars. Every step reads the rows through Spark; only
fitted parameters and per-split metrics reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.columns import missing_as_null
from hedonic.functions.joins import with_group_stats
from hedonic.functions.special import t_two_sided_p
from hedonic.operators.quantiles import column_quantiles
from hedonic.operators.regression import (
    LinearModel,
    Moments,
    OlsFit,
    compute_grouped_moments,
    compute_moments,
    fit_from_moments,
)
from hedonic.operators.scaling import FittedScaler, fit_robust
from hedonic.operators.selection import recursive_elimination
from hedonic.operators.split import TEST, TRAIN, grouped_train_test_split, train_test_split
from hedonic.session import materialize
from hedonic.sources.sinks import write_version
from hedonic.sources import schemas


def scaled_moments(m: Moments, scaler: FittedScaler) -> Moments:
    """Moments after a robust scaler, derived without another scan."""
    shift = {c: p["median"] for c, p in scaler.params.items() if p.get("median") is not None}
    scale = {c: p["iqr"] for c, p in scaler.params.items()}
    return m.affine(shift, scale)


def split_and_scale(
    clean: DataFrame,
    ratio: float = 0.8,
    seed: int = 123,
    measures: Sequence[str] = schemas.MEASURES,
) -> tuple[DataFrame, FittedScaler]:
    """Split 80/20 and robust-scale every measure with train-only parameters.

    Returns the labelled, scaled rows (keys, split, measures) and the scaler.
    """
    labelled = materialize(train_test_split(clean, ratio, seed))
    scaler = fit_robust(labelled.where(F.col("split") == TRAIN), list(measures))
    out = scaler.transform(labelled)
    cols = [c for c in clean.columns if c not in measures]
    return out.select(*cols, "split", *measures), scaler


def per_split_fits(
    scaled: DataFrame, features: Sequence[str], target: str, split_col: str = "split"
) -> dict[str, OlsFit]:
    """One intercept fit per split value, from one grouped moments job."""
    moments = compute_grouped_moments(scaled, features, target, [split_col])
    return {key[0]: fit_from_moments(m, features, target) for key, m in moments.items()}


def prediction_tables(
    scaled: DataFrame, features: Sequence[str], target: str, keys: Sequence[str]
) -> DataFrame:
    """Actual, prediction and baseline per row, each split fitted on its own rows."""
    fits = per_split_fits(scaled, features, target)
    pred = F.lit(None).cast("double")
    base = F.lit(None).cast("double")
    for name, fit in fits.items():
        pred = F.when(F.col("split") == name, fit.model().prediction()).otherwise(pred)
        base = F.when(F.col("split") == name, F.lit(fit.mean_y)).otherwise(base)
    return scaled.select(
        "split",
        *keys,
        F.col(target).alias("actual"),
        pred.alias("prediction"),
        base.alias("baseline"),
    )


def grouped_fit_rows(
    df: DataFrame, features: Sequence[str], target: str, by: str
) -> list[tuple]:
    """Per group: intercept fit with standard errors and p-values.

    Rows: group, term, estimate, std_error, p, n, r2. Groups with n <= k or a
    rank-deficient design get NULL standard errors and p-values.
    """
    out = []
    for key, m in sorted(compute_grouped_moments(df, features, target, [by]).items(), key=lambda kv: (kv[0][0] is None, kv[0][0])):
        fit = fit_from_moments(m, features, target)
        ok = fit.dof > 0 and fit.rank == len(features) and fit.se is not None
        for name, est, se in fit.terms():
            se_out = se if ok else None
            p = t_two_sided_p(est / se_out, fit.dof) if se_out else None
            out.append((key[0], "intercept" if name == "const" else name, float(est), se_out, p, fit.n, fit.r2))
    return out


@dataclass
class HomeValueResult:
    metrics: DataFrame
    predictions: DataFrame
    scaler: FittedScaler
    model: LinearModel
    selected: list[str]


def home_value_model(
    clean: DataFrame,
    features: Sequence[str] = schemas.FEATURES,
    target: str = schemas.TARGET,
    keys: Sequence[str] = schemas.KEYS,
    ratio: float = 0.8,
    seed: int = 123,
    output: str | None = None,
) -> HomeValueResult:
    """Fit on the training split and compare with the mean baseline on both splits.

    With ``output``, writes the test predictions (keys, dollars), the scaler,
    the model and the metrics below it, each as a new version of its table
    (see :mod:`hedonic.sources.sinks`), so a rerun replaces them whole.
    """
    spark: SparkSession = clean.sparkSession
    measures = [*features, target]
    scaled, scaler = split_and_scale(clean, ratio, seed, measures)
    train = scaled.where(F.col("split") == TRAIN)
    m = compute_moments(train, features, target)
    path = recursive_elimination(m, features, target)
    best = path.best_count or len(features)
    selected = [f for f in features if f in path.kept[best]]
    fit = fit_from_moments(m, selected, target)
    model = fit.model()

    p_y = scaler.params[target]

    def to_dollars(c):
        return c * F.lit(p_y["iqr"]) + F.lit(p_y["median"])

    scored = scaled.select(
        *keys,
        "split",
        to_dollars(F.col(target)).alias("actual"),
        to_dollars(model.prediction()).alias("prediction"),
    )
    baseline_value = to_dollars(F.lit(fit.mean_y))
    scored = scored.withColumn("baseline", baseline_value)
    d_model = (F.col("prediction") - F.col("actual"))
    d_base = (F.col("baseline") - F.col("actual"))
    metrics = scored.groupBy("split").agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg(d_model * d_model)).alias("rmse"),
        F.sqrt(F.avg(d_base * d_base)).alias("baseline_rmse"),
        F.sum(d_model * d_model).alias("_sse"),
        F.var_pop("actual").alias("_vy"),
    )
    metrics = metrics.select(
        "split",
        F.col("n").cast("bigint"),
        F.lit(len(selected)).cast("int").alias("n_features"),
        "rmse",
        "baseline_rmse",
        F.when(F.col("_vy") > 0, 1.0 - F.col("_sse") / (F.col("n") * F.col("_vy"))).alias("r2"),
        (F.col("rmse") < F.col("baseline_rmse")).alias("better"),
    )
    metrics = spark.createDataFrame(metrics.collect(), metrics.schema).orderBy(
        F.when(F.col("split") == TRAIN, 0).otherwise(1)
    )
    predictions = scored.where(F.col("split") == TEST).drop("split")
    if output:
        base = output.rstrip("/")
        write_version(predictions, f"{base}/test_predictions")
        scaler.save(spark, f"{base}/scaler")
        model.meta = {"scaled": True, "selected": selected, "train_mean": float(fit.mean_y)}
        model.save(spark, f"{base}/model")
        write_version(metrics, f"{base}/metrics", partitions=1)
    return HomeValueResult(metrics, predictions, scaler, model, selected)


def score_parcels(
    parcels: DataFrame, model: LinearModel, land_use: int = schemas.SINGLE_FAMILY
) -> DataFrame:
    """Estimated value of every parcel of a land use, sold or not."""
    rows = parcels.where(F.col("propertylandusetypeid") == land_use)
    return rows.select(
        "parcelid",
        "fips",
        model.prediction().alias("estimated_value"),
        missing_as_null(schemas.TARGET).alias("assessed_value"),
    )


def county_split_and_scale(
    clean: DataFrame,
    by: str = "fips",
    ratio: float = 0.8,
    seed: int = 123,
    measures: Sequence[str] = schemas.MEASURES,
) -> tuple[DataFrame, DataFrame]:
    """Split each county 80/20 and robust-scale it with its own train quartiles.

    Returns the labelled, scaled rows and the parameter table: one row per
    county with ``med__<measure>`` and ``iqr__<measure>`` (an IQR of 0
    replaced by 1), so the scaling can be undone or reused.
    """
    measures = list(measures)
    labelled = materialize(grouped_train_test_split(clean, [by], ratio, seed))
    train = labelled.where(F.col("split") == TRAIN)
    q = column_quantiles(train, measures, [0.25, 0.5, 0.75], ["_q1", "_med", "_q3"], by=[by])
    iqr = F.col("_q3") - F.col("_q1")
    long_params = q.select(
        by, "column_name", F.col("_med").alias("med"), F.when(iqr == 0, F.lit(1.0)).otherwise(iqr).alias("iqr")
    )
    params = long_params.groupBy(by).pivot("column_name", measures).agg(
        F.first("med").alias("med"), F.first("iqr").alias("iqr")
    )
    params = params.select(
        by,
        *[F.col(f"{c}_med").alias(f"med__{c}") for c in measures],
        *[F.col(f"{c}_iqr").alias(f"iqr__{c}") for c in measures],
    )
    params = materialize(params)
    rows = with_group_stats(labelled, params, [by], row_bytes=64 + 16 * len(measures))
    scaled = rows.select(
        *[c for c in clean.columns if c not in measures],
        "split",
        *[((F.col(c) - F.col(f"med__{c}")) / F.col(f"iqr__{c}")).alias(c) for c in measures],
    )
    return scaled, params


def county_home_value_model(
    clean: DataFrame,
    by: str = "fips",
    features: Sequence[str] = schemas.FEATURES,
    target: str = schemas.TARGET,
    ratio: float = 0.8,
    seed: int = 123,
) -> DataFrame:
    """The home-value model fitted and judged separately in every county.

    Per county: an exact 80/20 split, robust scaling with that county's train
    quartiles, recursive elimination for the best training R², an intercept
    fit on train, and the train mean as baseline; errors are reported in
    dollars on both splits. Moments of all counties come from one grouped
    aggregate; the per-county coefficients reach the rows by a size-checked
    broadcast, never a per-county loop over the data.

    One row per county and split: fips, split, n, n_features, rmse,
    baseline_rmse, r2 (against the split's own mean), better.
    """
    spark: SparkSession = clean.sparkSession
    features = list(features)
    scaled, params = county_split_and_scale(clean, by, ratio, seed, [*features, target])
    scaled = materialize(scaled)
    moments = compute_grouped_moments(scaled.where(F.col("split") == TRAIN), features, target, [by])
    coef_rows = []
    for key, m in moments.items():
        path = recursive_elimination(m, features, target)
        chosen = [f for f in features if f in path.kept[path.best_count or len(features)]]
        fit = fit_from_moments(m, chosen, target)
        slopes = dict(zip(chosen, (float(b) for b in fit.coef)))
        coef_rows.append(
            (key[0], float(fit.b0), float(fit.mean_y), len(chosen), *[slopes.get(f, 0.0) for f in features])
        )
    schema = (
        f"{by} int, _b0 double, _ybar double, n_features int, "
        + ", ".join(f"_b__{f} double" for f in features)
    )
    coefs = spark.createDataFrame(coef_rows, schema)
    rows = with_group_stats(scaled, coefs, [by], row_bytes=64 + 8 * len(features))
    rows = with_group_stats(rows, params.select(by, f"med__{target}", f"iqr__{target}"), [by])
    pred = F.col("_b0")
    for f in features:
        pred = pred + F.col(f"_b__{f}") * F.col(f)

    def to_dollars(c):
        return c * F.col(f"iqr__{target}") + F.col(f"med__{target}")

    scored = rows.select(
        by,
        "split",
        "n_features",
        to_dollars(F.col(target)).alias("actual"),
        to_dollars(pred).alias("prediction"),
        to_dollars(F.col("_ybar")).alias("baseline"),
    )
    d_model = F.col("prediction") - F.col("actual")
    d_base = F.col("baseline") - F.col("actual")
    metrics = scored.groupBy(by, "split").agg(
        F.count(F.lit(1)).alias("n"),
        F.first("n_features").alias("n_features"),
        F.sqrt(F.avg(d_model * d_model)).alias("rmse"),
        F.sqrt(F.avg(d_base * d_base)).alias("baseline_rmse"),
        F.sum(d_model * d_model).alias("_sse"),
        F.var_pop("actual").alias("_vy"),
    )
    return metrics.select(
        by,
        "split",
        F.col("n").cast("bigint"),
        F.col("n_features").cast("int"),
        "rmse",
        "baseline_rmse",
        F.when(F.col("_vy") > 0, 1.0 - F.col("_sse") / (F.col("n") * F.col("_vy"))).alias("r2"),
        (F.col("rmse") < F.col("baseline_rmse")).alias("better"),
    )
