"""The cohort: sales of single-family homes in the sale period.

An inner equi-join of the sale feed and the parcel roll on ``parcelid``. Both
filters sit on unmodified columns of the scans, so Catalyst pushes them into
the Parquet readers; only the columns a job uses are read. Nothing is
deduplicated: a resale or a re-delivered record gives another row, exactly as
a plain SQL join does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hedonic.functions.columns import all_present, check_numeric, missing_as_null, room_area, tax_rate
from hedonic.sources import schemas


def in_period(start: str = schemas.PERIOD_START, end: str = schemas.PERIOD_END) -> Column:
    """Sale dated from ``start`` to ``end``, both included, compared as dates."""
    d = F.col("transactiondate")
    return d.between(F.to_date(F.lit(start)), F.to_date(F.lit(end)))


def cohort_join(
    parcels: DataFrame,
    sales: DataFrame,
    land_use: int | None = schemas.SINGLE_FAMILY,
    start: str = schemas.PERIOD_START,
    end: str = schemas.PERIOD_END,
) -> DataFrame:
    """Sales in the period joined to their parcels; ``land_use=None`` keeps all types.

    Output: ``parcelid``, the other parcel columns, then the sale columns.
    """
    check_numeric(parcels, ["parcelid", "propertylandusetypeid"], "parcels")
    check_numeric(sales, ["parcelid"], "parcel_transactions")
    s = sales.where(in_period(start, end))
    p = parcels if land_use is None else parcels.where(F.col("propertylandusetypeid") == land_use)
    joined = s.join(p, "parcelid", "inner")
    parcel_cols = [c for c in parcels.columns if c != "parcelid"]
    sale_cols = [c for c in sales.columns if c != "parcelid"]
    return joined.select("parcelid", *parcel_cols, *sale_cols)


def _floats_as_null(df: DataFrame, columns: list[str]) -> list[Column]:
    types = dict(df.dtypes)
    return [
        missing_as_null(c).alias(c) if types[c] in ("double", "float") else F.col(c)
        for c in columns
    ]


def sold_home_cohort(parcels: DataFrame, sales: DataFrame, **kw) -> DataFrame:
    """The seven-column modelling extract of the cohort; NaN becomes NULL.

    Fails before any scan if a required column is missing or a measure is not
    numeric.
    """
    check_numeric(parcels, schemas.EXTRACT, "parcels")
    joined = cohort_join(parcels.select(*schemas.EXTRACT, "propertylandusetypeid"), sales.select("parcelid", "transactiondate"), **kw)
    return joined.select(*_floats_as_null(joined, schemas.EXTRACT))


def cohort_all_columns(parcels: DataFrame, sales: DataFrame, **kw) -> DataFrame:
    """Every parcel and sale column of the cohort rows, NaN as NULL."""
    joined = cohort_join(parcels, sales, **kw)
    return joined.select(*_floats_as_null(joined, joined.columns))


def clean(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop rows with NULL or NaN in any of ``columns`` (default: all).

    Only the named columns decide, so cleaning after projection never drops a
    row for a column that was not selected.
    """
    return df.where(all_present(columns or df.columns))


def clean_cohort(parcels: DataFrame, sales: DataFrame, **kw) -> DataFrame:
    """The cohort without incomplete rows, repeats kept."""
    return clean(sold_home_cohort(parcels, sales, **kw), schemas.EXTRACT)


def county_tax_rates(parcels: DataFrame, sales: DataFrame, **kw) -> DataFrame:
    """parcelid, fips and tax rate of every cohort sale; NULL rate on a zero value."""
    joined = cohort_join(
        parcels.select("parcelid", "propertylandusetypeid", "fips", "taxamount", "taxvaluedollarcnt"),
        sales.select("parcelid", "transactiondate"),
        **kw,
    )
    return joined.select("parcelid", "fips", tax_rate().alias("tax_rate"))


def tax_extract(parcels: DataFrame, sales: DataFrame, **kw) -> DataFrame:
    """The six-column extract of the tax study over the cohort sales."""
    joined = cohort_join(
        parcels.select(*schemas.TAX_EXTRACT, "propertylandusetypeid"),
        sales.select("parcelid", "transactiondate"),
        **kw,
    )
    return joined.select(*_floats_as_null(joined, schemas.TAX_EXTRACT))


def room_area_interaction(parcels: DataFrame, sales: DataFrame, **kw) -> DataFrame:
    """parcelid, rooms-by-area feature and assessed value of every cohort sale."""
    joined = cohort_join(
        parcels.select(
            "parcelid",
            "propertylandusetypeid",
            "bathroomcnt",
            "bedroomcnt",
            "calculatedfinishedsquarefeet",
            "taxvaluedollarcnt",
        ),
        sales.select("parcelid", "transactiondate"),
        **kw,
    )
    return joined.select(
        "parcelid",
        room_area().alias("room_area"),
        missing_as_null("taxvaluedollarcnt").alias("taxvaluedollarcnt"),
    )


def join_counts(
    parcels: DataFrame,
    sales: DataFrame,
    land_use: int = schemas.SINGLE_FAMILY,
    start: str = schemas.PERIOD_START,
    end: str = schemas.PERIOD_END,
) -> DataFrame:
    """Counts that account for the cohort join, in one pass over the feed.

    feed_rows, in_period, matched, orphan, cohort_rows, cohort_parcels,
    repeated_rows (cohort rows minus distinct cohort rows) and clean_rows.
    """
    p = parcels.select(
        *schemas.EXTRACT,
        F.col("propertylandusetypeid").alias("_use"),
        F.lit(True).alias("_found"),
    )
    s = sales.select("parcelid", in_period(start, end).alias("_in"))
    joined = s.join(p, "parcelid", "left")
    in_p = F.coalesce(F.col("_in"), F.lit(False))
    matched = in_p & F.col("_found").isNotNull()
    cohort = matched & (F.col("_use") == land_use)
    measures = [missing_as_null(c) if c not in ("parcelid", "fips") else F.col(c) for c in schemas.EXTRACT]
    row = F.struct(*[m.alias(c) for m, c in zip(measures, schemas.EXTRACT)])
    complete = all_present(schemas.EXTRACT)
    counts = joined.agg(
        F.count(F.lit(1)).alias("feed_rows"),
        F.count_if(in_p).alias("in_period"),
        F.count_if(matched).alias("matched"),
        F.count_if(cohort).alias("cohort_rows"),
        F.count_distinct(F.when(cohort, F.col("parcelid"))).alias("cohort_parcels"),
        F.count_distinct(F.when(cohort, row)).alias("_distinct_rows"),
        F.count_if(cohort & complete).alias("clean_rows"),
    )
    return counts.select(
        F.col("feed_rows").cast("bigint"),
        F.col("in_period").cast("bigint"),
        F.col("matched").cast("bigint"),
        (F.col("in_period") - F.col("matched")).cast("bigint").alias("orphan"),
        F.col("cohort_rows").cast("bigint"),
        F.col("cohort_parcels").cast("bigint"),
        (F.col("cohort_rows") - F.col("_distinct_rows")).cast("bigint").alias("repeated_rows"),
        F.col("clean_rows").cast("bigint"),
    )
