"""Readers for the property roll, the sale feed and the land-use lookup.

Every reader declares its schema, checks the stored file against it before
reading (a footer read, no data scan), and turns NaN into NULL in floating
columns. Checks that need the data, such as key uniqueness, run only when asked
for, since each is a job of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hedonic.functions.columns import nan_to_null
from hedonic.sources import schemas


class SchemaError(ValueError):
    """A stored table lacks a declared column or holds it with another type."""


class DataValidationError(ValueError):
    """Rows break a promise of the table, such as a unique non-null key."""


def check_schema(found: T.StructType, declared: T.StructType, table: str) -> None:
    """Fail, naming the column, on a missing or mistyped declared column."""
    types = {f.name: f.dataType for f in found.fields}
    for f in declared.fields:
        if f.name not in types:
            raise SchemaError(f"{table}: required column {f.name!r} is missing")
        got = types[f.name]
        same = got == f.dataType or (
            isinstance(f.dataType, T.TimestampType) and isinstance(got, T.TimestampNTZType)
        )
        if not same:
            raise SchemaError(
                f"{table}: column {f.name!r} has type {got.simpleString()}, "
                f"expected {f.dataType.simpleString()}"
            )


def read_declared(
    spark: SparkSession, path: str, declared: T.StructType, table: str
) -> DataFrame:
    """Read Parquet at ``path`` with a declared schema, after checking it."""
    check_schema(spark.read.parquet(path).schema, declared, table)
    return nan_to_null(spark.read.schema(declared).parquet(path))


def table_path(folder: str, table: str) -> str:
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_parcels(spark: SparkSession, path: str) -> DataFrame:
    """The assessor's parcel snapshot, NaN as NULL."""
    return read_declared(spark, path, schemas.PARCELS, "parcels")


def read_parcel_transactions(spark: SparkSession, path: str) -> DataFrame:
    """The sale feed, every delivered record kept."""
    return read_declared(spark, path, schemas.PARCEL_TRANSACTIONS, "parcel_transactions")


def read_land_use_types(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, schemas.LAND_USE_TYPES, "land_use_types")


def require_unique_key(df: DataFrame, key: str, table: str) -> None:
    """Fail when ``key`` is NULL on some row or repeated.

    One shuffle of the key column alone; partial aggregation collapses
    repeats before they are exchanged.
    """
    bad = (
        df.groupBy(key)
        .count()
        .where(F.col(key).isNull() | (F.col("count") > 1))
        .limit(1)
        .collect()
    )
    if bad:
        value, n = bad[0][key], bad[0]["count"]
        if value is None:
            raise DataValidationError(f"{table}: {key} is null on {n} row(s)")
        raise DataValidationError(f"{table}: {key} {value} appears {n} times")


def require_not_null(df: DataFrame, columns: list[str], table: str) -> None:
    """Fail when any of ``columns`` is NULL on some row (one aggregate)."""
    row = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns]).first()
    for c in columns:
        if row[c]:
            raise DataValidationError(f"{table}: {c} is null on {row[c]} row(s)")


def load_parcels(spark: SparkSession, path: str, validate: bool = True) -> DataFrame:
    """Parcels with the declared schema; optionally prove parcelid a key."""
    df = read_parcels(spark, path)
    if validate:
        require_unique_key(df, "parcelid", "parcels")
    return df


def load_parcel_transactions(
    spark: SparkSession, path: str, validate: bool = True
) -> DataFrame:
    """The sale feed with the declared schema; optionally prove ids present."""
    df = read_parcel_transactions(spark, path)
    if validate:
        require_not_null(df, ["id", "parcelid"], "parcel_transactions")
    return df
