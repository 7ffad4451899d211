"""Declared schemas of the property roll, the sale feed and the land-use lookup.

Tables are always read with these schemas rather than inferred ones, so a
changed upstream file fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

PARCELS = T.StructType(
    [
        T.StructField("parcelid", T.LongType()),
        T.StructField("propertylandusetypeid", T.IntegerType()),
        T.StructField("fips", T.IntegerType()),
        T.StructField("regionidcity", T.IntegerType()),
        T.StructField("regionidzip", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("bathroomcnt", T.DoubleType()),
        T.StructField("bedroomcnt", T.DoubleType()),
        T.StructField("calculatedfinishedsquarefeet", T.DoubleType()),
        T.StructField("lotsizesquarefeet", T.DoubleType()),
        T.StructField("yearbuilt", T.DoubleType()),
        T.StructField("structuretaxvaluedollarcnt", T.DoubleType()),
        T.StructField("landtaxvaluedollarcnt", T.DoubleType()),
        T.StructField("taxvaluedollarcnt", T.DoubleType()),
        T.StructField("assessmentyear", T.IntegerType()),
        T.StructField("taxamount", T.DoubleType()),
        T.StructField("propertyzoningdesc", T.StringType()),
        T.StructField("censustractandblock", T.StringType()),
    ]
)

PARCEL_TRANSACTIONS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("parcelid", T.LongType()),
        T.StructField("logerror", T.DoubleType()),
        T.StructField("transactiondate", T.DateType()),
        T.StructField("recorded_at", T.TimestampType()),
    ]
)

LAND_USE_TYPES = T.StructType(
    [
        T.StructField("propertylandusetypeid", T.IntegerType()),
        T.StructField("propertylandusedesc", T.StringType()),
    ]
)

# Land-use code of a single-family home.
SINGLE_FAMILY = 261

# Sale period of the cohort, both ends included.
PERIOD_START = "2017-05-01"
PERIOD_END = "2017-06-30"

# Columns of the modelling extract: keys, four features, then the target.
KEYS = ["parcelid", "fips"]
FEATURES = [
    "bathroomcnt",
    "bedroomcnt",
    "calculatedfinishedsquarefeet",
    "lotsizesquarefeet",
]
TARGET = "taxvaluedollarcnt"
MEASURES = FEATURES + [TARGET]
EXTRACT = KEYS + MEASURES

# Six-column extract of the tax study.
TAX_EXTRACT = [
    "parcelid",
    "bathroomcnt",
    "bedroomcnt",
    "calculatedfinishedsquarefeet",
    "taxvaluedollarcnt",
    "taxamount",
]
