"""Column expressions shared by every job.

All of them are plain Spark SQL expressions, so they stay inside whole-stage
code generation and never call back into Python.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def missing_as_null(c: str | Column) -> Column:
    """A floating column with NaN turned into NULL.

    pandas-style analysis treats NaN as missing; Spark does not (``avg`` of a
    column holding NaN is NaN and ``count`` counts it), so every measure passes
    through this before it is aggregated.
    """
    c = col_of(c)
    return F.when(~F.isnan(c), c)


def nan_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN by NULL in the given (default: all floating) columns."""
    floating = {
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, (T.DoubleType, T.FloatType))
    }
    wanted = floating if columns is None else {c for c in columns if c in floating}
    if not wanted:
        return df
    return df.withColumns({c: missing_as_null(c) for c in df.columns if c in wanted})


def is_missing(c: str | Column) -> Column:
    """True for NULL and for NaN."""
    c = col_of(c)
    return c.isNull() | F.isnan(c)


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double, NULL on a zero, NULL or NaN operand.

    ``try_divide`` is used because plain division raises on a zero divisor
    under ANSI mode.
    """
    return F.try_divide(
        missing_as_null(col_of(numerator).cast("double")),
        missing_as_null(col_of(denominator).cast("double")),
    )


def tax_rate(
    amount: str | Column = "taxamount", value: str | Column = "taxvaluedollarcnt"
) -> Column:
    """Property tax charged over assessed value."""
    return safe_ratio(amount, value)


def room_area(
    baths: str = "bathroomcnt",
    beds: str = "bedroomcnt",
    area: str = "calculatedfinishedsquarefeet",
) -> Column:
    """Rooms weighted by living area: baths*area + beds*area; NULL propagates."""
    b, r, a = (missing_as_null(c) for c in (baths, beds, area))
    return b * a + r * a


def all_present(columns: Sequence[str]) -> Column:
    """True when none of the columns is NULL or NaN."""
    cond = F.lit(True)
    for c in columns:
        cond = cond & ~is_missing(c)
    return cond


def check_numeric(df: DataFrame, columns: Sequence[str], what: str = "input") -> None:
    """Fail, naming the column, when a column is absent or not numeric."""
    fields = {f.name: f.dataType for f in df.schema.fields}
    for c in columns:
        if c not in fields:
            raise ValueError(f"{what}: required column {c!r} is missing")
        if not isinstance(fields[c], NUMERIC_TYPES):
            raise TypeError(
                f"{what}: column {c!r} has type {fields[c].simpleString()}, "
                "a numeric type is required"
            )


def binary_search_index(x: Column, sorted_literals: Sequence[float], strict: bool) -> Column:
    """Number of literals below x (strict) or at or below x (not strict).

    Built as a balanced tree of CASE expressions over literal bounds, so it
    costs O(log n) comparisons per row and compiles into generated code.
    """
    values = list(sorted_literals)

    def build(lo: int, hi: int) -> Column:
        # Answer lies in [lo, hi]: the first index whose literal is not below x.
        if lo >= hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        v = F.lit(float(values[mid]))
        passes = (v < x) if strict else (v <= x)
        return F.when(passes, build(mid + 1, hi)).otherwise(build(lo, mid))

    return build(0, len(values))
