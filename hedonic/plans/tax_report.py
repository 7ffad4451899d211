"""County tax-rate report: the tax study as one Spark plan.

Two pruned scans, the cohort join, a safe division, then per county the
count, mean, sample spread, exact interpolated quartiles, extremes and the
most frequent rate. The study ran one query per county; here the county is a
grouping key, so one plan serves them all.

Run as a program to write the report table::

    python -m hedonic.plans.tax_report --parcels P --sales S --output OUT
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hedonic.functions.joins import null_safe_join
from hedonic.sources.sinks import write_version
from hedonic.operators.profile import describe, mode
from hedonic.operators.quantiles import DEFAULT_ACCURACY

REPORT_COLUMNS = ["count", "mean", "std", "min", "q25", "median", "q75", "max"]


def county_tax_report(
    rates: DataFrame,
    by: Sequence[str] = ("fips",),
    value: str = "tax_rate",
    exact: bool = True,
    with_mode: bool = True,
    accuracy: int = DEFAULT_ACCURACY,
) -> DataFrame:
    """Distribution of ``value`` per group of ``by`` (NULL keys left out).

    A group with no non-null value has count 0 and NULL statistics.
    ``exact=False`` reads quartiles from a sketch and is meant for inputs too
    large to rank; the mode is always exact.
    """
    by = list(by)
    keep = F.lit(True)
    for b in by:
        keep = keep & F.col(b).isNotNull()
    keyed = rates.where(keep)
    summary = describe(keyed, [value], by=by, exact=exact, accuracy=accuracy).drop("column_name")
    if not with_mode:
        return summary.select(*by, *REPORT_COLUMNS)
    modes = mode(keyed, value, by=by).select(*by, "mode")
    return null_safe_join(summary, modes, by, "left").select(*by, *REPORT_COLUMNS, "mode")


def write_report(report: DataFrame, path: str) -> str:
    """Write the report as a new complete version of the table at ``path``.

    Readers (:func:`hedonic.sources.sinks.read_current`) see the newest
    version, so a rerun replaces the report whole; nothing is deleted. The
    report has one row per county, so it is written as one file.
    """
    return write_version(report, path, partitions=1)


def main(argv: list[str] | None = None) -> None:
    from hedonic.plans.cohort import county_tax_rates
    from hedonic.session import build_session, materialize
    from hedonic.sources.tables import read_parcel_transactions, read_parcels

    ap = argparse.ArgumentParser(description="Write the county tax-rate report.")
    ap.add_argument("--parcels", required=True, help="Parquet path of the parcel roll")
    ap.add_argument("--sales", required=True, help="Parquet path of the sale feed")
    ap.add_argument("--output", required=True, help="Folder of the report table; each run adds a new version")
    ap.add_argument("--approximate", action="store_true", help="sketch quartiles, no mode")
    args = ap.parse_args(argv)

    spark = build_session("county-tax-report")
    # the report reads the rates several times: cut the join's lineage once
    rates = materialize(
        county_tax_rates(read_parcels(spark, args.parcels), read_parcel_transactions(spark, args.sales))
    )
    report = county_tax_report(rates, exact=not args.approximate, with_mode=not args.approximate)
    write_report(report, args.output)


if __name__ == "__main__":
    main()
