"""Every job that SQL can state is checked against that SQL run by DuckDB.

The SQL reads the same Parquet tables, registered as views; results are
compared as multisets (as ordered lists where the job promises an order).
"""

from __future__ import annotations

import duckdb
import pytest

from hedonic.plans import jobs
from hedonic.plans.sql import reference_queries
from tests.compare import assert_same_rows

STATEMENTS = reference_queries()
ORDERED = {"room_count_frequencies"}
TABLES = ("parcels", "parcel_transactions", "land_use_types")


def duckdb_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rows = con.execute(sql).fetchall()
    con.close()
    return rows


@pytest.mark.parametrize("folder_name", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_sql(spark, request, folder_name, name):
    folder = request.getfixturevalue(folder_name)
    df = getattr(jobs, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    want = duckdb_rows(folder, STATEMENTS[name])
    assert_same_rows(got, want, ordered=name in ORDERED)
