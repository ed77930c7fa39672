"""Each deterministic job equals its DuckDB reference statement over the same tables."""

import duckdb
import pytest

from regionrisk.plans import jobs, reference_sql
from tests.frames import assert_same_rows

TABLES = ["conflict_rows", "workbook_files", "signal_rows", "country_renames", "work_done", "media_responses"]


@pytest.fixture(scope="module")
def con(sf01):
    c = duckdb.connect()
    for t in TABLES:
        c.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf01}/{t}.parquet')")
    return c


@pytest.mark.parametrize("name", sorted(reference_sql.BY_QUERY))
def test_job_matches_reference(spark, sf01, con, name):
    got = getattr(jobs, name)(spark, sf01).toPandas()
    want = con.execute(reference_sql.BY_QUERY[name]).df()
    assert_same_rows(got, want)
