"""Every job that has reference SQL gives the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from epicurve.plans import jobs
from epicurve.plans.sql import oracle_queries
from epicurve.streaming import feed
from tests.compare import assert_same_rows, duckdb_over, run_sql

ORACLES = oracle_queries()

# Jobs whose result the SQL states; the streaming jobs must end equal to it too.
JOBS = {
    name: getattr(jobs, name, None) or getattr(feed, name, None)
    for name in ORACLES
}
@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql(spark, small_dir, name):
    fn = JOBS[name]
    assert fn is not None, f"no job named {name}"
    con = duckdb_over(small_dir)
    expected = run_sql(con, ORACLES[name])
    assert_same_rows(fn(spark, small_dir), expected)


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_job_matches_sql_on_odd_rows(spark, data_root, name):
    """The same comparison on a copy of the tables with nulls, repeats and repeated keys."""
    import os

    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-rows copy of the tables")
    con = duckdb_over(odd)
    assert_same_rows(JOBS[name](spark, odd), run_sql(con, ORACLES[name]))
