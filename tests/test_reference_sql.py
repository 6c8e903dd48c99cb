"""Each deterministic job equals its independent SQL statement, run by DuckDB."""

import pytest

from tillsight.plans.catalog import JOBS, REFERENCE_SQL

from compare import assert_same_rows

# Averages that are equal in exact arithmetic can differ in the last bit between
# two engines' summation orders, which turns a tie into two ranks; rank
# correlations therefore agree to about 1e-5 rather than to rounding error.
TOLERANCE = {"spearman_matrix": 1e-5}


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_sql(spark, sf001, name):
    df = JOBS[name](spark, sf001)
    tol = TOLERANCE.get(name, 1e-7)
    assert_same_rows(df, sf001, REFERENCE_SQL[name], rel=tol, abs_=tol)
