"""Every query with reference SQL returns exactly what the SQL returns, on
the small sample and on the table copy with NULLs, copies and repeated keys."""

import pytest
from compare import duck_rows, duckdb_over, same_rows, spark_rows

from eventmart.operators.reference import available, reference_sql
from eventmart.plans import jobs

MARTS = ["flatten_events", "bounced_sessions"]


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, name):
    con = duckdb_over(odd_dir)
    same_rows(spark_rows(getattr(jobs, name)(spark, odd_dir)), duck_rows(con, reference_sql(name)))


@pytest.mark.parametrize("name", MARTS)
def test_matches_reference_sql_on_sample(spark, small_dir, name):
    con = duckdb_over(small_dir)
    same_rows(spark_rows(getattr(jobs, name)(spark, small_dir)), duck_rows(con, reference_sql(name)))
