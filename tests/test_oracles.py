"""Every job with reference SQL returns what the SQL returns, at sf0.01."""

import pytest

from compare import diff, duck, rows_of
from conftest import data_dir
from tillstock import jobs
from tillstock.oracles import oracle_queries

ORACLES = oracle_queries()


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_reference_sql(spark, name):
    staging = data_dir("sf0.01")
    spark_cols, spark_rows = rows_of(getattr(jobs, name)(spark, staging))
    duck_cols, duck_rows = duck(staging, ORACLES[name])
    problem = diff(spark_cols, spark_rows, duck_cols, duck_rows)
    assert not problem, problem
    assert spark_rows, f"{name} returned no rows"
