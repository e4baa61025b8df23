"""Every job with reference SQL gives the same rows as DuckDB on the small and the odd exports."""

import os

import pytest

from oracle_compare import compare
from rentalmart.plans.oracle import oracle_queries

QUERIES = oracle_queries()


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_job_matches_reference_sql(spark, data_dir, which, name):
    spark_cols, duck_cols, spark_rows, duck_rows = compare(spark, os.path.join(data_dir, which), name, QUERIES[name])
    assert spark_cols == duck_cols
    assert spark_rows == duck_rows
