"""Every job with reference SQL returns exactly the rows DuckDB computes from it."""

import pytest
from helpers import duck_bag, spark_bag

from statewright.plans.catalog import JOBS
from statewright.plans.oracle import ORACLE_SQL

NAMES = sorted(set(JOBS) & set(ORACLE_SQL))


def test_every_reference_query_has_a_job():
    assert set(ORACLE_SQL) <= set(JOBS)


@pytest.mark.parametrize("name", NAMES)
def test_small_tables(spark, data_dir, name):
    tables = f"{data_dir}/sf0.001"
    assert spark_bag(JOBS[name](spark, tables)) == duck_bag(ORACLE_SQL[name], tables)
