"""Every job that has a DuckDB statement agrees with it on the test tables and the odd-rows copy."""

import os

import pytest

from spacetally.plans.oracles import ORACLES
from tests.oracle_compare import compare

os.environ.setdefault("TZ", "UTC")


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb(spark, sf001, name):
    compare(spark, sf001, name, ORACLES[name])


@pytest.mark.parametrize("name", sorted(ORACLES))
def test_matches_duckdb_on_odd_rows(spark, odd, name):
    compare(spark, odd, name, ORACLES[name])
