"""Every query with equivalent SQL returns the same rows as DuckDB, on a
regular scale and on the small table full of nulls, repeats and ties."""

from __future__ import annotations

import pytest

from tests.cases import SQL_CASES
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_matches_sql_sf001(spark, sf01, name):
    query, sql = SQL_CASES[name]
    assert_same_rows(query(spark, sf01), sf01, sql)


@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_matches_sql_odd(spark, odd_dir, name):
    query, sql = SQL_CASES[name]
    assert_same_rows(query(spark, odd_dir), odd_dir, sql)
