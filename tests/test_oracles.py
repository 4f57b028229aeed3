"""Jobs against independent DuckDB queries over the same tables."""

import pytest

import support as S
from oracle_cases import CASES, RELATIONS
from tallyboard.plans import jobs


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_duckdb_sql(spark, name, folder):
    tables = S.data_dir(folder)
    final, relations = CASES[name]
    expected = S.duck_rows(tables, S.composed_sql(final, relations, RELATIONS))
    S.assert_same_rows(getattr(jobs, name)(spark, tables), expected)
