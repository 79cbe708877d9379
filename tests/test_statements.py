"""Test every query that can be expressed in SQL against its reference SQL in DuckDB."""

import re

import pyarrow as pa
import pytest

from licentia.catalog import QUERIES
from licentia.session import run_concurrently
from licentia.statements import load_statements
from tests.support import (
    assert_matches_reference_sql,
    assert_tables_equal,
    get_physical_plan,
)

STATEMENTS = load_statements()


@pytest.mark.parametrize("name", [name for name in QUERIES if name in STATEMENTS])
def test_query_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    def check_query(data_dir: str) -> None:
        result_df = QUERIES[name](spark, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result_df)
        )
        assert_matches_reference_sql(result_df, data_dir, name)

    run_concurrently(spark, check_query, [sample_dir, awkward_dir, empty_dir])


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "wrong",
    [
        {"id": [0]},
        {"id": [0, 1, 1]},
        {"id": [0, 2]},
        {"id": [0, None]},
        {"id": [0.0, 1.0]},
        {"key": [0, 1]},
    ],
)
def test_assert_tables_equal_detects_row_and_schema_mismatches(spark, wrong):
    assert_tables_equal(spark.range(2), pa.table({"id": [1, 0]}))
    with pytest.raises(AssertionError):
        assert_tables_equal(spark.range(2), pa.table(wrong))
