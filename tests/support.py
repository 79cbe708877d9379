"""Helpers for building small tables and comparing results."""

import io
import itertools
import math
import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from licentia.model import TABLE_SCHEMAS
from licentia.session import create_report_df, start_session
from licentia.sources.filesystem import Location
from licentia.statements import load_statements


def create_local_session() -> SparkSession:
    spark_conf = {
        "spark.master": "local[*]",
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "8g",
        # The tests run thousands of tiny plans, for which the optimizing JIT compiler costs more than it saves.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = start_session("licentia-tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


def sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def table(
    spark: SparkSession, table_name: str, records: Iterable[Mapping]
) -> DataFrame:
    """Create a DataFrame from dicts using the named table's schema. Omitted columns are null."""
    return spark.createDataFrame(
        _to_arrow_table(table_name, records), TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir: Path, **records_by_table: Iterable[Mapping]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Unspecified tables are written empty."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            _to_arrow_table(table_name, records_by_table.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def create_df(spark: SparkSession, schema: str, *rows: Sequence) -> DataFrame:
    """Create a DataFrame from a DDL schema and rows."""
    return create_report_df(spark, rows, schema)


def apply_column_function(
    spark: SparkSession,
    function: Callable[[Column], Column],
    texts: Iterable[str | None],
) -> list:
    """Apply a column function to each string and return the results in input order."""
    df = create_df(spark, "position int, text string", *enumerate(texts))
    return [
        result
        for _, result in sorted(df.select("position", function(col("text"))).collect())
    ]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect all or selected columns as a multiset of tuples. NaN becomes a string so it compares equal to itself."""
    return Counter(
        map(
            _to_hashable, (df.select(*columns) if columns else df).toArrow().to_pylist()
        )
    )


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table_name)
        return pa.table(connection.sql(statement).arrow())


def get_reference_rows(data_dir: str, query_name: str) -> list[dict]:
    """Run the named reference SQL query on the tables in ``data_dir`` and return its rows."""
    return run_sql(data_dir, load_statements()[query_name]).to_pylist()


def assert_tables_equal(actual_df: DataFrame, expected_table: pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order and small floating-point differences."""
    actual_table = actual_df.toArrow()
    assert actual_table.column_names == expected_table.column_names
    assert actual_table.schema.types == expected_table.schema.types
    actual_rows, expected_rows = (
        Counter(map(_to_hashable, arrow_table.to_pylist()))
        for arrow_table in (actual_table, expected_table)
    )
    extra_rows, missing_rows = (
        sorted(diff.elements(), key=_row_sort_key)
        for diff in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert len(extra_rows) == len(
        missing_rows
    ), f"surplus rows {extra_rows[:3]}, lacking rows {missing_rows[:3]}"
    for row, expected_row in zip(extra_rows, missing_rows, strict=True):
        assert all(map(_close, row, expected_row)), f"{row} should be {expected_row}"


def assert_matches_reference_sql(
    actual_df: DataFrame, data_dir: str, query_name: str
) -> None:
    """Compare a DataFrame with the named reference SQL query's result using :func:`assert_tables_equal`."""
    assert_tables_equal(actual_df, run_sql(data_dir, load_statements()[query_name]))


@contextmanager
def stops_before_commit(after: int = 0) -> Iterator[None]:
    """Allow ``after`` batches to commit, then fail the next one between its write and its commit."""
    commit_counter = itertools.count()
    original_touch = Location.touch

    def touch_or_raise(marker: Location) -> None:
        if next(commit_counter) >= after:
            raise InterruptedError("stopped before the commit")
        original_touch(marker)

    with patch.object(Location, "touch", touch_or_raise):
        yield


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the previous values on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_arrow_table(table_name: str, records: Iterable[Mapping]) -> pa.Table:
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    records = list(records)
    assert all(set(record) <= set(schema.names) for record in records)
    return pa.Table.from_pylist(records, schema)


def _to_hashable(value):
    if isinstance(value, dict | list):
        return tuple(
            map(_to_hashable, value.values() if isinstance(value, dict) else value)
        )
    return "NaN" if isinstance(value, float) and math.isnan(value) else value


def _row_sort_key(row: tuple) -> str:
    return repr(
        [f"{value:.5f}" if isinstance(value, float) else value for value in row]
    ) + repr(row)


def _close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-12, abs_tol=1e-8)
    return found == wanted
