"""Parsing of CSV files archived as table rows, with their text in a ``content`` column.

Each file is parsed against its own header and validated within a single row, so scanning needs no shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    explode_outer,
    get,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from licentia.functions.columns import normalized_name, evaluate_once
from licentia.functions.csv_text import Dialect
from licentia.sources.csv_files import FINISHED_SUFFIX


def is_finished() -> Column:
    """Return a predicate matching files whose suffix indicates a completed download."""
    return col("file_name").endswith(FINISHED_SUFFIX)


def split_files(files: DataFrame, dialect: Dialect) -> DataFrame:
    """Parse ``content`` into three columns that replace it, keeping one row per file.

    ``names`` is the normalized header, ``records`` holds the text of each data record, and
    ``malformed`` is true if any record has more or fewer fields than the header.
    """
    header = coalesce(dialect.values(get("lines", 0)), array().cast("array<string>"))
    return (
        files.withColumn("lines", evaluate_once(dialect.records(col("content"))))
        .withColumn("names", evaluate_once(transform(header, normalized_name)))
        .withColumn("records", F.slice("lines", 2, size("lines")))
        .withColumn("malformed", dialect.is_ragged(col("lines")))
        .drop("content", "lines")
    )


def select_records(
    parsed_files: DataFrame,
    dialect: Dialect,
    columns: Sequence[str],
    keep: Sequence[str] = (),
    outer: bool = False,
) -> DataFrame:
    """Explode :func:`split_files` output into one row per record: the file's ``keep`` columns, then ``columns``.

    Duplicate header names resolve to the first occurrence. Fields that are empty or missing from the
    file or record are null. With ``outer``, a file without records produces one row of nulls.
    """
    positions = transform(
        lit(list(columns)), lambda name: (array_position("names", name) - 1).cast("int")
    )
    explode = explode_outer if outer else F.explode
    records = (
        parsed_files.select(*keep, positions.alias("positions"), "records")
        .withColumn("record", explode("records"))
        .withColumn("values", evaluate_once(dialect.values(col("record"))))
        .select(
            *keep, evaluate_once(transform("positions", _field_value)).alias("wanted")
        )
    )
    return records.select(
        *keep, *(get("wanted", index).alias(name) for index, name in enumerate(columns))
    )


def select_cells(
    parsed_files: DataFrame, dialect: Dialect, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each file into one row per record and column, as ``column_name`` and ``value``.

    Each column also gets one null value per file, so the columns of files without records still appear.
    """
    return (
        parsed_files.select(
            *keep, "names", F.explode(array_append("records", "")).alias("record")
        )
        .withColumn("values", evaluate_once(dialect.values(col("record"))))
        .select("*", posexplode("names").alias("position", "column_name"))
        .filter(array_position("names", col("column_name")) == col("position") + 1)
        .select(*keep, "column_name", _field_value(col("position")).alias("value"))
    )


def _field_value(position: Column) -> Column:
    text = get("values", position)
    return when(text != "", text)
