"""Readers for CSV exports. A path can be a file, a glob, or a directory of files with the same header."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from licentia.operators.inference import with_inferred_types
from licentia.sources.filesystem import Location

FINISHED_SUFFIX = ".csv"

# Quoted fields may contain newlines and doubled quotes; a record with the wrong field count fails the read.
# Without the last option, a NUL character inside quotes would be treated as an escape and dropped.
_STRICT_OPTIONS = {
    "mode": "FAILFAST",
    "multiLine": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
}


def read_inferred(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read one record per line, padding short records and truncating long ones, and infer the column types.

    Types come from :mod:`licentia.operators.inference`, because Spark's inference treats ``12d`` as a number.
    Inference needs an extra pass over the data and can alter keys: ``007`` becomes 7, and one padded number
    gives the whole column a fractional type. Pass a ``schema`` to avoid both.
    """
    df = _create_reader(spark, path).csv(path, schema=schema)
    return with_inferred_types(df) if schema is None else df


def read_permissive(spark: SparkSession, path: str) -> DataFrame:
    """Read like :func:`read_inferred`, but keep every column as a string."""
    return _create_reader(spark, path).csv(path)


def read_strict(spark: SparkSession, path: str) -> DataFrame:
    """Read every column as a string, failing on the first action that encounters a malformed record.

    Multiline CSV files aren't splittable, so each file is read by a single task.
    """
    return _create_reader(spark, path).options(**_STRICT_OPTIONS).csv(path)


def _create_reader(spark: SparkSession, path: str) -> DataFrameReader:
    """Create a reader that skips incomplete downloads in a directory and fails on mismatched headers."""
    reader = spark.read.options(header=True, enforceSchema=False)
    location = Location(spark, path)
    if location.exists() and location.is_folder():
        return reader.option("pathGlobFilter", f"*{FINISHED_SUFFIX}")
    return reader
