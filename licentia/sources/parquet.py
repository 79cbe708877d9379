"""Read and write Parquet datasets."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from licentia.errors import MissingDataset, NotAFolder, UnreadableDataset
from licentia.sources.filesystem import Location

SPARK_FAILURES = (PySparkException, Py4JJavaError)
# Scans split files only at row group boundaries, so small row groups let many tasks read one file in parallel.
ROW_GROUP_BYTES = 16 << 20


def write_dataset(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the dataset at ``path`` with unpartitioned Snappy Parquet and return a scan of it.

    Missing parent folders are created. Downstream steps that use the returned scan don't recompute
    ``rows``.
    """
    rows.write.option("parquet.block.size", ROW_GROUP_BYTES).parquet(
        path, mode="overwrite", compression="snappy"
    )
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def open_dataset(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read a Parquet folder. Each failure mode raises a distinct error that names the dataset."""
    location = Location(spark, path)
    if not location.exists():
        raise MissingDataset(f"{name}: nothing is stored at {path}")
    if not location.is_folder():
        raise NotAFolder(f"{name}: {path} is a plain file, not a folder")
    try:
        return spark.read.parquet(path)
    except SPARK_FAILURES as error:
        raise UnreadableDataset(f"{name}: {path} holds no readable Parquet") from error
