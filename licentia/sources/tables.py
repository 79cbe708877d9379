"""The registry's input tables: one Parquet file or folder per table, named ``<table>.parquet``."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from licentia.model import TABLE_SCHEMAS
from licentia.sources.filesystem import Location, join_path

FILES_PER_BATCH = 4096
# The typical size of a Parquet row group.
_ROW_GROUP_BYTES = 128 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` in ``data_dir``."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_table_stream(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read a table as a stream with its declared schema: existing files first, then new ones as they arrive."""
    reader = spark.readStream.schema(TABLE_SCHEMAS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    location = Location(spark, table_path(data_dir, name))
    # The streaming file source accepts a single file only as a glob pattern.
    return reader.parquet(
        location.path if location.is_folder() else table_path(data_dir, f"{{{name}}}")
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan of few files across all cores before expensive parsing. Other scans are unchanged.

    Spark splits files only at row group boundaries, and a small file has a single row group.
    """
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        len(files) * 2 < cores
        and sum(Location(spark, unquote(file)).size() for file in files)
        < _ROW_GROUP_BYTES
    )
    return df.repartition(cores) if is_small else df
