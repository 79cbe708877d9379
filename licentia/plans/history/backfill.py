"""Backfill the merged dataset for all retained export dates into one date-partitioned table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from licentia.errors import NullKeys
from licentia.functions.columns import all_not_null
from licentia.model import EXPORT_DATE, LICENSE_KEYS, MERGED_SCHEMA
from licentia.operators.snapshots import export_dates, filter_export_dates
from licentia.plans.registry.cleaning import merge_exports
from licentia.sources.filesystem import join_path
from licentia.sources.parquet import write_dataset


class DailyMergedTable:
    """Date-partitioned table at ``path``, built by merging each day's raw license and owner snapshots."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def backfill(self, raw_licenses: DataFrame, raw_owners: DataFrame) -> None:
        """Overwrite the whole table, processing all dates in one job."""
        writer = merge_exports(raw_licenses, raw_owners, [EXPORT_DATE]).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(
            self._path, mode="overwrite", partitionBy=EXPORT_DATE, compression="snappy"
        )
        _validate_keys(self.read())

    def redo(self, day: date, raw_licenses: DataFrame, raw_owners: DataFrame) -> None:
        """Overwrite one partition, reading only that day's exports. It is emptied if no licenses remain."""
        exports = (
            filter_export_dates(snapshots, [day]).drop(EXPORT_DATE)
            for snapshots in (raw_licenses, raw_owners)
        )
        partition_df = write_dataset(
            merge_exports(*exports),
            join_path(self._path, f"{EXPORT_DATE}={day.isoformat()}"),
        )
        _validate_keys(partition_df.withColumn(EXPORT_DATE, lit(day)))

    def read(self) -> DataFrame:
        """Read the table using the declared schema, with ``export_date`` first."""
        schema = StructType.fromDDL(f"{EXPORT_DATE} date, {MERGED_SCHEMA}")
        return self._spark.read.schema(schema).parquet(self._path).to(schema)


def _validate_keys(df: DataFrame) -> None:
    null_key_dates = export_dates(df.filter(~all_not_null(LICENSE_KEYS)))
    if null_key_dates:
        raise NullKeys(
            f"the merged dataset has null keys on {', '.join(map(str, null_key_dates))}"
        )
