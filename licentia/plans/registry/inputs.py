"""Readers for the full exports in a data directory, at each stage of cleaning."""

from pyspark.sql import DataFrame, SparkSession

from licentia.plans.registry.cleaning import LICENSE_SPEC, OWNER_SPEC
from licentia.sources.tables import read_table


def read_cleaned_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed, deduplicated license rows where both keys are non-null."""
    return LICENSE_SPEC.cleaned(read_table(spark, data_dir, "license_export"))


def read_licenses_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`read_cleaned_licenses`, but without deduplication. Much cheaper when duplicates don't matter."""
    return LICENSE_SPEC.accepted(read_table(spark, data_dir, "license_export"))


def read_cleaned_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the normalized, deduplicated owner rows."""
    return OWNER_SPEC.cleaned(read_table(spark, data_dir, "owner_export"))


def read_owners_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`read_cleaned_owners`, but without deduplication."""
    return OWNER_SPEC.tidied(read_table(spark, data_dir, "owner_export"))


def read_raw_snapshots(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read the raw daily license and owner snapshots."""
    return read_table(spark, data_dir, "license_snapshots"), read_table(
        spark, data_dir, "owner_snapshots"
    )
