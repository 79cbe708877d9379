"""Build the cleaned and merged datasets from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from licentia.model import CLEAN_LICENSES, CLEAN_OWNERS, EXPORT_DATE
from licentia.operators import joins
from licentia.operators.snapshots import export_dates, filter_export_dates
from licentia.plans.registry.cleaning import LICENSE_SPEC, merge_exports
from licentia.plans.registry.inputs import read_cleaned_licenses, read_cleaned_owners
from licentia.sources.parquet import write_dataset
from licentia.sources.scratch import scratch_path
from licentia.sources.tables import read_table


def clean_licenses(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the typed, deduplicated licenses, overwriting existing output."""
    return write_dataset(
        read_cleaned_licenses(spark, data_dir),
        output or scratch_path(spark, CLEAN_LICENSES),
    )


def clean_owners(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the deduplicated owners with normalized names, overwriting existing output."""
    return write_dataset(
        read_cleaned_owners(spark, data_dir),
        output or scratch_path(spark, CLEAN_OWNERS),
    )


def merge_license_owners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each license to its business owners, comparing account numbers as strings."""
    licenses, owners = (
        read_table(spark, data_dir, name) for name in ("license_export", "owner_export")
    )
    return merge_exports(licenses, owners)


def coalescing_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill nulls in the latest license export from the previous one, and count the filled columns per row."""
    snapshots = read_table(spark, data_dir, "license_snapshots")
    dates = export_dates(snapshots)
    latest, previous = (
        LICENSE_SPEC.accepted(
            filter_export_dates(snapshots, date_slice).drop(EXPORT_DATE)
        )
        for date_slice in (dates[-1:], dates[-2:-1])
    )
    return joins.coalescing_merge(
        latest,
        previous,
        ["license_id"],
        distinct=True,
        count_filled_as="filled_columns",
    )
