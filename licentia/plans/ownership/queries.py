"""Ownership reports that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from licentia.plans.ownership import holdings, identity, names, networks
from licentia.plans.registry.inputs import (
    read_licenses_with_duplicates,
    read_cleaned_owners,
    read_owners_with_duplicates,
)
from licentia.sources.parquet import write_dataset
from licentia.sources.scratch import scratch_path


def license_owner_lists(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return one row per license, with owners collected into lists so counts aren't inflated."""
    owner_lists = holdings.aggregate_license_owners(
        read_licenses_with_duplicates(spark, data_dir),
        read_cleaned_owners(spark, data_dir),
    )
    return write_dataset(
        owner_lists, output or scratch_path(spark, "license-owner-lists")
    )


def owner_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each person's businesses and licenses across the registry."""
    return holdings.build_owner_portfolios(
        read_licenses_with_duplicates(spark, data_dir),
        read_owners_with_duplicates(spark, data_dir),
    )


def top_owners_by_ward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten people who hold the most licenses in each ward."""
    return holdings.rank_owners_by_ward(
        read_licenses_with_duplicates(spark, data_dir),
        read_owners_with_duplicates(spark, data_dir),
    )


def reopened_after_revocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find people who were issued a first license under another account within a year of a revocation."""
    return holdings.find_reopenings(
        read_licenses_with_duplicates(spark, data_dir),
        read_owners_with_duplicates(spark, data_dir),
    )


def ownership_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group businesses that are connected, directly or transitively, by shared owners."""
    return networks.group_connected_accounts(
        read_licenses_with_duplicates(spark, data_dir),
        read_owners_with_duplicates(spark, data_dir),
    )


def holding_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find every direct and indirect holding company of each business."""
    return networks.find_transitive_holders(
        read_owners_with_duplicates(spark, data_dir)
    )


def owner_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of owner names that are one edit apart."""
    return names.find_person_name_variants(read_owners_with_duplicates(spark, data_dir))


def similar_business_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find near-duplicate legal names that may refer to the same business."""
    return names.find_business_name_variants(
        read_licenses_with_duplicates(spark, data_dir),
        read_owners_with_duplicates(spark, data_dir),
    )


def owner_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each person one id across accounts, distinguishing different people with the same name."""
    return identity.resolve_people(
        read_owners_with_duplicates(spark, data_dir),
        read_licenses_with_duplicates(spark, data_dir),
    )
