"""Report entry points that read from a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from licentia.plans.registry.inputs import (
    read_licenses_with_duplicates,
    read_owners_with_duplicates,
)
from licentia.plans.reports import businesses, issuance, places, sketches, terms
from licentia.sources.parquet import write_dataset
from licentia.sources.scratch import materialize, scratch_path
from licentia.sources.tables import read_table


def issuance_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count issued licenses, and those with known owners, by year, license type and ward, with subtotals."""
    return issuance.compute_issuance_totals(
        read_licenses_with_duplicates(spark, data_dir),
        read_owners_with_duplicates(spark, data_dir),
    )


def processing_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the days from application to issuance by license type and application type."""
    return issuance.summarize_wait_times(read_licenses_with_duplicates(spark, data_dir))


def approx_stage_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate wait time percentiles for each application stage by issue year."""
    return issuance.estimate_stage_quantiles(
        read_licenses_with_duplicates(spark, data_dir)
    )


def licenses_in_term_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the licenses and businesses in term at the start of each month, by license type."""
    return terms.count_in_term_by_month(read_licenses_with_duplicates(spark, data_dir))


def coverage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each license's terms into continuous coverage periods and report the gaps between them."""
    return terms.compute_coverage_periods(
        read_licenses_with_duplicates(spark, data_dir)
    )


def expiring_license_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unrenewed licenses that expire within 90 days, with their owner contacts."""
    return terms.build_renewal_reminders(
        read_licenses_with_duplicates(spark, data_dir),
        read_owners_with_duplicates(spark, data_dir),
    )


def business_survival_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly survival rates for cohorts of businesses first licensed in the same year."""
    return terms.compute_cohort_survival(read_licenses_with_duplicates(spark, data_dir))


def nearest_competitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each licensed site's distance to the nearest other business of its type within 500 metres."""
    return places.compute_competitor_distances(
        read_licenses_with_duplicates(spark, data_dir)
    )


def business_directory(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return one master record per business, with its canonical names and address."""
    records = businesses.build_directory(
        read_licenses_with_duplicates(spark, data_dir),
        read_owners_with_duplicates(spark, data_dir),
    )
    return write_dataset(records, output or scratch_path(spark, "directory"))


def premises_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tenancy history of each address, with the vacancy duration between businesses."""
    return businesses.build_tenancy_history(
        read_licenses_with_duplicates(spark, data_dir)
    )


def ward_activity_mix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one row per license and business activity, and return the activity concentration by ward."""
    activities = materialize(
        businesses.explode_activities(read_licenses_with_duplicates(spark, data_dir)),
        "activities",
    )
    write_dataset(
        activities.drop("ward").distinct(),
        output or scratch_path(spark, "license-activities"),
    )
    return businesses.compute_activity_mix(activities)


def approx_daily_distinct(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store sketches for each new export and return approximate daily and cumulative distinct counts."""
    counter = sketches.DistinctCounter(
        spark, output or scratch_path(spark, "daily-sketches")
    )
    counter.add(read_table(spark, data_dir, "license_snapshots"))
    return counter.estimates()


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent accounts, names, addresses, license types and wards in the raw license export."""
    return sketches.find_frequent_values(read_table(spark, data_dir, "license_export"))
