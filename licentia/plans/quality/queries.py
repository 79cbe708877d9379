"""Data-quality reports that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from licentia.model import LICENSES, OWNERS
from licentia.plans.quality import matching, profile, values, volumes
from licentia.plans.registry.cleaning import LICENSE_SPEC
from licentia.plans.registry.inputs import (
    read_licenses_with_duplicates,
    read_cleaned_licenses,
    read_cleaned_owners,
    read_raw_snapshots,
    read_owners_with_duplicates,
)
from licentia.sources.scratch import scratch_path
from licentia.sources.tables import read_table


def license_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the accepted and rejected license rows, and return the rejected rows with their reason."""
    raw = read_table(spark, data_dir, "license_export")
    _, rejected = values.quarantine_rejected_rows(
        raw, output or scratch_path(spark, "quarantine")
    )
    return rejected


def cast_loss_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that fail to parse in each typed license column."""
    return values.summarize_parse_failures(
        read_table(spark, data_dir, "license_export")
    )


def license_value_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each date or number that fails to parse, with a suggested repair."""
    return values.propose_repairs(read_table(spark, data_dir, "license_export"))


def license_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license ids that still have multiple rows after deduplication, and the columns that differ."""
    return values.find_id_conflicts(read_licenses_with_duplicates(spark, data_dir))


def value_rule_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find licenses with out-of-order dates, invalid coordinates or a blank account."""
    return values.count_rule_violations(
        read_licenses_with_duplicates(spark, data_dir).distinct()
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and maximum length for every cleaned and merged column."""
    return profile.profile_datasets(
        read_cleaned_licenses(spark, data_dir), read_cleaned_owners(spark, data_dir)
    )


def row_count_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile row counts from the raw exports to the merged dataset for each retained daily snapshot."""
    return volumes.reconcile_row_counts(*read_raw_snapshots(spark, data_dir))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and blank keys in the raw, cleaned and merged licenses of each retained daily snapshot."""
    return volumes.count_missing_keys(*read_raw_snapshots(spark, data_dir))


def daily_volume_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect missing days and exports whose row count changed by more than 10%."""
    licenses, owners = read_raw_snapshots(spark, data_dir)
    return volumes.detect_volume_changes({LICENSES: licenses, OWNERS: owners})


def daily_gap_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns whose missing-value rate changed sharply since the previous export despite a normal row count."""
    licenses, owners = read_raw_snapshots(spark, data_dir)
    return volumes.detect_missing_rate_changes({LICENSES: licenses, OWNERS: owners})


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each account has both licenses and owners, and its join fan-out in the merge."""
    return matching.compute_account_coverage(
        read_licenses_with_duplicates(spark, data_dir),
        read_cleaned_owners(spark, data_dir),
    )


def owners_without_license(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the owner rows dropped by the merge, with the reason for each."""
    typed_licenses = LICENSE_SPEC.typed(read_table(spark, data_dir, "license_export"))
    return matching.find_unmatched_owners(
        typed_licenses, read_cleaned_owners(spark, data_dir)
    )


def key_inference_damage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts whose licenses lose or gain owners when the owner join key is inferred as numeric."""
    return matching.find_key_inference_mismatches(
        read_licenses_with_duplicates(spark, data_dir),
        read_cleaned_owners(spark, data_dir),
    )


def recover_unmatched_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an owner account for each license that matched no owners in the merge."""
    return matching.propose_owner_accounts(
        read_licenses_with_duplicates(spark, data_dir),
        read_owners_with_duplicates(spark, data_dir),
    )


def legal_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find legal name mismatches between licenses and owners, which the merge hides."""
    return matching.find_name_conflicts(
        read_licenses_with_duplicates(spark, data_dir),
        read_owners_with_duplicates(spark, data_dir),
    )
