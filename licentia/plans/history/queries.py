"""Change detection and history queries over the daily exports and update feed in an input directory."""

from pyspark.sql import DataFrame, SparkSession

from licentia.operators.sequences import time_slices
from licentia.operators.snapshots import export_dates, filter_export_dates
from licentia.plans.history import changes
from licentia.plans.history.backfill import DailyMergedTable
from licentia.plans.history.daily_tables import LicenseHistory, MergedTable
from licentia.plans.history.updates import LicenseTable
from licentia.plans.registry.inputs import read_cleaned_licenses, read_raw_snapshots
from licentia.sources.scratch import scratch_path
from licentia.sources.tables import read_table

_FEED_COLUMNS = (
    "account_number",
    "license_id",
    "legal_name",
    "doing_business_as_name",
    "ward",
    "license_status",
    "legal_entity_owner",
    "title",
    "full_name",
)


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses added, removed or changed between consecutive full exports."""
    return changes.license_changes(read_table(spark, data_dir, "license_snapshots"))


def ownership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the owners added to or removed from each business between consecutive owner exports."""
    return changes.owner_changes(read_table(spark, data_dir, "owner_snapshots"))


def owners_at_status_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's owners as of the date its license status changed."""
    return changes.owners_as_of_status_change(*read_raw_snapshots(spark, data_dir))


def license_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the history table from earlier exports, load the latest incrementally, and return the table."""
    snapshots = read_table(spark, data_dir, "license_snapshots")
    history = LicenseHistory(spark, output or scratch_path(spark, "license-history"))
    history.load(filter_export_dates(snapshots, export_dates(snapshots)[:-1]))
    history.load(snapshots)
    return history.read()


def incremental_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply each day's changes to the merged table, and return its daily change feed."""
    table = MergedTable(spark, output or scratch_path(spark, "merged-table"))
    table.apply(*read_raw_snapshots(spark, data_dir))
    return table.deltas(_FEED_COLUMNS)


def license_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Load the cleaned export, upsert the update feed in publication order, and return the resulting table."""
    table = LicenseTable(spark, output or scratch_path(spark, "license-table"))
    table.start_from(read_cleaned_licenses(spark, data_dir))
    updates = read_table(spark, data_dir, "license_updates")
    for batch_filter in time_slices(updates, "published_at", batches):
        table.apply(updates.filter(batch_filter))
    return table.read()


def snapshot_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill the merged dataset for all retained dates, reprocess only the latest, and return the table."""
    licenses, owners = read_raw_snapshots(spark, data_dir)
    table = DailyMergedTable(spark, output or scratch_path(spark, "merged-by-day"))
    table.backfill(licenses, owners)
    for day in export_dates(licenses)[-1:]:
        table.redo(day, licenses, owners)
    return table.read()
