"""Detect changes between daily exports. Inputs are raw snapshots with an ``export_date`` column."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, date_sub, least, upper, when

from licentia.model import ACCOUNT, EXPORT_DATE
from licentia.operators.cleaning import hash_other_columns
from licentia.operators.joins import left_join, skew_join
from licentia.operators.snapshots import (
    export_dates,
    latest_on_or_before,
    running_counts,
    to_change_events,
    build_versions,
)
from licentia.plans.registry.cleaning import LICENSE_SPEC, OWNER_SPEC


def license_changes(raw_licenses: DataFrame) -> DataFrame:
    """Return the licenses whose cleaned rows were 'added', 'removed' or 'changed' since the previous export."""
    days = export_dates(raw_licenses)
    hashed_licenses = hash_other_columns(
        LICENSE_SPEC.accepted(raw_licenses), [EXPORT_DATE, "license_id"]
    )
    counts = running_counts(
        to_change_events(build_versions(hashed_licenses, days)), ["license_id"]
    )
    previous_date = latest_on_or_before(days, date_sub(EXPORT_DATE, 1))
    change_type = (
        when(col("rows_before") == 0, "added")
        .when(col("rows_after") == 0, "removed")
        .otherwise("changed")
    )
    return counts.select(
        EXPORT_DATE,
        "license_id",
        previous_date.alias("previous_date"),
        change_type.alias("change"),
        "rows_before",
        "rows_after",
    ).filter(col("previous_date").isNotNull())


def owner_changes(raw_owners: DataFrame) -> DataFrame:
    """Return the individuals and companies that 'joined' or 'left' an account since the previous export.

    Only accounts with owners on both dates are included, so a truncated export isn't reported as mass removals.
    """
    owner = when(col("full_name") != "", col("full_name")).otherwise(
        upper("legal_entity_owner")
    )
    account_owners = (
        OWNER_SPEC.tidied(raw_owners)
        .select(EXPORT_DATE, ACCOUNT, owner.alias("owner"))
        .filter((col(ACCOUNT) != "") & (col("owner") != ""))
    )
    events = to_change_events(build_versions(account_owners, export_dates(raw_owners)))
    owner_counts = running_counts(events, [ACCOUNT]).filter(
        least("rows_before", "rows_after") > 0
    )
    return skew_join(events, owner_counts, [EXPORT_DATE, ACCOUNT]).select(
        EXPORT_DATE,
        ACCOUNT,
        "owner",
        when(col("delta") > 0, "joined").otherwise("left").alias("change"),
        col("rows_before").alias("owners_before"),
        col("rows_after").alias("owners_after"),
    )


def owners_as_of_status_change(
    raw_licenses: DataFrame, raw_owners: DataFrame
) -> DataFrame:
    """Join each status change to the account's individual owners in the latest owner export on or before its date."""
    event_cols = ["license_id", ACCOUNT, "license_status", "license_status_change_date"]
    as_of_date = latest_on_or_before(
        export_dates(raw_owners), col("license_status_change_date")
    )
    events = LICENSE_SPEC.accepted(raw_licenses).select(*event_cols).dropna()
    individual_owners = (
        OWNER_SPEC.tidied(raw_owners)
        .filter(col("full_name") != "")
        .select(col(EXPORT_DATE).alias("owner_export_date"), ACCOUNT, "full_name")
    )
    dated_events = events.withColumn("owner_export_date", as_of_date).dropna()
    return left_join(
        dated_events, individual_owners, ["owner_export_date", ACCOUNT], distinct=True
    ).select(*dated_events.columns, "full_name")
