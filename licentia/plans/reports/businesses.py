"""Reports on business master records, premises and activities. Duplicate input rows do not affect results."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    explode,
    lag,
    last,
    lit,
    nullif,
    regexp_replace,
    split,
    struct,
    trim,
    unix_date,
    upper,
    when,
    zeroifnull,
)

from licentia.model import ACCOUNT, TERM_END, TERM_START
from licentia.operators.joins import skew_join, union_by_name
from licentia.plans.ownership.holdings import collect_sorted_names
from licentia.plans.reports.terms import filter_valid_terms
from licentia.sources.scratch import materialize

_LATEST_VALUE_COLUMNS = ("legal_name", "doing_business_as_name", "address")


def build_directory(licenses: DataFrame, owners: DataFrame) -> DataFrame:
    """Build one record per account, using the latest non-empty license value for each name and the address.

    If no license has a legal name, fall back to the alphabetically first one in the account's owner
    rows. All other legal names from either source are listed in ``other_names``.
    """
    licenses, owners = (df.filter(col(ACCOUNT) != "") for df in (licenses, owners))
    owner_names = owners.select(
        ACCOUNT, nullif("legal_name", lit("")).alias("owner_name")
    )
    attributes = (
        union_by_name(
            licenses.select(
                ACCOUNT, "date_issued", "license_id", *_LATEST_VALUE_COLUMNS
            ),
            owner_names,
        )
        .withColumn("any_name", coalesce("legal_name", "owner_name"))
        .groupBy(ACCOUNT)
        .agg(
            *map(_latest_value, _LATEST_VALUE_COLUMNS),
            F.min("owner_name").alias("owner_name"),
            collect_sorted_names("any_name").alias("names"),
        )
    )
    counts = licenses.groupBy(ACCOUNT).agg(
        count_distinct("site_number").alias("sites"),
        count_distinct("license_id").alias("licenses"),
    )
    resolved_name = coalesce("legal_name", "owner_name")
    return attributes.join(counts, ACCOUNT, "left").select(
        ACCOUNT,
        resolved_name.alias("legal_name"),
        when(col("legal_name").isNotNull(), "license")
        .when(resolved_name.isNotNull(), "owner")
        .alias("name_source"),
        F.filter("names", lambda name: name != resolved_name).alias("other_names"),
        *_LATEST_VALUE_COLUMNS[1:],
        *(
            zeroifnull(count_column).alias(count_column)
            for count_column in ("sites", "licenses")
        ),
    )


def build_tenancy_history(licenses: DataFrame) -> DataFrame:
    """Build one row per business and address, with the previous tenant, co-tenant count and vacant days at move-in.

    Avoids a self-join of tenancies. Move-ins and move-outs are aggregated by address and day, so each
    window partition is bounded by the number of calendar days, regardless of the number of tenants.
    """
    has_account_and_address = (col(ACCOUNT) != "") & (col("address") != "")
    premises = regexp_replace(upper("address"), " {2,}", " ").alias("premises")
    tenancies = materialize(
        filter_valid_terms(licenses.filter(has_account_and_address))
        .groupBy(premises, ACCOUNT)
        .agg(F.min(TERM_START).alias("moved_in"), F.max(TERM_END).alias("moved_out"))
        .withColumn("day", unix_date("moved_in")),
        "tenancies",
    )
    move_ins = tenancies.select("premises", "day", lit(1).alias("delta"))
    exclusive_end_day = (unix_date("moved_out") + 1).alias("day")
    move_outs = tenancies.select(
        "premises", exclusive_end_day, lit(-1).alias("delta"), ACCOUNT
    )
    daily_deltas = (
        union_by_name(move_ins, move_outs)
        .groupBy("premises", "day")
        .agg(F.sum("delta").alias("delta"), F.min(ACCOUNT).alias("left"))
    )
    running_window = Window.partitionBy("premises").orderBy("day")
    tenant_count = F.sum("delta").over(running_window)
    days_since_last_event = col("day") - lag("day").over(running_window)
    occupancy = daily_deltas.select(
        "premises",
        "day",
        last("left", ignorenulls=True).over(running_window).alias("previous_account"),
        (tenant_count - 1).alias("co_tenants"),
        when(tenant_count > col("delta"), 0)
        .otherwise(days_since_last_event)
        .alias("vacant_days"),
    )
    return skew_join(tenancies, occupancy, ["premises", "day"]).drop("day")


def explode_activities(licenses: DataFrame) -> DataFrame:
    """Explode activity lists into distinct rows of license id, account, ward and trimmed, uppercased ``activity``."""
    exploded_df = licenses.withColumn(
        "entry", explode(split("business_activity", r"\|"))
    )
    activities = exploded_df.select(
        "license_id", ACCOUNT, "ward", upper(trim("entry")).alias("activity")
    )
    return activities.filter(col("activity") != "").distinct()


def compute_activity_mix(activities: DataFrame) -> DataFrame:
    """Count accounts per ward and activity from :func:`explode_activities`, and compare ward and overall shares."""
    valid_activities = activities.filter((col(ACCOUNT) != "") & col("ward").isNotNull())
    counts = materialize(
        valid_activities.groupBy("ward", "activity").agg(
            count_distinct(ACCOUNT).alias("accounts")
        ),
        "mix",
    )
    shares = counts.withColumn("total", counts.agg(F.sum("accounts")).scalar())
    for key in ("ward", "activity"):
        shares = skew_join(
            shares,
            counts.groupBy(key).agg(F.sum("accounts").alias(f"{key}_total")),
            [key],
        )
    ward_share = col("accounts") / col("ward_total")
    overall_share = col("activity_total") / col("total")
    ratios = {
        "ward_share": ward_share,
        "overall_share": overall_share,
        "concentration": ward_share / overall_share,
    }
    return shares.withColumns(ratios).select(*counts.columns, *ratios)


def _latest_value(name: str) -> Column:
    """Aggregate to the latest non-empty value by issue date, breaking ties by highest license id, then lowest value."""
    issue_day = unix_date("date_issued")
    sort_key = struct(
        issue_day.isNull(), -issue_day, -col("license_id").cast("bigint"), name
    )
    return F.min(when(col(name) != "", sort_key))[name].alias(name)
