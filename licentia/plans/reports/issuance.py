"""License issuance counts and processing times. Duplicate license rows are counted once."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_percentile,
    array,
    col,
    count,
    datediff,
    explode,
    grouping,
    inline,
    lit,
    map_from_arrays,
    struct,
    year,
)

from licentia.model import ACCOUNT
from licentia.operators.cleaning import select_from_distinct_rows
from licentia.operators.counting import describe_integers
from licentia.operators.joins import skew_join, union_by_name

# Application stages and their boundary dates: stage i runs from milestone i to milestone i + 1.
_STAGES = ("paperwork", "payment", "approval", "issue")
_MILESTONES = (
    "application_created_date",
    "application_requirements_complete",
    "payment_date",
    "license_approved_for_issuance",
    "date_issued",
)
_RANK_ACCURACY = 1000


def compute_issuance_totals(licenses: DataFrame, owners: DataFrame) -> DataFrame:
    """Roll up counts of rows, licenses, accounts and licenses with an owner by year, license type and ward.

    ``level`` is the number of grouping columns. Each distinct count uses a separate aggregation with the
    counted column in its grouping key, so even the grand total is distributed across all tasks.
    """
    dimensions = ["issue_year", "license_description", "ward"]
    with_issue_year = licenses.withColumn("issue_year", year("date_issued"))
    deduped = select_from_distinct_rows(
        with_issue_year, [*dimensions, "license_id", ACCOUNT]
    )
    with_owner_flag = skew_join(
        deduped,
        owners.select(ACCOUNT).distinct().withColumn("owned", lit(True)),
        [ACCOUNT],
        "left",
    )
    level = (len(dimensions) - sum(grouping(name) for name in dimensions)).alias(
        "level"
    )

    def rollup_by_key(key: str, df: DataFrame, *aggregates: Column) -> DataFrame:
        grouping_sets = [
            [key, *dimensions[:depth]] for depth in range(len(dimensions) + 1)
        ]
        return df.groupingSets(grouping_sets, key, *dimensions).agg(level, *aggregates)

    by_license = rollup_by_key(
        "license_id",
        with_owner_flag,
        count("*").alias("rows"),
        F.max("owned").alias("owned"),
    )
    return (
        union_by_name(by_license, rollup_by_key(ACCOUNT, deduped))
        .groupBy("level", *dimensions)
        .agg(
            F.sum("rows").alias("license_rows"),
            count("license_id").alias("licenses"),
            count(ACCOUNT).alias("accounts"),
            count("owned").alias("owned_licenses"),
        )
    )


def summarize_wait_times(licenses: DataFrame) -> DataFrame:
    """Compute the exact mean, median, 90th percentile and maximum days from application to issuance."""
    group_keys = ["license_description", "application_type"]
    with_wait = licenses.withColumn(
        "wait", datediff("date_issued", "application_created_date")
    )
    wait_times = select_from_distinct_rows(
        with_wait.filter(col("wait") >= 0), [*group_keys, "wait"]
    )
    summary = describe_integers(
        wait_times, group_keys, "wait", {"median_days": 50, "p90_days": 90}
    )
    return summary.withColumnsRenamed(
        {"count": "applications", "mean": "mean_days", "max": "max_days"}
    )


def estimate_stage_quantiles(
    licenses: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the days spent in each stage by issue year, with a rank error of at most 0.1%."""
    stage_durations = (
        struct(lit(stage).alias("stage"), datediff(end, start).alias("wait"))
        for stage, (start, end) in zip(_STAGES, pairwise(_MILESTONES), strict=True)
    )
    estimates = approx_percentile(
        "wait", [percentile / 100 for percentile in percentiles], _RANK_ACCURACY
    )
    return (
        select_from_distinct_rows(licenses, _MILESTONES)
        .select(
            year("date_issued").alias("issue_year"), inline(array(*stage_durations))
        )
        .filter(col("issue_year").isNotNull() & (col("wait") >= 0))
        .groupBy("issue_year", "stage")
        .agg(
            count("*").alias("waits"),
            map_from_arrays(lit(list(percentiles)), estimates).alias("estimates"),
        )
        .select("*", explode("estimates").alias("percentile", "days"))
        .select("issue_year", "stage", "percentile", "waits", "days")
    )
