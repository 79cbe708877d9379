"""Row counts of the daily exports, at each stage from raw to merged.

Merged counts are derived from the per-account row counts on each side, without running the join.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lag,
    last,
    lit,
    sequence,
    sqrt,
    struct,
    trim,
    try_divide,
    when,
)

from licentia.functions.columns import all_not_null, column
from licentia.model import ACCOUNT, EXPORT_DATE, LICENSE_KEYS
from licentia.operators.cleaning import hash_other_columns
from licentia.operators.joins import union_by_name
from licentia.plans.registry.cleaning import LICENSE_SPEC, OWNER_SPEC


def reconcile_row_counts(raw_licenses: DataFrame, raw_owners: DataFrame) -> DataFrame:
    """Reconcile row counts per export date and compute the fraction of cleaned licenses that match an owner."""
    license_count = col("licenses_kept")
    owner_count = col("owners_kept")
    daily_counts = (
        _count_rows_per_account(raw_licenses, raw_owners)
        .groupBy(EXPORT_DATE)
        .agg(
            _sum_or_zero("licenses_read"),
            _sum_or_zero("licenses_rejected"),
            F.sum(
                col("licenses_read") - col("licenses_rejected") - license_count
            ).alias("licenses_repeated"),
            _sum_or_zero("licenses_kept"),
            _sum_or_zero("owners_read"),
            _sum_or_zero("owners_kept"),
            F.sum(when(owner_count == 0, license_count).otherwise(0)).alias(
                "licenses_unmatched"
            ),
            _sum_or_zero("merged_rows"),
        )
    )
    return daily_counts.withColumn(
        "match_rate", 1 - try_divide("licenses_unmatched", "licenses_kept")
    )


def count_missing_keys(raw_licenses: DataFrame, raw_owners: DataFrame) -> DataFrame:
    """Count nulls and blanks per date, stage ('raw', 'cleaned', 'merged') and key. Only nulls fail the check."""

    def build_key_stats(
        stage: str, key: str, row_count: Column, is_null: Column, is_blank: Column
    ) -> Column:
        return struct(
            lit(stage).alias("stage"),
            lit(key).alias("column_name"),
            row_count.alias("row_count"),
            when(is_null, row_count).alias("null_count"),
            when(is_blank, row_count).alias("blank_count"),
        )

    raw_stats = [
        build_key_stats("raw", key, lit(1), col(key).isNull(), trim(key) == "")
        for key in LICENSE_KEYS
    ]
    # After cleaning, the license id is always an integer, so it is neither null nor blank.
    key_conditions = {
        ACCOUNT: (col(ACCOUNT).isNull(), col(ACCOUNT) == ""),
        "license_id": (lit(False), lit(False)),
    }
    downstream_stats = [
        build_key_stats(stage, key, col(count_column), *conditions)
        for stage, count_column in (
            ("cleaned", "licenses_kept"),
            ("merged", "merged_rows"),
        )
        for key, conditions in key_conditions.items()
    ]
    account_counts = _count_rows_per_account(raw_licenses, raw_owners).filter(
        col("licenses_read") > 0
    )
    key_stats = union_by_name(
        raw_licenses.select(EXPORT_DATE, inline(array(raw_stats))),
        account_counts.select(EXPORT_DATE, inline(array(downstream_stats))),
    )
    return (
        key_stats.groupBy(EXPORT_DATE, "stage", "column_name")
        .agg(*map(_sum_or_zero, ("row_count", "null_count", "blank_count")))
        .withColumn("passed", col("null_count") == 0)
    )


def detect_volume_changes(
    exports: Mapping[str, DataFrame], tolerance_percent: int = 10
) -> DataFrame:
    """Compare each dataset's raw row count per calendar day with its previous non-empty day.

    The status is 'missing', 'first', 'shrunk', 'grown' or 'ok'.
    """
    counts = (
        union_by_name(
            *(
                df.select(lit(name).alias("dataset"), EXPORT_DATE)
                for name, df in exports.items()
            )
        )
        .groupBy("dataset", EXPORT_DATE)
        .agg(count("*").alias("row_count"))
    )
    date_spine = (
        counts.agg(sequence(F.min(EXPORT_DATE), F.max(EXPORT_DATE)).alias("days"))
        .select(explode("days").alias(EXPORT_DATE))
        .withColumn("dataset", explode(lit(list(exports))))
    )
    row_count = col("row_count")
    previous_count = col("previous_count")
    preceding_window = (
        Window.partitionBy("dataset")
        .orderBy(EXPORT_DATE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    status = (
        when(row_count == 0, "missing")
        .when(previous_count.isNull(), "first")
        .when(row_count * 100 < previous_count * (100 - tolerance_percent), "shrunk")
        .when(row_count * 100 > previous_count * (100 + tolerance_percent), "grown")
        .otherwise("ok")
    )
    return (
        union_by_name(counts, date_spine)
        .groupBy("dataset", EXPORT_DATE)
        .agg(_sum_or_zero("row_count"))
        .withColumn(
            "previous_count",
            last(when(row_count > 0, row_count), ignorenulls=True).over(
                preceding_window
            ),
        )
        .withColumn("status", status)
    )


def detect_missing_rate_changes(
    exports: Mapping[str, DataFrame],
    ratio_threshold: float = 1.5,
    z_threshold: float = 3.0,
) -> DataFrame:
    """Compare the null or blank count per dataset, export date and column with the previous export.

    ``expected_gaps`` is the previous missing rate times the current row count. The status is 'emptier'
    or 'fuller' if the actual count differs from it both by more than a factor of ``ratio_threshold``
    and by more than ``z_threshold`` standard deviations. Otherwise it is 'first' or 'ok'.
    """

    def count_missing(name: str) -> Column:
        is_missing = coalesce(trim(column(name)) == "", lit(True))
        return struct(
            lit(name).alias("column_name"), count_if(is_missing).alias("gaps")
        )

    def count_missing_by_date(dataset: str) -> DataFrame:
        df = exports[dataset]
        missing_counts = array(*map(count_missing, df.drop(EXPORT_DATE).columns))
        daily_counts = df.groupBy(EXPORT_DATE).agg(
            count("*").alias("row_count"), missing_counts.alias("tallies")
        )
        return daily_counts.select(
            lit(dataset).alias("dataset"), EXPORT_DATE, "row_count", inline("tallies")
        )

    actual = col("gaps")
    expected = col("expected_gaps")
    date_window = Window.partitionBy("dataset", "column_name").orderBy(EXPORT_DATE)
    previous_rate = lag(actual / col("row_count")).over(date_window)
    is_significant = F.abs(actual - expected) > sqrt(actual + expected) * z_threshold
    status = (
        when(expected.isNull(), "first")
        .when(is_significant & (actual > expected * ratio_threshold), "emptier")
        .when(is_significant & (actual * ratio_threshold < expected), "fuller")
        .otherwise("ok")
    )
    return (
        union_by_name(*map(count_missing_by_date, exports))
        .select("dataset", EXPORT_DATE, "column_name", "row_count", "gaps")
        .withColumn("expected_gaps", previous_rate * col("row_count"))
        .withColumn("status", status)
    )


def _sum_or_zero(name: str) -> Column:
    return coalesce(F.sum(name), lit(0)).alias(name)


def _count_rows_per_account(
    raw_licenses: DataFrame, raw_owners: DataFrame
) -> DataFrame:
    """Count the rows read, rejected and kept per date and account, and derive the merged row count."""
    hashed_licenses = hash_other_columns(
        LICENSE_SPEC.typed(raw_licenses), [EXPORT_DATE, *LICENSE_KEYS]
    )
    hashed_owners = hash_other_columns(
        OWNER_SPEC.tidied(raw_owners), [EXPORT_DATE, ACCOUNT]
    )
    has_keys = all_not_null(LICENSE_KEYS)
    row_count = col("count")
    license_metrics = {
        "licenses_read": row_count,
        "licenses_rejected": when(~has_keys, row_count),
        "licenses_kept": has_keys.cast("int"),
    }
    owner_metrics = {"owners_read": row_count, "owners_kept": lit(1)}
    metric_dfs = (
        df.groupBy(df.columns)
        .count()
        .withColumns(metrics)
        .select(EXPORT_DATE, ACCOUNT, *metrics)
        for df, metrics in (
            (hashed_licenses, license_metrics),
            (hashed_owners, owner_metrics),
        )
    )
    return (
        union_by_name(*metric_dfs)
        .groupBy(EXPORT_DATE, ACCOUNT)
        .agg(*map(_sum_or_zero, license_metrics | owner_metrics))
        .withColumn(
            "merged_rows", col("licenses_kept") * greatest("owners_kept", lit(1))
        )
    )
