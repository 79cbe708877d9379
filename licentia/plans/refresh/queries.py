"""Daily refresh runs and data quality checks over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from licentia.model import (
    ACCOUNT,
    CLEAN_LICENSES,
    EXPORT_DATE,
    LICENSE_ARCHIVE,
    LICENSE_KEYS,
    MERGED,
)
from licentia.operators.checks import Audit, ValidationRules, validate_dataframe
from licentia.operators.cleaning import select_from_distinct_rows
from licentia.operators.joins import union_by_name
from licentia.plans.intake.files import check_exports_not_empty
from licentia.plans.refresh.daily import refresh_days, build_run_report
from licentia.plans.refresh.publication import Publication
from licentia.plans.registry.cleaning import join_owners
from licentia.plans.registry.inputs import (
    read_licenses_with_duplicates,
    read_owners_with_duplicates,
)
from licentia.session import run_concurrently, create_report_df
from licentia.sources.scratch import materialize_all, scratch_path
from licentia.sources.tables import read_table

_PUBLISHED_VIEW_SCHEMA = (
    "export_date date, account_number string, license_id int, doing_business_as_name string, ward int,"
    " date_issued date, license_status string, title string, full_name string"
)


def daily_refresh_runs(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the validated refresh on each day's downloaded files and report each run's outcome."""
    files = read_table(spark, data_dir, "export_files")
    return build_run_report(
        spark, refresh_days(files, output or scratch_path(spark, "daily-runs"))
    )


def last_good_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the days that pass validation and return the latest release's merged dataset."""
    publication = Publication(spark, output or scratch_path(spark, "publication"))
    publication.refresh(read_table(spark, data_dir, "export_files"))
    release = publication.current()
    empty_df = create_report_df(spark, [], _PUBLISHED_VIEW_SCHEMA)
    if release is None:
        return empty_df
    merged_df = spark.read.parquet(release.manifest[MERGED]).withColumn(
        EXPORT_DATE, lit(release.export_date)
    )
    return union_by_name(empty_df, merged_df).select(empty_df.columns)


def check_not_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each daily owner and license export has at least one record in its readable files."""
    return check_exports_not_empty(read_table(spark, data_dir, "export_files"))


def check_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that neither key is null in the raw, cleaned and merged licenses."""
    licenses, owners = materialize_all(
        licenses=select_from_distinct_rows(
            read_licenses_with_duplicates(spark, data_dir), LICENSE_KEYS
        ),
        owners=select_from_distinct_rows(
            read_owners_with_duplicates(spark, data_dir), [ACCOUNT, "full_name"]
        ),
    )
    stages = {
        LICENSE_ARCHIVE: read_table(spark, data_dir, "license_export"),
        CLEAN_LICENSES: licenses,
        MERGED: join_owners(licenses, owners),
    }
    findings = run_concurrently(
        spark,
        lambda name: validate_dataframe(
            name, stages[name], ValidationRules(not_null=LICENSE_KEYS)
        ),
        stages,
    )
    return (
        Audit(findings)
        .report(spark)
        .select("dataset", "row_count", "null_key_rows", "failure")
    )
