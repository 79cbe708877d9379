"""Ingestion of licenses and owners from the portal's paginated JSON endpoints."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, lit, when

from licentia.model import (
    CLEAN_LICENSES,
    CLEAN_OWNERS,
    LICENSE_COLUMNS,
    LICENSES,
    MERGED,
    OWNER_COLUMNS,
    OWNERS,
)
from licentia.operators.checks import Audit, audit_manifest
from licentia.operators.cleaning import hash_other_columns
from licentia.operators.joins import union_by_name
from licentia.plans.refresh.datasets import DATASET_RULES
from licentia.plans.registry.cleaning import API_LICENSE_SPEC, OWNER_SPEC, join_owners
from licentia.session import run_concurrently
from licentia.sources.endpoint import PageFetcher, pull_endpoints
from licentia.sources.filesystem import join_path
from licentia.sources.pages import PULL_KEY, Pulls
from licentia.sources.parquet import write_dataset

FAILED_PULLS = "failed_pulls"


def get_pulled_licenses(pulls: Pulls) -> DataFrame:
    """Return typed license records with both keys present from all complete pulls, including duplicates."""
    return API_LICENSE_SPEC.accepted(
        pulls.records(LICENSE_COLUMNS, LICENSES).select(*LICENSE_COLUMNS)
    )


def build_from_pulls(
    spark: SparkSession, pulls: Pulls, output_root: str
) -> tuple[dict[str, str], Audit]:
    """Write the cleaned and merged datasets, and return their manifest and audit.

    Failed pulls contribute no records and are listed in ``failed_pulls`` under ``output_root``.
    """
    datasets = {
        CLEAN_LICENSES: get_pulled_licenses(pulls).distinct(),
        CLEAN_OWNERS: OWNER_SPEC.cleaned(
            pulls.records(OWNER_COLUMNS, OWNERS).select(*OWNER_COLUMNS)
        ),
        FAILED_PULLS: pulls.failures(),
    }
    licenses, owners, _ = run_concurrently(
        spark,
        lambda name: write_dataset(datasets[name], join_path(output_root, name)),
        datasets,
    )
    manifest = {
        name: join_path(output_root, name)
        for name in (CLEAN_OWNERS, CLEAN_LICENSES, MERGED)
    }
    write_dataset(join_owners(licenses, owners), manifest[MERGED])
    return manifest, audit_manifest(spark, manifest, DATASET_RULES)


def build_from_endpoints(
    spark: SparkSession,
    fetchers: Mapping[str, PageFetcher],
    output_root: str,
    lanes: int = 8,
) -> tuple[dict[str, str], Audit]:
    """Run :func:`build_from_pulls` on live pulls of 'owners' and 'licenses'. If either fails, nothing is written."""
    return build_from_pulls(spark, pull_endpoints(spark, fetchers, lanes), output_root)


def audit_pulls(pulls: Pulls) -> DataFrame:
    """Return the status, stop offset and duplicate record count of each pull."""
    duplicate_count = col("records") - coalesce("distinct_records", lit(0))
    return (
        pulls.outcomes()
        .join(pulls.distinct_records(), list(PULL_KEY), "left")
        .select(
            *PULL_KEY,
            "status",
            "stop_offset",
            "records",
            duplicate_count.alias("repeated_records"),
            "unused_responses"
        )
    )


def reconcile(api_licenses: DataFrame, export_licenses: DataFrame) -> DataFrame:
    """For each pulled license id, count the distinct typed rows in each source and report whether they match.

    A single aggregation deduplicates and compares both sources, which avoids a join.
    """
    combined = union_by_name(
        api_licenses.withColumn("pulled", lit(True)),
        export_licenses.withColumn("exported", lit(True)),
    )
    source_flags = ("pulled", "exported")
    combined = hash_other_columns(
        combined.select(*LICENSE_COLUMNS, *source_flags), ["license_id", *source_flags]
    )
    distinct_rows = combined.groupBy(combined.drop(*source_flags).columns).agg(
        *(F.max(flag).alias(flag) for flag in source_flags)
    )
    counts = distinct_rows.groupBy("license_id").agg(
        count("pulled").alias("api_rows"),
        count("exported").alias("export_rows"),
        count_if(col("pulled") & col("exported")).alias("equal_rows"),
    )
    match_status = (
        when(col("export_rows") == 0, "api_only")
        .when(greatest("api_rows", "export_rows") == col("equal_rows"), "same")
        .otherwise("different")
    )
    return counts.filter(col("api_rows") > 0).withColumn("verdict", match_status)
