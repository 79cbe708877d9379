"""Ingestion and audit queries over the downloaded files, recorded API pages and update feed in an input directory."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from licentia.model import LICENSE_COLUMNS, LICENSES, MERGED, OWNER_COLUMNS, OWNERS
from licentia.operators.joins import union_by_name
from licentia.plans.intake import api, arrivals, files, headers
from licentia.plans.registry.inputs import read_licenses_with_duplicates
from licentia.sources.pages import Pulls
from licentia.sources.parquet import write_dataset
from licentia.sources.scratch import scratch_path
from licentia.sources.tables import read_table, repartition_small_scan

logger = logging.getLogger(__name__)


def csv_scan_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each line of the downloaded owner files as a record, regardless of its field count."""
    return files.parse_owner_records(_read_export_files(spark, data_dir))


def csv_scan_strict(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the records of well-formed license files, and write a report of the rejected files."""
    downloads = repartition_small_scan(_read_export_files(spark, data_dir))
    report_path = output or scratch_path(spark, "refused-files")
    if rejected_count := write_dataset(
        files.find_rejected_license_files(downloads), report_path
    ).count():
        logger.warning(
            "refused %d malformed license files, listed in %s",
            rejected_count,
            report_path,
        )
    return files.read_license_records(downloads)


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each owner column's type per day, which shows when a single unexpected value changes the key's type."""
    return files.infer_owner_column_types(
        repartition_small_scan(_read_export_files(spark, data_dir))
    )


def csv_damage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per downloaded file, the records that would fail a strict read or be misparsed by a permissive one."""
    return files.count_malformed_records(
        repartition_small_scan(_read_export_files(spark, data_dir))
    )


def normalize_column_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw header to its normalized column name, and flag name collisions."""
    return headers.normalize_headers(_read_export_files(spark, data_dir))


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each downloaded file has the columns required for cleaning."""
    return headers.find_missing_required_columns(_read_export_files(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns added or removed between consecutive exports."""
    return headers.detect_column_drift(_read_export_files(spark, data_dir))


def download_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late files and incomplete downloads for each export."""
    return arrivals.download_outcomes(_read_export_files(spark, data_dir))


def update_feed_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the portal's publication latency for each day's license changes."""
    return arrivals.feed_delays(read_table(spark, data_dir, "license_updates"))


def paged_json_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw records of both endpoints' complete pulls, with nulls for the other endpoint's columns."""
    pulls = _read_pulls(spark, data_dir)
    endpoint_columns = {LICENSES: LICENSE_COLUMNS, OWNERS: OWNER_COLUMNS}
    return union_by_name(
        *(
            pulls.records(endpoint_columns[name], name).select(
                lit(name).alias("endpoint"), "*"
            )
            for name in endpoint_columns
        )
    )


def paged_owner_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the raw owner records of all complete pulls."""
    records = _read_pulls(spark, data_dir, OWNERS).records(OWNER_COLUMNS)
    return write_dataset(records, output or scratch_path(spark, "pulled-owners"))


def paged_license_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write and return the licenses of all complete pulls, cleaned like those of the CSV export."""
    licenses = api.get_pulled_licenses(
        _read_pulls(spark, data_dir, LICENSES)
    ).distinct()
    return write_dataset(licenses, output or scratch_path(spark, "pulled-licenses"))


def api_license_owners(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build and validate the cleaned and merged datasets from the endpoints, and return the merged dataset.

    If all pulls of an endpoint failed, its dataset is empty, which is only logged. Other validation failures raise.
    """
    manifest, audit = api.build_from_pulls(
        spark, _read_pulls(spark, data_dir), output or scratch_path(spark, "api-build")
    )
    audit.enforce(allow_empty=True)
    return spark.read.parquet(manifest[MERGED])


def api_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the completion status and duplicate record count of each pull."""
    return api.audit_pulls(_read_pulls(spark, data_dir))


def api_export_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each license pulled from the API against the CSV export."""
    return api.reconcile(
        api.get_pulled_licenses(_read_pulls(spark, data_dir, LICENSES)),
        read_licenses_with_duplicates(spark, data_dir),
    )


def _read_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "export_files")


def _read_pulls(
    spark: SparkSession, data_dir: str, endpoint: str | None = None
) -> Pulls:
    responses = read_table(spark, data_dir, "api_pages")
    return Pulls(
        repartition_small_scan(
            responses.filter(col("endpoint") == endpoint) if endpoint else responses
        )
    )
