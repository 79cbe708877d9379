"""Run the streaming jobs over all files currently available in a data directory.

Tables are read in place. A later run with the same ``output`` processes only new files.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from licentia.model import EXPORT_DATE
from licentia.sources.scratch import scratch_path
from licentia.sources.tables import FILES_PER_BATCH
from licentia.streaming.live import create_live_job


class StreamOptions(NamedTuple):
    """Maximum files per table per batch, and state partition count (default: the session's shuffle partitions)."""

    files_per_batch: int = FILES_PER_BATCH
    state_partitions: int | None = None


DEFAULT_STREAM_OPTIONS = StreamOptions()


def stream_file_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Ingest CSV files incrementally and return the cleaned licenses for each export date."""
    return _run_until_caught_up(spark, "file-ingest", data_dir, output, pace)


def stream_daily_merge(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Join each day's licenses to that day's owners, read from two independent streams."""
    return _run_until_caught_up(spark, "daily-merge", data_dir, output, pace).select(
        EXPORT_DATE,
        "account_number",
        "license_id",
        "legal_name",
        "license_status",
        "date_issued",
        "title",
        "full_name",
    )


def stream_clean_licenses(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Return valid license updates, cleaned and deduplicated. Invalid updates are quarantined."""
    return _run_until_caught_up(spark, "clean-updates", data_dir, output, pace)


def stream_owner_enrichment(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Enrich each license update with the owners of its account."""
    return _run_until_caught_up(spark, "owner-enrichment", data_dir, output, pace)


def stream_license_state(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Return the current state of each changed license, accounting for out-of-order updates."""
    return _run_until_caught_up(spark, "license-state", data_dir, output, pace)


def stream_quality_windows(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Return hourly counts of null keys, invalid dates and late updates in the change feed."""
    return _run_until_caught_up(spark, "quality-windows", data_dir, output, pace)


def stream_status_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    pace: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> DataFrame:
    """Return the status transition log, corrected for late-arriving updates."""
    return _run_until_caught_up(spark, "status-changes", data_dir, output, pace)


def _run_until_caught_up(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None,
    pace: StreamOptions,
) -> DataFrame:
    job = create_live_job(
        spark, name, data_dir, output or scratch_path(spark, name), pace.files_per_batch
    )
    job.catch_up(pace.state_partitions)
    return job.result()
