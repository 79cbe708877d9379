"""Run the validated refresh for every export date in an archive of downloaded files.

Header checks, malformed-record checks and key type inference cover all dates at once. Each date that
passes is then built in a separate job, because schemas vary by date; the jobs run concurrently.
"""

import logging
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, bool_or, col, struct

from licentia.functions.csv_text import first_line
from licentia.model import (
    ACCOUNT,
    CLEAN_LICENSES,
    CLEAN_OWNERS,
    EXPORT_DATE,
    LICENSES,
    MERGED,
    OWNERS,
)
from licentia.operators.inference import SPARK_TYPES, infer_types
from licentia.operators.joins import skew_join
from licentia.operators.snapshots import export_dates, filter_export_dates
from licentia.plans.intake.files import DIALECTS, split_export
from licentia.plans.intake.headers import (
    normalize_headers,
    find_missing_required_columns,
)
from licentia.plans.refresh.datasets import audit_datasets, write_datasets
from licentia.session import run_concurrently, iter_concurrent_results, create_report_df
from licentia.sources.csv_documents import select_records
from licentia.sources.filesystem import join_path
from licentia.sources.scratch import materialize

logger = logging.getLogger(__name__)

OK, FAILED = "ok", "failed"
RUN_SCHEMA = (
    "export_date date, outcome string, owner_rows bigint, license_rows bigint, merged_rows bigint,"
    " unmatched_rows bigint, merged_columns int"
)


class DailyRun(NamedTuple):
    """Result of one day's refresh. Counts are set only if its datasets were written.

    The outcome is 'missing_input', 'bad_header', 'malformed_csv', 'empty_dataset' or 'ok'. It is
    'failed' if the job raised an exception, for example during a write; such a run can be retried.
    """

    export_date: date
    outcome: str
    owner_rows: int | None = None
    license_rows: int | None = None
    merged_rows: int | None = None
    unmatched_rows: int | None = None
    merged_columns: int | None = None


@dataclass
class _ExportSummary:
    """Metadata for one dataset's files on one export date, collected before loading."""

    headers: dict[str, str] = field(default_factory=dict)
    arrived: bool = False
    bad_header: bool = False
    malformed: bool = False
    key_type: str = "string"


def daily_output_path(output_root: str, day: date) -> str:
    """Return the directory where :func:`refresh_days` writes a day's five datasets."""
    return join_path(output_root, day.isoformat())


def refresh_days(files: DataFrame, output_root: str) -> Iterator[DailyRun]:
    """Build and validate each export date's datasets from its completed files, yielding runs in date order.

    Invalid data or a job failure on one date does not block the others.
    """
    summaries = _summarize_exports(files)

    def refresh_day(day: date) -> DailyRun:
        owner_summary = summaries[day, OWNERS]
        license_summary = summaries[day, LICENSES]
        if not (owner_summary.arrived and license_summary.arrived):
            return DailyRun(day, "missing_input")
        if owner_summary.bad_header or license_summary.bad_header:
            return DailyRun(day, "bad_header")
        if license_summary.malformed:
            return DailyRun(day, "malformed_csv")
        day_files = filter_export_dates(files, [day])
        try:
            exports = _load_export(day_files, OWNERS, owner_summary), _load_export(
                day_files, LICENSES, license_summary
            )
            return _validate_day(
                files.sparkSession,
                day,
                write_datasets(*exports, daily_output_path(output_root, day)),
            )
        except Exception:
            logger.exception("the refresh of %s broke off", day)
            return DailyRun(day, FAILED)

    return iter_concurrent_results(files.sparkSession, refresh_day, export_dates(files))


def build_run_report(spark: SparkSession, runs: Iterable[DailyRun]) -> DataFrame:
    """Build a report with one row per run."""
    return create_report_df(spark, runs, RUN_SCHEMA)


def _summarize_exports(files: DataFrame) -> dict[tuple[date, str], _ExportSummary]:
    """Summarize files by date and dataset, collecting at most one row per date and column to the driver."""
    owner_keys = select_records(
        split_export(files, OWNERS), DIALECTS[OWNERS], [ACCOUNT], keep=[EXPORT_DATE]
    )
    header_lines = materialize(
        files.withColumn("content", first_line(col("content"))), "header-lines"
    )
    header_columns = (
        normalize_headers(header_lines)
        .groupBy(EXPORT_DATE, "dataset", "column_name")
        .agg(
            F.min(struct("position", "raw_header")).alias("leftmost"),
            bool_or("collides").alias("collides"),
        )
    )
    summary_dfs = [
        find_missing_required_columns(header_lines)
        .groupBy(EXPORT_DATE, "dataset")
        .agg(bool_and("passed")),
        header_columns,
        split_export(files, LICENSES).groupBy(EXPORT_DATE).agg(bool_or("malformed")),
        infer_types(owner_keys, [EXPORT_DATE], ACCOUNT).drop("value_count"),
    ]
    header_checks, headers, malformed_flags, key_types = run_concurrently(
        files.sparkSession, lambda df: df.collect(), summary_dfs
    )

    summaries = defaultdict(_ExportSummary)
    for day, dataset, has_required_columns in header_checks:
        summaries[day, dataset] = _ExportSummary(
            arrived=True, bad_header=not has_required_columns
        )
    for header in sorted(headers, key=lambda header: header.leftmost):
        summary = summaries[header.export_date, header.dataset]
        summary.headers[header.column_name] = header.leftmost.raw_header
        summary.bad_header |= header.collides
    for day, malformed in malformed_flags:
        summaries[day, LICENSES].malformed = malformed
    for day, key_type in key_types:
        summaries[day, OWNERS].key_type = key_type
    return summaries


def _load_export(files: DataFrame, dataset: str, summary: _ExportSummary) -> DataFrame:
    """Load an export's records with their raw headers. The key is cast; all other columns remain strings."""
    records = select_records(
        split_export(files, dataset), DIALECTS[dataset], list(summary.headers)
    )
    typed_records = records.withColumn(
        ACCOUNT, col(ACCOUNT).try_cast(SPARK_TYPES[summary.key_type])
    )
    return typed_records.toDF(*summary.headers.values())


def _validate_day(spark: SparkSession, day: date, manifest: dict[str, str]) -> DailyRun:
    """Validate a day's written datasets. With valid headers, an empty dataset is the only possible data failure."""
    audit = audit_datasets(spark, manifest).enforce(allow_empty=True)
    license_accounts, owner_accounts = (
        spark.read.schema(f"{ACCOUNT} string").parquet(manifest[name])
        for name in (CLEAN_LICENSES, CLEAN_OWNERS)
    )
    return DailyRun(
        day,
        OK if audit.passed else "empty_dataset",
        owner_rows=audit[CLEAN_OWNERS].row_count,
        license_rows=audit[CLEAN_LICENSES].row_count,
        merged_rows=audit[MERGED].row_count,
        unmatched_rows=skew_join(
            license_accounts, owner_accounts.distinct(), [ACCOUNT], "anti"
        ).count(),
        merged_columns=audit[MERGED].column_count,
    )
