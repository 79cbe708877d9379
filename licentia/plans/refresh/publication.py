"""Write-audit-publish: expose a day's datasets only after they pass validation."""

from contextlib import closing
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, desc, lit, when, xxhash64
from pyspark.sql.types import StructType

from licentia.model import EXPORT_DATE
from licentia.operators.snapshots import filter_export_dates
from licentia.plans.refresh.daily import (
    FAILED,
    OK,
    RUN_SCHEMA,
    DailyRun,
    daily_output_path,
    refresh_days,
    build_run_report,
)
from licentia.plans.refresh.datasets import Manifest, default_manifest
from licentia.sources.batch_tables import BATCH_COLUMN, BatchLog
from licentia.sources.csv_documents import is_finished
from licentia.sources.filesystem import join_path


class Release(NamedTuple):
    """The five datasets from one successful run."""

    export_date: date
    manifest: Manifest


class Publication:
    """An output root that always serves the five datasets from the latest successful export date.

    Every attempt writes to its own immutable directory. A day is published by committing its
    outcome to the run log, so output from failed or interrupted runs is never visible, and a
    reader that has resolved a release keeps a consistent snapshot.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root
        schema = StructType.fromDDL(
            f"{RUN_SCHEMA}, attempt string, files_digest bigint"
        )
        self._log = BatchLog(spark, join_path(root, "run_log"), schema)

    def refresh(self, files: DataFrame) -> list[DailyRun]:
        """Refresh each date on or after the published one whose exact set of files has not been processed yet.

        A late-arriving file therefore triggers a rerun of its date. If that fails, the previous release remains.
        Each outcome is committed separately, in date order, as soon as it is available.
        """
        digests = self._pending(files)
        attempt_id = uuid4().hex
        runs = []
        with closing(
            refresh_days(
                filter_export_dates(files, digests), self._attempt_root(attempt_id)
            )
        ) as outcomes:
            for run in outcomes:
                metadata_columns = {
                    "attempt": lit(attempt_id),
                    "files_digest": lit(digests[run.export_date]),
                }
                self._log.append(
                    self._log.next_batch(),
                    build_run_report(self._spark, [run]).withColumns(metadata_columns),
                )
                runs.append(run)
        return runs

    def current(self) -> Release | None:
        """Return the current release, or None if no run has succeeded yet."""
        if self._log.last_batch() is None:
            return None
        latest_success = (
            self.runs()
            .filter(col("outcome") == OK)
            .orderBy(desc(EXPORT_DATE), desc(BATCH_COLUMN))
            .first()
        )
        if latest_success is None:
            return None
        return Release(
            latest_success.export_date,
            default_manifest(
                daily_output_path(
                    self._attempt_root(latest_success.attempt),
                    latest_success.export_date,
                )
            ),
        )

    def runs(self) -> DataFrame:
        """Return the outcome of every recorded run."""
        return self._log.read_numbered()

    def _pending(self, files: DataFrame) -> dict[date, int]:
        """Map each pending export date to a digest of its completed files' ids."""
        if release := self.current():
            files = files.filter(col(EXPORT_DATE) >= release.export_date)
        digest = bit_xor(when(is_finished(), xxhash64("file_id")).otherwise(0)).alias(
            "files_digest"
        )
        completed_runs = self.runs().filter(col("outcome") != FAILED)
        daily_digests = files.groupBy(EXPORT_DATE).agg(digest)
        return dict(
            daily_digests.join(completed_runs, daily_digests.columns, "anti").collect()
        )

    def _attempt_root(self, attempt_id: str) -> str:
        return join_path(self._root, "attempts", attempt_id)
