"""Tests that streaming results are independent of arrival order and of where a job is interrupted."""

from collections import Counter
from contextlib import suppress
from datetime import date
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col, lit, when

from licentia.cli import main
from licentia.model import EXPORT_DATE, LICENSES
from licentia.plans.registry.inputs import read_cleaned_owners, read_raw_snapshots
from licentia.session import run_concurrently
from licentia.sources.filesystem import Location
from licentia.sources.scratch import scratch_path
from licentia.sources.tables import read_table, table_path
from licentia.streaming import exports, feed
from licentia.streaming.live import create_live_job
from licentia.streaming.queries import (
    StreamOptions,
    stream_daily_merge,
    stream_status_changes,
)
from licentia.streaming.repeats import deduplicate_within_batches
from tests.support import (
    assert_matches_reference_sql,
    to_multiset,
    get_physical_plan,
    run_sql,
    get_reference_rows,
    stops_before_commit,
    table,
)

JOBS = {
    "stream_clean_licenses": (feed.CleanUpdates, "license_updates"),
    "stream_license_state": (feed.LicenseState, "license_updates"),
    "stream_quality_windows": (feed.QualityWindows, "license_updates"),
    "stream_status_changes": (feed.StatusChanges, "license_updates"),
    "stream_owner_enrichment": (feed.OwnerEnrichment, "license_updates"),
    "stream_file_ingest": (exports.FileIngest, "export_files"),
}
# These jobs commit to two tables per micro-batch, so they can also fail between the two commits.
TWO_COMMIT_JOBS = (
    "stream_clean_licenses",
    "stream_status_changes",
    "stream_owner_enrichment",
    "stream_file_ingest",
)


class OutOfOrderReplay:
    """Replays rows to ``stream`` in random order, with duplicates spread across batches."""

    def __init__(self, rows, waves: int = 3):
        self._rows = rows
        self._inbox = scratch_path(rows.sparkSession, "inbox")
        records = rows.toArrow()
        shuffled_indices = Random(0).sample(range(len(records)), len(records))
        self._waves = [
            records.take(shuffled_indices[batch_index::waves])
            for batch_index in range(waves)
        ]
        Location(rows.sparkSession, self._inbox).make_folder()
        self.stream = rows.sparkSession.readStream.schema(rows.schema).parquet(
            self._inbox
        )

    def deliver(self) -> bool:
        """Write the next batch to the source directory. Return False if no batches remain."""
        if not self._waves:
            return False
        batch_df = self._rows.sparkSession.createDataFrame(
            self._waves.pop(), self._rows.schema
        )
        batch_df.coalesce(1).write.parquet(self._inbox, mode="append")
        return True


def run_job_incrementally(job, replays: list[OutOfOrderReplay]):
    """Run a job on each input batch in turn, resuming from its checkpoint each time."""
    while sum(replay.deliver() for replay in replays):
        job.catch_up(state_partitions=2)
    return job.result()


def fail_next_batch_before_commit(job, commits: int) -> None:
    with stops_before_commit(commits), pytest.raises(
        StreamingQueryException, match="stopped before the commit"
    ):
        job.catch_up()


@pytest.mark.parametrize(
    ("name", "commits"),
    [*((name, 0) for name in JOBS), *((name, 1) for name in TWO_COMMIT_JOBS)],
)
def test_job_recovers_from_failure_without_data_loss_or_duplicates(
    spark, awkward_dir, tmp_path, name, commits
):
    job_class, source_table = JOBS[name]
    replay = OutOfOrderReplay(read_table(spark, awkward_dir, source_table))
    static_inputs = (
        [read_cleaned_owners(spark, awkward_dir)]
        if job_class is feed.OwnerEnrichment
        else []
    )

    def create_job():
        return job_class(replay.stream, *static_inputs, str(tmp_path))

    replay.deliver()
    create_job().catch_up(state_partitions=2)
    replay.deliver()
    fail_next_batch_before_commit(create_job(), commits)
    assert_matches_reference_sql(
        run_job_incrementally(create_job(), [replay]), awkward_dir, name
    )


def test_retry_is_idempotent_after_failure_between_write_and_checkpoint(
    spark, awkward_dir, tmp_path
):
    class FailAfterWriteJob(feed.LicenseState):
        def store(self, batch_df, batch_id):
            super().store(batch_df, batch_id)
            raise InterruptedError

    replay = OutOfOrderReplay(read_table(spark, awkward_dir, "license_updates"))
    replay.deliver()
    with suppress(StreamingQueryException):
        FailAfterWriteJob(replay.stream, str(tmp_path)).catch_up()
    result_df = run_job_incrementally(
        feed.LicenseState(replay.stream, str(tmp_path)), [replay]
    )
    assert_matches_reference_sql(result_df, awkward_dir, "stream_license_state")


def test_daily_merge_is_independent_of_export_arrival_order(
    spark, awkward_dir, tmp_path
):
    def check_merge(first_export_index: int) -> None:
        replays = [
            OutOfOrderReplay(export_df, waves=2)
            for export_df in read_raw_snapshots(spark, awkward_dir)
        ]
        job = exports.DailyMerge(
            *(replay.stream for replay in replays),
            str(tmp_path / str(first_export_index)),
        )
        run_job_incrementally(job, [replays[first_export_index]])
        assert_matches_reference_sql(
            run_job_incrementally(job, replays), awkward_dir, "snapshot_backfill"
        )

    run_concurrently(spark, check_merge, [0, 1])


def test_daily_merge_recovers_from_failure_between_commits(
    spark, awkward_dir, tmp_path
):
    replays = [
        OutOfOrderReplay(export_df, waves=2)
        for export_df in read_raw_snapshots(spark, awkward_dir)
    ]
    job = exports.DailyMerge(*(replay.stream for replay in replays), str(tmp_path))
    assert all(replay.deliver() for replay in replays)
    fail_next_batch_before_commit(job, commits=1)
    assert_matches_reference_sql(
        run_job_incrementally(job, replays), awkward_dir, "snapshot_backfill"
    )


def test_rejected_updates_are_quarantined_with_raw_values(spark, awkward_dir, tmp_path):
    replay = OutOfOrderReplay(
        read_table(spark, awkward_dir, "license_updates"), waves=2
    )
    job = feed.CleanUpdates(replay.stream, str(tmp_path))
    run_job_incrementally(job, [replay])
    accepted_ids = {
        row["update_id"]
        for row in get_reference_rows(awkward_dir, "stream_clean_licenses")
    }
    input_rows = run_sql(
        awkward_dir,
        "SELECT DISTINCT update_id, license_id, latitude FROM license_updates",
    ).to_pylist()
    rejected_rows = Counter(
        tuple(row.values())
        for row in input_rows
        if row["update_id"] not in accepted_ids
    )
    assert (
        rejected_rows
        and to_multiset(job.quarantine(), "update_id", "license_id", "latitude")
        == rejected_rows
    )


def test_running_job_records_rejected_files_with_reason(spark, tmp_path):
    # Synthetic CSV files: valid, mismatched field count, missing key column, and header only.
    contents = [
        "LICENSE ID,ACCOUNT NUMBER\n1,7\n",
        "LICENSE ID,ACCOUNT NUMBER\n1\n",
        "LICENSE ID\n1\n",
    ]
    contents.append("LICENSE ID,ACCOUNT NUMBER\n")
    common_fields = {
        "dataset": LICENSES,
        "export_date": date(2026, 7, 1),
        "file_name": "a.csv",
    }
    files_df = table(
        spark,
        "export_files",
        (
            common_fields | {"file_id": file_id, "content": text}
            for file_id, text in enumerate(contents)
        ),
    )
    replay = OutOfOrderReplay(files_df, waves=1)
    job = exports.FileIngest(replay.stream, str(tmp_path))
    query = job.start(every="100 milliseconds")
    replay.deliver()
    query.processAllAvailable()
    query.stop()
    assert to_multiset(job.result(), "license_id") == {(1,): 1}
    assert to_multiset(job.refused_files(), "file_id", "reason") == Counter(
        [(1, "malformed_csv"), (2, "missing_key_column")]
    )


def test_deduplicates_skewed_key_before_shuffle(spark):
    key = when(col("id") % 3 > 0, col("id"))
    key_counts = to_multiset(
        deduplicate_within_batches(
            spark.range(0, 30_000, 1, 4).select(key.alias("key")), "key"
        )
    )
    assert key_counts.pop((None,)) == 4
    assert key_counts == Counter((row_id,) for row_id in range(30_000) if row_id % 3)


def test_deduplication_passes_only_key_column_to_python_udf(spark, tmp_path):
    rows = spark.range(0, 6, 1, 1).select(
        "id", (col("id") % 2).alias("key"), lit("wide").alias("payload")
    )
    rows.write.parquet(table_path(tmp_path, "rows"))
    deduplicated_df = deduplicate_within_batches(
        read_table(spark, tmp_path, "rows"), "key"
    )
    assert to_multiset(deduplicated_df) == Counter([(0, 0, "wide"), (1, 1, "wide")])
    assert get_physical_plan(deduplicated_df).count(
        "is_first(key#"
    ) == 1 and "MapInArrow" not in get_physical_plan(deduplicated_df)


def test_multi_file_tables_are_streamed_in_place(spark, awkward_dir, tmp_path):
    for name in ("license_snapshots", "owner_snapshots"):
        repartitioned_df = read_table(spark, awkward_dir, name).repartition(4)
        repartitioned_df.write.parquet(
            table_path(tmp_path, name), partitionBy=EXPORT_DATE
        )
    options = StreamOptions(files_per_batch=3, state_partitions=1)
    merged_df = stream_daily_merge(spark, str(tmp_path), str(tmp_path / "job"), options)
    assert_matches_reference_sql(merged_df, awkward_dir, "stream_daily_merge")
    assert (tmp_path / "job" / "arrivals" / "level-1").exists()


def test_status_changes_match_reference_after_log_compaction(
    spark, awkward_dir, tmp_path
):
    repartitioned_df = read_table(spark, awkward_dir, "license_updates").repartition(6)
    repartitioned_df.write.parquet(table_path(tmp_path, "license_updates"))
    changes_df = stream_status_changes(
        spark, str(tmp_path), pace=StreamOptions(files_per_batch=1, state_partitions=1)
    )
    assert_matches_reference_sql(changes_df, awkward_dir, "stream_status_changes")


def test_cli_processes_files_added_since_last_run(spark, awkward_dir, tmp_path):
    updates = pq.read_table(table_path(awkward_dir, "license_updates"))
    output_dir = tmp_path / "job"
    pq.write_table(
        pq.read_table(table_path(awkward_dir, "owner_export")),
        table_path(tmp_path, "owner_export"),
    )
    command = [
        "stream",
        "owner-enrichment",
        "--data",
        str(tmp_path),
        "--output",
        str(output_dir),
        "--state-partitions",
        "3",
    ]
    original_conf = spark.conf.getAll
    for batch in (updates[:200], updates[100:]):
        pq.write_to_dataset(batch, table_path(tmp_path, "license_updates"))
        assert main(command, spark) == 0

    result_df = create_live_job(
        spark, "owner-enrichment", str(tmp_path), str(output_dir)
    ).result()
    assert_matches_reference_sql(result_df, awkward_dir, "stream_owner_enrichment")
    assert len(list(output_dir.glob("checkpoint/state/0/[0-9]*"))) == 3
    assert any(
        output_dir.glob("checkpoint/state/0/0/*.changelog")
    ), "the state should be kept by RocksDB"
    assert spark.conf.getAll == original_conf
