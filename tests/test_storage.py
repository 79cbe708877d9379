"""Tests for batch-updated tables and the shared scratch directory."""

from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, lit, raise_error
from pyspark.sql.types import StructType

from licentia.operators.caching import cached
from licentia.session import run_concurrently
from licentia.sources.batch_tables import BatchLog, CompactedLog, KeyedTable
from licentia.sources.filesystem import Location
from licentia.sources.parquet import SPARK_FAILURES, write_dataset
from licentia.sources.scratch import (
    SHARED_FOLDER_SETTING,
    materialize,
    shared_folder,
    short_lived_scratch,
)
from licentia.sources.tables import repartition_small_scan
from tests.support import to_multiset, create_df, get_physical_plan, stops_before_commit

SCHEMA = "key string, value int"


def test_write_dataset_overwrites_existing_data(spark, tmp_path):
    path = str(tmp_path / "new" / "dataset")
    write_dataset(spark.range(100), path)
    assert (
        to_multiset(write_dataset(spark.range(1), path))
        == to_multiset(spark.read.parquet(path))
        == {(0,): 1}
    )


def test_repartitions_only_scans_with_few_files(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for num_files in (1, cores):
        scan_df = write_dataset(
            spark.range(0, 100, 1, num_files),
            str(tmp_path / f"{num_files} files, 100%"),
        )
        assert ("Exchange" in get_physical_plan(repartition_small_scan(scan_df))) == (
            2 * num_files < cores
        ) and repartition_small_scan(scan_df).count() == 100


def test_batch_log_append_is_atomic_and_idempotent(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), StructType.fromDDL(SCHEMA))
    assert log.read().collect() == []
    assert log.append(0, create_df(spark, SCHEMA, ("a", 1)))
    with stops_before_commit(), pytest.raises(InterruptedError):
        log.append(1, create_df(spark, SCHEMA, ("lost", 2)))
    assert to_multiset(log.read()) == {("a", 1): 1}
    assert log.append(1, create_df(spark, SCHEMA, ("b", 2)))
    assert not log.append(1, create_df(spark, SCHEMA, ("again", 3)))
    assert to_multiset(log.read_numbered()) == Counter([("a", 1, 0), ("b", 2, 1)])


def test_append_each_commits_batches_individually(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), StructType.fromDDL(SCHEMA))
    batch_schema = f"{SCHEMA}, batch int"
    with stops_before_commit(after=1), pytest.raises(InterruptedError):
        log.append_each(
            [1, 2, 3],
            create_df(spark, batch_schema, ("a", 1, 1), ("lost", 1, 2), ("lost", 1, 3)),
        )
    assert to_multiset(log.read()) == {("a", 1): 1}
    log.append_each(
        [1, 2, 3, 4],
        create_df(spark, batch_schema, ("again", 1, 1), ("b", 2, 2), ("unasked", 1, 5)),
    )
    assert log.batches() == [1, 2, 3, 4]
    assert to_multiset(log.read_numbered()) == Counter([("a", 1, 1), ("b", 2, 2)])


def test_commit_marker_listing_stays_bounded_for_large_logs(
    spark, tmp_path, monkeypatch
):
    for batch_id in range(25_000):
        marker_dir = (
            tmp_path / "_commits" / str(batch_id // 10_000) / str(batch_id // 100)
        )
        marker_dir.mkdir(parents=True, exist_ok=True)
        (marker_dir / f"{batch_id}-earlier").touch()
    listings, original_names = [], Location.names
    monkeypatch.setattr(
        Location,
        "names",
        lambda location: listings.append(original_names(location)) or listings[-1],
    )
    log = BatchLog(spark, str(tmp_path), StructType.fromDDL(SCHEMA))
    assert log.append(log.next_batch(), create_df(spark, SCHEMA, ("a", 1)))
    assert to_multiset(log.read_numbered(log.batches(after=24_999))) == {
        ("a", 1, 25_000): 1
    }
    assert sum(map(len, listings)) < 500


def test_compaction_limits_files_read_per_lookup(spark, tmp_path):
    log = CompactedLog(
        spark, str(tmp_path), StructType.fromDDL("part int, value int"), "part"
    )
    file_counts = []
    for batch_id in range(34):
        history_df = log.before(batch_id, [1, 7])
        file_counts.append(len(history_df.inputFiles()))
        log.append(
            batch_id,
            create_df(
                spark,
                "part int, value int",
                *((partition, batch_id) for partition in range(3)),
            ).coalesce(1),
        )
    assert to_multiset(history_df) == Counter((1, batch_id) for batch_id in range(33))
    assert max(file_counts) == 7 and file_counts[32] == 2


@pytest.mark.parametrize("compact_after", [2, 16])
def test_upsert_replaces_all_rows_for_matching_keys(spark, tmp_path, compact_after):
    table = KeyedTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["key"], compact_after
    )
    table.replace(
        0, create_df(spark, SCHEMA, ("a", 1), ("a", 2), ("b", 1), ("c", 1), (None, 1))
    )
    initial_df = table.read()
    table.upsert(1, create_df(spark, SCHEMA, ("a", 3), (None, 2), (None, 2)))
    table.upsert(
        5,
        create_df(spark, SCHEMA, ("b", None), ("a", None)).withColumn(
            "removed", lit(True)
        ),
    )
    table.upsert(6, create_df(spark, SCHEMA, ("a", 4)))
    assert not table.upsert(3, create_df(spark, SCHEMA, ("c", 9)))
    assert to_multiset(table.read()) == Counter(
        [("a", 4), ("c", 1), (None, 2), (None, 2)]
    )
    assert initial_df.count() == 5


def test_snapshot_is_rewritten_only_after_large_changes(spark, tmp_path):
    def make_df(num_rows: int, value: int):
        return spark.range(num_rows).select(
            col("id").cast("string").alias("key"), lit(value).alias("value")
        )

    table = KeyedTable(
        spark, str(tmp_path), StructType.fromDDL(SCHEMA), ["key"], compact_after=2
    )
    table.replace(0, make_df(50_000, 0))
    for batch_id, num_rows in enumerate([1, 1, 30_000, 1], start=1):
        table.upsert(batch_id, make_df(num_rows, batch_id))
    assert sorted(
        snapshot_dir.name for snapshot_dir in tmp_path.glob("snapshots/*/batch=*")
    ) == ["batch=0", "batch=4"]
    assert to_multiset(table.read(), "value") == {(0,): 20_000, (3,): 29_999, (4,): 1}


def test_materialize_writes_to_shared_folder_and_truncates_lineage(spark):
    materialized_df = materialize(
        spark.range(10).withColumn("noise", expr("uuid()")), "noise"
    )
    assert all(
        str(Path(shared_folder(spark))) in file for file in materialized_df.inputFiles()
    )
    assert to_multiset(materialized_df) == to_multiset(materialized_df)


def test_scratch_cleanup_removes_only_tables_created_in_scope(spark):
    retained_df = materialize(spark.range(3), "lasting")
    with short_lived_scratch(spark):
        temp_file = Location(spark, materialize(retained_df, "passing").inputFiles()[0])
        assert temp_file.exists()
    assert not temp_file.exists() and retained_df.count() == 3


def test_cluster_requires_shared_folder_setting():
    def make_mock_session(master: str, **conf: str):
        return SimpleNamespace(
            conf=conf,
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
        )

    assert (
        shared_folder(
            make_mock_session("yarn", **{SHARED_FOLDER_SETTING: "hdfs:///work"})
        )
        == "hdfs:///work"
    )
    assert Path(shared_folder(make_mock_session("local[2]"))).is_dir()
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
            shared_folder(make_mock_session(master))


def test_cached_counts_rows_and_unpersists_even_on_failure(spark):
    valid_df = spark.range(7)
    failing_df = spark.range(3).select(raise_error("stop"))
    with cached({"sound": valid_df}) as counts:
        assert counts == {"sound": 7} and valid_df.storageLevel.useDisk
    with pytest.raises(SPARK_FAILURES), cached(
        {"sound": valid_df, "failing": failing_df}
    ):
        pass
    assert not valid_df.storageLevel.useDisk and not failing_df.storageLevel.useDisk


def test_run_concurrently_waits_for_all_jobs_before_raising(spark):
    completed_counts = []

    def run_job(num_rows: int) -> None:
        completed_counts.append(1 / num_rows and spark.range(num_rows).count())

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, run_job, [0, 5, 6])
    assert sorted(completed_counts) == [5, 6]
