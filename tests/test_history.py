"""Tests for incremental, repeated and interrupted table loads from the exports and the update feed."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from licentia.errors import MissingDataset
from licentia.model import CLEAN_LICENSES, EXPORT_DATE
from licentia.operators.snapshots import (
    export_checksums,
    export_dates,
    filter_export_dates,
)
from licentia.plans.history.backfill import DailyMergedTable
from licentia.plans.history.daily_tables import LicenseHistory, MergedTable
from licentia.plans.history.queries import incremental_merge
from licentia.plans.history.updates import LicenseTable
from licentia.plans.quality.queries import license_quarantine
from licentia.plans.registry.cleaning import merge_exports
from licentia.plans.registry.inputs import read_cleaned_licenses, read_raw_snapshots
from licentia.sources.tables import read_table
from tests.support import (
    assert_matches_reference_sql,
    to_multiset,
    create_df,
    stops_before_commit,
)


def test_incremental_history_load_matches_full_load(spark, awkward_dir, tmp_path):
    snapshots, _ = read_raw_snapshots(spark, awkward_dir)
    history = LicenseHistory(spark, str(tmp_path))
    for day in export_dates(snapshots):
        assert history.load(filter_export_dates(snapshots, [day])) == [day]
    assert history.load(snapshots) == []
    assert_matches_reference_sql(history.read(), awkward_dir, "license_history")


def test_merged_table_matches_full_rebuild_after_each_day(spark, awkward_dir, tmp_path):
    exports = read_raw_snapshots(spark, awkward_dir)
    days = export_dates(*exports)
    table = MergedTable(spark, str(tmp_path))
    for count, day in enumerate(days, start=1):
        assert table.apply(
            *(filter_export_dates(export, days[:count][-2:]) for export in exports)
        ) == [day]
        rebuilt = merge_exports(
            *(
                filter_export_dates(export, [day]).drop(EXPORT_DATE)
                for export in exports
            )
        )
        assert to_multiset(table.read()) == to_multiset(rebuilt)
    assert table.apply(*exports) == []


def test_merged_table_requires_last_applied_exports(spark, awkward_dir, tmp_path):
    exports = read_raw_snapshots(spark, awkward_dir)
    first_day, *later_days = export_dates(*exports)
    table = MergedTable(spark, str(tmp_path))
    table.apply(*(filter_export_dates(export, [first_day]) for export in exports))
    with pytest.raises(MissingDataset, match=str(first_day)):
        table.apply(*(filter_export_dates(export, later_days) for export in exports))


def test_history_with_late_arriving_exports_and_rows_matches_full_load(
    spark, awkward_dir, tmp_path
):
    snapshots, _ = read_raw_snapshots(spark, awkward_dir)
    first_day, *on_time_days, partial_day, last_day = export_dates(snapshots)
    history = LicenseHistory(spark, str(tmp_path))
    history.load(filter_export_dates(snapshots, [*on_time_days, last_day]))
    history.load(
        filter_export_dates(snapshots, [partial_day]).filter(F.hash("license_id") > 0)
    )
    with stops_before_commit(after=1), pytest.raises(InterruptedError):
        history.load(filter_export_dates(snapshots, [first_day]))
    assert history.load(filter_export_dates(snapshots, [partial_day])) == [partial_day]
    assert history.load(snapshots) == [first_day]
    assert_matches_reference_sql(history.read(), awkward_dir, "license_history")


def test_merged_table_and_changes_with_late_arriving_export_match_full_load(
    spark, awkward_dir, tmp_path
):
    exports = read_raw_snapshots(spark, awkward_dir)
    first_day, delayed_day, *later_days = export_dates(*exports)
    table = MergedTable(spark, str(tmp_path))
    table.apply(
        *(filter_export_dates(export, [first_day, *later_days]) for export in exports)
    )
    expected = to_multiset(table.read())
    with stops_before_commit(after=2), pytest.raises(InterruptedError):
        table.apply(*exports)
    assert table.apply(*exports) == [delayed_day, *later_days]
    assert to_multiset(table.read()) == expected
    assert_matches_reference_sql(
        incremental_merge(spark, awkward_dir, str(tmp_path)),
        awkward_dir,
        "incremental_merge",
    )


def test_export_checksums_depend_on_content_not_layout(spark):
    day = date(2026, 7, 1)

    def make_export(*rows):
        return create_df(
            spark,
            f"{EXPORT_DATE} date, a string, b string",
            *((day, *row) for row in rows),
        )

    rows = [("x", None), ("y", "z")]
    reordered_df = make_export(*reversed(rows)).select(
        "b", lit(None).cast("string").alias("added"), "a", EXPORT_DATE
    )
    modified_dfs = (
        make_export((None, "x"), rows[1]),
        make_export(*rows, rows[0], rows[0]),
        make_export(("x", ""), rows[1]),
    )
    baseline, reordered, *modified = export_checksums(
        make_export(*rows), reordered_df, *modified_dfs
    )[day]
    assert baseline == reordered and len({baseline, *modified}) == 4
    assert export_checksums(make_export(*rows), make_export()) == {}


def test_corrected_export_with_same_row_count_replaces_original(
    spark, awkward_dir, tmp_path
):
    licenses, owners = read_raw_snapshots(spark, awkward_dir)
    last_day = export_dates(licenses, owners)[-1]

    def nullify_on_last_day(export, column_name):
        return export.withColumn(
            column_name, when(col(EXPORT_DATE) != last_day, col(column_name))
        )

    history = LicenseHistory(spark, str(tmp_path / "history"))
    table = MergedTable(spark, str(tmp_path / "merged"))
    history.load(nullify_on_last_day(licenses, "legal_name"))
    assert history.load(licenses) == [last_day]
    assert_matches_reference_sql(history.read(), awkward_dir, "license_history")
    table.apply(licenses, nullify_on_last_day(owners, "owner_last_name"))
    assert table.apply(licenses, owners) == [last_day]
    assert_matches_reference_sql(
        incremental_merge(spark, awkward_dir, str(tmp_path / "merged")),
        awkward_dir,
        "incremental_merge",
    )


def test_upsert_handles_out_of_order_replayed_and_interrupted_batches(
    spark, awkward_dir, tmp_path
):
    updates = read_table(spark, awkward_dir, "license_updates")
    table = LicenseTable(spark, str(tmp_path))
    is_recent = col("updated_at") >= "2026-07-03"
    table.start_from(read_cleaned_licenses(spark, awkward_dir))
    table.apply(updates.filter(is_recent))
    rows_before = to_multiset(table.read())
    with stops_before_commit(), pytest.raises(InterruptedError):
        table.apply(updates.filter(~is_recent))
    assert to_multiset(table.read()) == rows_before
    for batch in (updates.filter(~is_recent), updates.filter(is_recent), updates):
        table.apply(batch)
    assert_matches_reference_sql(table.read(), awkward_dir, "license_upsert")


def test_reprocessing_one_day_leaves_other_partitions_unchanged(
    spark, awkward_dir, tmp_path
):
    licenses, owners = read_raw_snapshots(spark, awkward_dir)
    day = date(2026, 7, 4)
    table = DailyMergedTable(spark, str(tmp_path))

    def list_other_partition_files() -> set[Path]:
        return {
            file
            for file in tmp_path.glob("*/*.parquet")
            if str(day) not in file.parent.name
        }

    table.backfill(licenses, owners)
    other_files = list_other_partition_files()
    other_rows = to_multiset(table.read().filter(col(EXPORT_DATE) != day))
    table.redo(day, licenses, owners.limit(0))
    assert set(to_multiset(filter_export_dates(table.read(), [day]), "full_name")) == {
        (None,)
    }
    table.redo(day, licenses.limit(0), owners)
    assert (
        to_multiset(table.read()) == other_rows
        and list_other_partition_files() == other_files
    )


def test_quarantine_writes_accepted_and_rejected_rows(spark, awkward_dir, tmp_path):
    rejected = license_quarantine(spark, awkward_dir, str(tmp_path))
    assert len(to_multiset(rejected, "reason")) == 5
    assert_matches_reference_sql(
        spark.read.parquet(str(tmp_path / CLEAN_LICENSES)),
        awkward_dir,
        "clean_licenses",
    )
