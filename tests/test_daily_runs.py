"""Tests for daily refresh runs over archived downloads and publishing successful runs, using synthetic data."""

import json
from collections import Counter, defaultdict
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from licentia.cli import main
from licentia.model import CLEAN_OWNERS, DATASETS, EXPORT_DATE, LICENSES, MERGED, OWNERS
from licentia.plans.intake.queries import csv_infer_types
from licentia.plans.refresh import daily, jobs, queries
from licentia.plans.refresh.daily import daily_output_path
from licentia.plans.refresh.datasets import (
    default_manifest,
    validate_datasets,
    write_datasets,
)
from licentia.plans.refresh.publication import Publication
from licentia.plans.registry.cleaning import OWNER_SPEC
from licentia.sources.tables import read_table
from tests.support import (
    assert_matches_reference_sql,
    to_multiset,
    stops_before_commit,
    write_tables,
)

OWNER_HEADER = "Account Number,Owner First Name,Owner Middle Initial,Owner Last Name\n"
LICENSE_HEADER = "LICENSE ID,ACCOUNT NUMBER\n"
GOOD_OWNERS = OWNER_HEADER + "7,ANN,,VO\n007,BO,,VO\n8,CY\n"
GOOD_LICENSES = LICENSE_HEADER + "1,7\n01,7\n2,007\nx,8\n"
NULL_COUNTS = (None,) * 5

# Day of July -> (owner files, license files, expected run result).
DAILY_CASES = {
    1: ([GOOD_OWNERS], [GOOD_LICENSES], ("ok", 3, 2, 3, 1, 6)),
    2: (
        [GOOD_OWNERS, OWNER_HEADER + " 9 ,,,\n"],
        [GOOD_LICENSES],
        ("ok", 4, 2, 2, 2, 6),
    ),
    3: (
        [GOOD_OWNERS, OWNER_HEADER + "A1,,,\n"],
        [GOOD_LICENSES, 'Zip,account number , license id\n"a\nb",7,1\n'],
        ("ok", 4, 3, 3, 0, 7),
    ),
    4: ([], [GOOD_LICENSES + "short\n"], ("missing_input", *NULL_COUNTS)),
    5: (
        [GOOD_OWNERS],
        [GOOD_LICENSES + "short\n", "LICENSE-ID,ACCOUNT NUMBER\n"],
        ("bad_header", *NULL_COUNTS),
    ),
    6: (
        [GOOD_OWNERS, "Title, TITLE," + OWNER_HEADER],
        [GOOD_LICENSES],
        ("bad_header", *NULL_COUNTS),
    ),
    7: (
        [GOOD_OWNERS],
        [GOOD_LICENSES, LICENSE_HEADER + "1,7,long\n"],
        ("malformed_csv", *NULL_COUNTS),
    ),
    8: ([GOOD_OWNERS], [LICENSE_HEADER + "x,7\n"], ("empty_dataset", 3, 0, 0, 0, 6)),
    9: ([OWNER_HEADER], [GOOD_LICENSES], ("empty_dataset", 0, 2, 2, 2, 6)),
}


def july_date(day: int) -> date:
    return date(2026, 7, day)


def write_downloads(data_dir: Path, *downloads: tuple[int, str, str]) -> str:
    """Write a data directory with one completed download per (day of July, dataset, content) tuple."""
    files = (
        {
            "file_id": file_id,
            "dataset": dataset,
            EXPORT_DATE: july_date(day),
            "file_name": "a.csv",
            "content": content,
        }
        for file_id, (day, dataset, content) in enumerate(downloads)
    )
    return write_tables(data_dir, export_files=files)


def make_valid_downloads(*days: int) -> list[tuple[int, str, str]]:
    return [
        (day, *export)
        for day in days
        for export in ((OWNERS, GOOD_OWNERS), (LICENSES, GOOD_LICENSES))
    ]


@pytest.fixture(scope="module")
def downloads_dir(spark, tmp_path_factory) -> str:
    files = [
        {
            "dataset": dataset,
            EXPORT_DATE: july_date(day),
            "file_name": name,
            "content": content,
        }
        for day, (owners, licenses, _) in DAILY_CASES.items()
        for dataset, contents in ((OWNERS, owners), (LICENSES, licenses))
        for name, content in [
            *(("a.csv", content) for content in contents),
            ("a.csv.part", 'cut,"off'),
        ]
    ]
    files_with_ids = (file | {"file_id": file_id} for file_id, file in enumerate(files))
    return write_tables(
        tmp_path_factory.mktemp("downloads"), export_files=files_with_ids
    )


def test_each_day_reports_first_error_without_blocking_other_days(
    spark, downloads_dir, tmp_path
):
    runs = queries.daily_refresh_runs(spark, downloads_dir, str(tmp_path))
    assert to_multiset(runs) == Counter(
        (july_date(day), *expected) for day, (*_, expected) in DAILY_CASES.items()
    )
    assert_matches_reference_sql(runs, downloads_dir, "daily_refresh_runs")
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        str(july_date(day)) for day in (1, 2, 3, 8, 9)
    ]
    assert sorted(
        path.name for path in (tmp_path / str(july_date(8))).iterdir()
    ) == sorted(DATASETS)


def test_publishes_latest_successful_day_with_nulls_for_missing_columns(
    spark, downloads_dir
):
    assert to_multiset(queries.last_good_publish(spark, downloads_dir)) == {
        (july_date(3), "7", 1, *NULL_COUNTS, "Vo, Ann"): 2,
        (july_date(3), "007", 2, *NULL_COUNTS, "Vo, Bo"): 1,
    }


def test_columns_with_empty_or_punctuated_headers_pass_through(spark, tmp_path):
    licenses = "LICENSE ID,ACCOUNT NUMBER,No. (old),`x`,\n1,7,a,b,c\n1,7,a,b,d\n"
    data_dir = write_downloads(
        tmp_path, (1, OWNERS, GOOD_OWNERS), (1, LICENSES, licenses)
    )
    assert to_multiset(queries.daily_refresh_runs(spark, data_dir)) == {
        (july_date(1), "ok", 3, 2, 4, 0, 9): 1
    }


def test_new_owner_column_conflicting_with_numeric_license_column_does_not_fail(
    spark, tmp_path
):
    owners = "Ward," + OWNER_HEADER + "n/a,7,ANN,,VO\n"
    licenses = "WARD," + LICENSE_HEADER + ",1,7\n"
    data_dir = write_downloads(
        tmp_path, (1, OWNERS, owners), (1, LICENSES, licenses), *make_valid_downloads(2)
    )
    publication = Publication(spark, str(tmp_path / "published"))
    runs = publication.refresh(read_table(spark, data_dir, "export_files"))
    assert runs == [
        (july_date(1), "ok", 1, 1, 1, 0, 7),
        (july_date(2), "ok", 3, 2, 3, 1, 6),
    ]
    assert publication.current().export_date == july_date(2)


def test_failed_write_does_not_block_other_days_and_is_retried(
    spark, tmp_path, monkeypatch
):
    def write_or_fail(owners, licenses, root: str) -> dict[str, str]:
        if not root.endswith(str(july_date(2))):
            raise OSError("no space left")
        return write_datasets(owners, licenses, root)

    files = read_table(
        spark, write_downloads(tmp_path, *make_valid_downloads(1, 2, 3)), "export_files"
    )
    publication = Publication(spark, str(tmp_path / "published"))
    with monkeypatch.context() as patched:
        patched.setattr(daily, "write_datasets", write_or_fail)
        assert [run.outcome for run in publication.refresh(files)] == [
            "failed",
            "ok",
            "failed",
        ]
    assert publication.current().export_date == july_date(2)
    assert [run[:2] for run in publication.refresh(files)] == [(july_date(3), "ok")]


def test_late_arriving_file_republishes_its_day(spark, tmp_path):
    output_dir = str(tmp_path / "published")
    late_file = (1, LICENSES, LICENSE_HEADER + "3,8\n")
    assert (
        queries.last_good_publish(
            spark, write_downloads(tmp_path, *make_valid_downloads(1)), output_dir
        ).count()
        == 3
    )
    assert (
        queries.last_good_publish(
            spark,
            write_downloads(tmp_path, *make_valid_downloads(1), late_file),
            output_dir,
        ).count()
        == 4
    )


def test_file_jobs_and_daily_runs_infer_same_owner_key_type(spark, tmp_path):
    key_cases = {
        "8": ("int", "7"),
        "12d": ("string", "007"),
        "5F": ("string", "007"),
        "1e3": ("double", "7.0"),
    }
    key_cases[" 8 "] = ("double", "7.0")
    owners = {
        day: f"{OWNER_HEADER}007,ANN,,VO\n{key},BO,,VO\n"
        for day, key in enumerate(key_cases, 1)
    }
    files = [
        (day, *export)
        for day in owners
        for export in ((OWNERS, owners[day]), (LICENSES, GOOD_LICENSES))
    ]
    data_dir = write_downloads(tmp_path, *files)
    queries.daily_refresh_runs(spark, data_dir, str(tmp_path))
    key_types = csv_infer_types(spark, data_dir).filter(
        "column_name = 'account_number'"
    )
    type_by_date = {row.export_date: row.inferred_type for row in key_types.collect()}
    for day, (expected_type, expected_key) in enumerate(key_cases.values(), 1):
        (tmp_path / f"{day}.csv").write_text(owners[day])
        file_df = OWNER_SPEC.cleaned(
            jobs.read_exports(spark, *[str(tmp_path / f"{day}.csv")] * 2)[0]
        )
        manifest = default_manifest(daily_output_path(str(tmp_path), july_date(day)))
        assert to_multiset(file_df) == to_multiset(
            spark.read.parquet(manifest[CLEAN_OWNERS])
        )
        assert type_by_date[july_date(day)] == expected_type and (
            expected_key,
        ) in to_multiset(file_df, "account_number")


def test_cli_reports_runs_and_release(spark, tmp_path, capsys):
    data_dir = write_downloads(
        tmp_path, *make_valid_downloads(1), (2, OWNERS, GOOD_OWNERS)
    )
    assert (
        main(
            ["publish", "--data", data_dir, "--output", str(tmp_path / "published")],
            spark,
        )
        == 0
    )
    summary = json.loads(capsys.readouterr().out)
    assert [run["outcome"] for run in summary["runs"]] == ["ok", "missing_input"]
    assert summary["published"]["export_date"] == str(july_date(1))
    assert spark.read.parquet(summary["published"]["manifest"][MERGED]).count() == 3


def test_failed_and_interrupted_runs_leave_release_unchanged(
    spark, downloads_dir, tmp_path
):
    files = read_table(spark, downloads_dir, "export_files")
    publication = Publication(spark, str(tmp_path))

    def refresh(*days: int) -> None:
        publication.refresh(files.filter(F.day(EXPORT_DATE).isin(*days)))

    refresh(4)
    assert publication.current() is None
    refresh(1)
    release = publication.current()
    with stops_before_commit(), pytest.raises(InterruptedError):
        refresh(2)
    refresh(1, 8)
    assert (
        publication.current() == release
        and validate_datasets(spark, release.manifest).passed
    )
    refresh(2)
    assert (
        publication.current().export_date == july_date(2)
        and validate_datasets(spark, release.manifest).passed
    )
    assert sorted(publication.runs().select("batch", "outcome").collect()) == list(
        enumerate(["missing_input", "ok", "empty_dataset", "ok"])
    )


def test_sample_daily_run_matches_build_from_csv_files(spark, sample_dir, tmp_path):
    exports = defaultdict(lambda: defaultdict(list))
    for file in (
        read_table(spark, sample_dir, "export_files")
        .filter(col("file_name").endswith(".csv"))
        .collect()
    ):
        exports[file.export_date][file.dataset].append(file.content)
    runs = queries.daily_refresh_runs(
        spark, sample_dir, str(tmp_path / "runs")
    ).collect()

    def has_consistent_headers(day: date) -> bool:
        return all(
            len({text.splitlines()[0] for text in texts}) == 1
            for texts in exports[day].values()
        )

    comparable_runs = [
        run
        for run in runs
        if run.outcome == "ok" and has_consistent_headers(run.export_date)
    ]
    assert comparable_runs
    for run in comparable_runs:
        day_dir = tmp_path / str(run.export_date)
        for dataset, texts in exports[run.export_date].items():
            (day_dir / dataset).mkdir(parents=True)
            for index, text in enumerate(texts):
                Path(day_dir, dataset, f"{index}.csv").write_bytes(text.encode())
        build_manifest = jobs.build_datasets(
            spark, str(day_dir / OWNERS), str(day_dir / LICENSES), str(day_dir)
        )
        run_manifest = default_manifest(
            daily_output_path(str(tmp_path / "runs"), run.export_date)
        )
        actual_df, expected_df = (
            spark.read.parquet(manifest[MERGED])
            for manifest in (run_manifest, build_manifest)
        )
        assert (
            actual_df.columns == expected_df.columns
            and actual_df.count() == run.merged_rows
        )
        columns = (
            "account_number",
            "license_id",
            "business_activity",
            "date_issued",
            "title",
            "full_name",
        )
        assert to_multiset(actual_df, *columns) == to_multiset(expected_df, *columns)
