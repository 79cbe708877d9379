"""Test the jobs that build the five datasets from CSV, directly and through the CLI. All data is synthetic."""

import json
from collections import Counter
from datetime import date
from pathlib import Path
from unittest.mock import DEFAULT, patch

import pyarrow.parquet as pq
import pytest

from licentia.cli import main
from licentia.errors import EmptyDataset, MissingColumns
from licentia.model import (
    CLEAN_LICENSES,
    CLEAN_OWNERS,
    DATASETS,
    LICENSE_ARCHIVE,
    LICENSES,
    MERGED,
    OWNER_ARCHIVE,
    OWNERS,
)
from licentia.plans.refresh import jobs
from licentia.plans.refresh.datasets import refresh_from_tables
from licentia.session import run_with_retries
from licentia.sources.landing import LandingZone
from licentia.sources.parquet import SPARK_FAILURES, write_dataset
from tests.support import to_multiset

OWNERS_CSV = """\
Account Number,Legal Name,Owner First Name,Owner Middle Initial,Owner Last Name,Title
1,ACME LLC,JANE,q,O'BRIEN,PRESIDENT
1,ACME LLC," jane ",Q,o'brien,PRESIDENT
1,ACME LLC,MARY ANN,,SMITH-JONES,SECRETARY
2,BETA INC,,,,SHAREHOLDER
007,GAMMA CO,LEE,,PARK,MEMBER
9,NO LICENSE LTD,SAM,,DOE,MEMBER
,NO KEY LTD,KIM,,ROE,MEMBER
"""
LICENSES_CSV = """\
LICENSE ID,ACCOUNT NUMBER,LEGAL NAME,WARD,DATE ISSUED,LATITUDE
10,1,"Acme ""A"", LLC",42,01/05/2020,41.88
010," 1 ","Acme ""A"", LLC",42,01/05/2020,41.880
11,2,,7.6,1/5/2020,n/a
12,2,"  ",3,02/30/2020,
13,007,"Gamma
Co",5,02/29/2020,41.9
14,"  ",Blank Key,,,
x15,1,Bad Id,1,01/05/2020,41.1
16,,No Key,1,01/05/2020,41.1
"""
ACME = ("1", 'Acme "A", LLC', 10, 42, date(2020, 1, 5), 41.88)
NULL_OWNER = (None,) * 5
MERGED_ROWS = Counter(
    [
        (*ACME, "Jane", "Q", "O'brien", "PRESIDENT", "O'brien, Jane Q"),
        (*ACME, "Mary Ann", None, "Smith-jones", "SECRETARY", "Smith-jones, Mary Ann"),
        ("2", "BETA INC", 11, None, None, None, None, None, None, "SHAREHOLDER", ""),
        ("2", "", 12, 3, None, None, None, None, None, "SHAREHOLDER", ""),
        ("007", "Gamma\nCo", 13, 5, date(2020, 2, 29), 41.9, *NULL_OWNER),
        ("", "Blank Key", 14, None, None, None, *NULL_OWNER),
    ]
)
ROW_COUNTS = {
    OWNER_ARCHIVE: 7,
    LICENSE_ARCHIVE: 8,
    CLEAN_OWNERS: 6,
    CLEAN_LICENSES: 5,
    MERGED: 6,
}


def write_exports(
    folder: Path, owners: str = OWNERS_CSV, licenses: str = LICENSES_CSV
) -> tuple[str, str]:
    folder.mkdir(parents=True, exist_ok=True)
    (folder / "owners.csv").write_text(owners)
    (folder / "licenses.csv").write_text(licenses)
    return str(folder / "owners.csv"), str(folder / "licenses.csv")


@pytest.fixture
def exports(tmp_path) -> tuple[str, str]:
    return write_exports(tmp_path / "exports")


@pytest.fixture
def root(tmp_path) -> str:
    return str(tmp_path / "not" / "yet" / "there")


def test_build_writes_five_datasets_and_overwrites_previous_output(
    spark, exports, root, tmp_path
):
    jobs.build_datasets(
        spark,
        *write_exports(tmp_path / "old", licenses=LICENSES_CSV + "99,9,Gone,,,\n"),
        root,
    )
    manifest = jobs.build_datasets(spark, *exports, root)
    output_dfs = {name: spark.read.parquet(path) for name, path in manifest.items()}

    assert list(manifest) == list(DATASETS)
    assert {name: df.count() for name, df in output_dfs.items()} == ROW_COUNTS
    assert to_multiset(output_dfs[MERGED]) == MERGED_ROWS
    assert output_dfs[MERGED].columns[:3] == [
        "account_number",
        "legal_name",
        "license_id",
    ]
    assert output_dfs[OWNER_ARCHIVE].dtypes[:2] == [
        ("Account Number", "int"),
        ("Legal Name", "string"),
    ]
    assert ("010", " 1 ") in to_multiset(
        output_dfs[LICENSE_ARCHIVE], "LICENSE ID", "ACCOUNT NUMBER"
    )
    parts = [pq.read_metadata(file) for file in Path(root).glob("*/*.parquet")]
    assert {
        part.row_group(0).column(0).compression for part in parts if part.num_rows
    } == {"SNAPPY"}


def test_string_join_keys_match_accounts_with_leading_zeros(spark, exports, root):
    merged_df = spark.read.parquet(
        jobs.build_datasets(spark, *exports, root, text_keys=True)[MERGED]
    )
    assert (13, "Park, Lee") in to_multiset(merged_df, "license_id", "full_name")


def test_one_padded_key_breaks_owner_join_with_inferred_schema(spark, root, tmp_path):
    manifest = jobs.build_datasets(
        spark, *write_exports(tmp_path, OWNERS_CSV + " 3 ,PADDED,,,,\n"), root
    )
    assert to_multiset(spark.read.parquet(manifest[MERGED]), "full_name") == {
        (None,): 5
    }


def test_archive_job_writes_only_archive_datasets(spark, exports, root):
    manifest = jobs.archive_exports(spark, *exports, root)
    assert {
        name: spark.read.parquet(path).count() for name, path in manifest.items()
    } == {
        OWNER_ARCHIVE: 7,
        LICENSE_ARCHIVE: 8,
    }


@pytest.mark.parametrize(
    "job", [jobs.build_datasets, jobs.standalone_build, jobs.validated_refresh]
)
def test_malformed_license_record_aborts_job(spark, root, tmp_path, job):
    with pytest.raises(SPARK_FAILURES):
        job(spark, *write_exports(tmp_path, licenses=LICENSES_CSV + "17,1\n"), root)
    assert not (Path(root) / MERGED).exists()


def test_refresh_deletes_landing_files_after_validation_passes(spark, root):
    landing = LandingZone(spark, root)
    folder = Path(landing.path("files"))
    exports = write_exports(folder)
    (folder / "owners.csv.part").write_text("Account Nu")
    run = jobs.validated_refresh(spark, *exports, root, landing=landing)
    assert run.inputs_retired and sorted(
        path.name for path in Path(root).iterdir()
    ) == sorted(DATASETS)
    assert run.removed == [str(folder)]
    assert to_multiset(
        run.report(spark), "dataset", "row_count", "validated"
    ) == Counter((name, row_count, True) for name, row_count in ROW_COUNTS.items())


def test_failed_validation_raises_and_keeps_landing_files(spark, root):
    landing = LandingZone(spark, root)
    exports = write_exports(
        Path(landing.path("files")), licenses="LICENSE ID,ACCOUNT NUMBER\nx1,1\n"
    )
    with pytest.raises(EmptyDataset, match=CLEAN_LICENSES):
        jobs.validated_refresh(spark, *exports, root, landing=landing)
    assert all(Path(export).exists() for export in exports)


def test_refresh_keeps_exports_outside_landing_zone(spark, exports, root):
    run = jobs.validated_refresh(spark, *exports, root)
    assert run.audit.passed and run.removed == [] and not run.inputs_retired
    assert all(Path(export).exists() for export in exports)


@pytest.mark.parametrize("cache", [False, True])
def test_standalone_build_counts_inputs_and_propagates_nulls_in_full_name(
    spark, exports, root, cache
):
    with patch.object(jobs, "cached", wraps=jobs.cached) as cache_spy:
        manifest, input_counts = jobs.standalone_build(
            spark, *exports, root, cache=cache
        )
    assert input_counts == {OWNERS: 7, LICENSES: 8} and cache_spy.called == cache
    assert to_multiset(spark.read.parquet(manifest[MERGED]), "full_name") == {
        ("O'brien,Jane Q",): 1,
        (None,): 5,
    }


@pytest.mark.parametrize("stopped_at", DATASETS)
def test_retry_recovers_from_any_interrupted_write(spark, exports, root, stopped_at):
    pending_failures = [stopped_at]

    def flaky_sink(df, path: str):
        if Path(path).name in pending_failures:
            write_dataset(df.union(df), path)
            raise InterruptedError(pending_failures.pop())
        return write_dataset(df, path)

    raw_dfs = jobs.read_exports(spark, *exports)
    _, audit = refresh_from_tables(*raw_dfs, root, pause_seconds=0, sink=flaky_sink)
    assert not pending_failures
    assert {
        finding.dataset: finding.row_count for finding in audit.enforce().findings
    } == ROW_COUNTS


@pytest.mark.parametrize(("error", "attempts"), [(OSError, 4), (MissingColumns, 1)])
def test_job_retries_three_times_except_on_data_errors(error, attempts):
    calls = []

    def failing_job():
        calls.append(None)
        raise error

    with pytest.raises(error):
        run_with_retries(failing_job, pause_seconds=0)
    assert len(calls) == attempts


def test_downloads_get_final_name_only_when_complete(spark, exports, root, tmp_path):
    landing = LandingZone(spark, root)
    folder = Path(landing.download(OWNERS, [Path(exports[0]).as_uri()] * 2))
    assert [file.read_text() for file in folder.iterdir()] == [OWNERS_CSV] * 2
    with pytest.raises(SPARK_FAILURES):
        landing.download(
            LICENSES, [(tmp_path / "absent.csv").as_uri()], pause_seconds=0
        )
    assert not list(Path(landing.path(LICENSES)).glob("*.csv"))


def test_refresh_downloads_urls_and_deletes_only_downloaded_copies(
    spark, exports, root, monkeypatch
):
    monkeypatch.setattr("licentia.sources.landing.WEB_SCHEMES", ("file://",))
    run = jobs.validated_refresh(
        spark, *(Path(export).as_uri() for export in exports), root
    )
    assert to_multiset(spark.read.parquet(run.manifest[MERGED])) == MERGED_ROWS
    assert {Path(folder).name: Path(folder).exists() for folder in run.removed} == {
        OWNERS: False,
        LICENSES: False,
    }
    assert all(Path(export).exists() for export in exports)


def test_successful_retry_deletes_landing_files_from_failed_attempt(
    spark, exports, root, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr("licentia.sources.landing.WEB_SCHEMES", ("file://",))
    monkeypatch.setattr(
        "licentia.sources.landing.shared_folder", lambda _: str(tmp_path / "shared")
    )
    owners, licenses = (Path(export).as_uri() for export in exports)
    command = ["refresh", "--owners", owners, "--licenses", licenses, "--output", root]
    with patch.object(
        jobs,
        "build_datasets",
        wraps=jobs.build_datasets,
        side_effect=[OSError("stopped"), DEFAULT],
    ):
        assert main([*command, "--retries", "1", "--retry-pause", "0"], spark) == 0
    assert json.loads(capsys.readouterr().out)["inputs_retired"]
    assert sorted(path.name for path in Path(root).iterdir()) == sorted(DATASETS)
    assert not any((tmp_path / "shared").iterdir())


@pytest.mark.parametrize("command", ["refresh", "build", "standalone"])
def test_cli_builds_then_validates(spark, exports, root, capsys, command):
    assert (
        main(
            [
                command,
                "--owners",
                exports[0],
                "--licenses",
                exports[1],
                "--output",
                root,
            ],
            spark,
        )
        == 0
    )
    assert MERGED in capsys.readouterr().out
    assert main(["validate", "--output", root], spark) == 0
    assert json.loads(capsys.readouterr().out)["results"][MERGED]["row_count"] == 6


def test_cli_exits_with_code_one_on_data_error(spark, root, capsys):
    assert main(["validate", "--output", root], spark) == 1
    assert f"MissingDataset: {OWNER_ARCHIVE}" in capsys.readouterr().err


def test_cli_writes_named_query_result(spark, awkward_dir, root, capsys):
    assert (
        main(
            ["query", "cast_loss_report", "--data", awkward_dir, "--output", root],
            spark,
        )
        == 0
    )
    assert (
        json.loads(capsys.readouterr().out)["rows"]
        == spark.read.parquet(root).count()
        == 17
    )


def test_query_reuses_stored_state_and_never_overwrites_output(
    spark, awkward_dir, empty_dir, tmp_path
):
    def run_query(data_dir: str, output_name: str) -> Counter:
        path_args = [
            "--data",
            data_dir,
            "--output",
            str(tmp_path / output_name),
            "--store",
            str(tmp_path / "store"),
        ]
        assert main(["query", "approx_daily_distinct", *path_args], spark) == 0
        return to_multiset(spark.read.parquet(str(tmp_path / output_name)))

    first_result = run_query(awkward_dir, "first")
    assert first_result and run_query(empty_dir, "second") == first_result
    with pytest.raises(SPARK_FAILURES, match="PATH_ALREADY_EXISTS"):
        run_query(empty_dir, "first")
