"""Tests for stored dataset validation: failure conditions, error types and error precedence."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from licentia import errors
from licentia.model import (
    CLEAN_LICENSES,
    CLEAN_OWNERS,
    DATASETS,
    LICENSE_ARCHIVE,
    MERGED,
    OWNER_ARCHIVE,
)
from licentia.plans.refresh.datasets import (
    audit_datasets,
    default_manifest,
    validate_datasets,
)
from tests.support import to_multiset

VALID_DATA = {
    "account_number": ["7", ""],
    "license_id": [1, 2],
    "full_name": ["Vo", ""],
}


@pytest.fixture
def store(tmp_path):
    def write_dataset(name: str, columns: dict) -> str:
        (tmp_path / name).mkdir()
        pq.write_table(pa.table(columns), tmp_path / name / "part-0.parquet")
        return str(tmp_path / name)

    return write_dataset


@pytest.fixture
def manifest(store) -> dict[str, str]:
    return {name: store(name, VALID_DATA) for name in DATASETS}


def test_valid_datasets_pass_with_default_manifest_and_are_not_modified(
    spark, manifest, tmp_path
):
    def snapshot_files() -> dict:
        return {
            file: file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()
        }

    original_files = snapshot_files()
    assert default_manifest(str(tmp_path)) == manifest
    summary = validate_datasets(spark, str(tmp_path)).summary()
    assert summary["validated"] and summary["validated_datasets"] == list(DATASETS)
    expected = {
        "exists": True,
        "readable": True,
        "not_empty": True,
        "column_count": 3,
        "row_count": 2,
        "failure": None,
    }
    assert summary["results"][MERGED] == expected
    assert snapshot_files() == original_files


def test_manifest_requires_all_five_datasets(spark, manifest):
    del manifest[OWNER_ARCHIVE], manifest[CLEAN_OWNERS]
    with pytest.raises(ValueError, match=rf"\['{CLEAN_OWNERS}', '{OWNER_ARCHIVE}'\]"):
        audit_datasets(spark, manifest)


@pytest.mark.parametrize(
    ("location", "error", "built_in"),
    [
        ("absent", errors.MissingDataset, FileNotFoundError),
        ("junk/part-0.parquet", errors.NotAFolder, ValueError),
        ("no_data", errors.UnreadableDataset, RuntimeError),
        ("junk", errors.UnreadableDataset, RuntimeError),
        ("partly_junk", errors.UnreadableDataset, RuntimeError),
    ],
)
def test_invalid_location_raises_specific_error(
    spark, manifest, store, tmp_path, location, error, built_in
):
    store("partly_junk", VALID_DATA)
    for directory in ("no_data", "junk"):
        (tmp_path / directory).mkdir()
    # Simulate corruption by writing plain text to Parquet files.
    for file in ("junk/part-0.parquet", "partly_junk/part-1.parquet"):
        (tmp_path / file).write_text("not Parquet at all")
    with pytest.raises(built_in, match=LICENSE_ARCHIVE) as exc_info:
        validate_datasets(spark, manifest | {LICENSE_ARCHIVE: str(tmp_path / location)})
    assert exc_info.type is error


@pytest.mark.parametrize(
    ("dataset", "columns", "error"),
    [
        ("extra", {"a": pa.array([], pa.string())}, errors.EmptyDataset),
        (
            CLEAN_OWNERS,
            {"account_number": ["7"], "FULL_NAME": ["Vo"]},
            errors.MissingColumns,
        ),
        (MERGED, {"account_number": ["7"]}, errors.MissingColumns),
        (CLEAN_LICENSES, VALID_DATA | {"license_id": [1, None]}, errors.NullKeys),
        (MERGED, VALID_DATA | {"account_number": ["7", None]}, errors.NullKeys),
    ],
)
def test_invalid_data_raises_specific_error(
    spark, manifest, store, dataset, columns, error
):
    with pytest.raises(error, match=dataset):
        validate_datasets(spark, manifest | {dataset: store("faulty", columns)})


def test_owners_may_have_null_keys(spark, manifest, store):
    owners_path = store("owners", VALID_DATA | {"account_number": ["7", None]})
    assert audit_datasets(spark, manifest | {CLEAN_OWNERS: owners_path}).passed


def test_audit_reports_all_failures_and_prioritizes_structural_errors_over_null_keys(
    spark, manifest, store
):
    invalid_datasets = {
        CLEAN_LICENSES: store(
            "null_keys",
            {"account_number": [None, "7", None], "license_id": [1, None, None]},
        ),
        MERGED: store("no_keys", {"title": ["x"]}),
        "extra": store("no_rows", {"a": pa.array([], pa.string())}),
    }
    report = to_multiset(
        audit_datasets(spark, manifest | invalid_datasets)
        .report(spark)
        .filter("failure IS NOT NULL OR stops_run")
    )
    assert set(report) == {
        (CLEAN_LICENSES, 3, 2, "", 3, "null_key", False),
        (MERGED, 1, 1, "account_number,license_id", None, "missing_columns", True),
        ("extra", 0, 1, "", None, "empty", False),
    }
