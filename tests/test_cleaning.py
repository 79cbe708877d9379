"""Tests for table-level data cleaning."""

import math
from collections import Counter
from datetime import date
from itertools import product

import pytest

from licentia.errors import CollidingColumns, MissingColumns
from licentia.model import LICENSE_TYPES
from licentia.operators.cleaning import (
    normalize_column_names,
    select_from_distinct_rows,
    drop_null_keys,
    trim_strings,
)
from licentia.plans.registry.cleaning import LICENSE_SPEC, OWNER_SPEC
from licentia.plans.registry.inputs import read_licenses_with_duplicates
from licentia.sources.tables import read_table
from tests.support import to_multiset, create_df, get_physical_plan

OWNER_HEADERS = "`Account Number` int, `Owner First Name` string, `Owner Middle Initial` string, `Owner Last Name` string"


def test_trim_strings_removes_only_spaces(spark):
    df = create_df(
        spark,
        "`a.b` string, `c``d` int",
        (" a b ", 1),
        ("   ", 2),
        ("\ta\n", 3),
        ("\u00a0a ", 4),
        (None, 5),
    )
    trimmed_df = trim_strings(df)
    assert trimmed_df.dtypes == df.dtypes
    assert to_multiset(trimmed_df) == Counter(
        [("a b", 1), ("", 2), ("\ta\n", 3), ("\u00a0a", 4), (None, 5)]
    )


def test_normalize_column_names_preserves_punctuation(spark):
    df = create_df(spark, "`\tLICENSE ID ` int, `Zip  Code` int, `No.-1` int")
    assert normalize_column_names(df).columns == ["license_id", "zip__code", "no.-1"]


def test_normalize_column_names_rejects_collisions(spark):
    with pytest.raises(CollidingColumns, match="ward"):
        normalize_column_names(create_df(spark, "`WARD ` int, ward int, ssa int"))


def test_blank_and_nan_keys_are_not_null(spark):
    df = create_df(
        spark, "a string, b double", ("", float("nan")), (None, 1.0), ("x", None)
    )
    assert to_multiset(drop_null_keys(df, ["a", "b"])) == Counter([("", "NaN")])


def test_hash_deduplication_matches_distinct(spark):
    texts = [None, "", "a", "aa", "A"]
    numbers = [None, 0.0, -0.0, math.nan, -math.nan, 1.0]
    rows = list(product([None, 1], texts, texts, numbers))
    df = create_df(spark, "key int, `a.1` string, b string, x double", *rows, *rows)
    assert (
        to_multiset(select_from_distinct_rows(df, ["key"]))
        == to_multiset(df.distinct(), "key")
        == {(None,): 100, (1,): 100}
    )


def test_license_cleaning_casts_then_filters_then_deduplicates(spark):
    df = create_df(
        spark,
        "`LICENSE ID` string, `ACCOUNT NUMBER` string, WARD string, `DATE ISSUED` string, LATITUDE string",
        ("10", "007", "1", "1/5/2020", "0"),
        ("010", " 007 ", "+1", "02/30/2020", "-0.0"),
        ("10", "007", "2", " 01/05/2020 ", "NaN"),
        ("10", "007", "2", "01/05/2020", "NaN"),
        ("11", "  ", None, None, None),
        ("x15", "1", "1", None, None),
        ("12", None, "1", None, None),
    )
    assert to_multiset(LICENSE_SPEC.cleaned(df)) == Counter(
        [
            (10, "007", 1, None, 0.0),
            (10, "007", 2, date(2020, 1, 5), "NaN"),
            (11, "", None, None, None),
        ]
    )


def test_cleaning_skips_missing_columns_and_includes_unknown_columns_in_deduplication(
    spark,
):
    schema = "`Zip.Code` string, license_id string, account_number string"
    df = create_df(spark, schema, (" a", "1", "7"), ("b", "1", "7"))
    cleaned_df = LICENSE_SPEC.cleaned(df)
    assert cleaned_df.dtypes == [
        ("zip.code", "string"),
        ("license_id", "int"),
        ("account_number", "string"),
    ]
    assert to_multiset(cleaned_df) == Counter([("a", 1, "7"), ("b", 1, "7")])


def test_owner_cleaning_preserves_null_keys_and_unknown_columns(spark):
    df = create_df(
        spark,
        f"{OWNER_HEADERS}, Share double",
        (7, "JANE", "q", "O'BRIEN", 0.5),
        (7, " jane ", "Q", "o'brien", 0.5),
        (None, None, None, None, None),
    )
    cleaned_df = OWNER_SPEC.cleaned(df)
    assert cleaned_df.columns[-2:] == ["share", "full_name"]
    assert to_multiset(cleaned_df) == Counter(
        [("7", "Jane", "Q", "O'brien", 0.5, "O'brien, Jane Q"), (None,) * 5 + ("",)]
    )


@pytest.mark.parametrize(
    ("spec", "schema", "absent"),
    [
        (LICENSE_SPEC, "license_id string", "account_number"),
        (LICENSE_SPEC, "account_number string, `LICENSE-ID` string", "license_id"),
        (OWNER_SPEC, OWNER_HEADERS.replace("Middle", "Other"), "owner_middle_initial"),
        (OWNER_SPEC, OWNER_HEADERS.replace("Account", "Other"), "account_number"),
    ],
)
def test_missing_required_column_raises(spark, spec, schema, absent):
    with pytest.raises(MissingColumns, match=absent):
        spec.cleaned(create_df(spark, schema))


@pytest.mark.parametrize(
    ("spec", "name"), [(LICENSE_SPEC, "license_export"), (OWNER_SPEC, "owner_export")]
)
def test_cleaning_removes_duplicates_and_is_idempotent(spark, awkward_dir, spec, name):
    raw_df = read_table(spark, awkward_dir, name)
    cleaned_df = spec.cleaned(raw_df)
    assert (
        to_multiset(spec.cleaned(raw_df.union(raw_df).repartition(5)))
        == to_multiset(spec.cleaned(cleaned_df))
        == to_multiset(cleaned_df)
    )


def test_cleaning_uses_one_shuffle_and_matches_declared_schema(spark, sample_dir):
    cleaned_df = LICENSE_SPEC.cleaned(read_table(spark, sample_dir, "license_export"))
    assert dict(cleaned_df.dtypes) == LICENSE_TYPES
    assert get_physical_plan(cleaned_df).count(") Exchange") == 1


def test_license_scan_prunes_unused_columns(spark, sample_dir):
    plan = get_physical_plan(
        read_licenses_with_duplicates(spark, sample_dir).select("ward")
    )
    assert (
        "ReadSchema: struct<license_id:string,account_number:string,ward:string>"
        in plan
    )
