"""Unit tests for column functions."""

import math
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from licentia.functions import dates, text
from licentia.functions.columns import row_fingerprint, normalize_name, normalized_name
from licentia.functions.parsing import (
    API_DATE_FORMAT,
    EXPORT_DATE_FORMAT,
    parse_as,
    parse_date,
)
from tests.support import apply_column_function, to_multiset, create_df

PARSED = {
    "date": {
        "01/05/2020": date(2020, 1, 5),
        "02/29/2020": date(2020, 2, 29),
        "12/31/9999": date(9999, 12, 31),
    },
    "int": {
        "007": 7,
        "+7": 7,
        "-7": -7,
        " 7 ": 7,
        "\t7\n": 7,
        "2147483647": 2147483647,
    },
    "double": {
        "1e3": 1000.0,
        "1.5d": 1.5,
        "1.5f": 1.5,
        "-.5": -0.5,
        "inf": math.inf,
        "1e999": math.inf,
    },
}
UNPARSABLE = {
    "date": [
        "1/5/2020",
        "01/05/20",
        "02/30/2020",
        "13/01/2020",
        "2020-01-05",
        "01/05/2020 12:00:00 AM",
        " 01/05/2020",
    ],
    "int": [
        "7.0",
        "7.6",
        "1e3",
        "1,000",
        "1_000",
        "0x10",
        "2147483648",
        "x15",
        "\u0667",
        "7\u00a0",
    ],
    "double": ["41,88", "n/a", "1.2.3"],
}


@pytest.mark.parametrize("kind", PARSED)
def test_valid_values_parse_and_invalid_values_become_null(spark, kind):
    expected = PARSED[kind] | dict.fromkeys([*UNPARSABLE[kind], "", None])
    assert apply_column_function(
        spark, lambda value: parse_as(value, kind), expected
    ) == list(expected.values())


def test_nan_is_a_valid_double(spark):
    assert math.isnan(
        *apply_column_function(spark, lambda value: parse_as(value, "double"), ["NaN"])
    )


def test_api_timestamps_are_truncated_to_dates(spark):
    inputs = [
        "2024-02-29T23:59:59.999",
        "02/29/2024",
        "2024-02-29",
        "2023-02-29T00:00:00.000",
    ]
    parsed = apply_column_function(
        spark,
        lambda value: parse_date(value, (EXPORT_DATE_FORMAT, API_DATE_FORMAT)),
        inputs,
    )
    assert parsed == [date(2024, 2, 29), date(2024, 2, 29), None, None]


def test_proper_case_splits_on_spaces_only(spark):
    expected = {
        " mary ANN ": "Mary Ann",
        "O'BRIEN": "O'brien",
        "SMITH-JONES": "Smith-jones",
        "ÉLODIE": "Élodie",
        "j.r.": "J.r.",
        "3RD": "3rd",
        "A\tB": "A\tb",
        "  ": "",
        None: None,
    }
    assert apply_column_function(spark, text.proper_case, expected) == list(
        expected.values()
    )


def test_lenient_and_strict_full_name_formats(spark):
    cases = [
        ("Doe", "Jane", "Q", "Doe, Jane Q", "Doe,Jane Q"),
        ("Doe", "Jane", None, "Doe, Jane", None),
        ("Doe", None, "Q", "Doe Q", None),
        (None, "Jane", None, "Jane", None),
        (None, None, "Q", "Q", None),
        (None, None, None, "", None),
        ("", "Jane", None, ", Jane", None),
        ("Doe", "", "", "Doe,", "Doe,"),
    ]
    df = create_df(
        spark, "last string, first string, middle string", *(case[:3] for case in cases)
    )
    name_cols = [col(name) for name in df.columns]
    result = df.withColumns(
        {
            "lenient": text.full_name(*name_cols),
            "strict": text.full_name_strict(*name_cols),
        }
    )
    assert set(to_multiset(result)) == set(cases)


def test_numeric_loose_and_string_key_normalization(spark):
    keys = ["007", "+7", "-007", "-0", " 0\t0\u00a07", "A07", "9" * 40, None]
    assert apply_column_function(spark, text.numeric_key, keys) == [
        "7",
        "7",
        "-7",
        "0",
        " 0\t0\u00a07",
        "A07",
        "9" * 40,
        None,
    ]
    assert apply_column_function(spark, text.loose_key, keys) == [
        "7",
        "+7",
        "-007",
        "-0",
        "7",
        "A07",
        "9" * 40,
        None,
    ]
    assert apply_column_function(
        spark, lambda key: text.key_to_string(key.cast("double")), ["8", None]
    ) == ["8.0", None]


def test_name_skeleton_accent_removal_and_trigrams_use_code_points(spark):
    assert apply_column_function(
        spark, text.name_skeleton, ["Étoile & 小店, llc. #2"]
    ) == ["ÉTOILE小店LLC2"]
    assert apply_column_function(spark, text.without_accents, ["JOSÉ ØST 小"]) == [
        "JOSE OST 小"
    ]
    assert apply_column_function(spark, text.trigrams, ["a🍜aaaa", "ab"]) == [
        ["a🍜a", "🍜aa", "aaa"],
        [],
    ]


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.text(" \t\n\x1c\x85\u00a0\u2003\u200b_.-aBÉß", max_size=6),
        min_size=20,
        max_size=40,
    )
)
def test_header_normalization_matches_in_python_and_spark(spark, headers):
    names = [normalize_name(header) for header in headers]
    assert apply_column_function(spark, normalized_name, headers) == names
    assert [normalize_name(name) for name in names] == names


def test_fingerprints_match_if_and_only_if_rows_are_equal(spark):
    values = [
        (a, b, x)
        for a in (None, "", "a")
        for b in (None, "", "a")
        for x in (None, 0.0, -0.0, math.nan, 1.0)
    ]
    df = create_df(spark, "a string, b string, x double", *values, *values)
    hashed_df = df.withColumn("digest", row_fingerprint(df))
    assert (
        hashed_df.select("digest").distinct().count()
        == hashed_df.distinct().count()
        == df.distinct().count()
        == 36
    )


def test_calendar_arithmetic(spark):
    leap_day = lit(date(2020, 2, 29))
    end_dates = ["2021-02-27", "2021-02-28", "2024-02-28", "2024-02-29"]
    assert apply_column_function(
        spark,
        lambda day: dates.count_anniversaries(leap_day, day.cast("date")),
        end_dates,
    ) == [0, 1, 3, 4]
    months = apply_column_function(
        spark,
        lambda day: dates.first_of_month(dates.month_number(day.cast("date")) + 1),
        ["1999-12-31"],
    )
    assert months == [date(2000, 1, 1)]
    hours = apply_column_function(
        spark,
        lambda ts: dates.hour_start(ts.cast("timestamp_ntz")),
        ["2026-03-08 02:59:59.9"],
    )
    assert hours == [datetime(2026, 3, 8, 2)]
