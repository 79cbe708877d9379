"""Tests for reading CSV files and parsing CSV string columns. All malformed input is synthetic."""

import csv
import io
import itertools
from collections import Counter
from datetime import date

import pytest
from pyspark.sql.functions import transform

from licentia.functions.csv_text import LINE_BY_LINE, MULTILINE, header_fields
from licentia.operators.inference import infer_types
from licentia.plans.intake import files
from licentia.plans.refresh.queries import check_not_empty
from licentia.sources.csv_files import read_inferred, read_permissive, read_strict
from licentia.sources.parquet import SPARK_FAILURES
from tests.awkward import to_csv_text
from tests.support import (
    apply_column_function,
    to_multiset,
    create_df,
    get_physical_plan,
    table,
    write_tables,
)

RAGGED_CSV = "a,b\n1,x\n2\n3,y,z\n"


def write_csv_file(directory, text: str, file_name: str = "export.csv") -> str:
    (directory / file_name).write_bytes(text.encode())
    return str(directory / file_name)


def parse_csv_texts(spark, dialect, texts) -> list[list[list[str]]]:
    return apply_column_function(
        spark, lambda text: transform(dialect.records(text), dialect.values), texts
    )


def test_permissive_parsing_pads_short_rows_and_truncates_long_rows(spark, tmp_path):
    assert to_multiset(
        read_inferred(spark, write_csv_file(tmp_path, RAGGED_CSV))
    ) == Counter([(1, "x"), (2, None), (3, "y")])


@pytest.mark.parametrize("record", ["2", "3,y,z"])
def test_strict_reader_rejects_ragged_record_even_on_count(spark, tmp_path, record):
    with pytest.raises(SPARK_FAILURES):
        read_strict(spark, write_csv_file(tmp_path, f"a,b\n1,x\n{record}\n")).count()


def test_strict_reader_preserves_quotes_newlines_and_whitespace(spark, tmp_path):
    path = write_csv_file(tmp_path, 'a,b\r\n007,"x ""y"", \\z\nw"\r\n"",  \r\n')
    assert to_multiset(read_strict(spark, path)) == Counter(
        [("007", 'x "y", \\z\nw'), (None, "  ")]
    )


def test_strict_reader_round_trips_stdlib_csv_output(spark, tmp_path):
    values = [
        "".join(chars)
        for size in (1, 2, 3)
        for chars in itertools.product('a ",\\\r\n\0', repeat=size)
    ]
    records = list(zip(values, reversed(values), strict=True))
    assert to_multiset(
        read_strict(spark, write_csv_file(tmp_path, to_csv_text(["a", "b"], records)))
    ) == Counter(records)


def test_schema_inference_coerces_keys_unless_read_as_strings(spark, tmp_path):
    path = write_csv_file(tmp_path, "key\n007\n8\n")
    assert to_multiset(read_inferred(spark, path)) == Counter([(7,), (8,)])
    expected_strings = Counter([("007",), ("8",)])
    assert (
        to_multiset(read_permissive(spark, path))
        == to_multiset(read_inferred(spark, path, "key string"))
        == expected_strings
    )
    assert read_inferred(
        spark, write_csv_file(tmp_path, "key\n 7 \n8\n", "padded.csv")
    ).dtypes == [("key", "double")]


def test_directory_read_skips_partial_downloads(spark, tmp_path):
    for file_name, text in {
        "1.csv": "a,b\n1,x\n",
        "2.csv": "a,b\n2,y\n",
        "3.csv.part": "a,b\n3",
    }.items():
        write_csv_file(tmp_path, text, file_name)
    assert to_multiset(read_strict(spark, str(tmp_path))) == Counter(
        [("1", "x"), ("2", "y")]
    )


def test_strict_reader_rejects_files_with_mismatched_headers(spark, tmp_path):
    write_csv_file(tmp_path, "a,b\n1,x\n", "1.csv")
    write_csv_file(tmp_path, "b,a\ny,2\n", "2.csv")
    with pytest.raises(SPARK_FAILURES):
        read_strict(spark, str(tmp_path)).collect()


def test_multiline_dialect_matches_stdlib_csv_on_short_inputs(spark):
    tokens = ["a", ",", '"', "\n", "\r\n"]
    texts = [
        "".join(parts)
        for size in range(7)
        for parts in itertools.product(tokens, repeat=size)
    ]
    expected = [
        [record for record in csv.reader(io.StringIO(text, newline="")) if record]
        for text in texts
    ]
    assert parse_csv_texts(spark, MULTILINE, texts) == expected
    field_counts = apply_column_function(
        spark, lambda text: transform(MULTILINE.records(text), MULTILINE.width), texts
    )
    assert field_counts == [[len(record) for record in records] for records in expected]
    assert apply_column_function(spark, MULTILINE.has_data, texts) == [
        len(records) > 1 for records in expected
    ]


def test_line_by_line_dialect_splits_on_quoted_newlines(spark):
    text = '\n  \na,b\r"x\\"y,z",w"v\r\n"open,\nclosed",\\\n   '
    assert parse_csv_texts(spark, LINE_BY_LINE, [text]) == [
        [["a", "b"], ['x"y,z', 'w"v'], ["open,"], ['closed"', "\\"]]
    ]


def test_parses_large_field_with_escaped_quotes(spark):
    value = 'ab"\n,' * 200_000
    assert parse_csv_texts(
        spark, MULTILINE, ['"' + value.replace('"', '""') + '",end']
    ) == [[[value, "end"]]]


def test_header_is_first_non_empty_line(spark):
    assert apply_column_function(
        spark, header_fields, ['\r\n A ,"b,c"\n1,2', "", "\n"]
    ) == [[" A ", "b,c"], [], []]


def test_rejects_only_files_with_ragged_records(spark):
    contents = [
        "WARD,license id,Ward\n1,10,2\n",
        "LICENSE ID,WARD\n11,1\n12\n13,1,1\n",
        "LICENSE ID\n",
    ]
    downloads_df = table(
        spark,
        "export_files",
        (
            {
                "file_id": file_id,
                "dataset": "licenses",
                "file_name": "a.csv",
                "content": text,
            }
            for file_id, text in enumerate(contents)
        ),
    )
    assert to_multiset(
        files.read_license_records(downloads_df), "file_id", "license_id", "ward", "ssa"
    ) == {(0, "10", "1", None): 1}
    assert to_multiset(files.find_rejected_license_files(downloads_df)) == Counter(
        [(1, True, 3, 1, 1, 0, 0, 2)]
    )


def test_missing_rejected_or_header_only_download_is_reported_empty(spark, tmp_path):
    downloads = [
        (1, "licenses", "a.csv", "a,b\n1,2"),
        (2, "owners", "a.csv", "\na,b\r\n  \n"),
        (2, "licenses", "a.csv", "a,b\n1,2\n3\n"),
        (3, "owners", "a.csv", "a,b\n \n1"),
        (3, "owners", "b.csv", ""),
        (3, "licenses", "a.csv.part", "a,b\n1,2\n"),
    ]
    records = (
        {
            "export_date": date(2026, 7, day),
            "dataset": dataset,
            "file_name": file_name,
            "content": content,
        }
        for day, dataset, file_name, content in downloads
    )
    result_df = check_not_empty(spark, write_tables(tmp_path, export_files=records))
    assert get_physical_plan(result_df).count(") Scan parquet") == 1
    assert {
        (row.export_date.day, row.dataset): row.not_empty for row in result_df.collect()
    } == {
        (day, dataset): (day, dataset) in [(1, "licenses"), (3, "owners")]
        for day in (1, 2, 3)
        for dataset in ("owners", "licenses")
    }


def test_infers_first_type_compatible_with_all_column_values(spark):
    expected_types = {
        ("+7", "007", None): "int",
        ("7", "2147483648"): "bigint",
        ("7", "9" * 38): "decimal",
        ("7", "9" * 39): "double",
        ("7", " 8 "): "double",
        ("1e3", "NaN"): "double",
        ("2020-02-29",): "date",
        ("2020-02-29", "2020-03-01 10:00:00"): "timestamp",
        ("TRUE", "false"): "boolean",
        ("2021-02-29",): "string",
        ("7", "true"): "string",
        (None,): "string",
    }
    rows = (
        (column_index, value)
        for column_index, values in enumerate(expected_types)
        for value in values
    )
    cells_df = create_df(spark, "column int, value string", *rows)
    assert to_multiset(
        infer_types(cells_df, ["column"]), "column", "inferred_type"
    ) == Counter(enumerate(expected_types.values()))
