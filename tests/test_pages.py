"""Test paginated endpoints using fake fetchers and synthetic records, with no network access."""

import io
import json
from collections import Counter
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.sql.types import StructType

from licentia.errors import FailedPull
from licentia.model import LICENSES, MERGED, OWNERS
from licentia.plans.intake import queries
from licentia.plans.intake.api import FAILED_PULLS, build_from_endpoints
from licentia.sources import endpoint
from licentia.sources.endpoint import http_fetcher, read_endpoint
from licentia.sources.pages import Pulls, record_count
from tests.support import apply_column_function, to_multiset, table


def make_fake_fetcher(records: list[dict], error_responses: dict | None = None):
    def fetch(limit: int, offset: int) -> tuple[int | None, str | None]:
        return (error_responses or {}).get(
            offset, (200, json.dumps(records[offset : offset + limit]))
        )

    return fetch


def make_numbered_records(count: int) -> list[dict]:
    return [{"n": str(number)} for number in range(count)]


@pytest.mark.parametrize("count", [0, 999, 1000, 1001, 7500])
def test_each_record_is_read_exactly_once(spark, count):
    records_df = read_endpoint(
        spark,
        OWNERS,
        make_fake_fetcher(make_numbered_records(count)),
        ["n", "absent"],
        lanes=3,
    )
    assert to_multiset(records_df) == Counter(
        (str(number), None) for number in range(count)
    )


@pytest.mark.parametrize(
    ("answer", "reason"),
    [
        ((503, "[]"), "http_error"),
        ((None, None), "http_error"),
        ((200, '[{"n": "1"'), "bad_body"),
    ],
)
def test_one_bad_page_fails_the_whole_pull(spark, answer, reason):
    with pytest.raises(FailedPull, match=f"owners: {reason} at offset 1000"):
        read_endpoint(
            spark,
            OWNERS,
            make_fake_fetcher(make_numbered_records(3500), {1000: answer}),
            ["n"],
            lanes=2,
        )


def test_ignores_error_after_last_page(spark):
    assert (
        read_endpoint(
            spark,
            OWNERS,
            make_fake_fetcher(make_numbered_records(5), {1000: (500, None)}),
            ["n"],
            lanes=2,
        ).count()
        == 5
    )


def test_parses_records_with_explicit_schema(spark):
    records = [
        {"n": "7", "place": {"x": 1.5}, "tags": ["a"], "unknown": 1},
        {"n": "n/a", "place": None},
    ]
    schema = StructType.fromDDL("n int, place struct<x: double>, tags array<string>")
    assert to_multiset(
        read_endpoint(spark, OWNERS, make_fake_fetcher(records), schema, lanes=1)
    ) == Counter([(7, (1.5,), ("a",)), (None, None, None)])


def test_page_body_must_be_json_array_of_objects(spark):
    valid_body_counts = {"[]": 0, ' [{}, {"a": [1, {"b": null}]}] ': 2}
    invalid_bodies = [
        None,
        "",
        "{}",
        "null",
        "[1]",
        "[null]",
        "[[]]",
        "[{}",
        "[{}] x",
        "[{}][{}]",
    ]
    invalid_bodies += ["[{'a': 1}]", '[{"a": NaN}]']
    expected = valid_body_counts | dict.fromkeys(invalid_bodies)
    assert apply_column_function(spark, record_count, expected) == list(
        expected.values()
    )


def test_long_pull_stops_at_first_missing_page(spark):
    pages = [
        {
            "response_id": n,
            "pull_id": 1,
            "endpoint": OWNERS,
            "page_offset": n,
            "http_status": 200,
            "body": "[{}]",
        }
        for n in range(5000)
        if n != 3210
    ]
    outcomes_df = Pulls(table(spark, "api_pages", pages), page_size=1).outcomes()
    assert to_multiset(outcomes_df) == Counter(
        [(OWNERS, 1, "missing_page", 3210, 3210, 1789)]
    )


def test_http_fetcher_sends_pagination_params_and_handles_request_errors(monkeypatch):
    def fake_urlopen(url: str, timeout: float):
        query = {
            name: value for name, (value,) in parse_qs(urlsplit(url).query).items()
        }
        if query["$offset"] == "1000":
            raise HTTPError(url, 429, "slow down", None, None)
        if query["$offset"] == "2000":
            raise TimeoutError
        response = io.BytesIO(json.dumps(query).encode())
        response.status = 200
        return response

    monkeypatch.setattr(endpoint, "urlopen", fake_urlopen)
    fetch = http_fetcher("https://portal.invalid/owners.json?ward=1", order=":id")
    status, body = fetch(1000, 0)
    assert (status, json.loads(body)) == (
        200,
        {"ward": "1", "$limit": "1000", "$offset": "0", "$order": ":id"},
    )
    assert [fetch(1000, 1000), fetch(1000, 2000)] == [(429, None), (None, None)]


def test_datasets_are_built_and_validated_from_two_live_endpoints(spark, tmp_path):
    licenses = [
        {
            "license_id": "1",
            "account_number": "007",
            "date_issued": "2020-01-05T00:00:00.000",
        }
    ] * 2
    fetchers = {
        LICENSES: make_fake_fetcher(licenses),
        OWNERS: make_fake_fetcher([{"account_number": "007", "owner_last_name": "VO"}]),
    }
    manifest, audit = build_from_endpoints(spark, fetchers, str(tmp_path), lanes=2)
    assert audit.passed and len(audit.findings) == 3
    (row,) = spark.read.parquet(manifest[MERGED]).collect()
    assert (row.license_id, str(row.date_issued), row.full_name) == (
        1,
        "2020-01-05",
        "Vo",
    )


def test_nothing_is_written_if_a_live_pull_fails(spark, tmp_path):
    with pytest.raises(FailedPull):
        build_from_endpoints(
            spark,
            {
                LICENSES: make_fake_fetcher([]),
                OWNERS: make_fake_fetcher([], {0: (500, None)}),
            },
            str(tmp_path),
            1,
        )
    assert not any(tmp_path.iterdir())


def test_failed_recorded_pulls_are_written_alongside_datasets(
    spark, awkward_dir, tmp_path
):
    queries.api_license_owners(spark, awkward_dir, str(tmp_path))
    status_counts = to_multiset(
        spark.read.parquet(str(tmp_path / FAILED_PULLS)), "status"
    )
    assert status_counts == {
        ("missing_page",): 4,
        ("http_error",): 4,
        ("bad_body",): 14,
    }
