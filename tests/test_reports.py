"""Test reports against hand-computed results for a small set of synthetic licenses and owners."""

from collections import Counter
from datetime import date

import pytest

from licentia.catalog import QUERIES
from licentia.model import TERM_END, TERM_START
from licentia.plans.reports.queries import (
    business_directory,
    premises_turnover,
    ward_activity_mix,
)
from tests.support import to_multiset, write_tables

LICENSE_FIELDS = (
    "license_id",
    "account_number",
    "license_number",
    "ward",
    TERM_START,
    TERM_END,
    "license_status",
)
LICENSES = [
    ("1", "A", "N1", "1", "01/01/2024", "12/31/2024", "ISSUED"),
    ("01", " A", "N1", "1", "01/01/2024", "12/31/2024", "ISSUED"),
    ("2", "A", "N1", "1", "01/01/2025", "06/30/2025", "revoked"),
    ("3", "A", "N1", "2", "07/11/2025", "06/30/2026", "issued"),
    ("3", "B", "N2", "2", "03/01/2026", "09/29/2026", "ISSUED"),
    ("4", "C", "N3", None, "03/02/2026", "09/28/2026", "ISSUED"),
    ("5", "D", "N4", "1", "02/29/2024", "02/27/2025", "ISSUED"),
    ("x", "D", "N5", "1", "01/01/2020", "01/01/2030", "ISSUED"),
]
OWNER_FIELDS = ("account_number", "owner_first_name", "owner_last_name", "title")
OWNERS = [
    ("A", "ANN", "VO", "PRESIDENT"),
    ("A", "ann", "vo", "SECRETARY"),
    ("B", "Ann", "Vo", "MEMBER"),
    ("C", "Ann", "Vo", "MEMBER"),
    ("B", "Bo", "Li", "MEMBER"),
    ("C", None, None, "SHAREHOLDER"),
    ("E", "Cy", "Ng", "MEMBER"),
]
EXPECTED = {
    "owner_portfolio": [
        ("Vo, Ann", 3, 4, 2, 2, date(2024, 1, 1), date(2026, 3, 2)),
        ("Li, Bo", 1, 1, 1, 1, date(2026, 3, 1), date(2026, 3, 1)),
    ],
    "top_owners_by_ward": [
        (1, 1, "Vo, Ann", 2, 2 / 3),
        (2, 1, "Li, Bo", 1, 1.0),
        (2, 2, "Vo, Ann", 1, 1.0),
    ],
    "reopened_after_revocation": [
        ("Vo, Ann", "A", "B", date(2025, 3, 1), date(2026, 3, 1), 365)
    ],
    "issuance_rollup": [
        (0, None, None, None, 6, 5, 4, 4),
        *(
            (level, 2024, kind, None, 2, 2, 2, 1)
            for level, kind in ((1, None), (2, "Shop"))
        ),
        *(
            (level, 2025, kind, None, 2, 2, 1, 2)
            for level, kind in ((1, None), (2, "Shop"))
        ),
        *(
            (level, 2026, kind, None, 2, 2, 2, 2)
            for level, kind in ((1, None), (2, "Shop"))
        ),
        (3, 2024, "Shop", 1, 2, 2, 2, 1),
        *(
            (3, year, "Shop", ward, 1, 1, 1, 1)
            for year, ward in ((2025, 1), (2025, 2), (2026, 2), (2026, None))
        ),
    ],
    "coverage_spells": [
        ("A", "N1", date(2024, 1, 1), date(2025, 6, 30), 2, None),
        ("A", "N1", date(2025, 7, 11), date(2026, 6, 30), 1, 10),
        ("B", "N2", date(2026, 3, 1), date(2026, 9, 29), 1, None),
        ("C", "N3", date(2026, 3, 2), date(2026, 9, 28), 1, None),
        ("D", "N4", date(2024, 2, 29), date(2025, 2, 27), 1, None),
    ],
    "expiring_license_contacts": [
        ("A", "N1", 3, date(2026, 6, 30), 0, ("Vo, Ann",)),
        ("C", "N3", 4, date(2026, 9, 28), 90, ("Vo, Ann",)),
    ],
    "business_survival_cohorts": [(2024, 1, 2, 1, 0.5), (2024, 2, 2, 1, 0.5)],
    "processing_times": [("Shop", None, 4, (0 + 191 + 424 + 425) / 4, 191, 425, 425)],
}


@pytest.fixture(scope="module")
def registry_dir(spark, tmp_path_factory) -> str:
    common_fields = {
        "license_description": "Shop",
        "application_created_date": "01/01/2025",
        "license_status_change_date": "03/01/2025",
    }
    licenses = (dict(zip(LICENSE_FIELDS, row, strict=True)) for row in LICENSES)
    return write_tables(
        tmp_path_factory.mktemp("registry"),
        license_export=(
            row | common_fields | {"date_issued": row[TERM_START]} for row in licenses
        ),
        owner_export=(dict(zip(OWNER_FIELDS, row, strict=True)) for row in OWNERS),
    )


@pytest.mark.parametrize("name", EXPECTED)
def test_report_returns_expected_rows(spark, registry_dir, name):
    assert to_multiset(QUERIES[name](spark, registry_dir)) == Counter(EXPECTED[name])


def records(fields: str, *rows: tuple) -> list[dict]:
    return [dict(zip(fields.split(), row, strict=True)) for row in rows]


def test_business_directory_resolves_each_field_independently(spark, tmp_path):
    licenses = records(
        "license_id account_number date_issued legal_name address site_number",
        ("9", "A", None, "Undated", "9 Elm", "1"),
        ("1", "A", "01/01/2020", "Old", "1 Oak", "2"),
        ("2", "A", "01/01/2021", "Lower id", " ", "2"),
        ("3", "A", "01/01/2021", "New", None, None),
        ("4", "B", "01/01/2021", " ", None, None),
    )
    owners = records(
        "account_number legal_name",
        ("A", "Alias"),
        ("B", "b"),
        ("B", "B"),
        ("C", " "),
        (" ", "Nobody"),
    )
    data_dir = write_tables(tmp_path, license_export=licenses, owner_export=owners)
    assert set(to_multiset(business_directory(spark, data_dir))) == {
        (
            "A",
            "New",
            "license",
            ("Alias", "Lower id", "Old", "Undated"),
            None,
            "1 Oak",
            2,
            4,
        ),
        ("B", "B", "owner", ("b",), None, None, 0, 1),
        ("C", None, None, (), None, None, 0, 0),
    }


def test_premises_turnover_handles_consecutive_tenancies_overlaps_and_gaps(
    spark, tmp_path
):
    tenancies = {
        "A": (1, 10),
        "B": (1, 10),
        "C": (11, 12),
        "D": (16, 25),
        "E": (20, 21),
    }
    licenses = records(
        f"license_id account_number address {TERM_START} {TERM_END}",
        *(
            (
                "1",
                account,
                "1  oak" if account < "C" else "1 Oak",
                *map("01/{:02d}/2020".format, tenancies[account]),
            )
            for account in tenancies
        ),
    )
    turnover_df = premises_turnover(
        spark, write_tables(tmp_path, license_export=licenses)
    )
    assert set(to_multiset(turnover_df.drop("moved_in", "moved_out"))) == {
        ("1 OAK", "A", None, 1, None),
        ("1 OAK", "B", None, 1, None),
        ("1 OAK", "C", "A", 0, 0),
        ("1 OAK", "D", "C", 0, 3),
        ("1 OAK", "E", "C", 1, 0),
    }


def test_activities_count_once_per_account_and_are_all_stored(spark, tmp_path):
    licenses = records(
        "license_id account_number ward business_activity",
        ("1", "A", "1", "food | FOOD||Bar"),
        ("2", "A", "1", "Food"),
        ("3", "B", "2", "Food"),
        ("4", "C", "2", "Food"),
        ("5", "D", None, "Taxi"),
    )
    output_path = str(tmp_path / "activities")
    assert set(
        to_multiset(
            ward_activity_mix(
                spark, write_tables(tmp_path, license_export=licenses), output_path
            )
        )
    ) == {
        (1, "FOOD", 1, 0.5, 0.75, 0.5 / 0.75),
        (1, "BAR", 1, 0.5, 0.25, 2.0),
        (2, "FOOD", 2, 1.0, 0.75, 1 / 0.75),
    }
    assert to_multiset(spark.read.parquet(output_path), "activity") == {
        ("FOOD",): 4,
        ("BAR",): 1,
        ("TAXI",): 1,
    }
