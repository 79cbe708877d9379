"""Tests for identity resolution on a synthetic registry with known ground truth."""

from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import pytest

from licentia.plans.ownership.identity import resolve_people
from licentia.plans.ownership.queries import owner_identity_resolution
from licentia.plans.registry.cleaning import LICENSE_SPEC, OWNER_SPEC
from tests.support import get_reference_rows, table

RANDOM = Random(1)


def random_name() -> str:
    return "".join(
        RANDOM.choice("BDFGKLMNPRSTVZ") + RANDOM.choice("AEIOU") for _ in range(4)
    )


# Each owner record is (ground-truth person, account, first name, middle initial, last name), with names as entered.
FILLER_OWNERS = [
    (f"filler {n}", f"f{n}", random_name(), None, random_name()) for n in range(1500)
]
FILLER_OWNERS += [(f"Ann {n}", f"a{n}", "ANN", None, random_name()) for n in range(60)]
FILLER_OWNERS += [(f"Vo {n}", f"v{n}", random_name(), None, "VO") for n in range(60)]
CASES = {
    "a rare name needs no other evidence": [
        ("rare", account, "ZÉLIA", None, "QUIST") for account in ("1", "2")
    ]
    + [("rare", "3", "zelia ", "M", "Quist")],
    "a typing slip in a rare name": [
        ("slip", account, "HORATIO", None, "XENAKIS") for account in ("4", "5")
    ]
    + [("slip", "6", "HORATIO", None, "XENAKYS")],
    "different initials are different people": [
        ("J", "7", "OSWIN", "J", "YARDLEY"),
        ("K", "8", "OSWIN", "K", "YARDLEY"),
    ],
    "namesakes with nothing in common": [
        (f"namesake {n}", n, "ANN", None, "VO") for n in ("9", "10")
    ],
    "a common name at one address": [
        ("neighbour", account, "ANN", None, "VO") for account in ("11", "12")
    ],
    "a common name with one partner": [
        ("partnered", account, "ANN", None, "VO") for account in ("13", "14")
    ]
    + [("partner", account, "WENDEL", None, "JUX") for account in ("13", "14")],
    "an address that many use proves nothing": [
        (f"tenant {n}", n, "ANN", None, "VO") for n in ("15", "16")
    ],
    "one address among the hundreds of a chain": [
        ("manager", account, "ANN", None, "VO") for account in ("417", "17")
    ],
}
ADDRESSES = [("11", "1 Elm St"), ("12", "1 ELM ST"), ("17", "299 CHAIN RD")]
ADDRESSES += [
    (account, "1 TOWER PLAZA")
    for account in ("15", "16", *(f"f{n}" for n in range(300, 900)))
]
ADDRESSES += [
    (account, f"{n} CHAIN RD") for n in range(300) for account in ("417", f"f{n}")
]


@pytest.fixture(scope="module")
def person_ids(spark) -> dict[tuple[str, str], str]:
    """Map each (ground-truth person, account) pair to its resolved person ID."""
    records = FILLER_OWNERS + [record for case in CASES.values() for record in case]
    columns = (
        "title",
        "account_number",
        "owner_first_name",
        "owner_middle_initial",
        "owner_last_name",
    )
    owners = OWNER_SPEC.tidied(
        table(
            spark, "owner_export", (dict(zip(columns, r, strict=True)) for r in records)
        )
    )
    licenses = (
        {"license_id": "1", "account_number": account, "address": address}
        for account, address in ADDRESSES
    )
    resolved = resolve_people(
        owners, LICENSE_SPEC.accepted(table(spark, "license_export", licenses))
    )
    rows = resolved.join(owners, ["account_number", "full_name"]).collect()
    return {(row.title, row.account_number): row.person_id for row in rows}


@pytest.mark.parametrize("case", CASES)
def test_each_person_resolves_to_one_unique_id(person_ids, case):
    for person, account, *_ in CASES[case]:
        cluster = {
            key
            for key, person_id in person_ids.items()
            if person_id == person_ids[person, account]
        }
        assert cluster == {key for key in person_ids if key[0] == person}


def test_false_matches_are_rare(person_ids):
    clusters = defaultdict(set)
    for (person, _), person_id in person_ids.items():
        clusters[person_id].add(person)
    assert sum(
        len(list(combinations(cluster, 2))) for cluster in clusters.values()
    ) <= 0.005 * len(person_ids)


def test_every_named_owner_of_an_account_is_resolved_once(spark, data_dir):
    owners = get_reference_rows(data_dir, "clean_owners")
    named_owners = {
        (row["account_number"], row["full_name"])
        for row in owners
        if any(map(str.isalnum, row["full_name"]))
    }
    result = owner_identity_resolution(spark, data_dir).collect()
    assert Counter((row.account_number, row.full_name) for row in result) == Counter(
        key for key in named_owners if key[0]
    )
    rows_by_person = defaultdict(list)
    for row in result:
        rows_by_person[row.person_id].append(row)
    for rows in rows_by_person.values():
        ((name, account_count),) = {
            (row.person_name, row.person_accounts) for row in rows
        }
        assert name in {row.full_name for row in rows} and account_count == len(
            {row.account_number for row in rows}
        )
