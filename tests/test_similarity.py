"""Test similarity joins against a brute-force pairwise comparison. All names are synthetic."""

from collections import Counter
from itertools import combinations, product
from random import Random

import pytest

from licentia.operators.similarity import (
    find_single_edit_pairs,
    find_similar_by_trigrams,
)
from licentia.plans.ownership.queries import similar_business_names
from tests.support import to_multiset, create_df, run_sql

LEGAL_NAMES = r"""
    WITH names AS (
        SELECT regexp_replace(upper(legal_name), '[^\p{L}\p{Nd}]', '', 'g') AS name
        FROM (SELECT legal_name FROM owner_export UNION SELECT legal_name FROM license_export
              WHERE account_number IS NOT NULL AND regexp_full_match(license_id, '\s*[+-]?[0-9]+\s*')
                  AND try_cast(license_id AS INTEGER) IS NOT NULL))
    SELECT DISTINCT name FROM names
"""


def create_names_df(spark, names):
    return create_df(spark, "name string", *((name,) for name in names))


def is_one_deletion_apart(shorter: str, longer: str) -> bool:
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def find_similar_pairs(names, threshold: float = 0.8) -> set[tuple]:
    trigrams = {
        name: {name[start : start + 3] for start in range(len(name) - 2)}
        for name in names
        if len(name) >= 3
    }
    pairs = (
        (a, b, len(trigrams[a] & trigrams[b]) / len(trigrams[a] | trigrams[b]))
        for a, b in combinations(sorted(trigrams), 2)
    )
    return {pair for pair in pairs if pair[2] >= threshold}


def assert_high_recall(actual: Counter, expected: set) -> None:
    assert len(expected) >= 30 and set(actual.values()) == {1}
    assert set(actual) <= expected and len(actual) >= 0.97 * len(expected)


def test_finds_each_single_edit_pair_exactly_once(spark):
    long_name = "".join(Random(1).choices("ab", k=3000))
    names = {
        "".join(letters)
        for size in range(1, 5)
        for letters in product("aé🍜 ", repeat=size)
    }
    names |= {
        long_name,
        long_name[:-1],
        long_name[:-1] + "c",
        "c" + long_name[1:-1] + "c",
    }
    expected = Counter(
        pair
        for pair in combinations(sorted(names), 2)
        if is_one_deletion_apart(*sorted(pair, key=len))
    )
    assert (
        to_multiset(find_single_edit_pairs(create_names_df(spark, [*names, ""])))
        == expected
    )


def test_finds_same_similar_names_when_large_buckets_are_split(spark):
    rng = Random(2)
    stems = [
        "".join(rng.choices("ABCDEFGHÉ小", k=rng.randint(4, 30))) for _ in range(150)
    ]
    names = {
        stem + suffix
        for stem in stems
        for suffix in ("", "S", "HOLDINGCOMPANYOFTHEVALLEYLIMITED")
    }
    names |= {f"THESAMEVERYLONGNAMEOFACHAIN{number}" for number in range(120)}
    names |= {
        "",
        "AB",
        "AAA",
        "AAAA",
        "ABCDEF",
        "ABCDEFG",
        "Z" + stems[0] * 500,
        stems[0] * 500,
    }
    unsplit_pairs, split_pairs = (
        to_multiset(
            find_similar_by_trigrams(create_names_df(spark, names), crowd=bucket_limit)
        )
        for bucket_limit in (10_000, 3)
    )
    assert_high_recall(unsplit_pairs, find_similar_pairs(names))
    assert ("AAA", "AAAA", 1.0) in unsplit_pairs
    assert split_pairs == unsplit_pairs


@pytest.mark.parametrize("threshold", [0.6, 1.0])
def test_high_recall_at_custom_thresholds(spark, threshold):
    names = {"".join(letters) for letters in product("AB", repeat=7)}
    assert_high_recall(
        to_multiset(find_similar_by_trigrams(create_names_df(spark, names), threshold)),
        find_similar_pairs(names, threshold),
    )


def test_finds_similar_business_names_in_sample_data(spark, sample_dir):
    names = run_sql(sample_dir, LEGAL_NAMES)["name"].drop_null().to_pylist()
    assert_high_recall(
        to_multiset(similar_business_names(spark, sample_dir)),
        find_similar_pairs(names),
    )
