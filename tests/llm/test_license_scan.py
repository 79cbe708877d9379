"""Test the license scan against brute-force template matching. The text surrounding the notices is synthetic."""

import math
from collections import Counter
from itertools import product
from random import Random

import pytest

from licentia.llm.license_notices import NOTICES
from licentia.llm.license_scan import choose_lsh_params, scan_licenses
from licentia.llm.queries import license_findings
from licentia.llm.words import normalize_terms
from licentia.sources.tables import read_table
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    prose,
    read_document_terms,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_physical_plan

SAMPLE_NOTICES = {
    "all rights reserved": "LicenseRef-All-Rights-Reserved",
    "released under the mit license": "MIT",
    "licensed under cc by nc 4 0": "CC-BY-NC-4.0",
    "licensed under the apache license version 2 0": "Apache-2.0",
    "licensed under the gnu general public license version 3": "GPL-3.0",
}


def make_shingles(text: str) -> list[tuple]:
    terms = normalize_terms(text).split()
    return list(zip(terms, terms[1:], terms[2:], strict=False))


def max_containment(template: str, text: str) -> float:
    template_shingles = make_shingles(template)
    text_shingles = make_shingles(text)
    window_size = math.ceil(len(template_shingles) / 0.8)
    max_overlap = max(
        len(set(template_shingles) & set(text_shingles[start : start + window_size]))
        for start in range(len(text_shingles))
    )
    return max_overlap / len(set(template_shingles))


@pytest.mark.parametrize("similarity", [1 / 8, 3 / 8, 4 / 9, 0.8])
def test_lsh_params_meet_false_negative_rate_with_fewest_bands(similarity):
    rows_per_band, bands = choose_lsh_params(similarity, 1e-4)
    assert (
        (1 - similarity**rows_per_band) ** bands
        <= 1e-4
        < (1 - similarity**rows_per_band) ** (bands - 1)
    )


def test_mutated_templates_match_iff_containment_meets_threshold(spark):
    random = Random(4)
    templates = [
        (f"T{i}", prose(900 + i, random.choice([3, 4, 6, 12, 40, 90])))
        for i in range(12)
    ]
    texts = []
    for i in range(150):
        mutated = random.choice(templates)[1].split()
        for _ in range(random.randint(0, len(mutated) // 8)):
            position = random.randrange(len(mutated))
            mutated[position : position + random.randint(0, 1)] = [
                "edit"
            ] * random.randint(0, 1)
        prefix = prose(i, random.randint(0, 30))
        suffix = prose(i + 500, random.randint(0, 9))
        texts.append(" ".join([prefix, *mutated, suffix]))
    containments = {
        (d, name): max_containment(template, text)
        for d, text in enumerate(texts)
        for name, template in templates
    }
    findings = (
        scan_licenses(documents(spark, enumerate(texts)), templates)
        .filter("license IS NOT NULL")
        .collect()
    )
    assert {(row.doc_id, row.license): row.containment for row in findings} == {
        pair: containment
        for pair, containment in containments.items()
        if containment >= 0.8
    }


def test_distinguishes_similar_notices_and_reports_offsets(spark):
    texts = [
        f"{prose(i, i % 11)} 😀\n{notice.upper()}\n{prose(i)}"
        for i, (_, notice) in enumerate(NOTICES)
    ]
    rows = scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    findings = [
        (row.license, normalize_terms(texts[row.doc_id][row.start : row.end]))
        for row in rows
    ]
    assert findings == [(name, normalize_terms(notice)) for name, notice in NOTICES]


def test_edge_cases_yield_one_row_each_and_long_text_is_fully_scanned(spark):
    long_text = (
        f"All rights reserved. {prose(1, 140_000)} Released under the MIT License"
    )
    findings_df = scan_licenses(
        with_conflicting_columns(
            documents(spark, [*make_edge_case_documents(), (50, long_text)])
        )
    )
    expected = Counter((doc_id, None) for doc_id, *_ in make_edge_case_documents())
    assert to_multiset(findings_df, "doc_id", "license") == expected + Counter(
        [(50, "LicenseRef-All-Rights-Reserved"), (50, "MIT")]
    )


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError):
        scan_licenses(documents(spark, []), [("MIT", "MIT License")])


def test_query_finds_corpus_notices_in_one_pass(spark, corpus_dir):
    pairs = product(read_document_terms(corpus_dir), SAMPLE_NOTICES.items())
    expected = {
        (doc_id, name)
        for (doc_id, text), (notice, name) in pairs
        if f" {notice} " in text
    }
    findings_df = license_findings(spark, corpus_dir)
    assert get_physical_plan(findings_df).count("scan(") == 1
    assert "Exchange" not in get_physical_plan(
        scan_licenses(read_table(spark, corpus_dir, "documents"))
    )
    assert {
        (row.doc_id, row.license)
        for row in findings_df.collect()
        if row.containment == 1
    } == expected
