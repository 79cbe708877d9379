"""Test the quality rule ledger against hand-computed cases and the reference SQL. The low-quality texts are synthetic."""

import pytest

from licentia.llm.quality_rules import (
    BASE_POLICY,
    PROSE_POLICY,
    RULES,
    compute_ablations,
    apply_policy,
    rule_mask,
    write_ledger,
)
from licentia.llm.queries import quality_ledger
from tests.llm.corpus import (
    documents,
    prose,
    run_reference_sql,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import assert_tables_equal, create_df, get_physical_plan

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
EXPECTED_METRICS = {
    None: (0, 0, 0, 0, 0),
    " \n\n ": (0, 0, 0, 0, 0),
    "😀é x\t<b>&": (2, 8, 3, 0, 0),
    "a\n\na\n \n \na \na": (4, 4, 0, 2, 0),
    "a a a a a": (5, 5, 0, 0, 0),
    "a a a a a a": (6, 6, 0, 0, 6),
    "x a b c d e f y a b\nc d e f z A b c d e": (20, 20, 0, 0, 12),
}


def test_ledger_metrics_match_expected_values(spark, tmp_path):
    ledger_df = write_ledger(
        with_conflicting_columns(documents(spark, enumerate(EXPECTED_METRICS))),
        str(tmp_path / "ledger"),
    )
    assert list(
        map(tuple, ledger_df.orderBy("doc_id").select(*METRIC_COLUMNS).collect())
    ) == list(EXPECTED_METRICS.values())


def test_policies_use_stored_failure_bits(spark, tmp_path):
    numeric_text = " ".join(map(str, range(10_000, 10_200)))
    texts = [
        prose(1),
        prose(2).upper(),
        "Too short.",
        prose(3) + "\nhome" * 6,
        numeric_text,
    ]
    ledger_df = write_ledger(
        documents(spark, enumerate(texts)), str(tmp_path / "ledger")
    ).orderBy("doc_id")
    expected_failures = [
        [],
        ["shouting"],
        ["too_short"],
        ["repeated_lines"],
        ["many_digits", "few_sentences"],
    ]
    assert [row.failure_bits for row in ledger_df.collect()] == list(
        map(rule_mask, expected_failures)
    )
    for policy, expected_ids in ((BASE_POLICY, [0, 1, 3, 4]), (PROSE_POLICY, [0, 3])):
        passing_df = apply_policy(ledger_df, policy).filter("kept")
        assert [
            row.doc_id for row in passing_df.collect()
        ] == expected_ids and "regexp" not in get_physical_plan(passing_df)


def test_ablations_match_running_the_policy_without_each_rule(spark):
    failure_masks = [
        bits
        for bits in range(1 << len(RULES))
        if bits % 5 != 1 and (bits & 2 or not bits & 8)
    ] * 2
    report_df = compute_ablations(
        create_df(
            spark,
            "failure_bits long, n_words long",
            *((bits, 3) for bits in failure_masks),
        ),
        PROSE_POLICY,
    )

    def count_passing(ignored_mask: int) -> int:
        remaining_failures = [bits & ~ignored_mask for bits in failure_masks]
        return sum(
            not bits & PROSE_POLICY.fatal
            and (bits & PROSE_POLICY.minor).bit_count() <= 1
            for bits in remaining_failures
        )

    ablations = {row.rule: row for row in report_df.collect()}
    for name in RULES:
        assert ablations[name].failed_documents == sum(
            bool(bits & rule_mask([name])) for bits in failure_masks
        )
        assert (
            ablations[name].regained_documents
            == count_passing(rule_mask([name])) - count_passing(0)
            == ablations[name].regained_words / 3
        )
    assert ablations["shouting"].always_with == rule_mask(["repeated_windows"])
    assert ablations["shouting"].ever_with == rule_mask(set(RULES) - {"shouting"})


def test_query_matches_reference_sql(spark, corpus_dir):
    assert_tables_equal(
        quality_ledger(spark, corpus_dir),
        run_reference_sql(corpus_dir, "quality_ledger"),
    )


def test_additional_rules_keep_high_quality_and_reject_low_quality_documents(
    spark, sample_dir
):
    labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = quality_ledger(spark, sample_dir).collect()
    high_quality_kept = [
        row.kept for row in rows if labels.get(row.doc_id) == 1 and not row.base_failed
    ]
    low_quality_kept = [row.kept for row in rows if labels.get(row.doc_id) == 0]
    assert (
        sum(high_quality_kept) / len(high_quality_kept) == pytest.approx(1, abs=0.02)
        and sum(low_quality_kept) / len(low_quality_kept) < 0.25
    )
