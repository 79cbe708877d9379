"""Test source mixing against hand-computed targets and a reference water-filling allocation in exact fractions."""

import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle

import pytest

from licentia.llm.mixing import compute_document_sizes, mix, plan_mix, with_copy_counts
from licentia.llm.queries import source_mix
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    read_stored_rows,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df


def reference_allocation(sizes: dict, weights: dict) -> dict:
    capped = {}
    while uncapped := [source for source in sizes if source not in capped]:
        size_per_weight = (
            Fraction(3, 2) * sum(sizes.values()) - sum(capped.values())
        ) / sum(weights[source] for source in uncapped)
        if not (
            over_cap := {
                source: 2 * sizes[source]
                for source in uncapped
                if size_per_weight * weights[source] > 2 * sizes[source]
            }
        ):
            return capped | {
                source: size_per_weight * weights[source] for source in uncapped
            }
        capped |= over_cap
    return capped


@pytest.mark.parametrize(
    "scale, targets",
    [
        (0.1, [10, 10, 10, 0]),
        (0.6, [20, 80, 80, 0]),
        (1, [20, 100, 180, 0]),
        (9, [20, 100, 400, 0]),
    ],
)
def test_redistributes_excess_until_no_source_exceeds_cap(spark, scale, targets):
    counts = {"a": 10, "b": 50, None: 200, "unweighted": 40}
    sources = [source for source, count in counts.items() for _ in range(count)]
    sizes_df = compute_document_sizes(
        documents(
            spark, ((doc_id, "word", source) for doc_id, source in enumerate(sources))
        )
    )
    weight_rows = [("a", 2), ("b", 1), ("b", 1), (None, 2), ("absent", 5), ("a", None)]
    weights_df = create_df(spark, "source string, weight int", *weight_rows)
    source_totals = (
        with_copy_counts(sizes_df, plan_mix(sizes_df, weights_df, scale, 2))
        .groupBy("source", "target")
        .sum("copies")
        .collect()
    )
    assert {
        source: (round(target, 6), copies) for source, target, copies in source_totals
    } == {
        source: (target, target) for source, target in zip(counts, targets, strict=True)
    }


def test_sampling_depends_on_seed_but_not_partitioning(spark):
    docs_df = with_conflicting_columns(
        documents(
            spark,
            [
                *make_edge_case_documents(),
                *((100 + i, "a b c", "a") for i in range(300)),
            ],
        )
    )
    weights_df = create_df(
        spark, "source string, weight double", ("a", 1.0), ("b", 90.0), (None, 1.0)
    )
    mixes = []
    for num_partitions, seed in ((1, 0), (5, 0), (1, 1)):
        sizes_df = compute_document_sizes(docs_df.repartition(num_partitions))
        plan = plan_mix(sizes_df, weights_df, 1.5, 3, seed)
        mixes.append(to_multiset(mix(docs_df, plan)))
    assert mixes[0] == mixes[1] != mixes[2] and set(mixes[0]) <= set(
        to_multiset(docs_df)
    )
    assert mixes[2].total() == sum(
        row.copies for row in with_copy_counts(sizes_df, plan).collect()
    )


def test_query_meets_every_target_within_half_a_document(spark, corpus_dir):
    input_rows = read_stored_rows(corpus_dir, "documents", "doc_id", "text", "source")
    docs = [
        (doc_id, len(re.findall(r"[^\x20\x09-\x0D]+", text or "")), source)
        for doc_id, text, source in input_rows
    ]
    sizes = defaultdict(int)
    for _, size, source in docs:
        sizes[source] += size
    targets = reference_allocation(
        sizes,
        dict(
            zip(
                sorted(sizes, key=lambda source: (source is None, source)),
                cycle([3, 1, 2]),
            )
        ),
    )

    rows = source_mix(spark, corpus_dir).collect()
    assert Counter((row.doc_id, row.size, row.source) for row in rows) == Counter(docs)
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            row.source_size == sizes[source]
            and row.target == pytest.approx(float(target))
            for row in source_rows
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in source_rows)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
