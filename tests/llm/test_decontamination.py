"""Test pigeonhole matching against a reference dynamic-programming edit distance."""

from random import Random

from hypothesis import given
from hypothesis import strategies as st

from licentia.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    find_contamination,
    find_best_match_end,
)
from licentia.llm.queries import benchmark_contamination
from licentia.llm.words import normalize_terms
from licentia.sources.tables import read_table
from tests.llm.corpus import (
    SCHEMAS,
    documents,
    make_edge_case_documents,
    prose,
    read_stored_rows,
    read_document_terms,
    with_conflicting_columns,
)
from tests.support import to_multiset, create_df, get_physical_plan


def reference_edit_distance(pattern: list[str], terms: list[str]) -> tuple[int, int]:
    """Return the minimum edit distance from pattern to any span of terms, and the earliest end offset of such a span."""
    row = [0] * (len(terms) + 1)
    for i, pattern_term in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, term in enumerate(terms):
            row.append(
                min(
                    prev_row[j] + (term != pattern_term),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row), row.index(min(row))


@given(
    st.lists(st.sampled_from("abc"), min_size=1, max_size=80),
    st.lists(st.sampled_from("abcd"), max_size=100),
)
def test_bit_parallel_distance_matches_reference(pattern, terms):
    assert find_best_match_end(pattern, terms) == reference_edit_distance(
        pattern, terms
    )


def test_finds_exactly_the_pairs_within_max_edit_distance(spark):
    random = Random(5)
    items = [random.choices("abcde", k=random.randint(4, 70)) for _ in range(25)]
    texts = []
    for _ in range(120):
        mutated = random.choice(items)[:]
        for _ in range(random.randint(0, len(mutated) // 3)):
            position = random.randrange(len(mutated))
            mutated[position : position + random.randint(0, 1)] = random.choices(
                "abcdef", k=random.randint(0, 1)
            )
        prefix, suffix = (
            random.choices("abcde", k=random.randint(0, 20)) for _ in range(2)
        )
        texts.append([*prefix, *mutated, *suffix])
    distances = {
        (d, i): reference_edit_distance(item, text)[0]
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    expected = {
        pair: distance
        for pair, distance in distances.items()
        if distance <= len(items[pair[1]]) // 5
    }

    benchmark_df = create_df(
        spark, SCHEMAS["benchmark"], *enumerate(map(" ".join, items))
    )
    for block_chars in (200, 10**6):
        matches_col = find_benchmark_matches(benchmark_df, block_chars=block_chars)
        rows = (
            documents(spark, enumerate(map(" ".join, texts)))
            .select("doc_id", matches_col)
            .collect()
        )
        assert {
            (doc_id, match.item_id): match.distance
            for doc_id, matches in rows
            for match in matches
        } == expected


def test_common_prefix_causes_no_false_negatives_or_positives(spark):
    # The questions are synthetic. Each has 20 terms, so the maximum edit distance is four.
    prefix = "which of the following is".split()
    items = [
        [*prefix, *(f"t{item_id}x{position}" for position in range(15))]
        for item_id in range(3_000)
    ]
    at_limit, over_limit = (
        [*prefix, *["other"] * edits, *items[7][len(prefix) + edits :]]
        for edits in (4, 5)
    )
    docs_df = documents(
        spark,
        enumerate(
            map(" ".join, [prefix * 50, at_limit, over_limit, [*prefix, *items[9]]])
        ),
    )
    matches_df = find_contamination(
        docs_df,
        create_df(spark, SCHEMAS["benchmark"], *enumerate(map(" ".join, items))),
    )
    assert sorted(
        map(tuple, matches_df.select("doc_id", "item_id", "distance").collect())
    ) == [(1, 7, 4), (3, 9, 0)]


def test_match_ignores_case_and_formatting_and_reports_original_offsets(spark):
    item = "Which river flows through the große old town, and where does it end?"
    passage = (
        "WHICH river\nflows (through) the GROSSE town -- and just where does it end"
    )
    benchmark_df = create_df(
        spark,
        SCHEMAS["benchmark"],
        (7, item),
        (7, item),
        (None, item),
        (8, "?!"),
        (9, None),
    )
    text = f"😀 Straße: {passage}. And more."
    matches = (
        documents(spark, [(1, text)])
        .select(find_benchmark_matches(benchmark_df))
        .first()[0]
    )
    assert [
        (match.item_id, match.distance, text[match.start : match.end])
        for match in matches
    ] == [
        (None, 2, passage),
        (7, 2, passage),
    ]


def test_only_contaminated_rows_are_dropped(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    long_doc_suffix = " ".join(prose(4, 40_000).split()[-20:])
    benchmark_df = create_df(
        spark,
        SCHEMAS["benchmark"],
        (1, long_doc_suffix),
        (2, "spam " * 30),
        (3, prose(77)),
    )
    assert to_multiset(drop_contaminated(docs_df, benchmark_df)) == to_multiset(
        docs_df.filter("doc_id IS NULL OR doc_id NOT IN (4, 7)")
    )
    assert to_multiset(
        drop_contaminated(docs_df, benchmark_df.limit(0))
    ) == to_multiset(docs_df)


def test_query_flags_contaminated_documents_in_one_pass(spark, corpus_dir):
    items = [
        f" {normalized} "
        for (text,) in read_stored_rows(corpus_dir, "benchmark", "text")
        if (normalized := normalize_terms(text or ""))
    ]
    normalized_docs = read_document_terms(corpus_dir)
    report_df = benchmark_contamination(spark, corpus_dir)
    tables = (
        read_table(spark, corpus_dir, name) for name in ("documents", "benchmark")
    )
    assert get_physical_plan(report_df).count(
        "search("
    ) == 1 and "Exchange" not in get_physical_plan(find_contamination(*tables))
    rows = report_df.collect()
    doc_texts = read_stored_rows(corpus_dir, "documents", "doc_id", "text")
    item_texts = dict(read_stored_rows(corpus_dir, "benchmark", "item_id", "text"))
    for row in rows:
        passages = (
            normalize_terms(text[row.start : row.end]).split()
            for doc_id, text in doc_texts
            if doc_id == row.doc_id
        )
        assert (
            min(
                reference_edit_distance(
                    normalize_terms(item_texts[row.item_id]).split(), terms
                )[0]
                for terms in passages
            )
            == row.distance
        )
    exact_match_ids = {
        doc_id
        for doc_id, text in normalized_docs
        if any(item in text for item in items)
    }
    assert {row.doc_id for row in rows if row.distance == 0} == exact_match_ids
