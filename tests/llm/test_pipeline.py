"""End-to-end pipeline tests on a corpus with injected synthetic defects."""

from collections import Counter

import corpus_pipeline
from licentia.sources.scratch import materialize
from licentia.sources.tables import read_table
from tests.llm.corpus import prose, with_conflicting_columns, write_corpus
from tests.support import to_multiset


def test_each_stage_removes_only_its_target_defects(spark, tmp_path):
    benchmark_item = prose(7_000, 30)
    clean = {i: prose(i, 1_500 if i < 10 else 60 + i) for i in range(150)}
    low_quality = {200 + i: prose(200 + i).replace(" ", "$$$ ") for i in range(30)}
    duplicates = {300 + i: clean[i] + " again" * (i % 2) for i in range(10)}
    contaminated = {
        400 + i: f"{prose(400 + i)} {benchmark_item} {prose(500 + i)}" for i in range(5)
    }
    input_dir = write_corpus(
        tmp_path,
        documents=[
            (doc_id, text, f"s{doc_id % 4}")
            for doc_id, text in (
                clean | low_quality | duplicates | contaminated
            ).items()
        ],
        labels=[(doc_id, int(doc_id in clean)) for doc_id in clean | low_quality],
        benchmark=[(0, benchmark_item)],
    )

    docs_df = with_conflicting_columns(read_table(spark, input_dir, "documents"))
    columns, ids_by_stage = docs_df.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, input_dir), name)
        ids_by_stage.append(
            Counter(doc_id for (doc_id,) in docs_df.select("doc_id").collect())
        )
    assert ids_by_stage[:3] == [
        Counter(list(expected))
        for expected in (clean | duplicates | contaminated, clean | contaminated, clean)
    ]
    assert ids_by_stage[3] == ids_by_stage[4] and set(ids_by_stage[3].values()) == {
        1,
        2,
    }
    word_counts = {doc_id: len(text.split()) for doc_id, text in clean.items()}
    assert (
        1.45
        < sum(word_counts[doc_id] for doc_id in ids_by_stage[3].elements())
        / sum(word_counts.values())
        < 1.55
    )
    assert docs_df.columns[: len(columns)] == columns and set(
        to_multiset(docs_df, "shard", "slot").values()
    ) == {1}


def test_handles_edge_case_and_empty_corpora(spark, odd_corpus, empty_corpus):
    docs_df = read_table(spark, odd_corpus, "documents")
    result_df = corpus_pipeline.run(spark, odd_corpus)
    assert result_df.columns == [
        *docs_df.columns,
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
    ]
    assert (
        set()
        < set(to_multiset(result_df, *docs_df.columns))
        <= set(to_multiset(docs_df))
    )
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
