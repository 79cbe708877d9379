"""Test tree predictions against a reference traversal and check the classifier's held-out accuracy."""

import zlib

import numpy as np
import pytest

from licentia.llm.quality_classifier import (
    PRIOR_SCORE,
    fit_quality_model,
    quality_score,
)
from licentia.llm.queries import quality_scores
from licentia.llm.sampling import bounded_sample
from licentia.llm.trees import Forest, fit_boosted_trees, fit_decision_tree
from tests.llm.corpus import (
    SCHEMAS,
    documents,
    make_edge_case_documents,
    prose,
    read_stored_rows,
    with_conflicting_columns,
    write_corpus,
)
from tests.support import to_multiset, create_df


def reference_forest_score(forest: Forest, row: np.ndarray) -> float:
    score = forest.base
    for features, thresholds, leaves in zip(
        forest.features, forest.thresholds, forest.leaves, strict=True
    ):
        node = 0
        while node < len(features):
            node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
        score += leaves[node - len(features)]
    return score


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_trees_learn_feature_interaction_and_match_reference_traversal():
    features = np.random.default_rng(1).normal(size=(4_000, 4))
    labels = ((features[:, 0] > 0.5) != (features[:, 2] > -0.5)).astype(float)
    train_data = features[:3_000], labels[:3_000]
    boosted_trees = fit_boosted_trees(*train_data, 0.5)
    single_tree = fit_decision_tree(*train_data)
    for forest, threshold in ((boosted_trees, 0.0), (single_tree, 0.5)):
        assert (
            np.mean((forest.predict(features[3_000:]) > threshold) == labels[3_000:])
            > 0.98
        )
        assert forest.predict(features[:50]) == pytest.approx(
            [reference_forest_score(forest, row) for row in features[:50]]
        )


def test_held_out_recall_per_class(spark, sample_dir):
    labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    rows = [
        row
        for row in quality_scores(spark, sample_dir).collect()
        if row.held_out and row.doc_id in labels
    ]
    for label, min_recall in ((1, 0.97), (0, 0.75)):
        assert (
            np.mean(
                [row.predicted == label for row in rows if labels[row.doc_id] == label]
            )
            >= min_recall
        )


def test_scores_are_independent_of_held_out_labels_and_sources(spark, tmp_path_factory):
    # The low-quality texts are synthetic.
    texts = [
        prose(doc_id) if doc_id % 3 else prose(doc_id).replace(" ", " ### ")
        for doc_id in range(200)
    ]
    results = []
    for perturbed in (False, True):
        docs = [
            (doc_id, text, f"s{doc_id % 3}" if perturbed else "s")
            for doc_id, text in enumerate(texts)
        ]
        labels = [
            (doc_id, int(bool(doc_id % 3) != (perturbed and is_held_out(doc_id))))
            for doc_id in range(200)
        ]
        input_dir = write_corpus(
            tmp_path_factory.mktemp("labels"), documents=docs, labels=labels
        )
        results.append(quality_scores(spark, input_dir))
    assert to_multiset(results[0]) == to_multiset(results[1])
    assert all(row.predicted == bool(row.doc_id % 3) for row in results[0].collect())


def test_every_row_gets_a_score(spark, corpus_dir):
    rows = quality_scores(spark, corpus_dir).collect()
    assert len(rows) == len(read_stored_rows(corpus_dir, "documents", "doc_id"))
    for row in rows:
        assert (
            0 <= row.score <= 1
            and row.predicted == (row.score >= 0.7)
            and row.held_out == is_held_out(row.doc_id)
        )


def test_score_defaults_to_prior_without_labels(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_documents()))
    model = fit_quality_model(
        docs_df, create_df(spark, SCHEMAS["labels"], (1, None), (1_000, 0))
    )
    ((score,),) = docs_df.select(quality_score(model)).distinct().collect()
    assert score == pytest.approx(PRIOR_SCORE)


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    sample_a, sample_b = (
        to_multiset(
            bounded_sample(spark.range(0, 20_000, 1, num_partitions), 300, "id")
        )
        for num_partitions in (1, 7)
    )
    assert sample_a == sample_b and len(sample_a) == 300
    assert bounded_sample(spark.range(40), 300, "id").count() == 40
