"""A quality classifier: histogram gradient-boosted trees over document-level text features."""

import string
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, broadcast, col

from licentia.llm.sampling import bounded_sample
from licentia.llm.trees import Forest, fit_boosted_trees, logistic
from licentia.llm.words import text_or_empty
from licentia.sources.scratch import materialize

# Byte classes whose relative frequencies are used as features.
_BYTE_CLASSES = {
    "small_letters": string.ascii_lowercase.encode(),
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "full_stops": b".",
    "commas": b",;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@\\^_`{|}~",
    "line_breaks": b"\n",
    "beyond_ascii": bytes(range(128, 256)),
}
_BYTE_CLASS_MATRIX = np.array(
    [
        [code in byte_class for byte_class in _BYTE_CLASSES.values()]
        for code in range(256)
    ],
    np.int64,
)
TEXT_FEATURES = (
    "words",
    "mean_word_length",
    "short_words",
    "distinct_words",
    "commonest_word",
    "repeated_triples",
    "repeated_lines",
    *_BYTE_CLASSES,
)
# The model's initial score for every text, before training on any labels.
PRIOR_SCORE = 0.9


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = 30_000
) -> Forest:
    """Fit a model that predicts ``labels.quality`` (1 good, 0 bad) from at most ``max_examples`` labelled texts.

    Documents are sampled by a hash of ``doc_id``. Only the sample is broadcast, and only its features
    are collected. Null labels, null ids and labels with no matching document are ignored. Multiple
    labels for an id are averaged; for multiple texts, the smallest feature vector is used.
    With no training examples, the model scores every text as ``PRIOR_SCORE``.
    """
    mean_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    matched_labels = materialize(
        mean_labels.join(docs.select("doc_id").distinct(), "doc_id", "semi"), "labelled"
    )
    sample = bounded_sample(matched_labels, max_examples, "doc_id")

    @arrow_udf("array<double>")
    def features_udf(texts: pa.Array) -> pa.Array:
        return pa.array(list(extract_text_features(texts)), pa.list_(pa.float64()))

    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sample), "doc_id")
        .select("doc_id", "quality", features_udf(text_or_empty()).alias("statistics"))
        .groupBy("doc_id", "quality")
        .agg(F.min("statistics").alias("statistics"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        examples["statistics"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(TEXT_FEATURES))
    )
    return fit_boosted_trees(features, examples["quality"].to_numpy(), PRIOR_SCORE)


def quality_score(model: Forest, text_col: str = "text") -> Column:
    """Return the probability that a text of any length is high quality. Null text is scored as empty.

    The score depends only on the text, so identical texts score the same. It is a column expression
    that needs no shuffle and can filter a DataFrame regardless of its other columns.
    """

    @arrow_udf("double")
    def score_udf(texts: pa.Array) -> pa.Array:
        return pa.array(logistic(model.predict(extract_text_features(texts))))

    return score_udf(text_or_empty(text_col))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a feature matrix with one row of ``TEXT_FEATURES`` per text."""
    features = np.empty((len(texts), len(TEXT_FEATURES)))
    for row, text in zip(features, texts.cast(pa.large_binary()), strict=True):
        row[:] = _compute_feature_vector(text.as_py())
    return features


def _compute_feature_vector(text: bytes) -> list[float]:
    words = text.split()
    total_words = max(len(words), 1)
    word_counts = Counter(words)
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    trigrams = set(zip(words, words[1:], words[2:], strict=False))
    lines = [line for line in text.split(b"\n") if line.strip()]
    byte_class_counts = (
        np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _BYTE_CLASS_MATRIX
    )
    return [
        len(words),
        word_lengths.sum() / total_words,
        np.count_nonzero(word_lengths <= 3) / total_words,
        len(word_counts) / total_words,
        (max(word_counts.values(), default=1) - 1) / total_words,
        (max(len(words) - 2, 0) - len(trigrams)) / total_words,
        (len(lines) - len(set(lines))) / max(len(lines), 1),
        *(byte_class_counts / max(len(text), 1)),
    ]
