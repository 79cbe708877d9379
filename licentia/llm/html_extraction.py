"""Extract the main text of web pages by classifying their text blocks with a decision tree."""

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from licentia.llm.html_blocks import FEATURES, extract_blocks
from licentia.llm.sampling import bounded_sample
from licentia.llm.trees import Forest, fit_decision_tree
from licentia.llm.words import text_or_empty
from licentia.sources.scratch import materialize


def label_blocks(pages: DataFrame) -> DataFrame:
    """Return the ``FEATURES`` of each block in ``html``, labelled ``is_main`` if it is a line of ``main_text``."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            feature_matrices, labels = [], []
            for html, main_text in zip(*batch.columns, strict=True):
                texts, features = extract_blocks(html.as_py())
                main_lines = set(main_text.as_py().split("\n"))
                feature_matrices.append(features)
                labels.extend(text in main_lines for text in texts)
            yield pa.record_batch(
                [*np.concatenate(feature_matrices).T, pa.array(labels, pa.bool_())],
                [*FEATURES, "is_main"],
            )

    schema = ", ".join([*(f"{name} double" for name in FEATURES), "is_main boolean"])
    return pages.select(text_or_empty("html"), text_or_empty("main_text")).mapInArrow(
        label_batches, schema
    )


def fit_block_tree(blocks: DataFrame, max_examples: int = 50_000) -> Forest:
    """Fit a decision tree on at most ``max_examples`` distinct rows from :func:`label_blocks`.

    Rows with nulls are ignored. With no training rows, the tree keeps every block.
    """
    columns = [*FEATURES, "is_main"]
    distinct_blocks = materialize(blocks.select(columns).dropna().distinct(), "blocks")
    examples = bounded_sample(distinct_blocks, max_examples, *columns).toArrow()
    training_data = np.column_stack(
        [examples[name].to_numpy() for name in columns]
    ).astype(float)
    return fit_decision_tree(training_data[:, :-1], training_data[:, -1])


def extract_main_text(pages: DataFrame, tree: Forest) -> DataFrame:
    """Add a ``text`` column with the blocks of each page's full ``html`` that the tree classifies as main text.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines; ``<br>`` ends a block. Scripts, styles, comments and hidden elements are always
    excluded. Null pages, empty pages and pages without main text produce an empty string, and
    truncated tags are dropped. Blocks that score exactly 0.5 are kept.

    Each row is processed independently in linear time, with no shuffle. An existing ``text`` column
    is replaced, all other columns are preserved, and empty input produces empty output.
    """

    @arrow_udf("string")
    def extract_text(htmls: pa.Array) -> pa.Array:
        blocks = (extract_blocks(html.as_py()) for html in htmls)
        return pa.array(
            [
                "\n".join(compress(texts, tree.predict(features) >= 0.5))
                for texts, features in blocks
            ],
            pa.string(),
        )

    return pages.withColumn("text", extract_text(text_or_empty("html")))
