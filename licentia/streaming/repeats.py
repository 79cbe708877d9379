"""Deduplication for streaming DataFrames."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from licentia.functions.columns import column


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Keep the first row per ``key``, however late its duplicates arrive. Only the keys are stored in state."""
    return deduplicate_within_batches(df, key).dropDuplicates([key])


def deduplicate_within_batches(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key`` in each of a task's Arrow batches, without a shuffle.

    Streaming ``dropDuplicates`` has no partial aggregation, so on its own it would shuffle all duplicates of
    a row to one task, even if they make up most of the input. Only the key column leaves the JVM.
    """

    @arrow_udf("boolean")
    def is_first_occurrence(keys: pa.Array) -> pa.Array:
        return pc.equal(pc.index_in(keys, keys), np.arange(len(keys)))

    # The result depends on the other rows in the batch, so the optimizer must not move or duplicate the filter.
    return df.filter(is_first_occurrence.asNondeterministic()(column(key)))
