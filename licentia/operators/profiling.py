"""Exact column profiling for multiple related tables in one shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    inline,
    length,
    lit,
    struct,
    unix_date,
    when,
)

from licentia.functions.columns import column
from licentia.operators.joins import union_by_name
from licentia.session import create_report_df


def to_weighted_cells(
    df: DataFrame, weights: Mapping[str, Mapping[str | None, Column]]
) -> DataFrame:
    """Unpivot to one row per non-null value, with its occurrence count in each dataset.

    ``weights[dataset][name]`` is how often a row's value in column ``name`` occurs in the dataset, and
    ``weights[dataset][None]`` is how many dataset rows the row represents. This allows profiling a join
    from its inputs without running it. Columns must be strings, dates, ints or doubles.
    """
    dtypes = dict(df.dtypes)
    null_text = lit(None).cast("string")
    null_number = lit(None).cast("double")

    def build_cell(name: str | None) -> Column:
        if name is None:
            text, number = null_text, lit(0.0)
        elif dtypes[name] == "string":
            text, number = column(name), null_number
        else:
            text = null_text
            number = unix_date(column(name)) if dtypes[name] == "date" else column(name)
        weight_cols = (
            dataset_weights.get(name, lit(0)).cast("bigint").alias(dataset)
            for dataset, dataset_weights in weights.items()
        )
        label = lit(name).cast("string").alias("column_name")
        return struct(
            label,
            text.alias("text"),
            number.cast("double").alias("number"),
            *weight_cols
        )

    names = dict.fromkeys(
        name for dataset_weights in weights.values() for name in dataset_weights
    )
    cells = df.select(inline(array(*map(build_cell, names))))
    return cells.filter(col("text").isNotNull() | col("number").isNotNull())


def profile_cells(
    cells: DataFrame, dtypes: Mapping[str, Sequence[tuple[str, str]]]
) -> DataFrame:
    """Aggregate :func:`to_weighted_cells` output to one row per dataset and column in ``dtypes``, even if empty.

    Returns row_count, null_count and distinct_count, plus blank_count and max_length for string columns.
    """
    value_counts = cells.groupBy("column_name", "text", "number").agg(
        *(F.sum(name).alias(name) for name in dtypes)
    )
    occurrences = (
        value_counts.withColumn("length", length("text"))
        .unpivot(["column_name", "length"], list(dtypes), "dataset", "times")
        .filter(col("times") > 0)
    )
    declared_columns = create_report_df(
        cells.sparkSession,
        (
            (dataset, name, dtype == "string")
            for dataset, columns in dtypes.items()
            for name, dtype in columns
        ),
        "dataset string, column_name string, is_text boolean",
    )
    column_stats = (
        union_by_name(occurrences, declared_columns.withColumn("times", lit(0)))
        .groupBy("dataset", "column_name")
        .agg(
            F.sum("times").alias("filled"),
            count_if(col("times") > 0).alias("distinct_count"),
            F.sum(when(col("length") == 0, col("times")).otherwise(0)).alias("blanks"),
            F.max("length").alias("max_length"),
            bool_or("is_text").alias("is_text"),
        )
    )
    row_count = when(col("column_name").isNull(), col("filled")).otherwise(0)
    return (
        column_stats.withColumn(
            "row_count", F.max(row_count).over(Window.partitionBy("dataset"))
        )
        .filter(col("is_text").isNotNull())
        .select(
            "dataset",
            "column_name",
            "row_count",
            (col("row_count") - col("filled")).alias("null_count"),
            "distinct_count",
            when(col("is_text"), col("blanks")).alias("blank_count"),
            "max_length",
        )
    )


def unit_weights(df: DataFrame) -> dict[str | None, Column]:
    """Return weights that count each row and value of ``df`` exactly once."""
    return dict.fromkeys([None, *df.columns], lit(1))


def profile_datasets(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Profile every column of the named tables."""
    cells = union_by_name(
        *(
            to_weighted_cells(df, {name: unit_weights(df)})
            for name, df in datasets.items()
        )
    )
    return profile_cells(cells, {name: df.dtypes for name, df in datasets.items()})
