"""Header validation for archived downloads. The files declare no schema, so checks rely on headers alone."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    explode,
    explode_outer,
    get,
    lag,
    lit,
    posexplode,
    size,
    transform,
    when,
)

from licentia.functions.columns import normalized_name, evaluate_once
from licentia.functions.csv_text import header_fields
from licentia.model import EXPORT_DATE, MANDATORY_COLUMNS
from licentia.sources.csv_documents import is_finished


def normalize_headers(files: DataFrame) -> DataFrame:
    """Map each export's raw headers to normalized column names, and flag name collisions."""
    fields = _parse_headers(files).select(
        "*", posexplode("raw_headers").alias("index", "raw_header")
    )
    column_name = get("names", col("index"))
    has_collision = size("names") - size(array_remove("names", column_name)) > 1
    return (
        fields.withColumns({"position": col("index") + 1, "column_name": column_name})
        .groupBy("dataset", EXPORT_DATE, "position", "raw_header", "column_name")
        .agg(count("*").alias("files"), bool_or(has_collision).alias("collides"))
    )


def find_missing_required_columns(files: DataFrame) -> DataFrame:
    """Report which of the columns required for cleaning are missing from each file."""
    missing = missing_required_columns(col("dataset"), col("names"))
    return _parse_headers(files).select(
        "file_id",
        "dataset",
        EXPORT_DATE,
        size("names").alias("column_count"),
        array_join(missing, ",").alias("missing_columns"),
        (size(missing) == 0).alias("passed"),
    )


def missing_required_columns(dataset: Column, column_names: Column) -> Column:
    """Return the dataset's required columns that are not in ``column_names``. An unknown dataset requires none."""
    required = (
        when(dataset == name, lit(list(columns)))
        for name, columns in MANDATORY_COLUMNS.items()
    )
    return array_except(
        coalesce(*required, array().cast("array<string>")), column_names
    )


def detect_column_drift(files: DataFrame) -> DataFrame:
    """Return the columns 'added' to or 'removed' from each dataset since its previous export."""
    window = Window.partitionBy("dataset").orderBy(EXPORT_DATE)
    exports = (
        _parse_headers(files)
        .select("dataset", EXPORT_DATE, explode_outer("names").alias("name"))
        .groupBy("dataset", EXPORT_DATE)
        .agg(collect_set("name").alias("now"))
        .withColumns(
            {
                "before": lag("now").over(window),
                "previous_date": lag(EXPORT_DATE).over(window),
            }
        )
    )
    changed_columns = concat(
        array_except("now", "before"), array_except("before", "now")
    )
    change_type = when(array_contains("now", col("column_name")), "added").otherwise(
        "removed"
    )
    return exports.withColumn("column_name", explode(changed_columns)).select(
        "dataset",
        EXPORT_DATE,
        "column_name",
        "previous_date",
        change_type.alias("change"),
    )


def _parse_headers(files: DataFrame) -> DataFrame:
    """Return the completed files with their ``raw_headers`` and normalized column ``names``."""
    headers = files.filter(is_finished()).withColumn(
        "raw_headers", evaluate_once(header_fields(col("content")))
    )
    return headers.drop("content").withColumn(
        "names", transform("raw_headers", normalized_name)
    )
