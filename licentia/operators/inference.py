"""Infer column types from string values, for any number of tables in one aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_and, coalesce, count, lit, posexplode, when

from licentia.functions.columns import column
from licentia.functions.parsing import INTEGER_PATTERN

# Inferable types in order of preference, mapped to their Spark SQL types.
SPARK_TYPES = {
    "int": "int",
    "bigint": "bigint",
    "decimal": "decimal(38,0)",
    "double": "double",
    "date": "date",
    "timestamp": "timestamp_ntz",
    "boolean": "boolean",
    "string": "string",
}

_FLOAT_PATTERN = r" *[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|(?i:nan|inf|infinity)) *"
_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = (
    r"[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?(?:Z|[+-][0-9]{2}:?[0-9]{2})?)?"
)


def infer_types(
    cells: DataFrame, keys: Sequence[str], value_col: str = "value"
) -> DataFrame:
    """Return the first type compatible with all values, and the value count, for each group of ``keys``.

    Nulls are compatible with every type. An all-null group is inferred as 'string'.
    """
    type_masks = cells.groupBy(*keys).agg(
        bit_and(_compatible_type_mask(F.col(value_col))).alias("fitting"),
        count(value_col).alias("value_count"),
    )
    candidates = (
        when(F.col("fitting").bitwiseAND(_type_mask(dtype)) != 0, dtype)
        for dtype in SPARK_TYPES
    )
    return type_masks.select(
        *keys,
        coalesce(*candidates, lit("string")).alias("inferred_type"),
        "value_count",
    )


def with_inferred_types(df: DataFrame) -> DataFrame:
    """Cast each column of an all-string DataFrame to the type inferred by :func:`infer_types`."""
    columns = [column(name) for name in df.columns]
    cells = df.select(posexplode(array(*columns)).alias("position", "value"))
    dtypes = {
        row.position: row.inferred_type
        for row in infer_types(cells, ["position"]).collect()
    }
    casts = (
        col.try_cast(SPARK_TYPES[dtypes.get(position, "string")])
        for position, col in enumerate(columns)
    )
    return df.select(*casts).toDF(*df.columns)


def _type_mask(*dtypes: str) -> int:
    return sum(1 << index for index, dtype in enumerate(SPARK_TYPES) if dtype in dtypes)


def _compatible_type_mask(text: Column) -> Column:
    """Return a bitmask of the types, other than 'string', that can represent the value."""

    def matches(pattern: str) -> Column:
        return text.rlike(rf"\A{pattern}\z")

    def can_cast_to(dtype: str) -> Column:
        return text.try_cast(SPARK_TYPES[dtype]).isNotNull()

    integer_mask = (
        when(
            text.try_cast("bigint").between(-(2**31), 2**31 - 1),
            _type_mask("int", "bigint", "decimal"),
        )
        .when(can_cast_to("bigint"), _type_mask("bigint", "decimal"))
        .when(can_cast_to("decimal"), _type_mask("decimal"))
        .otherwise(0)
    )
    return (
        when(matches(INTEGER_PATTERN), integer_mask + _type_mask("double"))
        .when(matches(_FLOAT_PATTERN), _type_mask("double"))
        .when(
            matches(_DATE_PATTERN) & can_cast_to("date"),
            _type_mask("date", "timestamp"),
        )
        .when(
            matches(_DATE_PATTERN + _TIME_PATTERN) & can_cast_to("timestamp"),
            _type_mask("timestamp"),
        )
        .when(matches("(?i:true|false)"), _type_mask("boolean"))
        .when(text.isNotNull(), 0)
    )
