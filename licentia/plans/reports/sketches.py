"""Approximate aggregations based on mergeable sketches."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    concat,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    trim,
    when,
)
from pyspark.sql.types import StructType

from licentia.functions.columns import all_not_null
from licentia.model import EXPORT_DATE, LICENSE_KEYS
from licentia.operators.cleaning import select_from_distinct_rows
from licentia.operators.counting import frequent_values
from licentia.operators.snapshots import export_dates
from licentia.plans.registry.cleaning import LICENSE_SPEC
from licentia.sources.batch_tables import BatchLog

DISTINCT_COUNT_COLUMNS = ("license_id", "account_number", "address")
SKEW_CHECK_COLUMNS = (
    "account_number",
    "legal_name",
    "address",
    "license_description",
    "ward",
)

# 2^14 registers: 16 KB at most per sketch, and a standard error of 0.8%.
_HLL_REGISTER_BITS = 14


class DistinctCounter:
    """Stores a HyperLogLog sketch per export date and column to avoid rescanning old exports."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Sequence[str] = DISTINCT_COUNT_COLUMNS,
    ):
        schema = (
            "export_date date, column_name string, value_count bigint, sketch binary"
        )
        self._log = BatchLog(spark, path, StructType.fromDDL(schema))
        self._columns = list(columns)

    def days(self) -> list[date]:
        """Return the export dates that already have stored sketches."""
        return export_dates(self._log.read()) if self._log.batches() else []

    def add(self, raw_licenses: DataFrame) -> None:
        """Build and store sketches from the cleaned rows of each new export date.

        Stored dates are never reprocessed, so only add complete exports: late-arriving rows are ignored.
        """
        typed = LICENSE_SPEC.typed(
            raw_licenses.filter(~col(EXPORT_DATE).isin(self.days()))
        )
        with_valid_flag = typed.withColumn("kept", all_not_null(LICENSE_KEYS))
        deduped = select_from_distinct_rows(
            with_valid_flag, [EXPORT_DATE, "kept", *self._columns]
        )
        # Keep rejected rows as nulls so their date is recorded. Prefix values because the sketch skips ''.
        sketch_inputs = {
            name: when(col("kept"), concat(lit("="), col(name).cast("string")))
            for name in self._columns
        }
        sketches = (
            deduped.withColumns(sketch_inputs)
            .unpivot(EXPORT_DATE, self._columns, "column_name", "value")
            .groupBy(EXPORT_DATE, "column_name")
            .agg(
                count("value").alias("value_count"),
                hll_sketch_agg("value", _HLL_REGISTER_BITS).alias("sketch"),
            )
        )
        self._log.append(len(self._log.batches()), sketches)

    def estimates(self) -> DataFrame:
        """Return approximate daily and cumulative distinct counts per export date and column."""
        cumulative_sketch = hll_union_agg("sketch").over(
            Window.partitionBy("column_name").orderBy(EXPORT_DATE)
        )
        return self._log.read().select(
            EXPORT_DATE,
            "column_name",
            "value_count",
            hll_sketch_estimate("sketch").alias("distinct_today"),
            hll_sketch_estimate(cumulative_sketch).alias("distinct_so_far"),
        )


def find_frequent_values(
    df: DataFrame,
    columns: Sequence[str] = SKEW_CHECK_COLUMNS,
    min_support: float = 0.005,
) -> DataFrame:
    """Find trimmed values that occur in at least a ``min_support`` fraction of rows and may cause join skew."""
    trimmed = df.select(*(trim(name).alias(name) for name in columns))
    return frequent_values(
        trimmed.unpivot([], list(columns), "column_name", "value"),
        "column_name",
        "value",
        min_support,
    )
