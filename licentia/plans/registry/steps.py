"""Run each step of the daily job in isolation on the full exports to inspect its effect."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from licentia.functions import text
from licentia.model import (
    ACCOUNT,
    LICENSE_ARCHIVE,
    LICENSE_KEYS,
    LICENSE_TYPES,
    NAME_PARTS,
)
from licentia.operators import cleaning, joins
from licentia.operators.caching import cached, count_tables
from licentia.plans.registry.cleaning import (
    LICENSE_SPEC,
    OWNER_SPEC,
    STRICT_NAME_OWNER_SPEC,
)
from licentia.plans.registry.inputs import (
    read_licenses_with_duplicates,
    read_owners_with_duplicates,
)
from licentia.session import create_report_df
from licentia.sources.parquet import write_dataset
from licentia.sources.scratch import scratch_path
from licentia.sources.tables import read_table


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from the license export's string columns."""
    return cleaning.trim_strings(read_table(spark, data_dir, "license_export"))


def key_to_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each license row's account number alongside its derived join key."""
    licenses = read_table(spark, data_dir, "license_export")
    return licenses.select(
        "license_id", ACCOUNT, text.key_to_string(col(ACCOUNT)).alias("join_key")
    )


def require_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw license rows where either key is null."""
    return cleaning.drop_null_keys(
        read_table(spark, data_dir, "license_export"), LICENSE_KEYS
    )


def proper_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title-case and trim the three name columns of every owner row."""
    return cleaning.map_columns(
        read_table(spark, data_dir, "owner_export"), NAME_PARTS, text.proper_case
    )


def full_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner row's name parts and a 'Last, First M' full name that skips missing parts."""
    return read_owners_with_duplicates(spark, data_dir).select(
        ACCOUNT, *NAME_PARTS, "full_name"
    )


def full_name_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner row's name parts, with a 'Last,First M' full name if all three are present."""
    owners = STRICT_NAME_OWNER_SPEC.tidied(read_table(spark, data_dir, "owner_export"))
    return owners.select(ACCOUNT, *NAME_PARTS, "full_name")


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the eight date columns of the license export."""
    return _parse_license_columns(spark, data_dir, "date")


def parse_integers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the seven integer columns of the license export."""
    return _parse_license_columns(spark, data_dir, "int")


def parse_doubles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the coordinate columns of the license export as doubles."""
    return _parse_license_columns(spark, data_dir, "double")


def left_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join licenses to owners without coalescing the two legal name columns."""
    owners = read_owners_with_duplicates(spark, data_dir).withColumnRenamed(
        "legal_name", "owner_legal_name"
    )
    return joins.left_join(
        read_licenses_with_duplicates(spark, data_dir), owners, [ACCOUNT], distinct=True
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the license rows and deduplicate them on all columns."""
    return trim_strings(spark, data_dir).distinct()


def cached_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each export's raw rows while caching it, then count its cleaned rows from the cache."""
    specs = {"owner_export": OWNER_SPEC, "license_export": LICENSE_SPEC}
    exports = {name: read_table(spark, data_dir, name) for name in specs}
    with cached(exports) as raw_counts:
        cleaned_counts = count_tables(
            {name: spec.cleaned(exports[name]) for name, spec in specs.items()}
        )
    counts = ((name, raw_counts[name], cleaned_counts[name]) for name in specs)
    return create_report_df(
        spark, counts, "dataset string, row_count bigint, cleaned_rows bigint"
    )


def parquet_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the raw license export as Snappy Parquet, overwriting existing output, and return it."""
    return write_dataset(
        read_table(spark, data_dir, "license_export"),
        output or scratch_path(spark, LICENSE_ARCHIVE),
    )


def _parse_license_columns(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    column_types = {name: kind for name in LICENSE_TYPES if LICENSE_TYPES[name] == kind}
    licenses = read_table(spark, data_dir, "license_export").select(
        "license_number", *column_types
    )
    return cleaning.parse_columns(cleaning.trim_strings(licenses), column_types)
