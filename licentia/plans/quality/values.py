"""Value-level data-quality checks for license rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    explode,
    get,
    greatest,
    lit,
    posexplode_outer,
    regexp_replace,
    struct,
    trim,
    when,
)

from licentia.functions.parsing import INTEGER_PATTERN, parse_as
from licentia.model import ACCOUNT, CLEAN_LICENSES, LICENSE_TYPES, TERM_END, TERM_START
from licentia.operators.cleaning import trim_strings
from licentia.operators.counting import most_frequent
from licentia.operators.joins import skew_join, union_by_name
from licentia.plans.registry.cleaning import LICENSE_SPEC
from licentia.session import run_concurrently, create_report_df
from licentia.sources.filesystem import join_path
from licentia.sources.parquet import write_dataset

QUARANTINE = "license_quarantine"

# Alternative formats, as (data type, pattern, replacement that converts to the export's standard format).
_REPAIR_RULES = {
    "time_of_day": ("date", r"\A(\d\d/\d\d/\d{4}) \d\d:\d\d:\d\d( [AP]M)?\z", "$1"),
    "year_first": ("date", r"\A(\d{4})-(\d\d)-(\d\d)\z", "$2/$3/$1"),
    "day_first": ("date", r"\A(\d\d)/(\d\d)/(\d{4})\z", "$2/$1/$3"),
    "short_year": ("date", r"\A(\d\d/\d\d)/(\d\d)\z", "$1/20$2"),
    "unpadded": ("date", r"\b(\d)/", "0$1/"),
    "zero_fraction": ("int", r"\A([+-]?\d+)\.0+\z", "$1"),
    "thousands": (
        "int",
        r"\A([+-]?\d{1,3}),(\d{3})(?:,(\d{3}))?(?:,(\d{3}))?\z",
        "$1$2$3$4",
    ),
    "decimal_comma": ("double", r"\A([+-]?\d+),(\d+)\z", "$1.$2"),
}


def rejection_reason(needs_account: Column | bool = True) -> Column:
    """Return the reason cleaning rejects a raw license row, or null if the row is accepted."""
    license_id = col("license_id")
    return (
        when(col(ACCOUNT).isNull() & needs_account, "null_account_number")
        .when(parse_as(license_id, "int").isNotNull(), None)
        .when(license_id.isNull(), "null_license_id")
        .when(trim(license_id) == "", "blank_license_id")
        .when(license_id.rlike(rf"\A\s*{INTEGER_PATTERN}\s*\z"), "license_id_overflow")
        .otherwise("bad_license_id")
    )


def quarantine_rejected_rows(
    raw: DataFrame, output_root: str
) -> tuple[DataFrame, DataFrame]:
    """Write and return two datasets: the cleaned licenses, and the raw rejected rows with their ``reason``."""
    datasets = {
        CLEAN_LICENSES: LICENSE_SPEC.cleaned(raw),
        QUARANTINE: raw.withColumn("reason", rejection_reason()).filter(
            col("reason").isNotNull()
        ),
    }
    accepted, rejected = run_concurrently(
        raw.sparkSession,
        lambda name: write_dataset(datasets[name], join_path(output_root, name)),
        datasets,
    )
    return accepted, rejected


def summarize_parse_failures(raw: DataFrame) -> DataFrame:
    """Count null, blank, parsed and unparseable values per typed column, with the most frequent unparseable value."""
    column_types = create_report_df(
        raw.sparkSession,
        _get_typed_columns(raw).items(),
        "column_name string, target_type string",
    )
    outcome_counts = (
        F.sum(when(col("fate") == outcome, col("row_count")).otherwise(0)).alias(
            f"{outcome}_count"
        )
        for outcome in ("null", "blank", "parsed", "lost")
    )
    top_lost_value = most_frequent("value", "row_count").alias("top_lost_value")
    return (
        union_by_name(_count_parse_outcomes(raw), column_types)
        .groupBy("column_name")
        .agg(F.max("target_type").alias("target_type"), *outcome_counts, top_lost_value)
    )


def propose_repairs(raw: DataFrame) -> DataFrame:
    """Return each unparseable value with its row count and a suggested repair for manual review.

    ``fault`` identifies how the value deviates from the export's format. Both it and ``repaired`` are
    null if no repair makes the value parse, e.g. for 30 February.
    """
    value = col("value")

    def has_type(dtype: str) -> Column:
        return col("column_name").isin(
            [name for name in LICENSE_TYPES if LICENSE_TYPES[name] == dtype]
        )

    def apply_repair_rule(rule_name: str) -> Column:
        dtype, pattern, replacement = _REPAIR_RULES[rule_name]
        attempt = struct(
            lit(rule_name).alias("fault"),
            regexp_replace(value, pattern, replacement).alias("repaired"),
        )
        return when(has_type(dtype) & value.rlike(pattern), attempt)

    def validate_repair(dtype: str) -> Column:
        return when(
            has_type(dtype) & parse_as(col("attempt.repaired"), dtype).isNotNull(),
            col("attempt"),
        )

    parse_failures = (
        _count_parse_outcomes(raw).filter(col("fate") == "lost").drop("fate")
    )
    return (
        parse_failures.withColumn(
            "attempt", coalesce(*map(apply_repair_rule, _REPAIR_RULES))
        )
        .withColumn(
            "proposal", coalesce(*map(validate_repair, ("date", "int", "double")))
        )
        .select(*parse_failures.columns, "proposal.*")
    )


def find_id_conflicts(licenses: DataFrame) -> DataFrame:
    """Find license ids with multiple distinct typed rows, and list the columns that differ.

    Scanning only the id column finds the few duplicate ids, so only their rows are compared.
    """
    duplicate_ids = licenses.groupBy("license_id").count().filter(col("count") > 1)

    def name_if_differing(col_name: str) -> Column:
        partly_null = ~count(col_name).isin(lit(0), count("*"))
        return when(partly_null | (F.min(col_name) != F.max(col_name)), col_name)

    return (
        skew_join(licenses, duplicate_ids, ["license_id"], "semi")
        .distinct()
        .groupBy("license_id")
        .agg(
            count("*").alias("versions"),
            count_distinct(ACCOUNT).alias("accounts"),
            concat_ws(",", *map(name_if_differing, licenses.columns)).alias(
                "differing_columns"
            ),
        )
        .filter(col("versions") > 1)
    )


def count_rule_violations(licenses: DataFrame) -> DataFrame:
    """Count the cleaned rows that violate each validation rule, per license id. A null result is not a violation."""
    latitude = col("latitude")
    longitude = col("longitude")
    rules = {
        "blank_account": col(ACCOUNT) == "",
        "term_reversed": col(TERM_END) < col(TERM_START),
        "issued_before_applied": col("date_issued") < col("application_created_date"),
        "half_position": latitude.isNull() != longitude.isNull(),
        "position_out_of_range": ~latitude.between(-90, 90)
        | ~longitude.between(-180, 180),
        "zero_position": (latitude == 0) & (longitude == 0),
    }
    violated_rules = array_compact(
        array(*(when(condition, rule) for rule, condition in rules.items()))
    )
    # This filter is pushed down below the input's deduplication, so valid rows are never shuffled.
    invalid_rows = licenses.filter(greatest(*rules.values()))
    return (
        invalid_rows.select("license_id", explode(violated_rules).alias("rule"))
        .groupBy("license_id", "rule")
        .agg(count("*").alias("row_count"))
    )


def _get_typed_columns(raw: DataFrame) -> dict[str, str]:
    return {
        name: dtype
        for name, dtype in LICENSE_TYPES.items()
        if dtype != "string" and name in raw.columns
    }


def _count_parse_outcomes(raw: DataFrame) -> DataFrame:
    """Count rows per typed ``column_name`` and parse outcome (``fate``): 'null', 'blank', 'parsed' or 'lost'.

    Only the few unparseable ('lost') values are grouped by their trimmed ``value``, so this takes
    a single scan and a small shuffle.
    """
    column_types = _get_typed_columns(raw)
    # A trimmed value is never a single space, so it is a safe sentinel for all successfully parsed values.
    parsed_sentinel = " "
    text_cols = (
        when(parse_as(col(name), dtype).isNull(), col(name)).otherwise(parsed_sentinel)
        for name, dtype in column_types.items()
    )
    text = col("text")
    outcome = (
        when(text.isNull(), "null")
        .when(text == "", "blank")
        .when(text == parsed_sentinel, "parsed")
        .otherwise("lost")
    )
    return (
        trim_strings(raw)
        .select(posexplode_outer(array(*text_cols)).alias("position", "text"))
        .groupBy("position", "text")
        .agg(count("*").alias("row_count"))
        .select(
            get(lit(list(column_types)), "position").alias("column_name"),
            when(outcome == "lost", text).alias("value"),
            "row_count",
            outcome.alias("fate"),
        )
    )
