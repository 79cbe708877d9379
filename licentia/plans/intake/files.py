"""Parsing of archived CSV downloads and detection of malformed records.

``files`` has one row per file: file_id, dataset, export_date, file_name and content.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    bool_or,
    col,
    lit,
    nullif,
    size,
    transform,
)

from licentia.functions.csv_text import LINE_BY_LINE, MULTILINE
from licentia.model import EXPORT_DATE, LICENSE_COLUMNS, LICENSES, OWNER_COLUMNS, OWNERS
from licentia.operators.inference import infer_types
from licentia.sources.csv_documents import (
    is_finished,
    select_cells,
    select_records,
    split_files,
)

FILE_KEYS = ("file_id", EXPORT_DATE)
DIALECTS = {OWNERS: LINE_BY_LINE, LICENSES: MULTILINE}


def filter_completed_files(files: DataFrame, dataset: str) -> DataFrame:
    """Return a dataset's files, excluding partial downloads."""
    return files.filter((col("dataset") == dataset) & is_finished())


def split_export(files: DataFrame, dataset: str) -> DataFrame:
    """Split a dataset's completed files into records using its CSV dialect."""
    return split_files(filter_completed_files(files, dataset), DIALECTS[dataset])


def parse_owner_records(files: DataFrame) -> DataFrame:
    """Parse owner files permissively: each line is a record, padded if short and truncated if long."""
    return select_records(
        split_export(files, OWNERS), DIALECTS[OWNERS], OWNER_COLUMNS, FILE_KEYS
    )


def read_license_records(files: DataFrame) -> DataFrame:
    """Parse license files strictly, rejecting the whole file if any record has the wrong field count."""
    well_formed = split_export(files, LICENSES).filter(~col("malformed"))
    return select_records(well_formed, DIALECTS[LICENSES], LICENSE_COLUMNS, FILE_KEYS)


def find_rejected_license_files(files: DataFrame) -> DataFrame:
    """Return the :func:`count_malformed_records` report for files that :func:`read_license_records` rejects."""
    return _count_malformed(split_export(files, LICENSES).filter("malformed"))


def check_exports_not_empty(files: DataFrame) -> DataFrame:
    """Report whether the accepted files are ``not_empty`` for each dataset and export date, in a single scan.

    A missing download counts as empty. Only license files with data are split, to check if they are rejected.
    """
    content = col("content")
    strict_dialect = DIALECTS[LICENSES]
    is_accepted = {
        OWNERS: lit(True),
        LICENSES: ~strict_dialect.is_ragged(strict_dialect.records(content)),
    }
    file_flags = files.select(
        EXPORT_DATE,
        *(
            (
                (col("dataset") == name)
                & is_finished()
                & dialect.has_data(content)
                & is_accepted[name]
            ).alias(name)
            for name, dialect in DIALECTS.items()
        ),
    )
    daily_flags = file_flags.groupBy(EXPORT_DATE).agg(
        *(bool_or(name).alias(name) for name in DIALECTS)
    )
    return daily_flags.unpivot(
        EXPORT_DATE, list(DIALECTS), "dataset", "not_empty"
    ).select("dataset", EXPORT_DATE, "not_empty")


def infer_owner_column_types(files: DataFrame) -> DataFrame:
    """Infer the type of each owner column per export date, without sampling."""
    cells = select_cells(
        split_export(files, OWNERS), DIALECTS[OWNERS], keep=[EXPORT_DATE]
    )
    return infer_types(cells, [EXPORT_DATE, "column_name"])


def count_malformed_records(files: DataFrame) -> DataFrame:
    """Count, per file, the ragged records that fail a strict read and the records a permissive read would corrupt."""
    return _count_malformed(split_files(files, MULTILINE))


def _count_malformed(parsed_files: DataFrame) -> DataFrame:
    header_width = size("names")

    def count_matching(
        array_column: str, predicate: Callable[[Column], Column]
    ) -> Column:
        return size(F.filter(array_column, predicate))

    def has_embedded_quote(record: Column) -> Column:
        return record.contains('"') & array_join(MULTILINE.values(record), "").contains(
            '"'
        )

    first_ragged = array_position(
        transform("widths", lambda width: width != header_width), True
    )
    metrics = {
        "records": size("records"),
        "short_records": count_matching("widths", lambda width: width < header_width),
        "long_records": count_matching("widths", lambda width: width > header_width),
        "multiline_records": count_matching(
            "records", lambda record: record.contains("\n") | record.contains("\r")
        ),
        "quote_records": count_matching("records", has_embedded_quote),
        "first_ragged_record": nullif(first_ragged, lit(0)),
    }
    return parsed_files.withColumn(
        "widths", transform("records", MULTILINE.width)
    ).select(
        "file_id",
        is_finished().alias("finished"),
        *(metric.cast("bigint").alias(name) for name, metric in metrics.items()),
    )
