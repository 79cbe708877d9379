"""Extract records from the responses of an API that uses limit/offset pagination.

A response is a row of ``response_id``, ``endpoint``, ``pull_id``, ``page_offset``, ``http_status`` and
``body``. A pull runs from offset 0 to its first partial page and is ingested all or nothing. Pages are
validated before any shuffle and pagination checks need only record counts, so a pull may be of any length.
Bodies are shuffled, once and by response ID, only if the list of selected pages is too large to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    explode,
    forall,
    from_json,
    lit,
    min_by,
    posexplode_outer,
    sha2,
    struct,
    to_json,
    transform,
    try_add,
    try_parse_json,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    StringType,
    StructField,
    StructType,
)

from licentia.functions.columns import evaluate_once
from licentia.operators.joins import skew_join
from licentia.sources.scratch import materialize

PAGE_SIZE = 1000
PULL_KEY = ("endpoint", "pull_id")
COMPLETE = "complete"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


class Pulls:
    """The paginated pulls in a table of API responses, each followed to its last page or first failure."""

    def __init__(self, responses: DataFrame, page_size: int = PAGE_SIZE):
        self._answers = responses
        self._steps = materialize(
            _mark_reachable_pages(
                _get_first_responses(responses, page_size), page_size
            ),
            "pull-steps",
        )

    def outcomes(self) -> DataFrame:
        """Return one row per pull with its ``status``, ``stop_offset``, ``records`` and ``unused_responses``.

        The status is 'complete', 'missing_page', 'http_error' or 'bad_body'.
        """
        is_used = col("walked") & col("response_id").isNotNull()
        return self._steps.groupBy(*PULL_KEY, "status", "stop_offset").agg(
            coalesce(F.sum(when(col("walked"), col("records"))), lit(0)).alias(
                "records"
            ),
            (F.sum("answers") - count_if(is_used)).alias("unused_responses"),
        )

    def failures(self) -> DataFrame:
        """Return the :meth:`outcomes` of failed pulls, which yield no records."""
        return self.outcomes().filter(col("status") != COMPLETE)

    def records(
        self, fields: Sequence[str] | StructType, endpoint: str | None = None
    ) -> DataFrame:
        """Return the records of complete pulls: ``pull_id``, ``page_offset``, ``position``, then ``fields``.

        Fields given by name only are read as strings. Missing fields are null; extra fields are ignored.
        """
        types = (
            {field.name: field.dataType for field in fields}
            if isinstance(fields, StructType)
            else {}
        )
        names = list(types or fields)
        raw_schema = ArrayType(
            StructType([StructField(name, StringType()) for name in names])
        )
        pages = self._good_pages(col("status") == COMPLETE)
        if endpoint is not None:
            pages = pages.filter(col("endpoint") == endpoint)
        records = pages.select(
            "pull_id", "page_offset", _explode_records(from_json("body", raw_schema))
        )
        values = (
            _decode_field(col("record")[name], types.get(name, StringType())).alias(
                name
            )
            for name in names
        )
        return records.select("pull_id", "page_offset", "position", *values)

    def distinct_records(self) -> DataFrame:
        """Count the distinct records in each pull's reachable pages, ignoring field order."""
        records = self._good_pages(lit(True)).select(
            *PULL_KEY, _explode_records(from_json("body", "array<string>"))
        )
        # A variant sorts its fields at every nesting level, so its JSON form is canonical.
        canonical = coalesce(to_json(try_parse_json("record")), col("record"))
        return records.groupBy(*PULL_KEY).agg(
            count_distinct(sha2(canonical, 256)).alias("distinct_records")
        )

    def _good_pages(self, condition: Column) -> DataFrame:
        selected_pages = self._steps.filter(
            col("walked") & (col("records") > 0) & condition
        )
        return self._answers.join(selected_pages, ["endpoint", "response_id"], "semi")


def record_count(body: Column) -> Column:
    """Return the length of a JSON array of objects, or null for any other input.

    By default, Spark parses a bare object as an array and ignores content after the closing bracket.
    Wrapping the body in an envelope object turns both into parse errors.
    """
    envelope_schema = (
        StructType()
        .add("records", ArrayType(StructType()))
        .add("closed", BooleanType())
        .add("corrupt", StringType())
    )

    def count_if_valid(page: Column) -> Column:
        is_valid = (
            page.closed
            & page.corrupt.isNull()
            & forall(page.records, lambda record: record.isNotNull())
        )
        return when(is_valid, array_size(page.records))

    envelope = concat(lit('{"records":'), body, lit(',"closed":true}'))
    return transform(
        array(from_json(envelope, envelope_schema, _STRICT_JSON_OPTIONS)),
        count_if_valid,
    )[0]


def _get_first_responses(responses: DataFrame, page_size: int) -> DataFrame:
    """Return the earliest response per pull and offset, with its record count and any terminal status (``ending``)."""
    is_success = coalesce(col("http_status") < 400, lit(False))
    response_summary = struct(
        "response_id",
        is_success.alias("delivered"),
        when(is_success, record_count(col("body"))).alias("records"),
    )
    stop_status = (
        when(~col("first.delivered"), "http_error")
        .when(col("first.records").isNull(), "bad_body")
        .when(col("first.records") < page_size, COMPLETE)
    )
    pages = (
        responses.select(
            *PULL_KEY, "page_offset", evaluate_once(response_summary).alias("verdict")
        )
        .groupBy(*PULL_KEY, "page_offset")
        .agg(F.min("verdict").alias("first"), count("*").alias("answers"))
        .select(
            *PULL_KEY,
            "page_offset",
            "answers",
            "first.response_id",
            "first.records",
            stop_status.alias("ending")
        )
    )
    return materialize(pages, "page-sizes")


def _mark_reachable_pages(pages: DataFrame, page_size: int) -> DataFrame:
    """Flag the pages that each pull reaches when paginating from offset 0.

    Pagination can only reach offset 0 or the offset after a full page. It stops at the lowest such offset
    that isn't a full page itself, which an aggregation finds without scanning the pages in order.
    """
    offset = col("page_offset")
    is_aligned = (offset >= 0) & (offset % page_size == 0)
    next_offset = when(
        is_aligned & col("ending").isNull(), try_add(offset, lit(page_size))
    )
    candidates = pages.select(
        *PULL_KEY,
        explode(array_compact(array(lit(0), next_offset))).alias("page_offset")
    )
    stop_status = when(col("response_id").isNull(), "missing_page").otherwise(
        col("ending")
    )
    stop_offsets = (
        candidates.distinct()
        .join(pages, [*PULL_KEY, "page_offset"], "left")
        .filter(stop_status.isNotNull())
        .groupBy(*PULL_KEY)
        .agg(
            F.min(offset).alias("stop_offset"),
            min_by(stop_status, offset).alias("status"),
        )
    )
    return skew_join(pages, stop_offsets, PULL_KEY).withColumn(
        "walked", is_aligned & (offset <= col("stop_offset"))
    )


def _explode_records(records: Column) -> Column:
    """Explode a page known to be non-empty. An outer explode avoids parsing it again for an emptiness check."""
    return posexplode_outer(records).alias("position", "record")


def _decode_field(text: Column, dtype: DataType) -> Column:
    """Convert a field to its declared type. The portal quotes numbers, so scalars are cast from strings."""
    return (
        from_json(text, dtype)
        if dtype.typeName() in ("struct", "array", "map")
        else text.try_cast(dtype)
    )
