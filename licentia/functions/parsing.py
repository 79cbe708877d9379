"""Parse strings into dates and numbers. Malformed values become null and never fail the job."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, octet_length, try_to_date, when

# Date formats used by the CSV exports and the JSON endpoints. Both are fixed-width.
EXPORT_DATE_FORMAT = "MM/dd/yyyy"
API_DATE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"

INTEGER_PATTERN = r"[+-]?[0-9]+"


def parse_date(text: Column, formats: Sequence[str] = (EXPORT_DATE_FORMAT,)) -> Column:
    """Parse ``text`` as a date in one of the fixed-width ``formats``, dropping any time component.

    Checking the width first rules out signed or five-digit years, and filters out most malformed values
    before they reach the parser, which is many times slower when it fails.
    """
    width = octet_length(text)
    candidates = (
        when(width == len(fmt.replace("'", "")), try_to_date(text, fmt))
        for fmt in formats
    )
    return coalesce(*candidates)


def parse_as(
    text: Column, data_type: str, date_formats: Sequence[str] = (EXPORT_DATE_FORMAT,)
) -> Column:
    """Parse ``text`` as the given Spark ``data_type``. Integers allow only a sign and digits, so ``7.0`` is null."""
    return (
        parse_date(text, date_formats)
        if data_type == "date"
        else text.try_cast(data_type)
    )
