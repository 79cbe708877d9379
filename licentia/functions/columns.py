"""Addressing and naming columns, and expressions over whole rows."""

from collections.abc import Iterable
from functools import lru_cache, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode_outer,
    lit,
    lower,
    regexp_replace,
    sha2,
    struct,
    to_json,
    translate,
    unhex,
)

# The characters that str.strip removes: Unicode white space and the four ASCII separators.
_WHITESPACE_PATTERN = r"[\p{IsWhite_Space}\x1c-\x1f]"


@lru_cache(maxsize=4096)
def column(name: str) -> Column:
    """The top-level column called exactly ``name``, even if that holds dots or backticks.

    Cached, because each new column costs a dozen calls into the JVM and wide tables need hundreds.
    """
    return col("`" + name.replace("`", "``") + "`")


def normalize_name(header: str) -> str:
    """A header's column name: stripped, in lower case, with an underscore for each space."""
    return header.strip().lower().replace(" ", "_")


def normalized_name(header: Column) -> Column:
    """:func:`normalize_name` for headers that are held as data."""
    stripped = regexp_replace(
        header, rf"\A{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+\z", ""
    )
    return translate(lower(stripped), " ", "_")


def all_not_null(names: Iterable[str]) -> Column:
    """True where none of the named columns is null. Blank text and NaN count as present."""
    return reduce(and_, (column(name).isNotNull() for name in names), lit(True))


def evaluate_once(costly: Column) -> Column:
    """A value that is computed once per row. A plain column is copied into each filter or lambda that uses it."""
    return explode_outer(array(costly))


def row_fingerprint(rows: DataFrame, names: Iterable[str] | None = None) -> Column:
    """A SHA-256 digest of the named columns (default: all), equal where ``distinct`` sees equal rows.

    It stands in for a wide row as the key of stream state or of a stored table.
    """
    types = dict(rows.dtypes)

    def comparable(name: str) -> Column:
        # Adding zero turns -0.0 into 0.0.
        return (
            (column(name) + 0.0).alias(name)
            if types[name] == "double"
            else column(name)
        )

    return unhex(sha2(to_json(struct(*map(comparable, names or rows.columns))), 256))
