"""Normalization functions for join keys, personal names and business names."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    concat,
    concat_ws,
    initcap,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
    upper,
    when,
)

from licentia.functions.parsing import INTEGER_PATTERN

# Maps accented Latin letters to their unaccented base letters.
_ASCII_FOLDING_MAP = {
    letter: plain
    for letter in map(chr, range(0xC0, 0x180))
    if (plain := unicodedata.normalize("NFD", letter)[0]) != letter
} | {"Ø": "O", "ø": "o"}


def key_to_string(key: Column) -> Column:
    """Cast a join key of any type to a string and trim surrounding spaces."""
    return trim(key.cast("string"))


def numeric_key(key: Column) -> Column:
    """Normalize integer keys, e.g. ``+007`` to ``7``, leaving other strings unchanged."""
    digits = regexp_replace(key, r"\A[+-]?0*", "")
    return (
        when(~key.rlike(rf"\A{INTEGER_PATTERN}\z"), key)
        .when(digits == "", "0")
        .when(key.startswith("-"), concat(lit("-"), digits))
        .otherwise(digits)
    )


def loose_key(key: Column) -> Column:
    """Remove all spaces, tabs and non-breaking spaces from a key, then strip leading zeros."""
    return ltrim(translate(key, " \t\u00a0", ""), lit("0"))


def proper_case(name: Column) -> Column:
    """Trim and capitalize each space-separated word, e.g. ``O'BRIEN `` to ``O'brien``."""
    return initcap(trim(name))


def full_name(last: Column, first: Column, middle: Column) -> Column:
    """Format a name as ``Last, First M``.

    Null parts and their separators are omitted, so the result is never null.
    """
    return trim(concat_ws(" ", concat_ws(", ", last, first), middle))


def full_name_strict(last: Column, first: Column, middle: Column) -> Column:
    """Format a name as ``Last,First M``, returning null if any part is null."""
    return trim(concat(last, lit(","), first, lit(" "), middle))


def name_skeleton(name: Column) -> Column:
    """Uppercase a business name and remove all non-alphanumeric characters."""
    return regexp_replace(upper(name), r"[^\p{L}\p{Nd}]+", "")


def without_accents(text: Column) -> Column:
    """Replace accented Latin letters with their ASCII equivalents."""
    return translate(
        text, "".join(_ASCII_FOLDING_MAP), "".join(_ASCII_FOLDING_MAP.values())
    )


def trigrams(text: Column) -> Column:
    """Extract distinct trigrams (substrings of three code points) in a single pass."""
    return array_distinct(regexp_extract_all(text, lit(r"(?s)(?=(...))."), 1))
