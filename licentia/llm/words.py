"""Text tokenization: whitespace-delimited words, and normalized terms that ignore case and punctuation."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, regexp_count, regexp_extract_all

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Kana and ideographs are written without spaces, so each is a term. Other terms are runs of letters and digits.
_CJK_RANGES = r"ぁ-ヺ㐀-鿿"
_TERM_PATTERN = re.compile(rf"[^\W_{_CJK_RANGES}]+|[{_CJK_RANGES}]")


def text_or_empty(col_name: str = "text") -> Column:
    """Return a string column with nulls replaced by the empty string."""
    return coalesce(col(col_name), lit(""))


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace into an array of words."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def count_matches(text: Column, pattern: str) -> Column:
    """Return the number of regex matches in the text, as a long."""
    return regexp_count(text, lit(pattern)).cast("long")


def normalize_terms(text: str) -> str:
    """Return the text's terms, case-folded and joined by single spaces."""
    return " ".join(_TERM_PATTERN.findall(text)).casefold()


def term_spans(text: str) -> list[tuple[int, int]]:
    """Return each term's ``(start, end)`` offsets in code points, zero-based and end-exclusive."""
    return [term.span() for term in _TERM_PATTERN.finditer(text)]
