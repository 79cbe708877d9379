"""Parse CSV text stored in a column into records and fields.

Spark's CSV reader expects all files to share one header. Archived downloads each have their own and
must be validated independently, so they are parsed with column expressions. Every regex quantifier is
possessive, so matching takes linear time and constant stack space regardless of field length.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    concat,
    lit,
    ltrim,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
)


@dataclass(frozen=True)
class Dialect:
    """CSV quoting and line-ending rules as regexes. A field is quoted only if its first character is a quote."""

    inside_quotes: str
    escaped_quote: str
    line_end: str
    blank_line: str

    def records(self, text: Column) -> Column:
        """Split ``text`` into raw records, header first. Blank lines between records are skipped."""
        return regexp_extract_all(text, lit(rf"\G{self._skipped}{self._record}"), 1)

    def has_data(self, text: Column) -> Column:
        """Check whether a record follows the header, scanning no further than that record's first character."""
        return text.rlike(rf"\A{self._skipped}{self._record}{self._skipped}")

    def is_ragged(self, records: Column) -> Column:
        """Check whether the records have inconsistent field counts."""
        return size(array_distinct(transform(records, self.width))) > 1

    def values(self, record: Column) -> Column:
        """Split a record into unquoted, unescaped field values."""
        fields = regexp_extract_all(
            concat(lit(","), record), lit(f",((?:{self._quoted})?+[^,]*+)"), 1
        )
        return when(record.contains('"'), transform(fields, self._unquote)).otherwise(
            split(record, ",")
        )

    def width(self, record: Column) -> Column:
        """Count the fields in a record without splitting it."""
        stripped = when(
            record.contains('"'), regexp_replace(record, f"(?<![^,]){self._quoted}", "")
        ).otherwise(record)
        return octet_length(stripped) - octet_length(replace(stripped, lit(","))) + 1

    @property
    def _quoted(self) -> str:
        return f'"{self.inside_quotes}"?+'

    @property
    def _skipped(self) -> str:
        return rf"(?:{self.blank_line}(?:{self.line_end}))*+(?!{self.blank_line}\z)"

    @property
    def _record(self) -> str:
        rest = rf'(?:[^"\r\n]++|(?<=,){self._quoted}|(?!{self.line_end})["\r])*+'
        return rf"((?:{self._quoted})?+{rest})(?:{self.line_end}|\z)"

    def _unquote(self, field: Column) -> Column:
        content, suffix = (
            regexp_extract(field, f'(?s)"({self.inside_quotes})"?+(.*+)', group)
            for group in (1, 2)
        )
        unquoted = concat(regexp_replace(content, self.escaped_quote, '"'), suffix)
        return when(field.startswith('"'), unquoted).otherwise(field)


# Quoted fields may span lines and contain doubled quotes; an unterminated field extends to the end of the input.
MULTILINE = Dialect(
    inside_quotes=r'(?:[^"]++|"")*+',
    escaped_quote='""',
    line_end=r"\r?\n",
    blank_line="",
)

# Every line is a record, even if it ends inside quotes; a backslash or a second quote escapes a quote.
LINE_BY_LINE = Dialect(
    inside_quotes=r'(?:[^"\\\r\n]++|\\"?+|"")*+',
    escaped_quote=r'[\\"]"',
    line_end=r"\r\n?+|\n",
    blank_line=" *+",
)


def first_line(text: Column) -> Column:
    """Return the first non-empty line, or '' if there is none."""
    return substring_index(substring_index(ltrim(text, lit("\r\n")), "\n", 1), "\r", 1)


def header_fields(text: Column) -> Column:
    """Return the untrimmed fields of the first non-empty line, or an empty array if there is no such line."""
    line = first_line(text)
    return when(line != "", MULTILINE.values(line)).otherwise(
        array().cast("array<string>")
    )
