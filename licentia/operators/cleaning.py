"""Table-wide cleaning steps. Columns that a step doesn't know pass through in their place."""

from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, trim, xxhash64

from licentia.errors import CollidingColumns, MissingColumns
from licentia.functions.columns import all_not_null, column, normalize_name
from licentia.functions.parsing import EXPORT_DATE_FORMAT, parse_as


def map_columns(
    rows: DataFrame, names: Iterable[str], function: Callable[[Column], Column]
) -> DataFrame:
    """Apply ``function`` in place to those of the named columns that the table has."""
    present = set(rows.columns)
    return rows.withColumns(
        {name: function(column(name)) for name in names if name in present}
    )


def trim_strings(rows: DataFrame) -> DataFrame:
    """Remove surrounding spaces from every text column. Tabs, line breaks and no-break spaces stay."""
    return map_columns(
        rows, (name for name, kind in rows.dtypes if kind == "string"), trim
    )


def normalize_column_names(rows: DataFrame) -> DataFrame:
    """Rename ``License ID`` to ``license_id`` and so on, refusing headers that end up alike."""
    names = [normalize_name(header) for header in rows.columns]
    repeated = sorted(name for name, uses in Counter(names).items() if uses > 1)
    if repeated:
        raise CollidingColumns(f"several headers normalize to each of {repeated}")
    return rows if names == rows.columns else rows.toDF(*names)


def parse_columns(
    rows: DataFrame,
    types: Mapping[str, str],
    date_layouts: Sequence[str] = (EXPORT_DATE_FORMAT,),
) -> DataFrame:
    """Give text columns their ``types``. Bad values become null and absent columns are skipped."""
    wanted = [
        name
        for name, kind in rows.dtypes
        if kind == "string" and types.get(name, kind) != kind
    ]
    return rows.withColumns(
        {name: parse_as(column(name), types[name], date_layouts) for name in wanted}
    )


def require_columns(rows: DataFrame, names: Iterable[str]) -> DataFrame:
    """Return ``rows``, or raise :class:`MissingColumns` with all the names that it lacks."""
    present = set(rows.columns)
    missing = [name for name in names if name not in present]
    if missing:
        raise MissingColumns(f"the table lacks the columns {missing}")
    return rows


def drop_null_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the rows in which no key is null. A blank key is not null."""
    return require_columns(rows, keys).filter(all_not_null(keys))


def hash_other_columns(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """The ``keep`` columns, and two 64-bit hashes in place of all the others.

    Condensed rows are equal where the whole rows are. So a report that needs a few columns of the
    distinct rows can remove repeats without sending the remaining columns over the network.
    """
    others = [column(name) for name in rows.columns if name not in keep]
    # The hash skips nulls, so it has to be told where they are.
    content = [*others, *(other.isNull() for other in others)]
    hashes = (xxhash64(lit(seed), *content).alias(f"__rest_{seed}") for seed in (1, 2))
    return rows.select(*map(column, keep), *hashes)


def select_from_distinct_rows(rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """What ``rows.distinct().select(keep)`` gives, with the shuffle of :func:`condensed` rows."""
    return hash_other_columns(rows, keep).distinct().select(*map(column, keep))


@dataclass(frozen=True)
class TableSpec:
    """How a table of raw text is cleaned, in three stages that each include the one before."""

    types: Mapping[str, str]
    keys: Sequence[str] = ()
    date_layouts: Sequence[str] = (EXPORT_DATE_FORMAT,)

    def typed(self, raw: DataFrame) -> DataFrame:
        """Every row, with normalized column names and trimmed, typed values."""
        return parse_columns(
            trim_strings(normalize_column_names(raw)), self.types, self.date_layouts
        )

    def accepted(self, raw: DataFrame) -> DataFrame:
        """The typed rows that have all their keys.

        Work that repeats can't influence should start here: it then scans and parses only the
        columns it uses, and saves a shuffle of whole rows.
        """
        return drop_null_keys(self.typed(raw), self.keys)

    def cleaned(self, raw: DataFrame) -> DataFrame:
        """The distinct accepted rows. Copies collapse within each task before they are shuffled."""
        return self.accepted(raw).distinct()
