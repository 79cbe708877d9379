"""Cleaning rules and join logic for the license and owner exports.

Headers may be raw (``Account Number``) or normalized. Unknown columns pass through and are included
in deduplication, so a multi-day table with an ``export_date`` column is deduplicated per date.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, upper

from licentia.functions.parsing import API_DATE_FORMAT, EXPORT_DATE_FORMAT
from licentia.functions.text import (
    full_name,
    full_name_strict,
    key_to_string,
    proper_case,
)
from licentia.model import (
    ACCOUNT,
    LICENSE_KEYS,
    LICENSE_TYPES,
    MANDATORY_COLUMNS,
    NAME_PARTS,
    OWNER_COLUMNS,
    OWNERS,
)
from licentia.operators.cleaning import (
    TableSpec,
    map_columns,
    normalize_column_names,
    require_columns,
    trim_strings,
)
from licentia.operators.joins import coalescing_merge


@dataclass(frozen=True)
class OwnerSpec:
    """Cleaning rules for owners. ``name_style`` builds ``full_name`` from last name, first name and initial."""

    name_style: Callable[[Column, Column, Column], Column]

    def tidied(self, raw_df: DataFrame) -> DataFrame:
        """Trim strings, title-case names and add ``full_name``. Rows with a missing key are kept.

        Known columns are cast back to strings if the reader inferred another type for them.
        """
        owners = trim_strings(
            require_columns(normalize_column_names(raw_df), MANDATORY_COLUMNS[OWNERS])
        )
        non_string_columns = (
            name
            for name, dtype in owners.dtypes
            if name in OWNER_COLUMNS and dtype != "string"
        )
        owners = map_columns(
            map_columns(owners, non_string_columns, key_to_string),
            NAME_PARTS,
            proper_case,
        )
        return owners.withColumn("full_name", self.name_style(*map(col, NAME_PARTS)))

    def cleaned(self, raw_df: DataFrame) -> DataFrame:
        """Normalize and deduplicate owner rows."""
        return self.tidied(raw_df).distinct()


OWNER_SPEC = OwnerSpec(full_name)
STRICT_NAME_OWNER_SPEC = OwnerSpec(full_name_strict)

LICENSE_SPEC = TableSpec(LICENSE_TYPES, LICENSE_KEYS)
API_LICENSE_SPEC = replace(
    LICENSE_SPEC, date_layouts=(EXPORT_DATE_FORMAT, API_DATE_FORMAT)
)


def join_owners(
    licenses: DataFrame, owners: DataFrame, extra_join_keys: Sequence[str] = ()
) -> DataFrame:
    """Left join licenses to owners on account number, returning one row per match or unmatched license.

    Rows must also match on ``extra_join_keys``, such as the export date.
    """
    return coalescing_merge(licenses, owners, [*extra_join_keys, ACCOUNT])


def merge_exports(
    raw_licenses: DataFrame, raw_owners: DataFrame, extra_join_keys: Sequence[str] = ()
) -> DataFrame:
    """Clean two raw exports and join them as in :func:`join_owners`, without writing intermediate tables."""
    licenses = LICENSE_SPEC.accepted(raw_licenses)
    owners = OWNER_SPEC.tidied(raw_owners)
    return coalescing_merge(
        licenses, owners, [*extra_join_keys, ACCOUNT], distinct=True
    )


def get_person_accounts(owners: DataFrame) -> DataFrame:
    """Return distinct pairs of ``full_name`` and account, excluding missing names and null accounts."""
    return (
        owners.filter(col(ACCOUNT).isNotNull() & (col("full_name") != ""))
        .select("full_name", ACCOUNT)
        .distinct()
    )


def has_status(status: str) -> Column:
    """Return a null-safe predicate that compares the uppercased license status with ``status``."""
    return upper("license_status").eqNullSafe(status)
