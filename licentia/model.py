"""Columns and schemas of the license and owner exports and the datasets derived from them."""

from datetime import date

ACCOUNT = "account_number"
EXPORT_DATE = "export_date"

# License columns in export order, mapped to their data types after cleaning.
LICENSE_TYPES = {
    "license_id": "int",
    "account_number": "string",
    "site_number": "int",
    "legal_name": "string",
    "doing_business_as_name": "string",
    "address": "string",
    "ward": "int",
    "precinct": "int",
    "police_district": "int",
    "community_area": "int",
    "license_description": "string",
    "business_activity": "string",
    "license_number": "string",
    "application_type": "string",
    "application_created_date": "date",
    "application_requirements_complete": "date",
    "payment_date": "date",
    "license_term_start_date": "date",
    "license_term_expiration_date": "date",
    "license_approved_for_issuance": "date",
    "date_issued": "date",
    "license_status": "string",
    "license_status_change_date": "date",
    "ssa": "int",
    "latitude": "double",
    "longitude": "double",
}
LICENSE_COLUMNS = tuple(LICENSE_TYPES)
LICENSE_KEYS = ("account_number", "license_id")
LICENSE_SCHEMA = ", ".join(f"{name} {dtype}" for name, dtype in LICENSE_TYPES.items())

TERM_START = "license_term_start_date"
TERM_END = "license_term_expiration_date"

# Owner columns in export order. All are strings; cleaning appends full_name.
OWNER_COLUMNS = (
    "account_number",
    "legal_name",
    "owner_first_name",
    "owner_middle_initial",
    "owner_last_name",
    "legal_entity_owner",
    "title",
)
NAME_PARTS = ("owner_last_name", "owner_first_name", "owner_middle_initial")

# Merged dataset column order: the two shared columns, then license-only columns, then owner-only columns.
_MERGED_COLUMNS = dict.fromkeys(
    [*OWNER_COLUMNS[:2], *LICENSE_COLUMNS, *OWNER_COLUMNS, "full_name"]
)
MERGED_SCHEMA = ", ".join(
    f"{name} {LICENSE_TYPES.get(name, 'string')}" for name in _MERGED_COLUMNS
)

# Schemas of the input tables in a data directory. All columns sourced from an export are raw strings.
_RAW_LICENSE = ", ".join(f"{name} string" for name in LICENSE_COLUMNS)
_RAW_OWNER = ", ".join(f"{name} string" for name in OWNER_COLUMNS)
TABLE_SCHEMAS = {
    "license_export": _RAW_LICENSE,
    "owner_export": _RAW_OWNER,
    "license_snapshots": f"export_date date, {_RAW_LICENSE}",
    "owner_snapshots": f"export_date date, {_RAW_OWNER}",
    "license_updates": (
        f"update_id bigint, updated_at timestamp_ntz, published_at timestamp_ntz, is_deleted boolean, {_RAW_LICENSE}"
    ),
    "export_files": (
        "file_id bigint, dataset string, export_date date, file_name string, landed_at timestamp_ntz, content string"
    ),
    "api_pages": (
        "response_id bigint, pull_id bigint, endpoint string, page_offset bigint, fetched_at timestamp_ntz,"
        " http_status int, body string"
    ),
}

# The portal's names for the two exports, and the columns required to clean each.
OWNERS = "owners"
LICENSES = "licenses"
MANDATORY_COLUMNS = {OWNERS: (ACCOUNT, *NAME_PARTS), LICENSES: LICENSE_KEYS}

# The five datasets written by a refresh, in validation order.
OWNER_ARCHIVE = "original_business_owners"
LICENSE_ARCHIVE = "original_business_licenses"
CLEAN_OWNERS = "business_owners"
CLEAN_LICENSES = "business_licenses"
MERGED = "business_license_owners"
DATASETS = (OWNER_ARCHIVE, LICENSE_ARCHIVE, CLEAN_OWNERS, CLEAN_LICENSES, MERGED)

# Date of the full export, used as the default as-of date for reports.
REPORT_DAY = date(2026, 6, 30)
