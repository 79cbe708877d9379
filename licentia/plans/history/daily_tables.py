"""Tables that are loaded incrementally from the daily exports.

Only changed rows are written to a :class:`KeyedTable`. Each table logs a checksum per export, so loads
are idempotent: reloading the same exports only costs a scan. A late-arriving export, or a full
redelivery with different contents, is applied at its own date and the table is corrected from there on.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    greatest,
    lead,
    least,
    lit,
    transform,
    when,
)
from pyspark.sql.types import StructType

from licentia.errors import MissingDataset
from licentia.functions.columns import row_fingerprint
from licentia.model import (
    ACCOUNT,
    EXPORT_DATE,
    LICENSE_COLUMNS,
    LICENSE_SCHEMA,
    MERGED_SCHEMA,
    OWNER_COLUMNS,
)
from licentia.operators.joins import fan_out_join, union_by_name
from licentia.operators.snapshots import (
    date_array,
    export_checksums,
    filter_export_dates,
    running_counts,
    to_change_events,
    build_versions,
)
from licentia.plans.registry.cleaning import LICENSE_SPEC, OWNER_SPEC
from licentia.session import create_report_df
from licentia.sources.batch_tables import (
    BATCH_COLUMN,
    TOMBSTONE_COLUMN,
    BatchLog,
    KeyedTable,
)
from licentia.sources.filesystem import join_path
from licentia.sources.scratch import materialize_all

_INGESTION_LOG_SCHEMA = "in_batch bigint, export_date date, checksums array<bigint>"


class _IngestionLogEntry(NamedTuple):
    """The batch that ingested an export date, and the checksum of each export for that date."""

    batch: int
    checksums: list[int]


class _DailyTable:
    """A keyed table with a write-ahead log of ingested dates. An entry takes effect once its batch commits."""

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str]
    ):
        self._spark = spark
        self._table = KeyedTable(spark, path, StructType.fromDDL(schema), keys)
        self._log = BatchLog(
            spark, join_path(path, "dates"), StructType.fromDDL(_INGESTION_LOG_SCHEMA)
        )

    def _intakes(self) -> tuple[dict[date, _IngestionLogEntry], int]:
        """Return the log entry of each ingested date, in date order, and the next batch id not used in the log."""
        entries = sorted(self._log.read().collect()) if self._log.next_batch() else []
        committed = set(self._table.upserts())
        ingested = {}
        for batch_id, day, checksums in entries:
            if batch_id in committed:
                while ingested and next(reversed(ingested)) >= day:
                    ingested.popitem()
                ingested[day] = _IngestionLogEntry(batch_id, checksums)
        return ingested, entries[-1].in_batch + 1 if entries else 0

    def _announce(self, entries: Mapping[date, _IngestionLogEntry]) -> None:
        rows = (
            (batch_id, day, checksums) for day, (batch_id, checksums) in entries.items()
        )
        self._log.append(
            self._log.next_batch(),
            create_report_df(self._spark, rows, _INGESTION_LOG_SCHEMA).coalesce(1),
        )


class LicenseHistory(_DailyTable):
    """An SCD Type 2 table of license versions, each valid for a range of export dates."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{LICENSE_SCHEMA}, valid_from date, valid_to date, version binary"
        super().__init__(spark, path, schema, ["version", "valid_from"])

    def load(self, raw_licenses: DataFrame) -> list[date]:
        """Upsert all new or changed export dates in a single commit, and return those dates.

        Other exports are not required, even for a late arrival: they are reconstructed from the history.
        """
        ingested, batch_id = self._intakes()
        pending = _find_new_or_changed_dates(export_checksums(raw_licenses), ingested)
        if not pending:
            return []
        baseline_dates = [day for day in ingested if day < min(pending)][-1:]
        to_reprocess = {
            day: entry.checksums
            for day, entry in ingested.items()
            if day >= min(pending)
        }

        snapshots = LICENSE_SPEC.accepted(
            filter_export_dates(raw_licenses, pending)
        ).select(EXPORT_DATE, *LICENSE_COLUMNS)
        stored_versions = self._table.read().filter(
            _is_valid_after(lit(*baseline_dates)) if baseline_dates else lit(True)
        )
        if ingested:
            snapshots = union_by_name(
                snapshots,
                _versions_to_snapshots(
                    stored_versions,
                    baseline_dates,
                    [day for day in to_reprocess if day not in pending],
                ),
            )
        versions = build_versions(
            snapshots, sorted({*baseline_dates, *to_reprocess, *pending})
        )
        versions = versions.withColumns(
            {
                "version": row_fingerprint(versions, LICENSE_COLUMNS),
                TOMBSTONE_COLUMN: lit(False),
            }
        )
        if to_reprocess:
            versions = union_by_name(
                versions, stored_versions.withColumn(TOMBSTONE_COLUMN, lit(True))
            )
        elif baseline_dates:
            versions = versions.filter(_has_change_after(*baseline_dates))
        self._announce(
            {
                day: _IngestionLogEntry(batch_id, checksums)
                for day, checksums in (to_reprocess | pending).items()
            }
        )
        self._table.upsert(batch_id, versions)
        return list(pending)

    def read(self) -> DataFrame:
        """Return all versions. ``valid_to`` is exclusive, and null where ``is_current`` is true."""
        return (
            self._table.read()
            .drop("version")
            .withColumn("is_current", col("valid_to").isNull())
        )


class MergedTable(_DailyTable):
    """The merged dataset, maintained incrementally from license and owner changes, with its own change feed."""

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{MERGED_SCHEMA}, license_row binary, owner_row binary"
        super().__init__(spark, path, schema, ["license_row", "owner_row"])

    def apply(self, raw_licenses: DataFrame, raw_owners: DataFrame) -> list[date]:
        """Apply and return the dates present in both inputs, in order from the first new or changed date.

        The preceding applied date is the baseline for change detection, so the inputs must include its
        exports. They must also include later applied dates, which a late arrival rolls back and reapplies.
        """
        ingested, batch_id = self._intakes()
        input_checksums = export_checksums(raw_licenses, raw_owners)
        if not (pending := _find_new_or_changed_dates(input_checksums, ingested)):
            return []
        baseline_date = max(
            (day for day in ingested if day < min(pending)), default=None
        )
        dates = sorted(
            day
            for day in {*ingested, *pending}
            if baseline_date is None or day >= baseline_date
        )
        if missing_dates := [str(day) for day in dates if day not in input_checksums]:
            raise MissingDataset(
                f"the exports of {', '.join(missing_dates)} are needed to tell what has changed"
            )

        dates_to_apply = [day for day in dates if day != baseline_date]
        entries = {
            day: _IngestionLogEntry(upsert_id, input_checksums[day])
            for upsert_id, day in enumerate(dates_to_apply, batch_id + 1)
        }
        self._announce(entries)
        if rollback_batches := [
            upsert_id
            for upsert_id in self._table.upserts()
            if baseline_date is None or upsert_id > ingested[baseline_date].batch
        ]:
            changes = self._table.changes(rollback_batches)
            net_changes = _net_changes(
                changes, changes.drop(BATCH_COLUMN, TOMBSTONE_COLUMN).columns
            )
            self._table.upsert(
                batch_id, net_changes.withColumn(TOMBSTONE_COLUMN, col("delta") > 0)
            )
        events = to_change_events(
            _build_merged_versions(raw_licenses, raw_owners, dates, baseline_date)
        )
        metadata_columns = {
            BATCH_COLUMN: batch_id
            + array_position(date_array(dates_to_apply), col(EXPORT_DATE)),
            TOMBSTONE_COLUMN: col("delta") < 0,
        }
        self._table.upsert_each(
            [entry.batch for entry in entries.values()],
            events.withColumns(metadata_columns),
        )
        return dates_to_apply

    def read(self) -> DataFrame:
        """Return the merged dataset as of the latest applied date."""
        return self._table.read().drop("license_row", "owner_row")

    def deltas(self, columns: Sequence[str]) -> DataFrame:
        """Return the nonzero net changes in row count, grouped by export date and ``columns``."""
        ingested, _ = self._intakes()
        batch_ids = [entry.batch for entry in ingested.values()]
        index = array_position(
            lit(batch_ids).cast("array<bigint>"), col(BATCH_COLUMN)
        ).cast("int")
        export_date = element_at(date_array(list(ingested)), index).alias(EXPORT_DATE)
        return _net_changes(
            self._table.changes(batch_ids), [BATCH_COLUMN, *columns]
        ).select(export_date, *columns, "delta")


def _find_new_or_changed_dates(
    input_checksums: Mapping[date, list[int]],
    ingested: Mapping[date, _IngestionLogEntry],
) -> dict[date, list[int]]:
    return {
        day: checksums
        for day, checksums in input_checksums.items()
        if day not in ingested or ingested[day].checksums != checksums
    }


def _net_changes(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    delta = F.sum(when(col(TOMBSTONE_COLUMN), -1).otherwise(1)).alias("delta")
    return changes.groupBy(*columns).agg(delta).filter(col("delta") != 0)


def _is_valid_after(day: Column) -> Column:
    return col("valid_to").isNull() | (col("valid_to") > day)


def _versions_to_snapshots(
    versions: DataFrame, baseline_dates: Sequence[date], snapshot_dates: Sequence[date]
) -> DataFrame:
    """Expand versions into rows for ``snapshot_dates``. Baseline rows are dated with their original ``valid_from``."""

    def filter_valid_dates(dates: Sequence[date]) -> Column:
        return F.filter(
            date_array(dates),
            lambda day: (col("valid_from") <= day) & _is_valid_after(day),
        )

    dates = concat(
        transform(filter_valid_dates(baseline_dates), lambda _: col("valid_from")),
        filter_valid_dates(snapshot_dates),
    )
    return versions.select(explode(dates).alias(EXPORT_DATE), *LICENSE_COLUMNS)


def _has_change_after(baseline_date: date) -> Column:
    """Return true for versions that start or end after ``baseline_date``, the first date they were built from."""
    return (col("valid_from") > baseline_date) | col("valid_to").isNotNull()


def _build_merged_versions(
    raw_licenses: DataFrame,
    raw_owners: DataFrame,
    dates: list[date],
    baseline_date: date | None,
) -> DataFrame:
    """Build the merged rows, each valid for the interval in which its license and owner versions overlap.

    Versions are joined once, regardless of how many days they span. If the first date has already been
    applied (``baseline_date``), the join skips pairs in which neither side changes.
    """

    def build_keyed_versions(
        df: DataFrame, columns: Sequence[str], key_column: str
    ) -> DataFrame:
        versions = build_versions(
            filter_export_dates(df, dates).select(EXPORT_DATE, *columns), dates
        )
        return versions.withColumn(key_column, row_fingerprint(versions, columns))

    licenses, owners = materialize_all(
        licenses=build_keyed_versions(
            LICENSE_SPEC.accepted(raw_licenses), LICENSE_COLUMNS, "license_row"
        ),
        owners=build_keyed_versions(
            OWNER_SPEC.tidied(raw_owners), [*OWNER_COLUMNS, "full_name"], "owner_row"
        ),
    )
    owners = union_by_name(owners, _find_ownerless_periods(licenses, owners, dates[0]))
    if baseline_date is None:
        return _join_overlapping_versions(licenses, owners)
    has_changed = _has_change_after(baseline_date)
    return union_by_name(
        _join_overlapping_versions(licenses.filter(has_changed), owners),
        _join_overlapping_versions(
            licenses.filter(~has_changed), owners.filter(has_changed)
        ),
    )


def _find_ownerless_periods(
    licenses: DataFrame, owners: DataFrame, start_date: date
) -> DataFrame:
    """Return the intervals in which an account has no owner, so that its licenses join to a null owner row."""
    initial_events = licenses.select(
        ACCOUNT, lit(start_date).alias(EXPORT_DATE), lit(0).alias("delta")
    )
    owner_counts = running_counts(
        union_by_name(initial_events, to_change_events(owners)), [ACCOUNT]
    )
    return (
        owner_counts.withColumn(
            "valid_to",
            lead(EXPORT_DATE).over(Window.partitionBy(ACCOUNT).orderBy(EXPORT_DATE)),
        )
        .filter(col("rows_after") == 0)
        .select(ACCOUNT, col(EXPORT_DATE).alias("valid_from"), "valid_to")
    )


def _join_overlapping_versions(licenses: DataFrame, owners: DataFrame) -> DataFrame:
    merge_functions = {
        "legal_name": coalesce,
        "valid_from": greatest,
        "valid_to": least,
    }
    owner_aliases = {name: f"owner_{name}" for name in merge_functions}
    return (
        fan_out_join(licenses, owners.withColumnsRenamed(owner_aliases), [ACCOUNT])
        .withColumns(
            {
                name: merge(name, owner_aliases[name])
                for name, merge in merge_functions.items()
            }
        )
        .filter(col("valid_to").isNull() | (col("valid_from") < col("valid_to")))
        .drop(*owner_aliases.values())
    )
