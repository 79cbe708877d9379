"""Streaming jobs for daily exports that arrive incrementally."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, size, when
from pyspark.sql.types import StructType

from licentia.functions.columns import all_not_null, row_fingerprint, evaluate_once
from licentia.model import (
    ACCOUNT,
    EXPORT_DATE,
    LICENSE_COLUMNS,
    LICENSE_KEYS,
    LICENSE_SCHEMA,
    LICENSES,
    MERGED_SCHEMA,
    OWNER_COLUMNS,
)
from licentia.operators.joins import skew_join, union_by_name
from licentia.operators.snapshots import export_dates
from licentia.plans.intake.files import DIALECTS, split_export
from licentia.plans.intake.headers import missing_required_columns
from licentia.plans.registry.cleaning import LICENSE_SPEC, OWNER_SPEC, join_owners
from licentia.sources.batch_tables import BatchLog, CompactedLog, KeyedTable
from licentia.sources.csv_documents import select_records
from licentia.sources.scratch import materialize
from licentia.streaming.job import StreamJob, commit_batch
from licentia.streaming.repeats import deduplicate_stream


class FileIngest(StreamJob):
    """Parses each incoming license file by its own header, then cleans and deduplicates rows per export date."""

    def __init__(self, files: DataFrame, root: str):
        rejection_reason = when(col("malformed"), "malformed_csv").when(
            size(missing_required_columns(col("dataset"), col("names"))) > 0,
            "missing_key_column",
        )
        # A rejected file is represented in the stream by a single row with the rejection reason.
        is_rejected = col("reason").isNotNull()
        validated_files = (
            split_export(files, LICENSES)
            .withColumn("reason", evaluate_once(rejection_reason))
            .withColumn("records", when(~is_rejected, col("records")))
        )
        file_columns = ["file_id", EXPORT_DATE, "reason"]
        records = select_records(
            validated_files,
            DIALECTS[LICENSES],
            LICENSE_COLUMNS,
            file_columns,
            outer=True,
        )
        rows = LICENSE_SPEC.typed(records).filter(
            is_rejected | all_not_null(LICENSE_KEYS)
        )
        rows = rows.withColumn("file_id", when(is_rejected, col("file_id")))
        super().__init__(
            deduplicate_stream(
                rows.withColumn("digest", row_fingerprint(rows)), "digest"
            ),
            root,
        )

        license_schema = StructType.fromDDL(f"export_date date, {LICENSE_SCHEMA}")
        rejection_schema = StructType.fromDDL(
            "file_id bigint, export_date date, reason string"
        )
        self._licenses = BatchLog(self.spark, self.path("licenses"), license_schema)
        self._refusals = BatchLog(
            self.spark, self.path("refused_files"), rejection_schema
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            commit_batch(
                self._licenses.append, batch_id, batch_df.filter(col("reason").isNull())
            )
            self._refusals.append(batch_id, batch_df.filter(col("reason").isNotNull()))
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        return self._licenses.read()

    def refused_files(self) -> DataFrame:
        """Return the rejected files, each with its ``reason``."""
        return self._refusals.read()


class DailyMerge(StreamJob):
    """Joins licenses to owners from the same export date, regardless of which stream is ahead.

    A stream-stream outer join would need a watermark, which drops late rows and delays the last
    day's output. Instead, each license is written immediately with the owners seen so far, and its
    rows are upserted when more owners arrive for its account. Each batch scans historical rows once,
    restricted to its own export dates, and filters them to its accounts.
    """

    def __init__(self, licenses: DataFrame, owners: DataFrame, root: str):
        self._license_columns = [EXPORT_DATE, *LICENSE_COLUMNS]
        self._owner_columns = [EXPORT_DATE, *OWNER_COLUMNS, "full_name"]
        combined = union_by_name(
            LICENSE_SPEC.accepted(licenses).select(
                *self._license_columns, lit(True).alias("is_license")
            ),
            OWNER_SPEC.tidied(owners).select(
                *self._owner_columns, lit(False).alias("is_license")
            ),
        )
        deduplicated = deduplicate_stream(
            combined.withColumn("digest", row_fingerprint(combined)), "digest"
        )
        super().__init__(deduplicated, root)
        self._arrivals = CompactedLog(
            self.spark, self.path("arrivals"), deduplicated.schema, EXPORT_DATE
        )
        schema = StructType.fromDDL(f"export_date date, {MERGED_SCHEMA}, digest binary")
        self._merged = KeyedTable(self.spark, self.path("merged"), schema, ["digest"])

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_batch(self._arrivals.append, batch_id, batch_df)
        new_rows = self._arrivals.read_batch(batch_id)
        join_keys = [EXPORT_DATE, ACCOUNT, "is_license"]
        # Every new row needs its account's owners, and a new owner also invalidates the account's merged licenses.
        lookup = new_rows.withColumn(
            "is_license", explode(array(lit(False), ~col("is_license")))
        ).select(join_keys)
        history = skew_join(
            self._arrivals.before(batch_id, export_dates(new_rows)),
            lookup.distinct(),
            join_keys,
            "semi",
        )
        affected_rows = union_by_name(
            new_rows, materialize(history, "earlier-arrivals")
        )
        licenses = affected_rows.filter("is_license").select(
            *self._license_columns, "digest"
        )
        owners = affected_rows.filter(~col("is_license")).select(self._owner_columns)
        self._merged.upsert(batch_id, join_owners(licenses, owners, [EXPORT_DATE]))

    def result(self) -> DataFrame:
        return self._merged.read().drop("digest")
