"""Streaming jobs for the license change feed, whose updates arrive out of order and may be redelivered."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lit,
    make_dt_interval,
    pmod,
    struct,
    trim,
    upper,
    when,
)
from pyspark.sql.types import StructType

from licentia.functions.dates import hour_start
from licentia.functions.parsing import parse_date
from licentia.model import ACCOUNT, LICENSE_COLUMNS, TERM_END
from licentia.operators.joins import skew_join, union_by_name
from licentia.operators.sequences import latest_record, with_previous
from licentia.plans.history.updates import UPDATE_ORDER, is_valid_update
from licentia.plans.quality.values import rejection_reason
from licentia.plans.registry.cleaning import LICENSE_SPEC, join_owners
from licentia.sources.batch_tables import (
    TOMBSTONE_COLUMN,
    BatchLog,
    CompactedLog,
    KeyedTable,
)
from licentia.sources.scratch import materialize
from licentia.streaming.job import StreamJob, commit_batch
from licentia.streaming.repeats import deduplicate_stream

# Part of the storage layout, so it must not change once a job has run.
_STATUS_BUCKETS = 256


class CleanUpdates(StreamJob):
    """Deduplicates and cleans updates, and quarantines those with missing keys in their raw form."""

    def __init__(self, updates: DataFrame, root: str):
        validated = deduplicate_stream(updates, "update_id").withColumn(
            "reason", _update_rejection_reason()
        )
        super().__init__(validated, root)
        self._accepted = BatchLog(
            self.spark, self.path("accepted"), self._cleaned(validated).schema
        )
        self._rejected = BatchLog(self.spark, self.path("quarantine"), validated.schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            commit_batch(self._accepted.append, batch_id, self._cleaned(batch_df))
            self._rejected.append(batch_id, batch_df.filter(col("reason").isNotNull()))
        finally:
            batch_df.unpersist()

    def result(self) -> DataFrame:
        return self._accepted.read()

    def quarantine(self) -> DataFrame:
        """Return the raw rejected updates, each with its ``reason``."""
        return self._rejected.read()

    @staticmethod
    def _cleaned(validated: DataFrame) -> DataFrame:
        accepted = validated.filter(col("reason").isNull())
        return LICENSE_SPEC.typed(
            accepted.select("update_id", "updated_at", "is_deleted", *LICENSE_COLUMNS)
        )


class OwnerEnrichment(StreamJob):
    """Joins each update, excluding deletions, to a static, cleaned owner table.

    Each batch is written before the join, so the join runs as a batch job with adaptive execution. That
    can split a skewed account across tasks, which a stateful stream can't do. The owner table is
    scanned once per batch, and only rows for the batch's accounts are counted and joined.
    """

    def __init__(self, updates: DataFrame, owners: DataFrame, root: str):
        changes = LICENSE_SPEC.accepted(updates.filter(~col("is_deleted")))
        changes = changes.select(
            "update_id", "license_id", ACCOUNT, "legal_name", "license_status"
        )
        super().__init__(deduplicate_stream(changes, "update_id"), root)
        self._owners = owners.select(
            ACCOUNT, "legal_name", "legal_entity_owner", "title", "full_name"
        )
        enriched_schema = StructType(
            [*changes.schema, *self._owners.drop(*changes.columns).schema]
        )
        self._changes = BatchLog(self.spark, self.path("changes"), changes.schema)
        self._enriched = BatchLog(self.spark, self.path("enriched"), enriched_schema)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_batch(self._changes.append, batch_id, batch_df)
        changes = self._changes.read([batch_id])
        owners = materialize(
            skew_join(
                self._owners, changes.select(ACCOUNT).distinct(), [ACCOUNT], "semi"
            ),
            "owners",
        )
        self._enriched.append(batch_id, join_owners(changes, owners))

    def result(self) -> DataFrame:
        return self._enriched.read()


class _RunningAggregate(StreamJob):
    """Maintains a streaming aggregate in a table. Each batch upserts only the groups that changed."""

    output_mode = "update"

    def __init__(self, aggregates: DataFrame, key: str, root: str):
        super().__init__(aggregates, root)
        self._table = KeyedTable(
            self.spark, self.path("table"), aggregates.schema, [key]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_batch(self._table.upsert, batch_id, batch_df)

    def result(self) -> DataFrame:
        return self._table.read()


class LicenseState(_RunningAggregate):
    """Tracks the latest update and the update count per changed license. Deleted licenses are kept and flagged."""

    def __init__(self, updates: DataFrame, root: str):
        state_columns = ["is_deleted", ACCOUNT, "license_status", TERM_END]
        valid = (
            LICENSE_SPEC.typed(updates)
            .filter(is_valid_update())
            .select("license_id", *UPDATE_ORDER, *state_columns)
        )
        states = (
            deduplicate_stream(valid, "update_id")
            .groupBy("license_id")
            .agg(
                latest_record(UPDATE_ORDER, state_columns).alias("newest"),
                count("*").alias("updates"),
            )
            .select(
                "license_id",
                *(
                    f"newest.{name}"
                    for name in ("update_id", "updated_at", *state_columns)
                ),
                "updates",
            )
        )
        super().__init__(states, "license_id", root)


class QualityWindows(_RunningAggregate):
    """Counts deliveries, updates, deletions, missing keys, invalid dates and late updates per ``updated_at`` hour."""

    def __init__(self, updates: DataFrame, root: str):
        date_issued = trim("date_issued")
        flags = {
            "updates": lit(True),
            "deletions": col("is_deleted"),
            "bad_keys": _update_rejection_reason().isNotNull(),
            "bad_dates": (date_issued != "") & parse_date(date_issued).isNull(),
            "late": col("published_at")
            > col("updated_at") + make_dt_interval(hours=lit(1)),
        }
        hourly = updates.withColumn("window_start", hour_start(col("updated_at")))
        deliveries = hourly.select("window_start", lit(True).alias("deliveries"))
        deduplicated = deduplicate_stream(
            hourly.withColumns(flags).select("update_id", "window_start", *flags),
            "update_id",
        )
        metrics = (
            union_by_name(deliveries, deduplicated)
            .groupBy("window_start")
            .agg(*(count_if(name).alias(name) for name in ("deliveries", *flags)))
        )
        super().__init__(
            metrics.withColumn("passed", col("bad_keys") == 0), "window_start", root
        )


class StatusChanges(StreamJob):
    """Tracks each license's status transitions in event-time order.

    A late update can create, change or remove later transitions, so each batch recomputes a license's
    transitions from its earliest new update onward, using a persisted status log. History is not
    held in streaming state, so it may be of any length. The log is bucketed by license ID, and each
    batch reads only the affected buckets.
    """

    def __init__(self, updates: DataFrame, root: str):
        status = when(col("is_deleted"), "DELETED").otherwise(upper("license_status"))
        statuses = (
            LICENSE_SPEC.typed(updates)
            .select("update_id", "license_id", "updated_at", status.alias("status"))
            .filter(col("license_id").isNotNull() & (col("status") != ""))
            .withColumn("bucket", pmod(F.hash("license_id"), lit(_STATUS_BUCKETS)))
        )
        super().__init__(deduplicate_stream(statuses, "update_id"), root)
        self._statuses = CompactedLog(
            self.spark, self.path("statuses"), statuses.schema, "bucket"
        )
        schema = StructType.fromDDL(
            "update_id bigint, license_id int, updated_at timestamp_ntz, previous_update_id bigint,"
            " old_status string, new_status string"
        )
        self._transitions = KeyedTable(
            self.spark, self.path("transitions"), schema, ["update_id"]
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_batch(self._statuses.append, batch_id, batch_df)
        new_statuses = self._statuses.read_batch(batch_id)
        history = self._statuses.before(
            batch_id,
            [
                bucket
                for (bucket,) in new_statuses.select("bucket").distinct().collect()
            ],
        )
        transitions = _with_previous_status(
            _get_affected_statuses(union_by_name(history, new_statuses), new_statuses)
        )
        self._transitions.upsert(
            batch_id,
            transitions.withColumn(
                TOMBSTONE_COLUMN, col("old_status") == col("new_status")
            ),
        )

    def result(self) -> DataFrame:
        return self._transitions.read()


def _get_affected_statuses(
    all_statuses: DataFrame, new_statuses: DataFrame
) -> DataFrame:
    """Return each license's statuses from its earliest new status onward, plus the one immediately before."""
    sort_key = struct(*UPDATE_ORDER)
    affected_licenses = new_statuses.groupBy("license_id").agg(
        F.min(sort_key).alias("since")
    )
    return (
        skew_join(all_statuses, affected_licenses, ["license_id"])
        .groupBy("license_id", when(sort_key >= col("since"), col("update_id")))
        .agg(latest_record(UPDATE_ORDER, ["status"]).alias("last"))
        .select("license_id", "last.*")
    )


def _with_previous_status(statuses: DataFrame) -> DataFrame:
    """Pair each update's ``new_status`` with the preceding ``old_status``, dropping each license's first update."""
    ordered = with_previous(statuses, ["license_id"], UPDATE_ORDER, ["status"])
    return ordered.filter(col("previous").isNotNull()).select(
        "update_id",
        "license_id",
        "updated_at",
        col("previous.update_id").alias("previous_update_id"),
        col("previous.status").alias("old_status"),
        col("status").alias("new_status"),
    )


def _update_rejection_reason() -> Column:
    return rejection_reason(needs_account=~col("is_deleted"))
