"""Incremental updates to the license dataset from the portal's change feed instead of full exports.

Each update is a full raw license row plus update_id, updated_at, published_at and is_deleted.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import StructType

from licentia.model import ACCOUNT, LICENSE_COLUMNS, LICENSE_SCHEMA
from licentia.operators.sequences import latest_record
from licentia.plans.registry.cleaning import LICENSE_SPEC
from licentia.sources.batch_tables import KeyedTable

# Order by event time, since updates can be delivered out of order.
UPDATE_ORDER = ("updated_at", "update_id")


def is_valid_update() -> Column:
    """Return true for typed updates with non-null keys. Deletes do not require an account number."""
    return col("license_id").isNotNull() & (
        col("is_deleted") | col(ACCOUNT).isNotNull()
    )


class LicenseTable:
    """A license table in which the latest update for each id replaces or deletes all rows with that id.

    Deletes are stored as soft-deleted rows, so a late-arriving older update can't restore the license.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{LICENSE_SCHEMA}, update_id bigint, updated_at timestamp_ntz, is_deleted boolean"
        self._table = KeyedTable(
            spark, path, StructType.fromDDL(schema), ["license_id"]
        )

    def start_from(self, licenses: DataFrame) -> None:
        """Overwrite the table with a cleaned export, which is treated as older than any update."""
        default_metadata = {
            "update_id": lit(None),
            "updated_at": lit(None),
            "is_deleted": lit(False),
        }
        self._table.replace(
            self._table.next_batch(), licenses.withColumns(default_metadata)
        )

    def apply(self, raw_updates: DataFrame) -> None:
        """Upsert a batch of updates in a single commit, ignoring any that are not newer than the stored version."""
        value_columns = [
            name for name in (*LICENSE_COLUMNS, "is_deleted") if name != "license_id"
        ]
        latest_updates = (
            LICENSE_SPEC.typed(raw_updates)
            .filter(is_valid_update())
            .groupBy("license_id")
            .agg(latest_record(UPDATE_ORDER, value_columns).alias("winner"))
            .select("license_id", "winner.*")
        )
        version = struct(*UPDATE_ORDER)
        stored_updates = self._table.unresolved().filter(col("update_id").isNotNull())
        applied_versions = stored_updates.groupBy("license_id").agg(
            F.max(version).alias("applied")
        )
        newer_updates = latest_updates.join(
            applied_versions, "license_id", "left"
        ).filter(coalesce(version > col("applied"), lit(True)))
        self._table.upsert(self._table.next_batch(), newer_updates)

    def read(self) -> DataFrame:
        """Return the current, non-deleted licenses. ``update_id`` is null for rows not updated since the export."""
        return (
            self._table.read()
            .filter(~col("is_deleted"))
            .select(*LICENSE_COLUMNS, "update_id")
        )
