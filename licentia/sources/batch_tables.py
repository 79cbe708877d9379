"""Single-writer Parquet tables updated in numbered batches.

Each write attempt goes to a new directory and is committed with an empty marker file.
Readers only see committed directories, so an interrupted write leaves the table unchanged. A committed
batch ID is never rewritten, so replaying a batch is idempotent. Files are never overwritten.
"""

import sys
from collections.abc import Collection, Iterator, Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from licentia.operators.joins import skew_join, union_by_name
from licentia.sources.filesystem import Location, join_path

BATCH_COLUMN = "batch"
TOMBSTONE_COLUMN = "removed"

_WRITE_ID_COLUMN = "write_id"
_COMPACTION_THRESHOLD = 0.25
# Commit markers are nested in directories of 10,000 and then 100 batches, so a lookup avoids a full listing.
_MARKER_GROUP_SIZES = (10_000, 100)


class BatchLog:
    """An append-only table. If ``partition_by`` is set, each batch is partitioned by that column."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
    ):
        self._spark = spark
        self._path = path
        self._partition_by = partition_by
        self._schema = schema.toNullable()
        self._numbered_schema = StructType(
            [*self._schema, StructField(BATCH_COLUMN, LongType())]
        )

    def __contains__(self, batch_id: int) -> bool:
        return any(self._commits(batch_id, batch_id))

    def batches(self, after: int | None = None) -> list[int]:
        """Return committed batch IDs in ascending order, optionally only those greater than ``after``."""
        return sorted(
            batch_id for batch_id, _ in self._commits(0 if after is None else after + 1)
        )

    def last_batch(self) -> int | None:
        """Return the highest committed batch ID, or None if there are no commits."""
        return next((batch_id for batch_id, _ in self._commits()), None)

    def next_batch(self) -> int:
        """Return the batch ID after :meth:`last_batch`, or 0 if there are no commits."""
        return next((batch_id + 1 for batch_id, _ in self._commits()), 0)

    def append(self, batch_id: int, df: DataFrame) -> bool:
        """Commit ``df`` as ``batch_id``. Return False without evaluating it if the batch is already committed."""
        if batch_id in self:
            return False
        write_id = uuid4().hex
        df.to(self._schema).write.parquet(
            self._folder(batch_id, write_id), partitionBy=self._partition_by
        )
        self._commit(batch_id, write_id)
        return True

    def append_each(self, batch_ids: Sequence[int], df: DataFrame) -> None:
        """:meth:`append` several batches in order using one write job. ``df`` must have a ``batch`` column."""
        new_ids = sorted(
            batch_id for batch_id in set(batch_ids) if batch_id not in self
        )
        write_id = uuid4().hex
        pending = df.filter(col(BATCH_COLUMN).isin(new_ids)).to(self._numbered_schema)
        partition_columns = (
            [BATCH_COLUMN, self._partition_by] if self._partition_by else [BATCH_COLUMN]
        )
        pending.write.parquet(
            join_path(self._path, f"{_WRITE_ID_COLUMN}={write_id}"),
            partitionBy=partition_columns,
        )
        for batch_id in new_ids:
            Location(self._spark, self._folder(batch_id, write_id)).make_folder()
            self._commit(batch_id, write_id)

    def read(
        self,
        batch_ids: Sequence[int] | None = None,
        partition_values: Collection | None = None,
    ) -> DataFrame:
        """Read the given committed batches and partitions. Both default to all."""
        return self.read_numbered(batch_ids, partition_values).drop(BATCH_COLUMN)

    def read_numbered(
        self,
        batch_ids: Sequence[int] | None = None,
        partition_values: Collection | None = None,
    ) -> DataFrame:
        """Read like :meth:`read`, but include each row's batch ID in a ``batch`` column."""
        paths = self._folders(batch_ids)
        if self._partition_by and partition_values is not None:
            partition_dirs = {
                f"{self._partition_by}={value}" for value in partition_values
            }
            listings = ((path, Location(self._spark, path).names()) for path in paths)
            paths = [
                join_path(path, name)
                for path, names in listings
                for name in names
                if name in partition_dirs
            ]
        reader = self._spark.read.schema(
            StructType(
                [*self._numbered_schema, StructField(_WRITE_ID_COLUMN, StringType())]
            )
        )
        df = (
            reader.option("basePath", self._path).parquet(*paths)
            if paths
            else reader.parquet().limit(0)
        )
        return df.to(self._numbered_schema)

    def size(self, batch_ids: Sequence[int]) -> int:
        """Return the total stored size of the given committed batches in bytes."""
        return sum(
            Location(self._spark, path).size() for path in self._folders(batch_ids)
        )

    def _commit(self, batch_id: int, write_id: str) -> None:
        groups = (str(batch_id // group_size) for group_size in _MARKER_GROUP_SIZES)
        Location(
            self._spark, self._path, "_commits", *groups, f"{batch_id}-{write_id}"
        ).touch()

    def _commits(
        self, min_id: int = 0, max_id: int = sys.maxsize, *groups: str
    ) -> Iterator[tuple[int, str]]:
        """Yield ``(batch_id, write_id)`` for each commit from ``max_id`` down to ``min_id``, inclusive."""
        names = Location(self._spark, self._path, "_commits", *groups).names()
        if len(groups) == len(_MARKER_GROUP_SIZES):
            markers = (
                (int(batch_id), write_id)
                for batch_id, write_id in (name.split("-") for name in names)
            )
            yield from (
                marker
                for marker in sorted(markers, reverse=True)
                if min_id <= marker[0] <= max_id
            )
            return
        group_size = _MARKER_GROUP_SIZES[len(groups)]
        for group in sorted(names, key=int, reverse=True):
            if min_id // group_size <= int(group) <= max_id // group_size:
                yield from self._commits(min_id, max_id, *groups, group)

    def _folders(self, batch_ids: Sequence[int] | None) -> list[str]:
        if batch_ids is None:
            return [self._folder(*marker) for marker in self._commits()]
        commits = (
            dict(self._commits(min(batch_ids), max(batch_ids))) if batch_ids else {}
        )
        return [self._folder(batch_id, commits[batch_id]) for batch_id in batch_ids]

    def _folder(self, batch_id: int, write_id: str) -> str:
        return join_path(
            self._path, f"{_WRITE_ID_COLUMN}={write_id}", f"{BATCH_COLUMN}={batch_id}"
        )


class CompactedLog:
    """An append-only table for looking up earlier batches' rows by ``part``, a date or numeric partition column.

    Batch IDs must be contiguous from 0. Compaction is tiered: every ``fan_in`` batches are merged into one
    partitioned run, every ``fan_in`` runs into a run at the next level, and so on. A lookup therefore reads
    the requested partitions of fewer than ``fan_in`` runs per level, and a row is rewritten once per level.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        part: str,
        fan_in: int = 4,
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._part = part
        self._fan_in = fan_in

    def append(self, batch_id: int, df: DataFrame) -> bool:
        """Commit ``df`` as ``batch_id``. Return False without evaluating it if the batch is already committed."""
        return self._level(0).append(batch_id, df)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read one committed batch."""
        return self._level(0).read([batch_id])

    def before(self, batch_id: int, partition_values: Collection) -> DataFrame:
        """Read the given partitions from all batches before ``batch_id``."""
        level_dfs, level, run_count = [], 0, batch_id
        while run_count or not level_dfs:
            level_dfs.append(
                self._runs(
                    level,
                    range(run_count - run_count % self._fan_in, run_count),
                    partition_values,
                )
            )
            level = level + 1
            run_count = run_count // self._fan_in
        return union_by_name(*level_dfs).filter(
            col(self._part).isin(list(partition_values))
        )

    def _runs(
        self, level: int, run_ids: range, partition_values: Collection | None = None
    ) -> DataFrame:
        """Read the given runs at ``level``, first building any missing ones by compacting the level below."""
        level_log = self._level(level)
        for run_id in run_ids:
            if level and run_id not in level_log:
                df = self._runs(
                    level - 1, range(run_id * self._fan_in, (run_id + 1) * self._fan_in)
                )
                level_log.append(run_id, df.hint("rebalance", self._part))
        return level_log.read(run_ids, partition_values)

    def _level(self, level: int) -> BatchLog:
        path = join_path(self._path, f"level-{level}")
        return BatchLog(
            self._spark, path, self._schema, partition_by=self._part if level else None
        )


class KeyedTable:
    """A merge-on-read table in which each batch replaces all rows for the keys it contains.

    Write cost scales with batch size rather than table size: changes are stored separately and merged with
    a full snapshot on read. Every ``compact_after`` batches, a new snapshot is written if the changes have
    reached a quarter of the previous snapshot's size, so small updates don't force a rewrite of a large table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        compact_after: int = 16,
    ):
        self._keys = list(keys)
        self._compact_after = compact_after
        self._snapshots = BatchLog(spark, join_path(path, "snapshots"), schema)
        change_schema = StructType(
            [*schema, StructField(TOMBSTONE_COLUMN, BooleanType())]
        )
        self._changes = BatchLog(spark, join_path(path, "changes"), change_schema)
        self._backlog: tuple[int, int] | None = None

    def next_batch(self) -> int:
        """Return the lowest ID that a new batch can use."""
        return max(self._snapshots.next_batch(), self._changes.next_batch())

    def upserts(self) -> list[int]:
        """Return the batch IDs of all committed upserts in ascending order."""
        return self._changes.batches()

    def replace(self, batch_id: int, df: DataFrame) -> bool:
        """Replace the table contents with ``df``. Return False if the table is already at or past ``batch_id``."""
        self._backlog = None
        return batch_id >= self.next_batch() and self._snapshots.append(batch_id, df)

    def upsert(self, batch_id: int, df: DataFrame) -> bool:
        """Replace all rows for each key in ``df``. Return False if the table is already at or past ``batch_id``.

        A row whose optional ``removed`` column is true is a tombstone: it only deletes its key's existing rows.
        """
        if batch_id < self.next_batch():
            return False
        self._changes.append(
            batch_id,
            (
                df
                if TOMBSTONE_COLUMN in df.columns
                else df.withColumn(TOMBSTONE_COLUMN, lit(False))
            ),
        )
        self._compact_if_due([batch_id])
        return True

    def upsert_each(self, batch_ids: Sequence[int], df: DataFrame) -> None:
        """:meth:`upsert` several batches in order. ``df`` must have ``batch`` and ``removed`` columns."""
        next_id = self.next_batch()
        new_ids = [batch_id for batch_id in batch_ids if batch_id >= next_id]
        self._changes.append_each(new_ids, df)
        self._compact_if_due(new_ids)

    def read(self) -> DataFrame:
        """Read the table as of its latest committed batch."""
        snapshot_ids, change_ids = self._layers()
        if not change_ids:
            return self._snapshots.read(snapshot_ids)
        changes = self._changes.read_numbered(change_ids)
        latest_batch_per_key = changes.groupBy(*self._keys).agg(
            F.max(BATCH_COLUMN).alias(BATCH_COLUMN)
        )
        if len(change_ids) > 1:
            changes = skew_join(
                changes, latest_batch_per_key, [*self._keys, BATCH_COLUMN], "semi"
            )
        unchanged = skew_join(
            self._snapshots.read(snapshot_ids), latest_batch_per_key, self._keys, "anti"
        )
        return unchanged.unionByName(
            changes.filter(~col(TOMBSTONE_COLUMN)).drop(BATCH_COLUMN, TOMBSTONE_COLUMN)
        )

    def unresolved(self) -> DataFrame:
        """Return a superset of :meth:`read` that needs no join but may include superseded or deleted rows."""
        snapshot_ids, change_ids = self._layers()
        upserted = (
            self._changes.read(change_ids)
            .filter(~col(TOMBSTONE_COLUMN))
            .drop(TOMBSTONE_COLUMN)
        )
        return self._snapshots.read(snapshot_ids).unionByName(upserted)

    def changes(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given upsert batches, including the ``batch`` and ``removed`` columns."""
        return self._changes.read_numbered(batch_ids)

    def compact(self) -> None:
        """Merge the latest snapshot and subsequent changes into a new one. Old files are kept for active readers."""
        change_ids = self._layers()[1]
        if change_ids:
            self._snapshots.append(change_ids[-1], self.read())
        self._backlog = None

    def _compact_if_due(self, new_ids: Sequence[int]) -> None:
        """Update the count and size of uncompacted batches, cached to avoid relisting them, and compact if due."""
        (count, size_bytes), uncounted_ids = (
            (self._backlog, new_ids) if self._backlog else ((0, 0), self._layers()[1])
        )
        count, size_bytes = self._backlog = count + len(
            uncounted_ids
        ), size_bytes + self._changes.size(uncounted_ids)
        if count % self._compact_after >= len(new_ids):
            return
        if size_bytes >= self._snapshots.size(self._snapshot()) * _COMPACTION_THRESHOLD:
            self.compact()

    def _snapshot(self) -> list[int]:
        latest_id = self._snapshots.last_batch()
        return [] if latest_id is None else [latest_id]

    def _layers(self) -> tuple[list[int], list[int]]:
        """Return the batch IDs of the latest snapshot, if any, and of the changes committed after it."""
        snapshot_ids = self._snapshot()
        return snapshot_ids, self._changes.batches(*snapshot_ids)
