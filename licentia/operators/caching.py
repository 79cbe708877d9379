"""Helpers for caching DataFrames for the duration of a job."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame

from licentia.session import run_concurrently


def count_tables(tables: Mapping[str, DataFrame]) -> dict[str, int]:
    """Return the row count of each table, running the counts concurrently."""
    spark = next(iter(tables.values())).sparkSession
    return dict(
        zip(
            tables,
            run_concurrently(spark, lambda df: df.count(), tables.values()),
            strict=True,
        )
    )


@contextmanager
def cached(tables: Mapping[str, DataFrame]) -> Iterator[dict[str, int]]:
    """Persist the tables, yield their row counts, and unpersist them on exit.

    Materializing the cache parses every column, so malformed input fails here, before anything is written.
    Partitions that don't fit in memory spill to disk, and those lost with an executor are recomputed.
    """
    with ExitStack() as cleanup:
        for df in tables.values():
            cleanup.callback(df.persist().unpersist)
        yield count_tables(tables)
