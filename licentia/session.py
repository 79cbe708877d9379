"""Spark session setup, with helpers for concurrent jobs, retries and report DataFrames."""

import logging
import time
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from licentia.errors import DataError

Item = TypeVar("Item")
Result = TypeVar("Result")

logger = logging.getLogger(__name__)

SESSION_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128MB",
    # Use a shuffled hash join when every partition of one side is this small, to avoid sorting wide rows.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64MB",
    # The same plans recur across days, batches and iterations, so cache and share their generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
MAX_CONCURRENT_JOBS = 8
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def start_session(
    app_name: str = "licentia", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with tuned defaults. Master and resource sizing are left to the deployment."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SESSION_SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def derive_session(spark: SparkSession, defaults: Mapping[str, str]) -> SparkSession:
    """Create a new session that inherits the configuration of ``spark``, using ``defaults`` for unset keys."""
    new_session = spark.newSession()
    for key, value in {**defaults, **spark.conf.getAll}.items():
        if new_session.conf.isModifiable(key) or key in defaults:
            new_session.conf.set(key, value)
    return new_session


def iter_concurrent_results(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> Iterator[Result]:
    """Run one independent Spark job per item concurrently, yielding results in input order as they become ready.

    All jobs finish before an exception propagates, so a retry never races with a job that is still running.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        for future in [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]:
            yield future.result()


def run_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Return the results of :func:`iter_concurrent_results` as a list."""
    return list(iter_concurrent_results(spark, job, items))


def run_with_retries(
    job: Callable[[], Result], max_retries: int = 3, pause_seconds: float = 60.0
) -> Result:
    """Run an idempotent job, retrying up to ``max_retries`` times. A :class:`DataError` is never retried."""
    for attempt in range(1, max_retries + 1):
        try:
            return job()
        except DataError:
            raise
        except Exception as error:
            logger.warning(
                "attempt %d of %d failed: %s", attempt, max_retries + 1, error
            )
            time.sleep(pause_seconds)
    return job()


def create_report_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few report rows, using Arrow to avoid starting a Python worker."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
