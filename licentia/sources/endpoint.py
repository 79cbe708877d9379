"""Parallel ingestion from live JSON endpoints paginated with ``$limit`` and ``$offset``."""

import itertools
import json
from collections.abc import Callable, Iterator, Mapping, Sequence
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from licentia.errors import FailedPull
from licentia.operators.joins import union_by_name
from licentia.session import run_concurrently
from licentia.sources.pages import PAGE_SIZE, Pulls
from licentia.sources.scratch import materialize

TIMEOUT_SECONDS = 30

# Takes a limit and an offset; returns the HTTP status and body, both None if no response was received.
PageFetcher = Callable[[int, int], tuple[int | None, str | None]]

_PAGE_SCHEMA = pa.schema(
    [("page_offset", pa.int64()), ("http_status", pa.int32()), ("body", pa.string())]
)


def http_fetcher(url: str, order: str | None = None) -> PageFetcher:
    """Create a page fetcher for ``url``.

    Set ``order`` to a unique field, because unordered pagination can skip or duplicate records.
    """

    def fetch(limit: int, offset: int) -> tuple[int | None, str | None]:
        query = urlencode(
            {"$limit": limit, "$offset": offset} | ({"$order": order} if order else {})
        )
        try:
            with urlopen(
                f"{url}{'&' if '?' in url else '?'}{query}", timeout=TIMEOUT_SECONDS
            ) as response:
                return response.status, response.read().decode()
        except HTTPError as error:
            return error.code, None
        except (OSError, HTTPException):
            return None, None

    return fetch


def fetch_pages(
    spark: SparkSession,
    endpoint: str,
    fetch: PageFetcher,
    lanes: int = 8,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Fetch an endpoint's pages once and materialize the responses in the schema :class:`Pulls` expects.

    ``lanes`` is the number of parallel tasks. The record count isn't known in advance, so task ``i``
    requests pages ``i``, ``i + lanes``, ... until a response isn't a full page.
    """

    def is_full_page(status: int | None, body: str | None) -> bool:
        try:
            return (
                status is not None
                and status < 400
                and len(json.loads(body)) >= page_size
            )
        except (TypeError, ValueError):
            return False

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task_index in (
            task_index for batch in batches for task_index in batch["id"].to_pylist()
        ):
            for offset in itertools.count(task_index * page_size, lanes * page_size):
                status, body = fetch(page_size, offset)
                yield pa.record_batch([[offset], [status], [body]], schema=_PAGE_SCHEMA)
                if not is_full_page(status, body):
                    break

    pages = spark.range(lanes, numPartitions=lanes).mapInArrow(
        fetch_partition, "page_offset bigint, http_status int, body string"
    )
    metadata = {
        "response_id": col("page_offset"),
        "pull_id": lit(0).cast("bigint"),
        "endpoint": lit(endpoint),
    }
    return materialize(pages.withColumns(metadata), "answers")


def pull_endpoints(
    spark: SparkSession,
    fetchers: Mapping[str, PageFetcher],
    lanes: int = 8,
    page_size: int = PAGE_SIZE,
) -> Pulls:
    """Pull each named endpoint once. A failed page raises :class:`FailedPull`; no partial result is returned."""
    responses = run_concurrently(
        spark,
        lambda name: fetch_pages(spark, name, fetchers[name], lanes, page_size),
        fetchers,
    )
    pulls = Pulls(union_by_name(*responses), page_size)
    failure = pulls.failures().first()
    if failure:
        raise FailedPull(
            f"{failure.endpoint}: {failure.status} at offset {failure.stop_offset}"
        )
    return pulls


def read_endpoint(
    spark: SparkSession,
    endpoint: str,
    fetch: PageFetcher,
    fields: Sequence[str] | StructType,
    lanes: int = 8,
) -> DataFrame:
    """Read all records from one endpoint, selecting the given fields."""
    return (
        pull_endpoints(spark, {endpoint: fetch}, lanes)
        .records(fields)
        .drop("pull_id", "page_offset", "position")
    )
