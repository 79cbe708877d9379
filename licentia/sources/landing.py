"""Per-run landing zone for export files, retained until the run succeeds."""

import logging
import shutil
import time
from collections.abc import Mapping, Sequence
from http.client import HTTPException
from urllib.request import urlopen

from pyarrow.fs import FileSystem
from pyspark.sql import Row, SparkSession

from licentia.session import run_concurrently
from licentia.sources.csv_files import FINISHED_SUFFIX
from licentia.sources.filesystem import Location, ManagedFolder, join_path
from licentia.sources.scratch import shared_folder

logger = logging.getLogger(__name__)

WEB_SCHEMES = ("http://", "https://")
UNFINISHED_SUFFIX = ".part"
CHUNK_BYTES = 8 << 20
TIMEOUT_SECONDS = 600


class LandingZone:
    """A staging folder for one run's CSV files, shared across retries and deleted when the run completes.

    The folder is created lazily under ``parent``, which defaults to the cluster's shared folder.
    Cleanup deletes only this folder, so exports stored elsewhere are never affected.
    """

    def __init__(self, spark: SparkSession, parent: str | None = None):
        self._spark = spark
        self._folder = ManagedFolder(spark, parent or shared_folder(spark), "landing")

    def path(self, export: str) -> str:
        """Return the folder path for an export's files."""
        return join_path(self._folder.path, export)

    def readable(self, locations: Mapping[str, str]) -> list[str]:
        """Return a Spark-readable path per export. URLs are downloaded concurrently; other paths are used as is."""

        def resolve_path(export: str) -> str:
            location = locations[export]
            return (
                self.download(export, [location])
                if location.startswith(WEB_SCHEMES)
                else location
            )

        return run_concurrently(self._spark, resolve_path, locations)

    def download(
        self,
        export: str,
        urls: Sequence[str],
        max_attempts: int = 3,
        pause_seconds: float = 5.0,
    ) -> str:
        """Download an export's files into its folder, one task per file, and return the folder path.

        Each task attempt writes to a unique temporary file and renames it once the download is
        complete, so a lost executor leaves only a partial file that readers skip.
        """
        folder = Location(self._spark, self.path(export))
        folder.make_folder()
        logger.info(
            "landing %s in %s, where it stays unless the run succeeds",
            export,
            folder.path,
        )
        folder_uri = folder.uri()

        def download_file(index: int) -> None:
            fs, root = FileSystem.from_uri(folder_uri)
            final_path = f"{root}/{export}-{index:05d}{FINISHED_SUFFIX}"
            temp_path = f"{final_path}.{time.time_ns()}{UNFINISHED_SUFFIX}"
            with urlopen(
                urls[index], timeout=TIMEOUT_SECONDS
            ) as response, fs.open_output_stream(temp_path) as sink:
                shutil.copyfileobj(response, sink, CHUNK_BYTES)
                if sink.tell() != int(
                    response.headers.get("Content-Length", sink.tell())
                ):
                    raise OSError(
                        f"{urls[index]} was cut short after {sink.tell()} bytes"
                    )
            fs.move(temp_path, final_path)

        def download_with_retries(row: Row) -> None:
            for _ in range(max_attempts - 1):
                try:
                    return download_file(row.id)
                except (OSError, HTTPException):
                    time.sleep(pause_seconds)
            return download_file(row.id)

        self._spark.range(len(urls), numPartitions=len(urls)).foreach(
            download_with_retries
        )
        return folder.path

    def retire(self) -> list[str]:
        """Delete all landed files, including partial downloads, and return the deleted export folder paths."""
        export_paths = [self.path(export) for export in self._folder.names()]
        self._folder.remove()
        return export_paths

    def has_retired(self, location: str) -> bool:
        """Return whether ``location`` is under this landing zone and the zone's folder no longer exists."""
        return location.startswith(self.path("")) and not self._folder.exists()
