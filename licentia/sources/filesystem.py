"""Directory and marker file operations on any Hadoop-compatible file system."""

from uuid import uuid4

from pyspark.sql import SparkSession


def join_path(root: str, *segments: str) -> str:
    """Append ``segments`` to ``root``, which may be a path or a URI."""
    return "/".join([str(root).rstrip("/"), *segments])


class Location:
    """A path or URI accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, root: str, *segments: str):
        self.path = join_path(root, *segments)
        self._jvm = spark._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI in a PyArrow-compatible form."""
        return (
            self._files.makeQualified(self._path)
            .toUri()
            .toASCIIString()
            .replace("s3a://", "s3://", 1)
        )

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it doesn't exist."""
        entries = self._files.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def touch(self) -> None:
        """Create an empty file. It has no content, so readers can't see a partial write on any storage backend."""
        self._files.create(self._path, True).close()


class ManagedFolder(Location):
    """A uniquely named directory under ``parent``, created on first use. The only location type that can be deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, parent, f"{prefix}-{uuid4().hex}")

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self.make_folder()
        self._files.deleteOnExit(self._path)
