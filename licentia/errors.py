"""Data errors raised by jobs. Each also subclasses the built-in exception a caller would expect."""


class DataError(Exception):
    """Base class for errors caused by bad data. Retrying the job on the same input won't help."""


class IncompleteManifest(DataError, ValueError):
    """A manifest is missing the path of one or more expected datasets."""


class MissingDataset(DataError, FileNotFoundError):
    """A dataset path does not exist."""


class NotAFolder(DataError, ValueError):
    """A dataset path is a file rather than a directory."""


class UnreadableDataset(DataError, RuntimeError):
    """A dataset directory can't be read as Parquet."""


class EmptyDataset(DataError, ValueError):
    """A dataset has no rows."""


class MissingColumns(DataError, ValueError):
    """A table is missing required columns."""


class CollidingColumns(DataError, ValueError):
    """Distinct headers in a table normalize to the same column name."""


class NullKeys(DataError, ValueError):
    """A non-nullable column contains nulls."""


class FailedPull(DataError, RuntimeError):
    """A paginated endpoint didn't return all of its pages."""
