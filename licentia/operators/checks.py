"""Data-quality checks for DataFrames and stored datasets.

Validation is separate from enforcement: an audit checks every dataset and collects all results,
and :meth:`Audit.enforce` raises the blocking failure.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if

from licentia import errors
from licentia.functions.columns import all_not_null, column
from licentia.session import run_concurrently, create_report_df
from licentia.sources.parquet import SPARK_FAILURES, open_dataset

logger = logging.getLogger(__name__)

_FAILURE_NAMES = {
    errors.MissingDataset: "missing",
    errors.NotAFolder: "not_a_directory",
    errors.UnreadableDataset: "unreadable",
    errors.EmptyDataset: "empty",
    errors.MissingColumns: "missing_columns",
    errors.NullKeys: "null_key",
}


@dataclass(frozen=True)
class ValidationRules:
    """Column constraints for a dataset. Names are case-sensitive, and ``not_null`` columns are also required."""

    required: Sequence[str] = ()
    not_null: Sequence[str] = ()


@dataclass(frozen=True)
class ValidationResult:
    """The validation result for one dataset. Counts are None when unavailable or not applicable."""

    dataset: str
    error: errors.DataError | None = None
    row_count: int | None = None
    column_count: int | None = None
    missing_columns: Sequence[str] = ()
    null_key_rows: int | None = None

    @property
    def failure(self) -> str | None:
        """The short name of the first failed check, if any."""
        return _FAILURE_NAMES.get(type(self.error))

    @property
    def exists(self) -> bool:
        return not isinstance(self.error, errors.MissingDataset)

    @property
    def readable(self) -> bool:
        return self.row_count is not None

    @property
    def not_empty(self) -> bool:
        return bool(self.row_count)


@dataclass(frozen=True)
class Audit:
    """Validation results for a group of datasets, in input order."""

    findings: Sequence[ValidationResult]

    def __getitem__(self, dataset: str) -> ValidationResult:
        return {result.dataset: result for result in self.findings}[dataset]

    @property
    def stopper(self) -> ValidationResult | None:
        """The blocking failure: the first structural failure, otherwise the first null-key failure."""
        failed = [result for result in self.findings if result.error]
        return min(
            failed,
            key=lambda result: isinstance(result.error, errors.NullKeys),
            default=None,
        )

    @property
    def passed(self) -> bool:
        return self.stopper is None

    def enforce(self, allow_empty: bool = False) -> "Audit":
        """Raise the error from :attr:`stopper`, if any. With ``allow_empty``, empty datasets only log a warning."""
        ignored = [
            result
            for result in self.findings
            if allow_empty and result.failure == "empty"
        ]
        for result in ignored:
            logger.warning("%s", result.error)
        blocking_failure = Audit(
            [result for result in self.findings if result not in ignored]
        ).stopper
        if blocking_failure:
            raise blocking_failure.error
        return self

    def summary(self) -> dict:
        """Return the audit as a JSON-serializable dict for a scheduler to log or pass downstream."""
        fields = (
            "exists",
            "readable",
            "not_empty",
            "column_count",
            "row_count",
            "failure",
        )
        results = {
            result.dataset: {field: getattr(result, field) for field in fields}
            for result in self.findings
        }
        return {
            "validated": self.passed,
            "validated_datasets": list(results),
            "results": results,
        }

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per dataset with its counts, its failure, and whether that is the blocking failure."""
        rows = (
            (
                result.dataset,
                result.row_count,
                result.column_count,
                ",".join(result.missing_columns),
                result.null_key_rows,
                result.failure,
                result is self.stopper,
            )
            for result in self.findings
        )
        return create_report_df(
            spark,
            rows,
            "dataset string, row_count bigint, column_count int, missing_columns string, null_key_rows bigint,"
            " failure string, stops_run boolean",
        )


def validate_dataframe(
    dataset: str, df: DataFrame, rules: ValidationRules = ValidationRules()
) -> ValidationResult:
    """Check for empty input, missing columns and null keys, in that order, in one scan of only the key columns."""
    existing_cols = set(df.columns)
    missing = [
        name
        for name in dict.fromkeys([*rules.required, *rules.not_null])
        if name not in existing_cols
    ]
    keys = rules.not_null if existing_cols.issuperset(rules.not_null) else ()
    row_count, null_key_rows, *null_counts = df.agg(
        F.count("*"),
        count_if(~all_not_null(keys)),
        *(count_if(column(key).isNull()) for key in keys),
    ).first()

    error = None
    if not row_count:
        error = errors.EmptyDataset(f"{dataset}: there are no rows")
    elif missing:
        error = errors.MissingColumns(f"{dataset}: the columns {missing} are absent")
    elif null_key_rows:
        details = ", ".join(
            f"{count} in {key}"
            for key, count in zip(keys, null_counts, strict=True)
            if count
        )
        error = errors.NullKeys(f"{dataset}: there are null keys: {details}")
    return ValidationResult(
        dataset,
        error,
        row_count,
        len(existing_cols),
        missing,
        null_key_rows if keys else None,
    )


def validate_stored_dataset(
    spark: SparkSession,
    dataset: str,
    path: str,
    rules: ValidationRules = ValidationRules(),
) -> ValidationResult:
    """Check that ``path`` is a readable Parquet directory, then run :func:`validate_dataframe` on it."""
    try:
        return validate_dataframe(dataset, open_dataset(spark, dataset, path), rules)
    except errors.DataError as error:
        return ValidationResult(dataset, error)
    except SPARK_FAILURES as cause:
        if "FAILED_READ_FILE" not in str(cause):
            raise
        error = errors.UnreadableDataset(f"{dataset}: {path} holds a damaged file")
        error.__cause__ = cause
        return ValidationResult(dataset, error)


def audit_manifest(
    spark: SparkSession,
    manifest: Mapping[str, str],
    rules: Mapping[str, ValidationRules],
    expected: Iterable[str] = (),
) -> Audit:
    """Validate every dataset in a name-to-path manifest, which must include all ``expected`` names."""
    missing = sorted(set(expected) - set(manifest))
    if missing:
        raise errors.IncompleteManifest(f"the manifest has no location for {missing}")

    def validate(dataset: str) -> ValidationResult:
        return validate_stored_dataset(
            spark, dataset, manifest[dataset], rules.get(dataset, ValidationRules())
        )

    return Audit(run_concurrently(spark, validate, manifest))
