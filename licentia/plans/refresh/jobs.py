"""Batch jobs that ingest the owner and license CSV exports."""

from contextlib import nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from licentia.model import LICENSE_ARCHIVE, LICENSES, OWNER_ARCHIVE, OWNERS
from licentia.operators.caching import cached, count_tables
from licentia.operators.checks import Audit
from licentia.plans.refresh.datasets import (
    Manifest,
    audit_datasets,
    default_manifest,
    write_datasets,
)
from licentia.plans.registry.cleaning import STRICT_NAME_OWNER_SPEC
from licentia.session import run_concurrently, create_report_df
from licentia.sources.csv_files import read_inferred, read_permissive, read_strict
from licentia.sources.landing import LandingZone
from licentia.sources.parquet import write_dataset


@dataclass(frozen=True)
class RefreshResult:
    """Result of a validated refresh.

    ``removed`` lists the deleted landing directories. ``inputs_retired`` is true only if both
    exports were deleted, which never happens for files supplied by the caller.
    """

    manifest: Manifest
    audit: Audit
    inputs_retired: bool
    removed: list[str]

    def report(self, spark: SparkSession) -> DataFrame:
        """Return one row per written dataset, including the overall run status."""
        run_status = (self.audit.passed, self.inputs_retired)
        return create_report_df(
            spark,
            (
                (
                    finding.dataset,
                    finding.exists,
                    finding.readable,
                    finding.not_empty,
                    finding.column_count,
                    finding.row_count,
                )
                + run_status
                for finding in self.audit.findings
            ),
            "dataset string, path_exists boolean, readable boolean, not_empty boolean, column_count int,"
            " row_count bigint, validated boolean, inputs_retired boolean",
        )


def read_exports(
    spark: SparkSession, owners_csv: str, licenses_csv: str, text_keys: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read owners permissively with schema inference, and licenses strictly as strings.

    Inference turns the owner key ``007`` into ``7``, which no longer matches its licenses. Set
    ``text_keys`` to read the owners as strings too.
    """
    return (read_permissive if text_keys else read_inferred)(
        spark, owners_csv
    ), read_strict(spark, licenses_csv)


def archive_exports(
    spark: SparkSession, owners_csv: str, licenses_csv: str, output_root: str
) -> dict[str, str]:
    """Archive both raw exports with their original CSV headers, so they can be reprocessed later."""
    exports = dict(
        zip(
            (OWNER_ARCHIVE, LICENSE_ARCHIVE),
            read_exports(spark, owners_csv, licenses_csv),
            strict=True,
        )
    )
    manifest = {
        name: path
        for name, path in default_manifest(output_root).items()
        if name in exports
    }
    run_concurrently(
        spark, lambda name: write_dataset(exports[name], manifest[name]), manifest
    )
    return manifest


def build_datasets(
    spark: SparkSession,
    owners_csv: str,
    licenses_csv: str,
    output_root: str,
    text_keys: bool = False,
) -> dict[str, str]:
    """Build the five datasets from the two exports and return their manifest."""
    return write_datasets(
        *read_exports(spark, owners_csv, licenses_csv, text_keys), output_root
    )


def validated_refresh(
    spark: SparkSession,
    owners_csv: str,
    licenses_csv: str,
    output_root: str,
    text_keys: bool = False,
    landing: LandingZone | None = None,
    enforce: bool = True,
) -> RefreshResult:
    """Run the daily job: write the five datasets, validate them, and only then delete the landing files.

    An export given as a URL is downloaded to the run's landing directory, outside the output root.
    On failure, the files are kept for debugging. Pass the same ``landing`` to every attempt of a run
    so that the successful attempt also cleans up after earlier ones. Validation failures raise
    unless ``enforce`` is false. The datasets are overwritten before they are validated; use
    :mod:`licentia.plans.refresh.publication` if readers must never see invalid output.
    """
    landing = landing or LandingZone(spark)
    input_paths = landing.readable({OWNERS: owners_csv, LICENSES: licenses_csv})
    manifest = build_datasets(spark, *input_paths, output_root, text_keys)
    audit = audit_datasets(spark, manifest)
    if enforce:
        audit.enforce()
    removed = landing.retire() if audit.passed else []
    return RefreshResult(
        manifest, audit, all(map(landing.has_retired, input_paths)), removed
    )


def standalone_build(
    spark: SparkSession,
    owners_csv: str,
    licenses_csv: str,
    output_root: str,
    text_keys: bool = False,
    landing: LandingZone | None = None,
    cache: bool = False,
) -> tuple[dict[str, str], dict[str, int]]:
    """Run a one-off build with strict full names and no validation. Return the manifest and input row counts.

    Both exports are fully parsed and counted before anything is written, and the landing files are
    deleted after the writes. With ``cache``, the parsed exports are cached on the executors, which
    avoids parsing them again for the writes but is worthwhile only if they fit in memory.
    """
    landing = landing or LandingZone(spark)
    input_paths = landing.readable({OWNERS: owners_csv, LICENSES: licenses_csv})
    exports = dict(
        zip(
            (OWNERS, LICENSES),
            read_exports(spark, *input_paths, text_keys),
            strict=True,
        )
    )
    with cached(exports) if cache else nullcontext(count_tables(exports)) as row_counts:
        manifest = write_datasets(
            *exports.values(), output_root, STRICT_NAME_OWNER_SPEC
        )
    landing.retire()
    return manifest, row_counts
