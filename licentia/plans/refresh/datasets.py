"""Write and validate the five datasets for one export."""

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from licentia.model import (
    ACCOUNT,
    CLEAN_LICENSES,
    CLEAN_OWNERS,
    DATASETS,
    LICENSE_ARCHIVE,
    LICENSE_KEYS,
    MERGED,
    OWNER_ARCHIVE,
)
from licentia.operators.checks import Audit, ValidationRules, audit_manifest
from licentia.plans.registry.cleaning import (
    LICENSE_SPEC,
    OWNER_SPEC,
    OwnerSpec,
    join_owners,
)
from licentia.session import run_concurrently, run_with_retries
from licentia.sources.filesystem import join_path
from licentia.sources.parquet import write_dataset

Manifest = Mapping[str, str]

# Writes a DataFrame to a path, overwriting existing data, and returns the written dataset.
Sink = Callable[[DataFrame, str], DataFrame]

DATASET_RULES = {
    CLEAN_OWNERS: ValidationRules(required=(ACCOUNT, "full_name")),
    CLEAN_LICENSES: ValidationRules(not_null=LICENSE_KEYS),
    MERGED: ValidationRules(not_null=LICENSE_KEYS),
}


def default_manifest(output_root: str) -> dict[str, str]:
    """Map each of the five dataset names to its path under the output root."""
    return {name: join_path(output_root, name) for name in DATASETS}


def write_datasets(
    owners: DataFrame,
    licenses: DataFrame,
    output_root: str,
    owner_spec: OwnerSpec = OWNER_SPEC,
    sink: Sink = write_dataset,
) -> dict[str, str]:
    """Archive, clean and merge two raw exports, overwrite the five datasets, and return their manifest.

    Each stage reads the previous stage's written output, so an export is parsed and cleaned only once,
    and even a single unsplittable CSV file is cleaned in parallel across the cluster. The job is
    idempotent: it does not depend on existing output, so it is safe to rerun after any interruption.
    """
    manifest = default_manifest(output_root)
    inputs = {
        CLEAN_LICENSES: (licenses, LICENSE_ARCHIVE, LICENSE_SPEC),
        CLEAN_OWNERS: (owners, OWNER_ARCHIVE, owner_spec),
    }

    def archive_and_clean(dataset: str) -> DataFrame:
        raw_df, archive_name, spec = inputs[dataset]
        return sink(
            spec.cleaned(sink(raw_df, manifest[archive_name])), manifest[dataset]
        )

    sink(
        join_owners(*run_concurrently(owners.sparkSession, archive_and_clean, inputs)),
        manifest[MERGED],
    )
    return manifest


def audit_datasets(spark: SparkSession, manifest: Manifest | str) -> Audit:
    """Audit the five datasets and any extra manifest entries. An output root resolves to its default manifest."""
    resolved_manifest = (
        manifest if isinstance(manifest, Mapping) else default_manifest(manifest)
    )
    return audit_manifest(spark, resolved_manifest, DATASET_RULES, expected=DATASETS)


def validate_datasets(spark: SparkSession, manifest: Manifest | str) -> Audit:
    """Run :func:`audit_datasets` and raise if validation fails."""
    return audit_datasets(spark, manifest).enforce()


def refresh_from_tables(
    owners: DataFrame,
    licenses: DataFrame,
    output_root: str,
    retries: int = 3,
    pause_seconds: float = 60.0,
    sink: Sink = write_dataset,
) -> tuple[dict[str, str], Audit]:
    """Run :func:`write_datasets`, retrying from the start on failure, then audit the output."""
    manifest = run_with_retries(
        lambda: write_datasets(owners, licenses, output_root, sink=sink),
        retries,
        pause_seconds,
    )
    return manifest, audit_datasets(owners.sparkSession, manifest)
