"""Create streaming jobs over a data directory whose tables continuously receive new files."""

from pyspark.sql import SparkSession

from licentia.plans.registry.inputs import read_cleaned_owners
from licentia.sources.scratch import materialize
from licentia.sources.tables import FILES_PER_BATCH, read_table_stream
from licentia.streaming import exports, feed
from licentia.streaming.job import StreamJob

# Maps each job name to its class and streaming source tables.
LIVE_JOBS = {
    "file-ingest": (exports.FileIngest, ["export_files"]),
    "daily-merge": (exports.DailyMerge, ["license_snapshots", "owner_snapshots"]),
    "clean-updates": (feed.CleanUpdates, ["license_updates"]),
    "owner-enrichment": (feed.OwnerEnrichment, ["license_updates"]),
    "license-state": (feed.LicenseState, ["license_updates"]),
    "quality-windows": (feed.QualityWindows, ["license_updates"]),
    "status-changes": (feed.StatusChanges, ["license_updates"]),
}


def create_live_job(
    spark: SparkSession,
    name: str,
    data_dir: str,
    root: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamJob:
    """Create the named job without starting it. It resumes from any existing checkpoint under ``root``."""
    job_class, tables = LIVE_JOBS[name]
    inputs = [
        read_table_stream(spark, data_dir, table, files_per_batch) for table in tables
    ]
    if job_class is feed.OwnerEnrichment:
        inputs.append(materialize(read_cleaned_owners(spark, data_dir), "owners"))
    return job_class(*inputs, root)
