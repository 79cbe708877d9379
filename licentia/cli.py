"""Run the registry's jobs. Each prints a JSON summary, or exits with status 1 on a data error."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from licentia.catalog import QUERIES
from licentia.errors import DataError
from licentia.model import LICENSES, OWNERS
from licentia.plans.intake.api import build_from_endpoints
from licentia.plans.refresh import datasets, jobs
from licentia.plans.refresh.daily import FAILED
from licentia.plans.refresh.publication import Publication
from licentia.session import start_session, run_with_retries
from licentia.sources.endpoint import http_fetcher
from licentia.sources.filesystem import join_path
from licentia.sources.landing import LandingZone
from licentia.sources.tables import read_table
from licentia.streaming.live import LIVE_JOBS, create_live_job


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code."""
    options = _parser().parse_args(argv)
    spark = spark or start_session(f"licentia {options.command}")
    if options.command in ("refresh", "standalone"):
        options.landing = LandingZone(spark)
    try:
        summary = run_with_retries(
            lambda: options.run(spark, options), options.retries, options.retry_pause
        )
    except DataError as error:
        print(f"{type(error).__name__}: {error}", file=sys.stderr)
        return 1
    print(json.dumps(summary, indent=2, default=str))
    return 0


def _refresh(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Build the five datasets from the two CSV exports, validate them, and clean up the input files."""
    export_paths = options.owners, options.licenses
    run = jobs.validated_refresh(
        spark, *export_paths, options.output, options.text_keys, options.landing
    )
    cleanup_summary = {"inputs_retired": run.inputs_retired, "removed": run.removed}
    return {"manifest": run.manifest, **run.audit.summary(), **cleanup_summary}


def _build(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Build the five datasets from the two CSV exports."""
    return jobs.build_datasets(
        spark, options.owners, options.licenses, options.output, options.text_keys
    )


def _standalone(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Count the records in the two CSV exports, then build the five datasets with strict full names."""
    manifest, record_counts = jobs.standalone_build(
        spark,
        options.owners,
        options.licenses,
        options.output,
        options.text_keys,
        options.landing,
        options.cache,
    )
    return {"manifest": manifest, "records": record_counts}


def _validate(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Check stored datasets against their validation rules."""
    return datasets.validate_datasets(
        spark, options.output if options.manifest is None else options.manifest
    ).summary()


def _pull(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Build and validate the cleaned and merged datasets from the two paginated JSON endpoints."""
    urls = {OWNERS: options.owners, LICENSES: options.licenses}
    fetchers = {
        endpoint: http_fetcher(url, options.order) for endpoint, url in urls.items()
    }
    manifest, audit = build_from_endpoints(
        spark, fetchers, options.output, options.lanes
    )
    return {"manifest": manifest, **audit.enforce().summary()}


def _publish(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Refresh each archived date with new files, from the published date onward, and publish the latest valid one."""
    publication = Publication(spark, options.output)
    runs = publication.refresh(read_table(spark, options.data, "export_files"))
    if failed_dates := [str(run.export_date) for run in runs if run.outcome == FAILED]:
        raise RuntimeError(
            f"the runs of {', '.join(failed_dates)} broke off; all other days are recorded"
        )
    release = publication.current()
    return {
        "runs": [run._asdict() for run in runs],
        "published": release and release._asdict(),
    }


def _stream(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Run a streaming job on the files that have arrived since its last run, or keep it running."""
    job = create_live_job(spark, options.name, options.data, options.output)
    if options.every:
        job.start(options.every, options.state_partitions).awaitTermination()
    else:
        job.catch_up(options.state_partitions)
    return {"output": options.output, "rows": job.result().count()}


def _query(spark: SparkSession, options: argparse.Namespace) -> dict:
    """Run a named query on a directory of input tables and write the result as Parquet."""
    query = QUERIES[options.name]
    if options.store and "output" in inspect.signature(query).parameters:
        result_df = query(
            spark, options.data, output=join_path(options.store, options.name)
        )
    else:
        result_df = query(spark, options.data)
    result_df.write.parquet(options.output)
    written_df = spark.read.parquet(options.output)
    return {
        "output": options.output,
        "rows": written_df.count(),
        "columns": dict(written_df.dtypes),
    }


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="licentia", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[[SparkSession, argparse.Namespace], dict]
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument(
            "--retries",
            type=int,
            default=0,
            help="times to start again after a failure",
        )
        subparser.add_argument(
            "--retry-pause", type=float, default=60.0, metavar="SECONDS"
        )
        return subparser

    for name, handler in (
        ("refresh", _refresh),
        ("build", _build),
        ("standalone", _standalone),
    ):
        job = add_command(name, handler)
        job.add_argument("--owners", required=True, metavar="CSV")
        job.add_argument("--licenses", required=True, metavar="CSV")
        job.add_argument("--output", required=True, metavar="ROOT")
        job.add_argument(
            "--text-keys",
            action="store_true",
            help="keep the leading zeros of owner account numbers",
        )
        if handler is _standalone:
            job.add_argument(
                "--cache",
                action="store_true",
                help="keep the counted exports in memory for the writes",
            )

    target_group = add_command("validate", _validate).add_mutually_exclusive_group(
        required=True
    )
    target_group.add_argument(
        "--output", metavar="ROOT", help="a root that holds the five datasets"
    )
    target_group.add_argument(
        "--manifest",
        type=json.loads,
        metavar="JSON",
        help="an object of names and locations",
    )

    pull = add_command("pull", _pull)
    pull.add_argument("--owners", required=True, metavar="URL")
    pull.add_argument("--licenses", required=True, metavar="URL")
    pull.add_argument("--output", required=True, metavar="ROOT")
    pull.add_argument(
        "--order",
        metavar="FIELD",
        help="a unique field that gives the pages a stable order",
    )
    pull.add_argument(
        "--lanes", type=int, default=8, help="requests in flight per endpoint"
    )

    publish = add_command("publish", _publish)
    stream = add_command("stream", _stream)
    stream.add_argument(
        "name", choices=sorted(LIVE_JOBS), metavar="NAME", help="one of: %(choices)s"
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, with a batch this often, such as '1 minute'",
    )
    stream.add_argument(
        "--state-partitions",
        type=int,
        metavar="N",
        help="at most this many, for a small stream",
    )
    for job in (publish, stream):
        job.add_argument("--data", required=True, metavar="FOLDER")
        job.add_argument("--output", required=True, metavar="ROOT")

    query = add_command("query", _query)
    query.add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    query.add_argument("--data", required=True, metavar="FOLDER")
    query.add_argument(
        "--output",
        required=True,
        metavar="DATASET",
        help="a location that doesn't exist yet",
    )
    query.add_argument(
        "--store",
        metavar="ROOT",
        help="keep the tables that the query maintains here, for later runs",
    )
    return parser
