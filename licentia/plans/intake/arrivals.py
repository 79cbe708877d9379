"""Completeness and timeliness checks for portal data. Only names and timestamps are read, never the contents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, substring_index, when

from licentia.model import EXPORT_DATE
from licentia.operators.counting import describe_integers
from licentia.sources.csv_documents import is_finished
from licentia.sources.csv_files import FINISHED_SUFFIX


def download_outcomes(files: DataFrame) -> DataFrame:
    """Count each export's completed files, late files (landed after the export date) and partial downloads.

    A partial download is harmless if a completed file has the same name up to ``.csv``. Otherwise that
    part was abandoned, and a refresh would pass validation without its rows.
    """
    export_key = ("dataset", EXPORT_DATE)
    part_stats = files.groupBy(
        *export_key, substring_index("file_name", FINISHED_SUFFIX, 1)
    ).agg(
        count_if(is_finished()).alias("finished_files"),
        count_if(
            is_finished() & (col("landed_at").cast("date") > col(EXPORT_DATE))
        ).alias("late_files"),
        count_if(~is_finished()).alias("leftover_files"),
        F.max(when(is_finished(), col("landed_at"))).alias("last_landed_at"),
    )
    return part_stats.groupBy(*export_key).agg(
        *(
            F.sum(name).alias(name)
            for name in ("finished_files", "late_files", "leftover_files")
        ),
        count_if(col("finished_files") == 0).alias("abandoned_pieces"),
        F.max("last_landed_at").alias("last_landed_at"),
    )


def feed_delays(updates: DataFrame) -> DataFrame:
    """Compute exact quantiles of publication latency, in whole minutes, for each date on which licenses changed.

    These show how long to wait before treating a day's changes as complete. Duplicate deliveries count once.
    """
    delays = updates.select(
        "update_id",
        col("updated_at").cast("date").alias("changed_on"),
        (col("published_at") - col("updated_at"))
        .cast("interval minute")
        .cast("bigint")
        .alias("minutes"),
    ).distinct()
    summary = describe_integers(
        delays, ["changed_on"], "minutes", {"median_minutes": 50, "p99_minutes": 99}
    )
    return summary.withColumnsRenamed(
        {"count": "updates", "mean": "mean_minutes", "max": "max_minutes"}
    )
