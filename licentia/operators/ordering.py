"""Global sorting and row numbering without moving all data to a single partition."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from licentia.sources.scratch import materialize


def sort_globally(
    df: DataFrame, *order_by: Column | str, partitions: int | None = None
) -> DataFrame:
    """The rows sorted across ``partitions``, by default as many as Spark chooses.

    Ties are split by their input partition, so none can swamp a task.
    """
    tagged = df.withColumn("_origin", spark_partition_id())
    keys = [*order_by, "_origin"]
    partitioned = (
        tagged.repartitionByRange(partitions, *keys)
        if partitions
        else tagged.repartitionByRange(*keys)
    )
    return partitioned.sortWithinPartitions(*keys).drop("_origin")


def with_row_number(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Add ``number``, a consecutive zero-based row number in the given order.

    Rows are numbered within each sorted partition and materialized, so the numbers stay stable if an
    executor is lost. Offsets are then computed from just one row per partition and broadcast.
    """
    id_cols = {"_range": spark_partition_id(), "number": monotonically_increasing_id()}
    numbered = materialize(
        sort_globally(df, *order_by).withColumns(id_cols), "numbered"
    )
    partition_stats = numbered.groupBy("_range").agg(
        count("*").alias("rows"), F.min("number").alias("first")
    )
    rows_before = F.sum("rows").over(Window.orderBy("_range")) - col("rows")
    offsets = partition_stats.select(
        "_range", (rows_before - col("first")).alias("_shift")
    )
    renumbered = numbered.join(broadcast(offsets), "_range").withColumn(
        "number", col("number") + col("_shift")
    )
    return renumbered.drop("_range", "_shift")
