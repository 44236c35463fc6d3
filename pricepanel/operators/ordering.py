"""Global ordering helpers that keep the work spread over the cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricepanel.session import reliable_checkpoint


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number") -> DataFrame:
    """Add 1-based consecutive row numbers in `order` without moving all rows to one task.

    The rows are range-partitioned and sorted by Spark, then stored once with a reliable
    checkpoint so that the sample-based partition boundaries are fixed. Each row's number is its
    position inside its partition plus the row count of the partitions before it; the per-partition
    counts form a table with one row per partition, which is safe to broadcast.
    The order must be total (unique tie-breakers) for the numbers to be deterministic.
    """
    sorted_df = (
        df.orderBy(*order)
        .withColumn("_pp_pid", F.spark_partition_id())
        .withColumn("_pp_mid", F.monotonically_increasing_id())
    )
    fixed = reliable_checkpoint(sorted_df)
    counts = fixed.groupBy("_pp_pid").agg(F.count(F.lit(1)).alias("_pp_n"), F.min("_pp_mid").alias("_pp_first"))
    # One row per partition: the running total over partitions is tiny.
    offsets = counts.select(
        "_pp_pid",
        "_pp_first",
        (F.sum("_pp_n").over(Window.orderBy("_pp_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_pp_off"),
    ).fillna(0, subset=["_pp_off"])
    return (
        fixed.join(F.broadcast(offsets), "_pp_pid")
        .withColumn(name, (F.col("_pp_mid") - F.col("_pp_first") + F.col("_pp_off") + 1).cast("long"))
        .drop("_pp_pid", "_pp_mid", "_pp_first", "_pp_off")
    )
