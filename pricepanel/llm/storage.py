"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricepanel.session import scratch_path

ROW = "pricepanel_stored_row"


def stored(df: DataFrame, label: str, by: str | None = None) -> DataFrame:
    """`df` written once as Parquet under the shared checkpoint folder and read back.

    Later steps then read only the columns they need, and a lost executor costs no recomputation.
    With `by`, each value of that column has a folder of its own and can be read alone.
    """
    path = scratch_path(df.sparkSession, label)
    writer = df.write.partitionBy(by) if by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, label: str) -> DataFrame:
    """`df` stored with a number of its own on every row, `ROW`, which stays the same in all later reads.

    It tells rows apart that share an id, or have none. `df` must not have a column of that name.
    """
    return stored(df.withColumn(ROW, F.monotonically_increasing_id()), label)
