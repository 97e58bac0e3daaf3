"""Consecutive numbering of rows in a given order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the rows are range-sorted across tasks, each task numbers its own rows,
and a table with one row per task (its size is the number of tasks, a proven
bound) supplies every task's starting offset.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.session import shared_dir


def with_position(df: DataFrame, order: list[str | Column], name: str = "position") -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order``."""
    shared_dir(df.sparkSession)
    # Materialised once so both uses below see the same task numbering.
    ranked = (
        df.orderBy(*order)
        .select("*", F.spark_partition_id().alias("_task"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint()
    )
    counts = ranked.groupBy("_task").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.select(
        "_task",
        "_first",
        (F.sum("_n").over(Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1))).alias("_before"),
    )
    return (
        ranked.join(F.broadcast(offsets), "_task")
        .withColumn(name, F.coalesce(F.col("_before"), F.lit(0)) + (F.col("_mid") - F.col("_first")) + 1)
        .drop("_task", "_mid", "_first", "_before")
    )
