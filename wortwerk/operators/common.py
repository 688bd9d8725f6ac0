"""Small building blocks shared by several operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


MOST_BROADCAST = 100_000  # rows; a table of short rows of this size takes some megabytes


def broadcast_if_small(df: DataFrame, most: int = MOST_BROADCAST) -> DataFrame:
    """Mark a checkpointed or stored table of short rows for broadcast if it has few rows; else the join shuffles."""
    return F.broadcast(df) if df.count() <= most else df


def task_count(spark: SparkSession, rows: int, most: int) -> int:
    """Partitions for a shuffle of ``rows`` after which the data grows, so that no task gets many more than ``most`` rows.

    A shuffle with a given number of partitions keeps them. Otherwise Spark joins partitions that are small when they are
    shuffled, and tasks that make many rows of each one run out of memory and spill.
    """
    return max(rows // most, spark.sparkContext.defaultParallelism)


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (a total order; ties must be broken by the caller).

    Spark plans this as a per-partition group limit before the window, so only
    k rows per group and partition cross the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def sequential_ids(df: DataFrame, order: Sequence[Column], id_col: str = "id") -> DataFrame:
    """Number rows 0, 1, 2 ... in a total ``order`` without moving all rows into one task.

    The rows are range-partitioned and sorted, each partition's size is counted
    (one small row per partition), and a row's id is the rows before its
    partition plus its place inside it. The sorted rows are checkpointed first so
    both passes see the same partitions.
    """
    sorted_df = df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()) \
        .withColumn("_pid", F.spark_partition_id())
    sorted_df = sorted_df.checkpoint(eager=True)
    counts = sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"), F.min("_mid").alias("_m0"))
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_c").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
                           F.lit(0)))
    # One row per partition: bounded by the partition count, safe to broadcast.
    out = sorted_df.join(F.broadcast(offsets.select("_pid", "_off", "_m0")), "_pid")
    return out.withColumn(id_col, (F.col("_off") + F.col("_mid") - F.col("_m0")).cast("long")) \
        .drop("_pid", "_mid", "_off", "_m0")
