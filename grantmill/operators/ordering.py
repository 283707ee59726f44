"""Consecutive global row numbers, without shuffling the table into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantmill.sources.staging import Store, stage


def with_global_index(
    df: DataFrame,
    order_by: Sequence[Column | str],
    index_col: str,
    store: Store = stage,
) -> DataFrame:
    """Add a 0-based row index following ``order_by``, which should have no ties.

    Rows are range-partitioned, sorted and materialized in ``store``. Range bounds are sampled, so
    only a materialized sort gives the same partitions to every downstream read and task retry.
    """
    sorted_df = df.orderBy(*order_by).withColumns(
        {"_range": F.spark_partition_id(), index_col: F.monotonically_increasing_id()}
    )
    return to_global_index(store(sorted_df, "sorted"), "_range", index_col).drop(
        "_range"
    )


def to_global_index(
    df: DataFrame, partition_col: str, index_col: str, size_expr: Column | None = None
) -> DataFrame:
    """Convert ``index_col``, consecutive within each partition, to a global 0-based index.

    ``partition_col`` identifies a file or Spark partition; these are numbered in ascending order.
    The aggregate ``size_expr`` gives how many indices a partition spans, by default one per row.
    Only one row per partition goes through the running total and the broadcast.
    """
    size_expr = F.count("*") if size_expr is None else size_expr
    partition_stats = df.groupBy(partition_col).agg(
        size_expr.alias("_length"), F.min(index_col).alias("_start")
    )
    global_start = F.sum("_length").over(Window.orderBy(partition_col)) - F.col(
        "_length"
    )
    offsets = partition_stats.select(
        partition_col, (global_start - F.col("_start")).alias("_shift")
    )
    reindexed = df.join(F.broadcast(offsets), partition_col).withColumn(
        index_col, F.col(index_col) + F.col("_shift")
    )
    return reindexed.select(*df.columns)
