"""Running totals over groups that are too large for one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_exclusive_prefix_sum(
    df: DataFrame,
    value_col: str,
    output_col: str,
    *,
    group: Sequence[str],
    block: Column,
    order: Sequence[str],
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_col`` over the preceding rows of each ``group``.

    ``block`` splits a group into contiguous ranges and must be non-decreasing in ``order``. Blocks
    are summed in parallel, and the group-wide window processes only one row per block. Neither the
    group keys nor the block may be null.
    """
    df = df.withColumn("_block", block)
    block_keys = [*group, "_block"]
    frame = (Window.unboundedPreceding, -1)
    block_window = Window.partitionBy(*group).orderBy("_block").rowsBetween(*frame)
    row_window = Window.partitionBy(*block_keys).orderBy(*order).rowsBetween(*frame)

    totals = df.groupBy(*block_keys).agg(F.sum(value_col).alias("_total"))
    offsets = totals.select(
        *block_keys, F.sum("_total").over(block_window).alias("_base")
    )
    summed = df.withColumn(output_col, F.sum(value_col).over(row_window)).join(
        offsets, block_keys
    )
    prefix_sum = F.zeroifnull(output_col) + F.zeroifnull("_base")
    return summed.withColumn(output_col, prefix_sum).drop("_block", "_base")
