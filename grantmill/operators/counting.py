"""Counts and totals that use map-side partial aggregation before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.operators.joins import skew_join
from grantmill.operators.rows import drop_nulls


def count_by_key(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Count rows per key, excluding rows with a null in any key column."""
    return drop_nulls(df, *keys).groupBy(*keys).agg(F.count("*").alias(output_col))


def with_group_total(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` over each row's group, dropping rows with null keys.

    Aggregates and joins back because a window would move an entire group into one task.
    """
    df = drop_nulls(df, *keys)
    totals = df.groupBy(*keys).agg(F.sum(value_col).alias(output_col))
    return skew_join(df, totals, keys)
