"""Skew-tolerant equi-joins. Null keys never match, and duplicate keys multiply rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on shared key columns, allowing a hot key's rows to be split across tasks.

    Adaptive query execution (AQE) splits a skewed partition only if both inputs come directly from
    a shuffle and no downstream operator relies on the join's partitioning. A join adjacent to an
    aggregation on the same key does not qualify and silently leaves the hot key in one task. Adding
    a hash-derived flag to the join key gives the join its own partitioning, so it always qualifies.
    The flag is almost always false, so it adds negligible size to a compressed shuffle.

    Spark still broadcasts a side that is small enough. In left, semi and anti joins only ``left``
    can be split, so it should be the skewed side.
    """
    keys = [on] if isinstance(on, str) else list(on)
    for key in keys:
        if left.schema[key].dataType != right.schema[key].dataType:
            raise TypeError(f"the key {key} must have the same type on both sides")
    hash_flag = F.hash(*keys) == 0
    joined = left.withColumn("_key_hash", hash_flag).join(
        right.withColumn("_key_hash", hash_flag), [*keys, "_key_hash"], how
    )
    return joined.drop("_key_hash")


def join_keeping_keys(
    left: DataFrame, right: DataFrame, left_on: str, right_on: str, how: str = "inner"
) -> DataFrame:
    """Join on differently named key columns and keep both in the result."""
    joined = skew_join(
        left.withColumn("_key", F.col(left_on)),
        right.withColumn("_key", F.col(right_on)),
        "_key",
        how,
    )
    return joined.drop("_key")


def join_with_suffixes(
    left: DataFrame,
    right: DataFrame,
    on: str,
    how: str = "inner",
    suffixes: tuple[str, str] = ("_x", "_y"),
) -> DataFrame:
    """Join on a shared key, appending each side's suffix to overlapping non-key columns."""
    overlapping = (set(left.columns) & set(right.columns)) - {on}
    left_suffix, right_suffix = suffixes
    return skew_join(
        left.withColumnsRenamed({name: name + left_suffix for name in overlapping}),
        right.withColumnsRenamed({name: name + right_suffix for name in overlapping}),
        on,
        how,
    )
