"""Top-k row selection per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from grantmill.operators.rows import drop_nulls


def top_k_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``k`` rows per group by ``order_by``, dropping rows with a null group key.

    ``rank_col`` optionally names a column for the 1-based rank. For ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``, each task trims its rows to ``k`` per group
    before the shuffle, so a hot group is never shuffled in full to a single task.
    """
    row_number_col = rank_col or "_place"
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    ranked = drop_nulls(df, *group_cols).withColumn(
        row_number_col, F.row_number().over(window)
    )
    return ranked.filter(F.col(row_number_col) <= k).drop("_place")


def latest_per_key(
    df: DataFrame, key: str, time_col: str, tie_breakers: Sequence[str] = ()
) -> DataFrame:
    """Return the latest row per key. ``tie_breakers`` sort ascending; nulls always sort last."""
    order_by = [F.desc_nulls_last(time_col), *map(F.asc_nulls_last, tie_breakers)]
    return top_k_per_group(df, [key], order_by, 1)
