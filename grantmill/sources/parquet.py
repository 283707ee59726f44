"""Helpers for writing Parquet tables."""

from typing import Any

from pyspark.sql import Column, DataFrame, Observation

from grantmill.sources.files import escape_glob, safe_overwrite_writer


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path``, overwriting any previous table, and read it back."""
    safe_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(escape_glob(path))


def write_partitioned(df: DataFrame, path: str, partition_col: str) -> DataFrame:
    """Like ``write_table``, but partition by ``partition_col`` to enable partition pruning."""
    safe_overwrite_writer(df, path).partitionBy(partition_col).parquet(path)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(escape_glob(path))
        .select(*df.columns)
    )


def write_with_metric(
    df: DataFrame, path: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Like ``write_table``, but also compute the aggregate ``metric`` in the same pass."""
    observation = Observation()
    written_df = write_table(df.observe(observation, metric.alias("total")), path)
    return written_df, observation.get["total"]
