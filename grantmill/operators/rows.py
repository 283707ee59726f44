"""DataFrame helpers for null handling, unions and construction."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def fill_nulls(df: DataFrame, value: str | int) -> DataFrame:
    """Replace nulls with ``value`` in every column whose type it can be cast to.

    Unlike ``DataFrame.fillna``, this casts the value, so 0 fills a string column with ``'0'``.
    """
    fill_value = F.lit(value)
    return df.withColumns(
        {f.name: F.coalesce(f.name, fill_value.try_cast(f.dataType)) for f in df.schema}
    )


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns`` (default: all columns).

    Unlike ``DataFrame.dropna``, this filter is pushed down to the scan. It also matches the filter
    Spark infers for join keys, so plan branches stay identical and reuse their shuffles.
    """
    return df.where(
        reduce(and_, [F.isnotnull(column) for column in columns or df.columns])
    )


def distinct_non_null(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Return the distinct combinations of ``columns`` that contain no nulls."""
    return drop_nulls(df.select(*columns)).distinct()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames that have the same column names."""
    return reduce(DataFrame.unionByName, dfs)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from unions and joins."""
    null_cols = [F.lit(None).cast(field.dataType).alias(field.name) for field in schema]
    return spark.range(1).select(*null_cols).where(F.lit(False))


def create_local_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame, such as a job summary, that can be read without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
