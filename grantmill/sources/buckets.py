"""Tables hash-partitioned by key, so that key lookups benefit from partition pruning."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from grantmill.session import task_count
from grantmill.sources.files import escape_glob

BUCKET_COL = "_bucket"


def hash_bucket(key: Sequence[str], num_buckets: int) -> Column:
    return F.pmod(F.hash(*key), F.lit(num_buckets))


def collect_bucket_ids(rows: DataFrame, bucket_expr: Column) -> list[int]:
    return rows.agg(F.collect_set(bucket_expr)).first()[0]


def write_buckets(rows: DataFrame, path: str, *subpartition_cols: str) -> list[int]:
    """Write ``rows`` partitioned by ``BUCKET_COL``, overwriting only the affected partitions.

    Returns the IDs of the buckets written. AQE splits a large bucket across several tasks.
    """
    observation = Observation()
    bucket_ids_agg = F.collect_set(BUCKET_COL).alias("touched")
    rebalanced_df = rows.hint("rebalance", BUCKET_COL).observe(
        observation, bucket_ids_agg
    )
    writer = rebalanced_df.write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.partitionBy(BUCKET_COL, *subpartition_cols).parquet(path)
    return observation.get["touched"]


class BucketedLookup:
    """A lookup table written once to a new ``path``, for repeated small joins on ``key``."""

    def __init__(self, rows: DataFrame, key: str, path: str):
        self.bucket = hash_bucket([key], task_count(rows.sparkSession))
        bucketed_df = rows.withColumn(BUCKET_COL, self.bucket)
        bucketed_df.hint("rebalance", BUCKET_COL).write.partitionBy(BUCKET_COL).parquet(
            path
        )
        self._stored = rows.sparkSession.read.schema(bucketed_df.schema).parquet(
            escape_glob(path)
        )

    def within(self, bucket_ids: Collection[int]) -> DataFrame:
        return self._stored.filter(F.col(BUCKET_COL).isin(*bucket_ids)).drop(BUCKET_COL)

    def around(self, rows: DataFrame) -> DataFrame:
        """Return the lookup table pruned to the buckets that can match the keys in ``rows``."""
        return self.within(collect_bucket_ids(rows, self.bucket))
