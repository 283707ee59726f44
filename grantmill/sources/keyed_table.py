"""A Parquet table bucketed by key, where an upsert rewrites only the affected buckets."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from grantmill.operators.joins import skew_join
from grantmill.operators.rows import create_empty_df
from grantmill.session import task_count
from grantmill.sources.buckets import (
    BUCKET_COL,
    hash_bucket,
    collect_bucket_ids,
    write_buckets,
)
from grantmill.sources.files import escape_glob, read_json, write_json
from grantmill.sources.staging import Scratch

_VERSION = "_version"


class _Commit(NamedTuple):
    """Commit metadata. ``versions`` holds each bucket's current version: 0, 1, or None if empty."""

    number: int
    batch_id: int | None
    schema: str
    key: list[str]
    versions: list[int | None]


class KeyedTable:
    """A single-writer table with upserts by key. Keys need not be unique but must not be null.

    Each bucket is a plain Parquet directory. An upsert writes the next version of a bucket next to
    the current one, then commits by writing a marker. As a result, a failed write leaves the table
    unchanged, a reader's snapshot survives the next upsert, and at most two versions are stored.

    The first upsert fixes the number of buckets at the session's number of shuffle partitions.
    """

    def __init__(
        self, spark: SparkSession, folder: str, schema: str, key: Sequence[str]
    ):
        self._spark = spark
        self._folder = folder
        self._schema_text = schema
        self._schema = StructType.fromDDL(schema)
        self._key = list(key)

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "KeyedTable":
        """Open an existing table, using the schema and key from its last commit."""
        last_commit = _read_last_commit(spark, folder)
        if last_commit is None:
            raise FileNotFoundError(f"{folder} holds no table")
        return cls(spark, folder, last_commit.schema, last_commit.key)

    def exists(self) -> bool:
        return self._last().number >= 0

    def last_batch(self) -> int | None:
        return self._last().batch_id

    def has_batch(self, batch_id: int) -> bool:
        """Return whether this streaming micro-batch has already been committed."""
        last_batch_id = self.last_batch()
        return last_batch_id is not None and batch_id <= last_batch_id

    def read(self) -> DataFrame:
        """Read the table as of the last commit."""
        versions = self._last().versions
        return self._read_buckets(versions, range(len(versions)))

    def read_keys_of(self, rows: DataFrame) -> DataFrame:
        """Return the stored rows matching the keys in ``rows``, scanning only their buckets."""
        versions = self._last().versions
        keys_df = rows.to(StructType([self._schema[name] for name in self._key]))
        existing_df = self._read_buckets(
            versions, collect_bucket_ids(keys_df, hash_bucket(self._key, len(versions)))
        )
        return skew_join(existing_df, keys_df.distinct(), self._key, "left_semi")

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Insert ``rows``, replacing all stored rows with the same keys. Evaluates ``rows`` once."""
        last_commit = self._last()
        rows = rows.to(self._schema)
        if last_commit.number < 0:
            versions = self._write_buckets(last_commit.versions, rows)
        else:
            with Scratch(self._spark, "upsert") as scratch:
                bucket_ids_agg = F.collect_set(
                    hash_bucket(self._key, len(last_commit.versions))
                )
                rows, bucket_ids = scratch.stage_measured(rows, "rows", bucket_ids_agg)
                existing_df = self._read_buckets(last_commit.versions, bucket_ids)
                keys_df = rows.select(*self._key)
                unchanged_df = skew_join(
                    existing_df, keys_df.distinct(), self._key, "left_anti"
                )
                versions = self._write_buckets(
                    last_commit.versions, unchanged_df.unionByName(rows)
                )

        batch_id = last_commit.batch_id if batch_id is None else batch_id
        commit = last_commit._replace(
            number=last_commit.number + 1, batch_id=batch_id, versions=versions
        )
        write_json(
            self._spark,
            _commit_marker_path(self._folder, commit.number),
            commit._asdict(),
        )

    def _last(self) -> _Commit:
        initial_versions = [None] * task_count(self._spark)
        initial_commit = _Commit(
            -1, None, self._schema_text, self._key, initial_versions
        )
        return _read_last_commit(self._spark, self._folder) or initial_commit

    def _read_buckets(
        self, versions: list[int | None], bucket_ids: Iterable[int]
    ) -> DataFrame:
        paths = [
            escape_glob(
                f"{self._folder}/{BUCKET_COL}={bucket_id}/{_VERSION}={versions[bucket_id]}"
            )
            for bucket_id in bucket_ids
            if versions[bucket_id] is not None
        ]
        if not paths:
            return create_empty_df(self._spark, self._schema)
        return self._spark.read.schema(self._schema).parquet(*paths)

    def _write_buckets(
        self, versions: list[int | None], rows: DataFrame
    ) -> list[int | None]:
        """Write ``rows`` as the next version of their buckets and return every bucket's version."""
        next_versions = [int(version == 0) for version in versions]
        bucketed_df = rows.withColumn(BUCKET_COL, hash_bucket(self._key, len(versions)))
        bucketed_df = bucketed_df.withColumn(
            _VERSION, F.get(F.lit(next_versions), F.col(BUCKET_COL))
        )
        written_buckets = set(write_buckets(bucketed_df, self._folder, _VERSION))
        return [
            next_versions[i] if i in written_buckets else version
            for i, version in enumerate(versions)
        ]


def _commit_marker_path(folder: str, number: int) -> str:
    """Return the marker path. Two names alternate so a partial write preserves the prior commit."""
    return f"{folder}/_COMMIT-{number % 2}.json"


def _read_last_commit(spark: SparkSession, folder: str) -> _Commit | None:
    markers = [
        read_json(spark, _commit_marker_path(folder, number)) for number in (0, 1)
    ]
    return max((_Commit(**marker) for marker in markers if marker), default=None)
