"""Shared helpers for corpus operators: word patterns, document keys and scratch space."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantmill.operators.joins import skew_join
from grantmill.sources.staging import Scratch

WORD = r"[^\x20\x09-\x0D]+"

# Regex template that matches a text up to the end of its n-th word.
FIRST_WORDS_PATTERN = rf"\A(?:\s*+{WORD}+){{%d}}+"

# Composite key that identifies a document and defines the corpus sort order; see ``with_key``.
DOC_KEY = ["id_order", "text_hash"]

_NULL_ID_SENTINEL = 2**63 - 1
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def text_or_empty() -> Column:
    return F.coalesce("text", F.lit(""))


def content_hash() -> Column:
    """Return the SHA-256 of ``text`` as bytes. Null text is hashed as the empty string."""
    return F.unhex(F.sha2(text_or_empty(), 256))


def with_key(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``DOC_KEY`` and ``columns``.

    The key consists of ``doc_id``, with nulls sorting last, and a hash of the text. It is never
    null, and it distinguishes texts with the same id or no id. Only duplicate rows share a key.
    """
    id_order = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    text_hash = F.xxhash64(F.isnull("doc_id"), "text")
    return docs.select(
        id_order.alias("id_order"), text_hash.alias("text_hash"), *columns
    )


def pack_rows(docs: DataFrame) -> DataFrame:
    """Select ``DOC_KEY`` and pack each row into a ``doc`` struct to avoid column name collisions."""
    return with_key(docs, F.struct("*").alias("doc"))


def keep_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is in ``keys``, deduplicated by key."""
    matched = pack_rows(docs).join(keys.select(*DOC_KEY), DOC_KEY, "left_semi")
    return matched.dropDuplicates(DOC_KEY).select("doc.*")


def drop_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in ``keys``."""
    return skew_join(
        pack_rows(docs), keys.select(*DOC_KEY), DOC_KEY, "left_anti"
    ).select("doc.*")


def null_safe_key(column: Column | str) -> Column:
    """Wrap ``column`` as a join key in which nulls compare equal."""
    return F.array(column)


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Scratch]:
    """Yield a ``Scratch`` whose jobs delete their shuffle files as soon as they finish.

    Every job in a workspace writes a table, so its shuffle files are never read again. If cleanup
    were left to the garbage collector, successive passes over the corpus would fill local disks.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        with Scratch(spark, label) as scratch:
            yield scratch
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
