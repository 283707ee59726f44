"""Strict reader for zipped release files, with optional record numbering.

A ZIP member is not splittable, so one task per archive decompresses it, splits it into
record-aligned blocks and spools them to the shared staging directory. Spark then repartitions the
block index, so parsing, type conversion and all downstream work run across the cluster. Each task
holds one block in memory at a time. A table delivered as a directory of archives is also
decompressed in parallel.
"""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StructField, StructType

from grantmill.sources.blocks import (
    split_into_blocks,
    header_names,
    load_block,
    naming_file,
    open_bytes,
    parse_block,
    spool_blocks,
)
from grantmill.sources.files import list_data_files, qualify_path
from grantmill.sources.parquet import write_with_metric
from grantmill.sources.schemas import NULL_VALUES
from grantmill.sources.staging import new_staging_path

BLOCK_BYTES = 4 << 20

_MAX_BLOCKS_PER_TASK = 64
_INDEX_SCHEMA = """first_record long, records long, spool string, offset long, length long,
    file_no long, block_no long"""


def read_records(
    spark: SparkSession,
    path: str,
    schema: StructType,
    member: str,
    position: str | None = None,
    optional: Sequence[str] = (),
    missing_words: Sequence[str] = NULL_VALUES,
    block_bytes: int = BLOCK_BYTES,
    work_dir: str | None = None,
) -> DataFrame:
    """Read quoted TSV records, matching the columns of ``schema`` by header name.

    ``path`` is a ZIP archive containing ``member``, or a directory of such archives. If
    ``position`` is given, a column of that name is prepended with the 0-based record index across
    all archives in name order. Empty values and ``missing_words`` are read as null.

    A missing member, a missing column not listed in ``optional`` or a malformed record fails the
    job with the file name, because skipping a record would shift every later position.

    Files are split eagerly, regardless of size, so a missing member, missing column or unclosed
    quote fails during this call. The returned DataFrame reads from ``work_dir``, which defaults to
    a path in the staging directory.
    """
    uris = [file.uri for file in list_data_files(spark, path)]
    if not uris:
        raise FileNotFoundError(f"{path} holds no files")
    required_cols = [name for name in schema.names if name not in optional]
    arrow_schema = to_arrow_schema(schema)
    work_dir = qualify_path(spark, work_dir or new_staging_path(spark, "blocks"))

    def split_archive(file_no: int) -> Iterator[pa.RecordBatch]:
        with naming_file(uris[file_no]), open_bytes(uris[file_no], member) as stream:
            entries = spool_blocks(
                split_into_blocks(stream, required_cols, block_bytes), work_dir
            )
            for block_no, entry in enumerate(entries):
                entry |= {"file_no": file_no, "block_no": block_no}
                yield pa.RecordBatch.from_pylist([entry])

    file_numbers_df = spark.range(len(uris), numPartitions=len(uris)).toDF("file_no")
    index_df = _flat_map_rows(file_numbers_df, split_archive, _INDEX_SCHEMA)
    index_df, num_blocks = write_with_metric(
        index_df, f"{work_dir}/index", F.count("*")
    )
    record_offsets = _file_record_offsets(index_df, len(uris)) if position else None

    def read_block(file_no: int, **entry: int | str) -> Iterator[pa.RecordBatch]:
        block = load_block(**entry)
        with naming_file(uris[file_no]):
            table = parse_block(block, arrow_schema, missing_words)
        if position:
            start_position = record_offsets[file_no] + block.first_record
            table = table.add_column(
                0, position, [start_position + np.arange(block.records)]
            )
        yield from table.to_batches()

    position_fields = [StructField(position, LongType())] if position else []
    return _flat_map_rows(
        _partition_blocks(index_df, num_blocks),
        read_block,
        StructType([*position_fields, *schema]),
    )


def group_archives_by_header(
    spark: SparkSession, path: str, member: str
) -> dict[tuple[str, ...], list[str]]:
    """Group the archives at ``path`` by the header of their ``member``, in name order.

    Tasks read only the start of each member.
    """
    uris = [file.uri for file in list_data_files(spark, path)]

    def read_header(file_no: int) -> Iterator[pa.RecordBatch]:
        with naming_file(uris[file_no]), open_bytes(uris[file_no], member) as stream:
            header = pa.array([header_names(stream)], pa.list_(pa.string()))
        yield pa.record_batch({"file_no": [file_no], "header": header})

    num_tasks = min(len(uris) // 64 + 1, spark.sparkContext.defaultParallelism)
    file_numbers_df = spark.range(len(uris), numPartitions=num_tasks).toDF("file_no")
    headers_df = _flat_map_rows(
        file_numbers_df, read_header, "file_no long, header array<string>"
    )
    groups_df = headers_df.groupBy("header").agg(
        F.sort_array(F.collect_list("file_no")).alias("files")
    )
    sorted_groups = sorted(groups_df.collect(), key=lambda group: group.files)
    return {
        tuple(header): [uris[file_no] for file_no in files]
        for header, files in sorted_groups
    }


def _file_record_offsets(index_df: DataFrame, num_files: int) -> np.ndarray:
    """Return each file's record offset: the total record count of all preceding files."""
    counts = np.zeros(num_files, np.int64)
    if num_files > 1:
        for file_no, num_records in (
            index_df.groupBy("file_no").sum("records").collect()
        ):
            counts[file_no] = num_records
    return np.cumsum(counts) - counts


def _partition_blocks(index_df: DataFrame, num_blocks: int) -> DataFrame:
    """Repartition the block index so that each task reads contiguous ranges of blocks."""
    parallelism = index_df.sparkSession.sparkContext.defaultParallelism
    blocks_per_task = max(
        min(math.ceil(num_blocks / parallelism), _MAX_BLOCKS_PER_TASK), 1
    )
    partition_id = F.expr(f"file_no + block_no div {blocks_per_task}").cast("int")
    return index_df.repartitionById(
        max(math.ceil(num_blocks / blocks_per_task), 1), partition_id
    ).drop("block_no")


def _flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Flat-map ``func`` over ``df`` on the executors, passing each row as keyword arguments."""

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield from func(**row)

    return df.mapInArrow(map_batches, schema)
