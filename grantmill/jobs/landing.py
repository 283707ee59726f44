"""Land a release's files as typed Parquet tables, so downstream jobs need not decompress them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from grantmill.operators.rows import create_local_df
from grantmill.session import run_concurrently
from grantmill.sources.archives import group_archives_by_header, read_records
from grantmill.sources.files import (
    exists,
    fingerprint,
    list_data_files,
    read_json,
    write_json,
)
from grantmill.sources.parquet import write_with_metric
from grantmill.sources.receipts import is_up_to_date, read_manifest, write_manifest
from grantmill.sources.release import table_path
from grantmill.sources.schemas import (
    EXTRA_FIELDS_COL,
    NULL_VALUES,
    POSITION_COL,
    SOURCE_TABLES,
    SourceTable,
)
from grantmill.sources.staging import Scratch
from grantmill.sources.tsv import group_files_by_header, read_tsv

# Lists the input fingerprint each table must match for the landing to be complete.
_MANIFEST = "_LANDING.json"


def land_release(
    spark: SparkSession,
    input_dir: str,
    tables_dir: str,
    missing_words: Sequence[str] = NULL_VALUES,
    required_only: bool = False,
    further_columns: bool = False,
) -> DataFrame:
    """Ingest the 11 archives and two lookups in ``input_dir`` as 13 tables in ``tables_dir``.

    Any table may also be delivered uncompressed, e.g. ``patent.tsv`` instead of ``patent.tsv.zip``.
    An uncompressed file is splittable, whereas a single task has to decompress an archive. If both
    exist, the archive takes precedence.

    Complete tables whose input fingerprint still matches are skipped, so rerunning an interrupted
    job lands only the unfinished ones. Any other existing table is overwritten. With
    ``required_only``, columns used only by analyses are omitted. With ``further_columns``, any
    extra named columns in the inventor file and the lookups are kept as strings.

    Returns ``row_count`` and ``null_count`` for each ``table_name`` and ``column_name``.
    """
    tables = {
        name: table.required_part() if required_only else table
        for name, table in SOURCE_TABLES.items()
    }
    sources = {
        name: _find_source_file(spark, input_dir, table)
        for name, table in tables.items()
    }
    extra_columns = {
        name: _get_extra_columns(spark, table, sources[name]) if further_columns else []
        for name, table in tables.items()
    }
    null_values = sorted(missing_words)
    fingerprints = {
        name: fingerprint(
            spark,
            [sources[name]],
            table.schema.json(),
            null_values,
            *extra_columns[name],
        )
        for name, table in tables.items()
    }
    manifest_path = f"{tables_dir}/{_MANIFEST}"
    if read_json(spark, manifest_path) != fingerprints:
        write_json(spark, manifest_path, fingerprints)

    def land_table(name: str) -> list[tuple]:
        target = table_path(tables_dir, name)
        counts = read_manifest(spark, target, fingerprints[name])
        if counts is None:
            counts = _land_file(
                spark,
                tables[name],
                extra_columns[name],
                sources[name],
                target,
                null_values,
            )
            write_manifest(spark, target, fingerprints[name], counts)
        return [
            (name, column, counts["rows"], nulls)
            for column, nulls in counts["nulls"].items()
        ]

    table_summaries = run_concurrently(spark, land_table, tables, at_once=len(tables))
    summary_rows = [row for summary in table_summaries for row in summary]
    schema = "table_name string, column_name string, row_count long, null_count long"
    return create_local_df(spark, summary_rows, schema)


def require_complete_landing(spark: SparkSession, tables_dir: str) -> None:
    """Raise if the landing in ``tables_dir`` is incomplete, since it may mix two releases.

    Tables that were not written by ``land_release`` are accepted without validation.
    """
    fingerprints = read_json(spark, f"{tables_dir}/{_MANIFEST}")
    if fingerprints is None:
        return
    incomplete_tables = [
        name
        for name in SOURCE_TABLES
        if not is_up_to_date(
            spark, table_path(tables_dir, name), fingerprints.get(name, "")
        )
    ]
    if incomplete_tables:
        raise RuntimeError(
            f"the landing in {tables_dir} still lacks {', '.join(incomplete_tables)}"
        )


def _find_source_file(spark: SparkSession, input_dir: str, table: SourceTable) -> str:
    unzipped_names = [name.removesuffix(".zip") for name in table.file_names]
    for path in (
        f"{input_dir}/{name}" for name in [*table.file_names, *unzipped_names]
    ):
        if exists(spark, path) and list_data_files(spark, path):
            return path
    raise FileNotFoundError(f"{input_dir} lacks {' or '.join(table.file_names)}")


def _get_archive_member(source: str) -> str | None:
    file_name = source.rpartition("/")[2]
    return file_name.removesuffix(".zip") if file_name.endswith(".zip") else None


def _get_extra_columns(
    spark: SparkSession, table: SourceTable, source: str
) -> list[str]:
    if not table.open_ended:
        return []
    if member := _get_archive_member(source):
        headers = group_archives_by_header(spark, source, member)
    else:
        headers = group_files_by_header(spark, source)
    names = dict.fromkeys(name for header in headers for name in header)
    return [name for name in names if name and name not in table.schema.names]


def _land_file(
    spark: SparkSession,
    table: SourceTable,
    extra_columns: Sequence[str],
    source: str,
    target: str,
    missing_words: Sequence[str],
) -> dict:
    """Write one table, counting its rows and nulls in the same pass."""
    extra_fields = [StructField(name, StringType()) for name in extra_columns]
    schema = StructType([*table.schema, *extra_fields])
    options = {
        "position": POSITION_COL if table.numbered else None,
        "optional": [*table.optional, *extra_columns],
        "missing_words": missing_words,
    }
    with Scratch(spark, "landing") as scratch:
        if member := _get_archive_member(source):
            work_dir = scratch.new_path("blocks")
            records = read_records(
                spark, source, schema, member, work_dir=work_dir, **options
            )
        else:
            records = read_tsv(spark, source, schema, **options)
        if extra_columns:
            # Extra column names may contain any character, so use positional aliases.
            base_columns = table.stored_schema.names
            aliases = [f"_{n}" for n in range(len(extra_columns))]
            extra_struct = (
                F.struct(*aliases)
                .cast(StructType(extra_fields))
                .alias(EXTRA_FIELDS_COL)
            )
            records = records.toDF(*base_columns, *aliases).select(
                *base_columns, extra_struct
            )
        null_count_exprs = [
            F.count_if(F.isnull(column)) for column in table.schema.names
        ]
        _, (row_count, *null_counts) = write_with_metric(
            records, target, F.array(F.count("*"), *null_count_exprs)
        )
    return {"rows": row_count, "nulls": dict(zip(table.schema.names, null_counts))}
