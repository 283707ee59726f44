"""Read and write TSV files that each have a header row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType, StringType, StructField, StructType

from grantmill.functions.fields import split_raw_fields, unquote_field
from grantmill.operators.ordering import to_global_index
from grantmill.operators.rows import create_empty_df, union_all
from grantmill.session import run_concurrently
from grantmill.sources.blocks import header_names, naming_file, require_columns
from grantmill.sources.files import list_data_files, open_start, safe_overwrite_writer
from grantmill.sources.schemas import NULL_VALUES
from grantmill.sources.text_records import MALFORMED, decoded_file_path, find_records

_WRITE_OPTIONS = {
    "sep": "\t",
    "header": True,
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "extension": "tsv",
    "lineSep": "\n",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # The writer quotes a first field that starts with the comment character ("#" by default).
    "comment": '"',
}

# Part files are numbered with five digits, so beyond this their names no longer sort in order.
_MAX_ORDERED_FILES = 100_000

# Header reads are I/O-bound.
_MAX_CONCURRENT_HEADER_READS = 32


def write_tsv(df: DataFrame, folder: str, quote_empty: bool = False) -> None:
    """Write UTF-8 TSV files with headers, overwriting any previous export in ``folder``.

    Only values containing a tab, line break or quote are quoted. Both null and ``''`` are written
    as empty fields, unless ``quote_empty`` is set to quote empty strings.
    """
    writer = safe_overwrite_writer(df, folder).options(**_WRITE_OPTIONS)
    writer.csv(folder, emptyValue='""' if quote_empty else "")


def write_ordered_tsv(
    df: DataFrame,
    folder: str,
    sort_cols: Sequence[Column | str],
    files: int | None = None,
    quote_empty: bool = False,
) -> None:
    """Write TSV files that are globally sorted by ``sort_cols`` when read in file name order.

    Each task sorts and writes one range partition. Without ``files``, Spark sizes them to the data.
    """
    max_files = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    if max_files > _MAX_ORDERED_FILES:
        raise ValueError(
            f"ask for at most {_MAX_ORDERED_FILES} files; more would not sort by name"
        )
    partitioned = (
        df.repartitionByRange(files, *sort_cols)
        if files
        else df.repartitionByRange(*sort_cols)
    )
    write_tsv(partitioned.sortWithinPartitions(*sort_cols), folder, quote_empty)


def read_tsv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    missing_words: Sequence[str] = NULL_VALUES,
    position: str | None = None,
    optional: Sequence[str] = (),
    keep_quoted: bool = False,
) -> DataFrame:
    """Read a TSV file or folder, resolving the columns of ``schema`` against each file's header.

    Large files are split by ``spark.sql.files.maxPartitionBytes`` like any text input, even when
    quoted values contain line breaks. Any file system and compression codec Spark reads is supported.
    Extra columns and blank lines are ignored, and an empty folder yields no records.

    If ``position`` is given, a leading column of that name holds a 0-based record index across the
    files in name order. This requires staging the lines in shared storage. Empty values and
    ``missing_words`` are read as null; with ``keep_quoted``, only when they are unquoted.

    Fails eagerly, naming the file, on a missing column that is not ``optional`` or on the first
    record from ``find_malformed_records``. Values from ``find_cast_errors`` fail lazily, when read.
    """
    groups = group_files_by_header(spark, path)
    for header, uris in groups.items():
        with naming_file(uris[0]):
            require_columns(
                header, [name for name in schema.names if name not in optional]
            )

    def read_group(header: Sequence[str]) -> DataFrame:
        valid, malformed = find_records(
            spark, groups[header], header, numbered=bool(position)
        )
        if first := malformed.orderBy("file", "line").first():
            raise ValueError(
                f"{first.file}: malformed record in line {first.line}: {first.fault}"
            )
        parsed = _parse_fields(valid, header, schema.names, missing_words, keep_quoted)
        typed_cols = [
            _cast_or_raise(F.col(f"_{i}"), field) for i, field in enumerate(schema)
        ]
        return parsed.select(
            *valid.drop("text").columns, F.struct(*typed_cols).alias("values")
        )

    dfs = [read_group(header) for header in groups if header]
    if not dfs:
        index_cols = [F.lit(0).cast("long").alias(position)] if position else []
        return create_empty_df(spark, schema).select(*index_cols, "*")
    if not position:
        return union_all(dfs).select("values.*")
    numbered = to_global_index(
        union_all(dfs).withColumn("file", decoded_file_path()), "file", "record"
    )
    return numbered.select(F.col("record").alias(position), "values.*")


def find_malformed_records(spark: SparkSession, path: str) -> DataFrame:
    """Return every record at ``path`` that ``read_tsv`` rejects, so all can be fixed in one pass.

    Each row has the ``file``, the 1-based starting ``line``, and the error in ``fault``: a wrong
    field count, a stray or unclosed quote, or invalid UTF-8.
    """
    groups = group_files_by_header(spark, path).items()
    empty_df = create_empty_df(spark, MALFORMED)
    return union_all(
        [
            empty_df,
            *(
                find_records(spark, uris, header).malformed
                for header, uris in groups
                if header
            ),
        ]
    )


def find_cast_errors(
    spark: SparkSession,
    path: str,
    schema: StructType,
    missing_words: Sequence[str] = NULL_VALUES,
) -> DataFrame:
    """Return every value that ``read_tsv`` cannot cast to its column's type in ``schema``.

    Each row has the ``file``, the 1-based ``record`` number excluding the header, the ``column``
    and the ``value``. Malformed records count toward the numbering but are not checked, and columns
    missing from a file are skipped. Numbering requires staging the lines in shared storage.
    """
    error_schema = "file string, record long, column string, value string"
    error_dfs = [create_empty_df(spark, StructType.fromDDL(error_schema))]
    for header, uris in group_files_by_header(spark, path).items():
        fields = [
            field
            for field in schema
            if field.name in header and field.dataType != StringType()
        ]
        if not fields:
            continue
        valid = find_records(spark, uris, header, numbered=True).sound
        parsed = _parse_fields(
            valid, header, [field.name for field in fields], missing_words
        )
        error_cols = [
            _cast_error(F.col(f"_{i}"), field) for i, field in enumerate(fields)
        ]
        exploded_errors = F.inline(F.array_compact(F.array(*error_cols)))
        error_dfs.append(
            parsed.select(decoded_file_path().alias("file"), "record", exploded_errors)
        )
    return union_all(error_dfs)


def group_files_by_header(
    spark: SparkSession, path: str
) -> dict[tuple[str, ...], list[str]]:
    """Group the files at ``path`` by header, in name order. Only the start of each file is read."""

    def read_header(uri: str) -> tuple[str, ...]:
        with naming_file(uri), open_start(spark, uri) as stream:
            return tuple(header_names(stream))

    uris = [file.uri for file in list_data_files(spark, path)]
    groups = {}
    for uri, header in zip(
        uris, run_concurrently(spark, read_header, uris, _MAX_CONCURRENT_HEADER_READS)
    ):
        groups.setdefault(header, []).append(uri)
    return groups


def _parse_fields(
    records: DataFrame,
    header: Sequence[str],
    columns: Sequence[str],
    missing_words: Sequence[str],
    keep_quoted: bool = False,
) -> DataFrame:
    """Replace ``text`` with the string values of ``columns``, aliased ``_0``, ``_1`` and so on."""
    null_tokens = ["", *missing_words]
    if not keep_quoted:
        null_tokens += ['"' + token.replace('"', '""') + '"' for token in null_tokens]

    def extract_field(name: str) -> Column:
        if name not in header:
            return F.lit(None).cast("string")
        field = F.get("fields", header.index(name))
        return F.when(~field.isin(null_tokens), unquote_field(field))

    # Splitting on every tab is much faster, and is correct unless a value contains a tab.
    split_df = records.withColumn("pieces", F.split("text", "\t"))
    field_count_matches = F.size("pieces") == len(header)
    fields = F.when(field_count_matches, F.col("pieces")).otherwise(
        split_raw_fields(F.col("text"))
    )
    return split_df.withColumn("fields", fields).select(
        *records.drop("text").columns,
        *(extract_field(name).alias(f"_{i}") for i, name in enumerate(columns)),
    )


def _try_cast(text: Column, field: StructField) -> Column:
    """Cast ``text`` to the type of ``field``, returning null for invalid input."""
    value = text.try_cast(field.dataType)
    if isinstance(field.dataType, FractionalType):
        # Reject type suffixes: the JVM would parse "12D" as 12.
        return F.when(~text.rlike("[0-9.][DdFf]"), value)
    return value


def _cast_or_raise(text: Column, field: StructField) -> Column:
    if field.dataType == StringType():
        return text.alias(field.name)
    suffix = f" in column {field.name} is no {field.dataType.simpleString()}"
    message = F.concat(
        decoded_file_path(), F.lit(": malformed record: "), text, F.lit(suffix)
    )
    value = F.coalesce(_try_cast(text, field), F.raise_error(message))
    return F.when(text.isNotNull(), value).alias(field.name)


def _cast_error(text: Column, field: StructField) -> Column:
    error = F.struct(F.lit(field.name).alias("column"), text.alias("value"))
    return F.when(text.isNotNull() & _try_cast(text, field).isNull(), error)
