"""Executor-side helpers that split archives into blocks, then spool and parse the blocks.

This module is pickled by value for the executors, so it imports nothing else from the package.
"""

import codecs
import csv
import io
import re
import sys
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import groupby
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import csv as arrow_csv
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Without this limit, an unclosed quote would load the rest of the file into memory.
MAX_RECORD_BYTES = 256 << 20

_BLOCKS_PER_SPOOL = 256

_QUOTE, _LINE_FEED, _CARRIAGE_RETURN = b'"\n\r'
_VALID_QUOTE_NEIGHBORS = np.isin(np.arange(256), list(b'\t\n\r"'))


class Block(NamedTuple):
    """A chunk of complete records. ``text`` holds the header followed by the records."""

    first_record: int
    records: int
    text: bytes


@contextmanager
def naming_file(uri: str) -> Iterator[None]:
    """Re-raise parsing and decompression errors as ``ValueError`` prefixed with the file URI."""
    try:
        yield
    except (ValueError, EOFError, csv.Error, zipfile.BadZipFile, zlib.error) as error:
        raise ValueError(f"{uri}: {error}") from error


def locate(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a fully qualified Hadoop path to an Arrow file system and path."""
    scheme, authority, path = re.fullmatch(
        r"([\w+.-]+):(?://([^/]*))?(/.*)", uri
    ).groups("")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), path
    arrow_scheme = "s3" if scheme == "s3a" else scheme
    file_system, root = arrow_fs.FileSystem.from_uri(f"{arrow_scheme}://{authority}/")
    return file_system, root.rstrip("/") + path


@contextmanager
def open_bytes(uri: str, member: str | None = None) -> Iterator[BinaryIO]:
    """Open a binary stream for a ZIP ``member``, or for a file, decompressed by its extension."""
    file_system, path = locate(uri)
    if member is None:
        with file_system.open_input_stream(path) as stream:
            yield stream
        return
    with file_system.open_input_file(path) as file, zipfile.ZipFile(file) as archive:
        if member not in archive.namelist():
            raise ValueError(f"the archive has no member {member}")
        with archive.open(member) as stream:
            yield stream


def header_names(stream: BinaryIO) -> list[str]:
    """Return the column names in the first non-blank line, or an empty list for an empty file."""
    text = io.TextIOWrapper(stream, encoding="utf-8-sig", errors="replace", newline="")
    return next(filter(None, csv.reader(text, delimiter="\t")), [])


def require_columns(header: Sequence[str], required_cols: Sequence[str]) -> None:
    missing_cols = [name for name in required_cols if name not in header]
    if missing_cols:
        raise ValueError(f"missing required column {', '.join(missing_cols)}")


def split_into_blocks(
    stream: BinaryIO, required_cols: Sequence[str], block_bytes: int
) -> Iterator[Block]:
    """Split a stream into independently parseable blocks, tracking record offsets and counts."""
    header, next_record = b"", 0
    for text, record_ends in _iter_record_chunks(stream, block_bytes):
        if not header:
            header = text[: record_ends[0]]
            text = text[record_ends[0] :]
            record_ends = record_ends[1:]
            require_columns(header_names(io.BytesIO(header)), required_cols)
        if len(record_ends):
            yield Block(next_record, len(record_ends), header + text)
            next_record += len(record_ends)
    if not header:
        require_columns([], required_cols)


def spool_blocks(blocks: Iterable[Block], dir_uri: str) -> Iterator[dict]:
    """Write blocks to spool files in ``dir_uri``, yielding the ``load_block`` kwargs for each.

    File names are random, so a retried task never overwrites another attempt's output.
    """
    file_system, dir_path = locate(dir_uri)
    file_system.create_dir(dir_path)
    for _, group in groupby(
        enumerate(blocks), lambda item: item[0] // _BLOCKS_PER_SPOOL
    ):
        name = f"spool-{uuid.uuid4().hex}"
        with file_system.open_output_stream(f"{dir_path}/{name}") as spool:
            for _, block in group:
                offset = spool.tell()
                length = spool.write(pa.compress(block.text, "lz4"))
                location = {
                    "spool": f"{dir_uri}/{name}",
                    "offset": offset,
                    "length": length,
                }
                yield {
                    "first_record": block.first_record,
                    "records": block.records,
                    **location,
                }


def load_block(
    first_record: int, records: int, spool: str, offset: int, length: int
) -> Block:
    file_system, path = locate(spool)
    with file_system.open_input_file(path) as file:
        compressed = pa.BufferReader(file.read_at(length, offset))
    return Block(
        first_record, records, pa.CompressedInputStream(compressed, "lz4").read()
    )


def parse_block(
    block: Block, schema: pa.Schema, null_values: Sequence[str]
) -> pa.Table:
    """Parse a block into an Arrow table with ``schema``, filling missing columns with nulls."""
    _validate_quotes(block.text)
    try:
        table = arrow_csv.read_csv(
            pa.BufferReader(block.text),
            arrow_csv.ReadOptions(use_threads=False, block_size=len(block.text) + 1),
            arrow_csv.ParseOptions(delimiter="\t", newlines_in_values=True),
            arrow_csv.ConvertOptions(
                column_types=schema,
                include_columns=schema.names,
                include_missing_columns=True,
                null_values=["", *null_values],
                strings_can_be_null=True,
            ),
        )
    except pa.ArrowInvalid as error:
        raise ValueError(
            f"malformed record at or after {block.first_record}: {error}"
        ) from error
    if table.num_rows != block.records:
        raise ValueError(
            f"malformed record at or after {block.first_record}: stray line break"
        )
    return table


def _iter_record_chunks(
    stream: BinaryIO, block_bytes: int
) -> Iterator[tuple[bytes, np.ndarray]]:
    """Yield record-aligned chunks, each with the end offsets of its records."""
    buffer = stream.read(3).removeprefix(codecs.BOM_UTF8)
    eof = False
    while not eof:
        data = stream.read(max(block_bytes, len(buffer)))
        eof = not data
        buffer += data or b"\n"
        record_ends = _find_record_ends(buffer)
        if len(record_ends):
            chunk = buffer[: record_ends[-1]]
            buffer = buffer[record_ends[-1] :]
            yield chunk, record_ends
        if len(buffer) > MAX_RECORD_BYTES or (eof and buffer.strip()):
            raise ValueError(
                f"malformed record: a quote is never closed in {buffer[:80]!r}"
            )


def _find_record_ends(text: bytes) -> np.ndarray:
    """Return the offset just past each unquoted line feed, skipping blank lines."""
    data = np.frombuffer(text, np.uint8)
    line_feeds = np.flatnonzero(data == _LINE_FEED)
    is_quote = (data == _QUOTE).view(np.uint8)
    parity_per_line = np.bitwise_xor.reduceat(is_quote, np.append(0, line_feeds))[:-1]
    line_feeds = line_feeds[np.bitwise_xor.accumulate(parity_per_line) == 0]
    lengths = np.diff(line_feeds, prepend=-1) - 1
    is_blank = (lengths == 0) | (
        (lengths == 1) & (data[line_feeds - 1] == _CARRIAGE_RETURN)
    )
    return line_feeds[~is_blank] + 1


def _validate_quotes(text: bytes) -> None:
    """Validate that quotes alternately open and close a value, as block splitting assumes.

    If they do, each quote's outer neighbor is a separator or, for an escaped quote, another quote.
    """
    data = np.frombuffer(text, np.uint8)
    quotes = np.flatnonzero(data == _QUOTE)
    neighbor_offsets = np.concatenate([quotes[::2] - 1, quotes[1::2] + 1]).clip(
        0, len(data) - 1
    )
    invalid_offsets = neighbor_offsets[~_VALID_QUOTE_NEIGHBORS[data[neighbor_offsets]]]
    if len(invalid_offsets):
        start = max(invalid_offsets.min() - 40, 0)
        raise ValueError(
            f"malformed record: stray quote in {text[start : start + 80]!r}"
        )
