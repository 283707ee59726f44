"""Arrow helpers for processing text within tasks, in cache-sized chunks of whole rows."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

CHUNK_BYTES = 1 << 19
CHUNK_ROWS = 2048


class Tokens(NamedTuple):
    """A chunk's dictionary-encoded tokens in order, each with its row and ``vocabulary`` index."""

    row: np.ndarray
    code: np.ndarray
    vocabulary: pa.Array


def chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most ``CHUNK_ROWS`` rows and about ``chunk_bytes``, keeping texts whole."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        chunk_ids = np.cumsum(sizes + chunk_bytes // CHUNK_ROWS + 1) // chunk_bytes
        starts = np.flatnonzero(run_start_mask(chunk_ids)).tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str, target_rows: int
) -> Iterator[pa.Table]:
    """Rebatch input sorted by ``key`` into tables of about ``target_rows``, never splitting a key."""
    pending = []
    for batch in batches:
        starts = np.flatnonzero(run_start_mask(batch[key].to_numpy()))[1:]
        offset = 0
        for boundary in starts[run_start_mask(starts // target_rows)].tolist():
            yield pa.Table.from_batches(
                [*pending, batch.slice(offset, boundary - offset)]
            )
            pending, offset = [], boundary
        pending.append(batch.slice(offset))
    if pending:
        yield pa.Table.from_batches(pending)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.Array], Mapping],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace ``text`` with the columns that ``func`` computes from it, declared in ``schema``.

    Null text is treated as empty. Existing columns with the same names are overwritten.
    """
    added_schema = StructType.fromDDL(schema)
    passthrough_schema = df.drop("text", *added_schema.names).schema
    passthrough_cols = passthrough_schema.names

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, chunk_bytes):
            computed = func(chunk["text"].fill_null(""))
            yield pa.record_batch(
                {**{name: chunk[name] for name in passthrough_cols}, **computed}
            )

    return df.mapInArrow(map_batches, StructType([*passthrough_schema, *added_schema]))


def to_byte_buffer(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``values`` and their offsets, from 0 to the total length."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def encode_tokens(token_lists: pa.ListArray) -> Tokens:
    """Dictionary-encode the per-row token lists, skipping empty strings."""
    tokens = token_lists.flatten()
    non_empty = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(non_empty).dictionary_encode()
    row_indices = pc.list_parent_indices(token_lists).filter(non_empty).to_numpy()
    return Tokens(
        row_indices, encoded.indices.to_numpy().astype(np.int64), encoded.dictionary
    )


def words(texts: pa.Array) -> Tokens:
    """Tokenize ``texts`` on ASCII whitespace."""
    return encode_tokens(pc.ascii_split_whitespace(texts))


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given ``lengths``."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


def factorize_rows(matrix: np.ndarray) -> np.ndarray:
    """Encode the rows of a byte matrix as zero-based integers, with one code per distinct row."""
    num_rows, width = matrix.shape
    buffer = pa.py_buffer(np.ascontiguousarray(matrix))
    values = pa.Array.from_buffers(pa.binary(width), num_rows, [None, buffer])
    return values.dictionary_encode().indices.to_numpy()
