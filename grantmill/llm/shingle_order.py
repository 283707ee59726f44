"""Sort each text's word shingles by ascending global frequency and split them into fragments.

Sorting requires each shingle's document frequency. One row per shingle would be several times the
size of the corpus, so counts are pre-aggregated per block of texts and shuffled in packets, one
per hash range. Each block receives totals only for shingles that occur in more than one text.
"""

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from grantmill.llm.batches import (
    to_list_array,
    chunks,
    hash_strings,
    concat_ranges,
    run_start_mask,
    words,
)
from grantmill.operators.ordering import to_global_index
from grantmill.session import task_count
from grantmill.sources.staging import Scratch

# Target bytes of input text per block and per hash range. A task processes one at a time.
_BLOCK_BYTES = 4 << 20
_RANGE_BYTES = 16 << 20

# Number of 64-bit words in each text's parity bitmap, which has one bit per shingle hash bucket.
PARITY_WORDS = 16

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PACKET_SCHEMA = "block int, range int, keys array<int>, counts array<int>"
_ORDERED_SHINGLES_SCHEMA = """node long, size long, unshared long, typicality double, prefix array<long>,
    parities array<long>, segments array<struct<fragment: long, shingles: array<long>>>"""


def order_shingles(
    texts: DataFrame,
    n_texts: int,
    total_bytes: int,
    shingle_words: int,
    threshold: Fraction,
    scratch: Scratch,
) -> DataFrame:
    """Return one row per text with its frequency-ordered shingles and summary statistics.

    The input's ``node`` values must be consecutive within each ``run``.

    ``size`` counts a text's distinct shingles, ``typicality`` is their mean log frequency, and
    ``unshared`` counts those found in no other text. If enough are shared to reach ``threshold``,
    ``segments`` groups the shared shingles by fragment, and ``prefix`` lists the rarest in order
    for prefix filtering: any similar text must contain at least one of them. Each fragment covers
    frequencies up to four times its lower bound. ``parities`` has one bit per hash bucket, set if
    the bucket contains an odd number of the shared shingles.
    """
    n_tasks = task_count(texts.sparkSession)
    texts_per_block = max(1, n_texts // max(n_tasks, total_bytes // _BLOCK_BYTES))
    indexed = to_global_index(texts.withColumn("place", F.col("node")), "run", "place")
    block_id = F.expr(f"place div {texts_per_block}").cast("int")
    blocks = indexed.select("node", block_id.alias("block"), "text")
    # Counts are keyed by the hash range plus the next 32 bits. Rare collisions only affect order.
    range_bits = math.ceil(math.log2(max(n_tasks, total_bytes / _RANGE_BYTES, 2)))
    unused_bits = np.uint64(32 - range_bits)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, 2 * _BLOCK_BYTES):
            for block_id in pc.unique(chunk["block"]):
                block_texts = chunk["text"].filter(pc.equal(chunk["block"], block_id))
                _, hashes = build_shingle_sets(block_texts, shingle_words)
                yield _build_count_packets(
                    block_id.as_py(), (hashes >> unused_bits).view(np.int64)
                )

    def order_block(block: pa.Table, global_counts: pa.Table) -> pa.Table:
        row, hashes = build_shingle_sets(block["text"].combine_chunks(), shingle_words)
        frequency = _lookup_frequencies(
            (hashes >> unused_bits).view(np.int64), global_counts
        )
        return _build_ordered_table(
            block["node"], row, hashes.view(np.int64), frequency, threshold
        )

    def group_round_robin(df: DataFrame, key: str) -> GroupedData:
        """Assign groups round-robin, since hash partitioning would skew these few, large groups."""
        return df.repartitionById(n_tasks, key).groupBy(key)

    partial_counts = group_round_robin(
        blocks.mapInArrow(count_shingles, _PACKET_SCHEMA), "range"
    )
    global_counts = group_round_robin(
        scratch.stage(
            partial_counts.applyInArrow(_aggregate_packet_counts, _PACKET_SCHEMA),
            "counts",
        ),
        "block",
    )
    return (
        group_round_robin(blocks, "block")
        .cogroup(global_counts)
        .applyInArrow(order_block, _ORDERED_SHINGLES_SCHEMA)
    )


def build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and 64-bit hashes of each text's distinct shingles.

    A text with at least one word but fewer than ``shingle_words`` yields a single shingle.
    """
    row, token_ids, vocabulary = words(pc.ascii_lower(texts))
    # Zero-pad each text so that shingles do not cross text boundaries.
    padded = np.zeros(len(token_ids) + (len(texts) + 1) * shingle_words, np.uint64)
    padded[np.arange(len(token_ids)) + row * shingle_words] = hash_strings(vocabulary)[
        token_ids
    ]
    rolling_hashes = np.zeros(len(padded) - shingle_words, np.uint64)
    for offset in range(shingle_words):
        rolling_hashes += padded[offset : offset + len(rolling_hashes)]
        rolling_hashes *= _HASH_MULTIPLIER

    n_words = np.bincount(row, minlength=len(texts))
    counts = np.maximum(n_words - shingle_words + 1, n_words > 0)
    padded_lengths = n_words + shingle_words
    hashes = rolling_hashes[
        concat_ranges(np.cumsum(padded_lengths) - padded_lengths, counts)
    ]
    for text_hashes in np.split(hashes, np.cumsum(counts)):
        text_hashes.sort()
    row = np.repeat(np.arange(len(texts)), counts)
    distinct_mask = run_start_mask(row) | run_start_mask(hashes)
    return row[distinct_mask], hashes[distinct_mask]


def _build_count_packets(block_id: int, keys: np.ndarray) -> pa.RecordBatch:
    keys, counts = np.unique(keys, return_counts=True)
    range_starts = np.flatnonzero(run_start_mask(keys >> 32))
    lengths = np.diff(range_starts, append=len(keys))
    return pa.record_batch(
        {
            "block": np.full(len(range_starts), block_id, np.int32),
            "range": (keys[range_starts] >> 32).astype(np.int32),
            "keys": to_list_array(keys.astype(np.int32), lengths),
            "counts": to_list_array(counts.astype(np.int32), lengths),
        }
    )


def _aggregate_packet_counts(packets: pa.Table) -> pa.Table:
    """Replace partial counts with totals for one hash range, dropping keys that occur once."""
    keys = pc.list_flatten(packets["keys"]).to_numpy()
    packed_keys = np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys)))
    sort_indices = packed_keys & 0xFFFFFFFF
    group_ids = np.cumsum(run_start_mask(packed_keys >> 32))
    sums = np.bincount(
        group_ids, pc.list_flatten(packets["counts"]).to_numpy()[sort_indices]
    )
    totals = np.empty(len(keys), np.int32)
    totals[sort_indices] = np.minimum(sums, np.iinfo(np.int32).max)[group_ids]
    is_shared = totals > 1
    packet_indices = pc.list_parent_indices(packets["keys"].combine_chunks()).to_numpy()
    lengths = np.bincount(packet_indices[is_shared], minlength=len(packets))
    count_columns = {
        "keys": to_list_array(keys[is_shared], lengths),
        "counts": to_list_array(totals[is_shared], lengths),
    }
    table = pa.table(
        {"block": packets["block"], "range": packets["range"], **count_columns}
    )
    return table.filter(lengths > 0)


def _lookup_frequencies(keys: np.ndarray, global_counts: pa.Table) -> np.ndarray:
    if not len(global_counts):
        return np.ones(len(keys), np.int32)
    high_bits = np.repeat(
        global_counts["range"].to_numpy(),
        pc.list_value_length(global_counts["keys"]).to_numpy(),
    )
    shared_keys = np.int64(high_bits) << 32 | pc.list_flatten(
        global_counts["keys"]
    ).to_numpy().view(np.uint32)
    counts = pc.list_flatten(global_counts["counts"]).take(
        pc.index_in(keys, pa.array(shared_keys))
    )
    return counts.fill_null(1).to_numpy()


def _build_ordered_table(
    nodes: pa.ChunkedArray,
    row: np.ndarray,
    shingles: np.ndarray,
    frequency: np.ndarray,
    threshold: Fraction,
) -> pa.Table:
    def count_per_text(
        rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, minlength=len(nodes))

    size = count_per_text(row)
    shared = np.flatnonzero(frequency > 1)
    n_unshared = size - count_per_text(row[shared])
    mean_log_freq = count_per_text(row[shared], np.log(frequency[shared])) / np.maximum(
        size, 1
    )
    max_missing = size * (1 - threshold).numerator // (1 - threshold).denominator

    candidates = shared[(n_unshared <= max_missing)[row[shared]]]
    # Each text's shingles are already sorted by hash, so a stable sort breaks ties by hash.
    candidates = candidates[
        np.argsort(row[candidates] << 32 | frequency[candidates], kind="stable")
    ]
    row = row[candidates]
    shingles = shingles[candidates]
    in_prefix = concat_ranges(n_unshared, count_per_text(row)) <= max_missing[row]
    fragment = np.log2(frequency[candidates]).astype(np.int64) // 2
    segment_starts = np.flatnonzero(run_start_mask(row) | run_start_mask(fragment))
    fields = [
        fragment[segment_starts],
        to_list_array(shingles, np.diff(segment_starts, append=len(row))),
    ]
    segments = pa.StructArray.from_arrays(fields, ["fragment", "shingles"])
    parity_indices = row * PARITY_WORDS + (shingles >> 54) % PARITY_WORDS
    parities = np.zeros(len(nodes) * PARITY_WORDS, np.int64)
    np.bitwise_xor.at(parities, parity_indices, 1 << (shingles >> 48) % 64)
    return pa.table(
        {
            "node": nodes,
            "size": size,
            "unshared": n_unshared,
            "typicality": mean_log_freq,
            "prefix": to_list_array(
                shingles[in_prefix], count_per_text(row[in_prefix])
            ),
            "parities": to_list_array(parities, np.full(len(nodes), PARITY_WORDS)),
            "segments": to_list_array(segments, count_per_text(row[segment_starts])),
        }
    )
