"""Split texts into passages and encode each passage as a vector of frequency features."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from grantmill.llm.batches import to_byte_buffer

# One bucket per ASCII character; non-ASCII bytes are bucketed by their high nibble.
_BYTE_BUCKETS = 136
_BYTE_TO_BUCKET = np.where(
    np.arange(256) < 128, np.arange(256), 120 + np.arange(256) // 16
)
_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))

_LENGTH_BUCKETS = 16
_WORD_BUCKETS = 128

# Word n-gram sizes used for the repetition features.
_NGRAM_SIZES = (1, 2, 4, 8)

NUM_FEATURES = _BYTE_BUCKETS + _LENGTH_BUCKETS + _WORD_BUCKETS + len(_NGRAM_SIZES) + 1

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Bags(NamedTuple):
    """One ``features`` row per passage, in text order, and each text's passage count."""

    features: np.ndarray
    sizes: np.ndarray


def encode_passages(texts: pa.Array, passage_words: int) -> tuple[Bags, np.ndarray]:
    """Return the encoded passages and the index of each passage's first word within its text.

    Each text is split into the fewest passages of roughly equal length that cover every word and
    have at most ``passage_words`` words each. The features are normalized histograms of bytes, word
    lengths and word hashes, the rate of n-grams already seen in the text, and the passage length
    relative to ``passage_words``. Each ratio is stored as its square root, quantized to one byte.
    """
    # Pad each text with spaces so that words do not merge across text boundaries.
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise("", texts.cast(pa.string()), "", " ")
    )
    boundaries = np.flatnonzero(np.diff(_IS_SPACE[data])) + 1
    starts, ends = boundaries[::2], boundaries[1::2]

    n_words = np.diff(np.searchsorted(starts, offsets))
    sizes = -(-n_words // passage_words)
    text_ids = np.repeat(np.arange(len(texts)), n_words)
    word_pos = np.arange(len(text_ids)) - (np.cumsum(n_words) - n_words)[text_ids]
    passage_ids = (np.cumsum(sizes) - sizes)[text_ids] + word_pos * sizes[
        text_ids
    ] // n_words[text_ids]
    n_passages = int(sizes.sum())
    if not n_passages:
        return Bags(np.zeros((0, NUM_FEATURES), np.uint8), sizes), word_pos

    def build_histograms(
        ids: np.ndarray, buckets: np.ndarray, n_buckets: int
    ) -> np.ndarray:
        counts = np.bincount(
            ids * n_buckets + buckets, minlength=(n_passages + 1) * n_buckets
        )
        counts = counts.reshape(-1, n_buckets)[:n_passages].astype(np.float32)
        return counts / counts.sum(axis=1, keepdims=True)

    lengths = np.bincount(passage_ids)
    first_words = np.cumsum(lengths) - lengths
    hashes = _hash_words(data, starts, ends)
    byte_passage_ids = _map_bytes_to_passages(
        starts[first_words], ends[first_words + lengths - 1], len(data)
    )
    columns = [
        build_histograms(byte_passage_ids, _BYTE_TO_BUCKET[data], _BYTE_BUCKETS),
        build_histograms(
            passage_ids, np.minimum(ends - starts, _LENGTH_BUCKETS) - 1, _LENGTH_BUCKETS
        ),
        build_histograms(
            passage_ids,
            (hashes % np.uint64(_WORD_BUCKETS)).astype(np.int64),
            _WORD_BUCKETS,
        ),
        *(
            build_histograms(passage_ids, _is_repeated_ngram(hashes, text_ids, n), 2)[
                :, 1:
            ]
            for n in _NGRAM_SIZES
        ),
        (lengths / passage_words).astype(np.float32)[:, None],
    ]
    return (
        Bags(np.rint(255 * np.sqrt(np.hstack(columns))).astype(np.uint8), sizes),
        word_pos[first_words],
    )


def _map_bytes_to_passages(
    starts: np.ndarray, ends: np.ndarray, n_bytes: int
) -> np.ndarray:
    """Return each byte's passage index. Whitespace between passages maps to ``len(starts)``."""
    passage_ids = np.full(2 * len(starts) + 1, len(starts))
    passage_ids[1::2] = np.arange(len(starts))
    boundaries = np.column_stack([starts, ends]).ravel()
    return np.repeat(passage_ids, np.diff(boundaries, prepend=0, append=n_bytes))


def _hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash each word by summing the hashes of its byte bigrams, including the leading space."""
    normalized = np.where(_IS_SPACE[data], 0, data).astype(np.uint16)
    bigrams = _mix_bits(np.arange(1 << 16, dtype=np.uint64))[
        normalized[:-1] << 8 | normalized[1:]
    ]
    return _mix_bits(
        np.add.reduceat(bigrams, np.column_stack([starts, ends]).ravel() - 1)[::2]
    )


def _is_repeated_ngram(hashes: np.ndarray, text_ids: np.ndarray, n: int) -> np.ndarray:
    """Return whether the n-gram ending at each word occurred earlier in the same text."""
    ends = np.flatnonzero(
        text_ids[n - 1 :] == text_ids[: max(len(text_ids) - n + 1, 0)]
    )
    ends += n - 1
    ngram_hashes = text_ids[ends].astype(np.uint64)
    for lag in range(n):
        ngram_hashes = ngram_hashes * _HASH_MULTIPLIER + hashes[ends - lag]
    # Dictionary codes are assigned in order of first appearance.
    codes = pa.array(ngram_hashes).dictionary_encode().indices.to_numpy()
    is_repeated = np.zeros(len(text_ids), bool)
    is_repeated[ends[1:]] = codes[1:] <= np.maximum.accumulate(codes)[:-1]
    return is_repeated


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = values * _HASH_MULTIPLIER
        values ^= values >> np.uint64(32)
    return values
