"""Exact counts of the words, characters and repetitions in each text."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from grantmill.llm.batches import (
    Tokens,
    to_byte_buffer,
    encode_tokens,
    map_texts,
    words,
)

SYMBOLS = "#*$%&|<>"

_COUNTS_SCHEMA = """n_words long, word_chars long, n_symbols long, n_capitals long, n_non_letters long,
    n_lines long, n_dup_lines long, n_repeat_words long"""


def compute_text_counts(df: DataFrame) -> DataFrame:
    """Replace the ``text`` column with count columns, all 0 for null or blank text.

    - ``n_words`` and ``word_chars``: tokens split on ASCII whitespace, and their total code points.
    - ``n_symbols``, ``n_capitals``, ``n_non_letters``: characters in ``SYMBOLS``, in A to Z, and in
      ASCII digits and punctuation, respectively.
    - ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    """
    return map_texts(df, _count, _COUNTS_SCHEMA)


def _count(texts: pa.Array) -> dict[str, np.ndarray]:
    n_texts = len(texts)
    data, offsets = to_byte_buffer(texts)
    bin_idx = np.repeat(np.arange(n_texts) * 256, np.diff(offsets)) + data
    histogram = np.bincount(bin_idx, minlength=n_texts * 256).reshape(n_texts, 256)

    def count_chars(characters: str) -> np.ndarray:
        return histogram[:, list(characters.encode())].sum(axis=1)

    tokens = words(texts)
    n_lines, n_distinct_lines = _count_lines(texts)
    return {
        "n_words": np.bincount(tokens.row, minlength=n_texts),
        "word_chars": pc.utf8_length(texts).to_numpy() - count_chars(string.whitespace),
        "n_symbols": count_chars(SYMBOLS),
        "n_capitals": count_chars(string.ascii_uppercase),
        "n_non_letters": count_chars(string.digits + string.punctuation),
        "n_lines": n_lines,
        "n_dup_lines": n_lines - n_distinct_lines,
        "n_repeat_words": np.bincount(
            tokens.row[_in_repeated_window(tokens)], minlength=n_texts
        ),
    }


def _count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the total and distinct counts of non-blank lines for each text."""
    row, code, lines = encode_tokens(pc.split_pattern(texts, "\n"))
    non_blank = ~pc.ascii_is_space(lines).to_numpy(zero_copy_only=False)[code]
    row, code = row[non_blank], code[non_blank]
    _, first_idx = np.unique(row * len(lines) + code, return_index=True)
    return np.bincount(row, minlength=len(texts)), np.bincount(
        row[first_idx], minlength=len(texts)
    )


def _in_repeated_window(tokens: Tokens) -> np.ndarray:
    """Return a mask of the words covered by a trigram that repeats within the same text."""
    row, code, vocabulary = tokens
    starts = np.flatnonzero(row[:-2] == row[2:])
    ngram_ids = row[starts]
    for offset in range(3):
        # Prune trigrams whose prefix is already unique within their text.
        ngram_keys = pa.array(ngram_ids * len(vocabulary) + code[starts + offset])
        ngram_ids = ngram_keys.dictionary_encode().indices.to_numpy().astype(np.int64)
        repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[repeated]
        ngram_ids = ngram_ids[repeated]
    covered = np.zeros(len(code), bool)
    covered[starts] = covered[starts + 1] = covered[starts + 2] = True
    return covered
