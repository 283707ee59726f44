import hashlib
import os
import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantmill.llm import queries
from grantmill.llm.substring_dedup import count_passage_words, remove_repeated_strings
from grantmill.llm.suffix_sorting import build_permuted_lcp_array, build_suffix_array
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    read_sample_rows,
    words_of,
)
from tests.support import assert_same_rows, collect_rows


def brute_force_substring_dedup(rows, min_bytes):
    """Yield the ID, size in bytes, removed spans and remaining bytes for each row."""
    texts = [(row[1] or "").encode() for row in rows]
    hash_counts = Counter(
        hash(t[i : i + min_bytes]) for t in texts for i in range(len(t) - min_bytes + 1)
    )
    for row, text in zip(rows, texts):
        mask = bytearray(len(text))
        for i in range(len(text) - min_bytes + 1):
            if hash_counts[hash(text[i : i + min_bytes])] > 1:
                mask[i : i + min_bytes] = b"\1" * min_bytes
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        yield row[0], len(text), spans, bytes(
            b for b, is_duplicate in zip(text, mask) if not is_duplicate
        )


def assert_matches_brute_force(spark, rows, min_bytes, **options):
    result_df = remove_repeated_strings(
        documents(spark, rows), min_bytes=min_bytes, **options
    )
    actual = [
        (*row[:2], [*map(tuple, row.spans)], bytes(row.kept))
        for row in result_df.collect()
    ]
    assert_same_rows(actual, list(brute_force_substring_dedup(rows, min_bytes)))


@settings(max_examples=500, deadline=None)
@given(
    st.integers(0, 4).flatmap(
        lambda max_symbol: st.lists(st.integers(0, max_symbol), max_size=60)
    )
)
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    suffix_array = build_suffix_array(symbols)
    assert suffix_array == sorted(
        range(len(symbols)), key=lambda start: symbols[start:]
    )
    permuted_lcp = build_permuted_lcp_array(symbols, suffix_array)
    for prev_start, start in zip(suffix_array, suffix_array[1:]):
        assert permuted_lcp[start] == len(
            os.path.commonprefix([symbols[prev_start:], symbols[start:]])
        )


def test_min_bytes_threshold_is_inclusive(spark):
    long_enough, too_short, split_text = (
        random_text(seed, 200, "abcdefgh") for seed in range(3)
    )
    rows = [
        (1, f"<{long_enough[:400]}>"),
        (2, f"({long_enough[:400]})"),
        (3, f"<{too_short[:399]}>"),
        (4, f"({too_short[:399]})"),
        (5, split_text[:300]),
        (6, split_text[300:600]),
        (7, split_text[:600]),
        (8, "a" * 400),
        (9, "b" * 401),
        (10, "start " + "la " * 5000 + "end"),
        (11, "é" + random_text("cut", 100) + "é"),
        (12, "ũ" + random_text("cut", 100) + "è"),
    ]
    assert_matches_brute_force(spark, rows + EDGE_CASE_ROWS, 400)


@pytest.mark.parametrize("min_bytes, pieces_per_core", [(33, 500), (70, 2)])
def test_handles_overlapping_repeats_and_skew(
    spark, as_on_a_cluster, min_bytes, pieces_per_core
):
    rng = random.Random(min_bytes)
    fragments = [
        "".join(rng.choices("ab", k=rng.randint(1, 90))) for _ in range(12)
    ] + ["a" * 50]
    rows = [
        (n, "".join(rng.choices(fragments, k=rng.randint(0, 6)))) for n in range(150)
    ]
    assert_matches_brute_force(spark, rows, min_bytes, pieces_per_core=pieces_per_core)


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 400)


def passage_words(texts, ngram_size):
    doc_ngrams = [
        [*zip(*(words[n:] for n in range(ngram_size)))]
        for words in map(words_of, texts)
    ]
    counts = Counter(hash(ngram) for ngrams in doc_ngrams for ngram in ngrams)
    repeat_starts = [
        [i for i, ngram in enumerate(ngrams) if counts[hash(ngram)] > 1]
        for ngrams in doc_ngrams
    ]
    return [
        len({start + n for start in starts for n in range(ngram_size)})
        for starts in repeat_starts
    ]


def test_passage_length_counts_words_regardless_of_word_length(spark):
    long_enough = random_text("passage", 51, "ab")
    too_short = random_text("shorter", 50)
    rows = [
        (n, f"{random_text(n, n)} {long_enough} {random_text(-n, 9)} {too_short}")
        for n in range(1, 4)
    ]
    rows += [
        (4, long_enough.replace(" ", "\n")),
        (5, "la " * 52),
        (6, "lo " * 51),
        *EDGE_CASE_ROWS,
    ]
    docs_df = documents(spark, rows)
    result_df = count_passage_words(docs_df)
    assert result_df.columns == [*docs_df.columns, "n_passage_words"]
    expected = list(
        zip([row[0] for row in rows], passage_words([row[1] for row in rows], 51))
    )
    assert expected[2:6] == [(3, 51), (4, 51), (5, 52), (6, 0)]
    assert_same_rows(
        collect_rows(result_df.select("doc_id", "n_passage_words")), expected
    )
    assert count_passage_words(documents(spark, [])).count() == 0


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    deduplicated = list(brute_force_substring_dedup(rows, 400))
    texts = [remaining.decode(errors="replace") for *_, remaining in deduplicated]
    word_counts = passage_words(texts, 51)
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        + (text, word_count, bool(spans or word_count))
        for (doc_id, size, spans, remaining), text, word_count in zip(
            deduplicated, texts, word_counts
        )
    ]
    assert_same_rows(collect_rows(queries.substring_dedup(spark, sample_dir)), expected)
