"""Tests for spelling variant grouping. The words and misspellings in this file are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from grantmill.llm import queries
from grantmill.llm.corpus import workspace
from grantmill.llm.spelling_variants import group_spellings, extract_word_occurrences
from grantmill.llm.trie_nodes import shared_prefix_nodes
from grantmill.operators.rows import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, read_sample_rows
from tests.support import assert_same_rows, collect_rows


def one_edit_apart(left, right):
    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right)) == 1
    shorter, longer = sorted([left, right], key=len)
    mismatch_index = next(
        (n for n, (a, b) in enumerate(zip(shorter, longer)) if a != b), len(shorter)
    )
    return shorter[mismatch_index:] == longer[mismatch_index + 1 :]


def brute_force_variants(counts, min_length=7, min_count=2, min_ratio=10):
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    # Bucket by prefix and suffix: a single edit leaves at least one of them unchanged.
    buckets, affix_length = {}, min_length // 2
    for word in counts:
        for affix in (word[:affix_length], word[::-1][:affix_length]):
            buckets.setdefault(affix, set()).add(word)
    neighbours, parents = {}, {}
    for word, n in counts.items():
        candidates = buckets[word[:affix_length]] | buckets[word[::-1][:affix_length]]
        neighbours[word] = [
            other for other in candidates if one_edit_apart(word, other)
        ]
        most_frequent = min(
            neighbours[word], key=lambda other: (-counts[other], other), default=word
        )
        if counts[most_frequent] >= min_ratio * n:
            parents[word] = most_frequent

    def find_root(word):
        return find_root(parents[word]) if word in parents else word

    return [
        (
            word,
            parents.get(word),
            find_root(word),
            n,
            len(neighbours[word]),
            counts.get(parents.get(word)),
        )
        for word, n in counts.items()
    ]


def count_words(texts):
    words = (word for text in texts for word in re.findall("[A-Za-zÀ-ÿ]+", text or ""))
    return Counter(word.encode().lower().decode() for word in words)


def dense_vocabulary(seed, size):
    rng = random.Random(seed)
    return sorted(
        {"".join(rng.choices("aab😀", k=rng.randint(1, 7))) for _ in range(size)}
    )


def test_shared_prefixes_get_unique_node_ids_across_blocks(spark, as_on_a_cluster):
    words = dense_vocabulary(0, 500)
    words_df = create_local_df(
        spark, list(enumerate(words)), "id long, spelling string"
    )
    with workspace(spark, "test") as scratch:
        paths = collect_rows(shared_prefix_nodes(words_df, len(words), 7, 8, scratch))
    prefix_counts = Counter(
        word[:end] for word in words for end in range(len(word) + 1)
    )
    prefix_nodes = [
        (words[n][:depth], node)
        for n, nodes in paths
        for depth, node in enumerate(nodes)
    ]
    shared_counts = {
        prefix: count for prefix, count in prefix_counts.items() if count > 1
    }
    assert Counter(prefix for prefix, _ in prefix_nodes) == shared_counts
    assert (
        len(set(prefix_nodes))
        == len({node for _, node in prefix_nodes})
        == len(shared_counts)
    )


def test_groups_dense_vocabulary_with_ties_and_repeated_letters(spark, as_on_a_cluster):
    rng = random.Random(1)
    counts = {
        word: rng.choice([1, 2, 2, 4, 9, 20, 41]) for word in dense_vocabulary(1, 900)
    }
    counts |= {"c" * (length + 1): 2**length for length in range(1, 8)}
    counts_df = create_local_df(
        spark, [*counts.items(), (None, 5)], "word string, n int"
    )
    occurrences_df = counts_df.withColumn("id", F.explode(F.sequence(F.lit(1), "n")))
    expected = brute_force_variants(counts, min_length=1, min_ratio=2)
    assert ("cc", "ccc", "c" * 8, 2, 1, 4) in expected
    grouped_df = group_spellings(
        occurrences_df, min_length=1, min_ratio=2, block_words=16
    )
    assert_same_rows(collect_rows(grouped_df), expected)


def test_handles_edge_cases_mixed_case_and_very_long_words(spark):
    long_word = "ab" * 20_000
    rows = [
        (1, "Spelling, SPELLING; " * 10 + "speling speling spellings spellinG9"),
        (2, "Émigrés émigrés ÉMIGRÉS a×b÷cde " * 2),
        (3, f"{long_word} " * 20 + f"{long_word[:999]}{long_word[1000:]} " * 2),
        *EDGE_CASE_ROWS,
    ]
    actual = collect_rows(
        group_spellings(extract_word_occurrences(documents(spark, rows)))
    )
    assert_same_rows(actual, brute_force_variants(count_words(row[1] for row in rows)))
    assert ("speling", "spelling", "spelling", 2, 1, 21) in actual
    assert ("Émigrés", None, "Émigrés", 2, 2, None) in actual
    assert sum(row[1] == long_word for row in actual) == 1


def test_handles_empty_input_and_rejects_ratio_that_allows_cycles(spark):
    empty_df = extract_word_occurrences(documents(spark, []))
    assert group_spellings(empty_df).count() == 0
    with pytest.raises(ValueError, match="min_ratio"):
        group_spellings(empty_df, min_ratio=1)


def test_query_matches_brute_force(spark, sample_dir):
    counts = count_words(
        text for (text,) in read_sample_rows(sample_dir, "documents", "text")
    )
    assert_same_rows(
        collect_rows(queries.spelling_variants(spark, sample_dir)),
        brute_force_variants(counts),
    )
