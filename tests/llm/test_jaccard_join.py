import random
from fractions import Fraction
from itertools import combinations

import pytest

from grantmill.llm import jaccard_join, queries, sql
from grantmill.llm.jaccard_join import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    edit_words,
    random_text,
    read_sample_rows,
    words_of,
)
from tests.support import assert_matches_sql, assert_same_rows, collect_rows


def brute_force_groups(rows, width=5, threshold=Fraction(4, 5)):
    shingle_sets = []
    for row in rows:
        words = [word.encode().lower() for word in words_of(row[1])]
        starts = range(max(len(words) - width + 1, 1) if words else 0)
        shingle_sets.append(
            {hash(tuple(words[start : start + width])) for start in starts}
        )
    groups = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and overlap >= threshold * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    member_ids = [{rows[member][0] for member in group} - {None} for group in groups]
    return [
        (row[0], len(shingles), min(ids, default=None))
        for row, shingles, ids in zip(rows, shingle_sets, member_ids)
    ]


def collect_groups(spark, rows, *options):
    groups = find_near_duplicate_groups(documents(spark, rows), *options)
    return collect_rows(groups.select("doc_id", "n_shingles", "component_id"))


def test_handles_transitive_matches_short_texts_and_edge_cases(spark):
    words = random_text(1, 200).split()
    other_words = random_text(2, 200).split()
    rows = [
        # 100, 80 and 64 shingles: adjacent pairs score exactly 0.8, linking all three transitively.
        *((n, " ".join(words[: size + 4])) for n, size in enumerate([100, 80, 64])),
        *(
            (3 + n, " ".join(other_words[: size + 4]))
            for n, size in enumerate([100, 79])
        ),
        (5, "Two  WORDS"),
        (6, "two\nwords"),
        (7, "words two"),
        (8, "É"),
        (9, "é"),
        (10, "la " * 40),
        (11, "la " * 5),
        *EDGE_CASE_ROWS,
    ]
    actual = collect_groups(spark, rows)
    assert_same_rows(actual, brute_force_groups(rows))
    assert {(2, 64, 0), (4, 79, 4), (6, 1, 5), (9, 1, 9), (11, 1, 10)} <= set(actual)


@pytest.mark.parametrize("width, threshold", [(1, Fraction(4, 5)), (2, Fraction(1, 2))])
def test_near_threshold_pairs_match_brute_force(
    spark, as_on_a_cluster, monkeypatch, width, threshold
):
    monkeypatch.setattr(jaccard_join, "_TEXTS_PER_SALT", 8)
    monkeypatch.setattr(jaccard_join, "_MEETINGS_PER_TEXT", 0)
    rng = random.Random(width)
    vocabulary = "abcdefghijklmnopqr"[: 18 // width**2 + 3]
    rows = [
        (n, " ".join(rng.choices(vocabulary, k=rng.randint(3, 18)))) for n in range(400)
    ]
    expected = brute_force_groups(rows, width, threshold)
    assert 100 < len({row[2] for row in expected}) < 398
    assert_same_rows(collect_groups(spark, rows, width, threshold), expected)


@pytest.fixture
def compared(monkeypatch):
    """Record the number of candidate pairs whose shingles are fetched in each pass."""
    counts, original_links = [], jaccard_join._links
    monkeypatch.setattr(
        jaccard_join,
        "_links",
        lambda *args: counts.append(args[0].count()) or original_links(*args),
    )
    return counts


def test_templated_texts_avoid_all_pairs_comparison(spark, compared):
    rng = random.Random(0)
    template = random_text("template", 200)
    slots = range(4, 200, 8)
    edited_slots = [{slot for slot in slots if rng.random() < 0.5} for _ in range(280)]
    # Texts are near duplicates if they differ in at most four slots.
    edited_slots += [
        edited_slots[n] ^ set(rng.sample(slots[:-1], 4 + n % 2)) for n in range(20)
    ]
    rows = [
        (n, edit_words(template, positions)) for n, positions in enumerate(edited_slots)
    ]
    expected = brute_force_groups(rows)
    assert 200 < len({row[2] for row in expected}) <= 290
    assert_same_rows(collect_groups(spark, rows), expected)
    assert sum(compared) < 8 * len(rows)


def test_large_groups_and_shared_passage_avoid_all_pairs_comparison(spark, compared):
    original = random_text("family", 200)
    passage = random_text("passage", 70)
    # The second version matches the first, but most of its own near duplicates do not.
    versions = [original, edit_words(original, [20, 60, 100, 140])]
    near_duplicates = [
        (n, edit_words(versions[n % 2], [n // 2 % 200], f"own{n}")) for n in range(600)
    ]
    distinct_rows = [(n, f"{passage} {random_text(n, 30)}") for n in range(600, 1200)]
    components = {
        row[0]: row[2] for row in collect_groups(spark, near_duplicates + distinct_rows)
    }
    assert components == {n: 0 if n < 600 else n for n in range(1200)}
    assert sum(compared) < 1200


def test_lists_all_links_in_group_weighted_by_copy_count(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "_TEXTS_PER_SALT", 4)
    words = random_text("family", 200).split()
    sizes = range(64, 101, 4)
    texts = [" ".join(words[: size + 4]) for size in sizes]
    rows = [
        *enumerate(texts),
        (50, texts[0]),
        (None, texts[0]),
        (1, texts[1]),
        *EDGE_CASE_ROWS,
    ]
    copies = [3, 2, *[1] * 8]
    expected = [
        (a, b, copies[a], copies[a] * copies[b])
        for a, b in combinations(range(len(sizes)), 2)
        if 5 * sizes[a] >= 4 * sizes[b]
    ]
    links = jaccard_join.near_duplicate_links(documents(spark, rows))
    link_counts = links.select("a.doc_id", "b.doc_id", "a.copies", "n_links")
    assert_same_rows(
        collect_rows(link_counts.toDF("a", "b", "copies", "n_links")), expected
    )


def test_keeps_one_row_per_group(spark):
    text = random_text(3, 200)
    rows = [
        (3, text),
        (1, edit_words(text, [50])),
        (1, edit_words(text, [50])),
        (None, text),
        (4, None),
    ]
    docs = documents(spark, [*rows, (5, None)])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        collect_rows(deduplicated),
        collect_rows(documents(spark, [rows[1], (4, None), (5, None)])),
    )


def test_handles_empty_input(spark):
    assert collect_groups(spark, []) == []


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_groups(
        read_sample_rows(sample_dir, "documents", "doc_id", "text")
    )
    groups = queries.jaccard_join(spark, sample_dir)
    assert_same_rows(collect_rows(groups.drop("component_size")), expected)
    assert_matches_sql(groups, sql.NEAR_DUPLICATE_GROUPS, sample_dir)
