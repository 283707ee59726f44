import math
import random
import re
from collections import Counter

import pytest

from grantmill.llm import queries
from grantmill.llm.decontamination import (
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from grantmill.operators.rows import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    edit_words,
    random_text,
    read_sample_rows,
)
from tests.support import assert_same_rows, initial_plan, collect_rows


def make_benchmark_df(spark, rows):
    return create_local_df(spark, rows, "item_id long, text string")


def brute_force_leaks(rows, items):
    def get_shingles(words, size):
        return set(zip(*(words[n:] for n in range(min(size, 3)))))

    shingled_items = [
        (n, len(words), get_shingles(words, len(words)))
        for n, t in items
        if (words := t.split())
    ]
    item_freq = Counter(
        shingle for *_, item_shingles in shingled_items for shingle in item_shingles
    )

    def sum_idf(shingles):
        return sum(math.log1p(len(items) / item_freq[shingle]) for shingle in shingles)

    def compute_similarity(item_shingles, rare_shingles, window_shingles):
        union_weight = sum_idf(item_shingles) + len(
            window_shingles - item_shingles
        ) * math.log1p(len(items))
        has_rare_overlap = sum_idf(
            rare_shingles & window_shingles
        ) >= 0.2499999 * sum_idf(rare_shingles)
        return (
            round(sum_idf(item_shingles & window_shingles) / union_weight, 9)
            * has_rare_overlap
        )

    for item_id, size, item_shingles in shingled_items:
        max_freq = max(10, min(item_freq[shingle] for shingle in item_shingles))
        rare_shingles = {
            shingle for shingle in item_shingles if item_freq[shingle] <= max_freq
        }
        for doc_id, text in rows:
            words = text.split()
            # The whole document's overlap with an item is an upper bound for any of its windows.
            if sum_idf(item_shingles & get_shingles(words, size)) > 0.4 * sum_idf(
                item_shingles
            ):
                spans = [
                    (max(start, 0), start + size)
                    for start in range(1 - size, len(words))
                ]
                neg_similarity, first_word = min(
                    (
                        -compute_similarity(
                            item_shingles, rare_shingles, get_shingles(words[a:b], size)
                        ),
                        a,
                    )
                    for a, b in spans
                )
                if -neg_similarity >= 0.5:
                    yield doc_id, item_id, -neg_similarity, first_word


def collect_leaks(spark, rows, items):
    leaks = find_leaks(documents(spark, rows), make_benchmark_df(spark, items))
    return collect_rows(leaks.select("doc_id", "item_id", "similarity", "first_word"))


def make_altered_quotations():
    """Generate synthetic benchmark items and documents containing modified copies of them."""
    rng, rows = random.Random(2), []
    items = [
        (n, f"{random_text(f'lead {n % 4}', 5)} {random_text(f'item {n}', 15 + n)}")
        for n in range(50)
    ]
    for _, item in items:
        words = item.split()
        quotes = [
            edit_words(item, rng.sample(range(len(words)), count))
            for count in (2, 3, 4)
        ]
        quotes += [
            " ".join(words[: len(words) * percent // 100])
            for percent in (55, 70, 75, 80)
        ]
        quotes += [" ".join(words[:9] + words[11:]), " ".join(words[10:] + words[:10])]
        for quote in quotes:
            prefix, suffix = (
                random_text(rng.random(), rng.choice([0, 2, 41, 80])) for _ in range(2)
            )
            rows.append((len(rows), f"{prefix} {quote} {suffix}"))
    return rows, items


def test_finds_items_at_any_offset_across_multiple_passes(spark, as_on_a_cluster):
    items = [
        (size, random_text(f"item {size}", size)) for size in (13, 14, 30, 64, 400)
    ]
    rows, expected = [], []
    for size, item in items:
        for offset in range(5):
            reformatted = item.upper().replace(" ", ",\n")
            rows.append(
                (
                    len(rows),
                    f"{random_text(offset, offset)} {reformatted} {random_text(size, offset)}",
                )
            )
            expected.append((len(expected), size, 1.0, offset))
    config = LeakSearchConfig(index_rows_per_pass=200)
    leaks = find_leaks(
        documents(spark, rows + EDGE_CASE_ROWS), make_benchmark_df(spark, items), config
    )
    actual = collect_rows(leaks.select("doc_id", "item_id", "similarity", "first_word"))
    assert_same_rows(actual, expected)


def test_scores_edits_exactly_and_ignores_shared_template(spark):
    template = random_text("template", 24)
    items = [(n, f"{template} {random_text(n, 12)}") for n in range(20)]
    rows = [
        (n, f"{random_text(n + 50, 9)} {edit_words(item, [30])} tail")
        for n, item in items
    ]
    rows.append((99, f"{template} {random_text('another question', 40)}"))
    leaks = find_leaks(documents(spark, rows), make_benchmark_df(spark, items))
    common_idf = math.log1p(20 / 20)
    rare_idf = math.log1p(20)
    similarity = (22 * common_idf + 9 * rare_idf) / (22 * common_idf + 15 * rare_idf)
    actual = collect_rows(leaks.select("doc_id", "item_id", "similarity"))
    assert actual and all(
        row == (row[0], row[0], pytest.approx(similarity)) for row in actual
    )
    assert len(actual) >= 19


def test_edited_and_truncated_items_match_brute_force(spark):
    rows, items = make_altered_quotations()
    expected = list(brute_force_leaks(rows, items))
    assert len(rows) / 2 < len(expected) < len(rows)
    leaks = find_leaks(documents(spark, rows), make_benchmark_df(spark, items))
    actual = collect_rows(leaks.select("doc_id", "item_id", "similarity", "first_word"))
    assert len(actual) == len(expected)
    assert_same_rows(actual, expected)


def test_compares_full_item_regardless_of_length(spark):
    items = [
        (size, random_text(f"whole {size}", size)) for size in (1, 2, 3, 123, 124, 1000)
    ]
    rows = []
    for size, item in items:
        prefixes = [
            " ".join(item.split()[:length])
            for length in (1, 45, 80, size * 7 // 10, size)
        ]
        for quote in [*prefixes, edit_words(item, range(1, size, 12))]:
            rows.append(
                (
                    len(rows),
                    f"{random_text(len(rows), 30)} {quote} {random_text(-len(rows), 30)}",
                )
            )
    expected = list(brute_force_leaks(rows, items))
    assert {(size, 1.0) for size, _ in items} < {row[1:3] for row in expected}
    assert_same_rows(collect_leaks(spark, rows, items), expected)


def test_scores_repetitive_texts_and_items_as_shingle_sets(spark, as_on_a_cluster):
    rng = random.Random(3)

    def make_repetitive_text(max_words):
        return " ".join(rng.choices("aaabc", k=rng.randint(1, max_words)))

    items = list(enumerate(sorted({make_repetitive_text(14) for _ in range(30)})))
    rows = [(n, make_repetitive_text(40)) for n in range(60)]
    expected = list(brute_force_leaks(rows, items))
    assert 200 < len(expected) < len(rows) * len(items) * 0.8
    assert_same_rows(collect_leaks(spark, rows, items), expected)


def test_ignores_long_template_and_flags_repeated_item(spark):
    template = random_text("instructions", 130)
    items = [(n, f"{template} {random_text(n, 12)}") for n in range(20)]
    rows = [
        (0, template),
        (1, f"{template} {random_text('new', 50)}"),
        (2, f"{items[7][1]} " * 150),
    ]
    assert collect_leaks(spark, rows, items) == [(2, 7, 1.0, 0)]


def test_finds_item_inside_text_without_spaces(spark):
    # These sentences are synthetic test data.
    rows = [(0, "他问今天的天气怎么样我没有回答"), (1, "今天我们去公园")]
    assert collect_leaks(spark, rows, [(5, "今天的天气怎么样？")]) == [(0, 5, 1.0, 2)]


def test_multiple_passes_find_all_edited_and_truncated_items(spark):
    rows, items = make_altered_quotations()
    expected = {row[:2] for row in brute_force_leaks(rows, items)}
    config = LeakSearchConfig(index_rows_per_pass=400)
    leaks = find_leaks(documents(spark, rows), make_benchmark_df(spark, items), config)
    assert set(collect_rows(leaks.select("doc_id", "item_id"))) == expected


def test_handles_edge_case_items_and_empty_tables(spark):
    item = random_text("leak", 20)
    docs = documents(
        spark, [(1, item), (1, item), (None, f"see {item}"), *EDGE_CASE_ROWS]
    )
    items = make_benchmark_df(
        spark, [(None, item), (None, item), (2, None), (3, ""), (4, "?!")]
    )
    assert_same_rows(
        collect_rows(drop_contaminated(docs, items)),
        collect_rows(documents(spark, EDGE_CASE_ROWS)),
    )
    assert (
        drop_contaminated(docs, make_benchmark_df(spark, [])).count()
        == len(EDGE_CASE_ROWS) + 3
    )
    assert drop_contaminated(documents(spark, []), items).count() == 0


def test_query_flags_documents_containing_benchmark_items(spark, sample_dir):
    def normalize(text):
        return " ".join(["", *re.findall(r"[^\W_]+", text.lower()), ""])

    items = [
        (n, normalize(t))
        for n, t in read_sample_rows(sample_dir, "benchmark", "item_id", "text")
    ]
    texts = [
        (n, normalize(t))
        for n, t in read_sample_rows(sample_dir, "documents", "doc_id", "text")
    ]
    matches = [
        (n, tuple(i for i, item in sorted(items) if item in text)) for n, text in texts
    ]
    flags = queries.decontamination(spark, sample_dir).drop("similarity")
    assert_same_rows(collect_rows(flags), [(n, bool(ids), ids) for n, ids in matches])
    assert not re.search("Python|Pandas|Arrow", initial_plan(flags))
