import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from grantmill.llm import queries
from grantmill.llm.quality import (
    RULES,
    SLACKS,
    RiskLimit,
    binomial_upper_bound,
    certify_cutoffs,
    drop_low_quality,
    evaluate_quality,
    propose_cutoffs,
)
from grantmill.operators.rows import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    read_sample_rows,
    words_of,
)
from tests.support import assert_same_rows, collect_rows

BASE_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


def brute_force_metrics(doc_id, text):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    trigrams = [tuple(words[start : start + 3]) for start in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + n
            for i, gram in enumerate(trigrams)
            if trigram_counts[gram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    counts = (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
    )
    return doc_id, *counts, len(words) < 50 or 100 * n_repeat_words > 50 * len(words)


def test_edge_case_metrics_and_base_rules_without_labels(spark):
    rng, chars = random.Random(0), [
        "a",
        "é",
        "#",
        " ",
        " ",
        "\n",
        "\r",
        "\x1c",
        "\x85",
        "😀",
    ]
    rows = [(n, "".join(rng.choices(chars, k=rng.randint(0, 400)))) for n in range(200)]
    phrase = random_text("half", 13)
    rows += [
        (200, f"{phrase} {phrase} {random_text(1, 26)}"),
        (201, f"{phrase} {phrase} {random_text(1, 25)}"),
    ]
    evaluated = evaluate_quality(
        documents(spark, rows + EDGE_CASE_ROWS),
        make_labels_df(spark, [(None, 1), (1, None)]),
    )
    expected = [brute_force_metrics(*row[:2]) for row in rows + EDGE_CASE_ROWS]
    assert [row[-1] for row in expected[200:202]] == [False, True]
    actual = collect_rows(evaluated.select(*BASE_COLUMNS, "kept"))
    assert_same_rows(actual, [(*row, not row[-1]) for row in expected])


@pytest.mark.parametrize("events, trials", [(0, 1), (0, 59), (3, 200), (90, 100)])
def test_binomial_upper_bound_is_exact(events, trials):
    p = binomial_upper_bound(events, trials, 0.05)
    tail = sum(
        math.comb(trials, k) * p**k * (1 - p) ** (trials - k) for k in range(events + 1)
    )
    assert tail == pytest.approx(0.05)


def test_cutoffs_match_exhaustive_search(spark):
    rng, rows = random.Random(0), []
    for stratum, size in {"large": 1500, "small": 300, "tiny": 20}.items():
        for is_good in rng.choices([True, False], [4, 1], k=size):
            counts = {name: 0 for name, _ in RULES.values()} | {
                "n_words": 100,
                "n_lines": 9,
            }
            for name in ("n_symbols", "n_capitals"):
                counts[name] = int(rng.expovariate(0.02 if is_good else 0.004)) % 997
            rows.append(
                {"stratum": stratum, "good": is_good, "word_chars": 997, **counts}
            )

    def violates_rule(row, rule, cutoff):
        return row[RULES[rule][0]] / row[RULES[rule][1]] > cutoff

    proposed_cutoffs = {}
    grid = [i / 200 for i in range(201)]
    for rule in RULES:
        gains = [
            sum(1 - 6 * r["good"] for r in rows if violates_rule(r, rule, threshold))
            for threshold in grid
        ]
        if best := [
            threshold for threshold, gain in zip(grid, gains) if gain == max(gains) > 0
        ]:
            proposed_cutoffs[rule] = best[len(best) // 2]

    expected_slacks = {}
    for stratum in ("large", "small", "tiny"):
        good_rows = [row for row in rows if row["good"] and row["stratum"] == stratum]
        for slack in SLACKS:
            cutoffs = [
                (rule, threshold + slack * (1 - threshold))
                for rule, threshold in proposed_cutoffs.items()
            ]
            n_rejected, n = sum(
                any(violates_rule(row, *cutoff) for cutoff in cutoffs)
                for row in good_rows
            ), len(good_rows)
            if (
                sum(
                    math.comb(n, k) * 0.03**k * 0.97 ** (n - k)
                    for k in range(n_rejected + 1)
                )
                > 0.05 / 3
            ):
                break
            expected_slacks[stratum] = slack

    examples = spark.createDataFrame(pa.Table.from_pylist(rows))
    assert (
        propose_cutoffs(examples) == proposed_cutoffs
        and len(proposed_cutoffs) == len(expected_slacks) == 2
    )
    certified = certify_cutoffs(
        examples.filter("good"), proposed_cutoffs, RiskLimit(0.03)
    )
    assert dict(collect_rows(certified.drop("risk_bound"))) == expected_slacks


def test_risk_limit_holds_across_many_strata(spark):
    # Ratios are uniformly distributed, so the true false rejection rate is one minus the cutoff.
    holdout = spark.range(300 * 400, numPartitions=4).select(
        (F.col("id") % 300).alias("stratum"),
        F.rand(0).alias("n_symbols"),
        F.lit(1).alias("word_chars"),
    )
    certified = collect_rows(
        certify_cutoffs(holdout, {"symbols": 0.88}, RiskLimit(0.1, 0.95))
    )
    risks = [0.12 * (1 - slack) for _, slack, _ in certified]
    assert len(risks) > 290 and 0.04 < max(risks) <= 0.1


def test_calibrates_cutoffs_per_stratum_from_labels(spark):
    def make_text(seed, n_symbols):
        return f"{random_text(seed, 60)} {'#' * n_symbols}"

    good = [(n, make_text(n, n % 3), "prose") for n in range(400)]
    good += [(n, make_text(n, 150 * (n % 9 == 0)), "code") for n in range(400, 700)]
    bad = [(n, make_text(n, 150), "prose") for n in range(700, 1000)]
    unlabelled = [
        (1000 + n, make_text(n, 150), lang)
        for n, lang in enumerate(["prose", "code", None])
    ]
    docs = documents(
        spark, good + bad + unlabelled + [(1003, make_text(0, 5000), "code")]
    )
    labels = make_labels_df(
        spark, [(row[0], 1) for row in good] + [(row[0], 0) for row in bad] * 2
    )
    filtered = drop_low_quality(docs, labels)
    assert_same_rows(
        collect_rows(filtered), collect_rows(documents(spark, good + unlabelled[1:]))
    )


def test_handles_empty_input(spark):
    assert (
        collect_rows(drop_low_quality(documents(spark, []), make_labels_df(spark, [])))
        == []
    )


def test_query_computes_exact_metrics_and_keeps_good_documents(spark, large_dir):
    results = {
        row[0]: row for row in collect_rows(queries.quality_rules(spark, large_dir))
    }
    for doc_id, text in read_sample_rows(large_dir, "documents", "doc_id", "text"):
        assert results[doc_id][:7] == brute_force_metrics(doc_id, text)
    labels = read_sample_rows(large_dir, "labels", "doc_id", "quality")
    confusion_matrix = Counter(
        (label, results[n][7]) for n, label in labels if not results[n][6]
    )
    assert confusion_matrix[1, False] < 0.05 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]
