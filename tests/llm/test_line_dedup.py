import os
import random
from collections import defaultdict

import pytest

import corpus_pipeline
from grantmill.llm import queries
from grantmill.llm.corpus import workspace
from grantmill.llm.line_dedup import dedup_lines, delete_repeated_lines
from grantmill.llm.prefix_doubling import build_lcp_array, build_suffix_array
from grantmill.operators.rows import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    read_sample_rows,
    words_of,
)
from tests.support import assert_same_rows, collect_rows


def brute_force_line_dedup(rows, min_chars=1, min_lines=1):
    seen_suffixes = defaultdict(list)
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        nonblank_indices, removed = [
            n for n, line in enumerate(lines) if words_of(line)
        ], set()
        for position, line_index in enumerate(nonblank_indices):
            suffix = [lines[n] for n in nonblank_indices[position:]]
            runs = [
                os.path.commonprefix([suffix, other])
                for other in seen_suffixes[suffix[0]]
            ]
            longest_run = max(runs, key=len, default=[])
            if (
                len(longest_run) >= min_lines
                and sum(map(len, longest_run)) >= min_chars
            ):
                removed.update(
                    range(
                        line_index,
                        nonblank_indices[position + len(longest_run) - 1] + 1,
                    )
                )
            seen_suffixes[suffix[0]].append(suffix)
        yield doc_id, "\n".join(
            line for n, line in enumerate(lines) if n not in removed
        )


def test_suffix_and_lcp_arrays(spark, as_on_a_cluster):
    rng = random.Random(0)
    symbol_lists = [rng.choices([0, 1, 7], k=rng.randint(1, 13)) for _ in range(40)] + [
        [1] * 8
    ] * 2
    sequences = create_local_df(
        spark, list(enumerate(symbol_lists)), "sequence long, symbols array<long>"
    )
    with workspace(spark, "test") as scratch:
        lcps = build_lcp_array(
            build_suffix_array(sequences, 13, scratch), sequences, scratch
        )
        ranks, sequence_ids, offsets, lcp_lengths = zip(*sorted(collect_rows(lcps)))
    suffixes = [
        symbol_lists[sequence_id][offset:]
        for sequence_id, offset in zip(sequence_ids, offsets)
    ]
    assert list(ranks) == list(range(sum(map(len, symbol_lists))))
    assert suffixes == sorted(
        symbols[start:] for symbols in symbol_lists for start in range(len(symbols))
    )
    pairs = zip([[], *suffixes], suffixes)
    assert list(lcp_lengths) == [len(os.path.commonprefix(pair)) for pair in pairs]


@pytest.mark.parametrize("options, brace", [({}, ""), ({"min_chars": 50}, "}\n")])
def test_keeps_first_occurrence_and_skips_short_lines_only_with_min_chars(
    spark, options, brace
):
    notice = random_text("notice", 15)
    other = random_text("other", 15)
    rows = [
        (2, f"mine\n{notice}\n\n}}\nalso mine\n}}\n"),
        (1, f"{notice}\n}}\n{other}"),
        (3, f"{notice}\n}}\n{other}\n"),
        (4, f"{other} \n{other}\nend"),
        (None, f"{notice}\nno id"),
    ]
    expected = [
        (2, f"mine\nalso mine\n{brace}"),
        rows[1],
        (4, f"{other} \nend"),
        (None, "no id"),
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    deduplicated = dedup_lines(docs, **options)
    assert deduplicated.columns == docs.columns
    actual = collect_rows(deduplicated.select("doc_id", "text"))
    assert_same_rows(actual, expected + [row[:2] for row in EDGE_CASE_ROWS])


def test_deduplicates_short_line_shared_by_many_documents(spark, tmp_path):
    rows = [(n, f"top {n}\nAll rights reserved.\nend {n}") for n in range(30)]
    expected = [rows[0], *((n, f"top {n}\nend {n}") for n in range(1, 30))]
    docs = documents(spark, rows)
    data_dir = str(tmp_path)
    docs.write.parquet(f"{data_dir}/documents.parquet")
    query_result = queries.line_dedup(spark, data_dir)
    stage_result = corpus_pipeline.delete_later_lines(spark, docs, data_dir)
    for cleaned in (query_result, stage_result):
        assert_same_rows(collect_rows(cleaned.select("doc_id", "text")), expected)


def test_deduplicates_document_with_many_lines(spark):
    lines = [f"line {n if n % 10 > 1 else n % 500}" for n in range(60_000)]
    deduplicated = dedup_lines(documents(spark, [(1, "\n".join(lines))]))
    assert collect_rows(deduplicated.select("text")) == [
        ("\n".join(dict.fromkeys(lines)),)
    ]


def test_handles_overlapping_runs_across_small_blocks(spark, as_on_a_cluster):
    rng = random.Random(1)
    lines = ["a", "bb", "cccc", "dddddddd", "", " "]
    rows = [(n, "\n".join(rng.choices(lines + [str(n)], k=n % 17))) for n in range(90)]
    rows += [(100 + n, "\n".join(["e"] * 15)) for n in range(20)]
    options = {"min_chars": 12, "min_lines": 3}
    cleaned = delete_repeated_lines(documents(spark, rows), block_rows=7, **options)
    actual = collect_rows(cleaned.select("doc.doc_id", "text"))
    assert_same_rows(actual, list(brute_force_line_dedup(rows, **options)))


def test_handles_empty_input(spark):
    assert collect_rows(dedup_lines(documents(spark, []))) == []


def test_query_matches_brute_force(spark, sample_dir):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    originals = dict(rows)
    expected = [
        (n, len(originals[n]) - len(text), text)
        for n, text in brute_force_line_dedup(rows)
    ]
    assert_same_rows(
        collect_rows(queries.line_dedup(spark, sample_dir).drop("n_runs")), expected
    )
