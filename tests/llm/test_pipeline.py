import pytest

import corpus_pipeline
from grantmill.operators.rows import create_local_df
from grantmill.sources.staging import stage
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    edit_words,
    random_text,
    words_of,
)
from tests.support import assert_same_rows, collect_rows

ITEM = random_text("item", 30)
NOTICE = random_text("notice", 20)
ORIGINAL = random_text("original", 200)
ROWS = [
    (1, f"{NOTICE}\n{random_text(1, 80)}"),
    (2, f"{random_text(2, 80)}\n{NOTICE}"),
    (3, ORIGINAL),
    (4, ORIGINAL),
    (5, edit_words(ORIGINAL, [100])),
    (6, f"{random_text(6, 40)} {ITEM} {random_text(66, 40)}"),
    (7, "buy now " * 100),
    *EDGE_CASE_ROWS,
]


def write_corpus(spark, data_dir, rows):
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    tables = {
        "labels": ([(1, 1), (7, 0)], "doc_id long, quality int"),
        "benchmark": ([(0, ITEM)], "item_id long, text string"),
    }
    for name, (table_rows, schema) in tables.items():
        table = create_local_df(spark, table_rows if rows else [], schema)
        table.write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_expected_documents(spark, tmp_path):
    data_dir, docs = write_corpus(spark, tmp_path, ROWS), documents(spark, ROWS)
    edge_case_ids = [9006, 9007, 9008, 9008, None]
    expected_ids = {
        "quality_rules": [1, 2, 3, 4, 5, 6, 9007, *edge_case_ids],
        "line_dedup": [1, 2, 3, 5, 6, 9007, *edge_case_ids],
        "jaccard_join": [1, 2, 3, 6, *edge_case_ids],
        "decontamination": [1, 2, 3, *edge_case_ids],
    }
    for name, transform in corpus_pipeline.STAGES[:-1]:
        result = stage(transform(spark, docs, data_dir), name)
        assert result.dtypes == docs.dtypes
        assert_same_rows(
            collect_rows(result.select("doc_id")), [(n,) for n in expected_ids[name]]
        )
        docs = result
    texts = {
        row[0]: row[1:]
        for row in collect_rows(docs.select("doc_id", "text", "n_chars"))
    }
    assert texts[1][0] == ROWS[0][1] and texts[2] == (
        random_text(2, 80),
        len(random_text(2, 80)),
    )


def test_multiline_near_duplicates_leave_no_fragments(spark, tmp_path):
    lines = [random_text(f"line {n}", 70) for n in range(6)]
    near_duplicate = [*lines[:3], edit_words(lines[3], [30]), *lines[4:]]
    excerpts = [f"{lines[0]}\n{random_text('remark', words)}" for words in (10, 60)]
    rows = list(enumerate(["\n".join(lines), "\n".join(near_duplicate), *excerpts]))
    mix = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    assert_same_rows(
        collect_rows(mix.select("doc_id", "text")),
        [rows[0], (3, random_text("remark", 60))],
    )


def test_different_text_with_same_id_is_not_matched_to_original(spark, tmp_path):
    data_dir = write_corpus(spark, tmp_path, [(1, ORIGINAL), (2, ORIGINAL)])
    docs = documents(spark, [(1, ORIGINAL), (2, random_text(2, 80))])
    assert corpus_pipeline.keep_one_per_group(spark, docs, data_dir).count() == 2


def test_mix_handles_edge_case_rows(spark, tmp_path):
    docs = documents(spark, EDGE_CASE_ROWS)
    mix = corpus_pipeline.mix_sources(spark, docs, str(tmp_path))
    assert mix.dtypes[:-2] == docs.dtypes
    # The two small sources repeat for three epochs; the long text fills the remaining word budget.
    short_rows = [
        row[:2] for row in EDGE_CASE_ROWS if words_of(row[1]) and row[0] != 9006
    ] * 3
    remaining_words = (
        30_000 - sum(len(words_of(text)) for _, text in short_rows) * 2 // 3
    )
    samples = [
        *short_rows,
        (9006, " ".join(words_of(EDGE_CASE_ROWS[5][1])[:remaining_words])),
    ]
    expected = [(*sample, len(sample[1]), "words") for sample in samples]
    assert_same_rows(
        collect_rows(mix.select("doc_id", "text", "n_chars", "words")), expected
    )


@pytest.mark.parametrize("rows, mixed", [(ROWS[:7], [1, 2, 3]), ([], [])])
def test_pipeline_end_to_end(spark, tmp_path, rows, mixed):
    mix = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    assert_same_rows(
        collect_rows(mix.select("doc_id", "mix_epoch")), [(n, 0) for n in mixed]
    )
