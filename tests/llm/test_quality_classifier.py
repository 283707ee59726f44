"""Tests for the quality classifier. The junk text in this file is synthetic."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantmill.llm import queries
from grantmill.llm.gated_attention import (
    Network,
    forward,
    compute_gradient,
    init_weights,
)
from grantmill.llm.passages import NUM_FEATURES, Bags, encode_passages
from grantmill.llm.quality_classifier import QualityTrainingConfig, train_quality_model
from grantmill.operators.rows import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    random_text,
    read_sample_rows,
    words_of,
)
from tests.support import assert_same_rows, initial_plan, collect_rows


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


def random_network():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.2, len(init_weights(0.5, 0)))
    return weights, Bags(
        rng.integers(0, 90, (10, NUM_FEATURES), np.uint8), np.array([1, 6, 3])
    )


def make_text_with_junk(seed, n_passages, junk_index):
    """Build a text of 64-word passages, with a junk passage at ``junk_index`` unless it is None."""
    passages = [random_text(f"{seed} {n}", 64) for n in range(n_passages)]
    if junk_index is not None:
        passages[junk_index] = random_text(seed, 64, letters="0123456789#$%abc")
    return "\n".join(passages)


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "B!", "é", "\0", " ", " ", "\n"]), max_size=60)
    )
)
def test_passages_cover_all_words_and_encode_feature_ratios(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    (features, sizes), first_words = encode_passages(pa.array(texts, pa.string()), 5)
    assert sizes.tolist() == [math.ceil(len(words_of(text)) / 5) for text in texts]
    feature_rows = iter(features)
    for text, starts in zip(texts, np.split(first_words, np.cumsum(sizes))):
        words = words_of(text)
        assert not words or starts[0] == 0
        for start, end in zip(starts, [*starts[1:], len(words)]):
            ratios, passage = (next(feature_rows) / 255) ** 2, words[start:end]
            length_counts = Counter(min(len(word.encode()), 16) for word in passage)
            length_ratios = [
                length_counts[length] / len(passage) for length in range(1, 17)
            ]
            assert 0 < len(passage) <= 5 and ratios[-1] == pytest.approx(
                len(passage) / 5, abs=0.01
            )
            assert ratios[136:152] == pytest.approx(length_ratios, abs=0.01)
            assert (ratios[ord("!")] > 0) == ("!" in "".join(passage))


def test_counts_repeats_within_but_not_across_texts():
    text = random_text("once", 32)
    (features, _), _ = encode_passages(pa.array([f"{text}\n{text}", text]), 32)
    repeat_counts = (features[:, -5:-1] / 255) ** 2 * 32
    assert repeat_counts.round().tolist() == [
        [0, 0, 0, 0],
        [32, 31, 29, 25],
        [0, 0, 0, 0],
    ]


def test_forward_pass_matches_per_bag_reference():
    weights, bags = random_network()
    net, expected = Network.of(weights), []
    for bag in np.split(bags.features / 255, np.cumsum(bags.sizes)[:-1]):
        encoded = [np.tanh(passage @ net.encoder + net.encoder_bias) for passage in bag]
        gated = [
            np.tanh(h @ net.content) / (1 + np.exp(-h @ net.gate)) for h in encoded
        ]
        exp_logits = [math.exp(activation @ net.attention) for activation in gated]
        pooled = sum(exp_logit * h for exp_logit, h in zip(exp_logits, encoded)) / sum(
            exp_logits
        )
        expected.append(1 / (1 + math.exp(-pooled @ net.output - net.output_bias[0])))
    assert forward(weights, bags).scores == pytest.approx(expected)


def test_gradient_matches_finite_differences_in_every_layer():
    (weights, bags), labels = random_network(), np.array([1, 0, 1])

    def compute_loss(params):
        return -np.log(np.abs(1 - labels - forward(params, bags).scores)).mean()

    for layer in range(len(Network._fields)):
        step = np.zeros(len(weights))
        layer_step = Network.of(step)[layer]
        layer_step[:] = np.random.default_rng(layer).normal(0, 1e-6, layer_step.shape)
        loss_delta = (compute_loss(weights + step) - compute_loss(weights - step)) / 2
        assert compute_gradient(weights, bags, labels) @ step == pytest.approx(
            loss_delta, rel=1e-4, abs=0
        )


def test_attention_learns_to_locate_junk_passage(spark, as_on_a_cluster):
    rng = random.Random(0)
    rows = [
        (n, make_text_with_junk(n, 6, rng.randrange(6) if n % 2 else None))
        for n in range(200)
    ]
    labels = [(n, 1 - n % 2) for n, _ in rows] + [
        (None, 1),
        (9001, 1),
        (9006, None),
        (12345, 0),
    ]
    docs = documents(spark, rows + EDGE_CASE_ROWS)
    config = QualityTrainingConfig(passages_per_shard=500)
    model = train_quality_model(docs, make_labels_df(spark, labels), config)
    retrained = train_quality_model(
        docs.union(docs).repartition(3), make_labels_df(spark, labels * 2), config
    )
    assert np.array_equal(model.weights, retrained.weights)

    test_cases = [(3, 0), (8, 5), (20, 19), (1, None), (20, None)]
    texts = [
        (n, make_text_with_junk(1000 + n, *test_case))
        for n, test_case in enumerate(test_cases)
    ]
    scored = model.score(documents(spark, texts))
    assert "Exchange" not in initial_plan(scored)
    for row, (n_passages, junk_index) in zip(
        sorted(scored.collect()), test_cases, strict=True
    ):
        assert row.n_passages == n_passages and (row.score >= 0.5) == (
            junk_index is None
        )
        assert junk_index is None or (row.focus_word, row.focus_weight > 0.5) == (
            64 * junk_index,
            True,
        )


def test_handles_edge_case_rows_and_empty_tables(spark):
    model = train_quality_model(documents(spark, []), make_labels_df(spark, []))
    scored = model.score(documents(spark, EDGE_CASE_ROWS)).select(
        "doc_id", "score", "n_passages"
    )
    sizes = [(row[0], len(words_of(row[1]))) for row in EDGE_CASE_ROWS]
    expected = [(n, 0.5 if size else 0.0, math.ceil(size / 64)) for n, size in sizes]
    assert_same_rows(collect_rows(scored), expected)
    blank = model.score(documents(spark, [(1, None), (2, " ")]))
    assert (
        collect_rows(blank.select("score", "focus_word", "focus_weight"))
        == [(0.0, None, None)] * 2
    )
    assert model.score(documents(spark, [])).count() == 0


def test_query_is_accurate_without_holdout_label_leakage(spark, large_dir, tmp_path):
    labels = dict(read_sample_rows(large_dir, "labels", "doc_id", "quality"))
    holdout_ids = {n for n in labels if zlib.crc32(str(n).encode()) % 5 == 0}
    flipped_labels = make_labels_df(
        spark, [(n, label ^ (n in holdout_ids)) for n, label in labels.items()]
    )
    flipped_labels.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")

    scored = sorted(collect_rows(queries.quality_classifier(spark, str(tmp_path))))
    assert {row[0] for row in scored if row[1]} & set(labels) == holdout_ids
    rejected_ids = {row[0] for row in scored if not row[3]} & holdout_ids
    low_quality_ids = {n for n in holdout_ids if not labels[n]}
    assert len(rejected_ids & low_quality_ids) > 0.93 * len(
        rejected_ids | low_quality_ids
    )
    assert scored == sorted(collect_rows(queries.quality_classifier(spark, large_dir)))
