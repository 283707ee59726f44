import math
import random
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from grantmill.llm import queries
from grantmill.llm.ftrl import FtrlLearner, fit_temperature, softmax
from grantmill.llm.language_id import ngram_counts, tf_idf, train_language_model
from grantmill.operators.rows import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text, read_sample_rows
from tests.support import assert_same_rows, collect_rows

ALPHABETS = {"el": "αβγδεζηθ", "ru": "абвгдежз", "zh": "的一是不了人我在"}


def count_ngrams(text):
    padded = f" {text.lower()} ".replace("\n", " ")
    return Counter(
        padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
    )


def test_counts_ngrams_per_text():
    texts = ["Abab\nab", "", "😀é😀é"]
    row_indices, _, counts = ngram_counts(pa.array(texts))
    for i, text in enumerate(texts):
        assert sorted(counts[row_indices == i]) == sorted(count_ngrams(text).values())


def test_tf_idf_uses_full_corpus_and_ties_resolve_to_first_language(spark):
    texts = ["abab ab", "ba", "abc cab", "cc c"]
    docs = documents(spark, list(zip(range(4), texts, ["sv", "de", "en", "sv"])))
    # This L1 penalty is large enough to zero every weight, so all languages tie.
    model = train_language_model(docs, learner=FtrlLearner(l1=1e9, epochs=1))
    assert set(collect_rows(model.predict(docs.select("text")))) == {("de", 0.333333)}

    doc_freq = Counter(gram for text in texts for gram in count_ngrams(text))
    idf = {
        gram: 1 + math.log((1 + len(texts)) / (1 + count))
        for gram, count in doc_freq.items()
    }
    row_indices, _, values = tf_idf(pa.array(texts), model.idf)
    for i, text in enumerate(texts):
        raw = sorted(
            (1 + math.log(count)) * idf[gram]
            for gram, count in count_ngrams(text).items()
        )
        assert sorted(values[row_indices == i]) == pytest.approx(
            raw / np.linalg.norm(raw), rel=1e-5
        )


def test_ftrl_training_matches_scalar_reference(spark):
    rng = random.Random(0)
    ftrl = FtrlLearner(l1=0.3, l2=0.5, epochs=2, shards=3)
    examples = [
        (n, n % 2, rng.sample(range(12), 2), [rng.random(), 0.5]) for n in range(60)
    ]

    def compute_weight(z, n):
        thresholded = math.copysign(max(abs(z) - ftrl.l1, 0), -z)
        return thresholded / ((ftrl.damping + math.sqrt(n)) / ftrl.rate + ftrl.l2)

    def train_shard(state, shard):
        state = dict(state)
        for _, label, features, values in examples[shard :: ftrl.shards]:
            pairs = list(zip(features, values))
            exp_logits = [
                math.exp(sum(x * compute_weight(*state[f, c]) for f, x in pairs))
                for c in (0, 1)
            ]
            for (f, x), c in product(pairs, (0, 1)):
                (z, n), gradient = state[f, c], x * (
                    exp_logits[c] / sum(exp_logits) - (c == label)
                )
                sigma = (math.sqrt(n + gradient**2) - math.sqrt(n)) / ftrl.rate
                state[f, c] = (
                    z + gradient - sigma * compute_weight(z, n),
                    n + gradient**2,
                )
        return state

    state = dict.fromkeys(product(range(12), (0, 1)), (0, 0))
    for _ in range(ftrl.epochs):
        shard_states = [train_shard(state, shard) for shard in range(ftrl.shards)]
        state = {
            key: np.mean([shard_state[key] for shard_state in shard_states], axis=0)
            for key in state
        }
    expected = [compute_weight(*accumulators) for accumulators in state.values()]
    schema = "draw long, label int, features array<int>, values array<double>"
    fitted = ftrl.fit(create_local_df(spark, examples, schema), 12, 2)
    assert 0 in expected and fitted.ravel() == pytest.approx(expected)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(size=(20_000, 3))
    labels = (softmax(logits).cumsum(axis=1) < rng.random((20_000, 1))).sum(axis=1)
    assert fit_temperature(4 * logits, labels) == pytest.approx(4, rel=0.05)


def test_full_text_prediction_edge_cases_and_l1_sparsity(spark):
    languages = list(ALPHABETS) * 40
    rows = [
        (n, random_text(n, 30, ALPHABETS[lang]), lang)
        for n, lang in enumerate(languages)
    ]
    docs = documents(spark, rows + [(None, "123", "digits"), (None, "text", None)])
    model = train_language_model(docs, texts_per_language=30)
    assert model.languages == list(ALPHABETS)
    sparse_model = train_language_model(
        docs, texts_per_language=30, learner=FtrlLearner(l1=0.1)
    )
    assert 0 < len(sparse_model.features) < len(model.features) / 2

    mixed_text = f"{random_text(0, 300, ALPHABETS['el'])} {random_text(0, 200_000, ALPHABETS['ru'])}"
    test_docs = documents(
        spark,
        [(1, "ΑΒΓ"), (2, "我在"), (3, mixed_text), (4, "12 + 3 😀"), *EDGE_CASE_ROWS],
    )
    predictions = collect_rows(
        model.predict(test_docs).select("doc_id", "lang_pred", "score")
    )
    assert len(predictions) == len(EDGE_CASE_ROWS) + 4 and all(
        0 <= row[2] <= 1 for row in predictions
    )
    assert {(1, "el"), (2, "zh"), (3, "ru")} <= {row[:2] for row in predictions}
    assert {row[0] for row in predictions if row[1:] == ("und", 0)} == {
        4,
        9001,
        9002,
        9003,
        None,
    }


@pytest.mark.parametrize(
    "rows, guess", [([], ("und", 0.0)), ([(1, "word", "en")], ("en", 1.0))]
)
def test_trains_on_zero_or_one_language(spark, rows, guess):
    model = train_language_model(documents(spark, rows))
    assert collect_rows(
        model.predict(documents(spark, [(1, "text")]).select("text"))
    ) == [guess]
    assert collect_rows(model.predict(documents(spark, []))) == []


def test_query_is_accurate_without_holdout_label_leakage(spark, sample_dir, tmp_path):
    rows = read_sample_rows(sample_dir, "documents", "doc_id", "text", "lang")
    holdout = {n: lang for n, _, lang in rows if zlib.crc32(str(n).encode()) % 4 == 2}
    predictions = collect_rows(queries.language_id(spark, sample_dir))
    assert {row[0] for row in predictions if row[1]} == set(holdout)
    is_correct, confidences = zip(
        *(
            (holdout[n] == lang, score)
            for n, is_holdout, lang, score in predictions
            if is_holdout
        )
    )
    assert (
        np.mean(is_correct) > 0.97
        and abs(np.mean(is_correct) - np.mean(confidences)) < 0.04
    )

    mislabelled = [
        (n, text, "xx" if n in holdout else lang) for n, text, lang in reversed(rows)
    ]
    documents(spark, mislabelled).write.parquet(f"{tmp_path}/documents.parquet")
    rerun_predictions = collect_rows(queries.language_id(spark, str(tmp_path)))
    assert_same_rows(
        [row[:3] for row in rerun_predictions], [row[:3] for row in predictions]
    )
