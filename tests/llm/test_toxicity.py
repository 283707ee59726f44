import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from grantmill.llm import queries
from grantmill.llm.fuzzy_trie import LexiconTrie, allowed_edits
from grantmill.llm.toxicity import (
    DEFAULT_CALIBRATION,
    SEED_TERMS,
    ToxicityTrainingConfig,
    train_toxicity_model,
)
from grantmill.llm.word_context import ADDRESSED, QUOTED, REPORTED, Wording
from grantmill.operators.rows import create_local_df
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text, read_sample_rows
from tests.support import collect_rows

# The insults and misspellings in this file are synthetic test data.


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, toxic int")


def scores(spark, model, texts):
    scored_df = model.score(documents(spark, list(enumerate(texts))))
    return [
        score for _, score in sorted(collect_rows(scored_df.select("doc_id", "score")))
    ]


def reference_edit_distance(source, target):
    prev_row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, 1):
        row = [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    row[-1] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (source_char != target_char),
                )
            )
        prev_row = row
    return prev_row[-1]


SAMPLE_TOKENS = [
    "you",
    "said",
    "idiot",
    "m0ron",
    '"',
    '"you',
    '"so',
    'idiot"',
    '"idiot"',
    *["so"] * 7,
]


def expected_intents(text):
    tokens, quoted_indices, quote_start = text.split(), set(), None
    for index, token in enumerate(tokens):
        if token == '"' and quote_start is not None:
            quoted_indices, quote_start = (
                quoted_indices | set(range(quote_start, index)),
                None,
            )
        elif token.startswith('"'):
            quote_start = index
        if token != '"' and token.endswith('"') and quote_start is not None:
            quoted_indices, quote_start = (
                quoted_indices | set(range(quote_start, index + 1)),
                None,
            )
    for index in range(len(tokens)):
        context = {
            n: token.strip('"') for n, token in enumerate(tokens) if abs(n - index) <= 6
        }
        unquoted_words = {
            word for n, word in context.items() if n not in quoted_indices
        }
        if index in quoted_indices and (
            "you" not in unquoted_words or "said" in unquoted_words
        ):
            yield QUOTED
        else:
            yield REPORTED ** ("said" in context.values()) * ADDRESSED ** (
                "you" in context.values()
            )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(SAMPLE_TOKENS), max_size=30).map(" ".join), max_size=4
    )
)
def test_intent_weights_match_reference_implementation(texts):
    wording = Wording.of(pa.array(texts, pa.string()))
    intents = wording.intent(np.arange(len(wording.tokens.row)))
    assert intents.tolist() == [
        intent for text in texts for intent in expected_intents(text)
    ]


def test_scores_match_reference_implementation(spark):
    rng, expected = random.Random(0), []
    texts = [
        " ".join(rng.choices(SAMPLE_TOKENS, k=rng.randint(0, 25))) for _ in range(200)
    ]
    for text in texts:
        words = [token.strip('"') for token in text.split()]
        matches = [
            any(reference_edit_distance(w, t) <= allowed_edits(t) for t in SEED_TERMS)
            for w in words
        ]
        # With no labels, the priors apply: P(toxic | match) = 0.9 and P(toxic) = 0.1.
        evidence = (
            np.dot(matches, list(expected_intents(text)))
            * ((0.9 - 0.1) / (1 - 0.1)) ** 2
        )
        expected.append(
            1
            / (
                1
                + math.exp(-np.dot(DEFAULT_CALIBRATION[:2], [1, math.log1p(evidence)]))
            )
        )
    model = train_toxicity_model(documents(spark, []), make_labels_df(spark, []))
    assert scores(spark, model, texts) == pytest.approx(expected)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("aé", min_size=1, max_size=11), max_size=8),
    st.lists(st.text("aé", max_size=13) | st.text("aé😀\0", max_size=70), max_size=20),
)
def test_trie_finds_nearest_term_within_allowed_edits(terms, words):
    matches = LexiconTrie(terms).nearest(pa.array(words, pa.string()))
    for word, term_index, edits in zip(words, *matches):
        candidates = [
            (reference_edit_distance(word, term), index)
            for index, term in enumerate(terms)
        ]
        within_limit = [
            pair for pair in candidates if pair[0] <= allowed_edits(terms[pair[1]])
        ]
        assert (edits, term_index) == min(within_limit, default=(-1, -1))


def test_fuzzy_matching_supports_max_length_term():
    _, edits = LexiconTrie(["a" * 60]).nearest(
        pa.array(["a" * n for n in range(57, 65)])
    )
    assert edits.tolist() == [-1, 2, 1, 0, 1, 2, -1, -1]


def test_terms_over_fuzzy_length_limit_are_learned_and_match_exactly(spark):
    terms = ["x" * 60, "y" * 61, "z" * 5000]
    rows = [
        (n, f"{random_text(n, 20)} {terms[n % 3] * (n < 60)} {random_text(-n, 5)}")
        for n in range(400)
    ]
    labels_df = make_labels_df(spark, [(n, int(n < 60)) for n, _ in rows])
    model = train_toxicity_model(documents(spark, rows), labels_df, seed_terms=())
    assert sorted(model.terms) == terms
    actual = scores(
        spark,
        model,
        [f"{random_text('new', 25)} {word}" for word in [*terms, "y" * 62]],
    )
    assert [score >= 0.5 for score in actual] == [True, True, True, False]


def test_distinguishes_quotation_from_abuse_without_labels(spark):
    model = train_toxicity_model(documents(spark, []), make_labels_df(spark, []))
    abusive = [
        "You idiot, go away.",
        "you 1diot",
        "What a STUP!D imbecille!",
        'a 3" moron, you',
    ]
    abusive += [
        'You are an "idiot" and a "moron".',
        'A 3" nail, you moron, is not "long".',
    ]
    harmless = [
        'The note said "you idiot" and was removed.',
        "Le mot « idiot » est une injure.",
    ]
    harmless += [
        f'It began "{random_text(1, 9)} you idiot {random_text(2, 9)}," and went on.'
    ]
    harmless += [
        "In this paper the word moron is traced to its origin.",
        "Good morning.",
        "",
        None,
    ]
    actual = scores(spark, model, abusive + harmless)
    assert [score >= 0.5 for score in actual] == [True] * len(abusive) + [False] * len(
        harmless
    )
    assert scores(spark, model, []) == []


def test_learns_toxic_terms_and_benign_near_matches(spark):
    toxic = [
        (n, f"{random_text(n, 40)} snarfle {random_text(-n, 9)} snarfle")
        for n in range(1, 40)
    ]
    clean = [(n, f"{random_text(n, 40)} snaffle") for n in range(40, 300)]
    duplicates = [
        (n, f"{random_text(0, 40)} snarfle bystander") for n in range(300, 400)
    ]
    labels = [(n, int(n < 40 or n >= 300)) for n in range(1, 400)]
    labels += [
        (None, 1),
        (9001, 1),
        (9002, 0),
        (9006, None),
        (9007, 0),
        (9007, 0),
        (12345, 1),
    ]
    docs_df = documents(spark, toxic + clean + duplicates + EDGE_CASE_ROWS)
    model = train_toxicity_model(docs_df, make_labels_df(spark, labels), seed_terms=())
    assert model.terms == ["snarfle"]
    with pytest.raises(ValueError, match="over 1 words"):
        train_toxicity_model(
            docs_df,
            make_labels_df(spark, labels),
            (),
            ToxicityTrainingConfig(max_words=1),
        )

    endings = [
        "Snarfle! snarfle",
        "snarfl snarfie",
        "snaffle snaffle",
        "bystander bystander",
    ]
    texts = [f"{random_text('new', 40)} {ending}" for ending in endings]
    texts.append(f"{random_text('new', 100_000)} snarfle snarfle")
    assert [score >= 0.5 for score in scores(spark, model, texts)] == [1, 1, 0, 0, 1]
    edge_scores = collect_rows(
        model.score(documents(spark, EDGE_CASE_ROWS)).select("score")
    )
    assert len(edge_scores) == len(EDGE_CASE_ROWS) and all(
        0 <= score < 0.5 for (score,) in edge_scores
    )


def test_query_is_accurate_without_holdout_label_leakage(spark, large_dir, tmp_path):
    true_labels = dict(read_sample_rows(large_dir, "labels", "doc_id", "toxic"))
    holdout_ids = {n for n in true_labels if zlib.crc32(str(n).encode()) % 5 == 0}
    flipped_df = make_labels_df(
        spark, [(n, label ^ (n in holdout_ids)) for n, label in true_labels.items()]
    )
    flipped_df.write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{large_dir}/documents.parquet")

    scored_rows = sorted(collect_rows(queries.toxicity(spark, str(tmp_path))))
    assert {row[0] for row in scored_rows if row[1]} & set(true_labels) == holdout_ids
    flagged_ids = {row[0] for row in scored_rows if row[3]} & holdout_ids
    toxic_ids = {n for n in holdout_ids if true_labels[n]}
    assert len(flagged_ids & toxic_ids) > 0.93 * len(flagged_ids | toxic_ids)
    baseline_rows = sorted(collect_rows(queries.toxicity(spark, large_dir)))
    assert (
        max(
            abs(row[2] - baseline[2])
            for row, baseline in zip(scored_rows, baseline_rows)
        )
        < 1e-6
    )
