"""Lexicon-based toxicity scoring with fuzzy matching and context weighting.

1. The lexicon consists of seed terms plus terms learned from the labels.
2. Every word is looked up in the lexicon's trie with a Levenshtein automaton.
3. Each match is weighted by the label counts of its spelling, so "closer" does not count as
   "loser". Unseen spellings use a prior estimated from other rare spellings of the term's stem.
4. The context window scales the weight down for quotation and up for direct address.
5. Logistic calibration maps a text's total evidence and evidence density to a probability.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantmill.llm.batches import chunks, map_texts, run_start_mask
from grantmill.llm.corpus import text_or_empty, workspace
from grantmill.llm.fuzzy_trie import EDIT_LENGTHS, LexiconTrie
from grantmill.llm.word_context import QUOTED, Wording
from grantmill.operators.joins import skew_join

# Common English insults, included in the lexicon even without supporting labels.
SEED_TERMS = (
    "asshole",
    "bastard",
    "cretin",
    "dumbass",
    "idiot",
    "imbecile",
    "moron",
    "stupid",
)

# Logistic coefficients before training: intercept, total evidence and evidence density.
DEFAULT_CALIBRATION = (-3.5, 6.0, 0.0)

# Words sharing a prefix of one of these lengths pool their counts, e.g. "idiots" and "idiotic".
STEM_LENGTHS = (5, 7)

# Prior probability that a text containing a match is toxic.
_TRUST = 0.9

_CHUNK_BYTES = 4 << 20
_WORD_COUNTS_SCHEMA = "word string, toxic long, clean long"
_EVIDENCE_SCHEMA = (
    "evidence double, n_words long, n_terms long, n_misspelled long, n_quoted long"
)


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Limits on the training data and on the model, which is sent to every task.

    At most ``max_labels`` labels are sampled by hash. A word becomes a term if at least
    ``min_precision`` of the texts containing it are toxic, and the log-likelihood ratio of the word
    or its stem (observed rate versus base rate) is at least ``min_support``. The lexicon is never
    truncated: training fails if there are more than ``max_words`` terms or spellings.
    """

    max_labels: int = 100_000
    max_words: int = 1_000_000
    min_precision: float = 0.75
    min_support: float = 10.0


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity lexicon with per-spelling label counts and calibration coefficients.

    ``toxic`` and ``clean`` count the labelled texts containing each of the ``spellings``.
    ``priors`` holds the probability that a text with an unseen spelling is toxic, by term and edit
    distance. ``firm`` flags the terms that still qualify with any one training text left out.
    """

    terms: list[str]
    firm: np.ndarray
    priors: np.ndarray
    spellings: pa.Array
    toxic: np.ndarray
    clean: np.ndarray
    base_rate: float
    curve: Sequence[float] = DEFAULT_CALIBRATION

    @cached_property
    def trie(self) -> LexiconTrie:
        return LexiconTrie(self.terms)

    def score(self, df: DataFrame) -> DataFrame:
        """Replace the ``text`` column with a ``score`` from 0 to 1 and match counts.

        The counts are ``n_terms`` and its subsets ``n_misspelled`` and ``n_quoted``. Existing
        columns with these names are overwritten. Null and empty texts score the same as any text
        with no matches. Long texts are not truncated. Rows are scored independently, including
        duplicates, and empty input produces empty output.
        """
        logit = sum(
            weight * value for weight, value in zip(self.curve, _calibration_features())
        )
        evidence_df = map_texts(df, self.evidence, _EVIDENCE_SCHEMA, _CHUNK_BYTES)
        scored = evidence_df.withColumn("score", F.round(1 / (1 + F.exp(-logit)), 9))
        return scored.drop("evidence", "n_words")

    def evidence(
        self, texts: pa.Array, labels: np.ndarray | None = None
    ) -> dict[str, np.ndarray]:
        """Aggregate matches per text, using leave-one-out counts if ``labels`` is given."""
        wording = Wording.of(texts)
        row, code, vocabulary = wording.tokens
        term_idx, edits = self.trie.nearest(vocabulary)
        positions = np.flatnonzero((term_idx >= 0)[code])
        text_idx = row[positions]
        word_idx = code[positions]
        term_idx = term_idx[word_idx]
        edits = edits[word_idx]

        spelling_idx = (
            pc.index_in(vocabulary.take(word_idx), self.spellings)
            .fill_null(-1)
            .to_numpy()
        )
        toxic = np.append(self.toxic, 0)[spelling_idx]
        clean = np.append(self.clean, 0)[spelling_idx]
        in_lexicon = True
        if labels is not None:
            is_toxic = labels[text_idx]
            toxic = np.maximum(toxic - is_toxic, 0)
            clean = np.maximum(clean - ~is_toxic, 0)
            in_lexicon = self.firm[term_idx] | (edits > 0) | ~is_toxic
        precision = (toxic + self.priors[term_idx, edits]) / (toxic + clean + 1)
        weight = (
            in_lexicon
            * (np.maximum(precision - self.base_rate, 0) / (1 - self.base_rate)) ** 2
        )
        context_weight = wording.intent(positions)
        is_strong_match = weight > 0.25

        def sum_per_text(
            rows: np.ndarray, weights: np.ndarray | None = None
        ) -> np.ndarray:
            return np.bincount(rows, weights, minlength=len(texts))

        return {
            "evidence": sum_per_text(text_idx, weight * context_weight).astype(
                np.float64
            ),
            "n_words": sum_per_text(row),
            "n_terms": sum_per_text(text_idx[is_strong_match]),
            "n_misspelled": sum_per_text(text_idx[is_strong_match & (edits > 0)]),
            "n_quoted": sum_per_text(
                text_idx[is_strong_match & (context_weight == QUOTED)]
            ),
        }


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Sequence[str] = SEED_TERMS,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train on the full text of documents whose ``doc_id`` has ``toxic`` 0 or 1 in ``labels``.

    Other labels and null ids are ignored. Examples are deduplicated by text and label, so a text
    with both labels counts once per class. Without labels, the lexicon is just ``seed_terms``.
    """
    valid_labels = labels.filter(F.col("toxic").isin(0, 1)).select(
        "doc_id", F.col("toxic") == 1
    )
    valid_labels = (
        valid_labels.toDF("doc_id", "toxic")
        .distinct()
        .orderBy(F.xxhash64("doc_id"), "toxic")
    )
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    examples = texts.join(F.broadcast(valid_labels.limit(config.max_labels)), "doc_id")
    with workspace(docs.sparkSession, "toxicity") as scratch:
        # Smooth the base rate with a prior of one toxic text in ten, in case labels are scarce.
        base_rate = (F.count_if("toxic") + 1) / (F.count("*") + 10)
        examples, base_rate = scratch.stage_measured(
            examples.drop("doc_id").distinct(), "texts", base_rate
        )
        counts = scratch.stage(_count_words_by_label(examples), "words")
        lexicon = _learn_terms(counts, examples, base_rate, config)
        lexicon |= {term.lower(): True for term in seed_terms}
        model = _build_model_with_spellings(
            lexicon, counts, base_rate, config.max_words
        )
        return replace(model, curve=_fit_calibration(model, examples))


def _count_words_by_label(examples: DataFrame) -> DataFrame:
    """Count the ``toxic`` and ``clean`` texts that contain each ``word``."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, _CHUNK_BYTES):
            row, code, vocabulary = Wording.of(chunk["text"]).tokens
            pairs = np.sort(row << 32 | code)
            pairs = pairs[run_start_mask(pairs)]
            is_toxic = chunk["toxic"].to_numpy(zero_copy_only=False)[pairs >> 32]
            counts = np.bincount(
                (pairs & 0xFFFFFFFF) * 2 + is_toxic, minlength=2 * len(vocabulary)
            )
            words = vocabulary.cast(pa.string())
            yield pa.record_batch(
                {"word": words, "toxic": counts[1::2], "clean": counts[::2]}
            )

    partial_counts = examples.mapInArrow(count_words, _WORD_COUNTS_SCHEMA)
    return partial_counts.groupBy("word").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )


def _learn_terms(
    counts: DataFrame,
    examples: DataFrame,
    base_rate: float,
    config: ToxicityTrainingConfig,
) -> dict[str, bool]:
    """Map each qualifying term to whether it still qualifies with one text left out.

    Terms are ordered by descending effective toxic count, the inverse Simpson index of the word's
    contexts. With raw counts, near-duplicates of one toxic text would make all its rare words terms.
    """

    def log_likelihood_ratio(toxic: Column, clean: Column) -> Column:
        precision = F.try_divide(toxic, toxic + clean)
        toxic_llr = toxic * F.log(precision / base_rate)
        clean_llr = F.zeroifnull(clean * F.log((1 - precision) / (1 - base_rate)))
        return F.zeroifnull(
            F.when(
                precision >= max(config.min_precision, base_rate), toxic_llr + clean_llr
            )
        )

    toxic, clean = F.col("toxic"), F.col("clean")
    contexts = examples.filter("toxic").mapInArrow(
        _extract_word_contexts, "word string, context long"
    )
    inverse_simpson = F.round(F.sum("count") ** 2 / F.sum(F.col("count") ** 2)).alias(
        "toxic"
    )
    effective_counts = (
        contexts.groupBy("word", "context").count().groupBy("word").agg(inverse_simpson)
    )
    words = counts.drop("toxic").join(effective_counts, "word", "left").fillna(0)
    words = words.filter(F.col("word") != "")

    stems = [
        F.concat("word", F.lit(" ")),
        *(F.left("word", F.lit(n)) for n in STEM_LENGTHS),
    ]
    word_stems = words.withColumn("stem", F.explode(F.array_distinct(F.array(*stems))))
    stem_scores = word_stems.groupBy("stem").agg(
        log_likelihood_ratio(F.sum(toxic), F.sum(clean)).alias("support"),
        log_likelihood_ratio(F.sum(toxic) - 1, F.sum(clean)).alias("without_one"),
    )
    toxic_stems = stem_scores.filter(F.col("support") >= config.min_support)
    terms = skew_join(
        word_stems.filter(log_likelihood_ratio(toxic, clean) > 0), toxic_stems, "stem"
    ).groupBy("word")
    terms = terms.agg(
        F.max("without_one") >= config.min_support, F.max(toxic).alias("texts")
    )
    ranked_terms = _collect_words(terms, config.max_words).sort_by(
        [("texts", "descending")]
    )
    return dict(zip(ranked_terms[0].to_pylist(), ranked_terms[1].to_pylist()))


def _collect_words(words: DataFrame, max_words: int) -> pa.Table:
    table = words.limit(max_words + 1).toArrow()
    if len(table) > max_words:
        raise ValueError(
            f"the model would have over {max_words} words; raise min_support or max_words"
        )
    return table.sort_by("word")


def _extract_word_contexts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each text's distinct words with a hash of their two neighbours at first occurrence."""
    for chunk in chunks(batches, _CHUNK_BYTES):
        row, code, vocabulary = Wording.of(chunk["text"]).tokens
        hashes = np.array(
            [zlib.crc32(word.encode()) for word in vocabulary.to_pylist()], np.int64
        )
        is_start, (_, first_idx) = run_start_mask(row), np.unique(
            row << 32 | code, return_index=True
        )
        prev_hash = np.roll(hashes[code], 1) * ~is_start
        next_hash = np.roll(hashes[code] * ~is_start, -1)
        words = vocabulary.cast(pa.string()).take(code[first_idx])
        yield pa.record_batch(
            {
                "word": words,
                "context": prev_hash[first_idx] << 32 | next_hash[first_idx],
            }
        )


def _build_model_with_spellings(
    lexicon: dict[str, bool], counts: DataFrame, base_rate: float, max_words: int
) -> ToxicityModel:
    terms = list(lexicon)
    trie = LexiconTrie(terms)

    def match_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term_idx, edits = trie.nearest(batch["word"])
            yield batch.append_column("term", term_idx).append_column(
                "edits", edits
            ).filter(term_idx >= 0)

    matches_df = counts.mapInArrow(
        match_terms, f"{_WORD_COUNTS_SCHEMA}, term long, edits long"
    )
    matches = _collect_words(matches_df, max_words)
    toxic, clean, term_idx, edits = (
        column.to_numpy() for column in matches.columns[1:]
    )

    # Good-Turing: estimate the priors for unseen spellings from those seen exactly once.
    is_singleton = (toxic + clean == 1) & (edits > 0)
    _, stem_idx = np.unique(
        [term[: STEM_LENGTHS[0]] for term in terms], return_inverse=True
    )
    singleton_counts = np.zeros((2, len(terms), len(EDIT_LENGTHS) + 1))
    np.add.at(
        singleton_counts,
        (toxic[is_singleton], stem_idx[term_idx[is_singleton]], edits[is_singleton]),
        1,
    )
    priors = ((singleton_counts[1] + _TRUST) / (singleton_counts.sum(axis=0) + 1))[
        stem_idx
    ]
    is_stable = np.array([*lexicon.values()], bool)
    spellings = matches["word"].combine_chunks()
    return ToxicityModel(terms, is_stable, priors, spellings, toxic, clean, base_rate)


def _calibration_features() -> list[Column]:
    per_hundred_words = 100 * F.col("evidence") / (F.col("n_words") + 100)
    return [F.lit(1.0), F.log1p("evidence"), F.log1p(per_hundred_words)]


def _fit_calibration(model: ToxicityModel, examples: DataFrame) -> list[float]:
    """Fit a logistic regression by damped Newton, regularized towards ``DEFAULT_CALIBRATION``."""

    def compute_evidence(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(batches, _CHUNK_BYTES):
            labels = chunk["toxic"].to_numpy(zero_copy_only=False)
            yield pa.record_batch(
                {"toxic": labels, **model.evidence(chunk["text"], labels)}
            )

    evidence_df = examples.mapInArrow(
        compute_evidence, f"toxic boolean, {_EVIDENCE_SCHEMA}"
    )
    training_df = evidence_df.select("toxic", *_calibration_features())
    labels, *features = (column.to_numpy() for column in training_df.toArrow().columns)
    features = np.array(features)
    coefs = np.array(DEFAULT_CALIBRATION)
    for _ in range(200):
        probs = 1 / (1 + np.exp(-coefs @ features))
        gradient = features @ (probs - labels) + coefs - DEFAULT_CALIBRATION
        step = np.linalg.solve(
            features * probs * (1 - probs) @ features.T + np.eye(3), gradient
        )
        coefs -= step / max(1, np.abs(step @ features).max(initial=0))
    return coefs.tolist()
