"""Language identification using sparse logistic regression on TF-IDF character n-grams."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.llm.batches import to_list_array, chunks, map_texts, run_start_mask
from grantmill.llm.corpus import workspace
from grantmill.llm.ftrl import FtrlLearner, fit_temperature, softmax
from grantmill.operators.ranking import top_k_per_group

UNDETERMINED = "und"

MAX_NGRAM_LENGTH = 3
FEATURE_BITS = 17
# Together with the feature count, this bounds the size of the model sent to every task.
MAX_LANGUAGES = 256

_VECTOR_SCHEMA = "features array<int>, values array<float>"
_LETTER_PATTERN = r"\p{L}"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier. ``weights`` has a row per active feature and a column per language."""

    languages: list[str]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with the predicted language ``lang_pred`` and its probability ``score``.

        Ties are broken by language name. Null texts and texts without letters get ``und`` with a
        score of 0, as do all texts if the model has no languages. Long texts are not truncated.
        Rows, including duplicates, are scored independently, and empty input returns no rows.
        Existing ``lang_pred`` and ``score`` columns are overwritten.
        """

        def predict_batch(texts: pa.Array) -> dict:
            has_letter = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
                zero_copy_only=False
            )
            probs = softmax(self.logits(texts) / self.temperature)
            lang_idx = np.where(has_letter, probs.argmax(axis=1), len(self.languages))
            return {
                "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(lang_idx),
                "score": np.round(probs.max(axis=1) * has_letter, 6),
            }

        if self.languages:
            return map_texts(df, predict_batch, "lang_pred string, score double")
        default_cols = {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        return df.drop("text").withColumns(default_cols)

    def logits(self, texts: pa.Array) -> np.ndarray:
        row, feature, value = tf_idf(texts, self.idf)
        weight_idx = np.full(len(self.idf), -1, np.int32)
        weight_idx[self.features] = np.arange(len(self.features))
        is_active = weight_idx[feature] >= 0
        offsets = np.searchsorted(row[is_active], np.arange(1, len(texts)))
        vectors = zip(
            np.split(value[is_active], offsets),
            np.split(weight_idx[feature[is_active]], offsets),
        )
        return np.array(
            [values @ self.weights[indices] for values, indices in vectors], np.float64
        )


def train_language_model(
    docs: DataFrame,
    texts_per_language: int = 1000,
    learner: FtrlLearner = FtrlLearner(),
) -> LanguageModel:
    """Train on the rows of ``docs`` with a non-null ``lang`` and at least one letter in ``text``.

    Document frequencies are computed over all such rows. Weights are fitted on a hash-based sample
    of at most ``texts_per_language`` distinct, untruncated texts per language to limit class
    imbalance. 20% of the sample is held out for temperature scaling.
    """
    labelled = docs.filter(F.isnotnull("lang") & F.col("text").rlike(_LETTER_PATTERN))
    labelled = labelled.select("lang", "text", F.xxhash64("text").alias("draw"))
    bounds = _compute_sample_bounds(labelled.drop("text"), texts_per_language)
    if not bounds:
        return LanguageModel([], np.empty(0), np.empty(0, int), np.empty((0, 0)))
    languages, train_bounds, sample_bounds = map(list, zip(*bounds))
    idf = _compute_idf(labelled.select("text"))

    def vectorize(texts: pa.Array) -> dict:
        row, feature, value = tf_idf(texts, idf)
        lengths = np.bincount(row, minlength=len(texts))
        return {
            "features": to_list_array(feature, lengths),
            "values": to_list_array(value, lengths),
        }

    label = F.array_position(F.lit(languages), F.col("lang")).cast("int") - 1
    sample = labelled.filter(F.col("draw") <= F.get(F.lit(sample_bounds), label))
    sample = sample.select(label.alias("label"), "draw", "text").distinct()
    is_train = F.col("draw") <= F.get(F.lit(train_bounds), F.col("label"))
    with workspace(docs.sparkSession, "languages") as scratch:
        sample = scratch.stage(sample, "texts")
        examples = map_texts(sample.filter(is_train), vectorize, _VECTOR_SCHEMA)
        weights = learner.fit(examples, len(idf), len(languages)).astype(np.float32)
        features = np.flatnonzero(weights.any(axis=1))
        model = LanguageModel(languages, idf, features, weights[features])
        return _calibrate_model(model, sample.filter(~is_train))


def tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized TF-IDF vectors as sparse (row, feature, value) arrays."""
    row, feature, count = ngram_counts(texts)
    value = (1 + np.log(count, dtype=np.float32)) * idf[feature]
    norms = np.sqrt(np.add.reduceat(value * value, np.flatnonzero(run_start_mask(row))))
    return row, feature, value / norms[row]


def ngram_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (row, feature, count) arrays of hashed n-grams in lowercased, space-padded texts."""
    lowered = pc.utf8_lower(texts)
    joined = f" {'  '.join(lowered.to_pylist())} "
    code_points = np.maximum(
        np.frombuffer(joined.encode("utf-32-le"), np.uint32), ord(" ")
    )
    lengths = pc.utf8_length(lowered).to_numpy() + 2
    row_bits = np.repeat(
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS, lengths
    )

    hashes = np.ones(len(code_points) + 1, np.uint32)
    keys = []
    for offset in range(MAX_NGRAM_LENGTH):
        hashes = (
            hashes[:-1] ^ hashes[:-1] >> 15 ^ code_points[offset:]
        ) * _HASH_MULTIPLIER
        start_row_bits = row_bits[: len(hashes)]
        keys.append(
            (start_row_bits | hashes >> 32 - FEATURE_BITS)[
                start_row_bits == row_bits[offset:]
            ]
        )
    keys = np.sort(np.concatenate(keys)).view(np.int32)
    run_starts = np.flatnonzero(run_start_mask(keys))
    unique_keys = keys[run_starts]
    counts = np.diff(run_starts, append=len(keys))
    return unique_keys >> FEATURE_BITS, unique_keys & (1 << FEATURE_BITS) - 1, counts


def _compute_sample_bounds(
    hashes: DataFrame, sample_size: int
) -> list[tuple[str, int, int]]:
    """Return each language with the 80th percentile and max of its ``sample_size`` lowest hashes."""
    with workspace(hashes.sparkSession, "draws") as scratch:
        hashes = scratch.stage(hashes.distinct(), "draws")
        counts = hashes.groupBy("lang").count().take(MAX_LANGUAGES + 1)
        if len(counts) > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        if not counts:
            return []
        # Hashes are uniformly distributed, so prefilter to about twice the sample size for ranking.
        text_count = F.map_from_arrays(
            *(F.lit(list(column)) for column in zip(*counts))
        )[F.col("lang")]
        candidates = hashes.filter(
            (F.col("draw") / 2.0**64 + 0.5) * text_count <= 2 * sample_size + 50
        )
        sample_by_lang = top_k_per_group(
            candidates, ["lang"], ["draw"], sample_size
        ).groupBy("lang")
        return sorted(
            sample_by_lang.agg(
                F.percentile_approx("draw", 0.8, 10**6), F.max("draw")
            ).collect()
        )


def _compute_idf(texts: DataFrame) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(1 << FEATURE_BITS, np.int64)
        for chunk in chunks(batches):
            doc_freqs += np.bincount(
                ngram_counts(chunk["text"])[1], minlength=len(doc_freqs)
            )
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partition_counts = texts.mapInArrow(count_doc_freqs, "feature long, holders long")
    totals = (
        partition_counts.groupBy("feature")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
    )
    doc_freqs = np.zeros(1 << FEATURE_BITS)
    doc_freqs[totals["feature"].to_numpy()] = totals["holders"].to_numpy()
    # Every text is space-padded, so the maximum document frequency equals the number of texts.
    return (1 + np.log((1 + doc_freqs.max()) / (1 + doc_freqs))).astype(np.float32)


def _calibrate_model(model: LanguageModel, holdout: DataFrame) -> LanguageModel:
    num_languages = len(model.languages)

    def compute_logits(texts: pa.Array) -> dict:
        return {
            "logits": to_list_array(
                model.logits(texts).ravel(), np.full(len(texts), num_languages)
            )
        }

    scored = map_texts(holdout, compute_logits, "logits array<double>").toArrow()
    logits = pc.list_flatten(scored["logits"]).to_numpy().reshape(-1, num_languages)
    return replace(
        model, temperature=fit_temperature(logits, scored["label"].to_numpy())
    )
