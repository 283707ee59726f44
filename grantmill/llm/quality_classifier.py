"""A text quality classifier trained on document-level labels by multiple-instance learning.

Each text is a bag of passages. There are no passage-level labels, so the network in
``gated_attention`` learns which passages to attend to. Training runs on the executors: in each
epoch, every shard of the examples updates the weights independently and the results are averaged.
Scoring is a single scan with no shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.llm.batches import to_byte_buffer, map_texts
from grantmill.llm.corpus import workspace
from grantmill.llm.gated_attention import run_adam, forward, init_weights
from grantmill.llm.passages import NUM_FEATURES, Bags, encode_passages
from grantmill.sources.staging import Scratch

_SCORE_SCHEMA = "score double, n_passages long, focus_word long, focus_weight double"


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Sampling settings and hyperparameters for the quality classifier.

    At most ``max_labels`` labels are sampled by hash, each with its full text. A task trains on
    about ``passages_per_shard`` passages, running ``steps`` batches of ``batch_texts`` texts in
    each of ``passes`` epochs. The learning rate decays linearly from ``rate`` to 0.
    """

    max_labels: int = 20_000
    passage_words: int = 64
    passages_per_shard: int = 32_768
    passes: int = 4
    steps: int = 150
    batch_texts: int = 32
    rate: float = 0.01
    weight_decay: float = 0.1
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    weights: np.ndarray
    passage_words: int

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``text`` with ``score``, the probability that it is good, and attention details.

        The details are ``n_passages`` and, for the passage with the highest attention (the first on
        ties), its ``focus_weight`` and first word index, ``focus_word``. Existing columns with
        these names are overwritten. Long texts are not truncated. A null or blank text has no
        passages, null focus columns and a score of 0. Rows are scored independently, including
        duplicates, and empty input returns no rows.
        """
        scored = map_texts(df, self._judge, _SCORE_SCHEMA)
        # Round away floating-point differences caused by batching.
        return scored.withColumns(
            {name: F.round(name, 9) for name in ("score", "focus_weight")}
        )

    def _judge(self, texts: pa.Array) -> dict:
        (features, sizes), first_words = encode_passages(texts, self.passage_words)
        bag_sizes = sizes[sizes > 0]
        output = forward(self.weights, Bags(features, bag_sizes))
        bag_ids = np.repeat(np.arange(len(bag_sizes)), bag_sizes)
        focus = np.lexsort((-output.attention.round(12), bag_ids))[
            np.cumsum(bag_sizes) - bag_sizes
        ]
        text_to_bag = pa.array(np.cumsum(sizes > 0) - 1, mask=sizes == 0)
        return {
            "score": pa.array(output.scores).take(text_to_bag).fill_null(0.0),
            "n_passages": sizes,
            "focus_word": pa.array(first_words[focus]).take(text_to_bag),
            "focus_weight": pa.array(output.attention[focus]).take(text_to_bag),
        }


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    config: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Train on the full texts whose ``doc_id`` has ``quality`` 1 (good) or 0 (bad) in ``labels``.

    Other labels, null IDs and texts with no words are ignored. Duplicate texts and rows count as
    one example, and a text with both labels yields one example per label. With no examples, every
    non-blank text scores 0.5. The model depends on ``config.seed`` but not on partitioning.
    """
    with workspace(docs.sparkSession, "classifier") as scratch:
        examples, (n_examples, n_good, n_passages) = _build_examples(
            docs, labels, config, scratch
        )
        weights = init_weights((n_good + 1) / (n_examples + 2), config.seed)
        n_shards = math.ceil(n_passages / config.passages_per_shard)
        for epoch in range(config.passes if n_examples else 0):
            weights = _train_epoch(weights, examples, n_shards, epoch, config)
    return QualityModel(weights, config.passage_words)


def _build_examples(
    docs: DataFrame, labels: DataFrame, config: QualityTrainingConfig, scratch: Scratch
) -> tuple[DataFrame, list[int]]:
    """Return the encoded examples and the counts of examples, good examples and passages."""

    def encode(texts: pa.Array) -> dict:
        (features, sizes), _ = encode_passages(texts, config.passage_words)
        bags = np.split(features, np.cumsum(sizes)[:-1])
        return {"passages": pa.array([bag.tobytes() for bag in bags], pa.binary())}

    valid_labels = labels.filter(F.col("quality").isin(0, 1) & F.isnotnull("doc_id"))
    doc_labels = valid_labels.select(
        "doc_id", (F.col("quality") == 1).alias("good")
    ).distinct()
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "good").limit(config.max_labels)
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    texts = texts.select(F.xxhash64("text").alias("content"), "good", "text")
    encoded = map_texts(texts, encode, "passages binary").filter(
        F.length("passages") > 0
    )
    n_passages = F.zeroifnull(F.sum(F.length("passages")) / NUM_FEATURES).cast("long")
    metrics = F.array(F.count("*"), F.count_if("good"), n_passages)
    return scratch.stage_measured(encoded.distinct(), "examples", metrics)


def _train_epoch(
    weights: np.ndarray,
    examples: DataFrame,
    n_shards: int,
    epoch: int,
    config: QualityTrainingConfig,
) -> np.ndarray:
    """Train each shard for one epoch and average the parameters, weighted by example count."""
    progress = (epoch + np.arange(config.steps) / config.steps) / config.passes
    learning_rates = config.rate * (1 - progress)

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("content", "ascending"), ("good", "ascending")])
        data, offsets = to_byte_buffer(shard["passages"].combine_chunks())
        bags = Bags(data.reshape(-1, NUM_FEATURES), np.diff(offsets) // NUM_FEATURES)
        rng = np.random.default_rng([config.seed, epoch, shard["shard"][0].as_py()])
        batches = np.resize(
            rng.permutation(len(shard)), (config.steps, config.batch_texts)
        )
        labels = shard["good"].to_numpy()
        new_weights = run_adam(
            weights, bags, labels, batches, learning_rates, config.weight_decay
        )
        indices = np.arange(len(weights))
        n_texts = np.full(len(weights), len(shard))
        return pa.table({"place": indices, "weight": new_weights, "texts": n_texts})

    sharded = examples.withColumn(
        "shard", F.pmod("content", F.lit(n_shards)).cast("int")
    )
    by_shard = sharded.repartitionById(n_shards, "shard").groupBy("shard")
    shard_weights = by_shard.applyInArrow(
        train_shard, "place long, weight double, texts long"
    )
    # Sum as decimals so that the result does not depend on aggregation order.
    weighted_sum = F.sum(
        (F.col("weight") * F.col("texts")).cast("decimal(28, 12)")
    ).cast("double")
    means = shard_weights.groupBy("place").agg(
        (weighted_sum / F.sum("texts")).alias("mean")
    )
    return means.toArrow().sort_by("place")["mean"].to_numpy()
