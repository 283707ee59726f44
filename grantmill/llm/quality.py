"""Quality rules with cutoffs calibrated to bound the false rejection rate.

The labelled texts are split in two. The training split proposes a cutoff per rule. The holdout
split determines how far to relax the proposal for each stratum, using exact binomial bounds. See
Angelopoulos et al., "Learn then Test" (2021).
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantmill.llm.corpus import (
    DOC_KEY,
    drop_documents,
    null_safe_key,
    with_key,
    workspace,
)
from grantmill.llm.text_counts import compute_text_counts
from grantmill.operators.joins import skew_join
from grantmill.sources.staging import stage

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Each rule limits a ratio, given as (numerator, denominator) columns. Higher is worse.
RULES = {
    "symbols": ("n_symbols", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "non_letters": ("n_non_letters", "word_chars"),
    "short_words": ("n_words", "word_chars"),
    "repeated_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
}

# Candidate slack values, in testing order: how far each proposed cutoff is relaxed towards 1.
SLACKS = (0.8, 0.6, 0.4, 0.3, 0.2, 0.15, 0.1, 0.05, 0.02, 0.0)

_GRID_SIZE = 200


@dataclass(frozen=True)
class RiskLimit:
    """With probability ``confidence``, no stratum exceeds the ``false_rejection`` rate.

    The rate is the fraction of distinct good texts rejected by any cutoff, among those that pass
    the base rules. The guarantee assumes that each stratum's labelled texts are a random sample of
    that stratum.
    """

    false_rejection: float = 0.05
    confidence: float = 0.95

    def __post_init__(self) -> None:
        if not (0 < self.false_rejection < 1 and 0.5 <= self.confidence < 1):
            raise ValueError(
                "false_rejection must lie in (0, 1) and confidence in [0.5, 1)"
            )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    limit: RiskLimit = RiskLimit(),
) -> DataFrame:
    """Return each row's key, ``doc_id``, ``compute_text_counts`` columns and rule results.

    ``base_failed`` flags texts under ``MIN_WORDS`` words, including null and empty ones, and texts
    with more than ``MAX_REPEAT_PERCENT`` repeated words. ``broken_rules`` lists the rules whose
    cutoff is strictly exceeded. ``kept`` is true if neither applies. ``risk_bound`` is the
    stratum's certified upper bound. Long texts are not truncated, other columns are ignored, and
    empty input returns no rows.

    ``labels`` has ``doc_id`` and ``quality`` (1 for good, 0 for bad); nulls are ignored. Duplicate
    texts and rows count as one example. Null forms its own stratum. A stratum with too few labels
    to certify any candidate falls back to the base rules, with a ``risk_bound`` of 0.
    """
    keyed = with_key(
        docs,
        "doc_id",
        null_safe_key(stratum).alias("stratum"),
        F.xxhash64("text").alias("content"),
        "text",
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    )
    with workspace(docs.sparkSession, "quality") as scratch:
        counts = stage(
            compute_text_counts(keyed).withColumn("base_failed", base_failed),
            "text-counts",
        )
        examples = scratch.stage(_build_examples(counts, labels), "examples")
        is_train = F.pmod("content", F.lit(3)) == 0
        cutoffs = propose_cutoffs(examples.where(is_train))
        holdout = examples.where(~is_train & F.col("good"))
        certified = stage(certify_cutoffs(holdout, cutoffs, limit), "cutoffs")

    results = skew_join(counts, certified, "stratum", "left").fillna(
        {"slack": 1.0, "risk_bound": 0.0}
    )
    results = results.withColumn(
        "broken_rules", _violated_rules(cutoffs, F.col("slack"))
    )
    passes_rules = ~F.col("base_failed") & (F.size("broken_rules") == 0)
    return results.withColumn("kept", passes_rules).drop("stratum", "content", "slack")


def drop_low_quality(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """Return the rows of ``docs`` that pass ``evaluate_quality``, preserving all columns."""
    rejected = evaluate_quality(docs, labels, **options).where(~F.col("kept"))
    return drop_documents(docs, rejected)


def propose_cutoffs(
    examples: DataFrame, rejection_cost: float = 5.0
) -> dict[str, float]:
    """Return the cutoff per rule that best separates the ``good`` examples from the rest.

    One false rejection costs as much as ``rejection_cost`` false acceptances. Rules with no
    positive gain are omitted, and ties go to the middle cutoff. Only a fixed-size histogram is
    collected to the driver.
    """
    buckets = F.array(*(F.ceil(_rule_ratio(rule) * _GRID_SIZE) for rule in RULES))
    histogram = (
        examples.select("good", F.posexplode(buckets))
        .groupBy("good", "pos", "col")
        .count()
    )
    gains = np.zeros((len(RULES), _GRID_SIZE + 1))
    for is_good, rule, bucket, count in histogram.collect():
        gains[rule, :bucket] += -rejection_cost * count if is_good else count

    cutoffs = {}
    for rule, gain in zip(RULES, gains):
        if gain.max() > 0:
            best_buckets = np.flatnonzero(gain == gain.max())
            cutoffs[rule] = int(best_buckets[len(best_buckets) // 2]) / _GRID_SIZE
    return cutoffs


def certify_cutoffs(
    holdout: DataFrame, cutoffs: Mapping[str, float], limit: RiskLimit
) -> DataFrame:
    """Return the smallest certified ``slack`` and its ``risk_bound`` per ``stratum`` of good texts.

    The significance level is divided among the strata (Bonferroni correction). Within a stratum the
    candidates are nested, so they form a fixed-sequence test that stops at the first failure and
    needs no further correction.
    """
    rejections = [
        F.count_if(F.size(_violated_rules(cutoffs, F.lit(s))) > 0) for s in SLACKS
    ]
    counts = holdout.groupBy("stratum").agg(
        F.count("*").alias("trials"), F.array(*rejections).alias("rejections")
    )
    alpha = (1 - limit.confidence) / max(counts.count(), 1)

    @F.pandas_udf("double")
    def compute_risk_bound(rejected: pd.Series, trials: pd.Series) -> pd.Series:
        return pd.Series(
            [binomial_upper_bound(k, n, alpha) for k, n in zip(rejected, trials)]
        )

    candidates = F.explode(F.map_from_arrays(F.lit(list(SLACKS)), "rejections"))
    candidate_counts = counts.select(
        "stratum", "trials", candidates.alias("slack", "rejected")
    )
    bounds = candidate_counts.withColumn(
        "risk_bound", compute_risk_bound("rejected", "trials")
    )
    certified = bounds.where(F.col("risk_bound") <= limit.false_rejection)
    return certified.groupBy("stratum").agg(
        F.min("slack").alias("slack"), F.max("risk_bound").alias("risk_bound")
    )


def binomial_upper_bound(events: int, trials: int, alpha: float) -> float:
    """Return the one-sided Clopper-Pearson upper bound at significance level ``alpha``."""
    if events >= trials:
        return 1.0
    # Terms more than 40 standard deviations below the last one are negligible in double precision.
    counts = np.arange(max(0, events - 40 * math.isqrt(events) - 40), events + 1)
    log_binom = math.lgamma(trials + 1) - np.array(
        [math.lgamma(count + 1) + math.lgamma(trials - count + 1) for count in counts]
    )
    low, high = events / trials, 1.0
    while high - low > 1e-12:
        rate = (low + high) / 2
        tail = np.exp(
            log_binom + counts * math.log(rate) + (trials - counts) * math.log1p(-rate)
        )
        low, high = (rate, high) if tail.sum() > alpha else (low, rate)
    return high


def _build_examples(counts: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the distinct labelled texts that pass the base rules."""
    valid_labels = labels.where(F.col("quality").isin(0, 1))
    doc_labels = valid_labels.select(
        "doc_id", (F.col("quality") == 1).alias("good")
    ).distinct()
    labelled = skew_join(counts.where(~F.col("base_failed")), doc_labels, "doc_id")
    return labelled.drop("doc_id", *DOC_KEY).distinct()


def _rule_ratio(rule: str) -> Column:
    return F.try_divide(*RULES[rule])


def _violated_rules(cutoffs: Mapping[str, float], slack: Column) -> Column:
    violations = [
        F.when(_rule_ratio(rule) > cutoff + slack * (1 - cutoff), rule)
        for rule, cutoff in cutoffs.items()
    ]
    return F.array_compact(F.array(*violations).cast("array<string>"))
