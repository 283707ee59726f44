"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of shuffled documents. A document's virtual finish time is the cumulative
word count of its queue through that document, divided by the source's target. Sorting by finish
time interleaves the sources proportionally, so every slice of the mix has the same composition as
the whole. The budget is exhausted at virtual time 1, where the mix ends and each source's current
document is truncated. See Demers, Keshav and Shenker, "Analysis and simulation of a fair queueing
algorithm" (1989).
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.llm.corpus import (
    FIRST_WORDS_PATTERN,
    DOC_KEY,
    WORD,
    null_safe_key,
    text_or_empty,
    with_key,
    workspace,
)
from grantmill.llm.prefix_sums import with_exclusive_prefix_sum
from grantmill.operators.joins import skew_join
from grantmill.operators.ordering import with_global_index
from grantmill.session import task_count
from grantmill.sources.staging import Scratch, stage

# Takes one row per source, with ``source`` and ``source_size``, and adds a ``weight`` column.
Weighting = Callable[[DataFrame], DataFrame]


class MixPlan(NamedTuple):
    """``sizes`` has one row per document, ``sources`` per source and ``schedule`` per sample."""

    sizes: DataFrame
    sources: DataFrame
    schedule: DataFrame

    def usage(self) -> DataFrame:
        """Return each document's ``size``, source size and target, and words ``taken``."""
        words_taken = self.schedule.groupBy("row").agg(F.sum("words").alias("taken"))
        joined = skew_join(
            self.sizes.join(words_taken, "row", "left"), self.sources, "queue"
        )
        taken = F.zeroifnull("taken").alias("taken")
        return joined.select("doc_id", "size", "source_size", "target", taken, "source")

    def documents(self, docs: DataFrame) -> DataFrame:
        """Return the scheduled ``docs``, one row per sample, to be read in ``mix_offset`` order.

        ``mix_offset`` is the number of words before a row, and ``mix_epoch`` is the number of times
        the document was already sampled. Both overwrite existing columns of the same name. The
        ``text`` of each source's last sample is truncated to its scheduled word count.
        """
        join_keys = [*DOC_KEY, "queue"]
        keyed = with_key(
            docs, null_safe_key("source").alias("queue"), F.struct("*").alias("doc")
        )
        scheduled = keyed.dropDuplicates(join_keys).join(self.schedule, join_keys)
        prefix = F.regexp_substr(
            "doc.text", F.format_string(FIRST_WORDS_PATTERN, "words")
        )
        text = F.when(F.col("words") < F.col("size"), prefix).otherwise(
            F.col("doc.text")
        )
        updated_doc = (
            F.col("doc").withField("text", text).withField("mix_epoch", F.col("epoch"))
        )
        updated_doc = updated_doc.withField("mix_offset", F.col("offset"))
        return scheduled.select(updated_doc.alias("doc")).select("doc.*")


def cycling_weights(weights: Sequence[float]) -> Weighting:
    """Assign ``weights`` round-robin to the sources, ordered by name with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        indexed = with_global_index(sources, [F.asc_nulls_last("source")], "place")
        weight = F.get(
            F.lit(list(weights)), (F.col("place") % len(weights)).cast("int")
        )
        return indexed.withColumn("weight", weight).drop("place")

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of at most ``budget_share`` times the total word count of ``docs``.

    The budget is split across sources by weight. Each source is read at most ``max_epochs`` times
    and reshuffled every epoch; any shortfall is redistributed to the other sources. Each source
    gets its target, rounded down to a whole word, regardless of document length. The plan depends
    on ``seed`` but not on partitioning, and ties go to the lower ``doc_id``.

    A null source is treated as a regular source. Null and blank texts have size 0 and are never
    sampled, nor are sources without a positive weight. Duplicate rows count as separate documents,
    other columns are ignored, and empty input produces an empty mix.
    """
    if budget_share < 0 or max_epochs < 1:
        raise ValueError(
            "budget_share must not be negative, and max_epochs must be at least 1"
        )
    size = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("long")
    keyed = with_key(
        docs, "doc_id", null_safe_key("source").alias("queue"), size.alias("size")
    )
    with workspace(docs.sparkSession, "mixing") as scratch:
        sizes = stage(keyed.withColumn("row", F.monotonically_increasing_id()), "sizes")
        totals = sizes.groupBy("queue").agg(F.sum("size").alias("source_size"))
        totals, total_words = scratch.stage_measured(
            totals, "totals", F.sum("source_size")
        )
        budget = budget_share * (total_words or 0)
        weighted = weighting(totals.withColumn("source", F.col("queue")[0]))
        sources = stage(
            _allocate_budget(weighted, budget, max_epochs, scratch), "sources"
        )

        samples = scratch.stage(
            _compute_finish_times(sizes, sources, max_epochs, seed), "timed"
        )
        order = ["finish", *DOC_KEY, "queue"]
        # Range boundaries are sampled, so materialize the partition IDs before relying on them.
        partitioned = samples.repartitionByRange(*order).withColumn(
            "range", F.spark_partition_id()
        )
        partitioned = scratch.stage(partitioned, "ranged")
        with_offsets = with_exclusive_prefix_sum(
            partitioned, "words", "offset", group=[], block=F.col("range"), order=order
        )
        within_budget = with_offsets.filter(F.col("offset") + F.col("words") <= budget)
        schedule = stage(within_budget.drop("finish", "range"), "schedule")
    return MixPlan(sizes, sources, schedule)


def _allocate_budget(
    sources: DataFrame, budget: float, max_epochs: int, scratch: Scratch
) -> DataFrame:
    """Compute each source's ``target`` by weighted water-filling, capped at its capacity."""
    sources = scratch.stage(sources, "weighted")
    weight = F.greatest(F.col("weight").cast("double"), F.lit(0.0))
    capacity = (F.col("source_size") * max_epochs).cast("double")
    level, prev_n_active = 0.0, None
    while True:
        active = weight * level < capacity
        n_active, active_weight, capped_words = sources.agg(
            F.count_if(active),
            F.sum(F.when(active, weight)),
            F.sum(F.when(~active, capacity)),
        ).first()
        if n_active == prev_n_active or not active_weight:
            return sources.withColumn("target", F.least(weight * level, capacity))
        level = max(level, (budget - (capped_words or 0)) / active_weight)
        prev_n_active = n_active


def _compute_finish_times(
    sizes: DataFrame, sources: DataFrame, max_epochs: int, seed: int
) -> DataFrame:
    """Return ``words`` and ``finish`` time for each sample starting within its source's target."""
    epochs = F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1)))
    samples = sizes.filter(F.col("size") > 0).drop("doc_id").withColumn("epoch", epochs)
    samples = samples.withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64(F.lit(seed), "epoch", *DOC_KEY), 1)
    )
    block_bits = task_count(sizes.sparkSession).bit_length()
    with_offsets = with_exclusive_prefix_sum(
        samples,
        "size",
        "sent",
        group=["queue", "epoch"],
        block=F.shiftright("draw", 63 - block_bits),
        order=["draw", *DOC_KEY, "row"],
    )
    targets = sources.filter(F.col("target") > 0).select(
        "queue", "source_size", "target"
    )
    start_offset = F.col("epoch") * F.col("source_size") + F.col("sent")
    # Floating-point error can leave an integer target slightly below its true value.
    remaining_words = F.floor(F.col("target") * (1 + 1e-15)) - start_offset
    eligible = skew_join(with_offsets, targets, "queue").filter(remaining_words > 0)
    eligible = eligible.withColumn("words", F.least("size", remaining_words))
    finish = (start_offset + F.col("words")) / F.col("target")
    return eligible.select(
        "row", *DOC_KEY, "queue", "epoch", "size", "words", finish.alias("finish")
    )
