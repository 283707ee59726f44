"""Exact Jaccard set-similarity join using prefix filtering.

See Xiao, Wang, Lin and Yu, "Efficient Similarity Joins for Near Duplicate Detection" (2008).
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantmill.operators.counting import count_by_key
from grantmill.operators.joins import skew_join
from grantmill.operators.ordering import with_global_index
from grantmill.sources.staging import Scratch, stage

# Items that index more sets than this are salted to bound the join fan-out per row.
_SETS_PER_SALT = 256


def find_similar_sets(
    members: DataFrame, threshold: Fraction, min_size: int = 1
) -> DataFrame:
    """Return set pairs ``a`` < ``b`` with ``jaccard`` >= ``threshold`` and their ``shared`` count.

    ``members`` has two columns, set and item, with no duplicates or nulls. Sets smaller than
    ``min_size`` are ignored. Two similar sets must share one of their rarest items, so only those
    items generate candidates, and an item that is in every set generates almost none.
    """
    with Scratch(members.sparkSession, "similarity") as scratch:
        ranked = _rank_items_by_frequency(members.toDF("set", "item"), scratch)
        eligible = ranked.filter((F.col("size") >= min_size) & (F.col("frequency") > 1))
        eligible = scratch.stage(eligible.drop("frequency"), "ranked")
        return stage(
            _verify_candidates(
                _generate_candidate_pairs(eligible, threshold), eligible, threshold
            ),
            "similar",
        )


def _verify_candidates(
    candidates: DataFrame, members: DataFrame, threshold: Fraction
) -> DataFrame:
    items = members.select("set", "item")
    small_set_items = skew_join(candidates, items.toDF("small", "item"), "small")
    shared_items = skew_join(
        small_set_items, items.toDF("large", "item"), ["large", "item"], "left_semi"
    )
    overlaps = shared_items.groupBy("small", "large", "sizes").agg(
        F.count("*").alias("shared")
    )
    union_size = F.col("sizes") - F.col("shared")
    return overlaps.filter(
        _meets_threshold(F.col("shared"), threshold, union_size)
    ).select(
        F.least("small", "large").alias("a"),
        F.greatest("small", "large").alias("b"),
        "shared",
        (F.col("shared") / union_size).alias("jaccard"),
    )


def _rank_items_by_frequency(members: DataFrame, scratch: Scratch) -> DataFrame:
    """Order each set's items by frequency; ``rest`` is the suffix length, including the item."""
    with_frequency = skew_join(
        members, count_by_key(members, ["item"], "frequency"), "item"
    )
    indexed = with_global_index(
        with_frequency, ["set", "frequency", "item"], "place", scratch.stage
    )
    set_stats = indexed.groupBy("set").agg(
        F.count("*").alias("size"), F.max("place").alias("last")
    )
    suffix_len = (F.col("last") - F.col("place") + 1).alias("rest")
    return skew_join(indexed, set_stats, "set").select(
        "set", "item", "frequency", "size", suffix_len
    )


def _build_prefixes(
    ranked: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return each set's index prefix (as the smaller of a pair) and probe prefix (as the larger).

    Probe rows are replicated for each salt of their item, so salts depend only on the indexed sets.
    """
    suffix_len, size = F.col("rest"), F.col("size")
    indexed = ranked.filter(
        _meets_threshold(suffix_len, threshold / (1 + threshold), 2 * size)
    )
    salt_counts = indexed.groupBy("item").agg(
        F.ceil(F.count("*") / _SETS_PER_SALT).alias("salts")
    )
    index_prefixes = skew_join(indexed, salt_counts, "item").select(
        "item",
        F.pmod(F.xxhash64("set"), "salts").alias("salt"),
        F.struct("size", "set").alias("small"),
        suffix_len.alias("small_rest"),
    )
    probe_prefixes = skew_join(
        ranked.filter(_meets_threshold(suffix_len, threshold, size)),
        salt_counts,
        "item",
    ).select(
        "item",
        F.explode(F.sequence(F.lit(0), F.col("salts") - 1)).alias("salt"),
        F.struct("size", "set").alias("large"),
        suffix_len.alias("large_rest"),
    )
    return index_prefixes, probe_prefixes


def _generate_candidate_pairs(ranked: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs that share a prefix item and have enough items left to reach the threshold."""
    index_prefixes, probe_prefixes = _build_prefixes(ranked, threshold)
    min_overlap_ratio = threshold / (1 + threshold)
    total_size = F.col("small.size") + F.col("large.size")
    candidates = skew_join(index_prefixes, probe_prefixes, ["item", "salt"]).filter(
        (F.col("small") < F.col("large"))
        & _meets_threshold(
            F.least("small_rest", "large_rest"), min_overlap_ratio, total_size
        )
    )
    return candidates.select(
        F.col("small.set").alias("small"),
        F.col("large.set").alias("large"),
        total_size.alias("sizes"),
    ).distinct()


def _meets_threshold(count: Column, ratio: Fraction, total: Column) -> Column:
    """Check ``count >= ratio * total`` in integer arithmetic, so that boundary cases are exact."""
    return count * ratio.denominator >= total * ratio.numerator
