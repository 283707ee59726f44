"""Exact co-occurrence statistics for each item's partners: the items it shares a group with.

Ordinary groups are processed as arrays within tasks. In groups above ``size_threshold``, items in
the same set of large groups are processed once as an equivalence class (a ``kind``), so the cost is
quadratic in the number of kinds rather than items. Results do not depend on ``size_threshold``.
"""

from types import SimpleNamespace

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.operators.joins import skew_join
from grantmill.operators.member_lists import (
    LARGE_GROUP_THRESHOLD,
    LargeGroupSplitter,
    aggregate_member_lists,
    join_member_lists,
)
from grantmill.operators.ranking import top_k_per_group
from grantmill.sources.staging import Scratch, Store, stage, unstaged


def top_partners(
    members: DataFrame, k: int, size_threshold: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Return the top ``k`` partners ``b`` of each item ``a`` by number of ``shared`` groups.

    ``members`` has two columns, group and item, with no duplicates or nulls. ``position`` holds the
    rank, with ties broken by ascending ``b``.
    """

    def prune_to_top_k(pairs: SimpleNamespace) -> list:
        """Trim each complete item to its top ``k + 1`` pairs, allowing for its self-pair."""
        sort_order = np.lexsort((-(pairs.count + pairs.value), pairs.a))
        rank = np.arange(len(pairs.a)) - np.searchsorted(pairs.a, pairs.a)
        keep_idx = sort_order[(rank <= k) | ~pairs.complete]
        return [
            column[keep_idx] for column in (pairs.a, pairs.b, pairs.count, pairs.value)
        ]

    def rank_partners(candidates: DataFrame, limit: int) -> DataFrame:
        totals = candidates.groupBy("a", "b").agg(
            (F.sum("tally") + F.max("giants")).alias("shared")
        )
        return top_k_per_group(
            totals, ["a"], [F.desc("shared"), "b"], limit, "position"
        )

    with Scratch(members.sparkSession, "partners") as scratch:
        splitter = LargeGroupSplitter(
            scratch.stage(members.toDF("group", "item"), "all"), size_threshold, scratch
        )
        partners = splitter.ordinary.withColumnRenamed("tag", "their_tag")
        member_lists = join_member_lists(splitter.ordinary, partners, scratch.stage)
        ordinary_pairs = aggregate_member_lists(
            splitter.with_common(member_lists),
            "giants",
            prune_to_top_k,
            "tally",
            "giants",
        )
        ordinary_pairs = splitter.stage(ordinary_pairs.filter("a != b"))

        # A partner found only through large groups shares at most the item's large-group count,
        # so skip items whose k-th partner already exceeds that bound.
        kth_partner = (
            rank_partners(ordinary_pairs, k)
            .filter(F.col("position") == k)
            .withColumnRenamed("a", "item")
        )
        unresolved = splitter.kinds.join(kth_partner, "item", "left").filter(
            "zeroifnull(shared) <= most"
        )
        unresolved = splitter.stage(unresolved.select("item", "kind"))
        probe_groups = skew_join(
            splitter.kind_groups, unresolved.select("kind").distinct(), "kind"
        )
        representatives = top_k_per_group(splitter.kinds, ["kind"], ["item"], k + 1)
        partners = skew_join(splitter.kind_groups, representatives, "kind").select(
            "group", "item"
        )
        member_lists = join_member_lists(
            probe_groups.toDF("item", "group"), partners, unstaged
        )
        member_lists = member_lists.withColumn("giants", F.lit(0))
        per_kind = rank_partners(
            aggregate_member_lists(
                member_lists, "giants", prune_to_top_k, "tally", "giants"
            ),
            k + 1,
        )
        large_group_pairs = skew_join(
            unresolved, per_kind.withColumnRenamed("a", "kind"), "kind"
        ).filter("item != b")
        return stage(
            rank_partners(
                ordinary_pairs.union(
                    large_group_pairs.select("item", "b", F.lit(0), "shared")
                ),
                k,
            ),
            "partners",
        )


def count_later_partners(
    members: DataFrame, max_lag: int, size_threshold: int = LARGE_GROUP_THRESHOLD
) -> DataFrame:
    """Count the distinct ``partners`` whose time is 1 to ``max_lag`` after each ``item``.

    ``members`` has three columns, group, item and the item's time, with no duplicates or nulls.
    Items with no such partners are omitted.
    """

    def partial_aggregate(pairs: SimpleNamespace) -> list:
        """Sum each complete item into one row with ``b == a``; pass other pairs through."""
        b = np.where(pairs.complete, pairs.a, pairs.b)
        start_idx = np.flatnonzero(~pairs.complete | (np.diff(pairs.a, prepend=-1) > 0))
        return [
            pairs.a[start_idx],
            b[start_idx],
            np.add.reduceat(pairs.value, start_idx),
        ]

    def join_later_partners(weighted: DataFrame, store: Store = unstaged) -> DataFrame:
        partners = weighted.withColumnsRenamed(
            {"time": "their_time", "tag": "their_tag"}
        )
        member_lists = join_member_lists(weighted.drop("weight"), partners, store)
        return member_lists.filter(
            (F.col("their_time") - F.col("time")).between(1, max_lag)
        )

    def sum_partner_weights(member_lists: DataFrame) -> DataFrame:
        partials = aggregate_member_lists(
            member_lists, "weight", partial_aggregate, "weight"
        ).distinct()
        return partials.groupBy(F.col("a").alias("item")).agg(
            F.sum("weight").alias("partners")
        )

    with Scratch(members.sparkSession, "partners") as scratch:
        members = scratch.stage(members.toDF("group", "item", "time"), "all")
        splitter = LargeGroupSplitter(members, size_threshold, scratch)
        member_lists = join_later_partners(
            splitter.ordinary.withColumn("weight", F.lit(1)), scratch.stage
        )
        ordinary_counts = sum_partner_weights(
            splitter.with_common(member_lists).filter(F.col("giants") == 0)
        )

        # Use one representative per kind and time, weighted by the number of items it represents.
        item_times = splitter.stage(
            splitter.kinds.join(members.select("item", "time").distinct(), "item")
        )
        representatives = item_times.groupBy("kind", "time")
        representatives = representatives.agg(
            F.min("item").alias("item"), F.count("*").alias("weight")
        )
        representatives = splitter.stage(representatives)
        per_kind = sum_partner_weights(
            join_later_partners(
                skew_join(representatives, splitter.kind_groups, "kind").drop("kind")
            )
        )
        large_group_counts = skew_join(
            item_times,
            per_kind.join(representatives, "item").drop("item"),
            ["kind", "time"],
        )
        grouped_counts = ordinary_counts.union(
            large_group_counts.select(*ordinary_counts.columns)
        ).groupBy("item")
        return stage(
            grouped_counts.agg(F.sum("partners").alias("partners")), "partners"
        )
