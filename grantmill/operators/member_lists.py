"""Join each item to arrays of its groups' members, without materializing a row per pair.

Membership rows have a ``group`` and an ``item`` column, and contain no duplicates or nulls.
"""

from collections.abc import Callable, Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.operators.cooccurrence import with_slices
from grantmill.operators.counting import count_by_key
from grantmill.operators.joins import skew_join
from grantmill.operators.rows import create_empty_df
from grantmill.session import task_count
from grantmill.sources.staging import Scratch, Store

LARGE_GROUP_THRESHOLD = 2048

# Items in more groups than this are salted to spread their member lists over several tasks.
_GROUPS_PER_SALT = 4096


class LargeGroupSplitter:
    """Splits off any number of groups above ``size_threshold``, which are too large to enumerate.

    Items in the same set of large groups form an equivalence class (a ``kind``), identified by its
    smallest item. ``kinds`` maps each such ``item`` to its ``kind`` and its number of large groups,
    ``most``. ``kind_groups`` holds the large groups of each kind, and ``ordinary`` the remaining
    memberships, with the item's kind as ``tag``.
    """

    def __init__(self, members: DataFrame, size_threshold: int, scratch: Scratch):
        large_groups = count_by_key(members, ["group"], "size").filter(
            F.col("size") > size_threshold
        )
        large_groups, self._count = scratch.stage_measured(
            large_groups, "giants", F.count("*")
        )
        if not self._count:
            # An empty relation lets the optimizer prune every large-group step.
            large_groups = create_empty_df(members.sparkSession, large_groups.schema)
        self._scratch = scratch

        sorted_groups = F.sort_array(F.collect_list("group")).alias("groups")
        group_sets = self.stage(
            skew_join(members, large_groups, "group", "left_semi")
            .groupBy("item")
            .agg(sorted_groups)
        )
        kind_ids = self.stage(
            group_sets.groupBy("groups").agg(F.min("item").alias("kind"))
        )
        kinds = skew_join(group_sets, kind_ids, "groups")
        self.kinds = self.stage(
            kinds.select("item", "kind", F.size("groups").alias("most"))
        )
        self.kind_groups = kind_ids.select("kind", F.explode("groups").alias("group"))
        tags = self.kinds.select("item", F.struct("most", "kind").alias("tag"))
        ordinary = skew_join(members, large_groups, "group", "left_anti")
        self.ordinary = self.stage(skew_join(ordinary, tags, "item", "left"))

    def stage(self, df: DataFrame) -> DataFrame:
        """Stage ``df`` only if there are large groups, since it is not reused otherwise."""
        return self._scratch.stage(df, "kinds") if self._count else df

    def with_common(self, member_lists: DataFrame) -> DataFrame:
        """Add ``giants``, the number of large groups shared by ``tag`` and ``their_tag``."""
        group_tags = (
            self.ordinary.filter(F.isnotnull("tag")).select("group", "tag").distinct()
        )
        tag_pairs = (
            group_tags.join(group_tags.toDF("group", "their_tag"), "group")
            .drop("group")
            .distinct()
        )
        smaller_kind, larger_kind = (
            func("tag", "their_tag")["kind"] for func in (F.least, F.greatest)
        )
        candidates = skew_join(
            tag_pairs.withColumn("kind", smaller_kind), self.kind_groups, "kind"
        )
        shared = skew_join(
            candidates.withColumn("kind", larger_kind),
            self.kind_groups,
            ["kind", "group"],
        )
        shared_counts = self.stage(count_by_key(shared, tag_pairs.columns, "giants"))
        return skew_join(member_lists, shared_counts, tag_pairs.columns, "left").fillna(
            0, ["giants"]
        )


def join_member_lists(
    members: DataFrame, partners: DataFrame, store: Store
) -> DataFrame:
    """Join each row of ``members`` to its group's items in ``partners``, chunked into short arrays.

    Items in one array have equal values in all other columns of ``partners``, which are retained.
    The few large groups and hot items are materialized in ``store``, so that Spark can broadcast
    them without a shuffle.
    """
    sliced = with_slices(partners, store=store)
    slices = sliced.drop("size", "slices")
    member_lists = slices.groupBy(*slices.drop("item").columns)
    member_lists = member_lists.agg(F.collect_list("item").alias("partners"))
    hot_items = count_by_key(members, ["item"], "groups").filter(
        F.col("groups") > _GROUPS_PER_SALT
    )
    salt = F.pmod(F.xxhash64("group"), F.ceil(F.col("groups") / _GROUPS_PER_SALT))
    salted = skew_join(members, store(hot_items, "busy"), "item", "left").withColumn(
        "salt", salt
    )
    with_slice_counts = skew_join(
        salted, store(_slice_counts(sliced), "slices"), "group", "left"
    )
    slice_id = F.explode(F.sequence(F.lit(0), F.coalesce("slices", F.lit(1)) - 1))
    per_slice = with_slice_counts.withColumn("slice", slice_id).drop("slices")
    return skew_join(per_slice, member_lists, ["group", "slice"])


def _slice_counts(sliced: DataFrame) -> DataFrame:
    return sliced.filter(F.isnotnull("size")).select("group", "slices").distinct()


def aggregate_member_lists(
    member_lists: DataFrame,
    value_col: str,
    reducer: Callable[[SimpleNamespace], list],
    *output_cols: str,
) -> DataFrame:
    """Aggregate member lists per Arrow batch into ``a``, ``b`` and the numeric ``output_cols``.

    ``reducer`` receives arrays with one entry per distinct pair, in sorted order: the item ``a``
    and partner ``b`` as integer codes, the ``count`` of lists containing the pair, the ``value`` of
    ``value_col`` for one of those lists, and whether the batch is ``complete`` for ``a``. Lists are
    sorted by item, so a batch is complete for all but its first, last and salted items.
    """

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            partners = batch["partners"].flatten()
            items = pc.unique(pa.concat_arrays([batch["item"], partners])).sort()
            row_idx = pc.list_parent_indices(batch["partners"]).to_numpy()
            a = pc.index_in(batch["item"], items).to_numpy().astype(np.int64)[row_idx]
            pair_codes = a * len(items) + pc.index_in(partners, items).to_numpy()
            pair_codes, first_idx, count = np.unique(
                pair_codes, return_index=True, return_counts=True
            )
            a, b = np.divmod(pair_codes, len(items))
            is_unsalted = (
                batch["salt"]
                .is_null()
                .to_numpy(zero_copy_only=False)[row_idx[first_idx]]
            )
            is_complete = is_unsalted & (a != a[0]) & (a != a[-1])
            values = batch[value_col].to_numpy()[row_idx[first_idx]]
            pairs = SimpleNamespace(
                a=a, b=b, count=count, value=values, complete=is_complete
            )
            a, b, *metrics = reducer(pairs)
            yield pa.record_batch(
                [items.take(a), items.take(b), *metrics], ["a", "b", *output_cols]
            )

    item_type = member_lists.schema["item"].dataType.simpleString()
    return (
        member_lists.select("item", "salt", "partners", F.col(value_col).cast("long"))
        .repartition(task_count(member_lists.sparkSession), "item", "salt")
        .sortWithinPartitions("item")
        .mapInArrow(
            aggregate_batches,
            ", ".join(
                [
                    f"a {item_type}, b {item_type}",
                    *(f"{name} long" for name in output_cols),
                ]
            ),
        )
    )
