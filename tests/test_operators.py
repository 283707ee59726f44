import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, permutations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from grantmill.operators.counting import count_by_key
from grantmill.operators.joins import join_keeping_keys, join_with_suffixes, skew_join
from grantmill.operators.member_lists import join_member_lists
from grantmill.operators.ordering import with_global_index
from grantmill.operators.partners import count_later_partners, top_partners
from grantmill.operators.ranking import latest_per_key, top_k_per_group
from grantmill.operators.rows import fill_nulls, create_local_df
from grantmill.operators.similarity import find_similar_sets
from grantmill.sources.staging import Scratch
from tests.support import assert_same_rows, collect_rows, shuffle_metrics


def random_groups(seed, sizes, items):
    rng = random.Random(seed)
    return {
        f"g{i}": {f"i{x}" for x in rng.sample(range(items), n)}
        for i, n in enumerate(sizes)
    }


def make_members_df(spark, groups):
    rows = [(group, item) for group, items in groups.items() for item in items]
    return create_local_df(spark, rows, "group string, item string")


def test_fill_nulls_casts_fill_value_to_column_type(spark):
    df = create_local_df(spark, [(None, None), ("", 5)], "text string, number long")
    assert collect_rows(fill_nulls(df, 0)) == [("0", 0), ("", 5)]
    assert collect_rows(fill_nulls(df, "")) == [("", None), ("", 5)]


def test_count_by_key_drops_null_keys_and_keeps_empty_strings(spark):
    df = create_local_df(spark, [("a",), ("a",), ("",), (None,)], "key string")
    assert_same_rows(collect_rows(count_by_key(df, ["key"], "n")), [("a", 2), ("", 1)])


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(spark, how):
    left = create_local_df(
        spark, [("a", 1), ("a", 1), ("b", 2), (None, 3)], "key string, x int"
    )
    right = create_local_df(
        spark, [("a", 4), ("a", 5), ("c", 6), (None, 7)], "key string, y int"
    )
    assert_same_rows(
        collect_rows(skew_join(left, right, "key", how)),
        collect_rows(left.join(right, "key", how)),
    )


def test_skew_join_rejects_mismatched_key_types(spark):
    int_df = create_local_df(spark, [(1,)], "key int")
    long_df = create_local_df(spark, [(1,)], "key long")
    with pytest.raises(TypeError, match="same type"):
        skew_join(int_df, long_df, "key")


def test_join_keeping_keys(spark):
    left = create_local_df(spark, [("a",), ("b",), (None,)], "location_id string")
    right = create_local_df(
        spark, [("a", "Oslo"), (None, "Rome")], "id string, city string"
    )
    joined_df = join_keeping_keys(left, right, "location_id", "id", "left")
    assert_same_rows(
        collect_rows(joined_df),
        [("a", "a", "Oslo"), ("b", None, None), (None, None, None)],
    )


def test_join_with_suffixes_renames_only_overlapping_columns(spark):
    left = create_local_df(
        spark, [("k", "printed", 1)], "key string, city string, x int"
    )
    right = create_local_df(
        spark, [("k", "standard", 2)], "key string, city string, y int"
    )
    row = join_with_suffixes(left, right, "key").first().asDict()
    assert row == {
        "key": "k",
        "city_x": "printed",
        "x": 1,
        "city_y": "standard",
        "y": 2,
    }


@settings(max_examples=12, deadline=None, database=None)
@given(
    rows=st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), st.none() | st.integers(0, 3))
    ),
    k=st.integers(1, 5),
    partitions=st.integers(1, 4),
)
def test_top_k_per_group_is_independent_of_partitioning(spark, rows, k, partitions):
    rows = [
        (group, metric, tiebreaker) for tiebreaker, (group, metric) in enumerate(rows)
    ]
    df = create_local_df(spark, rows, "group string, metric int, tie int").repartition(
        partitions
    )
    ranked = sorted(rows, key=lambda row: (row[1] is None, -(row[1] or 0), row[2]))
    expected = [
        row for group in "ab" for row in [r for r in ranked if r[0] == group][:k]
    ]
    top_k_df = top_k_per_group(df, ["group"], [F.desc("metric"), "tie"], k)
    assert_same_rows(collect_rows(top_k_df), expected)


def test_latest_per_key_breaks_ties_ascending_with_nulls_last(spark):
    rows = [("x", "2001", 1), ("x", "2002", 3), ("x", "2002", 2), ("x", "2002", None)]
    df = create_local_df(
        spark, [*rows, ("x", None, 0)], "key string, date string, pid int"
    )
    assert collect_rows(latest_per_key(df, "key", "date", ["pid"])) == [
        ("x", "2002", 2)
    ]


@pytest.mark.parametrize("partitions", [1, 7])
def test_global_index_is_contiguous(spark, as_on_a_cluster, partitions):
    df = spark.range(3000).select(F.col("id").cast("string")).repartition(partitions)
    expected = [
        (value, index) for index, value in enumerate(sorted(map(str, range(3000))))
    ]
    assert_same_rows(collect_rows(with_global_index(df, ["id"], "place")), expected)


@pytest.mark.parametrize(
    ("sizes", "giant_size"),
    [
        ([1, 2, 3, 5, 8, 30], 100),
        ([300, 280] + [5] * 200, 1000),
        ([90] + [3] * 30, 10),
        ([90, 85, 60, 40, 20, 12, 11] + [4] * 40, 10),
        ([6] * 70 + [2] * 10, 3),
    ],
    ids=["small", "sliced", "one giant", "overlapping giants", "seventy giants"],
)
def test_top_partners_matches_brute_force(
    spark, configure, monkeypatch, sizes, giant_size
):
    monkeypatch.setattr("grantmill.operators.member_lists._GROUPS_PER_SALT", 8)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})
    groups = random_groups(2, sizes, items=max(100, *sizes))
    for items in list(groups.values())[1::2]:
        items.add("in half of all groups")
    partner_counts = defaultdict(Counter)
    for items in groups.values():
        for a, b in permutations(items, 2):
            partner_counts[a][b] += 1
    expected = [
        (a, b, counts[b], rank)
        for a, counts in partner_counts.items()
        for rank, b in enumerate(sorted(counts, key=lambda b: (-counts[b], b))[:5], 1)
    ]
    assert_same_rows(
        collect_rows(top_partners(make_members_df(spark, groups), 5, giant_size)),
        expected,
    )


@pytest.mark.parametrize("giant_size", [10, 1000])
def test_count_later_partners_deduplicates_across_groups(
    spark, configure, monkeypatch, giant_size
):
    monkeypatch.setattr("grantmill.operators.member_lists._GROUPS_PER_SALT", 6)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "25"})
    groups = random_groups(4, [60, 40, 20, 12, 11] + [6] * 60, items=100)
    times = {f"i{i}": i % 9 for i in range(100)}
    pairs = {pair for items in groups.values() for pair in permutations(items, 2)}
    expected = Counter(a for a, b in pairs if 1 <= times[b] - times[a] <= 3)
    rows = [
        (group, item, times[item]) for group, items in groups.items() for item in items
    ]
    members_df = create_local_df(spark, rows, "group string, item string, time int")
    assert_same_rows(
        collect_rows(count_later_partners(members_df, 3, giant_size)), expected.items()
    )


@pytest.mark.parametrize("threshold", [Fraction(1, 4), Fraction(3, 5), Fraction(1)])
def test_find_similar_sets_matches_brute_force_jaccard(spark, threshold):
    groups = random_groups(3, [1, 2, 3, 4, 5, 6, 8, 10] * 90, items=12)
    eligible = {name: items for name, items in groups.items() if len(items) >= 3}
    expected = [
        (
            a,
            b,
            len(eligible[a] & eligible[b]),
            len(eligible[a] & eligible[b]) / len(eligible[a] | eligible[b]),
        )
        for a, b in combinations(sorted(eligible), 2)
        if len(eligible[a] & eligible[b]) >= threshold * len(eligible[a] | eligible[b])
    ]
    assert expected
    assert_same_rows(
        collect_rows(find_similar_sets(make_members_df(spark, groups), threshold, 3)),
        expected,
    )


def test_join_member_lists_avoids_extra_shuffles(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    num_rows = 20_000
    df = spark.range(num_rows, numPartitions=4).selectExpr(
        "xxhash64(id div 4)", "xxhash64(id)"
    )
    with Scratch(spark, "test") as scratch:
        members_df = scratch.stage(df.toDF("group", "item"), "members")
        joined_df = join_member_lists(members_df, members_df, scratch.stage)
        # Each list is shuffled for the aggregation and again for the join; each member row only once.
        assert sorted(shuffle_metrics(joined_df)) == [
            num_rows // 4,
            num_rows // 4,
            num_rows,
        ]
        assert (
            joined_df.filter(
                "size(partners) = 4 and array_contains(partners, item)"
            ).count()
            == num_rows
        )
