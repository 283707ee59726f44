"""Tests for scalability properties of physical plans that results on small data cannot verify."""

import re
from fractions import Fraction

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from grantmill.operators import similarity
from grantmill.operators.joins import skew_join
from grantmill.operators.ordering import with_global_index
from grantmill.operators.partners import top_partners
from grantmill.plans.classes import Level, count_per_class, join_class_links
from grantmill.plans.database import OUTPUTS, Database
from grantmill.sources.parquet import write_with_metric
from grantmill.sources.release import Release
from grantmill.sources.staging import Scratch
from tests.support import (
    assert_same_rows,
    final_plan,
    initial_plan,
    collect_rows,
    shuffle_metrics,
)


@pytest.fixture
def database(spark, sample_dir, as_on_a_cluster, configure, monkeypatch):
    # Disable staging so that each plan shows its full lineage.
    monkeypatch.setattr("grantmill.plans.database.stage", lambda df, label: df)
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    return Database(Release(spark, sample_dir))


@pytest.mark.parametrize("name", OUTPUTS)
def test_output_plans_use_only_scalable_operators(database, name):
    plan = initial_plan(database.output(name))
    for operator in (
        "Python",
        "Arrow",
        "Cartesian",
        "SinglePartition",
        "Broadcast",
        "collect_",
    ):
        assert operator not in plan
    assert ("abstract" in plan) == (name == "patent_abstract")
    if name.endswith("top5"):
        assert re.search(r"WindowGroupLimit .*, 5, Partial", plan)


def test_class_counts_do_not_scan_citations_or_titles(database):
    plan = initial_plan(database.output("cpc4_assignee_cnts"))
    assert (
        "uspatentcitation" not in plan
        and "title" not in plan
        and "subsection_id" not in plan
    )
    assert "EqualTo(type,utility)" in plan


def test_top_five_output_does_not_shuffle_titles(spark, sample_dir, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "30k"})
    database = Database(Release(spark, sample_dir))
    ranked_df = database.leading_members(Level.SUBSECTION, "grant_date").drop("title")
    assert "title" not in initial_plan(ranked_df)
    output_plan = initial_plan(database.output("cpc3_patent_info_grant_date_top5"))
    assert "title" in output_plan and "Exchange hashpartitioning" not in output_plan


def test_duplicate_links_are_aggregated_before_class_join(spark):
    hot_key = F.lit("hot").alias("patent_no")
    links_df = spark.range(90_000).select(hot_key, (F.col("id") % 3).alias("country"))
    weighted_df = spark.range(50).select(hot_key, "id", "id", F.lit(2))
    weighted_df = weighted_df.toDF("patent_no", "class_id", "class", "weight")
    assert join_class_links(weighted_df, links_df, "country").count() == 3 * 50
    assert {
        row[-1]
        for row in collect_rows(count_per_class(weighted_df, links_df, "country"))
    } == {60_000}


def test_frequent_items_do_not_cause_similarity_join_fan_out(spark):
    item = (
        F.when(F.col("id") % 5 < 3, F.col("id") % 5)
        .otherwise(F.col("id"))
        .alias("item")
    )
    members_df = spark.range(100_000).select(
        F.floor(F.col("id") / 5).alias("set"), item
    )
    with Scratch(spark, "test") as scratch:
        prefix_dfs = similarity._build_prefixes(
            similarity._rank_items_by_frequency(members_df, scratch), Fraction(3, 5)
        )
        assert sum(df.count() for df in prefix_dfs) <= 100_000


def test_skew_join_splits_hot_key_when_plain_join_does_not(
    spark, as_on_a_cluster, configure
):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1000).alias("key")
    df = spark.range(60_000, numPartitions=8).select(key, F.rand(1).alias("value"))
    counts_df = df.groupBy("key").count()
    assert "skew=true" not in final_plan(df.join(counts_df, "key"))
    assert "skew=true" in final_plan(skew_join(df, counts_df, "key"))
    joined_df = skew_join(
        skew_join(df, counts_df, "key"), counts_df.toDF("key", "again"), "key"
    )
    aggregated_df = joined_df.groupBy("key").sum("value", "count", "again")
    assert final_plan(aggregated_df).count("skew=true") == 2


def test_skew_join_has_low_shuffle_overhead(spark, as_on_a_cluster):
    left = spark.range(40_000, numPartitions=2).select(
        F.col("id").cast("string").alias("key")
    )
    right = spark.range(10).select(F.col("id").cast("string").alias("key"))
    joined_dfs = left.join(right, "key"), skew_join(left, right, "key")
    plain_bytes, skew_bytes = (
        sum(shuffle_metrics(df, "shuffleBytesWritten")) for df in joined_dfs
    )
    assert 0 < skew_bytes < 1.2 * plain_bytes


def test_top_partners_avoids_all_pairs_join_for_large_groups(spark):
    # Generating all member pairs for these two groups would produce billions of rows.
    size = 60_000
    members_df = spark.range(2 * size).select(F.col("id") % 2, F.floor(F.col("id") / 2))
    partners_df = top_partners(members_df, 2).filter(F.col("a").isin(1, size - 1))
    expected = [(1, 0, 2, 1), (1, 2, 2, 2), (size - 1, 0, 2, 1), (size - 1, 1, 2, 2)]
    assert_same_rows(collect_rows(partners_df), expected)


def test_top_partners_scales_to_many_large_groups(spark):
    # Generating all member pairs for just the last eight groups would produce half a billion rows.
    members_df = spark.range(70 * 8000).select(F.col("id") % 70, "id")
    partners_df = top_partners(members_df, 1).filter(F.col("a").isin(69, 559_999))
    assert_same_rows(collect_rows(partners_df), [(69, 139, 1, 1), (559_999, 69, 1, 1)])


def test_task_retries_do_not_affect_global_index_or_counts(
    spark, as_on_a_cluster, tmp_path
):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    df = spark.range(1000, numPartitions=4).mapInArrow(fail_first_attempt, "id long")
    written_df, count = write_with_metric(df, str(tmp_path), F.count("*"))
    assert count == written_df.count() == 1000
    indexed_df = with_global_index(df, [F.desc("id")], "place")
    assert_same_rows(collect_rows(indexed_df), [(i, 999 - i) for i in range(1000)])
