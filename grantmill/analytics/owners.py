"""Assignee-level reports."""

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantmill.operators.cooccurrence import both_directions, count_shared_groups
from grantmill.operators.counting import count_by_key
from grantmill.operators.joins import skew_join
from grantmill.operators.ranking import top_k_per_group
from grantmill.plans import facts
from grantmill.plans.classes import TOP_K
from grantmill.session import task_count
from grantmill.sources.release import Release
from grantmill.sources.staging import stage, stage_measured

# Covers all pairs of 1,000 classes, regardless of the number of patents.
MAX_BROADCAST_LINKS = 1_000_000

# Bounds task size: a task holds one score per assignee and class linked to its portfolio.
_OWNERS_PER_TASK = 500


def assignee_portfolio(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each assignee's patent count, citation count, h-index and most frequent subsection.

    The h-index is computed from a histogram of citation counts to avoid sorting large portfolios.
    """
    release = Release(spark, tables_dir)
    patents = facts.with_citations(
        facts.patent_numbers(release["patent"]), release["uspatentcitation"]
    )
    assignee_patents = stage(
        skew_join(
            facts.patent_owners(release["patent_assignee"]), patents, "patent_no"
        ),
        "held",
    )

    citations_window = Window.partitionBy("assignee_id").orderBy(F.desc("citations"))
    totals = (
        count_by_key(assignee_patents, ["assignee_id", "citations"], "here")
        .withColumn("at_least_as_cited", F.sum("here").over(citations_window))
        .groupBy("assignee_id")
        .agg(
            F.sum("here").alias("patents"),
            F.sum(F.col("citations") * F.col("here")).alias("citations"),
            F.max(F.least("citations", "at_least_as_cited")).alias("h_index"),
        )
    )
    class_patents = skew_join(
        assignee_patents, facts.subsections(release["cpc_current"]), "patent_no"
    )
    class_counts = count_by_key(class_patents, ["assignee_id", "class"], "in_class")
    top_classes = top_k_per_group(
        class_counts, ["assignee_id"], [F.desc("in_class"), "class"], 1
    )
    main_classes = top_classes.select("assignee_id", F.col("class").alias("main_class"))
    return totals.join(main_classes, "assignee_id", "left")


def assignee_next_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommend five new CPC groups per assignee, by co-occurrence with its existing groups."""
    release = Release(spark, tables_dir)
    groups = facts.groups(release["cpc_current"])
    assignee_patents = skew_join(
        facts.patent_owners(release["patent_assignee"]), groups, "patent_no"
    )
    holdings = (
        assignee_patents.select("assignee_id", "class")
        .distinct()
        .withColumn("weight", F.lit(1))
    )
    links = both_directions(count_shared_groups(groups)).withColumnRenamed(
        "shared", "strength"
    )
    return get_top_recommendations(neighbour_scores(holdings, links))


def neighbour_scores(
    holdings: DataFrame,
    links: DataFrame,
    max_broadcast_links: int = MAX_BROADCAST_LINKS,
) -> DataFrame:
    """Score each class outside an assignee's portfolio by its weighted links from classes in it.

    ``holdings`` has a ``weight`` per ``assignee_id`` and ``class``, and ``links`` a ``strength``
    from class ``a`` to class ``b``. Even the largest assignee has at most one row per class.

    The scores are far larger than either input, so ``links`` is broadcast if it has at most
    ``max_broadcast_links`` rows. Scores are then aggregated and ranked within each assignee's
    partition, without a shuffle. Above that threshold, Spark chooses the join strategy.
    """
    links, link_count = stage_measured(
        links.select("a", "b", "strength"), "links", F.count("*")
    )
    # Add self-loops so the same aggregation can flag classes already in the portfolio.
    self_loops = links.select(
        F.col("b").alias("a"), "b", F.lit(0).alias("strength")
    ).distinct()
    links = links.unionByName(self_loops)
    if link_count <= max_broadcast_links:
        links = F.broadcast(links)

    holdings, assignee_count = stage_measured(
        holdings, "holdings", F.approx_count_distinct("assignee_id")
    )
    num_partitions = max(
        task_count(holdings.sparkSession), math.ceil(assignee_count / _OWNERS_PER_TASK)
    )
    by_assignee = holdings.repartition(num_partitions, "assignee_id")
    candidates = skew_join(by_assignee.withColumnRenamed("class", "a"), links, "a")
    scores = candidates.groupBy("assignee_id", F.col("b").alias("class")).agg(
        F.sum(F.col("weight") * F.col("strength")).alias("score"),
        F.bool_or(F.col("a") == F.col("b")).alias("held"),
    )
    return scores.filter(~F.col("held")).drop("held")


def get_top_recommendations(scores: DataFrame) -> DataFrame:
    """Return the five highest-scoring classes per assignee, with their rank as ``position``."""
    order_by = [F.desc("score"), "class"]
    top_classes = top_k_per_group(scores, ["assignee_id"], order_by, TOP_K, "position")
    return top_classes.select("assignee_id", "position", "class", "score")
