"""Class recommendations and clustering for assignees, based on their patent portfolios."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantmill.analytics.owners import get_top_recommendations, neighbour_scores
from grantmill.functions.numbers import to_millionths
from grantmill.operators.cooccurrence import both_directions, count_shared_groups
from grantmill.operators.counting import count_by_key
from grantmill.operators.joins import skew_join
from grantmill.operators.ordering import with_global_index
from grantmill.plans import facts
from grantmill.plans.classes import TOP_K, distinct_classes
from grantmill.plans.patents import normalize_patent_id
from grantmill.sources.release import Release
from grantmill.sources.staging import stage, stage_measured

# Pseudocount added to each group's size, so a single co-occurrence in a tiny group scores low.
_SHRINKAGE = 10


def recommend_assignee_classes(
    spark: SparkSession, tables_dir: str, before_year: int = 2012
) -> DataFrame:
    """Recommend the top five new CPC groups per assignee, using grants before ``before_year``.

    Each of an assignee's patents adds to the score of other groups according to how often they
    co-occur with its own group. Any remaining slots fall back to the most popular groups.
    """
    release = Release(spark, tables_dir)
    prior_patents = facts.dated_patents(release["patent"]).filter(
        F.col("grant_year") < before_year
    )
    groups = skew_join(
        facts.groups(release["cpc_current"]),
        prior_patents.select("patent_no"),
        "patent_no",
    )
    owner_groups = stage(
        skew_join(facts.patent_owners(release["patent_assignee"]), groups, "patent_no"),
        "owned",
    )
    holdings = stage(
        count_by_key(owner_groups, ["assignee_id", "class"], "weight"), "holdings"
    )

    patent_groups = owner_groups.select("patent_no", "class").distinct()
    group_sizes = count_by_key(patent_groups, ["class"], "size").toDF("a", "size")
    edges = both_directions(count_shared_groups(patent_groups)).join(group_sizes, "a")
    strength = to_millionths(F.col("shared") / (F.col("size") + _SHRINKAGE))
    recommendations = get_top_recommendations(
        neighbour_scores(holdings, edges.withColumn("strength", strength))
    )

    fallback = _get_popularity_fallback(holdings)
    scores = (
        recommendations.drop("position")
        .unionByName(fallback)
        .groupBy("assignee_id", "class")
    )
    return get_top_recommendations(scores.agg(F.max("score").alias("score"))).drop(
        "score"
    )


def cluster_assignees(
    spark: SparkSession, tables_dir: str, clusters: int = 8, seed: int = 0
) -> DataFrame:
    """Cluster assignees with k-means on the share of their patents in each CPC section."""
    release = Release(spark, tables_dir)
    sections = distinct_classes(
        normalize_patent_id(release["cpc_current"]), "section_id"
    )
    owner_sections = skew_join(
        facts.patent_owners(release["patent_assignee"]), sections, "patent_no"
    )
    counts = stage(
        count_by_key(owner_sections, ["assignee_id", "class"], "patents"), "counts"
    )
    profiles, owner_count = stage_measured(
        _build_owner_profiles(counts), "profiles", F.count("*")
    )
    if owner_count == 0:
        return profiles.select("assignee_id", F.lit(0).alias("cluster"))

    features = profiles.select(
        "assignee_id", array_to_vector(F.col("shares")).alias("features")
    )
    model = KMeans(k=clusters, maxIter=100, seed=seed, predictionCol="cluster").fit(
        features
    )
    return model.transform(features).select("assignee_id", "cluster")


def _get_popularity_fallback(holdings: DataFrame) -> DataFrame:
    """Return popular groups to pad each assignee's list, scored below any learned recommendation.

    For an assignee with n groups, the n + 5 most popular groups include at least five new ones.
    """
    owner_counts = count_by_key(holdings, ["class"], "holders")
    by_popularity = with_global_index(
        owner_counts, [F.desc("holders"), "class"], "rank"
    )
    ranks = F.explode(F.sequence(F.lit(0), F.col("held") + TOP_K - 1)).alias("rank")
    candidate_ranks = count_by_key(holdings, ["assignee_id"], "held").select(
        "assignee_id", ranks
    )
    candidates = skew_join(candidate_ranks, by_popularity, "rank")
    new_groups = candidates.join(holdings, ["assignee_id", "class"], "left_anti")
    return new_groups.select("assignee_id", "class", (-F.col("rank")).alias("score"))


def _build_owner_profiles(counts: DataFrame) -> DataFrame:
    """Build a dense ``shares`` array per assignee, with one element for each of the few sections."""
    sections = counts.agg(F.sort_array(F.collect_set("class"))).scalar()
    per_owner = counts.groupBy("assignee_id").agg(
        F.map_from_entries(F.collect_list(F.struct("class", "patents"))).alias(
            "by_section"
        ),
        F.sum("patents").alias("total"),
    )
    shares = F.transform(
        "axes",
        lambda section: F.coalesce(F.col("by_section")[section], F.lit(0))
        / F.col("total"),
    )
    return per_owner.withColumn("axes", sections).select(
        "assignee_id", shares.alias("shares")
    )
