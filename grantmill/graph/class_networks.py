"""Networks of CPC groups, used to build technology maps."""

from pyspark.sql import DataFrame, SparkSession

from grantmill.graph.spanning import maximum_spanning_forest
from grantmill.operators.cooccurrence import count_shared_groups, jaccard_links
from grantmill.operators.joins import skew_join
from grantmill.plans import facts
from grantmill.sources.release import Release


def class_cooccurrence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return co-occurring CPC group pairs with the Jaccard index of their patent sets."""
    groups = facts.groups(Release(spark, tables_dir)["cpc_current"])
    return jaccard_links(groups).toDF("class_a", "class_b", "patents", "jaccard")


def class_proximity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return CPC group pairs that share references, with the Jaccard index of their references."""
    release = Release(spark, tables_dir)
    edges = facts.valid_citations(release["uspatentcitation"])
    groups = facts.groups(release["cpc_current"]).toDF("citing", "class")
    class_references = (
        skew_join(edges, groups, "citing").select("cited", "class").distinct()
    )
    return jaccard_links(class_references).toDF(
        "class_a", "class_b", "shared", "proximity"
    )


def class_backbone(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the maximum spanning forest of the CPC group co-occurrence network."""
    edges = count_shared_groups(facts.groups(Release(spark, tables_dir)["cpc_current"]))
    return maximum_spanning_forest(edges, "shared").toDF(
        "class_a", "class_b", "patents"
    )
