"""The co-inventor network and its connected components."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantmill.graph.components import connected_components
from grantmill.operators.cooccurrence import count_shared_groups
from grantmill.operators.joins import skew_join
from grantmill.plans import facts
from grantmill.sources.release import Release


def coinventor_network(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count shared patents per inventor pair; ``strength`` gives small teams more weight."""
    patent_inventors = facts.utility_patent_inventors(
        Release(spark, tables_dir)["patent_inventor"]
    )
    edges = count_shared_groups(patent_inventors, F.sum(1 / (F.col("group_size") - 1)))
    return edges.toDF("inventor_a", "inventor_b", "patents", "strength")


def coinventor_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each inventor's connected component in the co-inventor network.

    Linking a patent's inventors to one anchor inventor connects them without generating all pairs.
    """
    patent_inventors = facts.utility_patent_inventors(
        Release(spark, tables_dir)["patent_inventor"]
    )
    anchors = patent_inventors.groupBy("patent_no").agg(
        F.min("inventor_id").alias("anchor")
    )
    edges = skew_join(patent_inventors, anchors, "patent_no").select(
        "inventor_id", "anchor"
    )
    components = connected_components(
        patent_inventors.select("inventor_id").distinct(), edges
    )
    return components.withColumnRenamed("node", "inventor_id")
