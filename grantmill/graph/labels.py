"""Relabel graph nodes with integer IDs or with the groups they are merged into.

A merge is a mapping table from each ``node`` to the ``label`` of its group.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.operators.joins import skew_join
from grantmill.operators.ordering import with_global_index
from grantmill.operators.rows import distinct_non_null
from grantmill.sources.staging import Store, stage


def assign_node_ids(edges: DataFrame, store: Store = stage) -> DataFrame:
    """Return each distinct ``node`` in ``edges`` with its 0-based sort index as ``label``."""
    nodes = distinct_non_null(
        edges.toDF("a", "b"), F.explode(F.array("a", "b")).alias("node")
    )
    return with_global_index(nodes, ["node"], "label", store)


def relabel_endpoints(edges: DataFrame, node_labels: DataFrame) -> DataFrame:
    """Replace the endpoints ``a`` and ``b`` of each edge with their labels."""
    relabelled = edges
    for endpoint in ("a", "b"):
        joined = skew_join(
            relabelled,
            node_labels.select(F.col("node").alias(endpoint), "label"),
            endpoint,
        )
        relabelled = joined.drop(endpoint).withColumnRenamed("label", endpoint)
    return relabelled.select(*edges.columns)


def apply_merges(nodes: DataFrame, merges: list[DataFrame]) -> DataFrame:
    """Return each node's ``label`` after all merges; a node missing from a merge keeps its label.

    Merges are composed in reverse, starting with the smallest, so each is joined only once. A node
    missing from one merge must not appear in a later one.
    """
    *earlier_merges, labels = [nodes.withColumn("label", F.col("node")), *merges]
    for merge in reversed(earlier_merges):
        final_labels = labels.select(
            F.col("node").alias("label"), F.col("label").alias("final")
        )
        joined = skew_join(merge, final_labels, "label", "left")
        labels = joined.select("node", F.coalesce("final", "label").alias("label"))
    return labels


def label_groups_by_min_node(node_labels: DataFrame, output_col: str) -> DataFrame:
    """Replace each ``label`` with the minimum node in its group, and add the group size."""
    groups = node_labels.groupBy("label").agg(
        F.min("node").alias(output_col), F.count("*").alias(f"{output_col}_size")
    )
    return skew_join(node_labels, groups, "label").drop("label")
