"""Measure patent thickets: groups of assignees whose patents block each other.

See von Graevenitz, Wagner and Harhoff, "How to measure patent thickets" (2011).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantmill.operators.cooccurrence import both_directions
from grantmill.operators.joins import skew_join
from grantmill.plans import facts
from grantmill.sources.release import Release
from grantmill.sources.staging import Scratch, stage


def patent_thickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count ``rivals`` and ``triples`` (triangles of mutual rivals) per subsection and assignee.

    Two assignees are rivals in a subsection if each cites a patent of the other, with both the
    citing and cited patents in that subsection. Assignees without rivals are omitted, and duplicate
    records do not affect the result.
    """
    release = Release(spark, tables_dir)
    owners = facts.patent_owners(release["patent_assignee"])
    classes = facts.subsections(release["cpc_current"])
    with Scratch(spark, "thickets") as scratch:
        portfolios = scratch.stage(skew_join(owners, classes, "patent_no"), "held")
        edges = facts.valid_citations(release["uspatentcitation"])
        # Deduplication reduces even the most cited patent to one row per class and citing assignee.
        citing = skew_join(
            edges, portfolios.toDF("citing", "a", "class"), "citing"
        ).drop("citing")
        citations = skew_join(
            citing.distinct(),
            portfolios.toDF("cited", "b", "class"),
            ["cited", "class"],
        )
        pairs = citations.groupBy("class", F.least("a", "b"), F.greatest("a", "b"))
        flagged_pairs = pairs.agg(
            F.expr("bool_or(a < b) AND bool_or(a > b)").alias("mutual")
        )
        rivals = flagged_pairs.filter("mutual").drop("mutual")
        counts = count_triangles(rivals.toDF("graph", "a", "b"), scratch)
        return stage(
            counts.toDF("class", "assignee_id", "rivals", "triples"), "thickets"
        )


def count_triangles(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the ``degree`` and number of ``triangles`` for each ``node`` of each ``graph``.

    ``edges`` must contain each undirected edge (``a``, ``b``) once. Edges are oriented from lower
    to higher degree, which bounds adjacency lists at sqrt(2 * edge count), even for hubs. Each
    triangle is then found once, by intersecting the adjacency lists of its two lower-degree nodes.
    """
    directed = both_directions(scratch.stage(edges, "links"))
    degrees = scratch.stage(directed.groupBy("graph", "a").count(), "degrees")
    for endpoint in ("a", "b"):
        directed = skew_join(
            directed,
            degrees.toDF("graph", endpoint, f"degree_{endpoint}"),
            ["graph", endpoint],
        )
    oriented = directed.filter("degree_a < degree_b OR degree_a = degree_b AND a < b")
    oriented = scratch.stage(oriented.select("graph", "a", "b"), "upward")

    joined = oriented
    adjacency = oriented.groupBy("graph", "a").agg(F.collect_list("b"))
    for endpoint in ("a", "b"):
        joined = skew_join(
            joined,
            adjacency.toDF("graph", endpoint, f"above_{endpoint}"),
            ["graph", endpoint],
        )
    triangles = joined.withColumn(
        "c", F.explode(F.array_intersect("above_a", "above_b"))
    )
    triangle_nodes = triangles.select(
        "graph", F.explode(F.array("a", "b", "c")).alias("node")
    )
    nodes = degrees.toDF("graph", "node", "degree")
    counts = nodes.join(
        triangle_nodes.groupBy("graph", "node").count(), ["graph", "node"], "left"
    )
    return counts.select(*nodes.columns, F.zeroifnull("count").alias("triangles"))
