"""Export a release as a single graph for graph search and recommendation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantmill.operators.joins import skew_join
from grantmill.operators.ordering import with_global_index
from grantmill.operators.rows import distinct_non_null, union_all
from grantmill.plans.classes import Level
from grantmill.plans.database import Database
from grantmill.plans.patents import normalize_patent_id, eligible_citations
from grantmill.sources.parquet import write_table
from grantmill.sources.release import Release, table_path
from grantmill.sources.staging import Scratch, new_staging_path


def export_graph(
    spark: SparkSession, tables_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the ``nodes`` and ``edges`` tables to ``folder``, overwriting any previous export.

    A node is a utility patent, an organization, an inventor or a class from the CPC lookup tables.
    It has a ``kind``, a ``node_key`` from the release and a consecutive ``node_id``. An edge points
    from a patent to a patent it cites or to one of its assignees, inventors or classes, and has the
    target's ``kind``. Edges are deduplicated. Self-loops and dangling edges are dropped.

    Returns the written nodes with their out-degree (``out_edges``) and in-degree (``in_edges``).
    """
    folder = folder or new_staging_path(spark, "graph")
    release = Release(spark, tables_dir)
    with Scratch(spark, "graph") as scratch:
        nodes = with_global_index(
            _build_nodes(release), ["kind", "node_key"], "node_id", scratch.stage
        )
        nodes = write_table(nodes, table_path(folder, "nodes"))
    patents = (
        nodes.filter(F.col("kind") == "patent")
        .drop("kind")
        .toDF("patent_no", "source_id")
    )
    targets = nodes.withColumnRenamed("node_id", "target_id")
    edges = skew_join(_links(release), patents, "patent_no")
    edges = skew_join(edges, targets, ["kind", "node_key"])
    edges = edges.filter("source_id != target_id").select(
        "source_id", "target_id", "kind"
    )
    edges = write_table(edges, table_path(folder, "edges"))

    endpoints = edges.select(
        F.posexplode(F.array("source_id", "target_id")).alias("end", "node_id")
    )
    degrees = endpoints.groupBy("node_id").agg(
        F.count_if(F.col("end") == 0).alias("out_edges"),
        F.count_if(F.col("end") == 1).alias("in_edges"),
    )
    nodes_with_degrees = nodes.join(degrees, "node_id", "left").fillna(0)
    return nodes_with_degrees.select(*nodes.columns, "out_edges", "in_edges")


def _build_nodes(release: Release) -> DataFrame:
    database = Database(release)
    keys_by_kind = {
        "patent": database.records().select("patent_no"),
        "assignee": database.organizations().select("asg_str"),
        "inventor": database.inventors().select("inv_str"),
        **{
            f"cpc{level.value}": release[level.lookup].select("class")
            for level in Level
        },
    }
    return _union_by_kind(keys_by_kind, "node_key")


def _links(release: Release) -> DataFrame:
    database = Database(release)
    cpc_assignments = normalize_patent_id(release["cpc_current"])
    links_by_kind = {
        "patent": eligible_citations(release["uspatentcitation"]),
        "assignee": database.owner_links().select("patent_no", "asg_str"),
        "inventor": database.inventor_links().select("patent_no", "inv_str"),
        **{
            f"cpc{level.value}": cpc_assignments.select("patent_no", level.column)
            for level in Level
        },
    }
    return _union_by_kind(links_by_kind, "patent_no", "node_key")


def _union_by_kind(dfs_by_kind: dict[str, DataFrame], *columns: str) -> DataFrame:
    tagged_dfs = (
        df.toDF(*columns).withColumn("kind", F.lit(kind))
        for kind, df in dfs_by_kind.items()
    )
    return distinct_non_null(union_all(tagged_dfs), "kind", *columns)
