"""Assignees, inventors and their links to patents."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.functions.text import non_empty
from grantmill.operators.joins import skew_join
from grantmill.plans.patents import normalize_utility_patent_id
from grantmill.sources.release import extra_columns
from grantmill.sources.schemas import POSITION_COL


def organizations(assignee: DataFrame) -> DataFrame:
    """Return assignees that have an organization name, keyed by source row position."""
    return assignee.filter(non_empty("organization")).select(
        F.col("id").alias("asg_str"),
        F.col("organization").alias("assignee"),
        F.col(POSITION_COL).alias("asg_id"),
    )


def inventors(inventor: DataFrame) -> DataFrame:
    """Return all inventors, keyed by source row position."""
    attribute_cols = ["name_first", "name_last", *extra_columns(inventor)]
    return inventor.select(
        F.col("id").alias("inv_str"),
        *attribute_cols,
        F.col(POSITION_COL).alias("inv_id")
    )


def owner_links(patent_assignee: DataFrame) -> DataFrame:
    """Return links from utility patent numbers to source assignee ids."""
    return normalize_utility_patent_id(patent_assignee).withColumnRenamed(
        "assignee_id", "asg_str"
    )


def inventor_links(patent_inventor: DataFrame) -> DataFrame:
    """Return links from utility patent numbers to source inventor ids, with their location ids."""
    return normalize_utility_patent_id(patent_inventor).withColumnRenamed(
        "inventor_id", "inv_str"
    )


def resolve_links(
    links: DataFrame,
    records: DataFrame,
    parties: DataFrame,
    source_key: str,
    surrogate_key: str,
) -> DataFrame:
    """Add the integer surrogate keys of each link's patent and party, dropping unmatched links."""
    patent_keys = records.select("patent_no", "pid")
    with_patent = skew_join(
        links.select("patent_no", source_key), patent_keys, "patent_no"
    )
    resolved = skew_join(
        with_patent, parties.select(source_key, surrogate_key), source_key
    )
    return resolved.select(
        "pid", F.col("patent_no").alias("patent_number"), surrogate_key, source_key
    )
