"""Deduplicated patent fact tables used by the analyses.

The research database counts records, so its counts include duplicate rows. Analyses count each
patent, link and citation once.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.functions.dates import leading_year
from grantmill.functions.numbers import as_count
from grantmill.operators.ranking import top_k_per_group
from grantmill.operators.rows import distinct_non_null, drop_nulls
from grantmill.plans.classes import Level, distinct_classes
from grantmill.plans.patents import (
    normalize_patent_id,
    normalize_utility_patent_id,
    citation_counts,
    eligible_citations,
    utility_records,
)


def patent_numbers(patent: DataFrame) -> DataFrame:
    """Return the distinct utility patent numbers."""
    return distinct_non_null(utility_records(patent), "patent_no")


def distinct_patents(patent: DataFrame) -> DataFrame:
    """Deduplicate utility patents, keeping the first record, and add a nullable ``grant_year``."""
    first_records = top_k_per_group(utility_records(patent), ["patent_no"], ["pid"], 1)
    return first_records.withColumn("grant_year", leading_year("grant_date"))


def dated_patents(patent: DataFrame) -> DataFrame:
    """Return the distinct patents with a non-null grant year."""
    return drop_nulls(distinct_patents(patent), "grant_year")


def with_citations(patents: DataFrame, uspatentcitation: DataFrame) -> DataFrame:
    """Add the forward ``citations`` count to a DataFrame with one row per ``patent_no``."""
    joined = patents.join(citation_counts(uspatentcitation), "patent_no", "left")
    return joined.withColumn("citations", as_count("counts")).drop("counts")


def subsections(cpc_current: DataFrame) -> DataFrame:
    """Return distinct pairs of ``patent_no`` and CPC subsection (aliased as ``class``)."""
    return distinct_classes(normalize_patent_id(cpc_current), Level.SUBSECTION.column)


def groups(cpc_current: DataFrame) -> DataFrame:
    """Return distinct pairs of ``patent_no`` and CPC group (aliased as ``class``)."""
    return distinct_classes(normalize_patent_id(cpc_current), Level.GROUP.column)


def classes_at_both_levels(cpc_current: DataFrame) -> DataFrame:
    """Return distinct (``patent_no``, ``cpc_level``, ``class``) rows in a single scan."""
    class_structs = [
        F.struct(
            F.lit(level.value).alias("cpc_level"), F.col(level.column).alias("class")
        )
        for level in Level
    ]
    return distinct_non_null(
        normalize_patent_id(cpc_current), "patent_no", F.inline(F.array(*class_structs))
    )


def main_subsections(cpc_current: DataFrame) -> DataFrame:
    """Return each patent's primary subsection (sequence 0), breaking ties by the lowest code."""
    primary_classes = normalize_patent_id(cpc_current.filter(F.col("sequence") == 0))
    non_null_classes = drop_nulls(primary_classes, "patent_no", "subsection_id")
    return non_null_classes.groupBy("patent_no").agg(
        F.min("subsection_id").alias("class")
    )


def patent_owners(patent_assignee: DataFrame) -> DataFrame:
    """Return distinct (``patent_no``, ``assignee_id``) pairs for all patent types."""
    return distinct_non_null(
        normalize_patent_id(patent_assignee), "patent_no", "assignee_id"
    )


def patent_inventors(patent_inventor: DataFrame) -> DataFrame:
    """Return distinct (``patent_no``, ``inventor_id``) pairs for all patent types."""
    return distinct_non_null(
        normalize_patent_id(patent_inventor), "patent_no", "inventor_id"
    )


def utility_patent_inventors(patent_inventor: DataFrame) -> DataFrame:
    """Return distinct (``patent_no``, ``inventor_id``) pairs, excluding non-utility numbers."""
    return distinct_non_null(
        normalize_utility_patent_id(patent_inventor), "patent_no", "inventor_id"
    )


def valid_citations(uspatentcitation: DataFrame) -> DataFrame:
    """Return (``citing``, ``cited``) pairs without blanks or self-citations, keeping duplicates."""
    citing, cited = F.col("citing"), F.col("cited")
    is_valid = (citing != "") & (cited != "") & (citing != cited)
    return drop_nulls(eligible_citations(uspatentcitation)).filter(is_valid)


def citation_edges(uspatentcitation: DataFrame) -> DataFrame:
    """Return the edges of the citation graph by deduplicating the valid citations."""
    return valid_citations(uspatentcitation).distinct()
