"""Patent-level reports."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantmill.operators.counting import count_by_key
from grantmill.operators.joins import skew_join
from grantmill.operators.partners import top_partners
from grantmill.operators.similarity import find_similar_sets
from grantmill.plans import facts
from grantmill.plans.classes import TOP_K
from grantmill.plans.parties import organizations
from grantmill.plans.patents import normalize_patent_id
from grantmill.sources.release import Release
from grantmill.sources.staging import stage

_CITATIONS_PER_TASK = 500_000


def patent_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build one detail-page record per patent, with assignees, inventors, groups and citations."""
    release = Release(spark, tables_dir)
    names = organizations(release["assignee"]).select(
        F.col("asg_str").alias("assignee_id"), "assignee"
    )
    assignees = skew_join(
        normalize_patent_id(release["patent_assignee"]), names.distinct(), "assignee_id"
    )
    array_sources = {
        "assignees": (assignees, "assignee"),
        "inventor_ids": (
            normalize_patent_id(release["patent_inventor"]),
            "inventor_id",
        ),
        "cpc_groups": (normalize_patent_id(release["cpc_current"]), "group_id"),
    }
    patents = facts.distinct_patents(release["patent"])
    profiles = patents.select("patent_no", "pid", "grant_date", "title")
    for name, (df, value_col) in array_sources.items():
        arrays = df.groupBy("patent_no").agg(
            F.sort_array(F.collect_set(value_col)).alias(name)
        )
        profiles = profiles.join(arrays, "patent_no", "left")
    profiles = profiles.withColumns(
        {name: F.coalesce(name, F.array()) for name in array_sources}
    )
    return facts.with_citations(profiles, release["uspatentcitation"])


def citation_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare each patent's citation count with its cohort (same main subsection and grant year).

    ``impact`` is the ratio to the cohort mean, and ``share_below`` the fraction of the cohort with
    fewer citations. Both are computed from a histogram of citation counts to avoid sorting cohorts.
    """
    release = Release(spark, tables_dir)
    grant_years = facts.dated_patents(release["patent"]).select(
        "patent_no", "grant_year"
    )
    class_patents = grant_years.join(
        facts.main_subsections(release["cpc_current"]), "patent_no"
    )
    patents = stage(
        facts.with_citations(class_patents, release["uspatentcitation"]), "patents"
    )

    bin_cols = ["class", "grant_year", "citations"]
    cohort_window = Window.partitionBy("class", "grant_year")
    cohort_size = F.sum("here").over(cohort_window)
    mean = F.sum(F.col("citations") * F.col("here")).over(cohort_window) / cohort_size
    count_below = F.sum("here").over(cohort_window.orderBy("citations")) - F.col("here")
    bin_stats = count_by_key(patents, bin_cols, "here").select(
        *bin_cols,
        F.try_divide("citations", mean).alias("impact"),
        (count_below / cohort_size).alias("share_below"),
    )
    return skew_join(patents, bin_stats, bin_cols).select(
        "patent_no", *bin_stats.columns
    )


def patent_generality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute generality: 1 minus the Herfindahl index of the citing patents' subsections."""
    return _compute_citation_diversity(
        Release(spark, tables_dir), "cited", "citing", "generality"
    )


def patent_originality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute originality: 1 minus the Herfindahl index of the cited patents' subsections."""
    return _compute_citation_diversity(
        Release(spark, tables_dir), "citing", "cited", "originality"
    )


def cocited_patents_top5(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the five patents most frequently co-cited with each cited patent."""
    edges = facts.citation_edges(Release(spark, tables_dir)["uspatentcitation"])
    top_cocited = top_partners(edges, TOP_K).select("a", "position", "b", "shared")
    return top_cocited.toDF("patent_no", "position", "related_no", "cocitations")


def similar_patents_by_references(
    spark: SparkSession,
    tables_dir: str,
    threshold: Fraction = Fraction(3, 5),
    min_references: int = 5,
) -> DataFrame:
    """Find all patent pairs with high Jaccard similarity of references, such as continuations."""
    edges = facts.citation_edges(Release(spark, tables_dir)["uspatentcitation"])
    pairs = find_similar_sets(edges, threshold, min_references)
    return pairs.withColumnsRenamed({"a": "patent_a", "b": "patent_b"})


def _compute_citation_diversity(
    release: Release, focal_col: str, related_col: str, name: str
) -> DataFrame:
    """Compute 1 minus the Herfindahl index of related patents' subsections for each focal patent.

    Each citation counts once for every subsection of the patent in ``related_col``.

    Citations are deduplicated and counted in range partitions whose size is independent of the
    table size. A typical patent's citations stay in one partition, while a hot key spans several.
    """
    citations = release["uspatentcitation"]
    classes = facts.subsections(release["cpc_current"]).toDF(related_col, "class")
    class_lists = classes.groupBy(related_col).agg(
        F.sort_array(F.collect_list("class")).alias("classes")
    )
    parallelism = citations.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        math.ceil(citations.count() / _CITATIONS_PER_TASK), parallelism
    )
    # Counting only the first class of each list gives the patent count in the same aggregation.
    class_counts = (
        skew_join(facts.valid_citations(citations), class_lists, related_col)
        .repartitionByRange(num_partitions, focal_col, related_col)
        .distinct()
        .select(focal_col, F.posexplode("classes").alias("place", "class"))
        .groupBy(F.col(focal_col).alias("patent_no"), "class")
        .agg(
            F.count("*").alias("votes"), F.count_if(F.col("place") == 0).alias("voters")
        )
    )
    herfindahl_index = F.sum(F.col("votes") ** 2) / F.sum("votes") ** 2
    return class_counts.groupBy("patent_no").agg(
        F.sum("voters").alias(f"{related_col}_patents"),
        F.count("*").alias("classes"),
        (1 - herfindahl_index).alias(name),
    )
