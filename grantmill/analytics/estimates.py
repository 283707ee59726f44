"""Approximate aggregations using mergeable sketches, which shuffle far less than exact ones."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantmill.operators.joins import skew_join
from grantmill.plans import facts
from grantmill.plans.patents import normalize_patent_id, eligible_citations
from grantmill.sources.release import Release

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14

# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000

# A frequent-items sketch tracking n items has a maximum error of this factor * row count / n.
_FREQUENT_ITEMS_ERROR = 3.5 * 0.75

# Per-task sketches are first merged into this many groups, so no single task receives them all.
_MERGE_GROUPS = 64


def class_inventors_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the number of distinct inventors per class at both CPC levels."""
    release = Release(spark, tables_dir)
    links = normalize_patent_id(release["patent_inventor"]).filter(
        F.col("inventor_id").isNotNull()
    )
    class_inventors = skew_join(
        links, facts.classes_at_both_levels(release["cpc_current"]), "patent_no"
    )
    # Hash the ids first, because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("inventor_id"), _REGISTER_BITS)
    inventor_count = F.hll_sketch_estimate(sketch).alias("inventors")
    return class_inventors.groupBy("cpc_level", "class").agg(inventor_count)


def citation_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate the 50th, 90th and 99th percentiles of citation counts per subsection."""
    release = Release(spark, tables_dir)
    patents = facts.with_citations(
        facts.patent_numbers(release["patent"]), release["uspatentcitation"]
    )
    class_patents = skew_join(
        facts.subsections(release["cpc_current"]), patents, "patent_no"
    )
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    estimates = F.percentile_approx(
        "citations", list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return class_patents.groupBy("class").agg(
        F.count("*").alias("patents"),
        *[estimates[i].alias(name) for i, name in enumerate(quantiles)]
    )


def most_cited_approx(
    spark: SparkSession, tables_dir: str, share: float = 0.0001, error: float = 0.00002
) -> DataFrame:
    """Find patents with at least ``share`` of all citations, without exact per-patent counts."""
    citations = eligible_citations(Release(spark, tables_dir)["uspatentcitation"])
    return frequent_values(citations, "cited", share, error).toDF(
        "patent_no", "citations"
    )


def frequent_values(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Return ``item`` and ``count`` for each value of ``column`` in at least ``share`` of the rows.

    Counts are never underestimated, and are overestimated by at most ``error`` times the row count.
    Values whose frequency is less than ``error`` below ``share`` may appear as false positives.
    """
    if not 0 < 2 * error < share:
        raise ValueError("error must be positive and less than half of share")
    max_items = math.ceil(1 / (share - error))
    max_tracked = F.lit(math.ceil(_FREQUENT_ITEMS_ERROR / error))
    partial_sketches = (
        df.withColumn("_part", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("_part")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col(column), max_tracked
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant: a global aggregate would combine zero sketches in an empty task and fail.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("rows").alias("rows"),
    )
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(max_items)
    )
    estimates = merged.select("rows", F.inline(top_items))
    return estimates.filter(F.col("count") / F.col("rows") >= share).select(
        "item", "count"
    )
