"""Five-stage pipeline that builds a training mix from raw documents.

Each stage takes the Spark session, the previous stage's output, and the corpus directory, which
also contains ``labels`` and ``benchmark``. All stages except the last preserve the input columns.

Every stage processes full texts regardless of length, passes through extra columns regardless of
name, and returns an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantmill.llm.corpus import read_table, workspace
from grantmill.llm.decontamination import drop_contaminated
from grantmill.llm.jaccard_join import drop_near_duplicates
from grantmill.llm.line_dedup import dedup_lines
from grantmill.llm.mixing import cycling_weights, plan_mix
from grantmill.llm.quality import MIN_WORDS, drop_low_quality
from grantmill.llm.queries import SOURCE_WEIGHTS
from grantmill.sources.staging import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null, empty and very short texts.

    Texts exactly at a threshold are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def delete_later_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate spans of consecutive lines and drop documents that become too short.

    The first occurrence is kept, ordered by ``doc_id`` (nulls last) and then by text hash. Null and
    empty texts pass through unchanged. Duplicate rows count as one document and are all kept.
    """
    return _refresh_n_chars(dedup_lines(docs, MIN_WORDS))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster and deduplicate identical rows.

    Documents are compared both before and after line deduplication. Null and empty texts never
    match other documents. Null ids sort last, and ties are broken by text hash.
    """
    return drop_near_duplicates(docs, originals=read_table(spark, sf_dir, "documents"))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item at or above the similarity threshold.

    Null and empty texts never match. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document occurrence, with ``mix_epoch`` and the sort key ``mix_offset``.

    The total word count matches ``docs``, with a shortfall of less than one word per source. Each
    source's last occurrence is truncated to meet its target. Texts with no words are excluded, and
    null is treated as a regular source. Duplicate rows count as separate documents, and ties are
    broken by lowest ``doc_id``.
    """
    return _refresh_n_chars(
        plan_mix(docs, cycling_weights(SOURCE_WEIGHTS)).documents(docs)
    )


def _refresh_n_chars(docs: DataFrame) -> DataFrame:
    """Recompute ``n_chars`` from the text if the column exists."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", delete_later_lines),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (final_name, final_transform) = STAGES
    with workspace(spark, "pipeline") as scratch:
        for name, transform in upstream_stages:
            docs = scratch.stage(transform(spark, docs, sf_dir), name)
        return stage(final_transform(spark, docs, sf_dir), final_name)
