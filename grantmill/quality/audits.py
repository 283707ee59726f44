"""Audits of the rows that the build's own rules drop or count more than once."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantmill.functions.dates import valid_date
from grantmill.functions.numbers import (
    NON_UTILITY_PATTERNS,
    matches_none,
    patent_number,
)
from grantmill.functions.text import normalize_name
from grantmill.operators.counting import count_by_key
from grantmill.operators.joins import skew_join
from grantmill.operators.rows import drop_nulls
from grantmill.plans import facts
from grantmill.plans.classes import Level, join_class_links
from grantmill.plans.database import Database
from grantmill.plans.locations import COUNTRY_COL
from grantmill.plans.parties import organizations
from grantmill.plans.patents import UTILITY_TYPE, eligible_citations, filings
from grantmill.sources.release import Release
from grantmill.sources.schemas import POSITION_COL


def check_utility_rules(
    spark: SparkSession, tables_dir: str, patterns: Sequence[str] = NON_UTILITY_PATTERNS
) -> DataFrame:
    """Return records whose type and number disagree on whether they are utility patents.

    The build filters patents by type, but links and citations by the letters in the number.
    ``passes`` names the one filter that a record passes. ``patterns`` lists the patterns that a
    utility number must not contain.
    """
    is_utility_type = F.col("type").eqNullSafe(UTILITY_TYPE)
    mismatches = Release(spark, tables_dir)["patent"].filter(
        is_utility_type != matches_none("number", patterns)
    )
    passed_filter = F.when(is_utility_type, "type").otherwise("letters").alias("passes")
    return mismatches.select(
        F.col(POSITION_COL).alias("pid"), "number", "type", passed_filter
    )


def patent_attrition(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each patent record's drop reason, or ``kept`` if it reaches the subsection outputs."""
    release = Release(spark, tables_dir)
    filed_patents = filings(release["application"]).select("patent_no").distinct()
    lookup = release[Level.SUBSECTION.lookup].select("class").distinct()
    classes = skew_join(
        facts.subsections(release["cpc_current"]),
        lookup.withColumn("in_lookup", F.lit(True)),
        "class",
        "left",
    )
    match_counts = classes.groupBy("patent_no").agg(
        F.count("in_lookup").alias("listed")
    )
    match_status = filed_patents.withColumn("filed", F.lit(True)).join(
        match_counts, "patent_no", "left"
    )

    records = release["patent"].select(
        F.col(POSITION_COL).alias("pid"),
        patent_number("number").alias("patent_no"),
        "type",
    )
    outcome = (
        F.when(~F.col("type").eqNullSafe(UTILITY_TYPE), "not_utility")
        .when(F.isnull("filed"), "no_application")
        .when(F.isnull("listed"), "no_class")
        .when(F.col("listed") == 0, "class_not_listed")
        .otherwise("kept")
    )
    joined = skew_join(records, match_status, "patent_no", "left")
    return joined.select("pid", "patent_no", outcome.alias("outcome"))


def class_count_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measure duplicate inflation as rows per distinct patent, by subsection and country."""
    database = Database(Release(spark, tables_dir))
    countries = database.first_inventor_addresses().select(
        "patent_no", F.col(COUNTRY_COL).alias("country")
    )
    weighted = join_class_links(
        database.country_weights(Level.SUBSECTION), countries, "country"
    )
    counts = weighted.groupBy("class_id", "class", "country").agg(
        F.sum("weight").alias("cnts"), F.count_distinct("patent_no").alias("patents")
    )
    return counts.withColumn("inflation", F.col("cnts") / F.col("patents"))


def citation_count_inflation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Break down each forward citation count into valid (``sound``) and three suspect categories.

    ``repeats`` counts duplicates after the first occurrence. Among the distinct citations,
    ``self_citations`` come from the patent itself and ``premature`` ones from a patent that was
    granted before it.
    """
    release = Release(spark, tables_dir)
    grants = facts.distinct_patents(release["patent"]).select(
        "patent_no", valid_date("grant_date")
    )
    pair_counts = count_by_key(
        eligible_citations(release["uspatentcitation"]), ["citing", "cited"], "rows"
    )
    with_dates = skew_join(
        pair_counts, grants.toDF("citing", "citing_on"), "citing", "left"
    )
    with_dates = skew_join(
        with_dates, grants.toDF("cited", "cited_on"), "cited", "left"
    )
    breakdown = with_dates.groupBy(F.col("cited").alias("patent_no")).agg(
        F.sum("rows").alias("counts"),
        F.sum(F.col("rows") - 1).alias("repeats"),
        F.count_if(F.col("citing") == F.col("cited")).alias("self_citations"),
        F.count_if(F.col("citing_on") < F.col("cited_on")).alias("premature"),
    )
    suspect_count = F.col("repeats") + F.col("self_citations") + F.col("premature")
    return breakdown.withColumn("sound", F.col("counts") - suspect_count)


def assignee_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find organizations whose patents are split across multiple keys in the outputs.

    Records are aliases if their names differ only in case, spacing or punctuation. Each row has
    the number of ``aliases`` and their lowest key, ``main_asg_id``, to use as an aggregation key.
    """
    orgs = organizations(Release(spark, tables_dir)["assignee"])
    normalized = drop_nulls(orgs.withColumn("name", normalize_name("assignee")), "name")
    alias_groups = normalized.groupBy("name").agg(
        F.min("asg_id").alias("main_asg_id"), F.count("*").alias("aliases")
    )
    return skew_join(
        normalized, alias_groups.filter(F.col("aliases") > 1), "name"
    ).drop("name")
