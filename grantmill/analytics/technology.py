"""Reports by technology class."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from grantmill.functions.dates import valid_date
from grantmill.operators.counting import count_by_key, with_group_total
from grantmill.operators.joins import skew_join
from grantmill.operators.ranking import top_k_per_group
from grantmill.plans import facts
from grantmill.plans.classes import TOP_K
from grantmill.plans.locations import COUNTRY_COL, first_inventor_addresses
from grantmill.plans.parties import organizations
from grantmill.plans.patents import normalize_patent_id, filings
from grantmill.sources.release import Release
from grantmill.sources.staging import stage


def class_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count citations and distinct patents, assignees and inventors by class at both CPC levels."""
    release = Release(spark, tables_dir)
    patents = facts.with_citations(
        facts.patent_numbers(release["patent"]), release["uspatentcitation"]
    )
    classes = facts.classes_at_both_levels(release["cpc_current"])
    class_patents = stage(skew_join(classes, patents, "patent_no"), "members")
    key_cols = ["cpc_level", "class"]

    def count_distinct_parties(
        links: DataFrame, party_col: str, count_col: str
    ) -> DataFrame:
        class_parties = skew_join(
            normalize_patent_id(links), class_patents, "patent_no"
        )
        return class_parties.groupBy(*key_cols).agg(
            F.count_distinct(party_col).alias(count_col)
        )

    assignees = count_distinct_parties(
        release["patent_assignee"], "assignee_id", "assignees"
    )
    inventors = count_distinct_parties(
        release["patent_inventor"], "inventor_id", "inventors"
    )
    totals = class_patents.groupBy(*key_cols).agg(
        F.count("*").alias("patents"), F.sum("citations").alias("citations")
    )
    overview = (
        totals.join(assignees, key_cols, "left")
        .join(inventors, key_cols, "left")
        .fillna(0)
    )
    return overview.select(*key_cols, "patents", "assignees", "inventors", "citations")


def class_yearly_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each subsection's yearly patent count, share of grants and year-over-year growth."""
    release = Release(spark, tables_dir)
    patents = facts.dated_patents(release["patent"]).select("patent_no", "grant_year")
    class_patents = skew_join(
        facts.subsections(release["cpc_current"]), patents, "patent_no"
    )
    counts = count_by_key(class_patents, ["class", "grant_year"], "patents")
    yearly_totals = count_by_key(patents, ["grant_year"], "of_year")
    prev_year_window = (
        Window.partitionBy("class").orderBy("grant_year").rangeBetween(-1, -1)
    )
    return counts.join(yearly_totals, "grant_year").select(
        *counts.columns,
        (F.col("patents") / F.col("of_year")).alias("share"),
        (F.col("patents") / F.sum("patents").over(prev_year_window) - 1).alias(
            "growth"
        ),
    )


def class_yearly_top_assignees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five organizations by patent count for each subsection and grant year."""
    release = Release(spark, tables_dir)
    patents = facts.dated_patents(release["patent"]).select("patent_no", "grant_year")
    class_patents = skew_join(
        facts.subsections(release["cpc_current"]), patents, "patent_no"
    )
    assignee_patents = skew_join(
        facts.patent_owners(release["patent_assignee"]), class_patents, "patent_no"
    )
    counts = count_by_key(
        assignee_patents, ["class", "grant_year", "assignee_id"], "patents"
    )

    deduped_orgs = top_k_per_group(
        organizations(release["assignee"]), ["asg_str"], ["asg_id"], 1
    )
    names = deduped_orgs.select(F.col("asg_str").alias("assignee_id"), "assignee")
    top_assignees = top_k_per_group(
        skew_join(counts, names, "assignee_id"),
        ["class", "grant_year"],
        [F.desc("patents"), "assignee_id"],
        TOP_K,
        "position",
    )
    return top_assignees.select(
        "class", "grant_year", "position", "assignee_id", "assignee", "patents"
    )


def country_specialization(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute revealed technological advantage by first-inventor country and subsection.

    An ``advantage`` above 1 means that the class has a larger share of the country's patents than
    of all countries' patents.
    """
    release = Release(spark, tables_dir)
    addresses = first_inventor_addresses(
        normalize_patent_id(release["rawinventor"]), release["rawlocation"]
    )
    countries = addresses.select("patent_no", F.col(COUNTRY_COL).alias("country"))
    known_countries = countries.filter(F.col("country") != "").distinct()
    class_patents = skew_join(
        facts.subsections(release["cpc_current"]),
        facts.patent_numbers(release["patent"]),
        "patent_no",
    )
    counts = count_by_key(
        skew_join(known_countries, class_patents, "patent_no"),
        ["class", "country"],
        "patents",
    )
    counts = stage(counts, "counts")

    totals = with_group_total(counts, ["country"], "patents", "of_country")
    totals = with_group_total(totals, ["class"], "patents", "of_class")
    grand_total = counts.select(F.sum("patents")).scalar()
    advantage = (F.col("patents") / F.col("of_country")) / (
        F.col("of_class") / grand_total
    )
    return totals.select(*counts.columns, advantage.alias("advantage"))


def grant_lag_by_class(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute mean and exact median days from first filing to grant, per subsection and grant year.

    The median is computed from a histogram with one-day bins, whose size is independent of the
    number of patents in the class.
    """
    release = Release(spark, tables_dir)
    filings_by_patent = filings(release["application"]).groupBy("patent_no")
    first_filings = filings_by_patent.agg(
        F.min(valid_date("app_date")).alias("filed_on")
    )
    lags = (
        facts.distinct_patents(release["patent"])
        .join(first_filings, "patent_no")
        .withColumn("days", F.datediff(valid_date("grant_date"), "filed_on"))
        .filter(F.col("days") >= 0)
    )
    cohort_cols = ["class", "grant_year"]
    class_patents = skew_join(
        facts.subsections(release["cpc_current"]), lags, "patent_no"
    )
    histogram = count_by_key(class_patents, [*cohort_cols, "days"], "here")

    cohort_window = Window.partitionBy(*cohort_cols)
    cumulative_counts = histogram.withColumns(
        {
            "up_to_here": F.sum("here").over(cohort_window.orderBy("days")),
            "half": F.sum("here").over(cohort_window) / 2,
        }
    )
    lower_median = F.min(F.when(F.col("up_to_here") >= F.col("half"), F.col("days")))
    upper_median = F.min(F.when(F.col("up_to_here") > F.col("half"), F.col("days")))
    return cumulative_counts.groupBy(*cohort_cols).agg(
        F.sum("here").alias("patents"),
        (F.sum(F.col("days") * F.col("here")) / F.sum("here")).alias("mean_days"),
        ((lower_median + upper_median) / 2).alias("median_days"),
    )
