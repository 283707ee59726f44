"""Individual build steps over an ingested release, for tracing changed or dropped rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from grantmill.functions.numbers import as_count, patent_number
from grantmill.functions.text import non_empty
from grantmill.operators.counting import count_by_key
from grantmill.operators.joins import join_keeping_keys, join_with_suffixes, skew_join
from grantmill.operators.ranking import top_k_per_group
from grantmill.plans import classes, locations, patents
from grantmill.plans.classes import TOP_K, Level
from grantmill.plans.database import Database
from grantmill.sources.release import Release
from grantmill.sources.schemas import POSITION_COL


def citation_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Select the only two columns of the citation table that the build reads."""
    return Release(spark, tables_dir)["uspatentcitation"].select(
        "patent_id", "citation_id"
    )


def utility_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the citation records left after filtering out non-utility citing numbers."""
    return patents.eligible_citations(Release(spark, tables_dir)["uspatentcitation"])


def normalized_patent_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each patent record's raw number and the normalized number used as the join key."""
    patent = Release(spark, tables_dir)["patent"]
    return patent.select(
        POSITION_COL, "number", patent_number("number").alias("patent_no")
    )


def claim_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each utility record's claim count as an integer, or 0 if unknown."""
    records = Database(Release(spark, tables_dir)).records()
    return records.select("pid", "patent_no", as_count("num_claims").alias("claims"))


def organization_assignees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the source assignee records that have an organization name."""
    return Release(spark, tables_dir)["assignee"].filter(non_empty("organization"))


def unresolved_owner_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return assignee links with the database's column names, before the surrogate key lookup."""
    return Database(Release(spark, tables_dir)).owner_links()


def first_inventor_mentions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the source records of first-listed inventors."""
    return locations.first_inventors(Release(spark, tables_dir)["rawinventor"])


def filled_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return raw addresses with null fields filled with ``''``."""
    return locations.clean_raw_addresses(Release(spark, tables_dir)["rawlocation"])


def patents_with_applications(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Inner join utility records to their applications, dropping unmatched records."""
    return Database(Release(spark, tables_dir)).filed_records()


def patents_with_citations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left join utility records to their citation counts; uncited patents get a null count."""
    database = Database(Release(spark, tables_dir))
    patent_keys = database.records().select("patent_no", "pid")
    return skew_join(patent_keys, database.citation_counts(), "patent_no", "left")


def distinct_class_triples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return class assignments deduplicated by patent, subsection and group, ignoring subgroups."""
    return Database(Release(spark, tables_dir)).class_triples()


def classes_with_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join the distinct class assignments to the CPC group lookup table."""
    release = Release(spark, tables_dir)
    triples = classes.class_triples(release["cpc_current"])
    return join_keeping_keys(
        triples, release[Level.GROUP.lookup], Level.GROUP.column, "class"
    )


def assignments_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count class assignments per subsection and group, before deduplication."""
    cpc_current = Release(spark, tables_dir)["cpc_current"]
    return count_by_key(cpc_current, ["subsection_id", "group_id"], "assignments")


def unlabelled_owner_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count patents per subsection and assignee id, including individuals and unmatched ids."""
    database = Database(Release(spark, tables_dir))
    weighted = database.weighted_classes(Level.SUBSECTION)
    return classes.count_per_class(weighted, database.owner_links(), "asg_str")


def largest_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top five groups in each subsection by class assignment count."""
    counts = assignments_per_group(spark, tables_dir)
    order_by = [F.desc("assignments"), "group_id"]
    return top_k_per_group(counts, ["subsection_id"], order_by, TOP_K, "position")


def inventor_links_with_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left join inventor links to their locations; ``id`` is null for unmatched links."""
    release = Release(spark, tables_dir)
    return locations.with_locations(
        Database(release).inventor_links(), release["place"]
    )


def latest_inventor_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the link that determines each inventor's last known location."""
    return Database(Release(spark, tables_dir)).latest_sightings()


def addresses_with_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Join raw addresses (column suffix ``_x``) to their standardized locations (``_y``)."""
    release = Release(spark, tables_dir)
    addresses = release["rawlocation"].withColumnRenamed("id", "rawlocation_id")
    places = release["place"].withColumnRenamed("id", "location_id")
    joined = join_with_suffixes(addresses, places, "location_id")
    return joined.select("rawlocation_id", *joined.drop("rawlocation_id").columns)
