"""Live table definitions.

Each function takes the source ``tables`` by name, one of which is a stream, and a ``folder`` for
the table data and the checkpoint. Reusing a folder resumes from its checkpoint. The other tables
are static. Their lookups are built once and bucketed by join key, so that each micro-batch
reads only the buckets containing its keys.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from grantmill.operators.joins import skew_join
from grantmill.plans import classes, locations, patents
from grantmill.plans.classes import Level
from grantmill.plans.database import Database
from grantmill.plans.patents import CITATIONS_COL
from grantmill.sources.buckets import BucketedLookup
from grantmill.sources.staging import new_staging_path
from grantmill.streaming.live_table import LiveTable, Transform

_LIST_ENTRY_SCHEMA = (
    "class_id long, position int, class string, pid long, patent_number string"
)


def live_citation_counts(tables: Mapping[str, DataFrame], folder: str) -> LiveTable:
    """Maintain forward citation counts per patent number from a ``uspatentcitation`` stream.

    Spark's state store holds the running totals and emits those updated by each batch.
    """
    totals = Database(tables).citation_counts()
    return LiveTable(totals, folder, "patent_no string, counts long", ["patent_no"])


def live_newest_patents(
    tables: Mapping[str, DataFrame], folder: str, level: Level = Level.SUBSECTION
) -> LiveTable:
    """Maintain the five newest patents per class from a ``patent`` stream, allowing late data."""
    database = Database(tables)
    lookup_filings = _build_static_lookup(database.filings(), "patent_no")
    lookup_classes = _build_static_lookup(database.listed_classes(level), "patent_no")

    def select_top_k(entries: DataFrame) -> DataFrame:
        return classes.top_k_per_class(
            entries, "grant_date", ["pid", "app_date"], "position"
        )

    def summarize(records: DataFrame) -> DataFrame:
        filed = patents.filed_records(records, lookup_filings(records))
        entries = skew_join(filed, lookup_classes(records), "patent_no")
        return select_top_k(entries.withColumnRenamed("patent_no", "patent_number"))

    records = database.records().select("pid", "patent_no", "grant_date")
    schema = f"{_LIST_ENTRY_SCHEMA}, grant_date string, app_date string"
    return LiveTable(records, folder, schema, ["class_id"], summarize, select_top_k)


def live_most_cited_patents(
    tables: Mapping[str, DataFrame], folder: str, level: Level = Level.SUBSECTION
) -> LiveTable:
    """Maintain the five most cited patents per class from a ``uspatentcitation`` stream.

    The rankings are seeded with patents at zero citations. Counts only increase, so only a patent
    cited in the current batch can enter a ranking.
    """
    database = Database(tables)
    members = skew_join(
        database.filed_records(), database.listed_classes(level), "patent_no"
    )
    members = members.select(
        "class_id", "class", "pid", F.col("patent_no").alias("patent_number")
    )
    lookup_members = _build_static_lookup(members, "patent_number")

    def select_top_k(entries: DataFrame) -> DataFrame:
        return classes.top_k_per_class(entries, CITATIONS_COL, ["pid"], "position")

    def summarize(totals: DataFrame) -> DataFrame:
        return select_top_k(skew_join(lookup_members(totals), totals, "patent_number"))

    def combine(candidates: DataFrame) -> DataFrame:
        latest_count = F.max(CITATIONS_COL).over(Window.partitionBy("class_id", "pid"))
        marked = candidates.withColumn(
            "is_current", F.col(CITATIONS_COL) == latest_count
        )
        return select_top_k(marked.filter("is_current"))

    totals = database.citation_counts().toDF("patent_number", CITATIONS_COL)
    schema = f"{_LIST_ENTRY_SCHEMA}, {CITATIONS_COL} long"
    live = LiveTable(totals, folder, schema, ["class_id"], summarize, combine)
    if not live.table.exists():
        live.table.upsert(select_top_k(members.withColumn(CITATIONS_COL, F.lit(0))))
    return live


def live_owner_counts(
    tables: Mapping[str, DataFrame], folder: str, level: Level = Level.SUBSECTION
) -> LiveTable:
    """Maintain patent counts per class and organization from a ``patent_assignee`` stream."""
    database = Database(tables)
    lookup_weighted_classes = _build_static_lookup(
        database.weighted_classes(level), "patent_no"
    )
    lookup_organizations = _build_static_lookup(database.organizations(), "asg_str")
    key = ["class_id", "class", "asg_id"]

    def summarize(links: DataFrame) -> DataFrame:
        counts = classes.count_per_class(
            lookup_weighted_classes(links), links, "asg_str"
        )
        return classes.add_party_labels(
            counts, lookup_organizations(links), "asg_str", ["asg_id", "assignee"]
        )

    def combine(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*key, "assignee").agg(F.sum("cnts").alias("cnts"))

    schema = "class_id long, class string, asg_id long, assignee string, cnts long"
    return LiveTable(database.owner_links(), folder, schema, key, summarize, combine)


def live_inventor_locations(tables: Mapping[str, DataFrame], folder: str) -> LiveTable:
    """Maintain each inventor's location on their latest patent from a ``patent_inventor`` stream.

    A late-arriving link to an older patent has no effect.
    """
    database = Database(tables)
    lookup_grants = _build_static_lookup(database.newest_grants(), "patent_no")

    def summarize(links: DataFrame) -> DataFrame:
        return locations.latest_sightings(
            locations.inventor_location_history(links, lookup_grants(links))
        )

    links = database.inventor_links()
    schema = "inv_str string, pid long, grant_date string, location_id string"
    return LiveTable(
        links, folder, schema, ["inv_str"], summarize, locations.latest_sightings
    )


def _build_static_lookup(static_df: DataFrame, join_key: str) -> Transform:
    """Stage a bucketed static table and return a function that reads the buckets a batch needs."""
    return BucketedLookup(
        static_df, join_key, new_staging_path(static_df.sparkSession, "static")
    ).around
