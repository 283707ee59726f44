"""Utility patents with their filing dates and forward citations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from grantmill.functions.numbers import as_count, matches_none, patent_number
from grantmill.operators.counting import count_by_key
from grantmill.operators.joins import skew_join
from grantmill.operators.rows import fill_nulls
from grantmill.sources.schemas import POSITION_COL

UTILITY_TYPE = "utility"
CITATIONS_COL = "patent_forward_citations"


def normalize_patent_id(df: DataFrame) -> DataFrame:
    """Normalize a source table's ``patent_id`` and rename it to ``patent_no``."""
    normalized = df.withColumn("patent_id", patent_number("patent_id"))
    return normalized.withColumnRenamed("patent_id", "patent_no")


def normalize_utility_patent_id(df: DataFrame) -> DataFrame:
    """Drop rows with a missing or non-utility patent number, then apply ``normalize_patent_id``.

    Link tables have no patent type column, so the type is inferred from the letters in the number.
    Reissues pass this filter, although their type is not ``utility``.
    """
    return normalize_patent_id(df.filter(matches_none("patent_id")))


def utility_records(patent: DataFrame) -> DataFrame:
    """Return all utility records. ``pid`` is the source row position, so other types leave gaps."""
    return patent.filter(F.col("type") == UTILITY_TYPE).select(
        F.col(POSITION_COL).alias("pid"),
        patent_number("number").alias("patent_no"),
        F.col("date").alias("grant_date"),
        "title",
        "abstract",
        "num_claims",
    )


def filings(application: DataFrame) -> DataFrame:
    """Return the filing date of every application, for all patent types."""
    return normalize_patent_id(application).select(
        "patent_no", F.col("date").alias("app_date")
    )


def eligible_citations(uspatentcitation: DataFrame) -> DataFrame:
    """Return the (``citing``, ``cited``) pairs included in citation counts, keeping duplicates.

    The utility number filter applies only to the citing patent, and neither patent has to be in
    the release.
    """
    eligible = uspatentcitation.filter(
        matches_none("patent_id") & F.col("citation_id").isNotNull()
    )
    return eligible.select(
        patent_number("patent_id").alias("citing"),
        patent_number("citation_id").alias("cited"),
    )


def citation_counts(uspatentcitation: DataFrame) -> DataFrame:
    """Count forward citations per cited patent number. Supports batch and streaming input."""
    cited = eligible_citations(uspatentcitation).select(
        F.col("cited").alias("patent_no")
    )
    return count_by_key(cited, ["patent_no"], "counts")


def filed_records(records: DataFrame, filing_dates: DataFrame) -> DataFrame:
    """Return keys and dates per utility record and application, filling null dates with ``'0'``."""
    grants = records.select("pid", "patent_no", "grant_date")
    joined = skew_join(grants, filing_dates, "patent_no").select(
        *grants.columns, "app_date"
    )
    return fill_nulls(joined, 0)


def build_master_table(
    records: DataFrame, filing_dates: DataFrame, counts: DataFrame
) -> DataFrame:
    """Return the filed records with titles and forward citation counts, filling nulls with zero.

    The two narrow tables are joined first, so that titles are shuffled only once.
    """
    filings_with_counts = skew_join(filing_dates, counts, "patent_no", "left")
    master = skew_join(records, filings_with_counts, "patent_no").select(
        "pid",
        "patent_no",
        "grant_date",
        "title",
        "app_date",
        as_count("counts").alias(CITATIONS_COL),
    )
    return fill_nulls(master, 0)


def filed_numbers(records: DataFrame, filing_dates: DataFrame) -> DataFrame:
    """Count the ``records`` and ``filings`` of each patent number in the master table.

    Reports that only count master rows use these as weights to avoid join fan-out.
    """
    record_counts = count_by_key(records, ["patent_no"], "records")
    return record_counts.join(
        count_by_key(filing_dates, ["patent_no"], "filings"), "patent_no"
    )
