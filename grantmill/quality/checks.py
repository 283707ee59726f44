"""Data quality checks for an ingested release. Findings never fail a job.

Each check returns a short summary and overwrites a Parquet table with the detailed findings. If
no path is given, that table is written under ``sources.staging.results_folder``.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from grantmill.functions.dates import date_status
from grantmill.functions.numbers import patent_number
from grantmill.functions.text import non_empty
from grantmill.operators.rows import create_local_df, union_all
from grantmill.sources.parquet import write_table
from grantmill.sources.release import Release
from grantmill.sources.staging import results_folder, stage

# Cutoff date of the release; later dates are out of range.
RELEASE_DATE = "2020-06-30"

# Columns that the build treats as unique keys.
PRIMARY_KEYS = (
    "patent.number",
    "application.patent_id",
    "uspatentcitation.uuid",
    "assignee.id",
    "inventor.id",
    "rawlocation.id",
    "place.id",
    "cpc3_id.class",
    "cpc4_id.class",
)

# Maps each foreign key column to the primary key it references.
FOREIGN_KEYS = {
    "uspatentcitation.citation_id": "patent.number",
    "application.patent_id": "patent.number",
    "patent_assignee.patent_id": "patent.number",
    "patent_inventor.patent_id": "patent.number",
    "rawinventor.patent_id": "patent.number",
    "cpc_current.patent_id": "patent.number",
    "patent_assignee.assignee_id": "assignee.id",
    "patent_inventor.inventor_id": "inventor.id",
    "patent_inventor.location_id": "place.id",
    "rawinventor.rawlocation_id": "rawlocation.id",
    "cpc_current.subsection_id": "cpc3_id.class",
    "cpc_current.group_id": "cpc4_id.class",
}

_NUMBER_COLUMNS = ("number", "patent_id", "citation_id")


def check_keys(
    spark: SparkSession, tables_dir: str, findings_path: str | None = None
) -> DataFrame:
    """Count missing and duplicate primary keys, which silently drop or fan out rows in joins.

    The findings list each duplicate ``value`` of each ``key_name`` with its ``row_count``.
    """
    counts = _value_counts(Release(spark, tables_dir), PRIMARY_KEYS)
    flagged = counts.withColumn("missing", ~non_empty("value"))
    staged_counts = _stage_findings(flagged, F.col("rows") > 1)
    findings_path = (
        findings_path or f"{results_folder(spark, tables_dir)}/repeated_keys"
    )
    _write_findings(staged_counts, "key_name", findings_path)
    return _summarize_checks(staged_counts, PRIMARY_KEYS).select(
        F.col("column").alias("key_name"),
        "row_count",
        "missing_rows",
        F.col("found_values").alias("repeated_keys"),
        (F.col("found_rows") - F.col("found_values")).alias("surplus_rows"),
    )


def check_links(
    spark: SparkSession, tables_dir: str, findings_path: str | None = None
) -> DataFrame:
    """Count orphan rows that match no patent, assignee, inventor, location or class.

    The findings list each unmatched ``value`` of each ``reference`` with its ``row_count``.
    """
    release = Release(spark, tables_dir)
    parent_keys = _unpivot_columns(
        release, dict.fromkeys(FOREIGN_KEYS.values())
    ).distinct()
    lookup = parent_keys.select(
        F.col("column").alias("target"), "value", F.lit(True).alias("known")
    )
    fk_map = F.create_map(
        *[F.lit(name) for key_pair in FOREIGN_KEYS.items() for name in key_pair]
    )
    counts = _value_counts(release, FOREIGN_KEYS).withColumn(
        "target", fk_map[F.col("column")]
    )
    joined = counts.join(lookup, ["value", "target"], "left")
    staged_counts = _stage_findings(
        joined.withColumn("missing", F.isnull("value")), F.isnull("known")
    )
    findings_path = findings_path or f"{results_folder(spark, tables_dir)}/orphan_links"
    _write_findings(staged_counts, "reference", findings_path)
    return _summarize_checks(staged_counts, FOREIGN_KEYS).select(
        F.col("column").alias("reference"),
        "row_count",
        F.col("missing_rows").alias("null_rows"),
        F.col("found_rows").alias("orphan_rows"),
        F.col("found_values").alias("orphan_keys"),
    )


def check_dates(
    spark: SparkSession,
    tables_dir: str,
    quarantine_path: str | None = None,
    release_date: str = RELEASE_DATE,
) -> DataFrame:
    """Count grant and filing dates by status; the build sorts them as strings without validation.

    The quarantine table holds each row whose date is invalid, with all columns and its ``status``.
    """
    release = Release(spark, tables_dir)
    status = date_status("date", release_date).alias("status")
    grants, filings = (
        release[name].select(F.lit(name).alias("table_name"), status, "*")
        for name in ("patent", "application")
    )
    combined = grants.unionByName(filings, allowMissingColumns=True)
    invalid = combined.filter(F.col("status") != "valid")
    write_table(
        invalid, quarantine_path or f"{results_folder(spark, tables_dir)}/invalid_dates"
    )
    return combined.groupBy("table_name", "status").agg(F.count("*").alias("row_count"))


def _unpivot_columns(release: Release, columns: Iterable[str]) -> DataFrame:
    """Unpivot each ``table.column`` into (``column``, ``value``) rows so they share one shuffle."""

    def select_values(qualified_name: str) -> DataFrame:
        table, column = qualified_name.split(".")
        value = patent_number(column) if column in _NUMBER_COLUMNS else F.col(column)
        return release[table].select(
            F.lit(qualified_name).alias("column"), value.alias("value")
        )

    return union_all(map(select_values, columns))


def _value_counts(release: Release, columns: Iterable[str]) -> DataFrame:
    return (
        _unpivot_columns(release, columns)
        .groupBy("column", "value")
        .agg(F.count("*").alias("rows"))
    )


def _stage_findings(counts: DataFrame, is_finding: Column) -> DataFrame:
    """Stage one row per finding, aggregating a column's other values under a null ``finding``."""
    finding = F.when(~F.col("missing") & is_finding, F.col("value")).alias("finding")
    aggregated = counts.groupBy("column", "missing", finding).agg(
        F.sum("rows").alias("rows")
    )
    return stage(aggregated, "tally")


def _write_findings(staged_counts: DataFrame, label_col: str, path: str) -> None:
    findings = staged_counts.filter(F.col("finding").isNotNull()).select(
        "column", "finding", "rows"
    )
    write_table(findings.toDF(label_col, "value", "row_count"), path)


def _summarize_checks(staged_counts: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Return one summary row per checked column, including columns of empty tables."""
    totals = staged_counts.groupBy("column").agg(
        F.sum("rows").alias("row_count"),
        F.sum(F.when(F.col("missing"), F.col("rows"))).alias("missing_rows"),
        F.sum(F.when(F.col("finding").isNotNull(), F.col("rows"))).alias("found_rows"),
        F.count("finding").alias("found_values"),
    )
    checked_columns = create_local_df(
        staged_counts.sparkSession, [(name,) for name in columns], "column string"
    )
    return checked_columns.join(totals, "column", "left").fillna(0)
