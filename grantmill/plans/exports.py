"""Build a single output of the research database.

Each function reads the ingested tables in ``tables_dir``, overwrites ``<output_dir>/<output>.tsv``
and returns a typed DataFrame, in which null and ``''`` are still distinct. ``output_dir`` defaults
to ``sources.staging.results_folder``. To build all outputs while reusing their shared steps, use
``jobs.build``.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from grantmill.plans.database import Database
from grantmill.sources.release import Release
from grantmill.sources.staging import results_folder, stage
from grantmill.sources.tsv import write_tsv

# Outputs that need no shuffle, so rescanning their source is cheaper than staging them.
_PLAIN_SCANS = {
    "assignee",
    "inventor",
    "patent_abstract",
    "patent_utility_temp",
    "application",
}


def output_path(output_dir: str, name: str) -> str:
    return f"{output_dir}/{name}.tsv"


def export_output(
    spark: SparkSession, tables_dir: str, name: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the named output once, write it as TSV and return it as a DataFrame."""
    df = Database(Release(spark, tables_dir)).output(name)
    if name not in _PLAIN_SCANS:
        df = stage(df, name)
    write_tsv(df, output_path(output_dir or results_folder(spark, tables_dir), name))
    return df


def _make_builder(name: str) -> Callable[..., DataFrame]:
    def build(
        spark: SparkSession, tables_dir: str, output_dir: str | None = None
    ) -> DataFrame:
        return export_output(spark, tables_dir, name, output_dir)

    build.__name__ = build.__qualname__ = f"build_{name}"
    build.__doc__ = f"Write the output ``{name}`` and return its rows."
    return build


build_assignee = _make_builder("assignee")
build_inventor = _make_builder("inventor")
build_patent_abstract = _make_builder("patent_abstract")
build_patent_utility_temp = _make_builder("patent_utility_temp")
build_application = _make_builder("application")
build_patn_citation = _make_builder("patn_citation")
build_patent_utility = _make_builder("patent_utility")
build_patent_assignee = _make_builder("patent_assignee")
build_patent_inventor = _make_builder("patent_inventor")
build_patent_extra_info = _make_builder("patent_extra_info")
build_inventor_lastknown_location = _make_builder("inventor_lastknown_location")
build_patent_cpc = _make_builder("patent_cpc")
build_patent_cpc3 = _make_builder("patent_cpc3")
build_cpc3_patent_info = _make_builder("cpc3_patent_info")
build_cpc3_patent_info_grant_date_top5 = _make_builder(
    "cpc3_patent_info_grant_date_top5"
)
build_cpc3_patent_info_citation_top5 = _make_builder("cpc3_patent_info_citation_top5")
build_cpc3_assignee_cnts = _make_builder("cpc3_assignee_cnts")
build_cpc3_assignee_cnts_top5 = _make_builder("cpc3_assignee_cnts_top5")
build_cpc3_inventor_cnts = _make_builder("cpc3_inventor_cnts")
build_cpc3_inventor_cnts_top5 = _make_builder("cpc3_inventor_cnts_top5")
build_cpc3_country_cnts = _make_builder("cpc3_country_cnts")
build_cpc3_country_cnts_top5 = _make_builder("cpc3_country_cnts_top5")
build_patent_cpc4 = _make_builder("patent_cpc4")
build_cpc4_patent_info = _make_builder("cpc4_patent_info")
build_cpc4_patent_info_grant_date_top5 = _make_builder(
    "cpc4_patent_info_grant_date_top5"
)
build_cpc4_patent_info_citation_top5 = _make_builder("cpc4_patent_info_citation_top5")
build_cpc4_assignee_cnts = _make_builder("cpc4_assignee_cnts")
build_cpc4_assignee_cnts_top5 = _make_builder("cpc4_assignee_cnts_top5")
build_cpc4_inventor_cnts = _make_builder("cpc4_inventor_cnts")
build_cpc4_inventor_cnts_top5 = _make_builder("cpc4_inventor_cnts_top5")
build_cpc4_country_cnts = _make_builder("cpc4_country_cnts")
build_cpc4_country_cnts_top5 = _make_builder("cpc4_country_cnts_top5")
