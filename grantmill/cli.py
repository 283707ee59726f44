"""Turn bulk releases of granted patents into a research database, and analyse them."""

import argparse
from collections import ChainMap
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from grantmill.analytics import (
    disruption,
    estimates,
    hotspots,
    mobility,
    owners,
    patents,
    prior_art,
    technology,
)
from grantmill.graph import citations, class_networks, inventors, thickets
from grantmill.graph.export import export_graph
from grantmill.jobs.build import build_outputs, rebuild_release
from grantmill.jobs.catalogue import export_newest_first, export_patent_texts
from grantmill.jobs.history import record_release
from grantmill.jobs.landing import land_release, require_complete_landing
from grantmill.jobs.succession import upsert_master, write_key_crosswalk
from grantmill.learning import impact, mentions, portfolios, text
from grantmill.plans.database import OUTPUTS, Database
from grantmill.plans.facts import distinct_patents
from grantmill.quality import audits, checks
from grantmill.session import get_session
from grantmill.sources.parquet import write_table
from grantmill.sources.release import Release
from grantmill.sources.schemas import NULL_VALUES, SOURCE_TABLES
from grantmill.sources.staging import remove_run_folder
from grantmill.sources.tsv import find_malformed_records, find_cast_errors
from grantmill.streaming import tables
from grantmill.streaming.live_table import read_source_stream

REPORTS = {
    report.__name__: report
    for report in (
        audits.check_utility_rules,
        audits.patent_attrition,
        audits.class_count_inflation,
        audits.citation_count_inflation,
        audits.assignee_aliases,
        technology.class_overview,
        technology.class_yearly_trend,
        technology.class_yearly_top_assignees,
        technology.country_specialization,
        technology.grant_lag_by_class,
        patents.patent_profile,
        patents.citation_impact,
        patents.patent_generality,
        patents.patent_originality,
        disruption.patent_disruption,
        patents.cocited_patents_top5,
        patents.similar_patents_by_references,
        prior_art.prior_art_search,
        owners.assignee_portfolio,
        owners.assignee_next_classes,
        thickets.patent_thickets,
        mobility.inventor_moves,
        hotspots.invention_hotspots,
        estimates.class_inventors_approx,
        estimates.citation_percentiles_approx,
        estimates.most_cited_approx,
        citations.citation_node_ids,
        citations.class_citation_flows,
        citations.assignee_citation_flows,
        citations.citation_pagerank,
        citations.prior_art_generations,
        citations.citation_main_path,
        citations.citation_communities,
        class_networks.class_cooccurrence,
        class_networks.class_proximity,
        class_networks.class_backbone,
        inventors.coinventor_network,
        inventors.coinventor_components,
        text.classify_patent_text,
        impact.predict_highly_cited,
        mentions.match_inventor_mentions,
        portfolios.recommend_assignee_classes,
        portfolios.cluster_assignees,
    )
}

EXPORTS = {
    "patent_texts": export_patent_texts,
    "newest_first": export_newest_first,
    "graph": export_graph,
}

# Each live table with the source table whose arrivals feed it.
LIVE_TABLES = {
    "citation_counts": ("uspatentcitation", tables.live_citation_counts),
    "newest_patents": ("patent", tables.live_newest_patents),
    "most_cited_patents": ("uspatentcitation", tables.live_most_cited_patents),
    "owner_counts": ("patent_assignee", tables.live_owner_counts),
    "inventor_locations": ("patent_inventor", tables.live_inventor_locations),
}


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    spark = get_session()
    if "tables_dir" in arguments and arguments.run is not _land:
        require_complete_landing(spark, arguments.tables_dir)
    try:
        arguments.run(spark, arguments)
    finally:
        remove_run_folder(spark)


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Turn a release's files into the 32 outputs."""
    _show_summary(
        rebuild_release(
            spark, args.input_dir, args.output_dir, **_get_read_options(args)
        )
    )


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store a release's files as Parquet tables, or finish doing so."""
    _show_summary(
        land_release(spark, args.input_dir, args.tables_dir, **_get_read_options(args))
    )


def _get_read_options(args: argparse.Namespace) -> dict:
    return {
        "missing_words": args.missing_words,
        "further_columns": args.further_columns,
    }


def _inspect(spark: SparkSession, args: argparse.Namespace) -> None:
    """List every malformed record of plain tab-separated files as Parquet, and count them."""
    findings = write_table(find_malformed_records(spark, args.path), args.findings_dir)
    _show_summary(findings.groupBy("fault").count())


def _typecheck(spark: SparkSession, args: argparse.Namespace) -> None:
    """List every mistyped value in the plain files of a source table as Parquet, and count them."""
    found = find_cast_errors(spark, args.path, SOURCE_TABLES[args.name].schema)
    _show_summary(write_table(found, args.findings_dir).groupBy("column").count())


def _build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the outputs from landed tables, or finish doing so."""
    built = build_outputs(
        spark, args.tables_dir, args.output_dir, args.only, not args.fresh
    )
    _show_summary(built.drop("header"))


def _check(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate the keys, links and dates of landed tables."""
    folder = args.findings_dir
    _show_summary(checks.check_keys(spark, args.tables_dir, f"{folder}/repeated_keys"))
    _show_summary(checks.check_links(spark, args.tables_dir, f"{folder}/orphan_links"))
    _show_summary(
        checks.check_dates(
            spark, args.tables_dir, f"{folder}/invalid_dates", args.release_date
        )
    )


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one analysis on landed tables and write it as Parquet."""
    write_table(REPORTS[args.name](spark, args.tables_dir), args.path)


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export all patents as tab-separated text or the release as a graph, and count the rows."""
    _show_summary(
        EXPORTS[args.name](spark, args.tables_dir, args.path).groupBy().count()
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a landed release into the stored master table."""
    master = Database(Release(spark, args.tables_dir)).master()
    _show_summary(upsert_master(master, args.store_dir).groupBy("change").count())


def _history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a landed release to the stored history of every patent."""
    current = distinct_patents(Release(spark, args.tables_dir)["patent"])
    _show_summary(
        record_release(current, args.release, args.store_dir)
        .groupBy("ended_by")
        .count()
    )


def _crosswalk(spark: SparkSession, args: argparse.Namespace) -> None:
    """Map an earlier release's patent keys to the current ones."""
    earlier = Release(spark, args.earlier_tables_dir)
    current = Release(spark, args.tables_dir)
    crosswalk = write_key_crosswalk(earlier["patent"], current["patent"], args.path)
    _show_summary(crosswalk.groupBy("change").count())


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a live table current from the Parquet files that arrive in a folder."""
    source, live_table = LIVE_TABLES[args.name]
    arrivals = read_source_stream(spark, args.inbox_dir, source, args.files_per_batch)
    live = live_table(
        ChainMap({source: arrivals}, Release(spark, args.tables_dir)), args.store_dir
    )
    if args.every:
        live.start(processingTime=args.every).awaitTermination()
    else:
        live.catch_up()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="grantmill", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, *paths: str, names: Sequence[str] = ()
    ) -> argparse.ArgumentParser:
        options = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        if names:
            options.add_argument(
                "name", choices=names, metavar="name", help=", ".join(names)
            )
        for path in paths:
            options.add_argument(path)
        return options

    for reader in (
        command(_rebuild, "input_dir", "output_dir"),
        command(_land, "input_dir", "tables_dir"),
    ):
        reader.add_argument(
            "--missing-words",
            nargs="*",
            default=NULL_VALUES,
            metavar="WORD",
            help="values to read as null, in place of NA, NULL, None and the like",
        )
        reader.add_argument(
            "--further-columns",
            action="store_true",
            help="carry any other columns of the inventor file and the lookups into the outputs",
        )
    command(_inspect, "path", "findings_dir")
    command(_typecheck, "path", "findings_dir", names=list(SOURCE_TABLES))
    build = command(_build, "tables_dir", "output_dir")
    build.add_argument(
        "--only", nargs="+", choices=OUTPUTS, default=OUTPUTS, metavar="OUTPUT"
    )
    build.add_argument(
        "--fresh", action="store_true", help="also redo outputs that are complete"
    )
    check = command(_check, "tables_dir", "findings_dir")
    check.add_argument(
        "--release-date", default=checks.RELEASE_DATE, metavar="YYYY-MM-DD"
    )
    command(_report, "tables_dir", "path", names=list(REPORTS))
    command(_export, "tables_dir", "path", names=list(EXPORTS))
    command(_merge, "tables_dir", "store_dir")
    command(_history, "tables_dir", "store_dir").add_argument("release", type=int)
    command(_crosswalk, "earlier_tables_dir", "tables_dir", "path")
    follow = command(
        _follow, "inbox_dir", "tables_dir", "store_dir", names=list(LIVE_TABLES)
    )
    follow.add_argument(
        "--every", help='keep running, with a batch every "5 minutes" or the like'
    )
    follow.add_argument("--files-per-batch", type=int)
    return parser


def _show_summary(summary: DataFrame) -> None:
    summary.show(100, truncate=False)
