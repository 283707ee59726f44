import re
from collections import Counter
from functools import partial

import pytest
from pyspark.sql import functions as F

from grantmill.analytics import (
    disruption,
    estimates,
    mobility,
    owners,
    patents,
    sql,
    technology,
)
from grantmill.plans.sql import PATN_CITATION
from tests.releases import records, write_tables
from tests.support import (
    assert_matches_sql,
    initial_plan,
    collect_rows,
    shuffle_metrics,
    sql_rows,
)

REFERENCE_SQL = {
    technology.class_overview: sql.CLASS_OVERVIEW,
    technology.class_yearly_trend: sql.CLASS_YEARLY_TREND,
    technology.class_yearly_top_assignees: sql.CLASS_YEARLY_TOP_ASSIGNEES,
    technology.country_specialization: sql.COUNTRY_SPECIALIZATION,
    technology.grant_lag_by_class: sql.GRANT_LAG_BY_CLASS,
    patents.patent_profile: sql.PATENT_PROFILE,
    patents.citation_impact: sql.CITATION_IMPACT,
    patents.patent_generality: sql.PATENT_GENERALITY,
    patents.patent_originality: sql.PATENT_ORIGINALITY,
    disruption.patent_disruption: sql.PATENT_DISRUPTION,
    patents.cocited_patents_top5: sql.COCITED_PATENTS,
    patents.similar_patents_by_references: sql.SIMILAR_PATENTS,
    owners.assignee_portfolio: sql.ASSIGNEE_PORTFOLIO,
    owners.assignee_next_classes: sql.ASSIGNEE_NEXT_CLASSES,
    mobility.inventor_moves: sql.INVENTOR_MOVES,
}


def assert_frequency_estimates(estimated, exact, share, error):
    total = sum(exact.values())
    assert {
        value for value, count in exact.items() if count >= share * total
    } <= estimated.keys()
    for value, estimate in estimated.items():
        assert exact[value] >= (share - error) * total
        assert abs(estimate - exact[value]) <= error * total


@pytest.mark.parametrize("report", REFERENCE_SQL)
def test_report_matches_reference_sql(agrees_with_sql, report):
    agrees_with_sql(report, REFERENCE_SQL[report])


def test_detects_inventor_moves_across_partition_boundaries(
    spark, messy_dir, as_on_a_cluster
):
    assert_matches_sql(
        mobility.inventor_moves(spark, messy_dir), sql.INVENTOR_MOVES, messy_dir
    )


def test_approx_inventor_counts_are_within_tolerance(
    spark, on_every_release, large_dir
):
    def check_release(tables_dir):
        exact = {
            row[:2]: row[2] for row in sql_rows(sql.EXACT_CLASS_INVENTORS, tables_dir)
        }
        estimated = collect_rows(estimates.class_inventors_approx(spark, tables_dir))
        assert sorted(row[:2] for row in estimated) == sorted(exact)
        for level, code, inventor_count in estimated:
            assert inventor_count == pytest.approx(exact[level, code], rel=0.05, abs=2)

    on_every_release(check_release)
    check_release(large_dir)


def test_approx_percentiles_are_within_rank_error(spark, on_every_release, large_dir):
    def check_release(tables_dir):
        exact = dict(sql_rows(sql.CITATIONS_PER_SUBSECTION, tables_dir))
        estimated = collect_rows(
            estimates.citation_percentiles_approx(spark, tables_dir)
        )
        assert sorted(row[0] for row in estimated) == sorted(exact)
        for code, group_size, *percentiles in estimated:
            assert group_size == len(exact[code])
            for quantile, value in zip((0.5, 0.9, 0.99), percentiles, strict=True):
                assert value in exact[code]
                assert (
                    sum(count < value for count in exact[code])
                    <= (quantile + 0.005) * group_size
                )
                assert (
                    sum(count <= value for count in exact[code])
                    >= (quantile - 0.005) * group_size
                )

    on_every_release(check_release)
    check_release(large_dir)


def test_finds_most_cited_patents(spark, on_every_release, large_dir):
    def check_release(tables_dir):
        exact = dict(sql_rows(PATN_CITATION, tables_dir))
        estimated = dict(collect_rows(estimates.most_cited_approx(spark, tables_dir)))
        assert_frequency_estimates(estimated, exact, share=0.0001, error=0.00002)

    on_every_release(check_release)
    check_release(large_dir)


def test_frequent_values_stay_within_error_bounds_on_sketch_overflow(spark):
    long_tail_col = F.floor(F.pow(1_000_000, F.rand(7))).cast("string").alias("value")
    values_df = spark.range(300_000, numPartitions=70).select(long_tail_col)
    exact = Counter(value for (value,) in collect_rows(values_df))
    estimated = dict(
        collect_rows(
            estimates.frequent_values(values_df, "value", share=0.005, error=0.001)
        )
    )
    assert (
        len(exact) > 50_000
    ), "the values must far outnumber the sketch's 3,000 counters"
    assert_frequency_estimates(estimated, exact, share=0.005, error=0.001)


def test_partition_count_scales_with_citation_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(patents, "_CITATIONS_PER_TASK", 10, raising=False)
    num_partitions = spark.sparkContext.defaultParallelism + 5
    # Synthetic skew: one citing patent accounts for half of the citations, and every row is duplicated.
    citations = [(str(100 + n % 2 * n), str(n)) for n in range(5 * num_partitions)] * 2
    classes = [
        (str(n), f"A0{n % num_classes}")
        for n in range(4 * num_partitions)
        for num_classes in (2, 3)
    ]
    tables = {
        "uspatentcitation": records("patent_id citation_id", *citations),
        "cpc_current": records("patent_id subsection_id", *classes),
    }
    tables_dir = write_tables(tmp_path, tables)
    scores_df = patents.patent_originality(spark, tables_dir)
    assert re.search(
        rf"rangepartitioning\(citing.*, {num_partitions}\)", initial_plan(scores_df)
    )
    assert_matches_sql(scores_df, sql.PATENT_ORIGINALITY, tables_dir)


def test_aggregates_scores_within_assignee_partitions(
    spark, tmp_path, as_on_a_cluster, monkeypatch
):
    monkeypatch.setattr(owners, "_OWNERS_PER_TASK", 2, raising=False)
    assignee_count = 8 * max(spark.sparkContext.defaultParallelism, 8)
    # Synthetic data: each assignee has a patent in one CPC group, and one patent links all 40 groups.
    classes = [(patent, f"G{n}") for n in range(40) for patent in ("all", str(n))]
    assignments = [(str(n % 40), f"owner {n}") for n in range(assignee_count)]
    tables = {
        "cpc_current": records("patent_id group_id", *classes),
        "patent_assignee": records("patent_id assignee_id", *assignments),
    }
    tables_dir = write_tables(tmp_path, tables)
    suggestions_df = owners.assignee_next_classes(spark, tables_dir)
    score_count = 39 * assignee_count
    assert sum(shuffle_metrics(suggestions_df)) < score_count / 4
    partition_match = re.search(
        r"hashpartitioning\(assignee_id#\d+, (\d+)\)", initial_plan(suggestions_df)
    )
    assert int(partition_match[1]) > assignee_count / 4
    assert_matches_sql(suggestions_df, sql.ASSIGNEE_NEXT_CLASSES, tables_dir)


@pytest.mark.parametrize("bound", [0, 10_000])
def test_respects_link_broadcast_threshold_and_matches_sql_on_dirty_data(
    spark, messy_dir, as_on_a_cluster, monkeypatch, bound
):
    score_fn = partial(owners.neighbour_scores, max_broadcast_links=bound)
    monkeypatch.setattr(owners, "neighbour_scores", score_fn)
    suggestions_df = owners.assignee_next_classes(spark, messy_dir)
    assert ("Broadcast" in initial_plan(suggestions_df)) == (bound > 0)
    assert_matches_sql(suggestions_df, sql.ASSIGNEE_NEXT_CLASSES, messy_dir)
