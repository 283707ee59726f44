import pytest

from grantmill.quality import audits, checks, sql
from tests.support import assert_same_rows, collect_rows

REFERENCE_SQL = {
    checks.check_keys: sql.KEY_SUMMARY,
    checks.check_links: sql.LINK_SUMMARY,
    checks.check_dates: sql.DATE_SUMMARY,
    audits.check_utility_rules: sql.UTILITY_DISAGREEMENTS,
    audits.patent_attrition: sql.PATENT_ATTRITION,
    audits.class_count_inflation: sql.CLASS_COUNT_INFLATION,
    audits.citation_count_inflation: sql.CITATION_COUNT_INFLATION,
    audits.assignee_aliases: sql.ASSIGNEE_ALIASES,
}


@pytest.mark.parametrize("check", REFERENCE_SQL)
def test_check_matches_sql(agrees_with_sql, check):
    agrees_with_sql(check, REFERENCE_SQL[check])


def test_check_keys_writes_duplicate_keys(spark, hand_made_dir, tmp_path):
    summary_df = checks.check_keys(spark, hand_made_dir, str(tmp_path))
    assert summary_df.count() == 9
    assert collect_rows(spark.read.parquet(str(tmp_path))) == [
        ("application.patent_id", "4000003", 2)
    ]


def test_check_links_writes_orphaned_foreign_keys(spark, hand_made_dir, tmp_path):
    summary_df = checks.check_links(spark, hand_made_dir, str(tmp_path))
    assert summary_df.count() == 12
    expected = [
        ("cpc_current.subsection_id", "Z99", 1),
        ("cpc_current.group_id", "Z99Z", 1),
    ]
    assert_same_rows(collect_rows(spark.read.parquet(str(tmp_path))), expected)


def test_check_dates_quarantines_full_rows_with_invalid_dates(
    spark, hand_made_dir, tmp_path
):
    checks.check_dates(spark, hand_made_dir, str(tmp_path), release_date="2018-12-31")
    quarantine_df = spark.read.parquet(str(tmp_path))
    assert_same_rows(
        collect_rows(
            quarantine_df.select("table_name", "status", "date", "title", "patent_id")
        ),
        [
            ("patent", "out_of_range", "2019-01-01", "No application", None),
            ("application", "impossible", "1999-01-00", None, "4000001"),
        ],
    )


def test_excluded_patterns_are_configurable(spark, hand_made_dir):
    default_df = audits.check_utility_rules(spark, hand_made_dir)
    assert collect_rows(default_df) == [(2, "RE31700", "reissue", "letters")]
    strict_df = audits.check_utility_rules(spark, hand_made_dir, ["[^0-9]"])
    assert collect_rows(strict_df) == [(3, "10000000.0", "utility", "type")]
