import pytest

from grantmill.plans import exports, sql, steps
from grantmill.plans.database import OUTPUTS, Database
from grantmill.sources.release import Release
from grantmill.sources.staging import stage
from tests.releases import generate_messy_tables, write_tables
from tests.support import (
    assert_exported,
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    sql_rows,
)

EXPECTED_OUTPUTS = {
    # Dropped rows leave gaps in the keys, and whitespace-only names are valid.
    "assignee": [("b", "Acme", 1), ("c", " ", 2)],
    # Duplicates and citations by reissues count; the letter filter does not apply to cited numbers.
    "patn_citation": [("4000001", 3), ("D500", 1)],
    # One row per application; null titles become '0' and invalid dates are preserved.
    "patent_utility": [
        (1, "4000001", "2001-01-02", "Pump", "1999-01-00", 3),
        (3, "10000000", "2018-06-19", "0", "2015-03-10", 0),
        (5, "4000003", "2005-05-03", "Filed twice", "2003-01-01", 0),
        (5, "4000003", "2005-05-03", "Filed twice", "2003-02-02", 0),
    ],
    # Patent-assignee links do not require a matching application.
    "patent_assignee": [
        (1, "4000001", 1, "b"),
        (4, "4000002", 1, "b"),
        (5, "4000003", 2, "c"),
    ],
    # A missing location does not fall back to an older patent's location.
    "inventor_lastknown_location": [
        (0, "x", "Ann", "Ng", None, None, None),
        (1, "y", "Bo", "Li", "Austin", "TX", "US"),
    ],
    # Classes missing from the lookup table are dropped.
    "patent_cpc3": [
        (1, "4000001", "A01", 1),
        (3, "10000000", "A01", 1),
        (5, "4000003", "G06", 2),
    ],
    # Join fan-out: two applications count 2x for assignees and inventors, and 4x for countries.
    "cpc3_assignee_cnts": [(1, "A01", 1, "Acme", 1), (2, "G06", 2, " ", 2)],
    "cpc4_inventor_cnts": [
        (10, "A01B", 0, "Ann", "Ng", 2),
        (11, "A01C", 0, "Ann", "Ng", 1),
        (20, "G06F", 1, "Bo", "Li", 2),
    ],
    "cpc3_country_cnts": [(1, "A01", "US", 1), (1, "A01", "", 1), (2, "G06", "US", 4)],
}

STEPS = [
    step
    for step in vars(steps).values()
    if getattr(step, "__module__", None) == steps.__name__
]


@pytest.mark.parametrize("name", EXPECTED_OUTPUTS)
def test_output_matches_expected_rows(spark, hand_made_dir, name):
    output_df = Database(Release(spark, hand_made_dir)).output(name)
    assert_same_rows(collect_rows(output_df), EXPECTED_OUTPUTS[name])


@pytest.mark.parametrize("name", OUTPUTS)
def test_returned_and_exported_output_matches_sql(
    spark, on_every_release, tmp_path, name
):
    build = getattr(exports, f"build_{name}")
    reference_sql = getattr(sql, name.upper())

    def check(tables_dir):
        output_dir = tmp_path / tables_dir.rpartition("/")[2]
        export_dir = output_dir / f"{name}.tsv"
        export_dir.mkdir(parents=True)
        (export_dir / "part-earlier.tsv").write_text("an\tearlier\toutput\n")
        output_df = build(spark, tables_dir, str(output_dir))
        assert_matches_sql(output_df, reference_sql, tables_dir)
        assert_exported(
            export_dir, output_df.columns, sql_rows(reference_sql, tables_dir)
        )

    on_every_release(check)


@pytest.mark.parametrize("step", STEPS)
def test_step_matches_sql(agrees_with_sql, step):
    agrees_with_sql(step, getattr(sql, step.__name__.upper()))


def test_shared_steps_are_materialized_once_on_demand(spark, hand_made_dir):
    materialized_labels = []

    def materialize(df, label):
        materialized_labels.append(label)
        return df

    database = Database(Release(spark, hand_made_dir), materialize)
    for name in ("assignee", "patn_citation", "patent_utility", "patent_cpc") * 2:
        database.output(name)
    assert materialized_labels == [
        "citation_counts",
        "master",
        "class_triples",
        "filed_records",
    ]


def test_full_build_aggregates_each_link_table_once_for_both_cpc_levels(
    spark, hand_made_dir
):
    is_count_stage = []

    def materialize(df, label):
        is_count_stage.append("cnts" in df.columns)
        return df

    database = Database(Release(spark, hand_made_dir), materialize)
    outputs = {name: database.output(name) for name in OUTPUTS if name.endswith("cnts")}
    assert (len(outputs), sum(is_count_stage)) == (6, 3)
    for name in outputs.keys() & EXPECTED_OUTPUTS.keys():
        assert_same_rows(collect_rows(outputs[name]), EXPECTED_OUTPUTS[name])


@pytest.mark.parametrize("copies", [1, 2])
def test_full_build_reuses_staged_application_data(spark, tmp_path, copies):
    tables = {name: rows * copies for name, rows in generate_messy_tables().items()}
    release = Release(spark, write_tables(tmp_path, tables))
    database = Database(release, stage)
    for name in ("patent_cpc3", "patent_cpc4", "inventor_lastknown_location"):
        output_df, standalone_df = database.output(name), Database(release).output(name)
        assert output_df.dtypes == standalone_df.dtypes
        assert_same_rows(collect_rows(output_df), collect_rows(standalone_df))
        assert not [
            file for file in output_df.inputFiles() if "application.parquet" in file
        ]
