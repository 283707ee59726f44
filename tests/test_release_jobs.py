from pathlib import Path

import pytest
from pyspark.sql import functions as F

from grantmill.jobs.build import build_outputs, rebuild_release
from grantmill.jobs.landing import land_release
from grantmill.plans.database import OUTPUTS, Database
from grantmill.sources.release import Release
from grantmill.sources.schemas import NULL_VALUES, POSITION_COL, SOURCE_TABLES
from tests.releases import (
    HANDCRAFTED_TABLES,
    generate_messy_tables,
    to_quoted_tsv,
    records,
    write_archive,
    write_release_files,
    write_tables,
)
from tests.support import (
    OUTPUT_SQL,
    assert_exported,
    assert_same_rows,
    file_mtimes,
    collect_rows,
    count_scanned_rows,
    sql_rows,
    run_duckdb_query,
    read_exported_files,
)


def assert_outputs_match_sql(summary, output_dir, tables_dir):
    """Assert that each output's summary row and exported files match its reference SQL."""
    for output in summary.collect():
        sql = OUTPUT_SQL[output.output_name]
        columns = run_duckdb_query(sql, tables_dir).column_names
        rows = sql_rows(sql, tables_dir)
        assert (output.header, output.row_count) == (",".join(columns), len(rows))
        assert_exported(f"{output_dir}/{output.output_name}.tsv", columns, rows)


def test_rebuild_writes_all_32_outputs(spark, tmp_path):
    raw_tables = {
        name: [
            {key: value for key, value in row.items() if key != POSITION_COL}
            for row in rows
        ]
        for name, rows in generate_messy_tables().items()
    }
    parsed_tables = {
        name: [{k: v for k, v in row.items() if v not in NULL_VALUES} for row in rows]
        for name, rows in raw_tables.items()
    }
    output_dir = str(tmp_path / "out")
    build_outputs(
        spark,
        write_tables(tmp_path / "earlier", HANDCRAFTED_TABLES),
        output_dir,
        ["inventor"],
    )

    summary = rebuild_release(
        spark, write_release_files(tmp_path / "in", raw_tables), output_dir
    )

    assert summary.count() == len(list(Path(output_dir).iterdir())) == 32
    assert_outputs_match_sql(
        summary, output_dir, write_tables(tmp_path / "as_read", parsed_tables)
    )


def test_extra_columns_are_passed_through_when_enabled(spark, tmp_path):
    inventors = [{"a.k.a. `": "007", **row} for row in HANDCRAFTED_TABLES["inventor"]]
    input_dir = write_release_files(
        tmp_path / "in", {**HANDCRAFTED_TABLES, "inventor": inventors}
    )
    lookup = "".join(
        f'{row["id"]}\t{row["class"]}\t3.5" disks\n'
        for row in HANDCRAFTED_TABLES["cpc3_id"]
    )
    (tmp_path / "in/cpc3_id.tsv").write_text(f"id\tclass\ttitle\n{lookup}")
    names = ["inventor", "patent_cpc3", "patent_cpc4"]
    output_dir = str(tmp_path / "out")
    cpc_header = "pid,patent_number,class,class_id"

    def rebuild_and_get_headers(**options):
        summary = rebuild_release(spark, input_dir, output_dir, names=names, **options)
        return [output.header for output in summary.collect()]

    assert rebuild_and_get_headers() == [
        "inv_str,name_first,name_last,inv_id",
        cpc_header,
        cpc_header,
    ]
    expected = [
        "inv_str,name_first,name_last,a.k.a. `,inv_id",
        f"{cpc_header},title",
        cpc_header,
    ]
    assert rebuild_and_get_headers(further_columns=True) == expected
    for name, col_index, value in [
        ("inventor", 3, "007"),
        ("patent_cpc3", 4, '3.5" disks'),
    ]:
        files = read_exported_files(f"{output_dir}/{name}.tsv")
        assert {record[col_index] for file in files for record in file[1:]} == {value}


def test_invalid_release_leaves_existing_outputs_unchanged(
    spark, hand_made_dir, tmp_path
):
    output_dir = str(tmp_path / "out")
    build_outputs(spark, hand_made_dir, output_dir, ["assignee"])
    mtimes_before = file_mtimes(output_dir)
    input_dir = write_release_files(
        tmp_path / "in", HANDCRAFTED_TABLES | {"cpc4_id": records("id", (1,))}
    )

    with pytest.raises(Exception, match="cpc4_id.tsv: missing required column class"):
        rebuild_release(spark, input_dir, output_dir)
    assert file_mtimes(output_dir) == mtimes_before


def test_landing_fails_fast_on_missing_source_file(spark, tmp_path):
    tables = {
        name: rows for name, rows in HANDCRAFTED_TABLES.items() if name != "rawlocation"
    }
    with pytest.raises(FileNotFoundError, match="rawlocation.tsv.zip"):
        land_release(
            spark,
            write_release_files(tmp_path / "in", tables),
            str(tmp_path / "tables"),
        )
    assert not (tmp_path / "tables").exists()


def test_landing_accepts_uncompressed_tsv(spark, tmp_path):
    patents = [
        {**row, "abstract": 'two\nlines, 3.5"'} for row in HANDCRAFTED_TABLES["patent"]
    ]
    other_tables = {
        name: rows for name, rows in HANDCRAFTED_TABLES.items() if name != "patent"
    }
    input_dir = write_release_files(tmp_path / "in", other_tables)
    text = to_quoted_tsv(patents[0].keys(), [row.values() for row in patents])
    (tmp_path / "in/patent.tsv").write_text(text, encoding="utf-8")
    land_release(spark, input_dir, str(tmp_path / "tables"))
    landed_df = Release(spark, str(tmp_path / "tables"))["patent"]
    expected = [
        (index, row["number"], row["abstract"]) for index, row in enumerate(patents)
    ]
    assert_same_rows(
        collect_rows(landed_df.select(POSITION_COL, "number", "abstract")), expected
    )


def test_landing_resumes_and_overwrites_only_changed_tables(spark, tmp_path):
    input_dir = write_release_files(tmp_path / "in", HANDCRAFTED_TABLES)
    tables_dir = tmp_path / "tables"
    # This malformed archive is synthetic test data.
    write_archive(
        tmp_path / "in/location.tsv.zip",
        {"location.tsv": "id\tcity\tstate\tcountry\n1"},
    )
    with pytest.raises(Exception, match="location.tsv.zip: malformed record"):
        land_release(spark, input_dir, str(tables_dir))
    patent_mtimes = file_mtimes(tables_dir / "patent.parquet")
    with pytest.raises(RuntimeError, match="still lacks .*place"):
        build_outputs(spark, str(tables_dir), str(tmp_path / "out"))

    corrected = {
        "place": HANDCRAFTED_TABLES["place"],
        "assignee": records("id organization", ("n", "NA")),
    }
    write_release_files(tmp_path / "in", corrected)
    summary = collect_rows(land_release(spark, input_dir, str(tables_dir)))

    assert patent_mtimes and file_mtimes(tables_dir / "patent.parquet") == patent_mtimes
    expected = [
        (name, column, len(rows), sum(row.get(column) in (None, "NA") for row in rows))
        for name, rows in (HANDCRAFTED_TABLES | corrected).items()
        for column in SOURCE_TABLES[name].schema.names
    ]
    assert_same_rows(summary, expected)
    release = Release(spark, str(tables_dir))
    numbers = [row["number"] for row in HANDCRAFTED_TABLES["patent"]]
    assert_same_rows(
        collect_rows(release["patent"].select(POSITION_COL, "number")),
        enumerate(numbers),
    )
    assert collect_rows(release["cpc3_id"]) == [(1, "A01"), (2, "G06")]

    mtimes_before_rerun = file_mtimes(tables_dir)
    assert collect_rows(land_release(spark, input_dir, str(tables_dir))) == summary
    assert file_mtimes(tables_dir) == mtimes_before_rerun


def test_interrupted_build_resumes_without_rewriting_completed_outputs(
    spark, sample_dir, tmp_path, monkeypatch
):
    def failing_master(database):
        return database.master().filter(
            F.assert_true(F.col("pid") < 2000, "power cut").isNull()
        )

    completed = list(OUTPUTS)[:6]
    with monkeypatch.context() as patch, pytest.raises(Exception, match="power cut"):
        patch.setitem(OUTPUTS, "patent_utility", failing_master)
        build_outputs(spark, sample_dir, str(tmp_path), [*completed, "patent_utility"])
    mtimes_before = {name: file_mtimes(tmp_path / f"{name}.tsv") for name in completed}
    (tmp_path / "patent_utility.tsv/part-torn.tsv").write_text("pid\tpatent_no\n1\t40")

    summary = build_outputs(spark, sample_dir, str(tmp_path))

    reused = dict(collect_rows(summary.select("output_name", "reused")))
    assert reused == {name: name in completed for name in OUTPUTS}
    assert mtimes_before == {
        name: file_mtimes(tmp_path / f"{name}.tsv") for name in completed
    }
    assert_outputs_match_sql(summary, tmp_path, sample_dir)


def test_reuses_only_intact_outputs_from_same_source_tables(
    spark, hand_made_dir, messy_dir, tmp_path
):
    def build_reuses_output(tables_dir, **options):
        summary = build_outputs(
            spark, tables_dir, str(tmp_path), ["inventor"], **options
        )
        assert_outputs_match_sql(summary, tmp_path, tables_dir)
        return summary.first().reused

    assert not build_reuses_output(hand_made_dir)
    assert build_reuses_output(hand_made_dir)
    assert not build_reuses_output(hand_made_dir, resume=False)
    assert not build_reuses_output(messy_dir)
    next(tmp_path.glob("inventor.tsv/part-*")).write_text("")
    assert not build_reuses_output(messy_dir)


def test_empty_outputs_still_have_headers(spark, empty_dir, tmp_path):
    assert_outputs_match_sql(
        build_outputs(spark, empty_dir, str(tmp_path)), tmp_path, empty_dir
    )


def test_rejects_unknown_output_names(spark, hand_made_dir, tmp_path):
    with pytest.raises(ValueError, match="unknown outputs: patents"):
        build_outputs(spark, hand_made_dir, str(tmp_path), ["inventor", "patents"])


def test_staging_does_not_duplicate_titles_per_class(spark, hand_made_dir):
    staged_dfs = []
    database = Database(
        Release(spark, hand_made_dir), lambda df, _: staged_dfs.append(df) or df
    )
    for name in ("cpc3_patent_info", "cpc4_patent_info"):
        database.output(name)
    title_count = sum(df.count() for df in staged_dfs if "title" in df.columns)
    assert 0 < title_count <= 2 * database.master().count()


def test_class_counts_scan_only_their_own_cpc_level(
    spark, messy_dir, tmp_path, monkeypatch
):
    original_output = Database.output
    scanned_counts = {}

    def output_spy(database, name):
        scanned_counts[name] = count_scanned_rows(original_output(database, name))
        return original_output(database, name)

    monkeypatch.setattr(Database, "output", output_spy)
    max_writers = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    names = [name for name in OUTPUTS if name.endswith("cnts")]
    summary = build_outputs(spark, messy_dir, str(tmp_path), names)

    assert_outputs_match_sql(summary, tmp_path, messy_dir)
    assert scanned_counts == dict(
        collect_rows(summary.select("output_name", "row_count"))
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == max_writers


@pytest.mark.parametrize("cited", [True, False])
def test_resumed_build_does_not_recompute_citation_counts(
    spark, tmp_path, monkeypatch, cited
):
    # These corrupted patent numbers are synthetic test data.
    numbers = [
        None,
        "",
        " ",
        "NA",
        "7",
        "7.0",
        "007",
        "a\tb",
        "a\nb",
        "a\rb",
        "a\r\nb",
        "a\r",
    ]
    numbers += ['"', '""', 'a"b', "a\\", "#1", "\ufeff1", "\0", "é", "patent_no"]
    patents = [(number, "utility") for number in numbers]
    citations = [
        ("1", number) for index, number in enumerate(numbers) for _ in range(index + 1)
    ]
    tables = {
        "patent": records("number type", *patents),
        "application": records("patent_id", *[(number,) for number in numbers * 2]),
        "uspatentcitation": (
            records("patent_id citation_id", *citations) if cited else []
        ),
    }
    tables_dir = write_tables(tmp_path / "tables", tables)
    output_dir = str(tmp_path / "out")
    build_outputs(spark, tables_dir, output_dir, ["patn_citation"])

    monkeypatch.delattr("grantmill.plans.patents.citation_counts")
    summary = build_outputs(
        spark, tables_dir, output_dir, ["patn_citation", "patent_utility"]
    )
    assert_outputs_match_sql(summary, output_dir, tables_dir)


def test_ignores_citation_counts_if_corrupt_or_from_another_release(
    spark, hand_made_dir, messy_dir, tmp_path
):
    def assert_master_matches_sql(tables_dir):
        summary = build_outputs(spark, tables_dir, str(tmp_path), ["patent_utility"])
        assert_outputs_match_sql(summary, tmp_path, tables_dir)

    build_outputs(spark, hand_made_dir, str(tmp_path), ["patn_citation"])
    assert_master_matches_sql(messy_dir)
    for file in tmp_path.glob("patn_citation.tsv/part-*"):
        file.write_text("patent_no\tcounts\n")
    assert_master_matches_sql(hand_made_dir)
