import shutil

import pytest

from grantmill.cli import main
from grantmill.sources.keyed_table import KeyedTable
from tests.releases import HANDCRAFTED_TABLES, write_release_files
from tests.support import (
    assert_exported,
    assert_same_rows,
    collect_rows,
    read_exported_files,
)

CITATION_COUNTS = [("4000001", 3), ("D500", 1)]


def test_land_build_check_and_report_end_to_end(spark, tmp_path, capsys):
    tables_dir = f"{tmp_path}/tables"
    main(
        [
            "land",
            write_release_files(tmp_path / "in", HANDCRAFTED_TABLES),
            tables_dir,
            "--missing-words",
        ]
    )
    main(["build", tables_dir, f"{tmp_path}/out", "--only", "patn_citation"])
    main(["check", tables_dir, f"{tmp_path}/findings"])
    main(["report", "check_utility_rules", tables_dir, f"{tmp_path}/report"])

    assert_exported(
        tmp_path / "out/patn_citation.tsv", ["patent_no", "counts"], CITATION_COUNTS
    )
    assert spark.read.parquet(f"{tmp_path}/findings/orphan_links").count() == 2
    assert spark.read.parquet(f"{tmp_path}/report").first().number == "RE31700"
    assert "patn_citation" in capsys.readouterr().out


def test_merge_crosswalk_and_history_print_summaries(
    spark, hand_made_dir, tmp_path, capsys
):
    main(["merge", hand_made_dir, f"{tmp_path}/master"])
    main(["crosswalk", hand_made_dir, hand_made_dir, f"{tmp_path}/crosswalk"])
    main(["history", hand_made_dir, f"{tmp_path}/history", "1"])
    stdout = capsys.readouterr().out.replace(" ", "")
    assert "|unchanged|4|" in stdout and "|same|4|" in stdout and "|NULL|4|" in stdout


def test_export_writes_catalogue_newest_first(spark, hand_made_dir, tmp_path, capsys):
    main(["export", "newest_first", hand_made_dir, str(tmp_path)])
    assert read_exported_files(tmp_path)[0][1] == ("4", "4000002", "2019-01-01")
    assert "|6|" in capsys.readouterr().out.replace(" ", "")


def test_inspect_reports_malformed_records(spark, tmp_path, capsys):
    # This malformed file is synthetic test data.
    (tmp_path / "cpc3_id.tsv").write_text("id\tclass\n1\n2\tA01\n3\n")
    main(["inspect", f"{tmp_path}/cpc3_id.tsv", f"{tmp_path}/findings"])
    findings_df = spark.read.parquet(f"{tmp_path}/findings")
    assert sorted(row.line for row in findings_df.collect()) == [2, 4]
    assert "1 fields instead of 2" in capsys.readouterr().out


def test_typecheck_reports_type_mismatches(spark, tmp_path, capsys):
    # This malformed file is synthetic test data.
    (tmp_path / "rawinventor.tsv").write_text(
        "sequence\tpatent_id\n0\t1\nfirst\t2\nNA\t3\n"
    )
    main(
        [
            "typecheck",
            "rawinventor",
            f"{tmp_path}/rawinventor.tsv",
            f"{tmp_path}/findings",
        ]
    )
    findings_df = spark.read.parquet(f"{tmp_path}/findings")
    assert collect_rows(findings_df.drop("file")) == [(2, "sequence", "first")]
    assert "|sequence|1|" in capsys.readouterr().out.replace(" ", "")


def test_follow_processes_incoming_files(spark, hand_made_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    shutil.copy(f"{hand_made_dir}/uspatentcitation.parquet", tmp_path / "inbox")
    main(
        [
            "follow",
            "citation_counts",
            f"{tmp_path}/inbox",
            hand_made_dir,
            f"{tmp_path}/live",
        ]
    )
    assert_same_rows(
        collect_rows(KeyedTable.open(spark, f"{tmp_path}/live").read()), CITATION_COUNTS
    )


def test_rejects_unknown_report_before_spark_starts(capsys):
    with pytest.raises(SystemExit):
        main(["report", "no_such_report", "tables", "out"])
    assert "invalid choice" in capsys.readouterr().err
