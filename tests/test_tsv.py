import pytest
from pyspark.sql import functions as F

from grantmill.jobs import sql
from grantmill.jobs.catalogue import export_newest_first, export_patent_texts
from grantmill.operators.rows import create_local_df
from grantmill.sources.schemas import columns
from grantmill.sources.tsv import read_tsv, write_ordered_tsv, write_tsv
from tests import releases
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    collect_rows,
    read_exported_files,
)


def test_quotes_only_fields_with_tabs_line_breaks_or_quotes(spark, tmp_path):
    rows = [("#1", " a\\ "), (None, ""), ("a\tb", "a\nb"), ('3/4"', "a\rb")]
    write_tsv(
        create_local_df(spark, rows, "x string, y string").coalesce(1), str(tmp_path)
    )
    (file,) = tmp_path.glob("part-*.tsv")
    assert (
        file.read_bytes() == b'x\ty\n#1\t a\\ \n\t\n"a\tb"\t"a\nb"\n"3/4"""\t"a\rb"\n'
    )


def test_round_trip_preserves_text(spark, tmp_path):
    texts = [
        "a\r\nb",
        "\r",
        "\n",
        '"',
        '""',
        '"\t"\n"',
        "\\",
        '\\"',
        " ",
        "\ufeffa",
        "\0",
        "NULL",
    ]
    rows = [
        (text, text)
        for text in [*texts, "12.0", "世界 \U0001f600", "long " * 50_000, None]
    ]
    df = create_local_df(spark, rows, "x string, y string")
    write_tsv(df, str(tmp_path))
    assert_same_rows(collect_rows(read_tsv(spark, str(tmp_path), df.schema, ())), rows)


def test_export_overwrites_previous_export(spark, tmp_path):
    write_tsv(spark.range(9, numPartitions=3), str(tmp_path))
    write_tsv(spark.range(100, 101, numPartitions=1), str(tmp_path))
    assert read_exported_files(tmp_path) == [[("id",), ("100",)]]


def test_export_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError, match="other than an earlier output"):
            write_tsv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_resolves_columns_by_header_per_file(spark, tmp_path):
    (tmp_path / "a [1].tsv").write_text("id\tsequence\n012\t0\nNA\t1.0\n")
    (tmp_path / "b.tsv").write_text('sequence\textra\t"id"\r\nnan\tx\t12.0\r\n')
    df = read_tsv(spark, str(tmp_path), columns("id sequence", doubles="sequence"))
    assert_same_rows(collect_rows(df), [("012", 0.0), (None, 1.0), ("12.0", None)])


def test_optional_columns_may_be_absent(spark, tmp_path):
    path = tmp_path / "plain.tsv"
    path.write_text(
        '\ufeff"count"\textra\tid\n0\tx\t007\n2.0\ty\t8\n', encoding="utf-8"
    )
    df = read_tsv(
        spark, str(path), columns("id count kind", "count"), optional=["kind"]
    )
    assert collect_rows(df) == [("007", 0.0, None), ("8", 2.0, None)]


def test_missing_column_error_includes_column_name(spark, tmp_path):
    (tmp_path / "good.tsv").write_text("id\tcity\n1\tOslo\n")
    (tmp_path / "poor.tsv").write_text("id\ttown\n2\tRome\n")
    with pytest.raises(ValueError, match="poor.tsv: missing required column city"):
        read_tsv(spark, str(tmp_path), columns("id city"))


# These malformed records are synthetic test data.
@pytest.mark.parametrize("record", ["1", "1\t2\t3", "1\tmany"])
def test_malformed_record_error_includes_file_name(spark, tmp_path, record):
    (tmp_path / "faulty.tsv").write_text(f"id\tcount\n{record}\n")
    with pytest.raises(Exception, match="faulty.tsv"):
        read_tsv(spark, str(tmp_path), columns("id count", longs="count")).collect()


@pytest.mark.parametrize("last", ["plain", '3.5" disks', '"quoted"'])
def test_unclosed_quote_raises_instead_of_dropping_records(spark, tmp_path, last):
    records = "".join(f"{n}\tname\n" for n in range(1, 999))
    (tmp_path / "torn.tsv").write_text(f'id\tname\n0\t"open\n{records}999\t{last}\n')
    with pytest.raises(Exception, match="torn.tsv: malformed record"):
        read_tsv(spark, str(tmp_path), columns("id name")).collect()


def test_parses_file_with_stray_quotes_in_parallel(spark, tmp_path, configure):
    configure({"spark.sql.files.maxPartitionBytes": "500"})
    raw_to_parsed = {
        '3.5" disks': '3.5" disks',
        '"a\n""b""\t"': 'a\n"b"\t',
        'x""y"': 'x""y"',
    }
    fields = list(raw_to_parsed) * 300
    lines = "".join(f"{field}\t{n}\n" for n, field in enumerate(fields))
    (tmp_path / "one.tsv").write_text(f'\ufeff"name"\tid\n{lines}', encoding="utf-8")
    df = read_tsv(spark, str(tmp_path), columns("id name"), position="at")
    rows = collect_rows(df.select("*", F.spark_partition_id()))
    assert len({row[-1] for row in rows}) > 1
    expected = [(n, str(n), raw_to_parsed[field]) for n, field in enumerate(fields)]
    assert_same_rows([row[:-1] for row in rows], expected)


def test_ordered_export_rejects_too_many_files(spark, tmp_path):
    with pytest.raises(ValueError, match="at most 100000 files"):
        write_ordered_tsv(spark.range(1), str(tmp_path), ["id"], files=100_001)


def test_newest_first_export_distinguishes_empty_string_from_null(spark, tmp_path):
    patents = releases.records("number date", (None, ""), ("", None), ("NA", "2001"))
    exported_df = export_newest_first(
        spark, releases.write_tables(tmp_path, {"patent": patents})
    )
    assert sorted(collect_rows(exported_df)) == [
        (0, 2, "NA", "2001"),
        (1, 0, None, ""),
        (2, 1, "", None),
    ]


def test_empty_directory_returns_empty_dataframe(spark, tmp_path):
    df = read_tsv(spark, str(tmp_path), columns("id"), position="place")
    assert (df.columns, df.count()) == (["place", "id"], 0)


def test_ordered_export_is_globally_sorted_across_files(spark, tmp_path):
    write_ordered_tsv(spark.range(500), str(tmp_path), [F.desc("id")], files=12)
    files = read_exported_files(tmp_path)
    assert len(files) == 12
    assert [int(record[0]) for file in files for record in file[1:]] == list(
        range(499, -1, -1)
    )


def test_patent_texts_export(agrees_with_sql):
    agrees_with_sql(export_patent_texts, sql.PATENT_TEXTS)


def test_newest_first_export(agrees_with_sql):
    agrees_with_sql(export_newest_first, sql.NEWEST_FIRST)


def test_newest_first_export_is_independent_of_file_count(spark, sample_dir, tmp_path):
    for num_files in (23, 3):
        exported_df = export_newest_first(spark, sample_dir, str(tmp_path), num_files)
        assert len(read_exported_files(tmp_path)) == num_files
        assert_matches_sql(exported_df, sql.NEWEST_FIRST, sample_dir)
