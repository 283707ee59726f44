"""Tests for reading plain files across many input splits. All data and corruption are synthetic."""

import bz2
import csv
import gzip
import io
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from grantmill.sources import text_records
from grantmill.sources.schemas import columns
from grantmill.sources.text_records import find_records
from grantmill.sources.tsv import find_malformed_records, find_cast_errors, read_tsv
from tests.support import assert_same_rows, initial_plan, collect_rows

SCHEMA = columns("x y")
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def random_file(seed, tokens, records=150):
    """Generate TSV text with mixed quoting, stray quotes, blank lines, LF/CRLF and repeated headers."""
    rng = random.Random(seed)

    def random_field():
        value = "".join(rng.choices(tokens, k=rng.randint(0, 6)))
        if re.search(r'\A"|[\t\r\n]', value) or rng.random() < 0.3:
            return '"' + value.replace('"', '""') + '"'
        return value

    lines = [
        f"{random_field()}\t{random_field()}" if rng.random() < 0.97 else "x\ty"
        for _ in range(records)
    ]
    line_endings = rng.choices(["\n", "\n", "\r\n", "\n\n", "\r\n\r\n"], k=records)
    header = rng.choice(["x\ty", '\n"x"\ty'])
    trailing_newline = rng.choice(["", "\n"])
    return header + "".join(map(str.__add__, line_endings, lines)) + trailing_newline


def parse_sequentially(text):
    records = filter(
        None, csv.reader(io.StringIO(text, newline=""), delimiter="\t", strict=True)
    )
    return [tuple(value or None for value in record) for record in records][1:]


@pytest.mark.parametrize("position", [None, "at"])
def test_split_read_matches_sequential_read(
    spark, tmp_path, configure, as_on_a_cluster, position
):
    configure({MAX_PARTITION_BYTES_KEY: "700"})
    edge_case_chars = [
        "a",
        '"',
        '"',
        "\t",
        "\n",
        "\n",
        "\r",
        "\\",
        "é",
        "\uffff",
        "\0",
        " ",
    ]
    texts = [
        random_file(seed, edge_case_chars if seed % 2 else 'ab"\t') for seed in range(6)
    ]
    # These file names sort differently when URL-encoded.
    for name, text in zip(["a b", "a!", "a+b", "aZ", "a[1]", "aé"], texts, strict=True):
        (tmp_path / f"{name}.tsv").write_bytes(text.encode())
    expected = [record for text in texts for record in parse_sequentially(text)]
    if position:
        expected = [(index, *record) for index, record in enumerate(expected)]
    assert_same_rows(
        collect_rows(read_tsv(spark, str(tmp_path), SCHEMA, (), position)), expected
    )


def test_reads_large_file_in_splits_without_shuffle_or_python_udfs(
    spark, tmp_path, configure
):
    configure({MAX_PARTITION_BYTES_KEY: "64k"})
    rows = [
        (str(n), "two\nlines" if n % 500 == 0 else '3.5" disks') for n in range(60_000)
    ]
    lines = [f'{x}\t"{y}"' if "\n" in y else f"{x}\t{y}" for x, y in rows]
    (tmp_path / "large.tsv").write_text("\n".join(["x\ty", *lines]))
    df = read_tsv(spark, str(tmp_path), SCHEMA)
    assert not re.search("Exchange|Python|Arrow", initial_plan(df))
    indexed_df = read_tsv(spark, str(tmp_path), SCHEMA, position="at")

    # Split boundaries can change before the records are read, e.g. when executors are lost.
    configure({MAX_PARTITION_BYTES_KEY: "50k"})
    assert_same_rows(collect_rows(df), rows)
    assert sorted(collect_rows(indexed_df)) == [
        (index, *row) for index, row in enumerate(rows)
    ]
    partition_counts = collect_rows(df.groupBy(F.spark_partition_id()).count())
    assert max(count for _, count in partition_counts) < len(rows) / 15


def test_single_line_records_skip_boundary_tracing_and_revalidation(
    spark, tmp_path, configure, monkeypatch
):
    configure({MAX_PARTITION_BYTES_KEY: "700"})
    monkeypatch.delattr(text_records, "_traced")
    lines = [
        '"a\tb"\t"é""😀"',
        '3.5" disks\t',
        "",
        'x\t"y "\r',
        '""\t"\t"',
        "\r",
        "xx\ty",
    ] * 60
    texts = ["\n".join([header, *lines]) for header in ("x\ty", '\n"x"\t"y"\r')]
    for index, text in enumerate(texts):
        (tmp_path / f"{index}.tsv").write_bytes(
            text.encode("utf-8" if index else "utf-8-sig")
        )
    df = read_tsv(spark, str(tmp_path), SCHEMA, ())
    assert not re.search("RLIKE|Union|Exchange", initial_plan(df))
    assert_same_rows(
        collect_rows(df), [row for text in texts for row in parse_sequentially(text)]
    )


def test_keeps_data_row_identical_to_header(spark, tmp_path):
    (tmp_path / "1.tsv").write_text('x\ty\n1\t2\n"x"\ty\nx"\ty\n')
    (tmp_path / "2.tsv").write_text("x\ty\n")
    expected = [("1", "2"), ("x", "y"), ('x"', "y")]
    assert_same_rows(collect_rows(read_tsv(spark, str(tmp_path), SCHEMA)), expected)


def test_parses_field_with_embedded_tsv_across_splits(spark, tmp_path, configure):
    configure({MAX_PARTITION_BYTES_KEY: "2k"})
    table = "\n".join(f"{n}\tcell" for n in range(1500))
    (tmp_path / "nested.tsv").write_text(
        f'x\ty\nbefore\t1\ntable\t"{table}"\nafter\t2\n'
    )
    (tmp_path / "one.tsv").write_text('x\ty\nc\t5\nd\t"\ne\t6\n"\nf\t7\n')
    (tmp_path / "other.tsv").write_text('x\ty\nplain\t3\n"a\nb"\t4\n')
    expected = [
        ("before", "1"),
        ("table", table),
        ("after", "2"),
        ("plain", "3"),
        ("a\nb", "4"),
    ]
    expected += [("c", "5"), ("d", "\ne\t6\n"), ("f", "7")]
    assert_same_rows(collect_rows(read_tsv(spark, str(tmp_path), SCHEMA)), expected)


@pytest.mark.parametrize("position", [None, "at"])
def test_boundary_tracing_is_limited_to_lines_near_embedded_tsv(
    spark, tmp_path, configure, monkeypatch, position
):
    configure({MAX_PARTITION_BYTES_KEY: "100k"})
    line_counts = []
    original_traced = text_records._traced
    monkeypatch.setattr(
        text_records,
        "_traced",
        lambda *args: line_counts.append(args[0].count()) or original_traced(*args),
    )
    # The second value's last line closes the field, but looks like a record with a stray quote.
    multiline = {
        9_000: "a\n1\tb\nc",
        20_000: "a\n1\tb",
        30_000: "a" + "\n1\tb" * 600,
        39_999: "a\nb",
    }
    rows = [(str(n), multiline.get(n, "plain")) for n in range(40_000)]
    (tmp_path / "large.tsv").write_text(
        "x\ty\n" + "".join(f'{x}\t"{y}"\n' for x, y in rows)
    )
    df = read_tsv(spark, str(tmp_path), SCHEMA, position=position)
    assert len(line_counts) == 2 and sum(line_counts) < len(rows) / 10
    if position:
        rows = [(index, *row) for index, row in enumerate(rows)]
    else:
        assert "Exchange hashpartitioning" not in initial_plan(df)
    assert_same_rows(collect_rows(df), rows)


def test_parses_embedded_tsv_regardless_of_chunk_and_split_boundaries(
    spark, tmp_path, configure, monkeypatch
):
    configure({MAX_PARTITION_BYTES_KEY: "3k"})
    monkeypatch.setattr(text_records, "_STRETCH_LINES", 5)
    text = random_file(
        7, ["a", "a", '"', "\n", "\t", "\na\tb", "\na\tb\n"], records=3000
    )
    (tmp_path / "nested.tsv").write_bytes(text.encode())
    expected = [
        (index, *record) for index, record in enumerate(parse_sequentially(text))
    ]
    assert_same_rows(
        collect_rows(read_tsv(spark, str(tmp_path), SCHEMA, (), "at")), expected
    )


def test_supports_hadoop_file_systems_and_codecs(spark, tmp_path):
    (tmp_path / "1.tsv.deflate").write_bytes(zlib.compress(b'y\tx\n"a\nb"\t1\n'))
    (tmp_path / "2.tsv").write_text(f"{'wide' * 9000}\tx\ty\n\t2\tc\n")
    mount_key = "fs.viewfs.mounttable.mounted.link./release"
    spark._jsc.hadoopConfiguration().set(mount_key, tmp_path.as_uri())
    df = read_tsv(spark, "viewfs://mounted/release", SCHEMA)
    assert_same_rows(collect_rows(df), [("1", "a\nb"), ("2", "c")])


def test_corrupt_compressed_file_error_includes_file_name(spark, tmp_path):
    (tmp_path / "broken.tsv.gz").write_text("x\ty\nnot\tcompressed\n")
    with pytest.raises(OSError, match="broken.tsv.gz"):
        read_tsv(spark, str(tmp_path), SCHEMA)


def test_reports_all_malformed_records_with_line_numbers(spark, tmp_path, configure):
    configure({MAX_PARTITION_BYTES_KEY: "1k"})
    lines = [b"x\ty", *[b"sound\trecord"] * 999]
    bad_lines = {
        10: (b"alone", "1 fields instead of 2"),
        200: (b'a\t"b"\tc', "3 fields instead of 2"),
        300: (b'a\t"b"c', "stray quote or line break"),
        400: (b"a\rb\tc", "stray quote or line break"),
        500: (b"a\t\xff", "not UTF-8"),
        600: (b'a\t"two', "3 fields instead of 2"),
        900: (b'a\t"torn', "a quote is never closed"),
    }
    for line_number, (text, _) in bad_lines.items():
        lines[line_number - 1] = text
    lines[600] = b'lines"\tc'
    (tmp_path / "a b.tsv").write_bytes(b"\n".join(lines))
    (tmp_path / "empty.tsv").touch()
    errors = collect_rows(find_malformed_records(spark, str(tmp_path)))
    assert {file.rpartition("/")[2] for file, _, _ in errors} == {"a b.tsv"}
    assert sorted(row[1:] for row in errors) == [
        (n, reason) for n, (_, reason) in bad_lines.items()
    ]
    with pytest.raises(
        ValueError, match="a b.tsv: malformed record in line 10: 1 fields"
    ):
        read_tsv(spark, str(tmp_path / "a b.tsv"), SCHEMA)


def test_oversized_record_is_reported_as_malformed(spark, tmp_path):
    (tmp_path / "long.tsv").write_text('x\ty\n1\t"' + "line\n" * 100 + '"\n2\t"a\nb"\n')
    valid_df, malformed_df = find_records(
        spark, [f"{tmp_path}/long.tsv"], "xy", max_record_bytes=400
    )
    assert collect_rows(valid_df.select("text")) == [('2\t"a\nb"',)]
    assert collect_rows(malformed_df.drop("file")) == [(2, "longer than 400 bytes")]


def test_rejects_cr_only_line_endings(spark, tmp_path):
    (tmp_path / "old.tsv").write_bytes(b"x\ty\r1\t2\r")
    with pytest.raises(ValueError, match="old.tsv: malformed record in line 1"):
        read_tsv(spark, str(tmp_path), SCHEMA)


def test_rejects_numeric_value_with_letter_suffix(spark, tmp_path):
    (tmp_path / "typed.tsv").write_text("x\ty\na\t12D\n")
    with pytest.raises(
        Exception, match="typed.tsv: malformed record: 12D in column y is no"
    ):
        read_tsv(spark, str(tmp_path), columns("x y", doubles="y")).collect()


def test_reports_all_cast_errors_with_record_numbers(spark, tmp_path, configure):
    configure({MAX_PARTITION_BYTES_KEY: "1k"})
    records = ["text\t1.5\t7"] * 600
    records[:4] = [
        '"two\nlines"\t12D\tseven',
        "torn",
        '\n\t"NA"\t',
        'text\t"1e3"\t"-7"',
    ]
    records[499] = 'text\t"1,5"\t7'
    (tmp_path / "a b.tsv").write_text("\n".join(["x\ty\tz", *records]))
    (tmp_path / "narrow.tsv").write_text("z\n1\n1.5\n")
    (tmp_path / "untyped.tsv").write_text("x\ntext\n")
    (tmp_path / "empty.tsv").touch()
    schema = columns("x y z", doubles="y", longs="z")
    errors = collect_rows(find_cast_errors(spark, str(tmp_path), schema))
    assert sorted((file.rpartition("/")[2], *rest) for file, *rest in errors) == [
        ("a b.tsv", 1, "y", "12D"),
        ("a b.tsv", 1, "z", "seven"),
        ("a b.tsv", 500, "y", "1,5"),
        ("narrow.tsv", 2, "z", "1.5"),
    ]


def test_positions_are_contiguous_across_compressed_files_with_different_headers(
    spark, tmp_path
):
    (tmp_path / "1.tsv.gz").write_bytes(gzip.compress(b'file\ttext\n"a\nb"\t1\n'))
    (tmp_path / "2.tsv.bz2").write_bytes(bz2.compress(b"text\tfile\n2\tc\n3\td\n"))
    (tmp_path / "3.tsv").write_text("file\ttext\ne\t4\n")
    df = read_tsv(
        spark, str(tmp_path), columns("file text", longs="text"), position="record"
    )
    assert sorted(collect_rows(df)) == [
        (0, "a\nb", 1),
        (1, "c", 2),
        (2, "d", 3),
        (3, "e", 4),
    ]
