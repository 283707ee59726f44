import io

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from grantmill.sources.archives import read_records
from grantmill.sources.blocks import (
    Block,
    split_into_blocks,
    load_block,
    locate,
    parse_block,
    spool_blocks,
)
from grantmill.sources.schemas import NULL_VALUES, columns
from tests.releases import to_quoted_tsv, write_archive
from tests.support import assert_same_rows, collect_rows

SCHEMA = columns("id text")
EDGE_CASE_VALUES = [
    "a\tb",
    "a\nb",
    "a\r\nb",
    '3/4" bore',
    '"',
    "ends\\",
    " padded ",
    "héllo 世界",
    "12.0",
]


def read(spark, path, **options):
    return read_records(spark, str(path), SCHEMA, "t.tsv", "position", **options)


@settings(max_examples=300, deadline=None, database=None)
@given(
    rows=st.lists(
        st.tuples(*[st.text('ab"\t\n\r\\ é\ufeff\0', max_size=6)] * 2), max_size=12
    ),
    block_bytes=st.integers(1, 80),
    line_end=st.sampled_from(["\n", "\r\n", "\n\n"]),
    ends_with_line_end=st.booleans(),
)
def test_split_and_parse_preserves_all_records(
    rows, block_bytes, line_end, ends_with_line_end
):
    text = to_quoted_tsv(["id", "text"], rows, line_end)
    stream = io.BytesIO(
        (text if ends_with_line_end else text.removesuffix(line_end)).encode()
    )
    parsed = []
    for block in split_into_blocks(stream, ["id"], block_bytes):
        assert block.first_record == len(parsed)
        table = parse_block(
            block, pa.schema({"id": pa.string(), "text": pa.string()}), ()
        )
        parsed += [(row["id"] or "", row["text"] or "") for row in table.to_pylist()]
    assert parsed == rows


def test_spooled_blocks_round_trip_after_retry(tmp_path):
    blocks = [Block(2 * i, 2, f"block {i}".encode() * i) for i in range(1, 300)]
    index = list(spool_blocks(blocks, f"file:{tmp_path}/spools"))
    next(spool_blocks(reversed(blocks), f"file:{tmp_path}/spools"))
    assert len({entry["spool"] for entry in index}) == 2
    assert [load_block(**entry) for entry in index] == blocks


def test_preserves_values_and_indexes_by_record_not_line(spark, tmp_path):
    rows = [
        (f"0{i}", text) for i, text in enumerate([*EDGE_CASE_VALUES, "long " * 400_000])
    ]
    members = {
        "other.tsv": "id\ttext\nnot\tthis\n",
        "t.tsv": to_quoted_tsv(["id", "text"], rows),
    }
    df = read(spark, write_archive(tmp_path / "a b%20.zip", members), block_bytes=16)
    assert_same_rows(collect_rows(df), [(i, *row) for i, row in enumerate(rows)])


def test_single_archive_is_parsed_across_multiple_partitions(spark, tmp_path):
    rows = [(str(i), EDGE_CASE_VALUES[i % len(EDGE_CASE_VALUES)]) for i in range(5000)]
    path = write_archive(
        tmp_path / "t.zip", {"t.tsv": to_quoted_tsv(["id", "text"], rows)}
    )
    actual = collect_rows(
        read(spark, path, block_bytes=2000).select("*", F.spark_partition_id())
    )
    assert len({row[-1] for row in actual}) > 1
    assert_same_rows(
        [row[:-1] for row in actual], [(i, *row) for i, row in enumerate(rows)]
    )


def test_positions_are_contiguous_across_archives(spark, tmp_path):
    for name, ids in {"2.zip": "de", "0.zip": "abc", "1.zip": ""}.items():
        text = to_quoted_tsv(["id", "text"], [(letter, "x") for letter in ids])
        write_archive(tmp_path / name, {"t.tsv": text})
    expected = [(i, letter, "x") for i, letter in enumerate("abcde")]
    assert_same_rows(collect_rows(read(spark, tmp_path)), expected)


def test_resolves_columns_by_name_and_allows_missing_optional_columns(spark, tmp_path):
    text = '\ufeff"count"\textra\tid\n0\tx\t007\n2.0\ty\t8\n'
    path = write_archive(tmp_path / "t.zip", {"t.tsv": text})
    schema = columns("id count kind", doubles="count")
    df = read_records(spark, str(path), schema, "t.tsv", optional=["kind"])
    assert collect_rows(df) == [("007", 0.0, None), ("8", 2.0, None)]


def test_null_values_are_configurable(spark, tmp_path):
    values = [*NULL_VALUES, "na", " NA"]
    text = to_quoted_tsv(["id", "text"], [("k", value) for value in values])
    path = write_archive(tmp_path / "t.zip", {"t.tsv": text})
    assert {row[2] for row in collect_rows(read(spark, path))} == {None, "na", " NA"}
    actual = {row[2] for row in collect_rows(read(spark, path, missing_words=["na"]))}
    assert actual == set(values) - {"", "na"} | {None}


def test_header_only_file_returns_no_rows(spark, tmp_path):
    assert (
        read(spark, write_archive(tmp_path / "t.zip", {"t.tsv": "id\ttext"})).count()
        == 0
    )


# The malformed files below are synthetic test data.
@pytest.mark.parametrize(
    ("members", "complaint"),
    [
        ({"other.tsv": "id\ttext\n"}, "no member t.tsv"),
        ({"t.tsv": "id\ttitle\n"}, "missing required column text"),
        ({"t.tsv": ""}, "missing required column id, text"),
        ({"t.tsv": "id\ttext\n1\n"}, "malformed record"),
        ({"t.tsv": "id\ttext\n1\ta\tb\n"}, "malformed record"),
        ({"t.tsv": 'id\ttext\n1\t"open\n2\tb\n'}, "never closed"),
        ({"t.tsv": 'id\ttext\n1\t"a"b\n'}, "stray quote"),
        ({"t.tsv": "id\ttext\n1\ta\r2\tb\n"}, "stray line break"),
        ({"t.tsv": b"id\ttext\n1\t\xff\n"}, "malformed record"),
    ],
)
def test_read_errors_include_file_name(spark, tmp_path, members, complaint):
    with pytest.raises(PythonException, match=f"faulty.zip: .*{complaint}"):
        read(spark, write_archive(tmp_path / "faulty.zip", members)).collect()


@pytest.mark.parametrize("block_bytes", [8, 1 << 20])
def test_unclosed_quote_fails_eagerly_regardless_of_block_size(
    spark, tmp_path, block_bytes
):
    path = write_archive(
        tmp_path / "faulty.zip", {"t.tsv": 'id\ttext\n1\ta\n2\t"open\n'}
    )
    with pytest.raises(PythonException, match="faulty.zip: .*never closed"):
        read(spark, path, block_bytes=block_bytes)


def test_truncated_archive_error_includes_file_name(spark, tmp_path):
    path = tmp_path / "cut.zip"
    write_archive(path, {"t.tsv": "id\ttext\n1\ta\n"})
    path.write_bytes(path.read_bytes()[:40])
    with pytest.raises(PythonException, match="cut.zip: "):
        read(spark, path).collect()


@pytest.mark.parametrize("uri", ["file:/data/a b%20.zip", "file:///data/a b%20.zip"])
def test_paths_are_not_url_decoded(uri):
    assert locate(uri)[1] == "/data/a b%20.zip"
