"""Small test releases. All names, numbers and malformed values are synthetic."""

import csv
import io
import random
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from grantmill.sources.schemas import POSITION_COL, SOURCE_TABLES

_LOOKUP_SCHEMA = pa.schema(
    [("id", pa.int64()), ("class", pa.string()), ("cpc_level", pa.int32())]
)


def records(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def write_tables(output_dir, tables):
    """Write records to Parquet as an ingested release. Omitted tables are empty and omitted columns are null."""
    output_dir.mkdir(parents=True, exist_ok=True)
    lookup_rows = []
    for name, table in SOURCE_TABLES.items():
        rows = [
            {POSITION_COL: position, **row}
            for position, row in enumerate(tables.get(name, []))
        ]
        if name in ("cpc3_id", "cpc4_id"):
            lookup_rows += [{**row, "cpc_level": int(name[3])} for row in rows]
        else:
            arrow_table = pa.Table.from_pylist(
                rows, to_arrow_schema(table.stored_schema)
            )
            pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    pq.write_table(
        pa.Table.from_pylist(lookup_rows, _LOOKUP_SCHEMA),
        output_dir / "cpc_lookup.parquet",
    )
    return str(output_dir)


def to_quoted_tsv(header, rows, line_terminator="\n"):
    """Serialize rows in the release TSV format, quoting only non-numeric fields."""
    buffer = io.StringIO()
    writer = csv.writer(
        buffer,
        delimiter="\t",
        lineterminator=line_terminator,
        quoting=csv.QUOTE_NONNUMERIC,
    )
    writer.writerows([header, *rows])
    return buffer.getvalue()


def write_archive(path, members):
    path.parent.mkdir(parents=True, exist_ok=True)
    with zipfile.ZipFile(path, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return str(path)


def write_release_files(output_dir, tables):
    """Write records as raw release files (11 archives and two lookups), using only the supplied columns."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        text = to_quoted_tsv(rows[0].keys(), [row.values() for row in rows])
        path = output_dir / SOURCE_TABLES[name].file_names[0]
        if path.suffix == ".zip":
            write_archive(path, {path.stem: text})
        else:
            path.write_text(text, encoding="utf-8")
    return str(output_dir)


HANDCRAFTED_TABLES = {
    "patent": records(
        "number type date abstract title",
        ("D500", "design", "2001-01-02", "a0", "Chair"),
        ("4000001", "utility", "2001-01-02", "a1", "Pump"),
        ("RE31700", "reissue", "2002-03-05", "a2", "Gear"),
        ("10000000.0", "utility", "2018-06-19", "a3", None),
        ("4000002", "utility", "2019-01-01", "a4", "No application"),
        ("4000003", "utility", "2005-05-03", None, "Filed twice"),
    ),
    "application": records(
        "patent_id date",
        ("4000001", "1999-01-00"),
        ("10000000", "2015-03-10"),
        ("4000003", "2003-01-01"),
        ("4000003", "2003-02-02"),
        ("D500", "2000-01-01"),
    ),
    "uspatentcitation": records(
        "patent_id citation_id",
        ("10000000", "4000001"),
        ("10000000", "4000001"),
        ("RE31700", "4000001"),
        ("D500", "4000001"),
        ("40H0", "4000001"),
        ("4000001", "D500"),
        ("4000001", None),
    ),
    "assignee": records("id organization", ("a", None), ("b", "Acme"), ("c", " ")),
    "patent_assignee": records(
        "patent_id assignee_id",
        ("4000001", "a"),
        ("4000001", "b"),
        ("4000002", "b"),
        ("4000003", "c"),
        ("D500", "b"),
    ),
    "inventor": records(
        "id name_first name_last",
        ("x", "Ann", "Ng"),
        ("y", "Bo", "Li"),
        ("z", "Cy", "Oh"),
    ),
    "patent_inventor": records(
        "patent_id inventor_id location_id",
        ("4000001", "x", "L1"),
        ("10000000", "x", None),
        ("4000003", "y", "L1"),
        ("4000002", "z", "L1"),
    ),
    "rawinventor": records(
        "patent_id inventor_id rawlocation_id sequence",
        ("4000001", "x", "R1", 0),
        ("4000001", "y", "R2", 1),
        ("10000000", "x", "R2", 0),
        ("4000003", "y", "R1", 0),
        ("4000002", "z", "R1", 0),
    ),
    "rawlocation": records(
        "id city state country location_id",
        ("R1", "Austin", "TX", "US", "L1"),
        ("R2", "Nowhere", None, None, None),
    ),
    "place": records("id city state country", ("L1", "Austin", "TX", "US")),
    "cpc_current": records(
        "patent_id subsection_id group_id",
        ("4000001", "A01", "A01B"),
        ("4000001", "A01", "A01B"),
        ("4000001", "A01", "A01C"),
        ("10000000", "A01", "A01B"),
        ("10000000", "Z99", "Z99Z"),
        ("4000003", "G06", "G06F"),
    ),
    "cpc3_id": records("id class", (1, "A01"), (2, "G06")),
    "cpc4_id": records("id class", (10, "A01B"), (11, "A01C"), (20, "G06F")),
}


def generate_messy_tables(seed=0):
    """Generate a low-cardinality release with many nulls, duplicates, ties and near matches."""
    rng = random.Random(seed)
    patent_ids = [str(n) for n in range(5, 45)] * 2
    patent_ids += [
        "7.0",
        "8.",
        "9.00",
        "10.5",
        "011",
        "12 ",
        "13.0\n",
        "",
        "D1",
        "RE2",
        "4H0",
        "d1",
    ]
    dates = [
        f"{year}-03-0{day}"
        for year in (1999, 2000, 2003, 2011, 2012, 2016)
        for day in (1, 2)
    ]
    dates = dates * 3 + [
        "",
        "0000-00-00",
        "0000-01-01",
        "2001-02-30",
        "2000-03",
        "1789-12-31",
    ]
    dates += [
        "2020-07-01",
        "2000-03-01\n",
        " 2000-03-01",
        "२०००-03-01",
        "2000-02-29",
        "1900-02-29",
    ]
    texts = [
        "pump",
        "Valve seat",
        "",
        " ",
        "NA",
        "None",
        'a "b"',
        "a\tb",
        "a\nb",
        "a\\",
        "é",
        "#1",
    ]
    ids = ["", "Z", "é", "\uffee", "\U0001f600", *"abcdefghijkl"]
    subsections = ["A01", "A02", "B01", "B02", "C01", "a01", "A01 ", ""]
    groups = [code + letter for code in subsections for letter in "BC"] + [""]
    numeric_values = [0.0, 0.0, 1.0, 2.0]
    values_by_column = {
        **dict.fromkeys(["number", "patent_id", "citation_id"], patent_ids),
        **dict.fromkeys(
            ["id", "assignee_id", "inventor_id", "location_id", "rawlocation_id"], ids
        ),
        **dict.fromkeys(
            ["sequence", "num_claims", "latitude", "longitude"], numeric_values
        ),
        "type": ["utility"] * 12 + ["design", "Utility", "utility "],
        "date": dates,
        "country": ["US", "US", "JP", "DE", "FR", "us", "NA", ""],
        "section_id": ["A", "B", "C", ""],
        "subsection_id": subsections,
        "group_id": groups,
    }
    row_counts = {
        "uspatentcitation": 500,
        "cpc_current": 160,
        "patent_inventor": 120,
        "patent": 90,
    }
    row_counts |= {"application": 80, "patent_assignee": 80, "rawinventor": 120}

    def sample_or_null(options):
        return None if rng.random() < 0.08 else rng.choice(options)

    tables = {
        name: [
            {
                column: sample_or_null(values_by_column.get(column, texts))
                for column in table.schema.names
            }
            for _ in range(row_counts.get(name, 24))
        ]
        for name, table in SOURCE_TABLES.items()
    }
    for name, codes in (("cpc3_id", subsections), ("cpc4_id", groups)):
        tables[name] = [
            {"id": sample_or_null(range(6)), "class": sample_or_null(codes)}
            for _ in range(len(codes) + 4)
        ]
    for name in ("patent", "assignee", "inventor"):
        for row, position in zip(
            tables[name], rng.sample(range(1000), len(tables[name]))
        ):
            row[POSITION_COL] = position
    return tables
