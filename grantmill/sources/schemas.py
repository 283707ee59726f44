"""Schemas for the thirteen source files in a release."""

from dataclasses import dataclass, replace

from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

# A record's 0-based position in its source file, used to derive the integer surrogate keys.
POSITION_COL = "src_row"

# Struct column in which an ingested table can retain source columns that are not declared here.
EXTRA_FIELDS_COL = "further"

# Strings that represent null in release files.
NULL_VALUES = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)


def columns(names: str, doubles: str = "", longs: str = "") -> StructType:
    """Build a schema from space-separated names. Columns are strings unless listed as numeric."""
    types = dict.fromkeys(doubles.split(), DoubleType()) | dict.fromkeys(
        longs.split(), LongType()
    )
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in names.split()]
    )


@dataclass(frozen=True)
class SourceTable:
    """The definition of one source file in a release.

    ``optional`` columns are not needed for the research database and are read as null if missing
    from the file. A ``numbered`` table is stored with each record's position. An ``open_ended``
    table can pass its extra columns through to the outputs.
    """

    file_names: tuple[str, ...]
    schema: StructType
    optional: tuple[str, ...] = ()
    numbered: bool = False
    open_ended: bool = False

    @property
    def stored_schema(self) -> StructType:
        position_fields = (
            [StructField(POSITION_COL, LongType())] if self.numbered else []
        )
        return StructType(position_fields + self.schema.fields)

    def required_part(self) -> "SourceTable":
        fields = [field for field in self.schema if field.name not in self.optional]
        return replace(self, schema=StructType(fields), optional=())


# The largest files are listed first so that their ingestion starts immediately.
SOURCE_TABLES = {
    "uspatentcitation": SourceTable(
        ("uspatentcitation.tsv.zip",),
        columns(
            "uuid patent_id citation_id date category sequence", doubles="sequence"
        ),
        optional=("uuid", "date", "category", "sequence"),
    ),
    "patent": SourceTable(
        ("patent.tsv.zip",),
        columns(
            "number type date abstract title kind num_claims", doubles="num_claims"
        ),
        optional=("kind", "num_claims"),
        numbered=True,
    ),
    "application": SourceTable(
        ("application.tsv.zip",),
        columns("patent_id series_code date"),
        optional=("series_code",),
    ),
    "cpc_current": SourceTable(
        ("cpc_current.tsv.zip",),
        columns(
            "patent_id section_id subsection_id group_id subgroup_id category sequence",
            doubles="sequence",
        ),
        optional=("section_id", "subgroup_id", "category", "sequence"),
    ),
    "assignee": SourceTable(
        ("assignee.tsv.zip",),
        columns("id name_first name_last organization"),
        optional=("name_first", "name_last"),
        numbered=True,
    ),
    "patent_assignee": SourceTable(
        ("patent_assignee.tsv.zip",), columns("patent_id assignee_id")
    ),
    "inventor": SourceTable(
        ("inventor.tsv.zip",),
        columns("id name_first name_last"),
        numbered=True,
        open_ended=True,
    ),
    "patent_inventor": SourceTable(
        ("patent_inventor.tsv.zip",), columns("patent_id inventor_id location_id")
    ),
    "rawinventor": SourceTable(
        ("rawinventor.tsv.zip",),
        columns(
            "patent_id inventor_id rawlocation_id name_first name_last sequence",
            doubles="sequence",
        ),
        optional=("name_first", "name_last"),
    ),
    "rawlocation": SourceTable(
        ("rawlocation.tsv.zip",), columns("id location_id city state country")
    ),
    "place": SourceTable(
        ("location.tsv.zip", "place.tsv.zip"),
        columns(
            "id city state country latitude longitude", doubles="latitude longitude"
        ),
        optional=("latitude", "longitude"),
    ),
    "cpc3_id": SourceTable(
        ("cpc3_id.tsv",), columns("id class", longs="id"), open_ended=True
    ),
    "cpc4_id": SourceTable(
        ("cpc4_id.tsv",), columns("id class", longs="id"), open_ended=True
    ),
}
