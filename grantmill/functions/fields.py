"""Column expressions for parsing and validating a raw TSV record.

A field is either double-quoted, with inner quotes escaped by doubling, or unquoted. An unquoted
field cannot contain tabs or line breaks, and any quote after its first character is literal.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|(?!")[^\t\r\n]*+)'


def count_occurrences(text: Column, character: str) -> Column:
    """Count the occurrences of an ASCII character in ``text``."""
    return F.octet_length(text) - F.octet_length(F.replace(text, F.lit(character)))


def strip_carriage_return(line: Column | str) -> Column:
    """Strip trailing carriage returns from a line that was split on a line feed."""
    line = F.col(line) if isinstance(line, str) else line
    return F.when(line.endswith("\r"), F.rtrim(line, F.lit("\r"))).otherwise(line)


def get_record_error(record: Column, num_fields: int) -> Column:
    """Return an error message, or null if ``record`` is valid and has ``num_fields`` fields."""
    is_valid = F.when(
        ~record.contains('"') & ~record.contains("\r"),
        count_occurrences(record, "\t") == num_fields - 1,
    ).otherwise(
        record.rlike(
            rf"\A{_FIELD_PATTERN}(?:\t{_FIELD_PATTERN}){{{num_fields - 1}}}+\z"
        )
    )
    field_count_error = F.format_string(
        f"%d fields instead of {num_fields}", F.size(split_raw_fields(record))
    )
    return (
        F.when(~F.is_valid_utf8(record), "not UTF-8")
        .when(is_valid, None)
        .when(
            record.rlike(rf"\A{_FIELD_PATTERN}(?:\t{_FIELD_PATTERN})*+\z"),
            field_count_error,
        )
        .otherwise("stray quote or line break")
    )


def split_raw_fields(record: Column) -> Column:
    """Split a well-formed record into raw fields, preserving quotes."""
    return F.regexp_extract_all(
        F.concat(record, F.lit("\t")), F.lit(rf"({_FIELD_PATTERN})\t"), 1
    )


def unquote_field(field: Column) -> Column:
    # Slice as binary to avoid the cost of counting characters.
    content = (
        field.cast("binary").substr(F.lit(2), F.octet_length(field) - 2).cast("string")
    )
    return F.when(
        field.startswith('"'), F.replace(content, F.lit('""'), F.lit('"'))
    ).otherwise(field)
