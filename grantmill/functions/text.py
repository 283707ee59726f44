"""Column expressions for names and free text."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def non_empty(column: str) -> Column:
    """Return true unless the value is null or ``''``. Whitespace counts as non-empty."""
    text = F.col(column)
    return text.isNotNull() & (text != "")


def words(*columns: str) -> Column:
    """Split the given columns into lowercase alphanumeric tokens, treating null as empty."""
    return F.regexp_extract_all(
        F.lower(F.concat_ws(" ", *columns)), F.lit(r"[\p{L}\p{N}]+"), 0
    )


def normalize_name(column: str) -> Column:
    """Lowercase a name and strip non-alphanumeric characters; return null for an empty result."""
    return F.nullif(F.regexp_replace(F.lower(column), r"[^\p{L}\p{N}]+", ""), F.lit(""))
