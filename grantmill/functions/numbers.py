"""Column expressions for patent numbers, counts and weights."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Letters that mark design patents, plant patents, defensive publications and statutory
# invention registrations.
NON_UTILITY_PATTERNS = ("D", "P", "T", "H")


def patent_number(column: str) -> Column:
    """Strip float formatting from a patent number: ``4100301.0`` becomes ``4100301``.

    Strings are never cast to a numeric type, so letters, leading zeros and padding are preserved.
    Floating-point columns are formatted as integers, avoiding scientific notation like ``1.0E7``.
    """
    value = F.col(column)
    is_float = F.typeof(value).isin("double", "float")
    text = F.when(is_float, value.try_cast("long").cast("string")).otherwise(
        value.cast("string")
    )
    without_fraction = F.regexp_replace(text, r"\A([0-9]+)\.0*\z", "$1")
    return F.when(text.contains("."), without_fraction).otherwise(text)


def matches_none(column: str, patterns: Sequence[str] = NON_UTILITY_PATTERNS) -> Column:
    """Return true if the value is not null and contains no match for any of the regex patterns."""
    text = F.col(column)
    condition = text.isNotNull()
    for pattern in patterns:
        is_literal = re.escape(pattern) == pattern
        condition &= ~(text.contains(pattern) if is_literal else text.rlike(pattern))
    return condition


def as_count(column: str) -> Column:
    """Cast a count to long, replacing NaN and null (e.g. from an outer join) with 0."""
    return F.zeroifnull(F.when(~F.isnan(column), F.col(column).cast("long")))


def to_millionths(weight: Column) -> Column:
    """Convert a weight to integer millionths, so sums are order-independent and ties are stable."""
    return F.ceil(weight * 1e6)
