"""String expressions for normalizing and validating names, flags and ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import ColumnOrName, as_column

_OUTER_WHITESPACE_PATTERN = r"(?U)\A\s+|(?<!\s)\s++\z"


def normalize_name(name: ColumnOrName) -> Column:
    """Trim and lowercase a name for comparison."""
    return F.lower(F.trim(name))


def is_trimmed(name: ColumnOrName) -> Column:
    """Check that a string has no leading or trailing spaces; null for null input."""
    return as_column(name) == F.trim(name)


def full_name(*parts: ColumnOrName) -> Column:
    """Join the parts with spaces, treating nulls as empty, and strip only outer whitespace."""
    joined = F.concat_ws(" ", *[F.coalesce(part, F.lit("")) for part in parts])
    return F.regexp_replace(joined, _OUTER_WHITESPACE_PATTERN, "")


def flag_to_boolean(flag: ColumnOrName) -> Column:
    """Return true for the integer 1 (e.g. ``'01'``, ``' 1'``); false for other values and null."""
    return F.coalesce(
        as_column(flag).cast("string").rlike(r"\A *\+?0*1 *\z"), F.lit(False)
    )


def is_positive_id(value: ColumnOrName) -> Column:
    """Check that the value is positive and has only ASCII digits. Leading zeros are allowed."""
    return as_column(value).cast("string").rlike(r"\A0*[1-9][0-9]*\z")
