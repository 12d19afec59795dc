"""String helpers for names and labels. Trimming removes plain spaces only, never tabs."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_code(column: str) -> Column:
    """Lowercase a code, such as an address type or culture, and strip trailing spaces."""
    return F.lower(F.rtrim(column))


def matches_code(column: str, expected: str) -> Column:
    """Check if a code equals ``expected``, ignoring case and trailing (but not leading) spaces."""
    return normalize_code(column) == expected.rstrip(" ").lower()


def full_name(first_name_col: str, last_name_col: str) -> Column:
    """Join the trimmed first and last names with a space. Returns null if either is null."""
    return F.concat(F.trim(first_name_col), F.lit(" "), F.trim(last_name_col))


def display_name(*name_cols: str) -> Column:
    """Join the trimmed name parts with single spaces, skipping null or empty values."""
    return F.concat_ws(
        " ", *(F.nullif(F.trim(column), F.lit("")) for column in name_cols)
    )


def pad_last_digits(column: str, width: int) -> Column:
    """Return the last ``width`` characters of a number, left-padded with zeros."""
    return F.right(
        F.concat(F.lit("0" * width), F.col(column).cast("string")), F.lit(width)
    )
