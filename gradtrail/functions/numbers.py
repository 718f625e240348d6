"""Numeric parsers for spreadsheet text. Input that does not match the expected format parses to null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract

from gradtrail.functions.text import blank_to_null

UNSIGNED_NUMBER_PATTERN = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"


def _number(text: Column | str, pattern: str, data_type: str = "double") -> Column:
    """Cast the first capture group of ``pattern`` to ``data_type`` if the whole string matches."""
    return blank_to_null(regexp_extract(text, rf"\A{pattern}\z", 1)).cast(data_type)


def plain_number(text: Column | str) -> Column:
    """Parse digits with at most one decimal point. Signs, spaces and units are not allowed."""
    return _number(text, f"({UNSIGNED_NUMBER_PATTERN})")


def percentage(text: Column | str) -> Column:
    """Parse an unsigned percentage, with an optional ``%`` suffix, as a fraction."""
    return _number(text, f"({UNSIGNED_NUMBER_PATTERN})%?") / 100


def parse_percent_points(text: Column | str) -> Column:
    """Parse a percentage as exact decimal percentage points, for comparisons sensitive to rounding error."""
    return _number(text, f"({UNSIGNED_NUMBER_PATTERN})%?", "string").try_cast(
        "decimal(36, 18)"
    )


def loose_integer(text: Column | str) -> Column:
    """Parse an integer of up to nine digits, allowing a sign and surrounding spaces."""
    return _number(text, " *([+-]?[0-9]{1,9}) *", "int")


def parse_decimal(text: Column | str) -> Column:
    """Parse a decimal number as a double, allowing a sign and surrounding spaces."""
    return _number(text, f" *([+-]?{UNSIGNED_NUMBER_PATTERN}) *")


def loose_share(text: Column | str) -> Column:
    """Parse a number immediately followed by ``%`` as a fraction, allowing a sign and surrounding spaces."""
    return _number(text, f" *([+-]?{UNSIGNED_NUMBER_PATTERN})% *") / 100
