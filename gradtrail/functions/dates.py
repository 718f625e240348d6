"""Strict date parsing and academic calendar helpers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_format,
    month,
    regexp_replace,
    substring,
    when,
    year,
)

from gradtrail.functions.text import matches_fully

FIRST_MONTH_OF_ACADEMIC_YEAR = 8

YEAR = "(?!0000)[0-9]{4}"


def compact_date(text: Column | str) -> Column:
    """Parse an eight-digit yyyyMMdd date. Return null for any other input."""
    iso_date = concat_ws(
        "-", substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2)
    )
    return when(matches_fully(text, YEAR + "[0-9]{4}"), iso_date.try_cast("date"))


def typed_date(text: Column | str) -> Column:
    """Parse a manually entered date in yyyy-MM-dd or M/d/yyyy format. Return null for any other input."""
    us_pattern = f"([0-9]{{1,2}})/([0-9]{{1,2}})/({YEAR})"
    has_valid_format = matches_fully(text, f"{YEAR}-[0-9]{{2}}-[0-9]{{2}}|{us_pattern}")
    return when(
        has_valid_format, regexp_replace(text, us_pattern, "$3-$1-$2").try_cast("date")
    )


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def academic_year(
    date_col: Column | str, first_month: int = FIRST_MONTH_OF_ACADEMIC_YEAR
) -> Column:
    """Return a date's academic year, identified by the calendar year in which it ends."""
    return year(date_col) + (month(date_col) >= first_month).cast("int")


def format_month_label(date_col: Column | str) -> Column:
    """Format a date as a month label, such as ``Aug 2023``."""
    return date_format(date_col, "MMM yyyy")


def format_file_date(file_date: date) -> str:
    """Format a date for use in output file and directory names."""
    return f"{file_date:%m_%d_%Y}"
