"""Expressions for registry college codes such as ``012345-01``: a main code, a hyphen and a branch code."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, substring_index, when

from gradtrail.functions.text import matches_fully

MAIN_CAMPUS = "00"


def is_well_formed(code: str) -> Column:
    return matches_fully(code, "[0-9]+-[0-9]+")


def main_code(code: str) -> Column:
    return substring_index(code, "-", 1)


def branch_key(code: str) -> Column:
    """Return the college list join key for the exact branch, or null for a malformed code."""
    return _build_lookup_key(code, f"replace({code}, '-')")


def main_campus_key(code: str) -> Column:
    """Return the college list join key for the branch's main campus, or null for a malformed code."""
    return _build_lookup_key(
        code, f"substring_index({code}, '-', 1) || '{MAIN_CAMPUS}'"
    )


def _build_lookup_key(code: str, digits_expr: str) -> Column:
    return when(is_well_formed(code), expr(f"trim(LEADING '0' FROM {digits_expr})"))
