"""The annual dates on which enrollment is checked.

Check dates are numbered consecutively across years (the *check index*). An enrollment therefore maps
to an integer range computed from its own dates, which avoids a join to a calendar table.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

# (month, day) of the winter, summer and autumn checks. A graduating class is first checked in the autumn.
CHECK_DAYS = ((1, 20), (8, 31), (10, 15))
CHECKS_PER_YEAR = len(CHECK_DAYS)


def latest_check_index(as_of: date) -> int:
    """Return the index of the latest check on or before ``as_of``."""
    return (
        as_of.year * CHECKS_PER_YEAR
        + sum((as_of.month, as_of.day) >= check for check in CHECK_DAYS)
        - 1
    )


def first_check_index(hs_class: Column | int) -> Column | int:
    """Return the index of the autumn check in the class's graduation year."""
    return hs_class * CHECKS_PER_YEAR + (CHECKS_PER_YEAR - 1)


def latest_checked_class(as_of: date) -> int:
    """Return the latest graduating class whose first check is on or before ``as_of``."""
    return (latest_check_index(as_of) + 1) // CHECKS_PER_YEAR - 1


def count_class_semesters(hs_class: int, as_of: date) -> int:
    num_checks = latest_check_index(as_of) - first_check_index(hs_class) + 1
    return num_checks - num_checks // CHECKS_PER_YEAR


def check_on_or_after(date_col: str) -> Column:
    return _count_checks_passed(date_col, ">")


def check_on_or_before(date_col: str) -> Column:
    return _count_checks_passed(date_col, ">=") - 1


def _count_checks_passed(date_col: str, comparison: str) -> Column:
    passed_flags = (
        f"int(month({date_col}) * 100 + day({date_col}) {comparison} {m * 100 + d})"
        for m, d in CHECK_DAYS
    )
    return expr(f"year({date_col}) * {CHECKS_PER_YEAR} + {' + '.join(passed_flags)}")


def check_date(index: str) -> Column:
    branches = (
        f"WHEN {n} THEN make_date({index} DIV {CHECKS_PER_YEAR}, {m}, {d})"
        for n, (m, d) in enumerate(CHECK_DAYS)
    )
    return expr(f"CASE {index} % {CHECKS_PER_YEAR} {' '.join(branches)} END")


def count_semesters_started(check_no: str) -> Column:
    """Count the semesters started as of a class's zero-based check ``check_no``. Summer checks do not count."""
    return expr(f"int({check_no} + 1 - ({check_no} + 1) DIV {CHECKS_PER_YEAR})")


def semester(check_no: str) -> Column:
    """Return the semester number for a class's check ``check_no``, or null for a summer check."""
    return when(
        expr(f"({check_no} + 1) % {CHECKS_PER_YEAR} <> 0"),
        count_semesters_started(check_no),
    )
