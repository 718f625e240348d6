"""Compute each graduate's enrollment and degree status on every check date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
)

from gradtrail.functions import check_dates
from gradtrail.functions.text import is_one_of, recode, sql_text
from gradtrail.plans.report.alumni import EARLIEST_CLASS, explode_check_dates
from gradtrail.session import get_shuffle_partitions
from gradtrail.vocabulary import (
    ASSOCIATES,
    ASSOCIATES_OR_CERTIFICATE,
    BACHELORS,
    CERTIFICATE,
    GRADUATED,
    MASTERS,
    STARTED_STATUSES,
    TRADE,
)

LEVEL_BY_DEGREE_TYPE = {
    MASTERS: "masters",
    BACHELORS: "4yr",
    ASSOCIATES: "2yr",
    ASSOCIATES_OR_CERTIFICATE: "2yr",
    CERTIFICATE: "trade",
    TRADE: "trade",
}
LEVELS = ("masters", "4yr", "2yr", "trade")

GRAD_DEGREE = "Grad Degree"
FOUR_YEAR_DEGREE = "4yr Degree"
TWO_YEAR_DEGREE = "2yr Degree"
TRADE_DEGREE = "Trade Degree"

# A slot is a column holding the college where a graduate is enrolled, or earned a degree, at one level.
# Slots are listed in priority order: the first non-null slot determines the status.
STATUS_BY_SLOT = {
    "earned_masters": GRAD_DEGREE,
    "enrolled_masters": MASTERS,
    "earned_4yr": FOUR_YEAR_DEGREE,
    "enrolled_4yr": BACHELORS,
    "earned_2yr": TWO_YEAR_DEGREE,
    "enrolled_2yr": ASSOCIATES,
    "earned_trade": TRADE_DEGREE,
    "enrolled_trade": TRADE,
}
ENROLLED_SLOTS = tuple(f"enrolled_{level}" for level in LEVELS)
EARNED_SLOTS = tuple(f"earned_{level}" for level in LEVELS)

FOUR_YEAR_STATUSES = (GRAD_DEGREE, MASTERS, FOUR_YEAR_DEGREE, BACHELORS)
IN_COLLEGE_STATUSES = (*FOUR_YEAR_STATUSES, TWO_YEAR_DEGREE, ASSOCIATES)


def with_history(
    alumni: DataFrame,
    enrollments: DataFrame,
    run_date: date,
    precedence: Sequence[Column | str] = ("enrollment_id",),
) -> DataFrame:
    """Add ``history``: the contact's typed enrollments as check index ranges, sorted by ``precedence`` descending.

    Enrollments with the same level and check range are aggregated into one entry before being collected,
    so the array size is bounded by the calendar regardless of how many enrollments a contact has.
    """
    lower_bound = check_dates.first_check_index(EARLIEST_CLASS) - 1
    upper_bound = check_dates.latest_check_index(run_date) + 1

    def clamp_to_calendar(check_index: Column) -> Column:
        return greatest(least(check_index, lit(upper_bound)), lit(lower_bound))

    earned_from = when(
        col("status") == GRADUATED, check_dates.check_on_or_after("end_date")
    )
    group_columns = {
        "level": recode("degree_type", LEVEL_BY_DEGREE_TYPE),
        "first_check": clamp_to_calendar(check_dates.check_on_or_after("start_date")),
        "last_check": clamp_to_calendar(check_dates.check_on_or_before("end_date")),
        "earned_from": clamp_to_calendar(earned_from),
    }
    entries = (
        enrollments.filter(col("status").isin(*STARTED_STATUSES))
        .withColumns(group_columns)
        .groupBy("contact_id", *group_columns)
        .agg(
            F.max(struct(*precedence, "account_id")).alias("winner"),
            count("*").alias("enrollments"),
        )
    )
    history = sort_array(
        collect_list(struct("winner", *group_columns, "enrollments")), asc=False
    )
    histories = entries.groupBy("contact_id").agg(history.alias("history"))
    return repartition_by_contact(alumni).join(histories, "contact_id", "left")


def repartition_by_contact(contacts: DataFrame) -> DataFrame:
    """Repartition by contact before exploding to one row per check, to avoid shuffling the exploded rows.

    The partition count is explicit because the input size is a poor estimate of the downstream work.
    """
    return contacts.repartition(
        get_shuffle_partitions(contacts.sparkSession), "contact_id"
    )


def contact_check_window() -> WindowSpec:
    """Return a per-contact window in chronological order. Partitions are small, with one row per check."""
    return Window.partitionBy("contact_id").orderBy("check_no")


def with_standing(checks: DataFrame, history_column: str = "history") -> DataFrame:
    """Add the slot and status columns derived from ``history_column`` as of each row's check date."""
    is_enrolled = "check_index BETWEEN h.first_check AND h.last_check"
    is_earned = "check_index >= h.earned_from"

    def find_college(level: str, condition: str) -> Column:
        return expr(
            f"get(filter({history_column}, h -> h.level = '{level}' AND {condition}), 0).winner.account_id"
        )

    def resolve_status(slots: Sequence[str]) -> Column:
        branches = (
            f"WHEN {slot} IS NOT NULL THEN {sql_text(STATUS_BY_SLOT[slot])}"
            for slot in slots
        )
        return expr(f"CASE {' '.join(branches)} END")

    slots = {
        "enrolled_count": expr(
            f"nvl(aggregate({history_column}, 0L, (n, h) -> n + if({is_enrolled}, h.enrollments, 0)), 0)"
        ),
        **{f"enrolled_{level}": find_college(level, is_enrolled) for level in LEVELS},
        **{f"earned_{level}": find_college(level, is_earned) for level in LEVELS},
    }
    statuses = {
        "status": resolve_status(list(STATUS_BY_SLOT)),
        "account_id": coalesce(*STATUS_BY_SLOT),
        "grad_status": resolve_status(EARNED_SLOTS),
        "grad_account_id": coalesce(*EARNED_SLOTS),
    }
    flags = {
        "in_college": is_one_of("status", IN_COLLEGE_STATUSES),
        "in_4yr": is_one_of("status", FOUR_YEAR_STATUSES),
    }
    return checks.withColumns(slots).withColumns(statuses).withColumns(flags)


def compute_standings(histories: DataFrame, run_date: date) -> DataFrame:
    """Return one row per contact and check date, with contact columns, slots and statuses. Requires no shuffle."""
    return with_standing(explode_check_dates(histories, run_date)).drop("history")


def journeys(standing: DataFrame, **aggregates: Column) -> DataFrame:
    """Return one row per contact with their first college, how long they persisted there, and any extra ``aggregates``.

    Persistence at the first college ends at the first check where the contact is no longer there, or on earning a
    bachelor's degree. The check at which the degree appears still counts if the first college awarded it.
    """
    first_account = first("account_id").over(contact_check_window())
    run_end_sql = """CASE WHEN earned_4yr IS NOT NULL
                              THEN if(check_no = 0 OR earned_4yr = first_account, check_no, check_no - 1)
                          WHEN NOT account_id <=> first_account THEN check_no - 1
                          WHEN is_last_check THEN check_no END"""
    by_contact = standing.withColumn("first_account", first_account).groupBy(
        "contact_id", "first_account"
    )
    summary = by_contact.agg(
        expr(f"min({run_end_sql}) FILTER (WHERE first_account IS NOT NULL) AS run_end"),
        expr("min(check_no) FILTER (WHERE earned_4yr IS NOT NULL) AS degree_check"),
        *(
            expr(
                f"bool_or(is_last_check AND earned_{level} IS NOT NULL) AS has_{level}"
            )
            for level in ("4yr", "2yr", "trade")
        ),
        *(aggregate.alias(name) for name, aggregate in aggregates.items()),
    )
    return summary.select(
        "contact_id",
        "first_account",
        coalesce(check_dates.count_semesters_started("run_end"), lit(0)).alias(
            "persist_semesters"
        ),
        coalesce(check_dates.count_semesters_started("degree_check"), lit(0)).alias(
            "ba_semester"
        ),
        "has_4yr",
        "has_2yr",
        "has_trade",
        *aggregates,
    )
