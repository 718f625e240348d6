"""Student-level report sheets, with one row per graduate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    any_value,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    isnotnull,
    sort_array,
    struct,
    when,
)

from gradtrail.functions.text import recode, safe_label
from gradtrail.operators.numbering import number_rows
from gradtrail.plans.report.rates import COLLEGE_COLUMNS, TERM_COLUMNS, with_rate_change
from gradtrail.plans.report.standing import (
    FOUR_YEAR_DEGREE,
    GRAD_DEGREE,
    TRADE_DEGREE,
    TWO_YEAR_DEGREE,
    journeys,
)
from gradtrail.vocabulary import ASSOCIATES, BACHELORS, MASTERS, TRADE

PROFILE_COLUMNS = (
    "hs_class",
    "high_school",
    "last_name",
    "first_name",
    "network_student_id",
    "ethnicity",
    "gender",
    "highest_act",
    "hs_gpa",
    "first_generation",
    "low_income",
    "special_education",
)

# Maps highest degree to (labels by current programme, default label).
# These match the published status labels exactly, including the misspelling.
SHORT_STATUS = {
    GRAD_DEGREE: ({}, "Has grad degree"),
    FOUR_YEAR_DEGREE: ({MASTERS: "Has 4yr, persuing grad"}, "Has 4yr"),
    TWO_YEAR_DEGREE: ({BACHELORS: "Has 2yr, pursuing 4yr"}, "Has 2yr"),
    TRADE_DEGREE: (
        {BACHELORS: "Has trade, pursuing 4yr", ASSOCIATES: "Has trade, pursuing 2yr"},
        "Has trade",
    ),
    None: (
        {
            BACHELORS: "Pursuing 4yr",
            ASSOCIATES: "Pursuing 2yr",
            TRADE: "Pursuing trade",
        },
        "No college",
    ),
}

SEMESTER_COLUMNS = ("college_name", "simple_type", "grad_rate", "rate_change")

# Columns included only in verbose reports.
VERBOSE_COLUMNS = ("initial_nces_id", "persist_semesters", "ba_semester")


def _short_status(status_col: str, grad_status_col: str) -> Column:
    highest_degree = col(grad_status_col)
    label_exprs = (
        when(highest_degree.eqNullSafe(degree), recode(status_col, *labels))
        for degree, labels in SHORT_STATUS.items()
    )
    return coalesce(*label_exprs)


def student_details(standings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each graduate's profile, current status, initial college, persistence and ``semesters`` array."""

    def values_at_check(condition: str, *columns: str) -> Column:
        return any_value(when(expr(condition), struct(*columns)), True)

    summary = journeys(
        with_rate_change(standings, accounts),
        at_start=values_at_check("check_no = 0", *PROFILE_COLUMNS, *COLLEGE_COLUMNS),
        now=values_at_check("is_last_check", "status", "grad_status"),
        semesters=sort_array(
            collect_list(when(isnotnull("semester"), struct(*TERM_COLUMNS)))
        ),
    )
    summary = summary.select("*", "at_start.*").fillna(0.0, "grad_rate")
    return summary.select(
        "contact_id",
        *PROFILE_COLUMNS,
        _short_status("now.status", "now.grad_status").alias("current_status"),
        *(col(name).alias(f"initial_{name}") for name in COLLEGE_COLUMNS),
        "persist_semesters",
        "ba_semester",
        "semesters",
    )


def pivot_semesters(details: DataFrame, num_semesters: int) -> DataFrame:
    """Pivot ``semesters`` into columns such as ``semester_3_grad_rate``, with nulls for semesters not yet reached."""
    semester_exprs = (
        f"get(semesters, {index}).{name} AS semester_{index + 1}_{name}"
        for index in range(num_semesters)
        for name in SEMESTER_COLUMNS
    )
    return details.selectExpr("*", *semester_exprs).drop("semesters")


def sheet_label() -> Column:
    """Build the sheet name for a class and school, such as ``2019 St_ Mary_s Prep``."""
    return concat_ws(" ", "hs_class", safe_label("high_school"))


def alumni_sort_order() -> list[Column]:
    """Return the sort keys for graduates within a sheet."""
    return [
        concat_ws("", "high_school", "hs_class", "last_name", "contact_id"),
        col("contact_id"),
    ]


def build_alumni_list(alumni: DataFrame) -> DataFrame:
    """Assign each graduate a sheet (``piece_label``) and a row number within it."""
    labelled = alumni.select(
        "contact_id",
        "hs_class",
        "high_school",
        "last_name",
        sheet_label().alias("piece_label"),
    )
    return number_rows(labelled, ["piece_label"], alumni_sort_order(), "piece_position")
