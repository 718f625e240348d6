"""Enrollment and degree shares by class and school, all derived from one small table of pre-aggregated counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    isnull,
    sort_array,
    struct,
    when,
)

from gradtrail.functions.text import is_one_of
from gradtrail.plans.report.standing import (
    FOUR_YEAR_DEGREE,
    GRAD_DEGREE,
    IN_COLLEGE_STATUSES,
    FOUR_YEAR_STATUSES,
    TRADE_DEGREE,
    TWO_YEAR_DEGREE,
)
from gradtrail.vocabulary import ASSOCIATES, BACHELORS, MASTERS, TRADE

ALL_SCHOOLS = "All"

COHORT_KEY = ("hs_class", "high_school", "is_total")
CHECK_COLUMNS = ("check_no", "check_date", "semester", "is_last_check")

OVERVIEW_SHARES = {
    "share_in_college": IN_COLLEGE_STATUSES,
    "share_in_4yr": FOUR_YEAR_STATUSES,
}

# Maps each share column in the cohort summary to the statuses it includes.
STATUS_SHARES = {
    "grad_4yr": (FOUR_YEAR_DEGREE,),
    "grad_2yr": (TWO_YEAR_DEGREE,),
    "grad_2_or_4yr": (FOUR_YEAR_DEGREE, TWO_YEAR_DEGREE, MASTERS, GRAD_DEGREE),
    "enrolled_2_or_4yr": (BACHELORS, ASSOCIATES),
    "enrolled_4yr": (BACHELORS,),
    "enrolled_2yr": (ASSOCIATES,),
    "enrolled_trade": (TRADE,),
    "enrolled_masters": (MASTERS,),
    "grad_masters": (GRAD_DEGREE,),
    "grad_trade": (TRADE_DEGREE,),
}

# Maps each share column in the graduation summary to the highest degrees it includes.
DEGREE_SHARES = {
    "grad_4yr": (FOUR_YEAR_DEGREE,),
    "grad_2yr": (TWO_YEAR_DEGREE,),
    "grad_masters": (GRAD_DEGREE,),
    "grad_4yr_or_masters": (FOUR_YEAR_DEGREE, GRAD_DEGREE),
    "grad_trade": (TRADE_DEGREE,),
}

# Summer check numbers at the end of years three through six after high school.
MILESTONES = {8: "3 years", 11: "4 years", 14: "5 years", 17: "6 years"}
LATEST_MILESTONE = "6+ years"


def count_standings(standings: DataFrame) -> DataFrame:
    """Count contacts by class, school, check date and status pair. Output size does not scale with contact count."""
    return standings.groupBy(
        "hs_class", "high_school", *CHECK_COLUMNS, "status", "grad_status"
    ).agg(count("*").alias("n"))


def _compute_shares(
    counts: DataFrame, conditions: Mapping[str, Column], by_school: bool
) -> DataFrame:
    """Compute the share of students matching each condition per class and check date.

    With ``by_school``, also group by school, and include class totals only for classes with multiple schools.
    """
    student_count = F.sum("n")
    agg_exprs = [
        student_count.alias("students"),
        *(
            (F.sum(when(condition, col("n")).otherwise(0)) / student_count).alias(name)
            for name, condition in conditions.items()
        ),
    ]
    class_keys = ["hs_class", *CHECK_COLUMNS]
    if by_school:
        school_keys = [*class_keys, "high_school"]
        shares = counts.groupingSets([school_keys, class_keys], *school_keys).agg(
            *agg_exprs,
            expr("grouping(high_school) = 1 AS is_total"),
            expr("min(high_school) <> max(high_school) AS several_schools"),
        )
        shares = shares.filter("several_schools OR NOT is_total")
    else:
        shares = counts.groupBy(*class_keys).agg(
            *agg_exprs, expr("true AS is_total"), expr("'' AS high_school")
        )
    return shares.withColumn(
        "high_school", when(col("is_total"), ALL_SCHOOLS).otherwise(col("high_school"))
    )


def overview(counts: DataFrame, by_school: bool = True) -> DataFrame:
    """Compute the share enrolled or graduated per semester, overall and for four-year colleges only."""
    conditions = {
        name: is_one_of("status", statuses)
        for name, statuses in OVERVIEW_SHARES.items()
    }
    shares = _compute_shares(counts.dropna(subset="semester"), conditions, by_school)
    return shares.select(*COHORT_KEY, "semester", "students", *conditions)


def build_overview_series(semester_shares: DataFrame) -> DataFrame:
    """Reshape the overview to one row per cohort and measure, with a ``shares`` array ordered by semester."""
    sorted_shares = sort_array(
        collect_list(struct("semester", "share_in_college", "share_in_4yr"))
    )
    unpivot_sql = "stack(2, 'BA/AA', series.share_in_college, 'BA', series.share_in_4yr) AS (measure, shares)"
    series = semester_shares.groupBy(*COHORT_KEY, "students").agg(
        sorted_shares.alias("series")
    )
    return series.selectExpr(*COHORT_KEY, "students", unpivot_sql)


def status_summary(counts: DataFrame, by_school: bool = True) -> DataFrame:
    """Compute the shares enrolled in or graduated from each programme type per check date."""
    conditions = {
        name: is_one_of("status", statuses) for name, statuses in STATUS_SHARES.items()
    }
    conditions["no_college"] = isnull("status")
    return _compute_shares(counts, conditions, by_school).select(
        *COHORT_KEY, "check_date", "students", *conditions
    )


def graduation_milestones(counts: DataFrame, by_school: bool = True) -> DataFrame:
    """Compute shares by highest degree earned at each milestone a class has reached."""
    when_clauses = " ".join(
        f"WHEN check_no = {check_no} THEN '{label}'"
        for check_no, label in MILESTONES.items()
    )
    years_out_sql = f"CASE {when_clauses} WHEN is_last_check AND check_no > {max(MILESTONES)} THEN '{LATEST_MILESTONE}' END"
    conditions = {
        name: is_one_of("grad_status", degrees)
        for name, degrees in DEGREE_SHARES.items()
    }
    conditions["no_degree"] = isnull("grad_status")
    shares = _compute_shares(
        counts.filter(f"{years_out_sql} IS NOT NULL"), conditions, by_school
    )
    return shares.selectExpr(
        *COHORT_KEY,
        f"{years_out_sql} AS years_out",
        "check_date",
        "students",
        *conditions,
    )
