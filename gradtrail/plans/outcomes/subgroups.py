"""College enrollment and completion gaps by demographic subgroup, computed from the published warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    collect_set,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from gradtrail.functions.text import blank_to_null
from gradtrail.plans.warehouse.degrees import ASSOCIATES, BACHELORS

DIMENSIONS = ("federal_race", "gender", "was_sed", "was_ell", "had_iep")
YEARS_TO_COMPLETE = 6

_COHORT_KEY = ("hs_graduation_year", "high_school_id", "is_total")
_OUTCOMES = ("enrolled", "completed")


def subgroup_outcomes(
    profiles: DataFrame,
    enrollments: DataFrame,
    earned_degrees: DataFrame,
    dimensions: Sequence[str] = DIMENSIONS,
    years_to_complete: int = YEARS_TO_COMPLETE,
) -> DataFrame:
    """Compute first-year enrollment and completion rates per class, school and subgroup, with gaps to the cohort rate.

    Rows with ``is_total`` aggregate all schools. A student is counted once in each subgroup matched by any of their
    profiles and once in the cohort total, so subgroup counts may not sum to that total.
    """
    enrollment_years = enrollments.dropna(subset="student_id").select(
        "student_id", "academic_year"
    )
    degrees = earned_degrees.filter(col("degree_type").isin(ASSOCIATES, BACHELORS))
    events = enrollment_years.unionByName(
        degrees.select("student_id", "college_graduation_year"),
        allowMissingColumns=True,
    )
    student_histories = events.groupBy("student_id").agg(
        collect_set("academic_year").alias("years"),
        F.min("college_graduation_year").alias("completed_in"),
    )
    distinct_profiles = (
        profiles.dropna(subset="hs_graduation_year")
        .select("student_id", *_COHORT_KEY[:2], *dimensions)
        .distinct()
    )

    # A null dimension represents the whole cohort.
    dimension_pairs = [
        (lit(name), blank_to_null(col(name).cast("string"))) for name in dimensions
    ]
    subgroup_structs = (
        struct(name.alias("dimension"), value.alias("subgroup"))
        for name, value in dimension_pairs
    )
    memberships = distinct_profiles.join(
        student_histories, "student_id", "left"
    ).select(
        "student_id",
        "hs_graduation_year",
        expr(
            "stack(2, high_school_id, false, NULL, true) AS (high_school_id, is_total)"
        ),
        inline(array(*subgroup_structs, lit(None))),
        array_contains("years", col("hs_graduation_year") + 1).alias("enrolled"),
        (col("completed_in") <= col("hs_graduation_year") + years_to_complete).alias(
            "completed"
        ),
    )
    counts = (
        memberships.distinct()
        .groupBy(*_COHORT_KEY, "dimension", "subgroup")
        .agg(
            count("*").alias("students"),
            *(count_if(name).alias(name) for name in _OUTCOMES),
        )
    )
    rates = {name: col(name) / col("students") for name in _OUTCOMES}
    is_whole_cohort = isnull("dimension")
    cohort_window = Window.partitionBy(*_COHORT_KEY)
    gaps = {
        f"{name}_gap": rate - F.max(when(is_whole_cohort, rate)).over(cohort_window)
        for name, rate in rates.items()
    }
    return counts.withColumns(
        {f"{name}_rate": rate for name, rate in rates.items()} | gaps
    ).filter(~is_whole_cohort)
