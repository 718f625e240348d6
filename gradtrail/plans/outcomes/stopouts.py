"""Identify students who left college without a degree and measure their time enrolled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    datediff,
    greatest,
    least,
    lit,
    struct,
    when,
)

from gradtrail.operators.intervals import sum_over_segments
from gradtrail.operators.numbering import descending, number_rows
from gradtrail.plans.importer.jobs import RegistryImport
from gradtrail.plans.importer.sessions import filter_valid_rows
from gradtrail.vocabulary import ATTENDING, GRADUATED

# Full-time-equivalent weight for each registry enrollment status code.
COURSE_LOAD_WEIGHTS = {"F": 1.0, "Q": 0.75, "H": 0.5, "L": 0.25}

STUDY_COLUMNS = ("enrolled_days", "concurrent_days", "full_time_days")


def compute_study_days(terms: DataFrame) -> DataFrame:
    """Compute enrolled days, days enrolled at multiple colleges and full-time-equivalent days per student.

    The daily course load is the maximum across each college's terms, summed over colleges and capped at 1. Two
    sweep-line passes over the interval boundaries avoid generating a row per day or per pair of terms.
    """
    status_indicators = {
        code: col("enrollment_status").eqNullSafe(code).cast("int")
        for code in COURSE_LOAD_WEIGHTS
    }
    valid_terms = terms.filter("start_date <= end_date")
    college_segments = sum_over_segments(
        valid_terms, ["student_id", "nces_id"], {"terms": lit(1), **status_indicators}
    ).filter("terms > 0")
    max_load = greatest(
        *(when(col(code) > 0, load) for code, load in COURSE_LOAD_WEIGHTS.items()),
        lit(0.0),
    )
    student_segments = sum_over_segments(
        college_segments, ["student_id"], {"colleges": lit(1), "load": max_load}
    )
    days = datediff("end_date", "start_date") + 1
    return (
        student_segments.filter("colleges > 0")
        .groupBy("student_id")
        .agg(
            F.sum(days).alias("enrolled_days"),
            F.sum(when(col("colleges") > 1, days).otherwise(0)).alias(
                "concurrent_days"
            ),
            F.sum(days * least("load", lit(1.0))).alias("full_time_days"),
        )
    )


def build_outreach_list(snapshot: RegistryImport) -> DataFrame:
    """List students with no degree or current enrollment, ranked per class by descending full-time-equivalent days."""
    students = (
        snapshot.sessions_with_status()
        .rows.groupBy("student_id")
        .agg(
            bool_or(col("status").isin(GRADUATED, ATTENDING)).alias("is_on_track"),
            F.max(struct("end_date", "session_id", "hs_class", "nces_id")).alias(
                "last"
            ),
        )
    )
    stopouts = students.filter("NOT is_on_track").selectExpr(
        "student_id",
        "last.hs_class",
        "last.nces_id AS last_nces_id",
        "last.end_date AS left_on",
    )
    study_days = compute_study_days(
        filter_valid_rows(snapshot.rows().dropna(subset="start_date"))
    )
    outreach_list = stopouts.join(study_days, "student_id", "left").fillna(
        0, STUDY_COLUMNS
    )
    return number_rows(
        outreach_list,
        ["hs_class"],
        [descending("full_time_days"), "student_id"],
        "call_order",
    )
