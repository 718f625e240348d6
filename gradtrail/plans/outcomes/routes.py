"""College-going rates, transfer flows and pathways derived from registry data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    lit,
    when,
)

from gradtrail.operators.slices import lead_measure, lag_measure
from gradtrail.operators.timelines import Timelines
from gradtrail.plans.importer.sessions import SESSION_ORDER, with_degree_type
from gradtrail.plans.warehouse.terms import AUTUMN
from gradtrail.vocabulary import ATTENDING, BACHELORS, GRADUATED, TRANSFERRED


def compute_college_going_rates(
    term_segments: DataFrame, graduates: DataFrame
) -> DataFrame:
    """Compute first-autumn enrollment, first-year enrollment and second-year return rates per school and class."""
    enrollment_years = term_segments.groupBy("student_id").agg(
        collect_set("academic_year").alias("years"),
        collect_set(when(col("semester") == AUTUMN, col("academic_year"))).alias(
            "autumns"
        ),
    )
    students = (
        graduates.dropna(subset="graduation_year")
        .select("site_id", "graduation_year", "student_id")
        .distinct()
    )
    in_first_year = "array_contains(years, graduation_year + 1)"
    counts = (
        students.join(enrollment_years, "student_id", "left")
        .groupBy("site_id", "graduation_year")
        .agg(
            expr("count(*) AS students"),
            expr(
                "count_if(array_contains(autumns, graduation_year + 1)) AS first_fall"
            ),
            expr(f"count_if({in_first_year}) AS first_year"),
            expr(
                f"count_if({in_first_year} AND array_contains(years, graduation_year + 2)) AS returned"
            ),
        )
    )
    return counts.selectExpr(
        "*",
        "first_fall / students AS first_fall_rate",
        "first_year / students AS first_year_rate",
        "try_divide(returned, first_year) AS return_rate",
    )


def transfer_flows(sessions: Timelines) -> DataFrame:
    """Count moves between colleges after a transfer or degree, and how many end in graduation at the destination."""
    sessions_with_next = sessions.scan(
        SESSION_ORDER,
        to_nces_id=lead_measure("nces_id"),
        next_status=lead_measure("status"),
    ).rows
    transfers = sessions_with_next.filter(
        col("status").isin(TRANSFERRED, GRADUATED)
    ).filter("to_nces_id <> nces_id")
    return transfers.groupBy(col("nces_id").alias("from_nces_id"), "to_nces_id").agg(
        count("*").alias("moves"),
        count_distinct("student_id").alias("students"),
        count_if(col("status") == GRADUATED).alias("with_degree"),
        count_if(col("next_status") == GRADUATED).alias("graduated_there"),
        avg(datediff("next_start", "end_date")).alias("mean_gap_days"),
    )


def summarize_pathways(sessions: Timelines, degree_list: DataFrame) -> DataFrame:
    """Students by their route through college levels, such as ``2-year > 4-year``, and how each route ends.

    Only a student's changes of level are gathered, which are no more than the route's own text holds.
    """
    sessions_with_level = sessions.with_columns(
        level=coalesce("two_year_4_year", lit("Unknown"))
    )
    enriched_sessions = with_degree_type(
        sessions_with_level.scan(
            SESSION_ORDER, previous_level=lag_measure("level")
        ).rows,
        degree_list,
    )
    level_changes_sql = "collect_list(struct(start_date, session_id, level)) FILTER (WHERE NOT level <=> previous_level)"
    has_graduated = col("status") == GRADUATED
    student_pathways = enriched_sessions.groupBy(*sessions.keys).agg(
        expr(f"array_join(sort_array({level_changes_sql}).level, ' > ') AS pathway"),
        bool_or(has_graduated).alias("graduated"),
        bool_or(has_graduated & (col("degree_type") == BACHELORS)).alias("bachelors"),
        bool_or(col("status") == ATTENDING).alias("attending"),
    )
    return student_pathways.groupBy("pathway").agg(
        count("*").alias("students"),
        count_if("graduated").alias("graduated"),
        count_if("bachelors").alias("bachelors"),
        expr("count_if(attending AND NOT graduated) AS still_attending"),
    )
