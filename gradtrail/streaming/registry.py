"""Streaming aggregations over registry snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    element_at,
    expr,
    inline,
    lit,
    struct,
    when,
)

from gradtrail.defaults import GAP_DAYS
from gradtrail.functions.dates import compact_date
from gradtrail.functions.text import blanks_to_null, student_id
from gradtrail.operators.intervals import merge_intervals
from gradtrail.plans.importer.lookups import (
    COLLEGE_CODE_COLUMN,
    find_unmatched_colleges,
)
from gradtrail.streaming.live_table import StreamingAggregateTable

# Overall student standings, from lowest precedence (the default) to highest.
STANDINGS = ("Not found", "Left", "Attending", "Graduated")


def _to_observations(rows: DataFrame, *columns: Column | str) -> DataFrame:
    """Select ``columns``, setting ``first_seen`` and ``last_seen`` to the snapshot date and ``reports`` to 1."""
    seen_date_cols = (
        col("snapshot_date").alias("first_seen"),
        col("snapshot_date").alias("last_seen"),
    )
    return blanks_to_null(rows).select(*columns, *seen_date_cols, expr("1L AS reports"))


def _build_observation_aggs() -> list[Column]:
    return [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("reports").alias("reports"),
    ]


def _build_latest_value_aggs(*column_names: str) -> list[Column]:
    """Build aggregates that select the latest snapshot's last row, keeping ``row_id`` to break ties in later merges."""
    return [
        expr(f"max_by({name}, struct(last_seen, row_id)) AS {name}")
        for name in (*column_names, "row_id")
    ]


def _filter_rows_with_student_id(rows: DataFrame) -> DataFrame:
    return rows.filter("your_unique_identifier <> ''")


def _extract_term_observations(rows: DataFrame) -> DataFrame:
    terms_df = _filter_rows_with_student_id(rows).filter(
        f"graduated = 'N' AND {COLLEGE_CODE_COLUMN} <> ''"
    )
    date_cols = compact_date("enrollment_begin").alias("begin_date"), compact_date(
        "enrollment_end"
    ).alias("end_date")
    # Filters are not pushed below a generator, so each date is parsed once rather than once per condition.
    parsed_df = terms_df.select("*", inline(array(struct(*date_cols))))
    columns = (
        student_id().alias("student_id"),
        COLLEGE_CODE_COLUMN,
        "begin_date",
        "end_date",
        "enrollment_status",
        "row_id",
    )
    return _to_observations(parsed_df.dropna(subset="begin_date"), *columns)


def build_term_history_table() -> StreamingAggregateTable:
    """Build a table with one row per term, using values from the latest snapshot that reports it."""

    def combine(terms_df: DataFrame) -> DataFrame:
        return terms_df.groupBy("student_id", COLLEGE_CODE_COLUMN, "begin_date").agg(
            *_build_latest_value_aggs("end_date", "enrollment_status"),
            *_build_observation_aggs(),
        )

    return StreamingAggregateTable(
        "terms", _extract_term_observations, combine, "student_id"
    )


def stays(gap_days: int = GAP_DAYS) -> StreamingAggregateTable:
    """Build a table with one row per continuous enrollment period for each student and college.

    A late-arriving term that bridges the gap between two periods merges them.
    """

    def summarise(rows: DataFrame) -> DataFrame:
        return (
            _extract_term_observations(rows)
            .filter("begin_date <= end_date")
            .withColumnRenamed("begin_date", "start_date")
        )

    def combine(intervals_df: DataFrame) -> DataFrame:
        return merge_intervals(
            intervals_df,
            ["student_id", COLLEGE_CODE_COLUMN],
            gap_days,
            {"last_seen": F.max, "reports": F.sum},
        )

    return StreamingAggregateTable("stays", summarise, combine, "student_id")


def build_student_standings_table(gap_days: int = GAP_DAYS) -> StreamingAggregateTable:
    """Build a table of each student's overall standing as of the latest snapshot they appear in."""
    not_found, left, attending, graduated = STANDINGS

    def summarise(rows: DataFrame) -> DataFrame:
        rows = _filter_rows_with_student_id(rows).withColumn(
            "last_end", compact_date("enrollment_end")
        )
        is_current = expr(
            f"NOT enrollment_status <=> 'W' AND datediff(snapshot_date, last_end) <= {gap_days}"
        )
        standing = (
            when(col("graduated") == "Y", graduated)
            .when(is_current, attending)
            .when(col("record_found_y_n") == "Y", left)
            .otherwise(not_found)
        )
        return rows.select(
            student_id().alias("student_id"),
            col("snapshot_date").alias("as_of"),
            standing.alias("standing"),
            "last_end",
            expr("1L AS current_rows"),
        )

    def combine(students_df: DataFrame) -> DataFrame:
        precedence = lit(list(STANDINGS))
        top_standing = element_at(
            precedence, F.max(array_position(precedence, col("standing"))).cast("int")
        )
        per_snapshot_df = students_df.groupBy("student_id", "as_of").agg(
            top_standing.alias("standing"),
            F.max("last_end").alias("last_end"),
            F.sum("current_rows").alias("current_rows"),
        )
        latest = F.max(struct("as_of", "standing", "last_end", "current_rows"))
        return (
            per_snapshot_df.groupBy("student_id")
            .agg(latest.alias("latest"))
            .select("student_id", "latest.*")
        )

    return StreamingAggregateTable("students", summarise, combine, "student_id")


def unknown_colleges(college_list_df: DataFrame) -> StreamingAggregateTable:
    """Build a table with one row per college code that was missing from the college list at processing time."""

    def summarise(rows: DataFrame) -> DataFrame:
        codes_df = _to_observations(
            rows.filter(col(COLLEGE_CODE_COLUMN) != ""),
            COLLEGE_CODE_COLUMN,
            "college_name",
            "row_id",
        )
        return find_unmatched_colleges(codes_df, college_list_df)

    def combine(codes_df: DataFrame) -> DataFrame:
        return codes_df.groupBy(COLLEGE_CODE_COLUMN).agg(
            *_build_latest_value_aggs("college_name"), *_build_observation_aggs()
        )

    return StreamingAggregateTable(
        "unknown_colleges", summarise, combine, COLLEGE_CODE_COLUMN
    )
