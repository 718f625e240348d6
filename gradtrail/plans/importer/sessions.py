"""Group a student's contiguous terms and awards at one college into sessions and derive each session's status."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    substring,
    when,
)

from gradtrail.defaults import GAP_DAYS
from gradtrail.functions.dates import compact_date
from gradtrail.functions.text import blanks_to_null
from gradtrail.operators.slices import (
    lead_measure,
    group_max,
    max_before,
    lag_measure,
    sum_before,
)
from gradtrail.operators.timelines import Timelines
from gradtrail.plans.importer import lookups
from gradtrail.session import checkpoint
from gradtrail.vocabulary import (
    ASSOCIATES_OR_CERTIFICATE,
    ATTENDING,
    BACHELORS,
    GRADUATED,
    TRANSFERRED,
    WITHDREW,
)

# Sessionization is partitioned by student, gap threshold and snapshot, so one pass can process several of each.
TIMELINE_KEYS = ("student_id", "gap_days", "verified_date")
SESSION_ORDER = ("start_date", "session_id")

FIRST_ROW_COLUMNS = (
    "hs_class",
    "college_name",
    "two_year_4_year",
    "last_name",
    "first_name",
)
MAX_AGG_COLUMNS = (
    "end_date",
    "graduated",
    "degree_title",
    "major",
    "enrollment_status",
)


def import_rows(snapshot: DataFrame, college_list: DataFrame) -> DataFrame:
    """Derive the student id, high school class, federal college id and parsed dates for each raw row."""
    return lookups.with_college_lookup(blanks_to_null(snapshot), college_list).select(
        "row_id",
        expr(
            "nullif(left(your_unique_identifier, length(your_unique_identifier) - 1), '') AS student_id"
        ),
        substring("high_school_grad_date", 1, 4).alias("hs_class"),
        "listed.nces_id",
        "listed.college_name",
        compact_date("enrollment_begin").alias("start_date"),
        compact_date("enrollment_end").alias("end_date"),
        compact_date("graduation_date").alias("grad_date"),
        "last_name",
        "first_name",
        "record_found_y_n",
        "two_year_4_year",
        "enrollment_status",
        "graduated",
        "degree_title",
        "major",
        lookups.COLLEGE_CODE_COLUMN,
        col("snapshot_date").alias("verified_date"),
    )


def _with_validation_errors(rows: DataFrame) -> DataFrame:
    """Drop "student not found" rows, use ``grad_date`` as an award's dates, and set ``problem`` on invalid rows."""
    dated = rows.filter("record_found_y_n IS DISTINCT FROM 'N'").withColumns(
        {
            "start_date": coalesce("start_date", "grad_date"),
            "end_date": expr("if(start_date IS NULL, grad_date, end_date)"),
        }
    )
    problem = """CASE WHEN student_id IS NULL THEN 'no student id'
                      WHEN nces_id IS NULL THEN 'unknown college'
                      WHEN end_date IS NULL THEN 'unusable dates' END"""
    return dated.withColumn("problem", expr(problem))


def filter_valid_rows(rows: DataFrame) -> DataFrame:
    """Return the valid import rows. These are sessionized only if the registry confirms the student."""
    return _with_validation_errors(rows).filter("problem IS NULL").drop("problem")


def filter_invalid_rows(rows: DataFrame) -> DataFrame:
    """Return the import rows that cannot be sessionized, with the reason in ``problem``."""
    return _with_validation_errors(rows).dropna(subset="problem")


def _prepare_session_input(rows: DataFrame) -> DataFrame:
    """Null ``nces_id`` on invalid rows so they sort separately. They are kept as they may still confirm a student."""
    rows = _with_validation_errors(rows).dropna(subset="student_id")
    return rows.withColumn("nces_id", expr("if(problem IS NULL, nces_id, NULL)"))


def sessionize(
    rows: DataFrame, gap_thresholds: Sequence[int] = (GAP_DAYS,)
) -> Timelines:
    """Group import rows into sessions, once for each gap threshold in days (column ``gap_days``).

    A row starts a new session if the gap since the previous row's end exceeds the threshold, or if it is
    a non-award row following an award. Students the registry never confirmed are excluded.
    """
    timelines = Timelines.of(
        rows.withColumn("gap_days", explode(lit(list(gap_thresholds)))), *TIMELINE_KEYS
    )
    new_session_flag = expr(
        """if(datediff(start_date, previous_end) > gap_days
                         OR (previous_award IS NOT NULL AND grad_date IS NULL), 1, 0)"""
    )
    timelines = timelines.transform(_prepare_session_input).scan(
        ["nces_id", "start_date", "row_id"],
        confirmed=group_max(col("record_found_y_n") == "Y"),
        previous_end=lag_measure("end_date"),
        previous_award=lag_measure("grad_date"),
        then={
            "opened_before": sum_before(new_session_flag),
            "position": sum_before(lit(1)),
        },
    )
    return timelines.with_columns(
        session_no=col("opened_before") + new_session_flag
    ).transform(_aggregate_sessions)


def _aggregate_sessions(rows: DataFrame) -> DataFrame:
    return (
        rows.filter("confirmed AND nces_id IS NOT NULL")
        .groupBy(*TIMELINE_KEYS, "nces_id", "session_no")
        .agg(
            min_by("row_id", "position").alias("session_id"),
            *(min_by(name, "position").alias(name) for name in FIRST_ROW_COLUMNS),
            F.min("start_date").alias("start_date"),
            *(F.max(name).alias(name) for name in MAX_AGG_COLUMNS),
            max_by("enrollment_status", "position").alias("last_status"),
            count("*").alias("source_rows"),
        )
        .drop("session_no")
    )


def _anchors_sql(sessions_sql: str, end_field: str) -> str:
    """Build SQL to select anchors from sorted sessions: the first, then each starting after the last anchor ends."""
    return f"""aggregate({sessions_sql}, slice({sessions_sql}, 1, 1), (anchors, day) ->
                   if(day.start_date > element_at(anchors, -1).{end_field}, array_append(anchors, day), anchors))"""


def _with_anchor_rows(sessions: DataFrame) -> DataFrame:
    """Add a marker row with ``anchor_end`` that sorts directly after each anchor session, without a shuffle."""
    session_struct = struct(
        *SESSION_ORDER, *sessions.drop(*TIMELINE_KEYS, *SESSION_ORDER).columns
    )
    students = sessions.groupBy(*TIMELINE_KEYS).agg(
        sort_array(collect_list(session_struct)).alias("own")
    )
    students = students.withColumn(
        "anchors",
        expr(_anchors_sql("filter(own, s -> s.start_date <= s.end_date)", "end_date")),
    )
    exploded = students.selectExpr(
        *TIMELINE_KEYS,
        "size(own) AS sessions",
        "posexplode(concat(own, anchors)) AS (place, session)",
    )
    is_marker = col("place") >= col("sessions")
    end_columns = {
        "anchor_end": when(is_marker, col("end_date")),
        "end_date": when(~is_marker, col("end_date")),
    }
    return (
        exploded.select(*TIMELINE_KEYS, "place", "sessions", "session.*")
        .withColumns(end_columns)
        .drop("place", "sessions")
    )


def _with_anchor_rows_by_day(sessions: DataFrame) -> DataFrame:
    """Add anchor marker rows for students with too many sessions to collect into one array.

    Anchor selection is sequential, but only each day's first session with ``start_date <= end_date`` can affect
    later sessions. This bounds the collected array to one entry per calendar day.
    """
    sessions = checkpoint(sessions)
    first_per_day = (
        sessions.filter("start_date <= end_date")
        .groupBy(*TIMELINE_KEYS, "start_date")
        .agg(
            expr(
                "min(struct(start_date, session_id, end_date AS anchor_end)) AS session"
            )
        )
    )
    candidates = first_per_day.groupBy(*TIMELINE_KEYS).agg(
        sort_array(collect_list("session")).alias("days")
    )
    anchors = candidates.selectExpr(
        *TIMELINE_KEYS, f"inline({_anchors_sql('days', 'anchor_end')})"
    )
    return sessions.unionByName(anchors, allowMissingColumns=True)


def with_session_status(sessions: Timelines) -> Timelines:
    """Add ``status``: graduated, attending, transferred or withdrew.

    Leaving counts as a transfer if an overlapping anchor session ends later, or the next session starts within the gap.
    """
    sessions = (
        sessions.transform(_with_anchor_rows, _with_anchor_rows_by_day)
        .scan([*SESSION_ORDER, "end_date"], covered_until=max_before("anchor_end"))
        .transform(lambda rows: rows.filter("anchor_end IS NULL").drop("anchor_end"))
        .scan(SESSION_ORDER, next_start=lead_measure("start_date"))
    )
    has_left = expr(
        "last_status <=> 'W' OR datediff(verified_date, end_date) > gap_days"
    )
    is_transfer = expr(
        "(start_date <= covered_until AND end_date < covered_until) OR datediff(next_start, end_date) <= gap_days"
    )
    status = (
        when(col("graduated") == "Y", GRADUATED)
        .when(~has_left, ATTENDING)
        .when(is_transfer, TRANSFERRED)
    )
    return sessions.with_columns(status=status.otherwise(WITHDREW))


def with_degree_type(sessions: DataFrame, degree_list: DataFrame) -> DataFrame:
    """Look up ``degree_type`` by title. Infer it for unmatched titles and default by college type for null titles."""
    default_type = when(col("two_year_4_year").startswith("4"), BACHELORS).otherwise(
        ASSOCIATES_OR_CERTIFICATE
    )
    degree_type = (
        when(isnull("degree_title"), default_type)
        .when(isnull("listed"), lookups.guessed_type())
        .otherwise(col("listed.degree_type"))
    )
    degree_lookup = lookups.deduplicate_lookup(
        degree_list, "degree_title", "degree_type"
    )
    return (
        sessions.join(degree_lookup, "degree_title", "left")
        .withColumn("degree_type", degree_type)
        .drop("listed")
    )


def compare_gap_thresholds(rows: DataFrame, gap_thresholds: Sequence[int]) -> DataFrame:
    """Count sessions, students and total days by gap threshold and status, in one pass over the import rows."""
    return (
        with_session_status(sessionize(rows, gap_thresholds))
        .rows.groupBy("gap_days", "status")
        .agg(
            count("*").alias("sessions"),
            count_distinct("student_id").alias("students"),
            F.sum(datediff("end_date", "start_date")).alias("total_days"),
        )
    )
