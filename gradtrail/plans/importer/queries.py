"""Named queries for importing the latest snapshot. Each takes a SparkSession and the input table directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradtrail.plans.importer import lookups, sessions
from gradtrail.plans.importer.jobs import RegistryImport
from gradtrail.session import make_scratch_path
from gradtrail.sources.tables import Tables

COMPARED_GAPS = (40, 131, 365)


def _load_latest_import(spark: SparkSession, data_dir: str) -> RegistryImport:
    return RegistryImport.of_newest_snapshot(Tables(spark, data_dir))


def registry_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the snapshot into CRM enrollment records: validate, sessionize, assign statuses and join CRM ids."""
    return _load_latest_import(spark, data_dir).run(
        Tables(spark, data_dir).crm(), make_scratch_path(spark, "import")
    )


def missing_colleges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the college codes with no lookup match on either the branch or the main-campus key."""
    return _load_latest_import(spark, data_dir).write_missing_colleges(
        make_scratch_path(spark, "import")
    )


def missing_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the degree titles missing from the degree lookup, each with an inferred type."""
    return _load_latest_import(spark, data_dir).write_missing_degrees(
        make_scratch_path(spark, "import")
    )


def import_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshot rows with student id, high school class, federal college id and parsed dates."""
    return (
        _load_latest_import(spark, data_dir)
        .rows()
        .drop(lookups.COLLEGE_CODE_COLUMN, "verified_date")
    )


def import_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that fail import validation, each with the reason."""
    invalid_rows = sessions.filter_invalid_rows(
        _load_latest_import(spark, data_dir).rows()
    )
    return invalid_rows.select(
        "row_id", "student_id", lookups.COLLEGE_CODE_COLUMN, "problem"
    )


def import_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine a student's contiguous terms and awards at one college into sessions."""
    return (
        _load_latest_import(spark, data_dir)
        .sessions()
        .rows.select(
            "session_id",
            "student_id",
            "nces_id",
            *sessions.FIRST_ROW_COLUMNS,
            "start_date",
            *sessions.MAX_AGG_COLUMNS,
            "last_status",
            "source_rows",
        )
    )


def import_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each session's status (graduated, attending, transferred or withdrew) and degree type."""
    latest_import = _load_latest_import(spark, data_dir)
    return sessions.with_degree_type(
        latest_import.sessions_with_status().rows, latest_import.degree_list
    ).select(
        "session_id",
        "student_id",
        "nces_id",
        "start_date",
        "end_date",
        "verified_date",
        "status",
        "degree_type",
    )


def gap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session statuses under short, default and long gap thresholds."""
    return sessions.compare_gap_thresholds(
        _load_latest_import(spark, data_dir).rows(), COMPARED_GAPS
    )
