"""Named streaming queries. Each takes a SparkSession and an input directory, and processes all available data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradtrail.session import make_scratch_path
from gradtrail.sources.tables import Tables
from gradtrail.streaming import registry
from gradtrail.streaming.contacts import currently_enrolled
from gradtrail.streaming.inbox import StreamingInbox
from gradtrail.streaming.live_table import StreamingAggregateTable


def _run_streaming_aggregation(
    spark: SparkSession,
    data_dir: str,
    table: StreamingAggregateTable,
    source: str = "registry_detail",
) -> DataFrame:
    return table.catch_up(
        Tables(spark, data_dir).stream(source), make_scratch_path(spark, "live")
    )


def stream_snapshot_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest detail files and return the load log. A redelivered file supersedes its previous version."""
    return StreamingInbox(spark, make_scratch_path(spark, "live")).catch_up(
        Tables(spark, data_dir).stream("delivered_files")
    )


def stream_spell_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate terms across snapshots, keeping the latest version of each."""
    return _run_streaming_aggregation(
        spark, data_dir, registry.build_term_history_table()
    ).drop("row_id")


def stream_enrollment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain continuous enrollment periods per student and college."""
    return _run_streaming_aggregation(spark, data_dir, registry.stays())


def stream_student_standing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each student's latest overall standing."""
    return _run_streaming_aggregation(
        spark, data_dir, registry.build_student_standings_table()
    )


def stream_unknown_colleges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report college codes missing from the college list, so they can be added before the next import."""
    unmatched_df = _run_streaming_aggregation(
        spark,
        data_dir,
        registry.unknown_colleges(Tables(spark, data_dir)["college_list"]),
    )
    return unmatched_df.drop("row_id").withColumnRenamed("reports", "row_count")


def stream_currently_enrolled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each contact's "currently enrolled at" field as enrollments arrive."""
    tables = Tables(spark, data_dir)
    table = currently_enrolled(tables["crm_contacts"], tables["crm_accounts"])
    contacts_df = _run_streaming_aggregation(spark, data_dir, table, "crm_enrollments")
    return contacts_df.select(
        "contact_id", "attending_count", "enrolled_at", "last_change"
    )
