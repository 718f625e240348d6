"""Jobs for the end-to-end CRM update, its impact report, and the subgroup outcomes report."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnull

from gradtrail.defaults import GAP_DAYS
from gradtrail.plans.crm.stored_copy import StoredEnrollments
from gradtrail.plans.importer.jobs import RegistryImport
from gradtrail.plans.merge import matches
from gradtrail.plans.outcomes.subgroups import subgroup_outcomes
from gradtrail.plans.report.alumni import explode_check_dates
from gradtrail.plans.report.jobs import build_contact_histories
from gradtrail.plans.report.standing import with_history, with_standing
from gradtrail.plans.warehouse.jobs import Warehouse
from gradtrail.session import read_with_small_splits
from gradtrail.sources.snapshots import filter_direct_rows, list_direct_snapshot_dates
from gradtrail.sources.store import StoredTable
from gradtrail.sources.tables import CrmTables, Tables


def persistence_shift(
    crm: CrmTables, merged_enrollments: DataFrame, run_date: date
) -> DataFrame:
    """Count students in college before and after a CRM merge, per high school class and semester."""
    # Inserted rows have no id yet but must rank as the latest CRM records.
    precedence = [isnull("enrollment_id"), "enrollment_id", "session_id"]
    contacts = build_contact_histories(crm, run_date).withColumnRenamed(
        "history", "history_before"
    )
    semesters = explode_check_dates(
        with_history(contacts, merged_enrollments, run_date, precedence), run_date
    )
    standing_before = with_standing(
        semesters.dropna(subset="semester"), "history_before"
    )
    comparison = with_standing(
        standing_before.select(
            *semesters.columns, col("in_college").alias("was_in_college")
        )
    )
    return comparison.groupBy("hs_class", "semester").agg(
        expr("count(*) AS students"),
        expr("count_if(was_in_college) AS in_college_before"),
        expr("count_if(in_college) AS in_college_after"),
        expr("count_if(in_college AND NOT was_in_college) AS gained"),
        expr("count_if(was_in_college AND NOT in_college) AS lost"),
    )


def update_crm(
    tables: Tables, output_dir: str, run_date: date, gap_days: int = GAP_DAYS
) -> DataFrame:
    """Import and reconcile the latest snapshot, upsert it into a stored CRM copy, and return ``persistence_shift``.

    Each stage is materialized in a directory named after the snapshot and parameters. A rerun with the same
    snapshot and parameters resumes after the last completed stage.
    """
    spark = tables.spark
    crm = tables.crm()
    detail = tables["registry_detail"]
    snapshot_dates = list_direct_snapshot_dates(detail)[-1:]
    run_dir = f"{output_dir}/snapshot_{snapshot_dates[0] if snapshot_dates else 'none'}_run_{run_date}_gap_{gap_days}"

    def load_or_build(stage_name: str, build: Callable[[], DataFrame]) -> DataFrame:
        table = StoredTable(spark, f"{run_dir}/{stage_name}")
        if not table.exists():
            table.replace(build())
        return table.read()

    import_job = RegistryImport(
        filter_direct_rows(detail, snapshot_dates),
        tables["college_list"],
        tables["degree_list"],
        gap_days,
    )
    imported = load_or_build("imported", lambda: import_job.records(crm))
    match_table = load_or_build("matched", lambda: matches.reconcile(imported, crm))
    stored_enrollments = StoredEnrollments(spark, run_dir, crm.enrollments)
    if not stored_enrollments.is_at("merged"):
        stored_enrollments.apply(
            matches.enrollment_updates(match_table),
            matches.new_enrollments(match_table),
            tag="merged",
        )
    return load_or_build(
        "persistence_shift",
        lambda: persistence_shift(crm, stored_enrollments.read(), run_date),
    )


def report_subgroups(warehouse: Warehouse) -> DataFrame:
    """Compute ``subgroup_outcomes`` for a published warehouse, first publishing ``earned_degrees`` if it is missing."""
    profiles = warehouse.table("graduate_profiles").read()
    degrees_table = warehouse.table("earned_degrees")
    if not degrees_table.exists():
        warehouse.publish_degrees(
            warehouse.table("raw").read(), profiles, awards_only=True
        )
    path = warehouse.table("college_enrollments").path
    enrollments = read_with_small_splits(
        warehouse.spark, lambda spark: StoredTable(spark, path).read()
    )
    return subgroup_outcomes(profiles, enrollments, degrees_table.read())
