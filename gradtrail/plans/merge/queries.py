"""Named queries for merging the latest snapshot into the CRM. Each takes a SparkSession and the input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradtrail.defaults import RUN_DATE
from gradtrail.plans.crm.stored_copy import StoredContacts, StoredEnrollments
from gradtrail.plans.importer.jobs import RESULT_FILE, RegistryImport
from gradtrail.plans.merge import assignment, jobs, matches, notes
from gradtrail.plans.merge.catch_up import CatchUp
from gradtrail.session import checkpoint, make_scratch_path
from gradtrail.sources.store import publish
from gradtrail.sources.tables import CrmTables, Tables


def _load_merge_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, CrmTables]:
    tables = Tables(spark, data_dir)
    crm = tables.crm()
    return (
        checkpoint(
            RegistryImport.of_newest_snapshot(tables)
            .records(crm)
            .drop("first_name", "last_name")
        ),
        crm,
    )


def _load_match_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return matches.reconcile(*_load_merge_inputs(spark, data_dir))


def crm_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile imported and CRM enrollments, and write the update, insert, review and debug files."""
    tables = Tables(spark, data_dir)
    crm = tables.crm()
    imported = RegistryImport.of_newest_snapshot(tables).records(crm)
    return jobs.run_merge(imported, crm, make_scratch_path(spark, "merge"), RUN_DATE)


def merge_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the CRM enrollments in scope for the merge: those of the high school classes covered by the import."""
    tables = Tables(spark, data_dir)
    return matches.get_in_scope_enrollments(
        RegistryImport.of_newest_snapshot(tables).sessions().rows, tables.crm()
    )


def merge_class_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count imported sessions and CRM enrollments for each high school class covered by the import."""
    tables = Tables(spark, data_dir)
    sessions = RegistryImport.of_newest_snapshot(tables).sessions().rows
    return matches.compute_class_coverage(
        checkpoint(sessions.select("hs_class")), tables.crm()
    )


def match_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and rank candidate pairs of imported and CRM enrollments for the same student and college."""
    imported, crm = _load_merge_inputs(spark, data_dir)
    return assignment.build_candidate_pairs(
        imported, checkpoint(matches.get_in_scope_enrollments(imported, crm))
    )


def match_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match imported and CRM enrollments one-to-one, applying the rules in priority order."""
    imported, crm = _load_merge_inputs(spark, data_dir)
    return assignment.assign_matches(
        imported, checkpoint(matches.get_in_scope_enrollments(imported, crm))
    )


def match_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each match case occurs."""
    return matches.case_counts(_load_match_table(spark, data_dir))


def degree_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decide for each matched pair whether to keep the CRM degree type or replace it with the imported one."""
    return matches.get_degree_decisions(_load_match_table(spark, data_dir))


def enrollment_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the new field values for existing CRM enrollments."""
    return matches.enrollment_updates(_load_match_table(spark, data_dir))


def new_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List imported enrollments missing from the CRM."""
    return matches.new_enrollments(_load_match_table(spark, data_dir))


def unmatched_crm_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """List in-scope CRM enrollments with no registry match, for staff to verify against another source."""
    return matches.get_unmatched_enrollments(_load_match_table(spark, data_dir))


def near_match_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build review flags for pairs with matching start dates but a different status or degree type."""
    return notes.build_review_flags(
        _load_match_table(spark, data_dir), notes.near_match_note()
    )


def date_conflict_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build review flags for matched pairs whose start dates are far apart or missing."""
    return notes.build_review_flags(
        _load_match_table(spark, data_dir), notes.date_conflict_note()
    )


def one_sided_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build review flags for enrollments that exist only in the registry or only in the CRM."""
    return notes.build_review_flags(
        _load_match_table(spark, data_dir), notes.one_sided_note(RUN_DATE)
    )


def contact_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate review notes by contact and flag those contacts in a stored copy of the contact table."""
    contacts = StoredContacts(
        spark, make_scratch_path(spark, "crm"), Tables(spark, data_dir)["crm_contacts"]
    )
    return jobs.mark_for_review(_load_match_table(spark, data_dir), contacts, RUN_DATE)


def status_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the import and merge output files, then add the full-time or part-time code to the latest of them."""
    imported, crm = _load_merge_inputs(spark, data_dir)
    output_dir = make_scratch_path(spark, "merge")
    change_files = jobs.build_change_files(
        checkpoint(matches.reconcile(imported, crm)), RUN_DATE
    )
    return jobs.attach_status(
        publish(spark, output_dir, {RESULT_FILE: imported, **change_files})[
            RESULT_FILE
        ].read(),
        output_dir,
    )


def crm_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the merge results into a stored copy of the enrollment table."""
    match_table = checkpoint(_load_match_table(spark, data_dir))
    stored_enrollments = StoredEnrollments(
        spark,
        make_scratch_path(spark, "crm"),
        Tables(spark, data_dir)["crm_enrollments"],
    )
    stored_enrollments.apply(
        matches.enrollment_updates(match_table), matches.new_enrollments(match_table)
    )
    return stored_enrollments.read()


def crm_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a copy of the CRM by incrementally importing, merging and applying each direct snapshot in order."""
    tables = Tables(spark, data_dir)
    backfill = CatchUp(spark, make_scratch_path(spark, "catch-up"))
    return backfill.run(
        tables["registry_detail"],
        tables["college_list"],
        tables["degree_list"],
        tables.crm(),
    )
