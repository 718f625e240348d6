"""Named CRM queries. Each takes a SparkSession and the directory containing the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradtrail.defaults import RUN_DATE
from gradtrail.plans.crm import backup, derived_fields, enrollments, jobs
from gradtrail.plans.crm.duplicates import DeduplicatedCrm
from gradtrail.session import make_scratch_path
from gradtrail.sources.tables import Tables


def typed_enrollments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read enrollments, parsing dates in either supported format and converting blanks to null."""
    return enrollments.typed_enrollments(Tables(spark, data_dir)["crm_enrollments"])


def crm_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the enrollments whose foreign keys, dates or status would distort the merge or the report."""
    return enrollments.find_validation_errors(Tables(spark, data_dir).crm())


def crm_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct implausible degree types and report missing or stale fields for each enrollment."""
    return enrollments.check_enrollments(Tables(spark, data_dir).crm(), RUN_DATE)


def college_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each college's totals: attending, graduated, about to start, and left."""
    return derived_fields.compute_college_totals(Tables(spark, data_dir).crm())


def currently_enrolled_fix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each contact's "currently enrolled at" text and write back the changed values."""
    return jobs.fix_currently_enrolled(
        Tables(spark, data_dir).crm(), make_scratch_path(spark, "crm")
    )


def crm_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the three CRM tables as compressed CSV in a dated directory and verify the backup."""
    return backup.write_backup(
        Tables(spark, data_dir).crm(), make_scratch_path(spark, "backup"), RUN_DATE
    )


def school_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the three CRM tables partitioned by high school."""
    return jobs.extract_schools(
        Tables(spark, data_dir).crm(), make_scratch_path(spark, "extracts")
    )


def crm_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each student's duplicate contacts, remove duplicate enrollments, and write the deduplicated tables."""
    crm = Tables(spark, data_dir).crm()
    return DeduplicatedCrm(spark, make_scratch_path(spark, "crm")).deduplicate(
        crm.contacts, crm.enrollments
    )
