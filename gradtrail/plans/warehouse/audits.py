"""Reconcile registry data against the network's submission file and its CRM."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    lit,
    month,
    sequence,
    try_element_at,
    when,
)

from gradtrail.functions import check_dates
from gradtrail.functions.dates import (
    FIRST_MONTH_OF_ACADEMIC_YEAR,
    academic_year,
    compact_date,
)
from gradtrail.functions.text import blank_to_null, student_id
from gradtrail.operators.skew import broadcast_if_small
from gradtrail.operators.timelines import Timelines
from gradtrail.plans.crm.enrollments import typed_enrollments
from gradtrail.plans.importer.lookups import COLLEGE_CODE_COLUMN, with_college_lookup
from gradtrail.plans.report.alumni import (
    EARLIEST_CLASS,
    explode_check_dates,
    report_contacts,
)
from gradtrail.plans.report.standing import repartition_by_contact
from gradtrail.plans.warehouse.terms import AUTUMN, SPRING
from gradtrail.sources.snapshots import list_direct_snapshot_dates, is_legacy
from gradtrail.sources.tables import CrmTables
from gradtrail.vocabulary import EMPLOYMENT, STARTED_STATUSES


def reconcile_submission(
    submitted: DataFrame, detail: DataFrame, snapshot_date: date | None = None
) -> DataFrame:
    """Return one row per student in the ``submitted`` file or the registry's response, with the request's ``outcome``.

    The response is a single direct snapshot, the latest by default. ``last_found`` considers all snapshots from both
    feeds. The two sides are unioned and aggregated rather than joined, so a placeholder id does not become a hot key.
    """
    in_response = ~is_legacy() & col("snapshot_date").isin(
        [snapshot_date] if snapshot_date else list_direct_snapshot_dates(detail)[-1:]
    )
    found_on = when(col("record_found_y_n") == "Y", col("snapshot_date"))
    responses = detail.select(
        student_id().alias("student_id"),
        in_response.alias("returned"),
        found_on.alias("found_on"),
    )
    requests = submitted.select(
        "student_id",
        lit(True).alias("sent"),
        compact_date("graduation_date").alias("day"),
    )
    combined = requests.unionByName(responses, allowMissingColumns=True).filter(
        "student_id <> ''"
    )
    students = combined.groupBy("student_id").agg(
        F.max("day").alias("graduation_date"),
        count_if("sent").alias("submitted_rows"),
        count_if("returned").alias("returned_rows"),
        F.max("found_on").alias("last_found"),
        expr("bool_or(returned AND found_on IS NOT NULL) AS is_found"),
    )
    outcome_sql = """CASE WHEN submitted_rows = 0 THEN 'not submitted'
                      WHEN returned_rows = 0 THEN 'not returned'
                      WHEN is_found THEN 'found'
                      WHEN last_found IS NOT NULL THEN 'no longer found'
                      ELSE 'never found' END"""
    return (
        students.filter("submitted_rows + returned_rows > 0")
        .withColumn("outcome", expr(outcome_sql))
        .drop("is_found")
    )


def audit_against_crm(
    terms: DataFrame,
    college_list: DataFrame,
    crm: CrmTables,
    last_snapshot_date: date | None,
    run_date: date,
) -> DataFrame:
    """Compare enrollment and college between the warehouse's ``terms`` and the CRM, per graduate and semester.

    Semesters whose check date is after the registry's ``last_snapshot_date`` are excluded. Each side is pre-aggregated
    into one map per person, bounded in size by the calendar, so the per-semester rows are never shuffled.
    """
    alumni = report_contacts(crm.contacts, run_date).withColumn(
        "student_id", blank_to_null("network_student_id")
    )
    alumni = alumni.join(
        broadcast_if_small(_colleges_by_term(terms, college_list)), "student_id", "left"
    )
    alumni = repartition_by_contact(alumni).join(
        _colleges_by_check(crm, run_date), "contact_id", "left"
    )
    semesters = (
        explode_check_dates(alumni, run_date)
        .dropna(subset="semester")
        .filter(col("check_date") <= last_snapshot_date)
    )

    season = when(
        month("check_date") >= FIRST_MONTH_OF_ACADEMIC_YEAR, AUTUMN
    ).otherwise(SPRING)
    comparison = semesters.withColumn(
        "term", concat_ws(" ", season, academic_year("check_date"))
    ).withColumns(
        {
            "warehouse": try_element_at("by_term", "term"),
            "crm": try_element_at("by_check", "check_index"),
        }
    )
    return comparison.selectExpr(
        "contact_id",
        "semester",
        "check_date",
        "student_id",
        "term",
        "warehouse.nces_id AS warehouse_nces_id",
        "coalesce(crm.entries, 0) AS crm_rows",
        """CASE WHEN crm IS NULL THEN if(warehouse IS NULL, 'neither', 'warehouse only')
                WHEN warehouse IS NULL THEN 'crm only'
                WHEN array_contains(crm.colleges, warehouse.nces_id) THEN 'same college'
                WHEN warehouse.nces_id IS NULL OR size(crm.colleges) = 0 THEN 'unknown college'
                ELSE 'other college' END AS verdict""",
    )


def _colleges_by_term(terms: DataFrame, college_list: DataFrame) -> DataFrame:
    enriched_terms = with_college_lookup(
        terms.select(
            "student_id", "term", col("college_code").alias(COLLEGE_CODE_COLUMN)
        ),
        college_list,
    )
    by_term_sql = "map_from_entries(collect_list(struct(term, struct(listed.nces_id AS nces_id)))) AS by_term"
    return enriched_terms.groupBy("student_id").agg(expr(by_term_sql))


def _colleges_by_check(crm: CrmTables, run_date: date) -> DataFrame:
    accounts = broadcast_if_small(
        crm.accounts.select("account_id", blank_to_null("nces_id").alias("nces_id"))
    )
    is_college_enrollment = (
        col("status").isin(*STARTED_STATUSES)
        & ~col("degree_type").eqNullSafe(EMPLOYMENT)
        & isnotnull("start_date")
    )
    min_check = check_dates.first_check_index(EARLIEST_CLASS)
    max_check = check_dates.latest_check_index(run_date)
    first_check = greatest(check_dates.check_on_or_after("start_date"), lit(min_check))
    last_check = least(check_dates.check_on_or_before("end_date"), lit(max_check))
    enrollments = (
        typed_enrollments(crm.enrollments)
        .filter(is_college_enrollment)
        .join(accounts, "account_id", "left")
    )
    covered = enrollments.withColumn(
        "check_index",
        explode(when(first_check <= last_check, sequence(first_check, last_check))),
    )
    covered = covered.dropna(subset="contact_id").select(
        "contact_id", "check_index", "nces_id"
    )
    return (
        Timelines.of(covered, "contact_id").gathered().transform(_aggregate_checks).rows
    )


def _aggregate_checks(covered: DataFrame) -> DataFrame:
    checks = covered.groupBy("contact_id", "check_index").agg(
        expr("struct(count(*) AS entries, collect_set(nces_id) AS colleges) AS crm")
    )
    by_check_sql = (
        "map_from_entries(collect_list(struct(check_index, crm))) AS by_check"
    )
    return checks.groupBy("contact_id").agg(expr(by_check_sql))
