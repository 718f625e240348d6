"""Jobs that write the persistence report and the alumni lists."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, concat_ws, dense_rank, desc, lit, lower, nullif

from gradtrail.functions.check_dates import count_class_semesters
from gradtrail.functions.text import folder_name
from gradtrail.plans.crm.enrollments import typed_enrollments
from gradtrail.plans.report import alumni, cohorts, details
from gradtrail.plans.report.standing import (
    repartition_by_contact,
    compute_standings,
    with_history,
)
from gradtrail.session import checkpoint, run_concurrently, get_shuffle_partitions
from gradtrail.sources.store import StoredTable, publish, write_table
from gradtrail.sources.tables import CrmTables

COHORT_SUMMARY_FILE = "cohort_summary.csv"


class Report(NamedTuple):
    """Summary tables returned after writing a report."""

    overview: DataFrame
    status_summary: DataFrame


def build_contact_histories(crm: CrmTables, run_date: date) -> DataFrame:
    """Return the report's contacts with their enrollment histories."""
    return with_history(
        alumni.report_contacts(crm.contacts, run_date),
        typed_enrollments(crm.enrollments),
        run_date,
    )


def _count_semesters_by_class(df: DataFrame, run_date: date) -> dict[int, int]:
    """Count semesters to date per class. Classes are years since 1900, so collecting them to the driver is safe."""
    classes = sorted(row.hs_class for row in df.select("hs_class").distinct().collect())
    return {hs_class: count_class_semesters(hs_class, run_date) for hs_class in classes}


def write_student_sheets(
    standings: DataFrame,
    accounts: DataFrame,
    output_dir: str,
    run_date: date,
    verbose: bool = False,
) -> DataFrame:
    """Write one wide-format sheet per class, with a group of columns for each semester.

    The ``student_details`` table is partitioned by class, so each sheet reads and sorts only its own partition.
    Returns all classes in one DataFrame, with enough semester columns for the oldest class.
    """
    students = details.student_details(standings, accounts).drop(
        *(() if verbose else details.VERBOSE_COLUMNS)
    )
    stored_details = write_table(
        f"{output_dir}/student_details", students, ["hs_class"]
    )
    semester_counts = _count_semesters_by_class(stored_details, run_date)
    sheets = {
        f"student_sheets/{hs_class}.csv": details.pivot_semesters(
            stored_details.filter(col("hs_class") == hs_class).sort(
                *details.alumni_sort_order()
            ),
            count,
        )
        for hs_class, count in semester_counts.items()
    }
    publish(standings.sparkSession, output_dir, sheets)
    return details.pivot_semesters(
        stored_details, max(semester_counts.values(), default=0)
    )


def _write_cohort_sheets(
    standings: DataFrame, output_dir: str, run_date: date, by_school: bool
) -> Report:
    counts = checkpoint(cohorts.count_standings(standings))
    semester_shares, (has_multiple_schools, oldest_class) = run_concurrently(
        standings.sparkSession,
        lambda: checkpoint(cohorts.overview(counts, by_school)),
        lambda: counts.selectExpr(
            "min(high_school) < max(high_school)", "min(hs_class)"
        ).first(),
    )
    report = Report(semester_shares, cohorts.status_summary(counts, by_school))
    if by_school and not has_multiple_schools:
        by_school, semester_shares = False, cohorts.overview(counts, by_school=False)

    semester_indices = range(
        0 if oldest_class is None else count_class_semesters(oldest_class, run_date)
    )
    semester_exprs = (
        f"get(shares, {index}) AS semester_{index + 1}" for index in semester_indices
    )
    wide_overview = cohorts.build_overview_series(semester_shares).selectExpr(
        *cohorts.COHORT_KEY, "measure", "students", *semester_exprs
    )
    sort_keys = ("hs_class", "is_total", "high_school")

    def sort_into_single_partition(df: DataFrame, *leading_keys: str) -> DataFrame:
        return df.repartition(1).sortWithinPartitions(*leading_keys, *sort_keys)

    sheets = {
        "overview.csv": sort_into_single_partition(
            wide_overview.filter("measure = 'BA/AA'")
        ),
        "overview_4yr.csv": sort_into_single_partition(
            wide_overview.filter("measure = 'BA'")
        ),
        "graduation_summary.csv": sort_into_single_partition(
            cohorts.graduation_milestones(counts, by_school), "years_out"
        ),
        COHORT_SUMMARY_FILE: _with_unique_sheet_names(
            cohorts.status_summary(counts, by_school)
        ),
    }
    publish(
        standings.sparkSession, output_dir, sheets, {COHORT_SUMMARY_FILE: ["sheet"]}
    )
    return report


def _with_unique_sheet_names(summary: DataFrame) -> DataFrame:
    """Add a unique ``sheet`` name per class and school. When labels collide, all but the first get a numeric suffix."""
    labelled = summary.withColumn(
        "sheet", folder_name(details.sheet_label())
    ).withColumn("label", lower("sheet"))
    # The output is many small files, so repartition by label to write them in parallel.
    labelled = labelled.repartition(
        get_shuffle_partitions(summary.sparkSession), "label"
    )
    label_rank = dense_rank().over(
        Window.partitionBy("label").orderBy(desc("is_total"), "high_school")
    )
    # Labels never contain a dot, so a suffixed name cannot collide with another sheet name.
    sheet_name = concat_ws(".", "sheet", nullif(label_rank, lit(1)))
    return (
        labelled.withColumn("sheet", sheet_name)
        .drop("label")
        .sortWithinPartitions("sheet", "check_date")
    )


def write_report(
    crm: CrmTables,
    output_dir: str,
    run_date: date,
    schools: Sequence[str] | None = None,
    summary_mode: bool = False,
    verbose: bool = False,
) -> Report:
    """Write the overviews, the graduation summary, a summary per class and school, and the student sheets.

    ``schools`` limits the report to those high schools. The per-school breakdown is omitted in ``summary_mode``
    or when a single school is requested. The written sheets also omit it if the data contains only one school.
    ``verbose`` adds persistence metrics to the student sheets.
    """
    if schools is not None:
        crm = alumni.filter_by_schools(crm, schools)
        crm = crm._replace(accounts=checkpoint(crm.accounts))
    by_school = not summary_mode and (schools is None or len(set(schools)) > 1)
    standings = compute_standings(
        repartition_by_contact(checkpoint(build_contact_histories(crm, run_date))),
        run_date,
    )
    report, _ = run_concurrently(
        standings.sparkSession,
        lambda: _write_cohort_sheets(standings, output_dir, run_date, by_school),
        lambda: write_student_sheets(
            standings, crm.accounts, output_dir, run_date, verbose
        ),
    )
    return report


def write_alumni_lists(
    contacts: DataFrame, output_dir: str, run_date: date
) -> DataFrame:
    """Write one sorted CSV list per class and school, and return all their rows.

    A large list spans multiple part files. Reading them in filename order preserves the row order.
    """
    alumni_list = details.build_alumni_list(alumni.report_contacts(contacts, run_date))
    sorted_alumni = alumni_list.withColumn("sheet", folder_name("piece_label")).sort(
        "sheet", "piece_position"
    )
    StoredTable(contacts.sparkSession, f"{output_dir}/alumni_lists.csv").replace(
        sorted_alumni, ["sheet"]
    )
    return alumni_list
