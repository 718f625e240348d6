"""Named queries for the persistence report. Each takes a SparkSession and the input data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from gradtrail.defaults import RUN_DATE
from gradtrail.plans.report import alumni, cohorts, details, jobs, rates, standing
from gradtrail.session import make_scratch_path
from gradtrail.sources.tables import Tables

_CHECK_COLUMNS = ("contact_id", "check_no", "check_date")


def _load_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    return standing.compute_standings(
        jobs.build_contact_histories(Tables(spark, data_dir).crm(), RUN_DATE), RUN_DATE
    )


def _load_standing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.count_standings(_load_standings(spark, data_dir))


def _load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["crm_accounts"]


def persistence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the full report and return its overview: the share enrolled or graduated per semester."""
    crm = Tables(spark, data_dir).crm()
    return jobs.write_report(
        crm, make_scratch_path(spark, "report"), RUN_DATE, verbose=True
    ).overview


def single_school_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report for the largest school only and return that school's status shares."""
    school = alumni.find_largest_school(report_contacts(spark, data_dir))
    crm = Tables(spark, data_dir).crm()
    summary = jobs.write_report(
        crm, make_scratch_path(spark, "report"), RUN_DATE, [school], verbose=True
    ).status_summary
    shares = summary.drop("high_school", "is_total")
    return shares.select(lit(school).cast("string").alias("high_school"), "*")


def report_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the alumni that the report covers, with their class year and rate group."""
    contacts = alumni.report_contacts(Tables(spark, data_dir)["crm_contacts"], RUN_DATE)
    return contacts.select("contact_id", "hs_class", "high_school", "is_aah")


def check_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the enrollment check dates for each class."""
    return alumni.check_calendar(report_contacts(spark, data_dir), RUN_DATE)


def college_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each college's type and derive its expected graduation and retention rates for both rate groups."""
    return rates.compute_college_rates(_load_accounts(spark, data_dir)).drop(
        "college_name", "nces_id"
    )


def enrollment_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrollments and earned degrees at each level, per graduate and check date."""
    slot_columns = (*standing.ENROLLED_SLOTS, *standing.EARNED_SLOTS)
    return _load_standings(spark, data_dir).select(
        *_CHECK_COLUMNS, "enrolled_count", *slot_columns
    )


def term_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each graduate's status and highest degree as of each check date."""
    status_columns = (
        "status",
        "account_id",
        "grad_status",
        "grad_account_id",
        "in_college",
        "in_4yr",
    )
    return _load_standings(spark, data_dir).select(*_CHECK_COLUMNS, *status_columns)


def student_persistence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many semesters each graduate stayed at their initial college and when they earned a bachelor's."""
    return standing.journeys(_load_standings(spark, data_dir))


def student_term_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each graduate's college and projected graduation rate per semester."""
    return rates.compute_term_rates(
        _load_standings(spark, data_dir), _load_accounts(spark, data_dir)
    )


def cohort_student_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the student sheet: each graduate's profile, current status, initial college and persistence."""
    return details.student_details(
        _load_standings(spark, data_dir), _load_accounts(spark, data_dir)
    ).drop("semesters")


def cohort_detail_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one wide-format student sheet per class, with semesters pivoted into columns."""
    output_dir = make_scratch_path(spark, "report")
    return jobs.write_student_sheets(
        _load_standings(spark, data_dir),
        _load_accounts(spark, data_dir),
        output_dir,
        RUN_DATE,
        True,
    )


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares enrolled in or graduated from each programme type per class, school and check date."""
    return cohorts.status_summary(_load_standing_counts(spark, data_dir))


def graduation_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the highest degrees earned three, four, five, six and more years after high school."""
    return cohorts.graduation_milestones(_load_standing_counts(spark, data_dir))


def class_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview in summary mode: one row per class and measure, with a share for each semester."""
    series = cohorts.build_overview_series(
        cohorts.overview(_load_standing_counts(spark, data_dir), by_school=False)
    )
    return series.select("hs_class", "measure", "students", "shares")


def school_split_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the alumni list partitioned by class and school, with sanitized labels and each partition sorted."""
    return jobs.write_alumni_lists(
        Tables(spark, data_dir)["crm_contacts"],
        make_scratch_path(spark, "lists"),
        RUN_DATE,
    )
