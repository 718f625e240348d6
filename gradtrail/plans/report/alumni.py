"""Select the report's alumni and generate their enrollment check dates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, lit, posexplode, sequence, when

from gradtrail.functions import check_dates
from gradtrail.functions.text import matches_fully
from gradtrail.sources.tables import CrmTables

EARLIEST_CLASS = 1900

# Ethnicities that use a college's African American and Hispanic (AAH) rates.
AAH_ETHNICITIES = (
    "African American",
    "Hispanic",
    "Multicultural",
    "Multi-Cultural",
    "Native American",
    "Pacific Islander",
)


def filter_by_schools(crm: CrmTables, schools: Sequence[str]) -> CrmTables:
    """Filter the CRM tables to contacts from the given high schools, their enrollments and the referenced accounts."""
    contacts = crm.contacts.filter(col("high_school").isin(list(schools)))
    enrollments = crm.enrollments.join(contacts, "contact_id", "semi")
    accounts = crm.accounts.join(
        enrollments.select("account_id").distinct(), "account_id", "semi"
    )
    return CrmTables(contacts, accounts, enrollments)


def report_contacts(contacts: DataFrame, run_date: date) -> DataFrame:
    """Return contacts with a school and a class that has reached its first check date, casting ``hs_class`` to int."""
    class_year = when(
        matches_fully("hs_class", "[0-9]{4}"), col("hs_class").try_cast("int")
    )
    is_aah = coalesce(col("ethnicity").isin(*AAH_ETHNICITIES), lit(False))
    alumni = contacts.filter("high_school <> ''").withColumns(
        {"hs_class": class_year, "is_aah": is_aah}
    )
    return alumni.filter(
        col("hs_class").between(
            EARLIEST_CLASS, check_dates.latest_checked_class(run_date)
        )
    )


def explode_check_dates(df: DataFrame, run_date: date) -> DataFrame:
    """Explode each row into one row per check date of its ``hs_class``, up to ``run_date``."""
    first_index = check_dates.first_check_index(col("hs_class"))
    last_index = check_dates.latest_check_index(run_date)
    checks = df.select(
        "*",
        posexplode(sequence(first_index, lit(last_index))).alias(
            "check_no", "check_index"
        ),
    )
    return checks.withColumns(
        {
            "check_date": check_dates.check_date("check_index"),
            "semester": check_dates.semester("check_no"),
            "is_last_check": col("check_index") == last_index,
        }
    )


def check_calendar(alumni: DataFrame, run_date: date) -> DataFrame:
    checks = explode_check_dates(alumni.select("hs_class").distinct(), run_date)
    return checks.select("hs_class", "check_no", "check_date", "semester")


def find_largest_school(alumni: DataFrame) -> str | None:
    school_counts = alumni.groupBy("high_school").count()
    largest = school_counts.orderBy(desc("count"), "high_school").first()
    return largest.high_school if largest else None
