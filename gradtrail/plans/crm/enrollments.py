"""Type conversion and data quality checks for CRM enrollments."""

from __future__ import annotations

import operator
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    format_string,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from gradtrail.functions.dates import format_month_label, typed_date
from gradtrail.functions.text import blank_to_null, blanks_to_null, starts_with_any
from gradtrail.operators.skew import broadcast_if_small
from gradtrail.sources.tables import CrmTables
from gradtrail.vocabulary import (
    ASSOCIATES_OR_CERTIFICATE,
    BACHELORS,
    EMPLOYMENT,
    MATRICULATING,
    MILITARY,
    NOT_STARTED_STATUSES,
    STARTED_STATUSES,
)

DATE_FIELDS = ("start_date", "end_date", "verified_date")

# Non-key enrollment columns, i.e. excluding the enrollment, contact and account ids.
FIELDS = (
    *DATE_FIELDS,
    "status",
    "degree_type",
    "data_source",
    "degree_text",
    "major_text",
)


def typed_enrollments(enrollments: DataFrame, *extra_columns: str) -> DataFrame:
    """Parse enrollment dates and convert blanks to null. Unparseable dates become null; no rows are dropped."""
    df = blanks_to_null(
        enrollments.select(
            "enrollment_id", "contact_id", "account_id", *FIELDS, *extra_columns
        )
    )
    return df.withColumns({name: typed_date(name) for name in DATE_FIELDS})


def with_account(df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``account_name`` and ``college_type``, which are null for an unknown account."""
    account_lookup = accounts.select(
        "account_id",
        "account_name",
        blank_to_null("college_type").alias("college_type"),
    )
    return df.join(broadcast_if_small(account_lookup), "account_id", "left")


def corrected_degree_type(degree_type: Column) -> Column:
    """Return ``degree_type``, corrected where it is missing or invalid for the ``college_type``."""
    college_type = col("college_type")
    return (
        when(college_type.isNull(), degree_type)
        .when(college_type == MILITARY, EMPLOYMENT)
        .when(college_type.contains("4"), coalesce(degree_type, lit(BACHELORS)))
        .when(starts_with_any(degree_type, "A", "C", "T", "E"), degree_type)
        .otherwise(ASSOCIATES_OR_CERTIFICATE)
    )


def corrections(enrollment: Column, run_date: date) -> Column:
    """Build a warning listing the missing or stale fields of an enrollment struct, or null if there are none."""
    degree_type = enrollment["degree_type"]
    status = enrollment["status"]
    start = enrollment["start_date"]
    old_type = coalesce(degree_type, lit("<blank>"))
    corrected_type = corrected_degree_type(degree_type)
    type_change_message = format_string(
        "Changed Degree Type from %s to %s", old_type, corrected_type
    )
    overdue_message = format_string(
        "Matriculating enrollment set to start in the past (%s)",
        format_month_label(start),
    )
    messages = concat_ws(
        ", ",
        when(~corrected_type.eqNullSafe(degree_type), type_change_message),
        when(isnull(enrollment["verified_date"]), "Missing Date Last Verified"),
        when(isnull(status), "Missing Status"),
        when(
            status == MATRICULATING,
            when(start < run_date, overdue_message).when(
                isnull(start), "Missing Start Date"
            ),
        ),
        when(isnull(enrollment["data_source"]), "Missing Data Source"),
    )
    return concat(lit("<Warning>"), blank_to_null(messages))


def check_enrollments(crm: CrmTables, run_date: date) -> DataFrame:
    """Run row-level checks for degree types that conflict with the college type and for missing fields."""
    return with_account(typed_enrollments(crm.enrollments), crm.accounts).select(
        "enrollment_id",
        "degree_type",
        corrected_degree_type(col("degree_type")).alias("checked_type"),
        corrections(struct(*FIELDS), run_date).alias("corrections"),
    )


def find_validation_errors(crm: CrmTables) -> DataFrame:
    """Return one row per enrollment and validation error that would distort the merge or the report."""
    contacts = crm.contacts.selectExpr("contact_id", "true AS has_contact")
    df = with_account(
        blanks_to_null(crm.enrollments).join(contacts, "contact_id", "left"),
        crm.accounts,
    )
    dates = {name: typed_date(name) for name in DATE_FIELDS}
    error_conditions = {
        "unknown contact": isnull("has_contact"),
        "unknown account": isnull("account_name"),
        "bad date": reduce(
            operator.or_,
            (isnotnull(name) & isnull(parsed) for name, parsed in dates.items()),
        ),
        "ends before start": dates["end_date"] < dates["start_date"],
        "unknown status": ~col("status").isin(*STARTED_STATUSES, *NOT_STARTED_STATUSES),
    }
    errors = explode(
        array(
            *(
                when(condition, message)
                for message, condition in error_conditions.items()
            )
        )
    )
    return df.select("enrollment_id", errors.alias("problem")).dropna(subset="problem")
