"""Review notes that describe merge changes and flag records for staff review."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    date_format,
    explode,
    expr,
    format_string,
    isnotnull,
    lit,
    when,
)

from gradtrail.functions.dates import format_month_label
from gradtrail.functions.text import blank_to_null
from gradtrail.plans.crm.enrollments import corrections
from gradtrail.plans.merge import cases
from gradtrail.plans.merge.cases import in_cases
from gradtrail.plans.merge.matches import (
    reconciled_degree_type,
    overrides_crm_degree_type,
)
from gradtrail.vocabulary import MISSING_ID

UNKNOWN = "<unknown>"


def _value_or_default(value: Column | str, default: str) -> Column:
    return coalesce(value, lit(default))


def _format_start_suffix(side: str) -> Column:
    """Format a suffix such as `` (Aug 2021 start)``, or an empty string if the start date is null."""
    return _value_or_default(
        concat(lit(" ("), format_month_label(f"{side}.start_date"), lit(" start)")), ""
    )


def near_match_note() -> Column:
    """Build the note for a pair with matching start dates but a different status or degree type."""
    degree_type = reconciled_degree_type()
    crm_status = _value_or_default("crm.status", "None")
    old_and_new_type = _value_or_default("crm.degree_type", "None"), _value_or_default(
        degree_type, "None"
    )
    status_template = "<Not changed>Registry indicates {} (currently %s)"
    unconfirmed_template = "<Not changed>Graduation not confirmed (%s in Registry)"
    message = (
        when(
            in_cases(1, 2, 3, 5, 6) & overrides_crm_degree_type(degree_type),
            format_string(
                "<Changed>Changed enrollment type from %s to %s", *old_and_new_type
            ),
        )
        .when(
            in_cases(4),
            format_string("<Changed>New unreported graduation (was %s)", crm_status),
        )
        .when(
            in_cases(7),
            format_string(status_template.format("actually enrolled"), crm_status),
        )
        .when(in_cases(8, 10), format_string(unconfirmed_template, "imported.status"))
        .when(
            in_cases(9),
            format_string(status_template.format("still attending"), crm_status),
        )
        .when(in_cases(11), "<Changed>New unreported left college")
        .when(
            in_cases(12),
            format_string(
                status_template.format("actually enrolled then withdrew"), crm_status
            ),
        )
    )
    start_end_suffix = format_string(
        " (%s start currently %s end)",
        format_month_label("imported.start_date"),
        date_format("crm.end_date", "MM/dd/yyyy"),
    )
    date_suffix = (
        when(
            in_cases(4), format_string(" (%s)", format_month_label("imported.end_date"))
        )
        .when(in_cases(9) & isnotnull("crm.end_date"), start_end_suffix)
        .otherwise(_format_start_suffix("imported"))
    )
    return concat(message, lit(": "), "account_name", date_suffix)


def _format_period(side: str) -> Column:
    start, end = (
        date_format(f"{side}.{field}", "MM/dd/yy")
        for field in ("start_date", "end_date")
    )
    return concat_ws(
        "-", _value_or_default(start, UNKNOWN), _value_or_default(end, "present")
    )


def date_conflict_note() -> Column:
    """Build the note for a pair whose start dates are far apart or whose CRM start date is missing."""
    crm_status = _value_or_default("crm.status", UNKNOWN)
    crm_period = _format_period("crm")
    import_period = _format_period("imported")
    periods = format_string(
        "Database has %s and Registry has %s", crm_period, import_period
    )
    unconfirmed_template = "<Not changed>Graduation not confirmed (Registry has %s) and date discrepancy (%s)"
    unreported_template = (
        "<Changed>New unreported graduation (was %s) and date discrepancy (%s)"
    )
    discrepancy_template = (
        "<Changed>Discrepancies (Database has %s %s and Registry has %s %s)"
    )
    message = (
        when(
            in_cases(14) & isnotnull("crm.start_date"),
            format_string("<Changed>Date discrepancy (%s)", periods),
        )
        .when(
            in_cases(15),
            format_string(unconfirmed_template, "imported.status", periods),
        )
        .when(in_cases(16), format_string(unreported_template, crm_status, periods))
        .when(
            in_cases(17),
            format_string(
                discrepancy_template,
                crm_status,
                crm_period,
                "imported.status",
                import_period,
            ),
        )
    )
    return concat(message, lit(": "), "account_name")


def one_sided_note(run_date: date) -> Column:
    """Build the note for an enrollment that exists only in the registry or only in the CRM."""
    added_note = format_string(
        "<Added>Registry indicates previously unreported enrollment (%s): %s",
        "imported.status",
        _format_start_suffix("imported"),
    )
    unconfirmed_warning = format_string(
        "<Warning>%s enrollment not confirmed by Registry", "crm.status"
    )
    warnings = concat_ws(
        " and ",
        when(in_cases(*cases.UNCONFIRMED_CASES), unconfirmed_warning),
        corrections(col("crm"), run_date),
    )
    warning_note = concat(
        blank_to_null(warnings),
        lit(": "),
        _value_or_default("account_name", ""),
        _format_start_suffix("crm"),
    )
    return when(in_cases(*cases.IMPORT_ONLY_CASES), added_note).when(
        in_cases(*cases.STANDALONE_CHECK_CASES), warning_note
    )


def review_note(run_date: date) -> Column:
    return coalesce(near_match_note(), date_conflict_note(), one_sided_note(run_date))


def build_review_flags(matches: DataFrame, note: Column) -> DataFrame:
    """Return a review flag for each match table row where ``note`` is not null."""
    # Explode instead of filtering so that Spark evaluates the note expression once rather than twice.
    message = explode(array_compact(array(note))).alias("message")
    return matches.select(
        "session_id", "enrollment_id", "contact_id", "case_no", message
    )


def aggregate_flags_by_contact(flags: DataFrame) -> DataFrame:
    """Return one row per flagged contact with all of its notes concatenated."""
    sorted_notes_sql = "sort_array(collect_list(struct(-case_no, session_id, enrollment_id, message)), false).message"
    return (
        flags.filter(col("contact_id") != MISSING_ID)
        .groupBy("contact_id")
        .agg(
            lit(True).alias("needs_review"),
            count("*").alias("flags"),
            array_join(expr(sorted_notes_sql), "; ").alias("review_reason"),
        )
    )
