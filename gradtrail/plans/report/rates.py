"""Projected graduation and retention rates based on each college's historical outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    last,
    lit,
    struct,
    when,
)

from gradtrail.functions.numbers import parse_percent_points, percentage
from gradtrail.functions.text import recode
from gradtrail.operators.skew import broadcast_if_small
from gradtrail.plans.report.standing import contact_check_window
from gradtrail.vocabulary import EMPLOYMENT, MILITARY

# Maps CRM college types to the short labels used in the report.
SIMPLE_TYPES = {
    "Public, 2-year": "2 yr",
    "Private for-profit, 2-year": "2 yr",
    "Private not-for-profit, 2-year": "2 yr",
    "Public, 4-year or above": "4 yr",
    "Private for-profit, 4-year or above": "4 yr",
    "Private not-for-profit, 4-year or above": "4 yr",
    "Non-accredited": "Trade",
    "< 2-year, Private for-profit": "Trade",
    "Private for-profit, less than 2-year": "Trade",
    EMPLOYMENT: "Employment",
    MILITARY: "Employment",
}

PERCENTAGE_COLUMNS = (
    "retention_pct",
    "grad_pct",
    "grad_aah_pct",
    "transfer_pct",
    "transfer_aah_pct",
)

# Report columns describing a graduate's college as of a check date.
COLLEGE_COLUMNS = (
    "college_name",
    "nces_id",
    "simple_type",
    "grad_rate",
    "retention_rate",
)
TERM_COLUMNS = ("semester", "check_date", *COLLEGE_COLUMNS, "rate_change")


def compute_college_rates(accounts: DataFrame) -> DataFrame:
    """Compute rates per account and rate group (``is_aah``). Rates are 0 except at two-year and four-year colleges.

    Assumes half of the students who transfer out of a two-year college graduate elsewhere. Colleges do not
    publish retention by group, so AAH retention is the overall rate minus half the graduation rate gap.
    """
    grad_gap = parse_percent_points("grad_pct") - parse_percent_points("grad_aah_pct")
    retention = parse_percent_points("retention_pct")
    group_rates = accounts.select(
        "account_id",
        col("account_name").alias("college_name"),
        expr("nullif(nces_id, '') AS nces_id"),
        recode("college_type", SIMPLE_TYPES, "Unknown").alias("simple_type"),
        *(percentage(name).alias(name) for name in PERCENTAGE_COLUMNS),
        ((grad_gap > 0) & (grad_gap < retention + retention)).alias("gap_fits"),
        expr("explode(array(false, true)) AS is_aah"),
    ).selectExpr(
        "*",
        "if(is_aah, grad_aah_pct, grad_pct) AS graduating",
        "if(is_aah, transfer_aah_pct, transfer_pct) AS transferring",
        "(grad_pct - nullif(grad_aah_pct, 0)) / 2 AS half_gap",
    )
    return group_rates.selectExpr(
        "account_id",
        "is_aah",
        "college_name",
        "nces_id",
        "simple_type",
        """CASE WHEN simple_type NOT IN ('2 yr', '4 yr') THEN 0
                WHEN simple_type = '2 yr' AND transferring <> 0 THEN coalesce(graduating, 0) + transferring / 2
                ELSE graduating END AS grad_rate""",
        """CASE WHEN simple_type NOT IN ('2 yr', '4 yr') THEN 0
                WHEN is_aah AND gap_fits AND half_gap IS NOT NULL THEN retention_pct - half_gap
                ELSE retention_pct END AS retention_rate""",
    )


def with_college(standings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``COLLEGE_COLUMNS``. Students whose highest degree is from that college get type ``Grad`` and rates of 1."""
    colleges = compute_college_rates(accounts).select(
        "account_id", "is_aah", struct(*COLLEGE_COLUMNS).alias("college")
    )
    graduate_overrides = dict(
        zip(COLLEGE_COLUMNS, ("NULL", "NULL", "'Grad'", "1", "1"), strict=True)
    )
    college_exprs = {
        name: expr(f"if(account_id = grad_account_id, {value}, college.{name})")
        for name, value in graduate_overrides.items()
    }
    joined = standings.join(
        broadcast_if_small(colleges), ["account_id", "is_aah"], "left"
    )
    return joined.withColumns(college_exprs).drop("college")


def with_rate_change(standings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Add ``COLLEGE_COLUMNS`` and ``rate_change``, the change in graduation rate since the previous semester."""
    rate = when(isnotnull("semester"), coalesce("grad_rate", lit(0.0)))
    preceding_window = contact_check_window().rowsBetween(Window.unboundedPreceding, -1)
    rate_change = rate - last(rate, ignorenulls=True).over(preceding_window)
    return with_college(standings, accounts).withColumn(
        "rate_change", F.round(rate_change, 6)
    )


def compute_term_rates(standings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Return each graduate's college and projected rates per semester."""
    return with_rate_change(standings.dropna(subset="semester"), accounts).select(
        "contact_id", *TERM_COLUMNS
    )
