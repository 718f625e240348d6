"""Build the variant of the bout table that is loaded into the CRM.

It differs from the warehouse table in three ways: a *short* gap starts a new island, bouts include a degree type,
and a student with no subsequent bout is treated as withdrawn.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, when

from gradtrail.defaults import GAP_DAYS
from gradtrail.functions.text import recode, starts_with_any
from gradtrail.operators.timelines import Timelines
from gradtrail.plans.warehouse import bouts
from gradtrail.plans.warehouse.degrees import (
    ASSOCIATES,
    BACHELORS,
    CERTIFICATE,
    LAW,
    MASTERS,
    MASTERS_PREFIXES,
)
from gradtrail.vocabulary import WITHDREW

# Default degree types for colleges that report awards without a title.
UNTITLED_AWARD_TYPES = {
    "BELTHORIX STATE UNIVERSITY": BACHELORS,
    "QUORVANE COMMUNITY COLLEGE": ASSOCIATES,
}

OUTPUT_COLUMNS = (
    "bout_id",
    bouts.IDENTIFIER_COLUMN,
    "college_name",
    "previous_end",
    "start_date",
    "end_date",
    "next_start",
    "days_gap",
    "verified_date",
    "status",
    "degree_type",
    "data_source",
    "degree_title",
    "major",
)


def _degree_type() -> Column:
    """Infer an award's degree type from the college level unless its title overrides it. Other rows use the title only."""

    def title_starts_with(*prefixes: str) -> Column:
        return starts_with_any("degree_title", *prefixes)

    awarding_level = when(col("graduated") == "Y", col("two_year_4_year"))
    return (
        when(
            (awarding_level == "4-year")
            & ~title_starts_with("CERT", "ASSO", *MASTERS_PREFIXES, "JD"),
            BACHELORS,
        )
        .when((awarding_level == "2-year") & ~title_starts_with("CERT"), ASSOCIATES)
        .when(title_starts_with("B"), BACHELORS)
        .when(title_starts_with("CERT"), CERTIFICATE)
        .when(title_starts_with("ASSO"), ASSOCIATES)
        .when(title_starts_with(*MASTERS_PREFIXES), MASTERS)
        .when(title_starts_with("JD"), LAW)
    )


def build_bouts_with_degrees(
    snapshot: DataFrame,
    gap_days: int = GAP_DAYS,
    untitled_awards: Mapping[str, str] = UNTITLED_AWARD_TYPES,
) -> Timelines:
    """Build unmerged bouts with ``degree_type`` and ``filled_type``, which adds a fallback for untitled awards."""
    islands = bouts.with_island_ids(
        bouts.build_spells(snapshot), col("break_days") <= gap_days
    )
    aggregated = bouts.aggregate_bouts(
        islands, major=F.max("major"), degree_type=F.max(_degree_type())
    )
    default_degree_type = when(
        col("graduated") == "Y", recode("college_name", untitled_awards)
    )
    return aggregated.with_columns(
        filled_type=coalesce("degree_type", default_degree_type)
    )


def clean_bouts(
    snapshot: DataFrame,
    gap_days: int = GAP_DAYS,
    untitled_awards: Mapping[str, str] = UNTITLED_AWARD_TYPES,
) -> DataFrame:
    """Build the bouts of one snapshot, each with a row index, status and degree type."""
    unmerged = build_bouts_with_degrees(snapshot, gap_days, untitled_awards)
    merged = bouts.with_next_bout(
        bouts.merge_overlaps(unmerged, also={"degree_type": "filled_type"})
    ).rows
    gap = col("days_gap")
    departure_status = (
        when(
            (gap < gap_days) & (col("college_name") != col("next_college")),
            bouts.TRANSFERRED_WITHIN,
        )
        .when(gap > gap_days, bouts.TRANSFERRED_AFTER)
        .when(isnull("next_start"), WITHDREW)
    )
    return bouts.with_row_index(
        bouts.with_status(merged, departure_status).select("batch", *OUTPUT_COLUMNS)
    ).drop("batch")
