"""Per-college metrics across all snapshots. Sketches keep aggregation state small even for the largest college."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    xxhash64,
)

from gradtrail.defaults import GAP_DAYS
from gradtrail.functions.college_codes import is_well_formed, main_code
from gradtrail.functions.dates import academic_year, compact_date
from gradtrail.functions.text import blank_to_null, student_id
from gradtrail.operators.components import find_component_roots
from gradtrail.plans.warehouse.bouts import build_spells, with_breaks
from gradtrail.session import checkpoint
from gradtrail.sources.snapshots import filter_direct_rows

COLLEGE_CODE_COLUMN = "college_code_branch"

# A HyperLogLog sketch with 2**13 registers estimates a distinct count with a standard error of about 1.2%.
SKETCH_BITS = 13

# Approximate quantiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000


def group_college_codes(detail: DataFrame) -> DataFrame:
    """Group college codes into connected components, linked by a shared main code or a shared name in any snapshot."""
    names = detail.select(
        COLLEGE_CODE_COLUMN, blank_to_null("college_name").alias("name")
    ).distinct()
    names = checkpoint(
        names.filter(is_well_formed(COLLEGE_CODE_COLUMN)).withColumn(
            "node", main_code(COLLEGE_CODE_COLUMN)
        )
    )

    # Link each college to the minimum node with the same name, which connects them without generating all pairs.
    min_node_by_name = names.groupBy("name").agg(F.min("node").alias("least"))
    roots = find_component_roots(
        names.join(min_node_by_name, "name").select("node", "least")
    )

    codes = names.groupBy(COLLEGE_CODE_COLUMN, "node").agg(
        count("name").alias("name_count")
    )
    codes = codes.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    groups = codes.groupBy("root").agg(
        F.min(COLLEGE_CODE_COLUMN).alias("group_code"), count("*").alias("group_size")
    )
    return codes.join(groups, "root").select(
        COLLEGE_CODE_COLUMN, "group_code", "group_size", "name_count"
    )


def _filter_identified_rows(detail: DataFrame) -> DataFrame:
    return detail.filter(
        f"your_unique_identifier <> '' AND {COLLEGE_CODE_COLUMN} <> ''"
    ).withColumn("student_id", student_id())


def estimate_headcounts(detail: DataFrame) -> DataFrame:
    """Estimate distinct student counts per college and academic year, plus a total over all years (null year).

    The total is computed by merging the yearly sketches, so the input is scanned once.
    """
    terms = _filter_identified_rows(detail).withColumn(
        "begin_date", compact_date("enrollment_begin")
    )
    yearly_sketches = terms.groupBy(
        COLLEGE_CODE_COLUMN, academic_year("begin_date").alias("academic_year")
    ).agg(
        count("begin_date").alias("row_count"),
        hll_sketch_agg(xxhash64("student_id"), SKETCH_BITS).alias("sketch"),
    )
    return (
        yearly_sketches.filter("row_count > 0")
        .groupingSets(
            [[COLLEGE_CODE_COLUMN, "academic_year"], [COLLEGE_CODE_COLUMN]],
            COLLEGE_CODE_COLUMN,
            "academic_year",
        )
        .agg(
            F.sum("row_count").alias("row_count"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("students"),
        )
    )


def _quantiles(days_column: str, percentiles: Sequence[int]) -> list[Column]:
    values = percentile_approx(
        days_column, [percentile / 100 for percentile in percentiles], QUANTILE_ACCURACY
    )
    return [
        values[index].alias(f"p{percentile}_days")
        for index, percentile in enumerate(percentiles)
    ]


def estimate_time_to_degree(detail: DataFrame) -> DataFrame:
    """Estimate per-college quartiles of days from high school graduation to a student's first award at that college."""
    days_to_degree = datediff(
        compact_date("graduation_date"), compact_date("high_school_grad_date")
    )
    awards = _filter_identified_rows(detail.filter("graduated = 'Y'"))
    students = (
        awards.groupBy(COLLEGE_CODE_COLUMN, "student_id")
        .agg(F.min(days_to_degree).alias("days"))
        .dropna(subset="days")
    )
    return students.groupBy(COLLEGE_CODE_COLUMN).agg(
        count("*").alias("students"), *_quantiles("days", (25, 50, 75))
    )


def estimate_term_gaps(detail: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """Estimate per-college percentiles of the gaps between terms, and count gaps that end continuous enrollment."""
    gaps = with_breaks(build_spells(filter_direct_rows(detail))).rows.filter(
        "break_days > 0"
    )
    return gaps.groupBy(COLLEGE_CODE_COLUMN).agg(
        count("*").alias("gaps"),
        count_if(col("break_days") >= gap_days).alias("long_gaps"),
        *_quantiles("break_days", (50, 90, 99)),
    )
