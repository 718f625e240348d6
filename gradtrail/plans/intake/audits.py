"""Data quality checks on the raw snapshots, and diffs between consecutive snapshots."""

from __future__ import annotations

import operator
from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
)

from gradtrail.functions.college_codes import is_well_formed
from gradtrail.functions.dates import compact_date
from gradtrail.functions.text import blanks_to_null
from gradtrail.operators.timelines import Timelines
from gradtrail.sources.schemas import DETAIL_COLUMNS
from gradtrail.sources.snapshots import filter_direct_rows, list_direct_snapshot_dates

DATE_COLUMNS = (
    "enrollment_begin",
    "enrollment_end",
    "graduation_date",
    "high_school_grad_date",
)
TERM_KEY = ("your_unique_identifier", "college_code_branch", "enrollment_begin")


def _quality_checks() -> dict[str, Column]:
    dates = {name: col(f"{name}_day") for name in DATE_COLUMNS}
    return {
        "not_found": col("record_found_y_n") == "N",
        "no_identifier": isnull("your_unique_identifier"),
        "bad_flag": expr(
            "(graduated IN ('Y', 'N') AND record_found_y_n IN ('Y', 'N')) IS NOT TRUE"
        ),
        "bad_code": ~is_well_formed("college_code_branch"),
        "bad_date": reduce(
            operator.or_,
            (isnotnull(name) & isnull(parsed) for name, parsed in dates.items()),
        ),
        "reversed_dates": dates["enrollment_end"] < dates["enrollment_begin"],
        "undated_award": (col("graduated") == "Y") & isnull(dates["graduation_date"]),
    }


def count_quality_issues(detail: DataFrame) -> DataFrame:
    """Count the rows per feed and snapshot that would break or distort cleaning and import.

    Duplicates are detected by a 128-bit hash to avoid shuffling the row contents. Duplicate rows share a student
    identifier, so the hashes are partitioned by student and each task holds only those of its own students.
    """
    checks = _quality_checks()
    hash_inputs = ", ".join(f"coalesce({name}, '')" for name in DETAIL_COLUMNS)
    hash_columns = {
        f"digest_{salt}": expr(f"xxhash64({salt}, {hash_inputs})") for salt in (1, 2)
    }
    parsed_dates = {f"{name}_day": compact_date(name) for name in DATE_COLUMNS}
    df = blanks_to_null(
        detail.withColumns(hash_columns | parsed_dates), *DETAIL_COLUMNS
    ).withColumns(checks)
    df = df.select(
        F.hash("your_unique_identifier").alias("student"),
        *hash_columns,
        "feed",
        "snapshot_date",
        *checks,
    )
    students = Timelines.of(df, "student").gathered()
    row_counts = students.transform(
        lambda rows: rows.groupBy(*df.columns).agg(count("*").alias("copies"))
    ).rows
    return row_counts.groupBy("feed", "snapshot_date").agg(
        F.sum("copies").alias("row_count"),
        *(expr(f"sum(if({name}, copies, 0)) AS {name}") for name in checks),
        expr("sum(copies - 1) AS repeated"),
    )


def diff_snapshot_terms(detail: DataFrame) -> DataFrame:
    """Return the terms added, removed or changed between consecutive direct snapshots, for students in both."""
    date_pairs = list(pairwise(list_direct_snapshot_dates(detail)))
    old_dates, new_dates = (
        lit([pair[i] for pair in date_pairs]).cast("array<date>") for i in (0, 1)
    )
    df = blanks_to_null(
        filter_direct_rows(detail).filter("your_unique_identifier <> ''")
    )

    # Emit each row twice: as the new side of its own snapshot's diff and as the old side of the next snapshot's.
    versions = df.withColumn(
        "next_date", map_from_arrays(old_dates, new_dates)[col("snapshot_date")]
    ).selectExpr(
        "stack(2, snapshot_date, true, next_date, false) AS (compared_at, is_new)",
        *TERM_KEY,
        "graduated",
        "struct(row_id, enrollment_end AS end, enrollment_status AS status) AS version",
    )
    versions = versions.filter(array_contains(new_dates, col("compared_at")))

    students = versions.groupBy("compared_at", "your_unique_identifier")
    in_both = students.agg(
        (F.min("is_new") != F.max("is_new")).alias("in_both")
    ).filter("in_both")
    terms = (
        versions.filter("graduated = 'N'")
        .dropna(subset=TERM_KEY)
        .groupBy(*TERM_KEY, "compared_at")
        .agg(
            expr("max(version) FILTER (WHERE NOT is_new) AS old"),
            expr("max(version) FILTER (WHERE is_new) AS new"),
        )
    )
    change_kind = """CASE WHEN old IS NULL THEN 'added'
                          WHEN new IS NULL THEN 'removed'
                          WHEN NOT (old.end <=> new.end AND old.status <=> new.status) THEN 'changed' END"""
    changes = terms.withColumn("change_kind", expr(change_kind)).dropna(
        subset="change_kind"
    )
    return changes.join(
        in_both, ["compared_at", "your_unique_identifier"], "semi"
    ).selectExpr(
        "compared_at AS snapshot_date",
        *TERM_KEY,
        "change_kind",
        "old.end AS old_end",
        "new.end AS new_end",
        "old.status AS old_status",
        "new.status AS new_status",
    )
