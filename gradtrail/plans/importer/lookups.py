"""Join the manually maintained college and degree lookup tables, and find snapshot values missing from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct

from gradtrail.functions.college_codes import branch_key, main_campus_key
from gradtrail.functions.text import blanks_to_null, recode
from gradtrail.operators.skew import broadcast_if_small
from gradtrail.vocabulary import ASSOCIATES, BACHELORS, CERTIFICATE, MASTERS

# Placeholder that must be filled in manually before a missing-lookup report is appended to its lookup table.
NEEDS_LOOKUP_MARKER = "?"

DEGREE_TYPE_BY_FIRST_LETTER = {
    "A": ASSOCIATES,
    "B": BACHELORS,
    "C": CERTIFICATE,
    "M": MASTERS,
}

COLLEGE_CODE_COLUMN = "college_code_branch"


def deduplicate_lookup(lookup: DataFrame, key: str, *value_columns: str) -> DataFrame:
    """Deduplicate a lookup table for joining. Keep the last row per ``key``, since later rows correct earlier ones."""
    keyed = blanks_to_null(lookup).dropna(subset=key)
    return broadcast_if_small(
        keyed.groupBy(key).agg(
            max_by(struct(*value_columns), "line_no").alias("listed")
        )
    )


def with_college_lookup(df: DataFrame, college_list: DataFrame) -> DataFrame:
    """Add ``listed``: the college id and name for the branch, falling back to the main campus; null if unmatched."""
    colleges = deduplicate_lookup(college_list, "opeid", "nces_id", "college_name")
    keyed = df.withColumns(
        {
            "branch_key": branch_key(COLLEGE_CODE_COLUMN),
            "main_key": main_campus_key(COLLEGE_CODE_COLUMN),
        }
    )
    return (
        keyed.join(colleges.toDF("branch_key", "branch"), "branch_key", "left")
        .join(colleges.toDF("main_key", "main"), "main_key", "left")
        .select(*df.columns, coalesce("branch", "main").alias("listed"))
    )


def find_unmatched_colleges(df: DataFrame, college_list: DataFrame) -> DataFrame:
    """Return rows whose college code is malformed or matches on neither the branch nor the main-campus key."""
    return with_college_lookup(df, college_list).filter("listed IS NULL").drop("listed")


def missing_colleges(snapshot: DataFrame, college_list: DataFrame) -> DataFrame:
    """Return the entries to add to the college lookup, using the attributes of each code's last row."""
    last_row = max_by(
        struct("college_name", "college_state", "public_private"), "row_id"
    )
    codes = (
        blanks_to_null(snapshot.filter(col(COLLEGE_CODE_COLUMN) != ""))
        .groupBy(COLLEGE_CODE_COLUMN)
        .agg(last_row.alias("last_row"))
    )
    return find_unmatched_colleges(codes, college_list).select(
        COLLEGE_CODE_COLUMN,
        branch_key(COLLEGE_CODE_COLUMN).alias("opeid"),
        lit(NEEDS_LOOKUP_MARKER).alias("nces_id"),
        "last_row.*",
    )


def guessed_type() -> Column:
    return recode(
        "left(degree_title, 1)", DEGREE_TYPE_BY_FIRST_LETTER, NEEDS_LOOKUP_MARKER
    )


def missing_degrees(snapshot: DataFrame, degree_list: DataFrame) -> DataFrame:
    """Return the entries to add to the degree lookup, each with a type inferred from the title's first letter."""
    titles = snapshot.filter("degree_title <> ''").select("degree_title").distinct()
    return titles.join(degree_list, "degree_title", "anti").withColumn(
        "guessed_type", guessed_type()
    )
