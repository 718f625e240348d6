"""Parse numeric features from the application spreadsheet and assign applications to cases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, expr, inline, lit, struct

from gradtrail.functions.numbers import (
    parse_decimal,
    loose_integer,
    loose_share,
    plain_number,
)
from gradtrail.functions.text import sql_text
from gradtrail.operators.skew import broadcast_if_small

# College-specific models use the raw ACT score. General models use the score relative to the
# college's 25th or 50th percentile, which is read from the column named after the variant.
ABSOLUTE_VARIANT = "school"
RELATIVE_VARIANTS = ("act25", "act50")


def parse_numeric_columns(results: DataFrame) -> DataFrame:
    """Parse ``act`` and ``gpa`` as numbers, preserving unparseable text in separate columns."""
    parsed = results.withColumns(
        {
            "act_value": loose_integer("act"),
            "gpa_value": parse_decimal("gpa"),
            "gpa_share": loose_share("gpa"),
        }
    )
    return parsed.selectExpr(
        "result_id",
        "act_value",
        "if(act_value IS NULL, nullif(act, ''), NULL) AS act_kept",
        "gpa_value",
        "gpa_share",
        "if(coalesce(gpa_value, gpa_share) IS NULL, nullif(gpa, ''), NULL) AS gpa_kept",
    )


def with_features(
    results: DataFrame, variants: Sequence[str] = (ABSOLUTE_VARIANT,)
) -> DataFrame:
    """Return one row per application and variant.

    The added ``features`` struct holds the ``variant`` and the numeric ``gpa``, ``act`` and ``y``.
    """
    parsed = results.withColumns(
        {f"{name}_number": plain_number(name) for name in ("gpa", "act", "y")}
    )
    label = expr("if(y_number IN (0, 1), int(y_number), NULL) AS y")

    def build_features(variant: str) -> Column:
        act = (
            col("act_number")
            if variant == ABSOLUTE_VARIANT
            else col("act_number") - plain_number(variant)
        )
        return struct(
            lit(variant).alias("variant"),
            col("gpa_number").alias("gpa"),
            act.alias("act"),
            label,
        )

    return parsed.select(
        *results.columns,
        explode(array(*map(build_features, variants))).alias("features"),
    )


def _build_case_conditions(
    case_lines: DataFrame, string_columns: Sequence[str]
) -> DataFrame:
    """Return each satisfiable case with its sorted filter columns (``tests``) and required values (``wanted``)."""
    named_lines = case_lines.filter(
        "case_name <> '' AND NOT startswith(case_name, '#')"
    )
    cases = named_lines.groupBy("case_name").agg(
        expr("coalesce(max_by(cells, line_no), array()) AS cells")
    )
    pairs_sql = """sort_array(array_distinct(transform(
                   filter(cells, (cell, i) -> i % 2 = 1), (wanted, n) -> struct(cells[2 * n] AS tested, wanted))))"""
    cases = cases.selectExpr("case_name", f"{pairs_sql} AS pairs")
    column_names_sql = ", ".join(map(sql_text, string_columns))
    is_satisfiable = f"""forall(pairs, pair -> pair.tested IN ({column_names_sql}) AND pair.wanted IS NOT NULL)
                   AND size(array_distinct(pairs.tested)) = size(pairs)"""
    return cases.filter(is_satisfiable).selectExpr(
        "case_name", "pairs.tested AS tests", "pairs.wanted AS wanted"
    )


def with_cases(results: DataFrame, case_lines: DataFrame) -> DataFrame:
    """Return one row per application and ``case_name`` where the application meets all of the case's conditions.

    Cases that filter on the same columns differ only in their required values. Each application is exploded
    to one join key per distinct column set, so a single equi-join finds its cases however many there are.
    """
    cases = broadcast_if_small(
        _build_case_conditions(
            case_lines, [name for name, dtype in results.dtypes if dtype == "string"]
        )
    )
    # Safe to collect: each set is a subset of the few string columns.
    column_sets = sorted(
        row.tests for row in cases.select("tests").distinct().collect()
    ) or [[]]
    join_keys = array(
        *(struct(lit(columns), array(*columns)) for columns in column_sets)
    )
    keyed_results = results.select(
        "*",
        inline(
            join_keys.cast("array<struct<tests: array<string>, wanted: array<string>>>")
        ),
    )
    return keyed_results.join(cases, ["tests", "wanted"]).select(
        "case_name", *results.columns
    )


def build_case_features(
    results: DataFrame,
    case_lines: DataFrame,
    variants: Sequence[str] = (ABSOLUTE_VARIANT,),
) -> DataFrame:
    """Build one feature row per application, case and variant. Features are parsed once, before the join to cases."""
    feature_rows = with_cases(with_features(results, variants), case_lines)
    return feature_rows.select("case_name", "result_id", "hs_class", "features.*")
