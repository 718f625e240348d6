"""Build bouts, periods of continuous enrollment at one college, from raw registry rows.

A *spell* is a raw row with parsed dates. A student's spells at a college are grouped into *islands* separated by
long gaps (gaps and islands). Each island is aggregated into one *bout* per branch. Overlapping bouts are merged,
and each bout's status takes the student's next bout into account.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    concat,
    count,
    datediff,
    expr,
    lit,
    struct,
    when,
    xxhash64,
)

from gradtrail.defaults import GAP_DAYS
from gradtrail.functions.dates import compact_date
from gradtrail.functions.text import blanks_to_null, recode
from gradtrail.operators.intervals import merge_intervals
from gradtrail.operators.numbering import number_rows
from gradtrail.operators.slices import lead_measure, lag_measure, sum_before
from gradtrail.operators.timelines import Transform, Timelines
from gradtrail.sources.schemas import COLLEGE_COLUMNS
from gradtrail.sources.snapshots import batch
from gradtrail.vocabulary import GRADUATED, REGISTRY_SOURCE, WITHDREW

IDENTIFIER_COLUMN = "your_unique_identifier"

# Published status labels. The transfer labels always say 131 days, regardless of the configured gap.
TRANSFERRED_WITHIN = "Transferred Within 131 days"
TRANSFERRED_AFTER = "Transferred After 131 days"
ENROLLED = "Enrolled (No Detail)"
ATTENDANCE_LABELS = {
    "F": "Enrolled Full-time",
    "H": "Enrolled Half-time",
    "Q": "Enrolled Three Quarter-time",
    "L": "Enrolled Less Than Half-time",
    "A": "On Leave",
}

DESCRIPTIVE_COLUMNS = (*COLLEGE_COLUMNS, "degree_title")
BOUT_ORDER = ("start_date", "bout_id")

# Columns that take the greater of the two values when bouts are merged.
MAX_MERGED_COLUMNS = (
    "bout_id",
    "college_code_branch",
    "two_year_4_year",
    "public_private",
    "end_date",
    "verified_date",
    "graduated",
    "enrollment_status",
    "degree_title",
    "major",
)

BOUT_COLUMNS = (
    "bout_id",
    IDENTIFIER_COLUMN,
    "college_code_branch",
    "college_name",
    "two_year_4_year",
    "public_private",
    "start_date",
    "end_date",
    "verified_date",
    "graduated",
    "enrollment_status",
    "degree_title",
    "major",
)

CLEAN_COLUMNS = (
    "batch",
    "bout_id",
    IDENTIFIER_COLUMN,
    "college_name",
    "college_code_branch",
    "public_private",
    "two_year_4_year",
    "previous_end",
    "start_date",
    "end_date",
    "next_start",
    "days_gap",
    "verified_date",
    "status",
    "data_source",
    "degree_title",
    "major",
)


def build_spells(detail: DataFrame) -> Timelines:
    """Build spells from rows with a student id and college code. Awards begin and end on the graduation date."""
    valid_df = blanks_to_null(
        detail.filter(f"{IDENTIFIER_COLUMN} <> '' AND college_code_branch <> ''")
    )

    def parse_spell_date(term_date_column: str) -> Column:
        return compact_date(
            expr(
                f"CASE graduated WHEN 'Y' THEN graduation_date WHEN 'N' THEN {term_date_column} END"
            )
        )

    spells = valid_df.withColumns(
        {
            "batch": batch(),
            "begin_date": parse_spell_date("enrollment_begin"),
            "end_date": parse_spell_date("enrollment_end"),
        }
    )
    spells = spells.select(
        "row_id",
        "batch",
        "snapshot_date",
        IDENTIFIER_COLUMN,
        *DESCRIPTIVE_COLUMNS,
        "begin_date",
        "end_date",
        "graduated",
        "enrollment_status",
        "major",
    )
    return Timelines.of(
        spells, IDENTIFIER_COLUMN, "batch", apart=_find_bout_id_collisions
    ).gathered(COLLEGE_COLUMNS)


def _find_bout_id_collisions(spells: DataFrame) -> DataFrame | None:
    """Return students whose bout ids may collide, or None. The id concatenates three parts without a delimiter."""
    id_prefix = expr(
        f"trim(TRAILING '0123456789' FROM {IDENTIFIER_COLUMN} || college_code_branch)"
    )
    prefixes = spells.select(id_prefix.alias("stem"), IDENTIFIER_COLUMN)
    # Compare hashes to keep this a hash aggregate; min/max on strings would require a sort aggregate.
    flagged_prefixes = prefixes.groupBy("stem").agg(
        (F.min(xxhash64(IDENTIFIER_COLUMN)) < F.max(xxhash64(IDENTIFIER_COLUMN))).alias(
            "shared"
        )
    )
    shared_prefixes = flagged_prefixes.filter("shared")
    return (
        None
        if shared_prefixes.isEmpty()
        else prefixes.distinct()
        .join(shared_prefixes, "stem", "semi")
        .select(IDENTIFIER_COLUMN)
    )


def with_breaks(spells: Timelines) -> Timelines:
    """Add ``previous_end``, the preceding end date at the same college, and ``break_days``, the gap since then."""
    spells = spells.scan(
        ["end_date", "begin_date", "row_id"],
        per=["college_name"],
        previous_end=lag_measure("end_date"),
    )
    return spells.with_columns(break_days=datediff("begin_date", "previous_end"))


def with_island_ids(spells: Timelines, is_island_start: Column) -> Timelines:
    """Add ``island``, a running count of the spells whose ``break_days`` satisfy ``is_island_start``."""
    start_flag = when(is_island_start, 1).otherwise(0)
    order_by = ["begin_date", "end_date", "row_id"]
    counted = with_breaks(spells).scan(
        order_by, per=["college_name"], opened_before=sum_before(start_flag)
    )
    return counted.with_columns(island=(col("opened_before") + start_flag).cast("int"))


def build_spell_islands(detail: DataFrame, gap_days: int = GAP_DAYS) -> Timelines:
    """Build spells and assign island ids. A gap of ``gap_days`` or more starts a new island."""
    return with_island_ids(build_spells(detail), col("break_days") >= gap_days)


def aggregate_bouts(islands: Timelines, **aggregates: Column) -> Timelines:
    """Aggregate spells into one bout per island and branch. ``aggregates`` add columns or override the defaults."""
    latest_spell = F.max(struct("end_date", "row_id", "enrollment_status", "major"))
    columns = {
        **{name: F.max(name) for name in (IDENTIFIER_COLUMN, *DESCRIPTIVE_COLUMNS)},
        "start_date": F.min("begin_date"),
        "end_date": F.max("end_date"),
        "verified_date": F.max("snapshot_date"),
        "graduated": expr("max(graduated) FILTER (WHERE graduated IN ('N', 'Y'))"),
        "enrollment_status": latest_spell["enrollment_status"],
        "major": latest_spell["major"],
        "source_rows": count("*"),
        **aggregates,
    }
    bout_id = concat(
        IDENTIFIER_COLUMN, "college_code_branch", col("island").cast("string")
    ).alias("bout_id")

    def aggregate_by(*keys: str) -> Transform:
        agg_exprs = [
            column.alias(name) for name, column in columns.items() if name not in keys
        ]
        return lambda df: df.groupBy(*keys, "batch", bout_id).agg(*agg_exprs)

    # Students on the regular path have no bout id collisions, so grouping them by student avoids another shuffle.
    return islands.transform(aggregate_by(IDENTIFIER_COLUMN), aggregate_by())


def _is_child_sql(bout_prefix: str, previous_prefix: str) -> str:
    """Build a SQL predicate: a previous bout exists and ends within this one, or null dates leave that unknown."""
    return f"""(coalesce({previous_prefix}start_date, {previous_prefix}end_date) IS NOT NULL
                AND ({previous_prefix}end_date BETWEEN {bout_prefix}start_date AND {bout_prefix}end_date) IS NOT FALSE)"""


def merge_overlaps(
    bouts: Timelines, also: Mapping[str, str] | None = None, keep_chained: bool = False
) -> Timelines:
    """Merge each overlapping bout (*child*) into the preceding bout (*parent*). A child following a child is dropped.

    ``also`` maps additional child columns to the parent columns they are merged with.
    With ``keep_chained``, chained children are kept unmerged, and ``is_child`` distinguishes them from parents.
    """
    parent_columns = {name: name for name in MAX_MERGED_COLUMNS} | dict(also or {})
    lead_measures = {
        f"next_{name}": lead_measure(name) for name in ("start_date", *parent_columns)
    }
    lag_measures = {
        f"previous_{name}": lag_measure(name) for name in ("start_date", "end_date")
    }
    is_child = expr(_is_child_sql("", "previous_"))
    follows_child = {"follows_child": lag_measure(is_child)} if keep_chained else None
    bouts = bouts.scan(
        BOUT_ORDER,
        per=["college_name"],
        **lag_measures,
        **lead_measures,
        then=follows_child,
    )

    def merge_children(df: DataFrame) -> DataFrame:
        has_child = expr(
            f"NOT is_child AND next_bout_id IS NOT NULL AND {_is_child_sql('next_', '')}"
        )
        keep_condition = (
            "NOT is_child OR follows_child" if keep_chained else "NOT is_child"
        )
        retained_bouts = (
            df.withColumn("is_child", is_child)
            .filter(keep_condition)
            .withColumn("has_child", has_child)
        )
        return retained_bouts.selectExpr(
            "batch",
            IDENTIFIER_COLUMN,
            "college_name",
            "start_date",
            *(
                f"greatest({parent_column}, if(has_child, next_{name}, NULL)) AS {name}"
                for name, parent_column in parent_columns.items()
            ),
            "least(previous_end_date, if(has_child, end_date, NULL)) AS previous_end",
            "if(has_child, 2, 1) AS bouts",
            *(["is_child"] if keep_chained else []),
        )

    return bouts.transform(merge_children)


def merge_all_overlaps(bouts: DataFrame) -> DataFrame:
    """Merge overlapping, nested and chained bouts at a college without dropping any.

    A bout that has a null date or ends before it starts is left unmerged.
    """
    bouts = bouts.selectExpr(
        "batch",
        "bout_id",
        IDENTIFIER_COLUMN,
        "college_name",
        "start_date",
        "end_date",
        "graduated <=> 'Y' AS graduated",
        "1L AS bouts",
    )
    aggregates = {"bout_id": F.max, "graduated": bool_or, "bouts": F.sum}
    # Isolate each invalid interval with its own grouping key, so the input is computed once for valid and invalid bouts.
    keyed = bouts.withColumn(
        "lone_bout", expr("if(start_date <= end_date, NULL, bout_id)")
    )
    merged = merge_intervals(
        keyed, [IDENTIFIER_COLUMN, "batch", "college_name", "lone_bout"], 0, aggregates
    )
    return merged.select(*bouts.columns)


def with_next_bout(bouts: Timelines) -> Timelines:
    """Add the start date and college of the student's next bout, and the ``days_gap`` until it starts."""
    order_by = ["start_date", "end_date", "bout_id"]
    bouts = bouts.scan(
        order_by,
        next_start=lead_measure("start_date"),
        next_college=lead_measure("college_name"),
    )
    return bouts.with_columns(days_gap=datediff("next_start", "end_date"))


def with_status(bouts: DataFrame, departure_status: Column) -> DataFrame:
    """Add ``status`` and ``data_source``. A non-null ``departure_status`` labels students who left without an award."""
    graduated = col("graduated")
    status = (
        when(graduated == "Y", GRADUATED)
        .when(col("enrollment_status") == "W", WITHDREW)
        .when(
            graduated == "N",
            coalesce(departure_status, recode("enrollment_status", ATTENDANCE_LABELS)),
        )
    )
    return bouts.withColumns(
        {"status": coalesce(status, lit(ENROLLED)), "data_source": lit(REGISTRY_SOURCE)}
    )


def build_clean_bouts(detail: DataFrame, gap_days: int = GAP_DAYS) -> DataFrame:
    """Build the bouts of every batch with their statuses. A gap of exactly ``gap_days`` is not a transfer."""
    return build_clean_timelines(detail, gap_days).rows


def build_clean_timelines(detail: DataFrame, gap_days: int = GAP_DAYS) -> Timelines:
    """Build the same bouts as ``build_clean_bouts``, still grouped by student."""
    bouts = with_next_bout(
        merge_overlaps(aggregate_bouts(build_spell_islands(detail, gap_days)))
    )
    gap = col("days_gap")
    transfer_status = when(gap < gap_days, TRANSFERRED_WITHIN).when(
        gap > gap_days, TRANSFERRED_AFTER
    )
    changed_college = col("college_name") != col("next_college")
    return bouts.transform(
        lambda df: with_status(df, when(changed_college, transfer_status)).select(
            *CLEAN_COLUMNS
        )
    )


def with_row_index(bouts: DataFrame) -> DataFrame:
    """Add a per-batch ``row_index`` so that staff can reference rows in a published table."""
    return number_rows(bouts, ["batch"], ["bout_id"], "row_index", few_groups=True)
