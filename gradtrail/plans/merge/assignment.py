"""One-to-one matching of imported sessions to CRM enrollments.

Matching is greedy. Pairs are ordered by rule rank, then by import start, session id and enrollment id descending,
and a pair is accepted unless either side is already matched. Only rows with the same contact and college compete.
Nearly all such groups are tiny, so their pairs are collected into one array and scanned. Group sizes are counted
first to handle skew: a skewed group gets the same result without materializing its pairs, and an oversized group
without being loaded into a single task.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, datediff, expr, greatest

from gradtrail.operators.skew import broadcast_if_small, get_max_group_rows
from gradtrail.plans.merge.cases import MATCH_KEY, match_rank
from gradtrail.plans.merge.crowded import match_distributed, match_per_group
from gradtrail.session import checkpoint, get_shuffle_partitions
from gradtrail.vocabulary import MISSING_ID

PAIR_COLUMNS = ("session_id", "enrollment_id", *MATCH_KEY, "start_offset", "match_rank")
_TILE_KEY = ("sessions_strip", "stays_strip")

MAX_LISTED_PAIRS = 10_000


def _select_match_side(df: DataFrame, id_column: str, side: str) -> DataFrame:
    linked = df.filter(
        (col("contact_id") != MISSING_ID) & (col("account_id") != MISSING_ID)
    )
    return linked.selectExpr(
        id_column,
        *MATCH_KEY,
        f"start_date AS {side}_start",
        f"end_date AS {side}_end",
        f"status AS {side}_status",
    )


def _start_offset() -> Column:
    return datediff("crm_start", "import_start")


def _build_ranked_pairs(
    sessions: DataFrame, crm_rows: DataFrame, *extra_join_keys: str
) -> DataFrame:
    pairs = sessions.join(crm_rows, [*MATCH_KEY, *extra_join_keys])
    return pairs.withColumns(
        {"start_offset": _start_offset(), "match_rank": match_rank()}
    )


def _find_skewed_groups(sessions: DataFrame, crm_rows: DataFrame) -> DataFrame:
    """Return the groups with too many pairs for one task, with row counts ``sessions`` (import) and ``stays`` (CRM)."""
    combined = sessions.selectExpr(*MATCH_KEY, "true AS imported").union(
        crm_rows.selectExpr(*MATCH_KEY, "false")
    )
    counts = expr("count_if(imported) AS sessions"), expr(
        "count_if(NOT imported) AS stays"
    )
    max_pairs = min(MAX_LISTED_PAIRS, get_max_group_rows(sessions.sparkSession))
    return (
        combined.groupBy(*MATCH_KEY)
        .agg(*counts)
        .filter(f"double(sessions) * stays > {max_pairs}")
    )


def build_candidate_pairs(imported: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Return every candidate pair with its rank, to explain matches. ``assign_matches`` does not use this output.

    Skewed groups are salted on both sides, which splits their pairs into a grid of tiles spread across tasks.
    """
    sessions = _select_match_side(imported, "session_id", "import")
    crm_rows = _select_match_side(enrollments, "enrollment_id", "crm")
    skewed = _find_skewed_groups(sessions, crm_rows)
    if skewed.isEmpty():
        return _build_ranked_pairs(sessions, crm_rows).select(*PAIR_COLUMNS)

    spark = imported.sparkSession
    skewed, bucket_size = broadcast_if_small(checkpoint(skewed)), math.isqrt(
        get_max_group_rows(spark)
    )

    def add_salt(
        df: DataFrame, id_column: str, this_side: str, other_side: str
    ) -> DataFrame:
        num_buckets, num_other_buckets = (
            f"int(nvl(ceil({side} / {bucket_size}), 1))"
            for side in (this_side, other_side)
        )
        salted = df.join(skewed, MATCH_KEY, "left").selectExpr(
            *df.columns,
            f"pmod(hash({id_column}), {num_buckets}) AS {this_side}_strip",
            f"explode(sequence(0, {num_other_buckets} - 1)) AS {other_side}_strip",
        )
        return salted.repartition(get_shuffle_partitions(spark), *MATCH_KEY, *_TILE_KEY)

    sides = add_salt(sessions, "session_id", "sessions", "stays"), add_salt(
        crm_rows, "enrollment_id", "stays", "sessions"
    )
    return _build_ranked_pairs(*sides, *_TILE_KEY).select(*PAIR_COLUMNS)


def assign_matches(imported: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Return the matched pairs. Both inputs are read more than once, so they should be tables or checkpoints."""
    sessions = _select_match_side(imported, "session_id", "import")
    crm_rows = _select_match_side(enrollments, "enrollment_id", "crm")
    skewed = _find_skewed_groups(sessions, crm_rows)
    if skewed.isEmpty():
        return _match_pairs_greedily(sessions, crm_rows)

    def filter_sides(groups: DataFrame, how: str) -> tuple[DataFrame, DataFrame]:
        return sessions.join(groups, MATCH_KEY, how), crm_rows.join(
            groups, MATCH_KEY, how
        )

    skewed = broadcast_if_small(checkpoint(skewed))
    fits_one_task = greatest("sessions", "stays") <= get_max_group_rows(
        imported.sparkSession
    )
    pairs = match_per_group(*filter_sides(skewed.filter(fits_one_task), "semi"))
    if not (oversized := skewed.filter(~fits_one_task)).isEmpty():
        pairs = reduce(
            DataFrame.union, match_distributed(*filter_sides(oversized, "semi")), pairs
        )

    skewed_sessions, skewed_crm_rows = filter_sides(skewed, "semi")
    pairs = pairs.join(skewed_sessions, "session_id").join(
        skewed_crm_rows.drop(*MATCH_KEY), "enrollment_id"
    )
    pairs = pairs.withColumn("start_offset", _start_offset()).select(*PAIR_COLUMNS)
    return _match_pairs_greedily(*filter_sides(skewed, "anti")).union(pairs)


def _match_pairs_greedily(sessions: DataFrame, crm_rows: DataFrame) -> DataFrame:
    pair_struct = "struct(-match_rank AS merit, import_start, session_id, enrollment_id, start_offset, match_rank)"
    sorted_pairs = f"sort_array(collect_list({pair_struct}), false)"
    matched = """aggregate(pairs, slice(pairs, 1, 1), (taken, pair) ->
                   if(exists(taken, t -> t.session_id = pair.session_id OR t.enrollment_id = pair.enrollment_id),
                      taken, array_append(taken, pair)))"""
    groups = (
        _build_ranked_pairs(sessions, crm_rows)
        .groupBy(*MATCH_KEY)
        .agg(expr(sorted_pairs).alias("pairs"))
    )
    return groups.selectExpr(*MATCH_KEY, f"inline({matched})").select(*PAIR_COLUMNS)
