"""Greedy matching for skewed groups that have too many candidate pairs to materialize.

Rules are applied in priority order. For each rule, rows with the same values in its equality fields form a *pool*.
The pool's sessions, ordered by start date and id, are the *slots* (``seat`` columns) its CRM rows are assigned to.

A group too large for one task shrinks with every rule, so pool sizes are recomputed before each. The sizes determine
which rules can be skipped, which need their pools split into blocks, and when the remaining rows fit in one task.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    floor,
    greatest,
    lit,
    pandas_udf,
    row_number,
    zeroifnull,
)

from gradtrail.operators.numbering import descending, number_rows
from gradtrail.operators.skew import broadcast_if_small, get_max_group_rows
from gradtrail.plans.merge import seating
from gradtrail.plans.merge.cases import MATCH_KEY, MATCH_RULES, MatchRule
from gradtrail.session import checkpoint, run_concurrently, write_and_reread

cloudpickle.register_pickle_by_value(seating)

_PAIRS_SCHEMA = "session_id bigint, enrollment_id string, match_rank int"
_POOL_KEY = [*MATCH_KEY, "pool"]
_BLOCK_KEY = [*_POOL_KEY, "block"]


def _filter_by_rule(df: DataFrame, rule: MatchRule, side: str) -> DataFrame:
    """Return the rows eligible for ``rule``, with ``pool`` and ``day``. ``day`` is 0 unless ``rule.near`` is set."""
    return df.withColumns(
        {"pool": expr(rule.pool(side)), "day": expr(rule.day(side))}
    ).dropna(subset="pool")


def match_per_group(sessions: DataFrame, crm_rows: DataFrame) -> DataFrame:
    """Match each group within a single task. Neither side of a group may be oversized."""
    tolerances = {rule.rank: rule.reach() for rule in MATCH_RULES}

    def with_pools(df: DataFrame, side: str, *cols: str) -> DataFrame:
        pools = (f"{rule.pool(side)} AS pool_{rule.rank}" for rule in MATCH_RULES)
        return df.selectExpr(
            *MATCH_KEY,
            *cols,
            *pools,
            *(f"{rule.day(side)} AS day_{rule.rank}" for rule in MATCH_RULES),
        )

    def match_group(sessions_pdf, crm_pdf):
        sessions_pdf = sessions_pdf.sort_values(
            ["import_start", "session_id"], na_position="first"
        )
        sessions_pdf = sessions_pdf.set_index("session_id")
        crm_pdf = crm_pdf.set_index("enrollment_id").sort_index(ascending=False)
        matched = []
        for rank, tolerance in tolerances.items():
            pairs, crm_idx_by_pool = [], crm_pdf.groupby(f"pool_{rank}").indices
            session_days = sessions_pdf[f"day_{rank}"].to_numpy()
            crm_days = crm_pdf[f"day_{rank}"].to_numpy()
            for pool, slots in sessions_pdf.groupby(f"pool_{rank}").indices.items():
                crm_idx = crm_idx_by_pool.get(pool, [])
                assigned = seating.assign_slots(
                    seating.seats_by_day(session_days[slots]),
                    crm_days[crm_idx],
                    *tolerance,
                )
                pairs += [
                    (sessions_pdf.index[slots[slot]], crm_pdf.index[crm_idx[i]], rank)
                    for i, _, slot in assigned
                ]
            sessions_pdf = sessions_pdf.drop([pair[0] for pair in pairs])
            crm_pdf = crm_pdf.drop([pair[1] for pair in pairs])
            matched += pairs
        return pd.DataFrame(
            matched, columns=["session_id", "enrollment_id", "match_rank"]
        )

    session_groups = with_pools(
        sessions, "import", "session_id", "import_start"
    ).groupBy(*MATCH_KEY)
    crm_groups = with_pools(crm_rows, "crm", "enrollment_id").groupBy(*MATCH_KEY)
    return session_groups.cogroup(crm_groups).applyInPandas(match_group, _PAIRS_SCHEMA)


def match_distributed(sessions: DataFrame, crm_rows: DataFrame) -> Iterator[DataFrame]:
    """Match groups of any size, yielding pairs in rule priority order."""
    spark, rules = sessions.sparkSession, list(MATCH_RULES)
    max_rows = get_max_group_rows(spark)
    while rules:
        sessions, crm_rows = run_concurrently(
            spark,
            partial(write_and_reread, sessions),
            partial(write_and_reread, crm_rows),
        )
        pools = _compute_pool_sizes(sessions, crm_rows, rules)
        by_rank = (
            pools.groupBy("rank")
            .agg(F.max("size"), expr("max(size) FILTER (WHERE is_shared)"))
            .dropna()
        )
        sizes = by_rank.collect()
        if not sizes:
            return
        if all(max_shared_size <= max_rows for _, _, max_shared_size in sizes):
            # The last rule's pools are whole groups, so every matchable group now fits in one task.
            # Rerunning the rules already applied is safe: they match none of the remaining rows.
            groups = broadcast_if_small(
                pools.where("is_shared").select(*MATCH_KEY).distinct()
            )
            yield match_per_group(
                sessions.join(groups, MATCH_KEY, "semi"),
                crm_rows.join(groups, MATCH_KEY, "semi"),
            )
            return

        max_size_by_rank = {rank: size for rank, size, _ in sizes}
        rule, *rules = (rule for rule in rules if rule.rank in max_size_by_rank)
        pairs = _match_by_rule(
            rule,
            sessions,
            crm_rows,
            is_oversized=max_size_by_rank[rule.rank] > max_rows,
        )
        pairs = write_and_reread(
            pairs.select(
                "session_id", "enrollment_id", lit(rule.rank).alias("match_rank")
            )
        )
        yield pairs
        sessions = sessions.join(pairs, "session_id", "anti")
        crm_rows = crm_rows.join(pairs, "enrollment_id", "anti")


def _compute_pool_sizes(
    sessions: DataFrame, crm_rows: DataFrame, rules: Sequence[MatchRule]
) -> DataFrame:
    """Return, per ``rank`` and pool, the ``size`` of the larger side and whether both sides have rows (``is_shared``)."""

    def count_rows(df: DataFrame, side: str) -> DataFrame:
        pools = ", ".join(f"{rule.rank}, {rule.pool(side)}" for rule in rules)
        grouped = df.groupBy(
            *MATCH_KEY, f"{side}_start", f"{side}_end", f"{side}_status"
        ).count()
        return grouped.selectExpr(
            *MATCH_KEY,
            f"stack({len(rules)}, {pools}) AS (rank, pool)",
            f"count AS {side}_rows",
        )

    counts = (
        count_rows(sessions, "import")
        .unionByName(count_rows(crm_rows, "crm"), allowMissingColumns=True)
        .dropna(subset="pool")
    )
    session_count = F.sum("import_rows")
    crm_count = F.sum("crm_rows")
    return counts.groupBy("rank", *_POOL_KEY).agg(
        greatest(session_count, crm_count).alias("size"),
        (session_count.isNotNull() & crm_count.isNotNull()).alias("is_shared"),
    )


def _match_by_rule(
    rule: MatchRule, sessions: DataFrame, crm_rows: DataFrame, is_oversized: bool
) -> DataFrame:
    slots = _filter_by_rule(sessions, rule, "import")
    eligible_crm = _filter_by_rule(crm_rows, rule, "crm")
    if not rule.near:
        return _assign_by_position(slots, eligible_crm, is_oversized)
    return (
        _assign_in_blocks(slots, eligible_crm, rule)
        if is_oversized
        else _assign_by_pool(slots, eligible_crm, rule)
    )


def _assign_by_position(
    slots: DataFrame, crm_rows: DataFrame, is_oversized: bool
) -> DataFrame:
    """Assign each pool's n-th CRM row to its n-th slot from the end, for rules where every slot is within tolerance."""

    def add_row_number(df: DataFrame, *sort_columns: str) -> DataFrame:
        order = [descending(name) for name in sort_columns]
        if is_oversized:
            return number_rows(df, _POOL_KEY, order, "place")
        pool_window = Window.partitionBy(*_POOL_KEY).orderBy(
            *(key.ordering() for key in order)
        )
        return df.withColumn("place", row_number().over(pool_window))

    jobs = partial(add_row_number, slots, "import_start", "session_id"), partial(
        add_row_number, crm_rows, "enrollment_id"
    )
    slots, crm_rows = run_concurrently(slots.sparkSession, *jobs)
    return slots.join(crm_rows, [*_POOL_KEY, "place"])


def _assign_by_pool(
    slots: DataFrame, crm_rows: DataFrame, rule: MatchRule
) -> DataFrame:
    """Assign each pool's CRM rows to slots within a single task. Neither side of a pool may be oversized."""
    tolerance = rule.reach()

    def assign_batch(session_days, crm_days):
        pools = zip(map(seating.seats_by_day, session_days), crm_days, strict=True)
        return pd.Series(
            [
                list(map(list, seating.assign_slots(ranges, days, *tolerance)))
                for ranges, days in pools
            ]
        )

    slots = slots.groupBy(*_POOL_KEY).agg(
        expr("sort_array(collect_list(struct(day, session_id))) AS seats")
    )
    crm_rows = crm_rows.groupBy(*_POOL_KEY).agg(
        expr("sort_array(collect_list(struct(enrollment_id, day)), false) AS stays")
    )
    assigned = pandas_udf(assign_batch, "array<array<int>>")("seats.day", "stays.day")
    projection = """inline(transform(taken, t ->
                   struct(seats[t[2]].session_id AS session_id, stays[t[0]].enrollment_id AS enrollment_id)))"""
    return (
        slots.join(crm_rows, _POOL_KEY)
        .withColumn("taken", assigned)
        .selectExpr(projection)
    )


def _assign_in_blocks(
    slots: DataFrame, crm_rows: DataFrame, rule: MatchRule
) -> DataFrame:
    """Split each pool's CRM rows into blocks and assign them to slots in parallel, iterating to a fixed point.

    Each block starts from an estimate of how many slots per day the preceding blocks have used. Every iteration
    replaces the estimates with the actual counts, until they converge. Each iteration finalizes at least one
    more block and one more day, and a pool with a single block needs only one iteration.
    """
    slots, crm_rows = run_concurrently(
        slots.sparkSession,
        partial(number_rows, slots, _POOL_KEY, ["import_start", "session_id"], "seat"),
        partial(
            number_rows, crm_rows, _POOL_KEY, [descending("enrollment_id")], "place"
        ),
    )
    block = floor((col("place") - 1) / get_max_group_rows(slots.sparkSession)).alias(
        "block"
    )
    sorted_rows = expr("sort_array(collect_list(struct(place, day, enrollment_id)))")
    blocks = checkpoint(
        crm_rows.groupBy(*_POOL_KEY, block).agg(sorted_rows.alias("stays"))
    )

    slot_ranges = slots.groupBy(*_POOL_KEY, "day").agg(
        F.min("seat").alias("first_seat"), F.max("seat").alias("last_seat")
    )
    availability = (
        blocks.select(*_BLOCK_KEY)
        .join(slot_ranges, _POOL_KEY)
        .withColumn("last_free", col("last_seat"))
    )
    preceding_blocks = (
        Window.partitionBy(*_POOL_KEY, "day")
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    used_slot_count = zeroifnull(F.sum("count").over(preceding_blocks))
    last_free = greatest(col("last_seat") - used_slot_count, col("first_seat") - 1)
    while True:
        assigned = checkpoint(_run_block_assignment(blocks, availability, rule))
        usage = availability.join(
            assigned.groupBy(*_BLOCK_KEY, "day").count(), [*_BLOCK_KEY, "day"], "left"
        )
        updated_columns = {
            "last_free": last_free,
            "was_right": last_free == col("last_free"),
        }
        availability = write_and_reread(
            usage.withColumns(updated_columns).drop("count")
        )
        if availability.where("NOT was_right").isEmpty():
            return slots.join(assigned, [*_POOL_KEY, "seat"])


def _run_block_assignment(
    blocks: DataFrame, availability: DataFrame, rule: MatchRule
) -> DataFrame:
    tolerance = rule.reach()

    def assign_batch(slot_days, first_slots, last_free_slots, crm_days):
        block_inputs = zip(
            map(zip, slot_days, first_slots, last_free_slots), crm_days, strict=True
        )
        return pd.Series(
            [
                list(map(list, seating.assign_slots(ranges, days, *tolerance)))
                for ranges, days in block_inputs
            ]
        )

    free_slots = availability.groupBy(*_BLOCK_KEY).agg(
        expr("sort_array(collect_list(struct(day, first_seat, last_free))) AS free")
    )
    assigned = pandas_udf(assign_batch, "array<array<bigint>>")(
        "free.day", "free.first_seat", "free.last_free", "stays.day"
    )
    projection = """inline(transform(taken, t ->
                   struct(stays[int(t[0])].enrollment_id AS enrollment_id, t[1] AS day, t[2] AS seat)))"""
    return (
        blocks.join(free_slots, _BLOCK_KEY)
        .withColumn("taken", assigned)
        .selectExpr(*_BLOCK_KEY, projection)
    )
