"""Merge date intervals and aggregate values over them."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, expr, lead


def merge_intervals(
    df: DataFrame,
    keys: Sequence[str],
    max_gap_days: int,
    aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Transitively merge each key's intervals that overlap or are at most ``max_gap_days`` apart (gaps and islands).

    Intervals must satisfy ``start_date <= end_date``. ``aggregates`` maps the other columns to aggregate
    functions that can be reapplied to their own partial results, such as ``sum`` or ``max``. Intervals
    with the same start date are pre-aggregated, so each window partition holds at most one row per
    calendar day regardless of how many rows the key has.
    """
    agg_exprs = [
        agg_func(name).alias(name)
        for name, agg_func in {"end_date": F.max, **aggregates}.items()
    ]
    by_start_df = df.groupBy(*keys, "start_date").agg(*agg_exprs)

    window = Window.partitionBy(*keys).orderBy("start_date")
    prev_max_end = F.max("end_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    islands_df = by_start_df.withColumn(
        "opens", datediff("start_date", prev_max_end) > max_gap_days
    ).withColumn(
        "chain",
        count_if("opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
    )
    return (
        islands_df.groupBy(*keys, "chain")
        .agg(F.min("start_date").alias("start_date"), *agg_exprs)
        .drop("chain")
    )


def sum_over_segments(
    df: DataFrame, keys: Sequence[str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Split each key's timeline at every interval boundary and sum the ``amounts`` active in each segment.

    Intervals and segments both run from ``start_date`` to ``end_date`` inclusive. Gaps become segments with sums of
    0. Deltas are pre-aggregated by day, so each window partition holds at most one row per calendar day.
    """
    boundaries = expr("stack(2, start_date, 1, end_date + 1, -1) AS (_day, _sign)")
    by_day = df.select("*", boundaries).groupBy(*keys, "_day")
    deltas_df = by_day.agg(
        *(F.sum(amount * col("_sign")).alias(name) for name, amount in amounts.items())
    )
    window = Window.partitionBy(*keys).orderBy("_day")
    running_sums = (
        F.sum(name).over(window.rowsBetween(Window.unboundedPreceding, 0)).alias(name)
        for name in amounts
    )
    end_date = (lead("_day").over(window) - 1).alias("end_date")
    return deltas_df.select(
        *keys, col("_day").alias("start_date"), end_date, *running_sums
    ).dropna(subset="end_date")
