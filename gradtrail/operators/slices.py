"""Window calculations over groups of any size.

A window function sends a whole group to one task. This module instead range-partitions the ordered rows into
evenly sized slices. Each slice is processed independently, and a one-row summary per slice supplies the values
that the other slices need. The result is identical to that of a regular window function.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from gradtrail.session import checkpoint, get_shuffle_partitions

GROUP = "_group"
SLICE = "_slice"
POSITION = "_position"


class WindowMeasure(NamedTuple):
    """A window calculation that can be evaluated per slice and then combined across slices."""

    value: Column | str
    # Evaluates the measure over a window of either rows or slice summaries.
    over: Callable[[Column | str, WindowSpec], Column]
    # Aggregates a whole slice into a summary value.
    summarise: Callable[[Column | str], Column]
    # Merges the result from the row's own slice with the result from the other slices (null if none).
    combine: Callable[[Column, Column, WindowSpec], Column]


def lag_measure(value: Column | str) -> WindowMeasure:
    """Return a measure for ``value`` in the previous row (null for the first row)."""
    return _offset_measure(value, lag, max_by)


def lead_measure(value: Column | str) -> WindowMeasure:
    """Return a measure for ``value`` in the next row (null for the last row)."""
    return _offset_measure(value, lead, min_by)


def _offset_measure(
    value: Column | str,
    offset_func: Callable[..., Column],
    boundary_agg: Callable[..., Column],
) -> WindowMeasure:
    return WindowMeasure(
        value,
        over=lambda column, window: offset_func(column).over(window),
        summarise=lambda column: boundary_agg(column, POSITION),
        combine=lambda local, cross_slice, window: when(
            offset_func(POSITION).over(window).isNull(), cross_slice
        ).otherwise(local),
    )


def sum_before(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum of ``value`` over all preceding rows (0 for the first row)."""
    return WindowMeasure(
        value,
        _sum_preceding_rows,
        F.sum,
        combine=lambda local, cross_slice, _: local + zeroifnull(cross_slice),
    )


def _sum_preceding_rows(value: Column | str, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def max_before(value: Column | str) -> WindowMeasure:
    """Return a measure for the maximum ``value`` over all preceding rows."""
    return _max_measure(value, -1)


def group_max(value: Column | str) -> WindowMeasure:
    """Return a measure for the maximum ``value`` over the whole group."""
    return _max_measure(value, Window.unboundedFollowing)


def _max_measure(value: Column | str, frame_end: int) -> WindowMeasure:
    return WindowMeasure(
        value,
        over=lambda column, window: F.max(column).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        ),
        summarise=F.max,
        combine=lambda local, cross_slice, _: greatest(local, cross_slice),
    )


def nulls_last(order: Sequence[Column | str]) -> list[Column]:
    """Convert column names to ascending, nulls-last sort keys, leaving Column expressions unchanged."""
    return [asc_nulls_last(key) if isinstance(key, str) else key for key in order]


def _range_partition(
    df: DataFrame, sort_keys: Sequence[Column | str], num_slices: int
) -> DataFrame:
    """Range-partition ``df``, adding each row's slice id and a position that increases in ``sort_keys`` order.

    Slice bounds come from a sample, so the result is checkpointed to keep them stable for downstream steps.
    """
    sort_keys = nulls_last(sort_keys)
    partitioned_df = df.repartitionByRange(num_slices, *sort_keys)
    slice_cols = {SLICE: spark_partition_id(), POSITION: monotonically_increasing_id()}
    return checkpoint(
        partitioned_df.sortWithinPartitions(*sort_keys).withColumns(slice_cols)
    )


def apply_sliced_windows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *stages: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Add window measures partitioned by ``keys``. Later stages may reference measures from earlier ones.

    ``order`` must be unique within a group.
    """
    num_slices = get_shuffle_partitions(df.sparkSession)
    sliced_df = _range_partition(df, [*keys, *order], num_slices)
    # Spark does not know the checkpoint is partitioned by slice. Hash partitioning would put several slices in one task.
    result_df = sliced_df.repartitionById(num_slices, SLICE)
    window = Window.partitionBy(SLICE, *keys).orderBy(POSITION)
    for measures in stages:
        cross_slice_df = _compute_cross_slice_values(sliced_df, keys, measures)
        measure_cols = (
            measure.combine(
                measure.over(measure.value, window), col("_others")[name], window
            ).alias(name)
            for name, measure in measures.items()
        )
        joined_df = result_df.withColumn(GROUP, struct(*keys)).join(
            cross_slice_df, [GROUP, SLICE], "left"
        )
        sliced_df = result_df = joined_df.select(*result_df.columns, *measure_cols)
    return result_df.drop(SLICE, POSITION)


def _compute_cross_slice_values(
    sliced_df: DataFrame, keys: Sequence[str], measures: Mapping[str, WindowMeasure]
) -> DataFrame:
    """For each slice of a group, compute the contribution of the group's other slices.

    Only a slice's first and last groups can span other slices, so at most two rows per slice are broadcast.
    """
    by_slice = sliced_df.groupBy(struct(*keys).alias(GROUP), SLICE)
    summaries_df = by_slice.agg(
        *(m.summarise(m.value).alias(name) for name, m in measures.items())
    )
    group_window = Window.partitionBy(GROUP)
    cross_slice = struct(
        *(
            m.over(name, group_window.orderBy(SLICE)).alias(name)
            for name, m in measures.items()
        )
    )
    cross_slice_df = summaries_df.select(
        GROUP,
        SLICE,
        cross_slice.alias("_others"),
        count("*").over(group_window).alias("_slices"),
    )
    return broadcast(checkpoint(cross_slice_df.filter("_slices > 1").drop("_slices")))
