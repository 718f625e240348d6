"""Assign row numbers within groups of any size.

The input is materialised once as a Parquet table. Only its key columns are read to sample the bounds of evenly sized
slices (range partitions) and then to count each slice exactly. Full rows are shuffled only once, to be numbered within
their slice. The bounds are literals in the query plan, so a retried task assigns every row to the same slice.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    expr,
    from_json,
    get,
    lit,
    struct,
    to_json,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from gradtrail.operators.skew import get_max_group_rows, get_rows_per_task
from gradtrail.operators.slices import GROUP, SLICE
from gradtrail.session import write_and_reread

SAMPLED_KEYS_PER_SLICE = 50
MAX_SLICES = 20_000


class SortKey(NamedTuple):
    value: Column
    is_descending: bool = False

    def ordering(self) -> Column:
        return (
            self.value.desc_nulls_last()
            if self.is_descending
            else self.value.asc_nulls_last()
        )


def descending(name: str) -> SortKey:
    return SortKey(col(name), is_descending=True)


def _to_sort_key(key: SortKey | Column | str) -> SortKey:
    return (
        key
        if isinstance(key, SortKey)
        else SortKey(col(key) if isinstance(key, str) else key)
    )


def number_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[SortKey | Column | str],
    name: str,
    few_groups: bool = False,
) -> DataFrame:
    """Add a 1-based bigint row number within each group. ``order`` sorts nulls last and must be unique within a group.

    With ``few_groups``, all groups share the same slices. Rows repeated across groups are then shuffled together,
    which improves compression.
    """
    spark = rows.sparkSession
    stored_df = write_and_reread(rows)
    sort_keys = [_to_sort_key(key) for key in order]
    row_count = stored_df.count()
    slice_id = _range_slice_id(
        stored_df,
        row_count,
        sort_keys if few_groups else [*map(_to_sort_key, keys), *sort_keys],
    )
    sliced_df = stored_df.withColumns(
        {GROUP: struct(*keys), SLICE: lit(0) if slice_id is None else slice_id}
    )
    slice_window = Window.partitionBy(GROUP, SLICE).orderBy(
        *(key.ordering() for key in sort_keys)
    )
    row_number = F.row_number().over(slice_window).cast("long")
    if slice_id is None:
        return sliced_df.select(*rows.columns, row_number.alias(name))

    num_partitions = max(
        math.ceil(row_count / get_rows_per_task(spark)),
        spark.sparkContext.defaultParallelism,
    )
    numbered_df = sliced_df.repartitionById(num_partitions, SLICE).withColumn(
        name, row_number
    )
    preceding_slices = (
        Window.partitionBy(GROUP)
        .orderBy(SLICE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts_df = sliced_df.groupBy(GROUP, SLICE).count()
    # The broadcast stays small: only a slice's first group (or each group, with few_groups) can have a nonzero offset.
    offsets_df = counts_df.select(
        GROUP, SLICE, F.sum("count").over(preceding_slices).alias("_offset")
    ).filter("_offset > 0")
    # With plain equality, Spark would infer a filter on the slice expression for a side that lacks its input columns.
    join_condition = expr(f"{GROUP} <=> _of_group AND {SLICE} <=> _of_slice")
    joined_df = numbered_df.join(
        broadcast(offsets_df.toDF("_of_group", "_of_slice", "_offset")),
        join_condition,
        "left",
    )
    return joined_df.select(
        *rows.columns, (col(name) + zeroifnull("_offset")).alias(name)
    )


def _range_slice_id(
    df: DataFrame, row_count: int, keys: Sequence[SortKey]
) -> Column | None:
    """Return a slice id that splits rows evenly and is non-decreasing in ``keys`` order, or None if they fit one task."""
    num_slices = min(
        math.ceil(row_count / get_max_group_rows(df.sparkSession)), MAX_SLICES
    )
    if num_slices <= 1:
        return None
    key_struct = struct(*(key.value.alias(f"key{i}") for i, key in enumerate(keys)))
    sample_size = num_slices * SAMPLED_KEYS_PER_SLICE
    sample_df = (
        df.sample(min(sample_size / row_count, 1.0), seed=0)
        .orderBy(*(key.ordering() for key in keys))
        .limit(2 * sample_size)
    )
    sampled_keys = [row[0] for row in sample_df.select(to_json(key_struct)).collect()]
    json_bounds = [
        sampled_keys[i * len(sampled_keys) // num_slices]
        for i in range(1, num_slices)
        if sampled_keys
    ]
    bounds = from_json(
        lit(f"[{','.join(json_bounds)}]"),
        ArrayType(df.select(key_struct).schema[0].dataType),
    )

    def is_at_or_after_bound(bound_index: Column) -> Column:
        # This is evaluated several times per row, so compare the keys individually to avoid building a struct.
        is_at_or_after = lit(True)
        for i, key in reversed(list(enumerate(keys))):
            value = key.value
            bound = get(bounds, bound_index)[f"key{i}"]
            is_after = coalesce(
                value < bound if key.is_descending else value > bound, value.isNull()
            )
            is_at_or_after = when(value.eqNullSafe(bound), is_at_or_after).otherwise(
                is_after
            )
        return (bound_index < len(json_bounds)) & is_at_or_after

    def bisect(acc: Column, step: Column) -> Column:
        return when(is_at_or_after_bound(acc + step - 1), acc + step).otherwise(acc)

    return aggregate(
        lit([2**power for power in reversed(range((num_slices - 1).bit_length()))]),
        lit(0),
        bisect,
    )
