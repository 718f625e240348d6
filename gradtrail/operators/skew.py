"""Hot key detection and skew-aware joins."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from gradtrail.session import checkpoint, get_shuffle_partitions

MAX_GROUP_ROWS_SETTING = "spark.gradtrail.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 100_000

TASK_ROWS_SETTING = "spark.gradtrail.taskRows"
DEFAULT_TASK_ROWS = 400_000

# Expected sample size for a group at the row limit, which estimates the group's size to within about 7%.
SAMPLED_ROWS_AT_LIMIT = 200

# DataFrames whose input files total at most this size are cheaper to recompute than to checkpoint.
SMALL_INPUT_BYTES = 4 * 2**20

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 32 * 2**20

# Up to this many matches per row, join fan-out is small enough for adaptive query execution (AQE) alone.
MAX_UNTILED_PARTNERS = 32

ROW_NO = "_row_no"
TILE_ROW = "_tile_row"
TILE_COLUMN = "_tile_column"


def get_max_group_rows(spark: SparkSession) -> int:
    """Return the maximum group size for a single task. Larger groups are split, which does not affect results."""
    return int(spark.conf.get(MAX_GROUP_ROWS_SETTING, str(DEFAULT_MAX_GROUP_ROWS)))


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target row count per sort or aggregation task. It affects the number of tasks, not the results."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def hot_keys(df: DataFrame, key: str, *secondary_keys: str) -> DataFrame | None:
    """Return the non-null ``key`` values with an oversized (``key``, ``secondary_keys``) group, ready to be joined.

    Returns None if there are none. Sizes are estimated from a sample and only affect how a key's rows are
    processed, never the result. This triggers a Spark job, so ``df`` should be cheap to read.
    """
    return profile_key_skew(df, key, *secondary_keys)[0]


def profile_key_skew(
    df: DataFrame, key: str, *secondary_keys: str
) -> tuple[DataFrame | None, int]:
    """Return the hot keys (see ``hot_keys``) and the estimated total row count of all other keys.

    A key is also hot if its groups each fit in a task but their combined size does not.
    """
    max_group_rows = get_max_group_rows(df.sparkSession)
    fraction = min(1.0, SAMPLED_ROWS_AT_LIMIT / max_group_rows)
    group_counts_df = (
        df.select(key, *secondary_keys)
        .sample(fraction, seed=0)
        .dropna(subset=key)
        .groupBy(key, *secondary_keys)
        .count()
    )
    key_size = F.sum("count") / fraction
    largest_group_size = F.max("count") / fraction
    is_hot = (largest_group_size > max_group_rows) | (
        key_size > max(max_group_rows, get_rows_per_task(df.sparkSession))
    )
    key_sizes_df = group_counts_df.groupBy(key).agg(
        key_size.alias("_size"), is_hot.alias("_is_hot")
    )
    has_hot_keys, non_hot_row_count = key_sizes_df.selectExpr(
        "bool_or(_is_hot)", "sum(if(_is_hot, 0, _size))"
    ).first()
    return (
        _broadcast_if_measured_small(key_sizes_df.filter("_is_hot").select(key))
        if has_hot_keys
        else None
    ), round(non_hot_row_count or 0)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` if it is small enough, for a join whose other side may have hot keys.

    The actual data size is measured, since a small file may decompress to any size. If the rows are too many or
    too wide to broadcast, they are checkpointed, because AQE needs a plain table in order to split the skewed
    partitions of a shuffle join.
    """
    is_small_input = (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= SMALL_INPUT_BYTES
    )
    return (
        broadcast(df)
        if is_small_input and _is_broadcastable(df.coalesce(1))
        else _broadcast_if_measured_small(df)
    )


def _broadcast_if_measured_small(df: DataFrame) -> DataFrame:
    df = checkpoint(df)
    # Without a hint, the planner would still choose the join strategy from the file size.
    return broadcast(df) if _is_broadcastable(df) else df.hint("merge")


def _is_broadcastable(df: DataFrame) -> bool:
    row_bytes_sql = f"{8 * len(df.columns)} + octet_length(string(struct(*)))"
    row_count, total_bytes = df.selectExpr(
        "count(*)", f"coalesce(sum({row_bytes_sql}), 0)"
    ).first()
    return row_count <= MAX_BROADCAST_ROWS and total_bytes <= MAX_BROADCAST_BYTES


def join_in_tiles(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    are_tables: bool = False,
) -> DataFrame:
    """Perform an inner or left many-to-many join on ``keys`` that may be skewed on both sides.

    AQE detects skew from input bytes, so it misses keys with few input rows but high fan-out. Such keys are
    salted on both sides, splitting their cross product into square tiles that are spread across tasks. ``right``
    is counted first, so it should be the side that is cheaper to read. With ``are_tables``, both sides are
    reread instead of checkpointed, so non-skewed keys still benefit from bucketing.
    """
    keys, max_group_rows = list(keys), get_max_group_rows(left.sparkSession)

    def count_by_key(df: DataFrame, count_col: str) -> DataFrame:
        return df.dropna(subset=keys).groupBy(*keys).agg(count("*").alias(count_col))

    if (
        count_by_key(right, "width")
        .filter(col("width") > min(MAX_UNTILED_PARTNERS, math.isqrt(max_group_rows)))
        .isEmpty()
    ):
        return left.join(right, keys, how)

    if not are_tables:
        left, right = checkpoint(left), checkpoint(right)
    key_counts_df = count_by_key(left, "_height").join(
        count_by_key(right, "_width"), keys
    )
    hot_keys_df = _broadcast_if_measured_small(
        key_counts_df.filter(col("_height") > max_group_rows / col("_width"))
    )
    if hot_keys_df.isEmpty():
        return left.join(right, keys, how)

    def salt_hot_keys(
        df: DataFrame,
        tile_col: str,
        count_col: str,
        other_tile_col: str,
        other_count_col: str,
    ) -> DataFrame:
        def count_tiles(col_name: str) -> Column:
            return ceil(col(col_name) / math.isqrt(max_group_rows))

        # Salt by row id so that duplicate rows can go to different tiles. The checkpoint keeps the ids stable.
        salted_df = checkpoint(
            df.join(hot_keys_df, keys).withColumn(ROW_NO, monotonically_increasing_id())
        ).select(
            *df.columns,
            pmod(xxhash64(ROW_NO), count_tiles(count_col)).alias(tile_col),
            explode(sequence(lit(0), count_tiles(other_count_col) - 1)).alias(
                other_tile_col
            ),
        )
        return salted_df.repartition(
            get_shuffle_partitions(df.sparkSession), *keys, TILE_ROW, TILE_COLUMN
        )

    non_hot_joined_df = left.join(hot_keys_df, keys, "anti").join(
        right.join(hot_keys_df, keys, "anti"), keys, how
    )
    hot_joined_df = salt_hot_keys(
        left, TILE_ROW, "_height", TILE_COLUMN, "_width"
    ).join(
        salt_hot_keys(right, TILE_COLUMN, "_width", TILE_ROW, "_height"),
        [*keys, TILE_ROW, TILE_COLUMN],
    )
    return non_hot_joined_df.unionByName(hot_joined_df.drop(TILE_ROW, TILE_COLUMN))
