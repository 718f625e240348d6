"""Time-ordered per-student calculations that tolerate heavy skew, such as one student with a third of all rows."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Window

from gradtrail.operators.abbreviations import shuffle_dictionary_encoded
from gradtrail.operators.skew import (
    broadcast_if_small,
    profile_key_skew,
    get_rows_per_task,
)
from gradtrail.operators.slices import WindowMeasure, nulls_last, apply_sliced_windows
from gradtrail.session import checkpoint, run_concurrently, get_shuffle_partitions

Transform = Callable[[DataFrame], DataFrame]
KeyFinder = Callable[[DataFrame], DataFrame | None]


@dataclass(frozen=True)
class Timelines:
    """Rows grouped by ``keys``, with the few oversized groups processed separately.

    Ordinary groups are shuffled once, by the first key, and every later window or aggregation reuses that
    partitioning. Oversized groups, such as a placeholder id shared by many people, go through the same
    steps in slices. If there are none, the query plan is the same as for regular window functions.

    ``tasks`` is the approximate number of tasks needed for the ordinary rows. It is based on row count, because
    Spark sizes partitions by shuffle bytes, a poor estimate of the memory needed to sort highly compressed rows.
    """

    keys: tuple[str, ...]
    ordinary: DataFrame
    oversized: DataFrame | None = None
    hot_keys: DataFrame | None = None
    tasks: int = 1

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: str,
        *secondary_keys: str,
        apart: KeyFinder = lambda df: None,
    ) -> Timelines:
        """Profile ``df`` for skew and split off its hot keys. It should be cheap to read: a table or a checkpoint.

        Keys returned by ``apart`` are also treated as hot, for steps that operate across a key's groups.
        """
        spark = df.sparkSession
        (hot_keys_df, non_hot_row_count), extra_keys_df = run_concurrently(
            spark, lambda: profile_key_skew(df, key, *secondary_keys), lambda: apart(df)
        )
        num_tasks = math.ceil(non_hot_row_count / get_rows_per_task(spark))
        if extra_keys_df is not None:
            hot_keys_df = broadcast_if_small(
                checkpoint(
                    (
                        extra_keys_df
                        if hot_keys_df is None
                        else extra_keys_df.union(hot_keys_df)
                    ).distinct()
                )
            )
        if hot_keys_df is None:
            return cls((key, *secondary_keys), df, tasks=num_tasks)
        ordinary_df, oversized_df = (
            df.join(hot_keys_df, key, how).select(*df.columns)
            for how in ("anti", "semi")
        )
        return cls(
            (key, *secondary_keys), ordinary_df, oversized_df, hot_keys_df, num_tasks
        )

    @property
    def rows(self) -> DataFrame:
        return (
            self.ordinary
            if self.oversized is None
            else self.ordinary.unionByName(self.oversized)
        )

    def transform(
        self, func: Transform, oversized_func: Transform | None = None
    ) -> Timelines:
        """Apply a transformation, which must preserve the key columns and process each ordinary group independently."""
        oversized_df = (
            None if self.oversized is None else (oversized_func or func)(self.oversized)
        )
        return replace(self, ordinary=func(self.ordinary), oversized=oversized_df)

    def with_columns(self, **columns: Column) -> Timelines:
        return self.transform(lambda df: df.withColumns(columns))

    def gathered(
        self, dictionary_cols: Sequence[str] = (), multiple_of: int = 1
    ) -> Timelines:
        """Repartition the ordinary rows by the first key, so that grouping them needs no further shuffle.

        Oversized groups are not repartitioned and rely on partial aggregation before the shuffle. ``dictionary_cols``
        are string columns whose values repeat across many keys; they are dictionary-encoded for large shuffles.
        """
        spark = self.ordinary.sparkSession
        key = self.keys[0]
        if self.tasks <= min(
            spark.sparkContext.defaultParallelism, get_shuffle_partitions(spark)
        ):
            # AQE keeps one partition per core and only coalesces the very small ones.
            return replace(self, ordinary=self.ordinary.repartition(key))
        num_partitions = (
            math.ceil(max(self.tasks, get_shuffle_partitions(spark)) / multiple_of)
            * multiple_of
        )

        def shuffle(df: DataFrame) -> DataFrame:
            return df.repartition(num_partitions, key)

        if dictionary_cols:
            return replace(
                self,
                ordinary=shuffle_dictionary_encoded(
                    self.ordinary, dictionary_cols, shuffle, 1 / self.tasks
                ),
            )
        return replace(self, ordinary=shuffle(self.ordinary))

    def gathered_by(self, key: str) -> DataFrame:
        """Repartition all rows by ``key``, keeping the task count. Oversized groups must already be reduced to few rows."""
        return Timelines((key,), self.rows, tasks=self.tasks).gathered().rows

    def scan(
        self,
        order: Sequence[str],
        *,
        per: Sequence[str] = (),
        then: Mapping[str, WindowMeasure] | None = None,
        **measures: WindowMeasure,
    ) -> Timelines:
        """Add window ``measures`` over each timeline, optionally partitioned further by the ``per`` columns.

        ``order`` is ascending with nulls last and must have no ties. Measures in ``then`` may reference ``measures``.
        """
        keys = [*self.keys, *per]
        window = Window.partitionBy(*keys).orderBy(*nulls_last(order))
        stages = [measures, then] if then else [measures]
        stage_cols = [
            {name: m.over(m.value, window) for name, m in stage.items()}
            for stage in stages
        ]
        return self.gathered().transform(
            lambda df: reduce(DataFrame.withColumns, stage_cols, df),
            lambda df: apply_sliced_windows(df, keys, order, *stages),
        )

    def look_up(self, lookup_df: DataFrame) -> Timelines:
        """Left join a lookup table that has one row per value of the first key.

        For oversized groups, the table is first filtered to the hot keys, usually making it small enough to broadcast.
        """
        key = self.keys[0]
        return self.transform(
            lambda df: df.join(lookup_df, key, "left"),
            lambda df: df.join(
                broadcast_if_small(lookup_df.join(self.hot_keys, key, "semi")),
                key,
                "left",
            ),
        )
