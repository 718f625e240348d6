"""Exactly-once streaming writes to stored tables."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from gradtrail.sources.store import UpsertTable


def start_foreach_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and a tag that is stable across replays.

    The query polls for input every ``trigger_interval`` (e.g. ``"10 minutes"``). Without an interval, it
    processes all available data and stops. In both modes it resumes from ``checkpoint_dir``.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda batch_df, batch_id: process_batch(batch_df, f"batch {batch_id}")
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


@dataclass(frozen=True)
class StreamingAggregateTable:
    """An aggregate table maintained incrementally from a stream.

    ``summarise`` maps input rows to partial aggregates without grouping them. It is part of the streaming plan,
    so predicate pushdown and column pruning apply. ``combine`` merges partial aggregates into one row per group.
    It must be commutative and associative, and must never merge rows with different values in the
    ``key`` column.
    """

    name: str
    summarise: Callable[[DataFrame], DataFrame]
    combine: Callable[[DataFrame], DataFrame]
    key: str

    def _stored(self, spark: SparkSession, output: str) -> UpsertTable:
        return UpsertTable(spark, f"{output}/{self.name}", self.combine, self.key)

    def start(
        self, stream_df: DataFrame, output: str, trigger_interval: str | None = None
    ) -> StreamingQuery:
        def upsert_batch(batch_df: DataFrame, tag: str) -> None:
            self._stored(batch_df.sparkSession, output).upsert(
                self.combine(batch_df), tag
            )

        return start_foreach_batch(
            self.summarise(stream_df),
            upsert_batch,
            f"{output}/_progress/{self.name}",
            trigger_interval,
        )

    def read(self, spark: SparkSession, output: str) -> DataFrame:
        return self._stored(spark, output).read()

    def catch_up(self, stream_df: DataFrame, output: str) -> DataFrame:
        """Process all data that has arrived since the last run and return the table."""
        spark = stream_df.sparkSession
        self.start(stream_df, output).awaitTermination()
        if self._stored(spark, output).exists():
            return self.read(spark, output)
        return self.combine(self.summarise(spark.createDataFrame([], stream_df.schema)))
