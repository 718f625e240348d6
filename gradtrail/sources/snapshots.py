"""Helpers for filtering the registry detail table by feed (direct or legacy) and snapshot."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

DIRECT_FEED = "direct"
LEGACY_FEED = "legacy"


def is_legacy() -> Column:
    return col("feed") == LEGACY_FEED


def batch() -> Column:
    """Return the batch key used for cleaning: one batch per direct snapshot and one for all legacy exports."""
    return when(is_legacy(), LEGACY_FEED).otherwise(col("snapshot_date").cast("string"))


def filter_legacy_rows(detail_df: DataFrame) -> DataFrame:
    return detail_df.filter(is_legacy())


def filter_direct_rows(
    detail_df: DataFrame, snapshot_dates: Sequence[date] | None = None
) -> DataFrame:
    """Return rows from the direct registry feed, optionally limited to the given snapshot dates."""
    direct_df = detail_df.filter(~is_legacy())
    return (
        direct_df
        if snapshot_dates is None
        else direct_df.filter(col("snapshot_date").isin(list(snapshot_dates)))
    )


def list_snapshot_dates(df: DataFrame) -> list[date]:
    """Return the distinct snapshot dates in ascending order. Collects at most one value per calendar day."""
    return sorted(
        row.snapshot_date for row in df.select("snapshot_date").distinct().collect()
    )


def list_direct_snapshot_dates(detail_df: DataFrame) -> list[date]:
    return list_snapshot_dates(filter_direct_rows(detail_df))


def select_snapshot(
    detail_df: DataFrame, snapshot_date: date | None = None
) -> DataFrame:
    """Return one direct snapshot, defaulting to the latest. The date is pushed down to the scan as a literal."""
    return filter_direct_rows(
        detail_df,
        (
            [snapshot_date]
            if snapshot_date
            else list_direct_snapshot_dates(detail_df)[-1:]
        ),
    )
