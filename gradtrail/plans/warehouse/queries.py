"""Named warehouse queries. Each takes a SparkSession and the directory containing the input tables."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from gradtrail.defaults import RUN_DATE
from gradtrail.operators.timelines import Timelines
from gradtrail.plans.warehouse import audits, bouts
from gradtrail.plans.warehouse import crm_bouts as crm_flavour
from gradtrail.session import run_concurrently, make_scratch_path
from gradtrail.sources import snapshots
from gradtrail.sources.tables import Tables

LATEST_SUBMITTED_CLASS = 2022


def _load_registry_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir)["registry_detail"]


def _is_latest_snapshot(detail: DataFrame) -> Column:
    return ~snapshots.is_legacy() & col("snapshot_date").isin(
        snapshots.list_direct_snapshot_dates(detail)[-1:]
    )


def _load_aggregated_bouts(spark: SparkSession, data_dir: str) -> Timelines:
    return bouts.aggregate_bouts(
        bouts.build_spell_islands(_load_registry_detail(spark, data_dir))
    )


def spell_islands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each raw row's dates and number the islands of continuous enrollment per student and college."""
    return bouts.build_spell_islands(
        _load_registry_detail(spark, data_dir)
    ).rows.select(
        "row_id",
        "batch",
        bouts.IDENTIFIER_COLUMN,
        "college_code_branch",
        "college_name",
        "begin_date",
        "end_date",
        "previous_end",
        "island",
    )


def bout_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each island into one bout per college branch."""
    return _load_aggregated_bouts(spark, data_dir).rows.select(
        "batch", *bouts.BOUT_COLUMNS, "source_rows"
    )


def overlap_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each overlapping bout into the preceding bout, one level deep."""
    merged = bouts.merge_overlaps(_load_aggregated_bouts(spark, data_dir))
    return merged.rows.select("batch", *bouts.BOUT_COLUMNS, "previous_end", "bouts")


def overlap_merge_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all overlapping, nested and chained bouts at a college without dropping any."""
    return bouts.merge_all_overlaps(_load_aggregated_bouts(spark, data_dir).rows)


def crm_bout_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build unmerged CRM bouts from the latest snapshot and derive their degree types."""
    unmerged = crm_flavour.build_bouts_with_degrees(
        snapshots.select_snapshot(_load_registry_detail(spark, data_dir))
    )
    return unmerged.rows.select(*bouts.BOUT_COLUMNS, "degree_type", "filled_type")


def crm_bouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the CRM variant of the bout table from the latest snapshot."""
    return crm_flavour.clean_bouts(
        snapshots.select_snapshot(_load_registry_detail(spark, data_dir))
    )
