"""Named queries on the registry deliveries. Each takes a SparkSession and the directory of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradtrail.plans.intake import audits
from gradtrail.plans.intake.recovery import Recovery
from gradtrail.session import make_scratch_path
from gradtrail.sources.tables import Tables


def detail_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that fail data quality checks in each raw snapshot."""
    return audits.count_quality_issues(Tables(spark, data_dir)["registry_detail"])


def snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms the registry added, removed or changed between consecutive snapshots."""
    return audits.diff_snapshot_terms(Tables(spark, data_dir)["registry_detail"])


def identifier_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link rows without a known identifier to a graduate by name, high school and graduation date."""
    tables = Tables(spark, data_dir)
    return Recovery(tables["registry_detail"], tables.schools()).outcomes()
