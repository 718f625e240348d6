"""Named queries for college applications. Each takes a SparkSession and the input directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradtrail.plans.odds import applications, models
from gradtrail.plans.odds.jobs import write_models
from gradtrail.session import make_scratch_path
from gradtrail.sources.tables import Tables


def _load_results_and_cases(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    tables = Tables(spark, data_dir)
    return tables["admission_results"], tables["odds_cases"]


def tolerant_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse spreadsheet text into integers, decimals and percentages, preserving unparseable text."""
    return applications.parse_numeric_columns(
        Tables(spark, data_dir)["admission_results"]
    )


def odds_case_slices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each application to every case whose conditions it meets."""
    return applications.with_cases(*_load_results_and_cases(spark, data_dir)).select(
        "case_name", "result_id"
    )


def odds_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build numeric feature rows from applications for the absolute and relative ACT score variants."""
    variants = (applications.ABSOLUTE_VARIANT, *applications.RELATIVE_VARIANTS)
    feature_rows = applications.with_features(
        Tables(spark, data_dir)["admission_results"], variants
    )
    return feature_rows.select("result_id", "features.*").dropna()


def admission_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one admission model per case on GPA and ACT score."""
    return write_models(
        *_load_results_and_cases(spark, data_dir), make_scratch_path(spark, "odds")
    ).drop("variant")


def admission_odds_relative(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the general models, which use the ACT score relative to the college's 25th or 50th percentile."""
    return write_models(
        *_load_results_and_cases(spark, data_dir),
        make_scratch_path(spark, "odds"),
        applications.RELATIVE_VARIANTS,
    )


def admission_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score applications with the stored models, including undecided applications."""
    results, case_lines = _load_results_and_cases(spark, data_dir)
    stored_models = write_models(results, case_lines, make_scratch_path(spark, "odds"))
    return models.score_applications(results, case_lines, stored_models).drop("variant")


def admission_odds_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train each case's model on earlier high school classes and evaluate it on the latest class."""
    return models.backtest(*_load_results_and_cases(spark, data_dir))
