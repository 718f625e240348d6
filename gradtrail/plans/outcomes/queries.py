"""Named queries for student outcomes. Each takes a SparkSession and the input data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gradtrail.defaults import RUN_DATE
from gradtrail.plans.importer.jobs import RegistryImport
from gradtrail.plans.outcomes import colleges, forecasts, offers, routes, stopouts
from gradtrail.plans.outcomes.jobs import report_subgroups, update_crm
from gradtrail.plans.report.jobs import build_contact_histories
from gradtrail.plans.report.standing import compute_standings
from gradtrail.session import make_scratch_path
from gradtrail.sources.tables import Tables


def _load_standing_and_accounts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    crm = Tables(spark, data_dir).crm()
    return (
        compute_standings(build_contact_histories(crm, RUN_DATE), RUN_DATE),
        crm.accounts,
    )


def transfer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transfers between colleges and how many end in graduation at the destination college."""
    return routes.transfer_flows(
        RegistryImport.of_newest_snapshot(
            Tables(spark, data_dir)
        ).sessions_with_status()
    )


def college_pathways(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize student outcomes by pathway through two-year and four-year colleges."""
    latest_import = RegistryImport.of_newest_snapshot(Tables(spark, data_dir))
    return routes.summarize_pathways(
        latest_import.sessions_with_status(), latest_import.degree_list
    )


def college_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group college codes that identify the same institution across renames and branches."""
    return colleges.group_college_codes(Tables(spark, data_dir)["registry_detail"])


def approx_college_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct student counts per college, by academic year and across all years."""
    return colleges.estimate_headcounts(Tables(spark, data_dir)["registry_detail"])


def approx_time_to_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles of the time from high school to a student's first degree at each college."""
    return colleges.estimate_time_to_degree(Tables(spark, data_dir)["registry_detail"])


def approx_term_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate gaps between terms per college, to check that the allowed gap covers its summer break."""
    return colleges.estimate_term_gaps(Tables(spark, data_dir)["registry_detail"])


def projected_vs_actual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare projected and actual six-year graduation rates by initial college."""
    return forecasts.compare_graduation_rates(
        *_load_standing_and_accounts(spark, data_dir)
    )


def persistence_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each entering student's risk of dropping out by the second autumn, to prioritize adviser outreach."""
    return forecasts.predict_dropout_risk(*_load_standing_and_accounts(spark, data_dir))


def persistence_after_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run import, merge, upsert and report end to end, and return the snapshot's effect on persistence per class."""
    return update_crm(
        Tables(spark, data_dir), make_scratch_path(spark, "crm-update"), RUN_DATE
    )


def admission_follow_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare admitted applicants' first-autumn enrollment with their best admission offer."""
    return offers.compare_offers_to_enrollment(
        *_load_standing_and_accounts(spark, data_dir),
        Tables(spark, data_dir)["admission_results"],
    )


def stopout_outreach(spark: SparkSession, data_dir: str) -> DataFrame:
    """List students who left without a degree, ranked within each class by descending full-time-equivalent days."""
    return stopouts.build_outreach_list(
        RegistryImport.of_newest_snapshot(Tables(spark, data_dir))
    )
