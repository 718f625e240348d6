"""The admission odds job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gradtrail.plans.odds.applications import ABSOLUTE_VARIANT
from gradtrail.plans.odds.models import fit_cases
from gradtrail.sources.store import write_table


def write_models(
    results: DataFrame,
    case_lines: DataFrame,
    output_dir: str,
    variants: Sequence[str] = (ABSOLUTE_VARIANT,),
) -> DataFrame:
    """Fit the models for every case, write them as CSV, and return the stored copy."""
    return write_table(
        f"{output_dir}/admission_odds.csv", fit_cases(results, case_lines, variants)
    )
