"""Training, scoring and backtesting for the admission models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, isnotnull

from gradtrail.functions.text import matches_fully
from gradtrail.operators.logistic import fit_logistic, log_loss, probability
from gradtrail.operators.skew import broadcast_if_small
from gradtrail.plans.odds.applications import ABSOLUTE_VARIANT, build_case_features

MODEL_KEY = ["case_name", "variant"]
FEATURES = ("gpa", "act")


def _fit_models(applications: DataFrame) -> DataFrame:
    """Fit the models, keeping those trained on at least one admission and one denial."""
    return fit_logistic(applications, MODEL_KEY, FEATURES, "y").filter(
        "positives BETWEEN 1 AND n_used - 1"
    )


def fit_cases(
    results: DataFrame,
    case_lines: DataFrame,
    variants: Sequence[str] = (ABSOLUTE_VARIANT,),
) -> DataFrame:
    """Fit one model per case and variant. Models with no unique optimum are returned with null coefficients."""
    return _fit_models(build_case_features(results, case_lines, variants)).selectExpr(
        *MODEL_KEY,
        "n",
        "n_used",
        "coefficients[1] AS gpa_coef",
        "coefficients[2] AS act_coef",
        "coefficients[0] AS intercept",
        "score",
        "loss",
    )


def score_applications(
    results: DataFrame,
    case_lines: DataFrame,
    models: DataFrame,
    variants: Sequence[str] = (ABSOLUTE_VARIANT,),
) -> DataFrame:
    """Predict the admission probability of each application under every model for its cases.

    Applications need both a GPA and an ACT score, but may be undecided.
    """
    coefficients = array("intercept", "gpa_coef", "act_coef").alias("coefficients")
    fitted_models = models.dropna(subset="intercept").select(*MODEL_KEY, coefficients)
    applications = build_case_features(results, case_lines, variants).dropna(
        subset=FEATURES
    )
    return applications.join(broadcast_if_small(fitted_models), MODEL_KEY).select(
        *MODEL_KEY,
        "result_id",
        probability(FEATURES).alias("probability"),
        isnotnull("y").alias("trained_on"),
    )


def backtest(results: DataFrame, case_lines: DataFrame) -> DataFrame:
    """Train each case's model on earlier high school classes and evaluate it on the latest class."""
    results = results.filter(matches_fully("hs_class", "[0-9]{4}"))
    is_latest_class = col("hs_class") == results.agg(F.max("hs_class")).first()[0]
    applications = build_case_features(results, case_lines).dropna(
        subset=[*FEATURES, "y"]
    )
    models = _fit_models(applications.filter(~is_latest_class)).selectExpr(
        "case_name", "n_used AS n_train", "coefficients"
    )
    prediction = probability(FEATURES)
    return (
        applications.filter(is_latest_class)
        .join(broadcast_if_small(models), "case_name")
        .groupBy("case_name", "n_train")
        .agg(
            count("*").alias("n_test"),
            avg("y").alias("actual_rate"),
            avg(prediction).alias("predicted_rate"),
            avg(F.pow(prediction - col("y"), 2)).alias("brier"),
            avg(log_loss(FEATURES, "y")).alias("loss"),
        )
    )
