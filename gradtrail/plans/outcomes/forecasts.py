"""Forecast outcomes from a graduate's first college and compare them with actual outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, count, equal_null, lead, lit, struct

from gradtrail.functions.text import is_one_of
from gradtrail.operators.logistic import fit_logistic, probability
from gradtrail.plans.report.rates import with_college
from gradtrail.plans.report.standing import (
    FOUR_YEAR_DEGREE,
    GRAD_DEGREE,
    TWO_YEAR_DEGREE,
    contact_check_window,
)
from gradtrail.session import checkpoint

SECOND_AUTUMN_CHECK = 3
SIX_YEAR_CHECK = 17

RISK_FEATURES = ("hs_gpa", "highest_act", "grad_rate")


def _get_college_starters(
    standing: DataFrame, accounts: DataFrame, follow_up_check: int
) -> DataFrame:
    """Return contacts with a college at their first check, along with its ``grad_rate`` (0 if unknown).

    ``later`` holds their standing at ``follow_up_check``, or null if their class has not reached that check.
    """
    follow_up_standing = lead(struct("in_college", "grad_status", "grad_account_id"))
    selected_checks = standing.filter(col("check_no").isin(0, follow_up_check))
    paired_checks = selected_checks.withColumn(
        "later", follow_up_standing.over(contact_check_window())
    )
    return with_college(
        paired_checks.filter("check_no = 0 AND account_id IS NOT NULL"), accounts
    ).fillna(0.0, "grad_rate")


def compare_graduation_rates(standing: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compare projected and actual six-year graduation rates, grouped by first college."""
    has_degree = is_one_of(
        "later.grad_status", (TWO_YEAR_DEGREE, FOUR_YEAR_DEGREE, GRAD_DEGREE)
    )
    has_same_college_degree = has_degree & equal_null(
        "later.grad_account_id", "account_id"
    )
    starters = _get_college_starters(standing, accounts, SIX_YEAR_CHECK).dropna(
        subset="later"
    )
    return starters.groupBy("account_id").agg(
        count("*").alias("students"),
        avg("grad_rate").alias("projected_rate"),
        avg(has_degree.cast("int")).alias("actual_rate"),
        avg(has_same_college_degree.cast("int")).alias("same_college_rate"),
    )


def predict_dropout_risk(standing: DataFrame, accounts: DataFrame) -> DataFrame:
    """Predict each college starter's ``risk`` of being out of college by the second autumn.

    A single logistic regression is trained on starters with a known outcome (``left_college``) and used to
    score all starters. The risk is null if the model has no unique optimum.
    """
    starters = _get_college_starters(standing, accounts, SECOND_AUTUMN_CHECK)
    starters = starters.filter(
        "in_college AND highest_act IS NOT NULL AND abs(hs_gpa) < double('Infinity')"
    )
    starters = checkpoint(
        starters.selectExpr(
            "contact_id", "NOT later.in_college AS left_college", *RISK_FEATURES
        )
    )

    training_data = starters.selectExpr(
        "'all starters' AS cohort", "int(left_college) AS outcome", *RISK_FEATURES
    )
    model = fit_logistic(training_data, ["cohort"], RISK_FEATURES, "outcome").first()
    scoring_data = starters.withColumn(
        "coefficients", lit(model and model.coefficients).cast("array<double>")
    )
    return scoring_data.select(
        "contact_id", "left_college", probability(RISK_FEATURES).alias("risk")
    )
