"""Compare applicants' admission offers with where they enrolled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, lit, max_by

from gradtrail.functions.numbers import plain_number
from gradtrail.operators.skew import broadcast_if_small
from gradtrail.plans.report.rates import compute_college_rates, with_college
from gradtrail.session import checkpoint

# Round rates before comparing them so that floating-point error does not make equal rates differ.
RATE_DECIMALS = 6


def compare_offers_to_enrollment(
    standing: DataFrame, accounts: DataFrame, admission_results: DataFrame
) -> DataFrame:
    """Compare each admitted graduate's best offer with the college they attended in their first autumn.

    Colleges are ranked by projected graduation rate for the graduate's group, with ties broken by lowest id.
    ``undermatched`` is true if the attended college has a lower rate than the best offer, and null if either is unknown.
    """
    admitted = admission_results.filter(plain_number("y") == 1).filter(
        "student_id <> '' AND nces_id <> ''"
    )
    offers = checkpoint(admitted.select("student_id", "nces_id").distinct())
    rate = F.round(max_by("grad_rate", "account_id"), RATE_DECIMALS).alias("rate")
    rates = broadcast_if_small(
        compute_college_rates(accounts).groupBy("nces_id", "is_aah").agg(rate)
    )

    # Pre-aggregate offers for both rate groups to avoid join fan-out, since a student may have many contacts.
    rated_offers = offers.withColumn("is_aah", explode(lit([False, True]))).join(
        rates, ["nces_id", "is_aah"], "left"
    )
    offer_summary = rated_offers.groupBy("student_id", "is_aah").agg(
        count("*").alias("offers"),
        expr("min(struct(rate IS NULL, -rate, nces_id, rate)) AS best"),
    )
    first_autumn = with_college(standing.filter("check_no = 0"), accounts)
    graduates = (
        first_autumn.withColumnRenamed("network_student_id", "student_id")
        .join(broadcast_if_small(offer_summary), ["student_id", "is_aah"])
        .join(
            offers.withColumn("was_offered", lit(True)),
            ["student_id", "nces_id"],
            "left",
        )
        .join(rates, ["nces_id", "is_aah"], "left")
    )
    return graduates.selectExpr(
        "contact_id",
        "hs_class",
        "high_school",
        "offers",
        "best.nces_id AS best_nces_id",
        "best.rate AS best_rate",
        "nces_id AS first_nces_id",
        "rate AS first_rate",
        """CASE WHEN account_id IS NULL THEN 'not enrolled'
                WHEN nces_id IS NULL THEN 'unknown college'
                WHEN was_offered THEN 'took offer'
                ELSE 'elsewhere' END AS outcome""",
        "rate < best.rate AS undermatched",
    )
