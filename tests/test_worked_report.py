"""Tests for report queries on four graduates of the class of 2018, using hand-calculated expected values.

Ana earns a bachelor's degree at North in four years. Ben earns an associate's at Valley in two, and has been at
North since. Cy leaves North after one semester. Di, the only one from another high school, never enrolls.
"""

from datetime import date

import pytest
from pytest import approx

from gradtrail.plans.outcomes.queries import projected_vs_actual
from gradtrail.plans.report import queries, rates
from tests.support import table, values, write_tables

FOUR_YEAR = "Public, 4-year or above"
TWO_YEAR = "Public, 2-year"


def make_account(
    account_id: str, college_type: str | None, *percentages: str | None
) -> dict:
    """Build a CRM account row. Percentage order: retention, graduation (overall, group), transfer (overall, group)."""
    base_fields = {
        "account_id": account_id,
        "account_name": account_id,
        "college_type": college_type,
    }
    return base_fields | dict(zip(rates.PERCENTAGE_COLUMNS, percentages, strict=False))


@pytest.fixture(scope="module")
def class_dir(tmp_path_factory):
    enrollments = [
        ("Ana", "North", "2018-08-20", "2022-05-15", "Graduated", "Bachelor's"),
        ("Ben", "Valley", "2018-10-15", "2020-05-15", "Graduated", "Associate's"),
        ("Ben", "North", "2020-09-01", None, "Attending", "Bachelor's"),
        ("Cy", "North", "2018-08-20", "2019-01-19", "Withdrew", "Bachelor's"),
    ]
    columns = (
        "contact_id",
        "account_id",
        "start_date",
        "end_date",
        "status",
        "degree_type",
    )
    contacts = {
        "Ana": {},
        "Ben": {},
        "Cy": {"ethnicity": "Hispanic"},
        "Di": {"high_school": "Vale"},
    }
    return write_tables(
        tmp_path_factory.mktemp("class"),
        crm_contacts=[
            {"contact_id": name, "hs_class": "2018", **overrides}
            for name, overrides in contacts.items()
        ],
        crm_accounts=[
            make_account("North", FOUR_YEAR, "90", "70", "50"),
            make_account("Valley", TWO_YEAR, "60", "20", "", "30"),
        ],
        crm_enrollments=[
            dict(zip(columns, enrollment, strict=True)) for enrollment in enrollments
        ],
    )


def test_college_rates_handle_edge_cases(spark):
    cases = {
        ("half the gap", FOUR_YEAR, "90", "70%", "50"): (0.7, 0.9, 0.5, 0.8),
        ("half the gap equals retention", FOUR_YEAR, "20", "70", "30"): (
            0.7,
            0.2,
            0.3,
            0.2,
        ),
        ("just below retention", FOUR_YEAR, "20.1", "70", "30"): (
            0.7,
            0.201,
            0.3,
            0.001,
        ),
        ("group does better", FOUR_YEAR, "90", "50", "70"): (0.5, 0.9, 0.7, 0.9),
        ("group rate of zero", FOUR_YEAR, "90", "70", "0"): (0.7, 0.9, 0.0, 0.9),
        ("unreadable", FOUR_YEAR, "#N/A", " 70", None): (None, None, None, None),
        ("transfers", TWO_YEAR, "60", "20", None, "30", "10"): (0.35, 0.6, 0.05, 0.6),
        ("no transfers", TWO_YEAR, None, None, None, "0", None): (
            None,
            None,
            None,
            None,
        ),
        ("employer", "Employment", "90", "70", "50"): (0, 0, 0, 0),
        ("untyped", None, "90", "70", "50"): (0, 0, 0, 0),
    }
    rates_df = rates.compute_college_rates(
        table(spark, "crm_accounts", *(make_account(*case) for case in cases))
    )
    actual = {
        (row.account_id, row.is_aah): (row.grad_rate, row.retention_rate)
        for row in rates_df.collect()
    }
    for (name, *_), expected in cases.items():
        assert (*actual[name, False], *actual[name, True]) == approx(expected), name


def test_rates_by_semester(spark, class_dir):
    columns = (
        "contact_id",
        "semester",
        "college_name",
        "simple_type",
        "grad_rate",
        "retention_rate",
        "rate_change",
    )
    rows = {
        row[:2]: row[2:]
        for row in values(queries.student_term_rates(spark, class_dir), *columns)
    }
    assert len(rows) == 4 * 13
    assert rows["Ana", 1] == approx(("North", "4 yr", 0.7, 0.9, None))
    assert rows["Ana", 8] == approx(("North", "4 yr", 0.7, 0.9, 0))
    assert rows["Ana", 9] == approx((None, "Grad", 1, 1, 0.3))
    assert rows["Ben", 4] == approx(("Valley", "2 yr", 0.35, 0.6, 0))
    assert rows["Ben", 5] == approx(("North", "4 yr", 0.7, 0.9, 0.35))
    assert rows["Cy", 1] == approx(("North", "4 yr", 0.5, 0.8, None))
    assert rows["Cy", 2] == (None, None, None, None, -0.5)


def test_student_details(spark, class_dir):
    columns = (
        "contact_id",
        "current_status",
        "initial_college_name",
        "initial_grad_rate",
    )
    assert values(
        queries.cohort_student_detail(spark, class_dir),
        *columns,
        "persist_semesters",
        "ba_semester"
    ) == [
        ("Ana", "Has 4yr", "North", 0.7, 8, 8),
        ("Ben", "Has 2yr, pursuing 4yr", "Valley", approx(0.35), 4, 0),
        ("Cy", "No college", "North", 0.5, 1, 0),
        ("Di", "No college", None, 0, 0, 0),
    ]


def test_cohort_summary_status_shares(spark, class_dir):
    summary_df = queries.cohort_summary(spark, class_dir).filter(
        "check_date = '2020-08-31'"
    )
    share_columns = (
        "enrolled_4yr",
        "grad_2yr",
        "no_college",
        "grad_2_or_4yr",
        "enrolled_2_or_4yr",
    )
    assert values(
        summary_df, "high_school", "is_total", "students", *share_columns
    ) == [
        ("All", True, 4, 0.25, 0.25, 0.5, 0.25, 0.25),
        ("Hill", False, 3, *[1 / 3] * 5),
        ("Vale", False, 1, 0, 0, 1, 0, 0),
    ]


def test_graduation_milestones(spark, class_dir):
    totals_df = queries.graduation_milestones(spark, class_dir).filter("is_total")
    assert values(
        totals_df, "check_date", "years_out", "grad_4yr", "grad_2yr", "no_degree"
    ) == [
        (date(2021, 8, 31), "3 years", 0, 0.25, 0.75),
        (date(2022, 8, 31), "4 years", 0.25, 0.25, 0.5),
        (date(2023, 8, 31), "5 years", 0.25, 0.25, 0.5),
        (date(2024, 8, 31), "6 years", 0.25, 0.25, 0.5),
        (date(2024, 10, 15), "6+ years", 0.25, 0.25, 0.5),
    ]


def test_class_overview(spark, class_dir):
    assert sorted(queries.class_overview(spark, class_dir).collect()) == [
        (2018, "BA", 4, [0.5, 0.25, 0.25, 0.25, *[0.5] * 9]),
        (2018, "BA/AA", 4, [0.75, *[0.5] * 12]),
    ]


def test_projected_vs_actual_graduation_rates(spark, class_dir):
    assert sorted(map(tuple, projected_vs_actual(spark, class_dir).collect())) == [
        ("North", 2, approx(0.6), 0.5, 0.5),
        ("Valley", 1, approx(0.35), 1, 1),
    ]
