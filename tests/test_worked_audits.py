"""Tests for audits and adviser lists against hand-calculated results."""

from datetime import date

from gradtrail.plans.outcomes import queries as outcomes
from gradtrail.plans.outcomes.subgroups import subgroup_outcomes
from tests.support import make_graduation_row, term, values, write_tables

DAY, EARLIER = date(2019, 6, 10), date(2020, 1, 1)
SOUTH = {"college_code_branch": "000200-00", "college_name": "SOUTH"}
COLLEGES = [{"opeid": "10000", "nces_id": "N1"}, {"opeid": "20000", "nces_id": "N2"}]


def of(student_id: str, *rows: dict) -> list[dict]:
    return [row | {"your_unique_identifier": f"{student_id}_"} for row in rows]


def stay(
    contact: str,
    account: str,
    start: str = "2019-09-01",
    end: str | None = None,
    **columns,
) -> dict:
    ids = {"contact_id": contact, "account_id": account}
    return (
        ids
        | {
            "start_date": start,
            "end_date": end,
            "status": "Attending",
            "degree_type": "Bachelor's",
        }
        | columns
    )


def test_student_with_conflicting_profiles_counts_in_both_subgroups_but_once_per_class(
    spark,
):
    profiles_df = spark.createDataFrame(
        [
            *[("S1", 2019, 1, "F")] * 2,
            ("S1", 2019, 1, ""),
            ("S2", 2019, 1, None),
            ("S3", 2019, None, "F"),
        ],
        "student_id string, hs_graduation_year int, high_school_id long, gender string",
    )
    terms_df = spark.createDataFrame(
        [("S1", 2020), ("S2", 2021), (None, 2020)],
        "student_id string, academic_year int",
    )
    degrees_df = spark.createDataFrame(
        [
            ("S1", "Bachelors", 2026),
            ("S2", "Associates", 2025),
            ("S3", "Certificate", 2021),
        ],
        "student_id string, degree_type string, college_graduation_year int",
    )
    result_df = subgroup_outcomes(profiles_df, terms_df, degrees_df, ["gender"])
    assert values(
        result_df,
        "is_total",
        "high_school_id",
        "subgroup",
        "students",
        "completed",
        "enrolled_gap",
    ) == [
        (False, None, "F", 1, 0, 0),
        (False, 1, None, 2, 1, 0),
        (False, 1, "F", 1, 0, 1 / 2),
        (True, None, None, 2, 1, 1 / 2 - 1 / 3),
        (True, None, "F", 2, 0, 1 / 2 - 1 / 3),
    ]


def test_admission_follow_through_classifies_each_outcome(spark, tmp_path):
    colleges = [
        ("A0", "N1", "10"),
        ("A1", "N1", "40"),
        ("A2", "N2", "80"),
        ("A3", "N3", "80"),
        ("A4", "", "99"),
    ]
    offers = {
        "S1": ["N1", "N1", "N2", "N3", "N0"],
        "S2": ["N1"],
        "S3": ["N0"],
        "S4": ["N2"],
        "S5": [""],
    }
    input_dir = write_tables(
        tmp_path,
        crm_contacts=[
            {"contact_id": f"C{n}", "network_student_id": f"S{n}"} for n in range(1, 6)
        ],
        crm_accounts=[
            {
                "account_id": account,
                "nces_id": nces_id,
                "grad_pct": grad_pct,
                "college_type": "Public, 4-year or above",
            }
            for account, nces_id, grad_pct in colleges
        ],
        crm_enrollments=[stay("C1", "A0"), stay("C2", "A2"), stay("C4", "A4")],
        admission_results=[
            {"student_id": "S2", "nces_id": "N2", "y": "0"},
            *(
                {"student_id": student, "nces_id": nces_id, "y": "1.0"}
                for student in offers
                for nces_id in offers[student]
            ),
        ],
    )
    result_df = outcomes.admission_follow_through(spark, input_dir).drop(
        "hs_class", "high_school"
    )
    assert values(result_df, *result_df.columns) == [
        ("C1", 4, "N2", 0.8, "N1", 0.4, "took offer", True),
        ("C2", 1, "N1", 0.4, "N2", 0.8, "elsewhere", False),
        ("C3", 1, "N0", None, None, None, "not enrolled", None),
        ("C4", 1, "N2", 0.8, None, None, "unknown college", None),
    ]


def test_enrolled_days_with_overlapping_terms(spark, tmp_path):
    rows = [
        # Four 10-day periods: half-time, three-quarter-time, both colleges (combined load capped), half-time again.
        *of("S1", term("20200101", "20200130", enrollment_status="H")),
        *of("S1", term("20200111", "20200130", enrollment_status="Q")),
        *of("S1", term("20200121", "20200209", enrollment_status="H", **SOUTH)),
        *of(
            "S2",
            term("20200101", "20200101"),
            term("20200301", "20200304", enrollment_status="L"),
        ),
        *of("S3", term("20200201", "20200101", enrollment_status="F")),
        *of("S4", term("20200101", "20200501"), make_graduation_row("20200601")),
        *of("S5", term("20240101", "20240801")),
    ]
    result_df = outcomes.stopout_outreach(
        spark, write_tables(tmp_path, registry_detail=rows, college_list=COLLEGES)
    )
    assert values(result_df, *result_df.columns) == [
        ("S1", "2019", "N2", date(2020, 2, 9), 40, 10, 27.5, 1),
        ("S2", "2019", "N1", date(2020, 3, 4), 5, 0, 1.0, 2),
        ("S3", "2019", "N1", date(2020, 1, 1), 0, 0, 0.0, 3),
    ]
