"""Tests for linking registry rows without a student ID to graduates. All names are fictional."""

import re
from datetime import date

import pytest

from gradtrail.plans.intake import recovery as module
from gradtrail.plans.intake.recovery import Recovery
from gradtrail.sources.tables import SchoolRecords
from tests.support import table, values

DAY = date(2019, 6, 10)


def row(
    identifier: str | None, first_name: str | None, last_name: str, **columns
) -> dict:
    person = {
        "your_unique_identifier": identifier,
        "first_name": first_name,
        "last_name": last_name,
    }
    return person | {"high_school_code": "000001"} | columns


def record(student_id: str, first_name: str, last_name: str, **columns) -> dict:
    return {
        "student_id": student_id,
        "school_date": DAY,
        "first_name": first_name,
        "last_name": last_name,
    } | columns


# Each case is (unidentified row, expected candidate count, expected student ID).
CASES = [
    (row("NOID_", "JOSÉ", "STRAUSS"), 1, "S1"),
    (row(None, "pepe", "Orbeck", high_school_code="000002"), 1, "S1"),
    (row("", "JO", "LIND"), 1, "S1"),
    (row("S404_", "JOSE", "STRAUSS"), 0, None),
    (row("NOID_", "JOSÉ ", "STRAUSS"), 0, None),
    (row("NOID_", "JO", "STRAUSS"), 0, None),
    (row("NOID_", "JO", "LIND", high_school_grad_date="20190611"), 0, None),
    (row("NOID_", "JO", "LIND", high_school_code=""), 0, None),
    (row("_", "", "VALE"), 0, None),
    (row("NOID_", "ADA", "VALE"), 2, None),
]


def build_recovery(spark) -> Recovery:
    graduates = [
        {"student_id": student, "graduation_date": DAY, "site_id": 1}
        for student in ("S1", "S1", "S2", "S3")
    ]
    history = [
        record(
            "S1", "Pepe", "Strauß", legal_first_name="José", legal_last_name="Orbeck"
        ),
        record("S1", "Jo", "Lind", school_date=date(2016, 1, 1), legal_first_name="JO"),
        record("S2", "Ada", "Vale", legal_first_name=""),
        record("S3", "ada", "vale"),
    ]
    sites = [
        {"site_id": 1, "ceeb_code": code} for code in ("000001", "000001", "000002", "")
    ]
    school_dfs = (
        table(spark, name, *rows)
        for name, rows in zip(SchoolRecords._fields, (graduates, history, sites))
    )
    detail_df = table(
        spark,
        "registry_detail",
        *(case[0] for case in CASES),
        row("__S2__", "JO", "LIND")
    )
    return Recovery(detail_df, SchoolRecords(*school_dfs))


@pytest.fixture(scope="module")
def recovery(spark) -> Recovery:
    return build_recovery(spark)


def test_outcomes_for_zero_one_and_two_candidates(recovery):
    expected = [(row_id, *case[1:]) for row_id, case in enumerate(CASES, 1)]
    assert values(recovery.outcomes(), "row_id", "candidates", "student_id") == expected
    assert values(recovery.namesakes(), "first_name", "student_id") == [
        ("ADA", "S2"),
        ("ADA", "S3"),
    ]


def test_recovers_identifier_only_for_unique_matches(recovery):
    actual_ids = [
        identifier
        for _, identifier in values(
            recovery.mended_detail(), "row_id", "your_unique_identifier"
        )
    ]
    assert actual_ids == ["S1_"] * 3 + [
        case[0]["your_unique_identifier"] for case in CASES[3:]
    ] + ["__S2__"]


def test_all_joins_are_equi_joins(spark, monkeypatch):
    monkeypatch.setattr(module, "checkpoint", lambda df: df)
    monkeypatch.setattr(module, "broadcast_if_small", lambda df: df)
    plan = (
        build_recovery(spark).outcomes()._jdf.queryExecution().executedPlan().toString()
    )
    assert "legal_last_name" in plan and not re.search("NestedLoop|Cartesian", plan)
