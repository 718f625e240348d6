"""Tests for queries over registry and school records, using hand-calculated expected values."""

from datetime import date

import pytest

from gradtrail.plans.intake import queries as intake
from gradtrail.plans.odds import queries as odds
from gradtrail.plans.outcomes import queries as outcomes
from gradtrail.plans.warehouse import queries as warehouse
from gradtrail.streaming.queries import stream_student_standing
from tests.support import SNAPSHOT_DATE, make_graduation_row, term, values, write_tables

JUNE_DATE = date(2019, 6, 10)
VALLEY = {
    "college_code_branch": "000200-00",
    "college_name": "VALLEY",
    "two_year_4_year": "2-year",
}


def of(student: str, *rows: dict) -> list[dict]:
    return [row | {"your_unique_identifier": f"{student}_"} for row in rows]


def graduate(student: str, year: int = 2019, day: date | None = JUNE_DATE) -> dict:
    return {
        "student_id": student,
        "graduation_date": day,
        "graduation_year": year,
        "site_id": 1,
    }


@pytest.fixture(scope="module")
def schools_dir(tmp_path_factory):
    ana = {
        "student_id": "S1",
        "school_date": JUNE_DATE,
        "first_name": "Ana",
        "last_name": "Doe",
        "legal_last_name": "",
    }
    ana |= {
        "legal_first_name": "Anabel",
        "birth_date": date(2001, 2, 3),
        "gender": "X",
        "federal_race": "Asian",
    }
    sites = [(2019, "Hill"), (2020, "Hill Prep"), (2021, None)]
    report_file_names = [
        "x" * 22 + "HS000001" + "y" * 7 + "_r.pdf",
        "x" * 22 + "HS000009.pdf",
        "short.pdf",
        "ACADEMICS.pdf",
        "a.PDF",
    ]
    return write_tables(
        tmp_path_factory.mktemp("schools"),
        graduates=[
            graduate("S1"),
            graduate("S1"),
            graduate("S2", 2015),
            graduate("S3", 2014, None),
        ],
        student_history=[
            ana | {"is_sed": True},
            ana | {"is_sed": None},
            {"student_id": "S2", "school_date": SNAPSHOT_DATE},
        ],
        site_history=[
            {"site_id": 1, "site_name": "Hill High", "ceeb_code": "000001"}
            | {"academic_year": year, "site_short_name": name}
            for year, name in sites
        ],
        delivered_files=[{"file_name": name} for name in report_file_names],
    )


def test_detail_validation_counts_each_error_type(spark, tmp_path):
    rows = [
        term("20200110", "20200110"),
        term("20200110", "20200110", major=""),
        term("20200110", "20200109"),
        term("20200230", None, college_code_branch="000100"),
        make_graduation_row(None),
        {
            "record_found_y_n": "N",
            "your_unique_identifier": "",
            "graduated": "n",
            "college_code_branch": None,
        },
    ]
    counts_df = intake.detail_validation(
        spark, write_tables(tmp_path, registry_detail=rows)
    )
    assert counts_df.collect() == [("direct", SNAPSHOT_DATE, 6, 1, 1, 1, 1, 1, 1, 1, 1)]


def test_detects_changes_between_snapshots(spark, tmp_path):
    old_rows = [
        term("1", "2"),
        term("3", "4"),
        term("5", "6"),
        *of("gone", term("1", "2")),
    ]
    new_rows = [
        term("1", "9"),
        term("1", "2"),
        term("3", "4", enrollment_status="W"),
        term("7", None),
    ]
    rows = [
        *(row | {"snapshot_date": JUNE_DATE} for row in old_rows),
        *new_rows,
        *of("new", term("1", "2")),
    ]
    changes_df = intake.snapshot_changes(
        spark, write_tables(tmp_path, registry_detail=rows)
    )
    assert values(
        changes_df,
        "enrollment_begin",
        "change_kind",
        "old_end",
        "new_end",
        "old_status",
        "new_status",
    ) == [
        ("3", "changed", "4", "4", None, "W"),
        ("5", "removed", "6", None, None, None),
        ("7", "added", None, None, None, None),
    ]


def test_case_slices_include_applications_matching_all_filters(spark, tmp_path):
    case_definitions = [
        ("all", None),
        ("open", ["selectivity", "Most"]),
        ("open", ["selectivity", "Open", "hs_class"]),
        ("both", ["selectivity", "Open", "hs_class", "2019", "hs_class", "2019"]),
        ("#note", []),
        ("unknown", ["result_id", "1"]),
    ]
    data_dir = write_tables(
        tmp_path,
        odds_cases=[
            {"case_name": name, "cells": cells} for name, cells in case_definitions
        ],
        admission_results=[
            {"selectivity": "Open", "hs_class": "2019"},
            {"selectivity": "Open"},
            {"selectivity": "open"},
        ],
    )
    assert values(odds.odds_case_slices(spark, data_dir), "case_name", "result_id") == [
        ("all", 1),
        ("all", 2),
        ("all", 3),
        ("both", 1),
        ("open", 1),
        ("open", 2),
    ]


@pytest.fixture(scope="module")
def journeys_dir(tmp_path_factory):
    """S1 transfers and graduates, S2 graduates and re-enrolls, S3 starts in spring and leaves, and S4 is not found."""
    rows = [
        *of(
            "S1",
            term("20190901", "20191215", **VALLEY),
            term("20200114", "20200510"),
            term("20200901", "20201215"),
        ),
        *of("S1", make_graduation_row("20201220")),
        *of(
            "S2",
            term("20230901", "20231215", **VALLEY),
            make_graduation_row("20231231", **VALLEY),
            term("20240110", "20240412"),
        ),
        *of("S3", term("20200114", "20200510")),
        *of(
            "S4",
            {"record_found_y_n": "N", "college_code_branch": None, "graduated": None},
        ),
    ]
    return write_tables(
        tmp_path_factory.mktemp("journeys"),
        registry_detail=rows,
        college_list=[
            {"opeid": "10000", "nces_id": "north"},
            {"opeid": "20000", "nces_id": "valley"},
        ],
        graduates=[
            *map(graduate, ("S1", "S1", "S2", "S3", "S4")),
            graduate("S5", 2024),
        ],
    )


def test_transfer_flows(spark, journeys_dir):
    assert outcomes.transfer_flows(spark, journeys_dir).collect() == [
        ("valley", "north", 2, 2, 1, 1, (30 + 10) / 2)
    ]


def test_college_pathways(spark, journeys_dir):
    assert sorted(outcomes.college_pathways(spark, journeys_dir).collect()) == [
        ("2-year > 4-year", 2, 2, 1, 0),
        ("4-year", 1, 0, 0, 0),
    ]


def test_stream_student_standing(spark, journeys_dir):
    standing_df = stream_student_standing(spark, journeys_dir)
    assert values(
        standing_df, "student_id", "standing", "last_end", "current_rows"
    ) == [
        ("S1", "Graduated", date(2020, 12, 15), 4),
        ("S2", "Graduated", date(2024, 4, 12), 3),
        ("S3", "Left", date(2020, 5, 10), 1),
        ("S4", "Not found", None, 1),
    ]
