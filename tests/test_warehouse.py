from datetime import date, timedelta

import pytest

from gradtrail.plans.warehouse import bouts, crm_bouts, queries
from tests.support import make_graduation_row, table, term, values

SOUTH = {"college_name": "SOUTH", "college_code_branch": "000200-00"}


def detail(spark, *rows):
    return table(spark, "registry_detail", *rows)


def make_terms_with_gap(days: int, **second_term_columns) -> list[dict]:
    """Build a spring term and a second term starting ``days`` after it ends, using the gap as the student ID."""
    student = {"your_unique_identifier": f"{days}_"}
    second_start = date(2020, 5, 1) + timedelta(days)
    return [
        term("20200110", "20200501", **student),
        term(f"{second_start:%Y%m%d}", "20201215", **student, **second_term_columns),
    ]


def test_gap_of_131_days_starts_new_bout(spark):
    detail_df = detail(spark, *make_terms_with_gap(130), *make_terms_with_gap(131))
    assert values(bouts.build_clean_bouts(detail_df), "your_unique_identifier") == [
        "130_",
        "131_",
        "131_",
    ]
    assert bouts.build_clean_bouts(detail_df, gap_days=132).count() == 2


def test_college_change_after_exactly_131_days_is_not_a_transfer(spark):
    detail_df = detail(
        spark,
        *(
            row
            for days in (130, 131, 132)
            for row in make_terms_with_gap(days, **SOUTH)
        ),
    )
    assert values(
        bouts.build_clean_bouts(detail_df).filter("college_name = 'NORTH'"),
        "days_gap",
        "status",
    ) == [
        (130, "Transferred Within 131 days"),
        (131, "Enrolled (No Detail)"),
        (132, "Transferred After 131 days"),
    ]


def test_untitled_award_degree_type_is_configurable_per_college(spark):
    detail_df = detail(
        spark, make_graduation_row("20230520"), make_graduation_row("20210520", **SOUTH)
    )
    bouts_df = crm_bouts.clean_bouts(detail_df, untitled_awards={"SOUTH": "Associates"})
    assert values(bouts_df, "college_name", "degree_type") == [
        ("NORTH", None),
        ("SOUTH", "Associates"),
    ]


def test_students_with_colliding_bout_ids_share_a_bout(spark):
    detail_df = detail(
        spark,
        term(
            "20190901",
            "20191215",
            your_unique_identifier="S1",
            college_code_branch="23-00",
        ),
        term(
            "20200901",
            "20201215",
            your_unique_identifier="S12",
            college_code_branch="3-00",
        ),
        term(
            "20200901",
            "20201215",
            your_unique_identifier="S2",
            college_code_branch="3-00",
        ),
    )
    bouts_df = bouts.aggregate_bouts(bouts.build_spell_islands(detail_df)).rows
    assert values(bouts_df, "bout_id", "your_unique_identifier", "source_rows") == [
        ("S123-000", "S12", 2),
        ("S23-000", "S2", 1),
    ]
