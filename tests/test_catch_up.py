"""Tests for backfilling snapshots in date order."""

from datetime import date

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from gradtrail import cli
from gradtrail.plans.crm.enrollments import DATE_FIELDS, FIELDS
from gradtrail.plans.importer.jobs import RegistryImport
from gradtrail.plans.merge.catch_up import STORED_COLUMNS, JOURNAL_TABLES, CatchUp
from gradtrail.sources.snapshots import filter_direct_rows, list_direct_snapshot_dates
from gradtrail.sources.tables import Tables
from tests.support import (
    build_arrow_table,
    assert_same_rows,
    make_graduation_row,
    crm,
    sort_nulls_first,
    stated,
    table,
    term,
    values,
)

FIRST = date(2020, 1, 15)
SECOND = date(2021, 1, 15)
THIRD = date(2023, 8, 1)
SOUTH = {"college_code_branch": "000200-00"}
AUTUMN = term("20190901", "20191215")
SPRING = term("20200110", "20200520")
SOUTH_TERM = term("20200901", "20201215", **SOUTH)

# C1 enrolls at North, transfers to South and graduates there. S9 has no matching contact.
ROWS_BY_SNAPSHOT = {
    FIRST: [AUTUMN, AUTUMN | {"your_unique_identifier": "S9_"}],
    SECOND: [AUTUMN, SPRING, SOUTH_TERM],
    THIRD: [AUTUMN, SPRING, SOUTH_TERM, make_graduation_row("20210301", **SOUTH)],
}
STATE_COLUMNS = (
    "enrollment_id",
    "first_session",
    "status",
    "end_date",
    "inserted_on",
    "updates",
    "updated_on",
)
EXPECTED_FINAL_STATE = [
    (None, 5, "Graduated", date(2021, 3, 1), SECOND, 1, THIRD),
    ("E0001", None, "Transferred out", date(2020, 5, 20), None, 3, THIRD),
    ("E0002", None, "Attending", None, None, 0, None),
]


def run(backfill: CatchUp, *snapshot_dates: date):
    spark = backfill.spark
    detail_df = table(
        spark,
        "registry_detail",
        *(
            row | {"snapshot_date": day}
            for day in ROWS_BY_SNAPSHOT
            for row in ROWS_BY_SNAPSHOT[day]
        ),
    )
    colleges_df = table(
        spark,
        "college_list",
        {"opeid": "10000", "nces_id": "N1"},
        {"opeid": "20000", "nces_id": "N2"},
    )
    crm_export = crm(
        spark,
        [{"contact_id": "C1", "network_student_id": "S1"}],
        [{"account_id": "A1", "nces_id": "N1"}, {"account_id": "A2", "nces_id": "N2"}],
        [
            {"start_date": "2019-08-20", "status": "Attending"},
            {"account_id": "A3", "status": "Attending", "degree_type": "Employment"},
        ],
    )
    return backfill.run(
        detail_df.filter(detail_df.snapshot_date.isin(*snapshot_dates)),
        colleges_df,
        table(spark, "degree_list"),
        crm_export,
    )


def assert_three_cycles(backfill: CatchUp) -> None:
    assert backfill.applied() == [FIRST, SECOND, THIRD]
    assert values(backfill.enrollments(), *STATE_COLUMNS) == EXPECTED_FINAL_STATE
    assert values(backfill.enrollments(as_of=SECOND), "status", "updates") == [
        ("Attending", 0),
        ("Attending", 0),
        ("Transferred out", 2),
    ]
    updates_df, inserts_df, quarantined_df, unmatched_import_df, unmatched_crm_df = map(
        backfill.journal, JOURNAL_TABLES
    )
    assert values(
        updates_df, "snapshot_date", "enrollment_id", "first_session", "case_no"
    ) == [
        (FIRST, "E0001", None, 2),
        (SECOND, "E0001", None, 11),
        (THIRD, None, 5, 4),
        (THIRD, "E0001", None, 1),
    ]
    assert values(inserts_df, "snapshot_date", "account_id") == [(SECOND, "A2")]
    assert values(quarantined_df, "snapshot_date", "contact_id") == [(FIRST, "N/A")]
    assert values(unmatched_import_df, "snapshot_date", "student_id") == [
        (FIRST, "S9"),
        (SECOND, "S1"),
    ]
    assert (
        values(unmatched_crm_df, "enrollment_id", "degree_type")
        == [("E0002", "Employment")] * 3
    )


def test_interrupted_backfill_applies_each_snapshot_exactly_once(
    spark, tmp_path, stop_before_commit
):
    backfill = CatchUp(spark, str(tmp_path))
    run(backfill, FIRST)
    for table_name in ("imports", "enrollments", "applied_snapshots"):
        stop_before_commit(table_name)
        with pytest.raises(InterruptedError):
            run(backfill, *ROWS_BY_SNAPSHOT)
        assert (
            backfill.applied() == [FIRST]
            and backfill.journal("inserts").isEmpty()
            and backfill.enrollments().count() == 2
        )
    run(backfill, *ROWS_BY_SNAPSHOT)
    assert_three_cycles(backfill)

    paths_before = set(tmp_path.glob("**/*"))
    assert (
        values(run(backfill, *ROWS_BY_SNAPSHOT), *STATE_COLUMNS) == EXPECTED_FINAL_STATE
        and set(tmp_path.glob("**/*")) == paths_before
    )


def test_late_arriving_snapshot_is_applied_in_date_order(spark, tmp_path):
    backfill = CatchUp(spark, str(tmp_path))
    assert values(run(backfill, FIRST, THIRD), "inserted_on") == [None, None, THIRD]
    with pytest.raises(ValueError, match="needed again: 2023-08-01"):
        run(backfill, SECOND)
    run(backfill, SECOND, THIRD)
    assert_three_cycles(backfill)


def test_backfill_without_snapshots_returns_export_unchanged(spark, tmp_path):
    assert values(run(CatchUp(spark, str(tmp_path))), "enrollment_id", "updates") == [
        ("E0001", 0),
        ("E0002", 0),
    ]


def test_bulk_import_matches_per_snapshot_import_with_skew_splitting(
    spark, awkward_dir, small_tasks
):
    tables = Tables(spark, awkward_dir)
    detail_df = filter_direct_rows(tables["registry_detail"])
    bulk_result = (
        RegistryImport(detail_df, tables["college_list"], tables["degree_list"])
        .records(tables.crm())
        .toArrow()
    )
    for snapshot_date in list_direct_snapshot_dates(detail_df):
        expected = stated(
            awkward_dir,
            "registry_import",
            registry_detail=filter_direct_rows(detail_df, [snapshot_date]).toArrow(),
        )
        assert_same_rows(
            bulk_result.filter(pc.field("verified_date") == snapshot_date), expected
        )


def run_sequential_upserts(data_dir: str) -> list[tuple]:
    """Run the reference upsert SQL once per snapshot, using each result as the CRM export for the next."""
    detail_rows = pq.read_table(f"{data_dir}/registry_detail.parquet").to_pylist()
    enrollments_by_id = {
        row["enrollment_id"]: row | {"updates": 0}
        for row in stated(data_dir, "typed_enrollments").to_pylist()
    }
    for snapshot_date in sorted(
        {row["snapshot_date"] for row in detail_rows if row["feed"] != "legacy"}
    ):
        snapshot = build_arrow_table(
            "registry_detail",
            (row for row in detail_rows if row["snapshot_date"] == snapshot_date),
        )
        export_rows = (
            row
            | {"enrollment_id": key}
            | {name: str(row[name]) for name in DATE_FIELDS}
            for key, row in enrollments_by_id.items()
        )
        tables = {
            "registry_detail": snapshot,
            "crm_enrollments": build_arrow_table("crm_enrollments", export_rows),
        }
        for row in stated(data_dir, "crm_upsert", **tables).to_pylist():
            if row["change_kind"] == "inserted":
                audit_fields = {
                    "first_session": row["session_id"],
                    "inserted_on": snapshot_date,
                    "updates": 0,
                }
                enrollments_by_id[f"~{10**12 + 10**11 + row['session_id']}"] = (
                    row | audit_fields
                )
            elif row["change_kind"] == "updated":
                target_row = enrollments_by_id[row["enrollment_id"]]
                target_row |= {name: row[name] for name in FIELDS} | {
                    "updates": target_row["updates"] + 1,
                    "updated_on": snapshot_date,
                }
    return sort_nulls_first(
        tuple(map(row.get, STORED_COLUMNS)) for row in enrollments_by_id.values()
    )


def test_backfill_matches_sequential_upserts(spark, awkward_dir, tmp_path):
    cli.main(["catch-up", "--data", awkward_dir, "--output", str(tmp_path)])
    assert values(
        CatchUp(spark, str(tmp_path)).enrollments(), *STORED_COLUMNS
    ) == run_sequential_upserts(awkward_dir)
