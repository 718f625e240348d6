from datetime import date, timedelta

import pytest

from gradtrail.plans.crm.duplicates import (
    DeduplicatedCrm,
    resolve_duplicate_enrollments,
    find_duplicate_contacts,
)
from gradtrail.sources.tables import Tables
from tests.support import FIXED_TIMESTAMP, assert_same_rows, stated, table, values


def make_enrollment(enrollment_id: str, offset_days: int | None, **columns) -> dict:
    start_date = (
        None if offset_days is None else str(date(2020, 1, 1) + timedelta(offset_days))
    )
    return {"enrollment_id": enrollment_id, "start_date": start_date, **columns}


def contacts(spark, **student_ids):
    return table(
        spark,
        "crm_contacts",
        *({"contact_id": c, "network_student_id": s} for c, s in student_ids.items()),
    )


def test_deduplication_matches_hand_computed_result(spark, tmp_path):
    enrollments_df = table(
        spark,
        "crm_enrollments",
        make_enrollment("a", 0, last_modified=FIXED_TIMESTAMP + timedelta(1)),
        make_enrollment("b", 59, contact_id="C2", withdrawal_reason="moved away"),
        make_enrollment("c", 118),
        make_enrollment("d", 178, contact_id="C2"),
        make_enrollment("e", 0, degree_type="Certificate"),
        make_enrollment("f", None, contact_id="C2"),
        make_enrollment("g", 0, contact_id=""),
        make_enrollment("h", 0, contact_id=""),
        make_enrollment("i", 0, contact_id="unknown"),
        make_enrollment("j", 0, contact_id="unknown", degree_type=""),
    )
    deduped_crm = DeduplicatedCrm(spark, str(tmp_path))
    decisions_df = deduped_crm.deduplicate(
        contacts(spark, C1="S1", C2="S1", C3="", C4="", C5=None, C6=None),
        enrollments_df,
    )
    assert values(
        decisions_df, "enrollment_id", "contact_id", "kept_id", "entries", "action"
    ) == [
        ("a", "C2", "a", 3, "moved"),
        ("b", "C2", "a", 3, "removed"),
        ("c", "C2", "a", 3, "removed"),
        ("d", "C2", "d", 1, "kept"),
        ("e", "C2", "e", 1, "moved"),
        ("f", "C2", "f", 1, "kept"),
        ("g", None, "g", 1, "kept"),
        ("h", None, "h", 1, "kept"),
        ("i", "unknown", "j", 2, "removed"),
        ("j", "unknown", "j", 2, "kept"),
    ]
    assert values(deduped_crm.contacts.read(), "contact_id") == [
        "C2",
        "C3",
        "C4",
        "C5",
        "C6",
    ]
    assert values(deduped_crm.enrollments.read(), "contact_id") == [
        "",
        "",
        "C2",
        "C2",
        "C2",
        "C2",
        "unknown",
    ]
    assert values(
        deduped_crm.removed_contacts.read(), "contact_id", "last_name", "replaced_by"
    ) == [("C1", "Doe", "C2")]
    assert values(
        deduped_crm.removed_enrollments.read(),
        "contact_id",
        "withdrawal_reason",
        "replaced_by",
    ) == [
        ("C1", None, "a"),
        ("C2", "moved away", "a"),
        ("unknown", None, "j"),
    ]


def test_deduplication_is_idempotent_across_restarts_and_reruns(
    spark, awkward_dir, tmp_path, stop_before_commit
):
    crm_export = Tables(spark, awkward_dir).crm()
    deduped_crm = DeduplicatedCrm(spark, str(tmp_path))
    stop_before_commit("contacts")
    with pytest.raises(InterruptedError):
        deduped_crm.deduplicate(crm_export.contacts, crm_export.enrollments)
    deduped_crm.deduplicate(crm_export.contacts, crm_export.enrollments)
    state_before = {
        stored_table: stored_table.read() for stored_table in vars(deduped_crm).values()
    }
    removed_count = (
        stated(awkward_dir, "crm_deduplication")["action"].to_pylist().count("removed")
    )
    assert deduped_crm.removed_enrollments.read().count() == removed_count > 0

    rerun_df = deduped_crm.deduplicate(
        deduped_crm.contacts.read(), deduped_crm.enrollments.read()
    )
    assert set(values(rerun_df, "action", "entries")) == {("kept", 1)}
    for stored_table, expected_df in state_before.items():
        assert_same_rows(stored_table.read(), expected_df)


def test_deduplication_scales_to_a_million_duplicates_of_one_enrollment(spark):
    enrollments_df = spark.range(1_000_000).join(
        table(spark, "crm_enrollments", {}).drop("enrollment_id", "start_date")
    )
    enrollments_df = enrollments_df.selectExpr(
        "*",
        "string(id) AS enrollment_id",
        "string(DATE '2000-01-01' + int(id % 100 * 59)) AS start_date",
    )
    decisions_df = resolve_duplicate_enrollments(
        enrollments_df, find_duplicate_contacts(contacts(spark))
    )
    assert values(
        decisions_df.groupBy("kept_id", "entries").count(), "kept_id", "entries"
    ) == [("999999", 1_000_000)]
