"""Tests that rerunning against the same output matches a fresh run, with no lost or duplicate rows."""

from datetime import date, timedelta

import pytest

from gradtrail.plans.crm.jobs import fix_currently_enrolled
from gradtrail.plans.crm.stored_copy import StoredContacts, StoredEnrollments
from tests.support import FIXED_TIMESTAMP, crm, table, values

JUNE = date(2024, 6, 1)
SEPTEMBER = date(2024, 9, 1)
LATER = FIXED_TIMESTAMP + timedelta(days=1)
CHANGE = """enrollment_id string, session_id long, contact_id string, account_id string, start_date date, end_date date,
    verified_date date, status string, degree_type string, data_source string, degree_text string, major_text string"""


def changes(
    spark, verified_date: date, updated_enrollment_ids=(), inserted_account_ids=()
):
    """Build updates that mark the given enrollments ``Graduated`` and inserts for C1 at the given accounts."""
    common_fields = (
        date(2020, 1, 1),
        None,
        verified_date,
        "Graduated",
        None,
        None,
        None,
        None,
    )
    rows = [
        (enrollment_id, 0, None, None, *common_fields)
        for enrollment_id in updated_enrollment_ids
    ]
    rows += [
        (None, session_id, "C1", account_id, *common_fields)
        for session_id, account_id in enumerate(inserted_account_ids)
    ]
    rows = spark.createDataFrame(rows, CHANGE).coalesce(1)
    updates_df = rows.filter("enrollment_id IS NOT NULL").drop(
        "contact_id", "account_id"
    )
    return updates_df, rows.filter("enrollment_id IS NULL").drop("enrollment_id")


def test_rerun_applies_changes_to_newer_export(spark, tmp_path):
    def read_state(stored: StoredEnrollments) -> list:
        return values(
            stored.read(), "account_id", "enrollment_id", "status", "change_kind"
        )

    first_export = [
        {"enrollment_id": "E1", "status": "Attending"},
        {"enrollment_id": "E2", "account_id": "A2"},
    ]
    first_changes = changes(spark, JUNE, ["E1", "E2"], ["A3", "A4"])
    StoredEnrollments(
        spark, str(tmp_path), table(spark, "crm_enrollments", *first_export)
    ).apply(*first_changes)

    # Between exports, staff edited E2, loaded the insert for A3 but not A4, and added an enrollment at A5.
    second_export_df = table(
        spark,
        "crm_enrollments",
        first_export[0],
        first_export[1] | {"status": "Withdrew", "last_modified": LATER},
        {
            "enrollment_id": "E3",
            "account_id": "A3",
            "start_date": "2020-01-01",
            "status": "Graduated",
        },
        {"enrollment_id": "E5", "account_id": "A5", "status": "Attending"},
    )
    stored = StoredEnrollments(spark, str(tmp_path), second_export_df)
    stored.apply(*first_changes)
    stored.apply(*changes(spark, SEPTEMBER, ["E5", "E9"], ["A4"]))
    assert read_state(stored) == [
        ("A1", "E1", "Graduated", "updated"),
        ("A2", "E2", "Graduated", "updated"),
        ("A3", "E3", "Graduated", "kept"),
        ("A4", None, "Graduated", "inserted"),
        ("A5", "E5", "Graduated", "updated"),
    ]
    assert values(stored.quarantine.read(), "enrollment_id", "problem") == [
        ("E9", "unknown enrollment")
    ]


def test_new_and_edited_contacts_are_synced_to_stored_copy(spark, tmp_path):
    enrollments = [
        {"contact_id": contact_id, "status": "Attending"}
        for contact_id in ("C1", "C2", "C3")
    ]
    contacts = [{"contact_id": "C1"}, {"contact_id": "C2"}]
    fix_currently_enrolled(crm(spark, contacts, enrollments=enrollments), str(tmp_path))

    contacts = [
        contacts[0],
        contacts[1] | {"currently_enrolled_at": "Elsewhere", "last_modified": LATER},
        {"contact_id": "C3"},
    ]
    export = crm(spark, contacts, enrollments=enrollments)
    assert values(
        fix_currently_enrolled(export, str(tmp_path)),
        "contact_id",
        "old_enrolled_at",
        "change_status",
    ) == [
        ("C1", "North", "NO CHANGE"),
        ("C2", "Elsewhere", "CHANGE"),
        ("C3", None, "CHANGE"),
    ]
    stored = StoredContacts(spark, str(tmp_path), export.contacts)
    stored.update(
        spark.createDataFrame(
            [("C3", True), ("C9", True)], "contact_id string, needs_review boolean"
        )
    )
    assert values(
        stored.read().filter("needs_review"), "contact_id", "currently_enrolled_at"
    ) == [("C3", "North")]
    assert values(stored.quarantine.read(), "contact_id") == ["C9"]


def append_malformed_record(file: dict) -> dict:
    return file | {"file_bytes": file["file_bytes"] + b"cut,short\n"}
