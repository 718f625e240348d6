from datetime import date

import pytest

from gradtrail.defaults import RUN_DATE
from gradtrail.plans.crm import backup, jobs
from gradtrail.sources import csv_text
from gradtrail.sources.store import StoredTable
from gradtrail.sources.tables import Tables
from tests.support import crm, values


def test_fix_currently_enrolled_is_idempotent(spark, awkward_dir, tmp_path):
    crm_export = Tables(spark, awkward_dir).crm()
    changed_count = values(
        jobs.fix_currently_enrolled(crm_export, str(tmp_path)), "change_status"
    ).count("CHANGE")
    assert (
        0
        < changed_count
        == spark.read.parquet(f"{tmp_path}/contacts/commit_no=2").count()
        < crm_export.contacts.count()
    )
    assert set(
        values(jobs.fix_currently_enrolled(crm_export, str(tmp_path)), "change_status")
    ) == {"NO CHANGE"}


def test_backup_preserves_backups_from_other_dates(spark, tmp_path):
    backup.write_backup(crm(spark), str(tmp_path), date(2024, 1, 2))
    files_before = {
        path: path.read_bytes() for path in tmp_path.rglob("*") if path.is_file()
    }
    backup.write_backup(crm(spark, enrollments=[{}]), str(tmp_path), RUN_DATE)
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "01_02_2024",
        "10_31_2024",
    ]
    assert all(path.read_bytes() == content for path, content in files_before.items())
    assert list(tmp_path.glob("10_31_2024/crm_enrollments.csv.gz/*/part-*.csv.gz"))


def test_backup_verification_fails_on_data_loss(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(csv_text.WRITE_OPTIONS, "ignoreTrailingWhiteSpace", "true")
    with pytest.raises(backup.BackupVerificationError, match="crm_enrollments"):
        backup.write_backup(
            crm(spark, enrollments=[{"major_text": "Art "}]), str(tmp_path), RUN_DATE
        )


def test_schools_with_colliding_short_labels_get_separate_extracts(spark, tmp_path):
    contacts = [
        {"contact_id": f"C{n}", "high_school": f"Collegiate Academy: {name}"}
        for n, name in enumerate("AB")
    ]
    enrollments = [
        {"contact_id": "C0"},
        {"contact_id": "C1"},
        {"contact_id": "C1", "account_id": "unknown"},
    ]
    jobs.extract_schools(crm(spark, contacts, enrollments=enrollments), str(tmp_path))
    first_label = "1 Collegiate Academy"
    second_label = "2 Collegiate Academy"
    assert values(StoredTable(spark, f"{tmp_path}/enrollments").read(), "school") == [
        first_label,
        second_label,
        second_label,
    ]
    accounts_df = StoredTable(spark, f"{tmp_path}/accounts").read()
    assert values(accounts_df, "school", "account_id") == [
        (first_label, "A1"),
        (second_label, "A1"),
    ]
