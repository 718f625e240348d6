from datetime import date, timedelta

import pytest

from gradtrail.plans.importer import lookups
from gradtrail.plans.importer.jobs import (
    IncompleteLookupError,
    RegistryImport,
    import_detail_file,
)
from gradtrail.sources.store import StoredTable
from tests.support import (
    SNAPSHOT_DATE,
    make_graduation_row,
    crm,
    make_delivered_file,
    table,
    term,
    values,
)


def at(college: int) -> dict:
    return {"college_code_branch": f"000{college}00-00"}


def lists(spark):
    colleges = table(
        spark,
        "college_list",
        *({"opeid": f"{n}0000", "nces_id": f"N{n}"} for n in range(1, 5)),
    )
    return colleges, table(
        spark, "degree_list", {"degree_title": "BA", "degree_type": "Bachelor's"}
    )


def build_registry_import(spark, *rows) -> RegistryImport:
    return RegistryImport(table(spark, "registry_detail", *rows), *lists(spark))


def test_session_ends_only_when_gap_exceeds_131_days(spark):
    rows = [
        row | {"your_unique_identifier": f"{days}_"}
        for days in (131, 132)
        for row in (
            term("20200110", "20200501"),
            term(f"{date(2020, 5, 1) + timedelta(days):%Y%m%d}", "20201215"),
        )
    ]
    sessions = build_registry_import(spark, *rows).sessions().rows
    assert values(sessions, "student_id", "source_rows") == [
        ("131", 2),
        ("132", 1),
        ("132", 1),
    ]


def test_term_after_graduation_starts_new_session(spark):
    rows = (
        term("20200110", "20200501"),
        make_graduation_row("20200510", "BA"),
        make_graduation_row("20200511"),
        term("20200601", "20200801"),
    )
    assert values(
        build_registry_import(spark, *rows).sessions().rows, "session_id", "graduated"
    ) == [(1, "Y"), (4, "N")]


def test_status_is_attending_until_131_days_after_last_term(spark):
    rows = [
        term(
            "20240110",
            f"{SNAPSHOT_DATE - timedelta(days):%Y%m%d}",
            your_unique_identifier=f"{days}_",
        )
        for days in (131, 132)
    ]
    statuses = build_registry_import(spark, *rows).sessions_with_status().rows
    assert values(statuses, "student_id", "status") == [
        ("131", "Attending"),
        ("132", "Withdrew"),
    ]


def test_transfer_status_depends_only_on_anchor_session(spark):
    rows = (
        term("20190101", "20191231", **at(1)),
        term("20190201", "20190301", **at(2)),
        # Starts during the anchor session and ends after it, so it spans the last session without being its anchor.
        term("20191201", "20221231", **at(3)),
        term("20210101", "20210301", **at(4)),
    )
    assert values(
        build_registry_import(spark, *rows).sessions_with_status().rows,
        "session_id",
        "status",
    ) == [
        (1, "Transferred out"),
        (2, "Transferred out"),
        (3, "Transferred out"),
        (4, "Withdrew"),
    ]


def test_appending_missing_entries_completes_lookup_tables(spark):
    job = build_registry_import(
        spark,
        make_graduation_row("20200510", "MFA", **at(9)),
        make_graduation_row("20200510", "BA", college_code_branch="000100-07"),
    )
    missing_titles = lookups.missing_degrees(job.snapshot, job.degree_list)
    missing_colleges = lookups.missing_colleges(job.snapshot, job.college_list)
    assert (missing_titles.collect(), values(missing_colleges, "opeid")) == (
        [("MFA", "Master's")],
        ["90000"],
    )

    all_titles = job.degree_list.union(missing_titles.selectExpr("9L", "*"))
    all_colleges = job.college_list.union(
        missing_colleges.drop("college_code_branch").selectExpr("9L", "*")
    )
    assert lookups.missing_degrees(job.snapshot, all_titles).isEmpty()
    assert lookups.missing_colleges(job.snapshot, all_colleges).isEmpty()


def test_strict_import_raises_after_writing_missing_lookup_files(spark, tmp_path):
    with pytest.raises(IncompleteLookupError):
        build_registry_import(spark, make_graduation_row("20200510", "MFA")).run(
            crm(spark), str(tmp_path), strict=True
        )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "missing_colleges.csv",
        "missing_degrees.csv",
    ]


def test_imports_file_as_of_effective_date(spark, tmp_path):
    rows = (
        term("20200110", "20200501", last_name="O'DÍAZ"),
        term("20200110", "20200501", **at(9)),
        term("soon", None),
    )
    (tmp_path / "detail.csv").write_bytes(
        make_delivered_file("", *rows)["file_bytes"] + b"cut,short\n"
    )
    crm_tables = crm(spark, contacts=[{"contact_id": "C1", "network_student_id": "S1"}])
    records = import_detail_file(
        f"{tmp_path}/detail.csv",
        *lists(spark),
        crm_tables,
        f"{tmp_path}/out",
        date(2020, 6, 1),
    )

    assert values(
        records,
        "last_name",
        "contact_id",
        "account_id",
        "status",
        "end_date",
        "verified_date",
    ) == [("O'Díaz", "C1", "N/A", "Attending", None, date(2020, 6, 1))]
    quarantine = StoredTable(spark, f"{tmp_path}/out/quarantine.csv").read()
    rejected = StoredTable(spark, f"{tmp_path}/out/rejected_records.csv").read()
    assert values(quarantine, "row_id", "problem") == [
        (2, "unknown college"),
        (3, "unusable dates"),
    ]
    assert values(rejected, "record") == ["cut,short"]


def test_rejects_file_with_unexpected_header(spark, tmp_path):
    (tmp_path / "other.csv").write_text("a,b\n1,2\n")
    with pytest.raises(ValueError, match="header"):
        import_detail_file(
            f"{tmp_path}/other.csv",
            *lists(spark),
            crm(spark),
            f"{tmp_path}/out",
            SNAPSHOT_DATE,
        )
