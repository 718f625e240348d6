"""Tests for merge review notes and CRM validation against hand-calculated results."""

from datetime import date

import pytest

from gradtrail.defaults import RUN_DATE
from gradtrail.plans.crm import queries as crm_queries
from gradtrail.plans.merge import matches, notes
from gradtrail.session import checkpoint
from tests.support import crm, values, write_tables

START = date(2021, 8, 23)
END = date(2023, 5, 12)
BA = "Bachelor's"
AA = "Associate's"
ACCOUNTS = [
    {
        "account_id": "A1",
        "account_name": "North",
        "college_type": "Public, 4-year or above",
    },
    {"account_id": "A2", "account_name": "Valley", "college_type": "Public, 2-year"},
    {"account_id": "A3", "account_name": "Navy", "college_type": "Military Enlistment"},
    {"account_id": "A4", "account_name": "Untyped"},
]

# Contact number -> (account ID, imported (status, end date), CRM (status, start date, end date, degree type)).
MATCH_CASES = {
    1: ("A2", ("Graduated", END), ("Graduated", "2021-08-23", "2023-05-12", BA)),
    2: ("A1", ("Graduated", END), ("Graduated", "2021-08-23", "2023-05-12", None)),
    3: ("A1", ("Graduated", END), (None, "2021-09-01", None, BA)),
    4: ("A1", ("Attending", None), ("Matriculating", "2021-09-01", None, BA)),
    5: ("A1", ("Attending", None), ("Graduated", "2021-09-01", None, BA)),
    6: ("A1", ("Attending", None), ("Withdrew", "2021-09-01", "5/31/2022", BA)),
    7: ("A1", ("Withdrew", END), ("Attending", "2021-12-31", None, BA)),
    8: ("A1", ("Withdrew", END), ("Did not matriculate", "2021-06-25", None, BA)),
    # The remaining start dates don't match. Cases 9 and 11 miss the tolerance by one day (+131 and -60 days).
    9: ("A1", ("Withdrew", END), ("Withdrew", "2022-01-01", None, BA)),
    10: ("A3", ("Withdrew", END), ("Withdrew", None, None, BA)),
    11: ("A1", ("Attending", None), ("Graduated", "2021-06-24", "2022-02-03", BA)),
    12: ("A4", ("Graduated", END), (None, None, None, BA)),
    13: ("A1", ("Attending", None), ("Withdrew", "2019-01-02", "2019-03-04", BA)),
    14: ("A1", ("Transferred out", END), None),
    15: ("A1", None, ("Attending", "2020-01-15", None, None)),
    16: ("A1", None, ("Matriculating", "2024-10-30", None, BA)),
    17: ("A1", None, ("Matriculating", "2024-10-31", None, BA)),
    18: ("A1", None, ("Attending", "2020-01-15", None, "Certificate")),
}
VERIFIED_FIELDS = {"verified_date": "2024-01-01", "data_source": "Staff"}


@pytest.fixture(scope="module")
def matched(spark):
    sessions = [
        (
            n,
            f"C{n}",
            account,
            "2019",
            START,
            imported_fields[1],
            RUN_DATE,
            imported_fields[0],
            BA if account == "A1" else AA,
            None,
            None,
            None,
        )
        for n, (account, imported_fields, _) in MATCH_CASES.items()
        if imported_fields
    ]
    imported_df = spark.createDataFrame(
        [
            *sessions,
            (19, "N/A", *sessions[-1][2:]),
            (20, "C15", "A2", *sessions[0][3:]),
        ],
        """session_id long, contact_id string, account_id string, hs_class string, start_date date, end_date date,
        verified_date date, status string, degree_type string, data_source string, degree_text string,
        major_text string""",
    )
    enrollments = [
        {
            "enrollment_id": f"E{n}",
            "contact_id": f"C{n}",
            "account_id": account,
            **VERIFIED_FIELDS,
        }
        | dict(
            zip(
                ("status", "start_date", "end_date", "degree_type"),
                crm_fields,
                strict=True,
            )
        )
        for n, (account, _, crm_fields) in MATCH_CASES.items()
        if crm_fields
    ]
    contacts = [{"contact_id": f"C{n}"} for n in MATCH_CASES]
    return checkpoint(
        matches.reconcile(
            checkpoint(imported_df), crm(spark, contacts, ACCOUNTS, enrollments)
        )
    )


def collect_review_messages(matches_df, note) -> dict[str, str]:
    return dict(
        values(notes.build_review_flags(matches_df, note), "contact_id", "message")
    )


def test_notes_on_near_matches(matched):
    assert collect_review_messages(matched, notes.near_match_note()) == {
        "C1": "<Changed>Changed enrollment type from Bachelor's to Associate's: Valley (Aug 2021 start)",
        "C3": "<Changed>New unreported graduation (was None): North (May 2023)",
        "C4": "<Not changed>Registry indicates actually enrolled (currently Matriculating): North (Aug 2021 start)",
        "C5": "<Not changed>Graduation not confirmed (Attending in Registry): North (Aug 2021 start)",
        "C6": "<Not changed>Registry indicates still attending (currently Withdrew): "
        "North (Aug 2021 start currently 05/31/2022 end)",
        "C7": "<Changed>New unreported left college: North (Aug 2021 start)",
        "C8": "<Not changed>Registry indicates actually enrolled then withdrew (currently Did not matriculate): "
        "North (Aug 2021 start)",
    }


def test_notes_on_date_conflicts(matched):
    assert collect_review_messages(matched, notes.date_conflict_note()) == {
        "C9": "<Changed>Date discrepancy (Database has 01/01/22-present and Registry has 08/23/21-05/12/23): North",
        "C11": "<Not changed>Graduation not confirmed (Registry has Attending) and date discrepancy "
        "(Database has 06/24/21-02/03/22 and Registry has 08/23/21-present): North",
        "C12": "<Changed>New unreported graduation (was <unknown>) and date discrepancy "
        "(Database has <unknown>-present and Registry has 08/23/21-05/12/23): Untyped",
        "C13": "<Changed>Discrepancies "
        "(Database has Withdrew 01/02/19-03/04/19 and Registry has Attending 08/23/21-present): North",
    }


ADDED_MESSAGE = (
    "<Added>Registry indicates previously unreported enrollment ({}):  (Aug 2021 start)"
)
UNCONFIRMED_MESSAGE = (
    "<Warning>Attending enrollment not confirmed by Registry and "
    "<Warning>Changed Degree Type from <blank> to Bachelor's: North (Jan 2020 start)"
)


def test_notes_on_unmatched_rows(matched):
    assert values(
        notes.build_review_flags(matched, notes.one_sided_note(RUN_DATE)),
        "contact_id",
        "case_no",
        "message",
    ) == [
        ("C14", 20, ADDED_MESSAGE.format("Transferred out")),
        ("C15", 19, ADDED_MESSAGE.format("Graduated")),
        ("C15", 25, UNCONFIRMED_MESSAGE),
        (
            "C16",
            29,
            "<Warning>Matriculating enrollment set to start in the past (Oct 2024): North (Oct 2024 start)",
        ),
        ("N/A", 20, ADDED_MESSAGE.format("Transferred out")),
    ]


def test_contact_notes_are_concatenated_in_case_order(matched):
    review_df = notes.aggregate_flags_by_contact(
        notes.build_review_flags(matched, notes.review_note(RUN_DATE))
    )
    flags_by_contact = {row.contact_id: tuple(row)[1:] for row in review_df.collect()}
    assert flags_by_contact.keys() == {f"C{n}" for n in MATCH_CASES} - {
        "C2",
        "C10",
        "C17",
        "C18",
    }
    assert flags_by_contact["C15"] == (
        True,
        2,
        f"{ADDED_MESSAGE.format('Graduated')}; {UNCONFIRMED_MESSAGE}",
    )


def test_degree_types_are_reconciled_by_college_type(matched):
    rows = values(
        matches.get_degree_decisions(matched), "session_id", "degree_type", "changed"
    )
    expected_changes = {1: (AA, True), 10: ("Employment", True), 12: (AA, True)}
    assert rows == [(n, *expected_changes.get(n, (BA, False))) for n in range(1, 14)]


def test_case_counts_are_sorted_by_frequency_then_case_number(matched):
    single_occurrence_cases = [
        *((n, "both") for n in (4, 7, 8, 9, 11, 12, 15, 16, 17)),
        (19, "import"),
        (24, "crm"),
        (25, "crm"),
    ]
    expected = [
        (1, "both", 2),
        (14, "both", 2),
        (20, "import", 2),
        (29, "crm", 2),
        *((*case, 1) for case in single_occurrence_cases),
    ]
    counts = values(
        matches.case_counts(matched), "list_position", "case_no", "side", "frequency"
    )
    assert counts == [(position, *case) for position, case in enumerate(expected, 1)]


@pytest.fixture(scope="module")
def export_dir(tmp_path_factory):
    enrollments = [
        {
            "status": "Attending",
            "degree_type": BA,
            "start_date": "2020-01-02",
            "end_date": "1/2/2020",
            **VERIFIED_FIELDS,
        },
        {
            "account_id": "A2",
            "degree_type": BA,
            "start_date": "2020-02-30",
            "end_date": "soon",
        },
        {
            "account_id": "A3",
            "status": "Matriculating",
            "contact_id": "",
            **VERIFIED_FIELDS,
        },
        {
            "account_id": "A9",
            "status": "attending",
            "start_date": "2020-01-02",
            "end_date": "2020-01-01",
            **VERIFIED_FIELDS,
        },
        {"status": "Withdrew", "degree_type": AA, **VERIFIED_FIELDS},
        {
            "status": "Graduated",
            "degree_type": BA,
            "contact_id": "C2",
            **VERIFIED_FIELDS,
        },
    ]
    tables = {
        "crm_contacts": [{"contact_id": "C1"}],
        "crm_accounts": ACCOUNTS,
        "crm_enrollments": enrollments,
    }
    return write_tables(tmp_path_factory.mktemp("export"), **tables)


def test_corrections(spark, export_dir):
    tbd_degree_type = "Associate's or Certificate (TBD)"
    assert values(
        crm_queries.crm_corrections(spark, export_dir),
        "enrollment_id",
        "checked_type",
        "corrections",
    ) == [
        ("E0001", BA, None),
        (
            "E0002",
            tbd_degree_type,
            f"<Warning>Changed Degree Type from Bachelor's to {tbd_degree_type}, "
            "Missing Date Last Verified, Missing Status, Missing Data Source",
        ),
        (
            "E0003",
            "Employment",
            "<Warning>Changed Degree Type from <blank> to Employment, Missing Start Date",
        ),
        ("E0004", None, None),
        ("E0005", AA, None),
        ("E0006", BA, None),
    ]


def test_validation(spark, export_dir):
    assert values(
        crm_queries.crm_validation(spark, export_dir), "enrollment_id", "problem"
    ) == [
        ("E0002", "bad date"),
        ("E0003", "unknown contact"),
        ("E0004", "ends before start"),
        ("E0004", "unknown account"),
        ("E0004", "unknown status"),
        ("E0006", "unknown contact"),
    ]


def test_totals_per_college(spark, export_dir):
    assert sorted(crm_queries.college_rollups(spark, export_dir).collect()) == [
        ("A1", "North", 1, 1, 0, 1, 2),
        ("A2", "Valley", 0, 0, 0, 0, 0),
        ("A3", "Navy", 0, 0, 1, 0, 0),
        ("A4", "Untyped", 0, 0, 0, 0, 0),
    ]
