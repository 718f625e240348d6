import random
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import spark_partition_id

from gradtrail.defaults import RUN_DATE
from gradtrail.operators.skew import MAX_GROUP_ROWS_SETTING
from gradtrail.plans.crm.stored_copy import StoredContacts, StoredEnrollments
from gradtrail.plans.importer.jobs import RegistryImport
from gradtrail.plans.merge import assignment, crowded, jobs, matches
from gradtrail.session import checkpoint, settings
from gradtrail.sources.store import StoredTable
from gradtrail.sources.tables import Tables
from gradtrail.vocabulary import (
    ATTENDING,
    GRADUATED,
    MATRICULATING,
    STARTED_STATUSES,
    TRANSFERRED,
    WITHDREW,
)
from tests.support import assert_same_rows, crm, stated, values

START, END = date(2020, 9, 1), date(2021, 5, 1)
MATCH_INPUT_SCHEMA = "contact_id string, account_id string, start_date date, end_date date, status string"

# One pair per rank, matching no earlier rule: rank, imported status, CRM status, start offset, whether end dates match.
PAIRS = [
    (1, GRADUATED, GRADUATED, 0, True),
    (2, WITHDREW, WITHDREW, -59, True),
    (3, GRADUATED, GRADUATED, 130, False),
    (4, GRADUATED, None, 0, True),
    (5, ATTENDING, ATTENDING, 0, False),
    (6, WITHDREW, TRANSFERRED, 0, True),
    (7, ATTENDING, MATRICULATING, 0, True),
    (8, ATTENDING, GRADUATED, 0, True),
    (9, ATTENDING, WITHDREW, 0, True),
    (10, TRANSFERRED, GRADUATED, 0, True),
    (11, WITHDREW, ATTENDING, 0, True),
    (12, WITHDREW, "Did not matriculate", 0, True),
    (13, WITHDREW, "On leave", 0, True),
    (14, WITHDREW, WITHDREW, -60, True),
    (15, WITHDREW, GRADUATED, 131, True),
    (16, GRADUATED, ATTENDING, None, True),
    (17, WITHDREW, TRANSFERRED, 400, True),
]


def offset_to_date(offset: int | None) -> date | None:
    return None if offset is None else START + timedelta(offset)


def create_match_inputs(spark, session_rows, enrollment_rows):
    return (
        checkpoint(
            spark.createDataFrame(
                session_rows, f"session_id long, {MATCH_INPUT_SCHEMA}"
            ).coalesce(1)
        ),
        checkpoint(
            spark.createDataFrame(
                enrollment_rows, f"enrollment_id string, {MATCH_INPUT_SCHEMA}"
            ).coalesce(1)
        ),
    )


def test_each_match_rule_assigns_expected_rank(spark):
    session_rows = [
        (rank, f"C{rank}", "A", START, None, status) for rank, status, *_ in PAIRS
    ]
    enrollment_rows = [
        (
            f"E{rank}",
            f"C{rank}",
            "A",
            offset_to_date(offset),
            None if same_end else END,
            status,
        )
        for rank, _, status, offset, same_end in PAIRS
    ]
    ranks = values(
        assignment.build_candidate_pairs(
            *create_match_inputs(spark, session_rows, enrollment_rows)
        ),
        "session_id",
        "match_rank",
    )
    assert ranks == [(rank, rank) for rank in range(1, 18)]


def compute_greedy_pairs(session_rows, imported, enrollments) -> list[tuple]:
    expected, matched_ids = [], set()
    candidates = assignment.build_candidate_pairs(imported, enrollments).collect()
    start_dates = {session[0]: session[3] or date.min for session in session_rows}
    for pair in sorted(
        candidates,
        key=lambda p: (-p.match_rank, start_dates[p.session_id], *p[:2]),
        reverse=True,
    ):
        if matched_ids.isdisjoint(pair[:2]):
            matched_ids.update(pair[:2])
            expected.append(tuple(pair))
    return sorted(expected)


def assert_matches_greedy_assignment(
    spark, session_rows, enrollment_rows, limit: int
) -> None:
    imported, enrollments = create_match_inputs(spark, session_rows, enrollment_rows)
    expected = compute_greedy_pairs(session_rows, imported, enrollments)
    with settings(spark, {MAX_GROUP_ROWS_SETTING: str(limit)}):
        assert (
            values(
                assignment.assign_matches(imported, enrollments),
                *assignment.PAIR_COLUMNS,
            )
            == expected
        )


@pytest.mark.parametrize(
    "limit", [1_000_000, 200, 12], ids=["pairs listed", "in one task", "across tasks"]
)
def test_all_strategies_match_greedy_assignment(spark, limit):
    rng = random.Random(17)

    def make_random_row(statuses, allow_null_start: bool) -> tuple:
        start = (
            None
            if allow_null_start and rng.random() < 0.1
            else START + timedelta(rng.randrange(0, 1500, 30))
        )
        contact_id = rng.choice(["hot"] * 9 + ["other", "N/A"])
        return (
            contact_id,
            "A",
            start,
            rng.choice([None, END, START]),
            rng.choice(statuses),
        )

    session_rows = [(n, *make_random_row(STARTED_STATUSES, False)) for n in range(150)]
    enrollment_rows = [
        (f"E{n}", *make_random_row([*STARTED_STATUSES, MATRICULATING, None], True))
        for n in range(160)
    ]
    assert_matches_greedy_assignment(spark, session_rows, enrollment_rows, limit)


@pytest.mark.parametrize(
    "limit", [1_000_000, 40, 8], ids=["pairs listed", "in one task", "across tasks"]
)
def test_sessions_with_null_start_date_are_matched_last(spark, limit):
    session_rows = [
        (n, "hot", "A", offset_to_date(n if n % 2 else None), END, WITHDREW)
        for n in range(30)
    ]
    assert_matches_greedy_assignment(
        spark,
        session_rows,
        [(f"E{n}", "hot", "A", offset_to_date(900), END, WITHDREW) for n in range(20)],
        limit,
    )


def test_oversized_group_finishes_in_single_task_once_within_limit(spark):
    shared_rows = [("hot", "A", START, END, GRADUATED)] * 40 + [
        ("lopsided", "A", START, END, GRADUATED)
    ]
    session_rows = [
        *shared_rows,
        ("hot", "A", START, None, ATTENDING),
        ("hot", "A", offset_to_date(900), None, WITHDREW),
    ]
    enrollment_rows = [
        *shared_rows,
        *shared_rows[-1:] * 30,
        *[("hot", "A", offset_to_date(5), END, MATRICULATING)] * 2,
    ]
    imported, enrollments = create_match_inputs(
        spark,
        [(n, *row) for n, row in enumerate(session_rows)],
        [(f"E{n}", *row) for n, row in enumerate(enrollment_rows)],
    )
    renamed_dfs = [
        df.toDF(*df.columns[:3], f"{side}_start", f"{side}_end", f"{side}_status")
        for side, df in (("import", imported), ("crm", enrollments))
    ]
    with settings(spark, {MAX_GROUP_ROWS_SETTING: "10"}):
        assert [
            values(pairs, "match_rank")
            for pairs in crowded.match_distributed(*renamed_dfs)
        ] == [[1] * 41, [7, 17]]


def create_import_records_df(spark, *session_rows):
    placeholder_exprs = (
        f"'x' AS {name}"
        for name in ("degree_type", "data_source", "degree_text", "major_text")
    )
    df = spark.createDataFrame(session_rows, f"session_id long, {MATCH_INPUT_SCHEMA}")
    return df.selectExpr(
        "*", "'2019' AS hs_class", "end_date AS verified_date", *placeholder_exprs
    )


def test_unmatched_enrollments_for_hot_key_are_spread_across_partitions(spark):
    imported = create_import_records_df(spark, (1, "C1", "A1", START, END, WITHDREW))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        matched = checkpoint(
            matches.reconcile(imported, crm(spark, enrollments=[{}] * 800))
        )
    assert max(values(matched.groupBy(spark_partition_id()).count(), "count")) < 200


def test_keeps_crm_start_date_when_more_than_180_days_earlier(spark):
    contact_rows = [{"contact_id": str(days)} for days in (180, 181)]
    enrollment_rows = [
        contact
        | {
            "start_date": str(START - timedelta(int(contact["contact_id"]))),
            "status": WITHDREW,
        }
        for contact in contact_rows
    ]
    imported = create_import_records_df(
        spark, *((days, str(days), "A1", START, END, WITHDREW) for days in (180, 181))
    )
    updates = matches.enrollment_updates(
        matches.reconcile(
            imported, crm(spark, contact_rows, enrollments=enrollment_rows)
        )
    )
    assert values(updates, "session_id", "start_date") == [
        (180, START),
        (181, START - timedelta(181)),
    ]


@pytest.fixture(scope="module")
def both_sides(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    return (
        checkpoint(RegistryImport.of_newest_snapshot(tables).records(tables.crm())),
        tables.crm(),
    )


@pytest.fixture(scope="module")
def matched(both_sides):
    return checkpoint(matches.reconcile(*both_sides))


def test_attach_status_reads_latest_merge_output(
    spark, awkward_dir, both_sides, matched, tmp_path
):
    jobs.run_merge(*both_sides, str(tmp_path), RUN_DATE)
    query_by_file = {
        "enr_update_10_31_2024.csv": "enrollment_updates",
        "new_enr_10_31_2024.csv": "new_enrollments",
        "con_update_10_31_2024.csv": "contact_review",
        "debug/match_table.csv": "crm_merge",
        "debug/unmatched_crm.csv": "unmatched_crm_enrollments",
    }
    for name, query_name in query_by_file.items():
        assert_same_rows(
            StoredTable(spark, f"{tmp_path}/{name}").read(),
            stated(awkward_dir, query_name),
        )
    flag_count = sum(
        stated(awkward_dir, f"{kind}_flags").num_rows
        for kind in ("near_match", "date_conflict", "one_sided")
    )
    assert (
        StoredTable(spark, f"{tmp_path}/con_long_10_31_2024.csv").read().count()
        == flag_count
    )

    # These file names sort later lexicographically but have an earlier date.
    for name, df in jobs.build_change_files(
        matched.limit(0), date(2023, 12, 31)
    ).items():
        StoredTable(spark, f"{tmp_path}/{name}").replace(df)
    assert_same_rows(
        jobs.attach_status(both_sides[0], str(tmp_path)),
        stated(awkward_dir, "status_attach"),
    )
    assert (tmp_path / "new_enr_10_31_2024_enrollment_status.csv").exists()


def test_upsert_is_restartable_and_idempotent(
    spark, awkward_dir, both_sides, matched, tmp_path, stop_before_commit
):
    changes = matches.enrollment_updates(matched), matches.new_enrollments(matched)
    stored = StoredEnrollments(spark, str(tmp_path), both_sides[1].enrollments)
    stop_before_commit("enrollments")
    with pytest.raises(InterruptedError):
        stored.apply(*changes)
    assert set(values(stored.read(), "change_kind")) == {"kept"}

    for _ in range(2):
        StoredEnrollments(spark, str(tmp_path), both_sides[1].enrollments).apply(
            *changes
        )
        assert_same_rows(stored.read(), stated(awkward_dir, "crm_upsert"))
    assert (
        stored.quarantine.read().count()
        == changes[1].filter("'N/A' IN (contact_id, account_id)").count()
        > 0
    )


def test_only_flagged_contacts_are_marked_for_review(
    spark, both_sides, matched, tmp_path
):
    export = both_sides[1].contacts
    contacts = StoredContacts(spark, str(tmp_path), export)
    flagged = jobs.mark_for_review(matched, contacts, RUN_DATE).drop("flags")
    assert_same_rows(
        contacts.read().filter("needs_review").select(*flagged.columns), flagged
    )
    assert_same_rows(
        *(df.join(flagged, "contact_id", "anti") for df in (contacts.read(), export))
    )
