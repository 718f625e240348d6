import csv
from datetime import date
from pathlib import Path

from pyspark.sql.functions import array, inline, lit, size, struct

from gradtrail.defaults import RUN_DATE
from gradtrail.plans.report import details, jobs, queries, standing
from gradtrail.sources.store import StoredTable
from gradtrail.sources.tables import Tables
from tests.support import assert_same_rows, crm, stated, values


def stay(
    start: str,
    end: str | None,
    status: str = "Withdrew",
    degree_type: str = "Bachelor's",
    **columns,
) -> dict:
    return {
        "start_date": start,
        "end_date": end,
        "status": status,
        "degree_type": degree_type,
        **columns,
    }


def standings(spark, *enrollments):
    return standing.compute_standings(
        jobs.build_contact_histories(crm(spark, enrollments=enrollments), RUN_DATE),
        RUN_DATE,
    )


def read_sheet_rows(sheet_dir: Path) -> list[dict]:
    """Read a sheet's CSV part files in path order, each with its own header, as a spreadsheet user would."""
    return [
        row
        for file in sorted(sheet_dir.rglob("part-*.csv"))
        for row in csv.DictReader(file.read_text().splitlines())
    ]


def test_enrollment_date_range_is_inclusive(spark):
    enrolled_df = standings(
        spark, stay("2019-10-15", "2020-01-20"), stay("2020-09-01", "2020-10-14")
    ).filter("in_college")
    assert values(enrolled_df, "check_date") == [date(2019, 10, 15), date(2020, 1, 20)]


def test_selects_highest_ranked_enrollment_even_without_account(spark):
    enrollments = stay("2019-09-01", None), stay("2019-09-01", None, account_id=None)
    first_check_df = standings(spark, *enrollments).filter("check_no = 0")
    assert values(first_check_df, "enrolled_count", "status") == [(2, None)]


def test_persistence_ends_at_graduation_and_ignores_reenrollment(spark):
    masters_enrollment = stay(
        "2023-06-01", None, "Attending", "Master's", account_id="A2"
    )
    graduated = stay("2019-09-01", "2023-05-20", "Graduated"), masters_enrollment
    reenrolled = stay("2019-09-01", "2019-12-20"), stay("2020-09-01", None, "Attending")
    journey_dfs = (
        standing.journeys(standings(spark, *rows)) for rows in (graduated, reenrolled)
    )
    metrics = [values(df, "persist_semesters", "ba_semester") for df in journey_dfs]
    assert metrics == [[(8, 8)], [(1, 0)]]


def test_duplicate_enrollments_do_not_grow_history(spark):
    duplicates = [stay(f"2019-09-{1 + n % 28:02d}", None) for n in range(2000)]
    histories_df = jobs.build_contact_histories(
        crm(spark, enrollments=duplicates), RUN_DATE
    )
    assert histories_df.select(size("history")).first()[0] == 1


def test_wide_sheet_matches_long_tables(spark, any_dir):
    wide_df = queries.cohort_detail_wide(spark, any_dir)
    expected_students = stated(any_dir, "cohort_student_detail")
    assert_same_rows(wide_df.select(*expected_students.column_names), expected_students)

    semesters = range(
        1, 1 + sum(name.endswith("_rate_change") for name in wide_df.columns)
    )
    semester_structs = (
        struct(
            lit(n).alias("semester"),
            *(wide_df[f"semester_{n}_{c}"].alias(c) for c in details.SEMESTER_COLUMNS),
        )
        for n in semesters
    )
    long_df = wide_df.select("contact_id", inline(array(*semester_structs))).filter(
        "semester = 1 OR rate_change IS NOT NULL"
    )
    assert_same_rows(
        long_df, stated(any_dir, "student_term_rates").select(long_df.columns)
    )


def test_report_writes_every_sheet(spark, awkward_dir, tmp_path):
    jobs.write_report(Tables(spark, awkward_dir).crm(), str(tmp_path), RUN_DATE)

    def read_output(name: str):
        return StoredTable(spark, f"{tmp_path}/{name}").read()

    assert_same_rows(
        read_output("graduation_summary.csv"),
        stated(awkward_dir, "graduation_milestones"),
    )
    assert_same_rows(
        read_output("cohort_summary.csv").drop("sheet"),
        stated(awkward_dir, "cohort_summary"),
    )
    dates = [
        row["check_date"]
        for row in read_sheet_rows(
            tmp_path / "cohort_summary.csv/commit_no=1/sheet=2019 Hill"
        )
    ]
    assert dates == sorted(dates) and len(dates) == 16

    expected_rows = [
        row
        for row in stated(awkward_dir, "persistence_report").to_pylist()
        if row["semester"] == 3
    ]
    for name, share_col in (
        ("overview.csv", "share_in_college"),
        ("overview_4yr.csv", "share_in_4yr"),
    ):
        assert values(
            read_output(name).dropna(subset="semester_3"), "semester_3"
        ) == sorted(row[share_col] for row in expected_rows)

    columns = read_output("student_sheets/2019.csv").columns
    assert (
        columns[-1] == "semester_11_rate_change" and "persist_semesters" not in columns
    )
    students = read_sheet_rows(tmp_path / "student_sheets/2019.csv")
    sort_keys = [
        row["high_school"] + row["hs_class"] + row["last_name"] + row["contact_id"]
        for row in students
    ]
    assert sort_keys == sorted(sort_keys)


def test_summary_mode_with_school_filter(spark, tmp_path):
    contacts = [
        {"contact_id": f"C{n}", "high_school": school}
        for n, school in enumerate(["Hill", "Vale", "Bay"])
    ]
    export = crm(spark, contacts, enrollments=[stay("2019-09-01", None)])
    report = jobs.write_report(
        export, str(tmp_path), date(2020, 1, 19), ["Hill", "Vale"], summary_mode=True
    )
    assert report.overview.collect() == [(2019, "All", True, 1, 2, 0.5, 0.5)]


def test_alumni_lists_are_sorted_across_part_files(
    spark, awkward_dir, tmp_path, small_tasks
):
    alumni_df = jobs.write_alumni_lists(
        Tables(spark, awkward_dir)["crm_contacts"], str(tmp_path), RUN_DATE
    )
    sheet_dirs = list(tmp_path.glob("alumni_lists.csv/*/sheet=*"))
    positions_by_sheet = [
        [int(row["piece_position"]) for row in read_sheet_rows(sheet_dir)]
        for sheet_dir in sheet_dirs
    ]
    assert all(
        positions == list(range(1, len(positions) + 1))
        for positions in positions_by_sheet
    )
    assert sum(map(len, positions_by_sheet)) == alumni_df.count()
    assert max(len(list(sheet_dir.glob("part-*.csv"))) for sheet_dir in sheet_dirs) > 1


def test_colliding_summary_sheet_names_get_a_suffix(spark, tmp_path):
    schools = ["Collegiate Academy East", "Collegiate Academy West", "All"]
    contacts = [
        {"contact_id": f"C{n}", "high_school": school}
        for n, school in enumerate(schools)
    ]
    jobs.write_report(crm(spark, contacts), str(tmp_path), date(2019, 10, 15))
    assert values(
        StoredTable(spark, f"{tmp_path}/cohort_summary.csv").read(),
        "sheet",
        "high_school",
        "is_total",
    ) == [
        ("2019 All", "All", True),
        ("2019 All.2", "All", False),
        ("2019 Collegiate Academy", schools[0], False),
        ("2019 Collegiate Academy.2", schools[1], False),
    ]


def test_single_school_network_sheets_omit_school_breakdown(spark, tmp_path):
    report = jobs.write_report(crm(spark), str(tmp_path), date(2019, 10, 15))
    assert values(report.overview, "high_school") == ["Hill"]
    assert values(
        StoredTable(spark, f"{tmp_path}/overview.csv").read(), "high_school"
    ) == ["All"]
