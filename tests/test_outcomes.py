import math
from collections import Counter, defaultdict

import pytest

from gradtrail.defaults import RUN_DATE
from gradtrail.plans.importer.jobs import RegistryImport
from gradtrail.plans.outcomes import colleges, jobs, queries
from gradtrail.sources.tables import Tables
from tests.support import stated, values


def test_approx_headcounts_are_close_to_exact_counts(spark, any_dir):
    exact = {
        tuple(row.values())[:2]: row
        for row in stated(any_dir, "exact_headcounts").to_pylist()
    }
    estimates = queries.approx_college_headcount(spark, any_dir).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        assert row.row_count == exact[row[:2]]["row_count"]
        assert row.students == pytest.approx(
            exact[row[:2]]["students"], rel=0.05, abs=2
        )


def test_large_headcount_estimate_is_within_five_percent(spark):
    terms = spark.range(300_000).selectExpr(
        "concat(id % 100000, '_') AS your_unique_identifier",
        "'1-00' AS college_code_branch",
        "concat(2019 + id % 3, '0901') AS enrollment_begin",
    )
    assert values(colleges.estimate_headcounts(terms), "students") == pytest.approx(
        [100_000] * 4, rel=0.05
    )


def assert_quantiles(
    estimates, exact, percentiles, tolerance: float
) -> dict[str, list[int]]:
    days_by_college = dict(zip(*exact.to_pydict().values(), strict=True))
    assert sorted(row[:2] for row in estimates) == sorted(
        (code, len(days)) for code, days in days_by_college.items()
    )
    for row in estimates:
        days = days_by_college[row.college_code_branch]
        for percentile in percentiles:
            min_rank, max_rank = (
                len(days) * (percentile / 100 + margin)
                for margin in (-tolerance, tolerance)
            )
            assert (
                row[f"p{percentile}_days"]
                in days[max(math.floor(min_rank) - 1, 0) : math.ceil(max_rank)]
            )
    return days_by_college


def test_time_to_degree_quartiles(spark, any_dir):
    estimates = queries.approx_time_to_degree(spark, any_dir).collect()
    assert_quantiles(estimates, stated(any_dir, "days_to_degree"), (25, 50, 75), 0.01)


def test_term_gap_quantiles(spark, any_dir):
    estimates = queries.approx_term_gaps(spark, any_dir).collect()
    days_by_college = assert_quantiles(
        estimates, stated(any_dir, "days_between_terms"), (50, 90, 99), 0.005
    )
    assert all(
        row.long_gaps
        == sum(gap >= 131 for gap in days_by_college[row.college_code_branch])
        for row in estimates
    )


def compute_expected_status_changes(data_dir: str) -> list[tuple]:
    """Compare each contact's report status before and after the merge, and count the changes by class and semester."""
    classes = {
        row["contact_id"]: row["hs_class"]
        for row in stated(data_dir, "report_contacts").to_pylist()
    }
    semesters = {
        row["check_no"]: row["semester"]
        for row in stated(data_dir, "check_calendar").to_pylist()
    }
    merged = stated(data_dir, "enrollments_after_merge")
    before, after = (
        {
            (row["contact_id"], row["check_no"]): row["in_college"]
            for row in statuses.to_pylist()
        }
        for statuses in (
            stated(data_dir, "term_status"),
            stated(data_dir, "term_status", crm_enrollments=merged),
        )
    )
    transitions = defaultdict(Counter)
    for (contact_id, check_no), was_in_college in before.items():
        if semesters[check_no]:
            transitions[classes[contact_id], semesters[check_no]][
                was_in_college, after[contact_id, check_no]
            ] += 1
    retained = (True, True)
    gained = (False, True)
    lost = (True, False)
    return sorted(
        (
            *key,
            counts.total(),
            counts[retained] + counts[lost],
            counts[retained] + counts[gained],
            counts[gained],
            counts[lost],
        )
        for key, counts in transitions.items()
    )


def test_persistence_after_merge(spark, sample_dir):
    status_changes = queries.persistence_after_merge(spark, sample_dir)
    assert values(
        status_changes, *status_changes.columns
    ) == compute_expected_status_changes(sample_dir)


def test_update_crm_resumes_after_completed_stage(
    spark, awkward_dir, tmp_path, stop_before_commit, monkeypatch
):
    tables = Tables(spark, awkward_dir)
    stop_before_commit("quarantined_changes")
    with pytest.raises(InterruptedError):
        jobs.update_crm(tables, str(tmp_path), RUN_DATE)

    monkeypatch.delattr(RegistryImport, "records")
    monkeypatch.delattr(jobs.matches, "reconcile")
    status_changes = jobs.update_crm(tables, str(tmp_path), RUN_DATE)
    assert values(
        status_changes, *status_changes.columns
    ) == compute_expected_status_changes(awkward_dir)
