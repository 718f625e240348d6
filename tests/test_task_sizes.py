"""Tests that more rows increase task count rather than task size, shuffles stay small, and results are unchanged."""

import re
import shutil
import uuid
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import isnull, xxhash64

from gradtrail import session
from gradtrail.catalog import get_named_queries
from gradtrail.operators import abbreviations
from gradtrail.operators.numbering import number_rows
from gradtrail.operators.skew import MAX_GROUP_ROWS_SETTING, TASK_ROWS_SETTING
from gradtrail.plans.crm.enrollments import typed_enrollments
from gradtrail.plans.merge.matches import build_match_table
from gradtrail.plans.outcomes.jobs import report_subgroups
from gradtrail.plans.warehouse import audits
from gradtrail.session import BULK_SPLIT_BYTES, bulk_settings, settings
from gradtrail.sources.csv_records import get_max_split_bytes
from gradtrail.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    make_graduation_row,
    crm,
    stated,
    term,
    values,
    write_tables,
)

QUERIES = get_named_queries()
SMALL_TASK_ROWS_CONF = {TASK_ROWS_SETTING: "20", MAX_GROUP_ROWS_SETTING: "200"}

ROW_SIZED_QUERIES = [
    "overlap_merge_full",
    "overlap_merge",
    "detail_validation",
    "bout_rollup",
]

SMALL_SPLIT_QUERIES = [
    "overlap_merge",
    "bout_rollup",
]


@pytest.fixture(scope="module")
def class_dir(tmp_path_factory) -> str:
    """Write a synthetic class of 150 students, each with six rows across two direct snapshots and a legacy export."""
    students = [f"S{n:03d}" for n in range(150)]
    grad_date = date(2019, 6, 10)
    earlier_snapshot = {"snapshot_date": date(2022, 4, 1)}
    template_rows = [
        term("20190901", "20191215", feed="legacy", snapshot_date=date(2020, 1, 1)),
        term("20190901", "20191215", **earlier_snapshot),
        term("20190901", "20191215", **earlier_snapshot),
        term("20200110", "20200515", major="ART", **earlier_snapshot),
        term(
            "20210901",
            None,
            college_name=None,
            college_code_branch="000200-00",
            **earlier_snapshot,
        ),
        make_graduation_row("20230520", "BA"),
    ]
    return write_tables(
        tmp_path_factory.mktemp("class"),
        registry_detail=[
            row | {"your_unique_identifier": f"{student}_"}
            for student in students
            for row in template_rows
        ],
        graduates=[
            {
                "student_id": student,
                "graduation_date": grad_date,
                "graduation_year": 2019,
            }
            for student in students
        ],
        student_history=[
            {"student_id": student, "school_date": grad_date} for student in students
        ],
        crm_contacts=[
            {"contact_id": student, "network_student_id": student}
            for student in students
        ],
    )


@pytest.fixture
def split_dir(class_dir, tmp_path, monkeypatch) -> str:
    """Return a copy of ``class_dir`` whose registry table spans at least 13 small input splits."""
    input_dir = shutil.copytree(class_dir, tmp_path / "class")
    detail_path = input_dir / "registry_detail.parquet"
    pq.write_table(pq.read_table(detail_path), detail_path, row_group_size=50)
    monkeypatch.setattr(session, "BULK_SPLIT_BYTES", detail_path.stat().st_size // 13)
    return str(input_dir)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def run_in_small_tasks(
    spark, query_name: str, input_dir: str, sizes=SMALL_TASK_ROWS_CONF
):
    """Run a query and return its result and the maximum task count across its stages."""
    context = spark.sparkContext
    job_group = uuid.uuid4().hex
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        with settings(spark, sizes):
            result = QUERIES[query_name](spark, input_dir).toArrow()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    jobs = filter(None, map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    return result, max(
        stage.numTasks
        for job in jobs
        for stage in map(tracker.getStageInfo, job.stageIds)
        if stage
    )


@pytest.mark.parametrize("name", ROW_SIZED_QUERIES)
def test_task_count_scales_with_row_count(spark, class_dir, name):
    result, max_tasks = run_in_small_tasks(spark, name, class_dir)
    assert max_tasks >= 30 and result.num_rows > 0
    assert_same_rows(result, stated(class_dir, name))


def test_shuffle_dictionary_encodes_only_frequent_short_strings(spark, monkeypatch):
    monkeypatch.setattr(abbreviations, "MAX_ABBREVIATIONS", 2)
    long_text = "x" * 501
    text_pairs = (
        [("a", "b")] * 5
        + [("a", None)] * 4
        + [(long_text, "b")] * 6
        + [("a", ""), (None, None), (None, "a")]
    )
    df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(text_pairs)],
        "id int, name string, kind string",
    )

    def shuffle(encoded_df):
        assert values(encoded_df.dropna(subset="name"), "name") == [
            "a",
            *[long_text] * 6,
        ]
        return encoded_df.repartition(3, "id")

    assert_same_rows(
        abbreviations.shuffle_dictionary_encoded(df, ["name", "kind"], shuffle, 1.0), df
    )


def test_number_rows_with_few_groups_sharing_range_buckets(spark, small_tasks):
    df = spark.range(600).selectExpr("nullif(id % 3, 0) AS key", "id DIV 3 AS place")
    numbered_df = number_rows(df, ["key"], ["place"], "n", few_groups=True)
    assert values(numbered_df, "place", "n") == [
        (n // 3, n // 3 + 1) for n in range(600)
    ]


def test_overlapping_bulk_contexts_restore_settings_on_last_exit(spark):
    original_split_bytes = get_max_split_bytes(spark)
    first_context = bulk_settings(spark)
    second_context = bulk_settings(spark)
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert get_max_split_bytes(spark) == BULK_SPLIT_BYTES
    assert get_max_split_bytes(spark) == original_split_bytes


def test_range_bucket_lookup_does_not_build_arrays(spark, small_tasks):
    numbered_df = number_rows(spark.range(100), [], ["id"], "n")
    assert "aggregate(" in get_physical_plan(
        numbered_df
    ) and "exists(array(" not in get_physical_plan(numbered_df)
    assert values(numbered_df, "id", "n") == [(n, n + 1) for n in range(100)]


def test_valid_and_invalid_bouts_are_merged_in_one_scan(spark, class_dir):
    assert (
        get_physical_plan(QUERIES["overlap_merge_full"](spark, class_dir)).count(
            "FileScan"
        )
        == 1
    )


def test_match_table_uses_numeric_join_key_without_false_matches(spark):
    export = crm(spark, enrollments=[{"enrollment_id": "E1", "account_id": "N/A"}])
    enrollments_df = typed_enrollments(export.enrollments)
    sessions_df = enrollments_df.withColumn(
        "session_id", xxhash64("enrollment_id")
    ).drop("enrollment_id")
    matches_df = build_match_table(sessions_df, enrollments_df, export.accounts)
    assert "concat(session " not in get_physical_plan(matches_df)
    assert values(matches_df, isnull("imported"), isnull("crm")) == [
        (False, True),
        (True, False),
    ]


def test_validation_counts_include_skewed_student_keys(spark, awkward_dir, small_tasks):
    assert_same_rows(
        QUERIES["detail_validation"](spark, awkward_dir),
        stated(awkward_dir, "detail_validation"),
    )


@pytest.mark.parametrize("name", SMALL_SPLIT_QUERIES)
def test_scan_tasks_respect_max_split_size(spark, split_dir, name):
    result, max_tasks = run_in_small_tasks(spark, name, split_dir, sizes={})
    assert max_tasks >= 13 and result.num_rows > 0
    assert_same_rows(result, stated(split_dir, name))


def test_small_splits_preserve_session_settings_and_predicate_pushdown(
    spark, split_dir
):
    original_split_bytes = get_max_split_bytes(spark)
    legacy_df = (
        Tables(spark, split_dir)["registry_detail"]
        .filter("feed = 'legacy'")
        .select("row_id")
    )
    assert (
        legacy_df.sparkSession is spark
        and get_max_split_bytes(spark) == original_split_bytes
    )
    assert "EqualTo(feed,legacy)" in get_physical_plan(
        legacy_df
    ) and "Union" not in get_physical_plan(legacy_df)
    assert legacy_df.rdd.getNumPartitions() >= 13 and legacy_df.count() == 150


def test_aggregation_partition_count_scales_with_covered_check_dates(spark):
    enrollment = {
        "status": "Graduated",
        "start_date": "2019-09-01",
        "end_date": "2023-05-20",
    }
    export = crm(
        spark,
        enrollments=[enrollment | {"contact_id": f"C{n}"} for n in range(50)]
        + [enrollment | {"contact_id": None}],
    )
    with settings(spark, SMALL_TASK_ROWS_CONF):
        aggregated_df = audits._colleges_by_check(export, date(2024, 10, 1))
        (num_partitions,) = re.findall(
            r"Exchange hashpartitioning\(contact_id.*?, (\d+)\),",
            get_physical_plan(aggregated_df),
        )
    assert int(num_partitions) >= 20 and aggregated_df.count() == 50
