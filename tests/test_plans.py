"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from gradtrail.plans.importer import queries as importer
from gradtrail.plans.odds import queries as odds
from gradtrail.plans.report import queries as report
from gradtrail.plans.warehouse import queries as warehouse
from gradtrail.session import settings


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plan_texts(spark):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "5000",
            "spark.sql.debug.maxToStringFields": "100",
        },
    ):
        yield


def get_shuffle_keys(df) -> list[str]:
    """Return the first key of each hash-partitioned shuffle in the physical plan."""
    return re.findall(r"Exchange hashpartitioning\((\w+)", get_physical_plan(df))


def test_import_reads_one_snapshot_and_shuffles_rows_once(spark, sample_dir):
    sessions = importer.import_status(spark, sample_dir)
    assert "EqualTo(snapshot_date," in get_physical_plan(sessions)
    assert "requester_return_field" not in get_physical_plan(sessions)
    assert [
        key
        for key in get_shuffle_keys(sessions)
        if key not in ("opeid", "degree_title")
    ] == ["student_id"]


@pytest.mark.parametrize("query", [warehouse.spell_islands])
def test_plan_has_one_scan_and_one_shuffle(spark, sample_dir, query):
    df = query(spark, sample_dir)
    assert (get_physical_plan(df).count("FileScan"), len(get_shuffle_keys(df))) == (
        1,
        1,
    )


@pytest.mark.parametrize(
    "query", [report.student_term_rates, report.cohort_student_detail]
)
def test_no_shuffle_after_exploding_check_dates(spark, sample_dir, query):
    post_explode_plan = get_physical_plan(query(spark, sample_dir)).split(
        "Generate posexplode"
    )[0]
    assert "Exchange hashpartitioning" not in post_explode_plan


@pytest.mark.parametrize("query", [report.cohort_summary, odds.odds_case_slices])
def test_no_nested_loop_joins_single_partitions_or_python_udfs(
    spark, sample_dir, query
):
    assert not re.search(
        "NestedLoop|Cartesian|SinglePartition|Python|Pandas",
        get_physical_plan(query(spark, sample_dir)),
    )
