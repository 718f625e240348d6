"""Tests comparing the general-purpose operators with brute-force reference implementations."""

import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc,
    desc_nulls_last,
    explode,
    expr,
    row_number,
    sequence,
    spark_partition_id,
    udf,
)

from gradtrail.operators import skew, slices
from gradtrail.operators.components import find_component_roots
from gradtrail.operators.intervals import merge_intervals, sum_over_segments
from gradtrail.operators.numbering import descending, number_rows
from gradtrail.operators.timelines import Timelines
from gradtrail.session import scratch_tables, settings
from tests.support import assert_same_rows, values


@pytest.fixture
def skewed(spark):
    """Return a DataFrame with one hot key, null keys, null values and ties in the leading sort column."""
    rng = random.Random(3)
    keys = ["hot"] * 30 + ["a", "b", None]
    rows = [
        (
            rng.choice(keys),
            rng.choice([1, 1, 1, 2, None]),
            row_id,
            rng.choice([1, 5, 9, None]),
        )
        for row_id in rng.sample(range(1000), 400)
    ]
    return spark.createDataFrame(rows, "key string, day int, id int, value int")


def group_rows(df) -> list[list]:
    groups = defaultdict(list)
    for row in sorted(df.collect(), key=lambda row: (row.day is None, row.day, row.id)):
        groups[row.key].append(row)
    return list(groups.values())


def scan_timelines(df) -> Timelines:
    return Timelines.of(df, "key").scan(
        ["day", "id"],
        before=slices.lag_measure("value"),
        after=slices.lead_measure("value"),
        peak=slices.max_before("value"),
        top=slices.group_max("id"),
        then={"total": slices.sum_before("before")},
    )


@pytest.mark.parametrize("split", [False, True])
def test_scan_matches_sequential_reference(request, skewed, split):
    if split:
        request.getfixturevalue("small_tasks")
    expected = []
    for group in group_rows(skewed):
        padded = [None, *(row.value for row in group), None]
        for n, row in enumerate(group):
            running_max = max(filter(None, padded[: n + 1]), default=None)
            running_sum = sum(filter(None, padded[:n]))
            expected.append(
                (
                    row.id,
                    padded[n],
                    padded[n + 2],
                    running_max,
                    max(other.id for other in group),
                    running_sum,
                )
            )

    result = scan_timelines(skewed)
    assert (result.oversized is not None) == split
    assert values(
        result.rows, "id", "before", "after", "peak", "top", "total"
    ) == sorted(expected)


def test_oversized_group_is_balanced_across_partitions(skewed, small_tasks):
    oversized = scan_timelines(skewed).oversized
    partition_sizes = values(
        oversized.groupBy(spark_partition_id()).agg(count("total").alias("rows")),
        "rows",
    )
    assert len(partition_sizes) == 8
    assert max(partition_sizes) < sum(partition_sizes) / 4


def test_look_up_joins_regular_and_oversized_groups(spark, skewed, small_tasks):
    lookup = spark.createDataFrame(
        [("hot", "H"), ("a", "A"), ("unused", "U")], "key string, name string"
    )
    assert_same_rows(
        Timelines.of(skewed, "key").look_up(lookup).rows,
        skewed.join(lookup, "key", "left"),
    )


def test_number_rows_evaluates_input_once(spark):
    calls = spark.sparkContext.accumulator(0)

    def count_and_negate(value: int) -> int:
        calls.add(1)
        return -value

    df = spark.range(100, numPartitions=2).withColumn(
        "key", udf(count_and_negate, "long", useArrow=False)("id")
    )
    assert values(number_rows(df, [], ["key"], "n"), "id", "n") == [
        (n, 100 - n) for n in range(100)
    ]
    assert calls.value == 100


def test_number_rows_is_consecutive_across_slices(skewed, small_tasks):
    expected = [
        (row.id, n) for group in group_rows(skewed) for n, row in enumerate(group, 1)
    ]
    assert values(
        number_rows(skewed, ["key"], ["day", "id"], "n"), "id", "n"
    ) == sorted(expected)


def test_number_rows_with_mixed_sort_order_distributes_group_without_caching(
    spark, small_tasks
):
    df = spark.range(3000).selectExpr(
        "id",
        "array(NULL, 0.5, -1, double('nan'))[id % 4] AS score",
        "array('é', NULL, 'z\"', '')[id DIV 7 % 4] AS name",
    )
    numbered = number_rows(df, [], [descending("score"), "name", descending("id")], "n")
    window = Window.orderBy(
        desc_nulls_last("score"), asc_nulls_last("name"), desc("id")
    )
    assert values(numbered, "id", "n") == values(df, "id", row_number().over(window))
    assert (
        max(
            Counter(
                partition_id
                for partition_id, _ in values(numbered, spark_partition_id(), "n")
            ).values()
        )
        < 3000 / 4
    )
    plan = numbered._jdf.queryExecution().executedPlan().toString()
    assert not re.search("InMemoryRelation|ExistingRDD|rangepartitioning", plan)


def test_row_numbers_are_filterable_with_many_slices(spark, small_tasks):
    df = spark.range(20_000).selectExpr("id", "lpad(string(id), 9, '0') AS name")
    assert (
        number_rows(df, [], [descending("name")], "n").filter("n = 20000 - id").count()
        == 20_000
    )


def test_hot_keys_are_detected_by_sampling(spark):
    df = spark.range(1_500_000).selectExpr("if(id % 3 = 0, -1, id DIV 50) AS key")
    assert values(skew.hot_keys(df, "key"), "key") == [-1]
    assert skew.hot_keys(df.filter("key >= 0"), "key") is None


def test_hot_key_count_is_not_capped(spark, small_tasks):
    assert (
        skew.hot_keys(
            spark.range(12_000 * 21).selectExpr("id DIV 21 AS key"), "key"
        ).count()
        == 12_000
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_tiled_join_matches_regular_join(spark, skewed, small_tasks, how):
    left = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("a", 3), ("alone", 4), (None, 5)], "key string, n int"
    )
    assert_same_rows(
        skew.join_in_tiles(left, skewed, ["key"], how), left.join(skewed, "key", how)
    )


def test_table_with_few_wide_rows_is_not_broadcast(spark):
    wide_df = (
        spark.range(1_000_000)
        .filter("id < 40")
        .selectExpr("repeat(string(id % 10), 1000000) AS text")
    )
    assert (
        "broadcast"
        not in skew.broadcast_if_small(wide_df)
        ._jdf.queryExecution()
        .analyzed()
        .toString()
    )


def test_small_file_with_many_wide_rows_is_not_broadcast(spark, tmp_path):
    spark.range(100_000).selectExpr(
        "id % 10 AS id", "repeat('x', 500) AS text"
    ).write.parquet(f"{tmp_path}/wide")
    joined = spark.range(10**9).join(
        skew.broadcast_if_small(spark.read.parquet(f"{tmp_path}/wide")), "id", "left"
    )
    assert "Broadcast" not in joined._jdf.queryExecution().executedPlan().toString()


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as materialize:
        scratch_df = materialize(spark.range(3))
        file = Path(urlparse(scratch_df.inputFiles()[0]).path)
        assert file.exists() and values(scratch_df, "id") == [0, 1, 2]
    assert not file.parents[1].exists() and file.parents[2].exists()


def test_broadcast_requires_small_byte_size_and_row_count(spark):
    large_df = spark.range(1_000_000)
    tables = (
        skew.broadcast_if_small(df)
        for df in (spark.range(10), large_df.filter("id < 200000"), large_df)
    )
    plans = [table._jdf.queryExecution().analyzed().toString() for table in tables]
    assert ["broadcast" in plan for plan in plans] == [True, True, False]


def test_uses_skew_join_when_lookup_is_too_large_to_broadcast(spark):
    lookup = spark.range(600_000).groupBy(expr("id DIV 2 AS key")).count()
    df = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3 = 0, id, 7) AS key", "xxhash64(id) AS value"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
    }
    with settings(spark, skew_join_conf):
        joined = df.join(skew.broadcast_if_small(lookup), "key", "left").agg(
            F.sum("count"), F.max("value")
        )
        assert joined.collect()[0][0] == 600_000
        assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_segment_sums_match_daily_totals(spark):
    rng = random.Random(4)
    origin = date(2020, 1, 1)
    expected = Counter()
    spans = [
        (start, start + rng.choice([0, 1, 9]), rng.randint(1, 5))
        for start in rng.choices(range(200), k=60)
    ]
    for start, end, amount in spans:
        expected.update(
            {origin + timedelta(day): amount for day in range(start, end + 1)}
        )
    rows = [
        (0, origin + timedelta(start), origin + timedelta(end), amount)
        for start, end, amount in spans
    ]
    intervals = spark.createDataFrame(
        rows, "key int, start_date date, end_date date, amount int"
    )
    segments = sum_over_segments(intervals, ["key"], {"total": col("amount")}).filter(
        "total > 0"
    )
    assert values(
        segments, explode(sequence("start_date", "end_date")), "total"
    ) == sorted(expected.items())


def test_merge_intervals_matches_sequential_reference(spark):
    rng = random.Random(5)
    origin = date(2020, 1, 1)
    max_gap = 3
    spans = [
        (start, start + rng.choice([0, 1, 2, 15]))
        for start in rng.choices(range(400), k=80)
    ]
    expected = []
    for start, end in sorted(spans):
        if expected and start - expected[-1][1] <= max_gap:
            expected[-1] = (
                expected[-1][0],
                max(expected[-1][1], end),
                expected[-1][2] + 1,
            )
        else:
            expected.append((start, end, 1))

    rows = [
        (None, origin + timedelta(start), origin + timedelta(end), 1)
        for start, end in spans
    ]
    intervals = spark.createDataFrame(
        rows, "key string, start_date date, end_date date, n long"
    )
    merged = values(
        merge_intervals(intervals, ["key"], max_gap, {"n": F.sum}),
        "start_date",
        "end_date",
        "n",
    )
    assert merged == [
        (origin + timedelta(start), origin + timedelta(end), n)
        for start, end, n in expected
    ]


def test_connected_components_handle_long_chains_and_hubs(spark):
    rng = random.Random(7)
    chain = rng.sample(range(100), 100)
    edges = [
        *pairwise(chain),
        *((250, n) for n in range(200, 260)),
        (300, 300),
        (401, 400),
        (400, 401),
    ]
    expected = [
        *((n, 0) for n in range(1, 100)),
        *((n, 200) for n in range(201, 260)),
        (401, 400),
    ]
    assert (
        values(
            find_component_roots(spark.createDataFrame(edges, "a int, b int")),
            "node",
            "root",
        )
        == expected
    )
