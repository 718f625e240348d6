from pathlib import Path
from types import SimpleNamespace

import pytest

from gradtrail import session
from gradtrail.sources import store
from gradtrail.sources.store import (
    StoredTable,
    UpsertTable,
    merge_latest_by_key,
    write_table,
)
from tests.support import FIXED_TIMESTAMP, assert_same_rows, values


def pairs(spark, *rows):
    return spark.createDataFrame(rows, "key string, value int").coalesce(1)


def test_interrupted_write_leaves_table_unchanged(spark, tmp_path, stop_before_commit):
    table = StoredTable(spark, f"{tmp_path}/t")
    table.replace(pairs(spark, ("a", 1)))
    snapshot_df = table.read()

    stop_before_commit("t")
    with pytest.raises(InterruptedError):
        table.replace(pairs(spark, ("b", 2)))
    assert values(table.read(), "key") == ["a"]

    table.replace(pairs(spark, ("c", 3)))
    assert values(table.read(), "key") == ["c"]
    assert values(snapshot_df, "key") == ["a"]
    assert [Path(folder).name for folder in table.unused_folders()] == [
        "commit_no=1",
        "commit_no=2",
    ]
    assert values(spark.read.parquet(*table.current_folders()), "key") == ["c"]


def test_replace_partitions_preserves_other_partitions(spark, tmp_path):
    table = StoredTable(spark, f"{tmp_path}/t")
    table.replace_partitions(pairs(spark), "key")
    assert table.read().collect() == []
    table.replace_partitions(pairs(spark, ("01", 1), ("[b]", 2), ("[b]", 3)), "key")
    table.replace_partitions(pairs(spark, ("[b]", 4), (None, 5)), "key")
    assert values(table.read(), "key", "value") == [(None, 5), ("01", 1), ("[b]", 4)]


def test_upsert_merges_by_key_and_skips_duplicate_tag(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "MAX_UNMERGED_COMMITS", 2)
    table = UpsertTable(spark, f"{tmp_path}/t", merge_latest_by_key("key"))
    table.upsert(pairs(spark, ("a", 1), (None, 1)), "first")
    table.upsert(pairs(spark, ("a", None), ("b", 2)), "second")
    assert values(table.read(), "key", "value") == [(None, 1), ("a", None), ("b", 2)]

    table.upsert(pairs(spark, (None, 3)), "third")
    table.upsert(pairs(spark, (None, 4)), "third")
    assert len(table.current_folders()) == 1
    assert values(table.read(), "key", "value") == [(None, 3), ("a", None), ("b", 2)]


def test_reading_missing_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, f"{tmp_path}/t").read()


@pytest.mark.parametrize("name", ["t.csv", "t.csv.gz"])
def test_csv_round_trip_preserves_values(spark, tmp_path, name):
    # Synthetic strings covering the characters that CSV writers tend to corrupt.
    texts = ["a\r\nb", "a\rb", "a\nb", "\r", " a ", "", None, '"', '""', "\\", '\\"']
    texts += ["#x", "\N{BYTE ORDER MARK}x", "a\0b", "😀,"]
    numbers = [0.1 + 0.2, float("nan"), float("inf"), None, 1e-320]
    rows = [
        (text, numbers[n % len(numbers)], FIXED_TIMESTAMP, text)
        for n, text in enumerate(texts)
    ]
    source_df = spark.createDataFrame(
        [*rows, (None,) * 4],
        "first string, number double, moment timestamp, last string",
    )
    assert_same_rows(write_table(f"{tmp_path}/{name}", source_df), source_df)


def test_scratch_paths_are_under_configured_shared_dir(spark):
    assert session.make_scratch_path(spark, "run").startswith(
        session.get_shared_dir(spark) + "/run-"
    )
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    assert checkpoint_dir is None or session.get_shared_dir(
        spark
    ) == checkpoint_dir.rstrip("/")


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_small_upserts_do_not_rewrite_or_shuffle_large_base(spark, tmp_path):
    table = UpsertTable(spark, f"{tmp_path}/t", merge_latest_by_key("key"), "key")
    table.upsert(
        spark.range(100_000).selectExpr("nullif(id, 0) AS key", "xxhash64(id) AS value")
    )
    base_folders = table.current_folders()
    for batch in range(40):
        table.upsert(
            spark.range(batch, batch + 1, 1, 1).selectExpr(
                "nullif(id % 30, 0) AS key", "id AS value"
            )
        )
    assert (
        table.current_folders()[:1] == base_folders
        and len(table.current_folders()) <= store.MAX_UNMERGED_COMMITS
    )

    result_df = table.read()
    assert (
        "LeftAnti, BuildRight"
        in result_df._jdf.queryExecution().executedPlan().toString()
    )
    assert result_df.count() == 100_000
    assert values(result_df.filter("key IS NULL OR key < 30"), "value") == list(
        range(10, 40)
    )
