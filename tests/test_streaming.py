"""Tests that streaming tables match a single batch run despite out-of-order micro-batches and restarts."""

import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from gradtrail.sources import store
from gradtrail.sources.tables import Tables
from gradtrail.streaming import registry
from tests.support import build_arrow_table, term, values


class MicroBatchSource:
    """A file-based streaming source in which each added Parquet file becomes one micro-batch."""

    def __init__(self, spark, tmp_path, name: str):
        self._folder = tmp_path / f"{name}.parquet"
        self._folder.mkdir()
        self.stream = Tables(spark, str(tmp_path)).stream(name, max_bytes_per_batch=1)

    def add(self, *batches) -> None:
        for batch in batches:
            pq.write_table(
                batch, self._folder / f"{len(list(self._folder.iterdir()))}.parquet"
            )


def split_into_random_batches(input_dir: str, name: str, num_batches: int) -> list:
    arrow_table = pq.read_table(f"{input_dir}/{name}.parquet")
    shuffled_indices = random.Random(23).sample(
        range(arrow_table.num_rows), arrow_table.num_rows
    )
    return [
        arrow_table.take(shuffled_indices[n::num_batches]) for n in range(num_batches)
    ]


def test_late_arriving_term_merges_two_enrollments(spark, tmp_path):
    live_table = registry.stays()
    source = MicroBatchSource(spark, tmp_path, "registry_detail")
    output_dir = f"{tmp_path}/out"
    assert live_table.catch_up(source.stream, output_dir).collect() == []
    source.add(
        build_arrow_table(
            "registry_detail",
            [term("20190901", "20191215"), term("20200901", "20201215")],
        )
    )
    assert values(live_table.catch_up(source.stream, output_dir), "reports") == [1, 1]
    source.add(build_arrow_table("registry_detail", [term("20200110", "20200515")]))
    assert values(live_table.catch_up(source.stream, output_dir), "reports") == [3]


def test_batch_replay_is_idempotent_after_failure_following_write(
    spark, tmp_path, monkeypatch
):
    live_table = registry.build_term_history_table()
    source = MicroBatchSource(spark, tmp_path, "registry_detail")
    output_dir = f"{tmp_path}/out"
    source.add(build_arrow_table("registry_detail", [term("20190901", "20191215")]))
    original_upsert = store.UpsertTable.upsert

    def upsert_then_fail(*args) -> None:
        original_upsert(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(store.UpsertTable, "upsert", upsert_then_fail)
        live_table.catch_up(source.stream, output_dir)
    assert values(live_table.catch_up(source.stream, output_dir), "reports") == [1]


def test_stream_rejects_inbox_directory(spark, tmp_path):
    with pytest.raises(ValueError, match="only Parquet tables"):
        Tables(spark, None, {"delivered_files": str(tmp_path)}).stream(
            "delivered_files"
        )
