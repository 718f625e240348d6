"""SparkSession configuration, shared scratch storage, and concurrent actions."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Rows are narrow and compress 10x, so even small splits and partitions justify their own task.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # A job generates more classes than the default codegen cache holds, and needs no isolation from other sessions.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of every expression takes longer than planning these jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Shuffle files are not reused once a table is written, so they can be deleted immediately to free disk space.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

MAX_CONCURRENT_ACTIONS = 8

# Registry rows expand to 40x their on-disk size when a task sorts them or buffers them for a shuffle.
BULK_SPLIT_BYTES = 8 * 2**20

_bulk_lock = threading.Lock()
_bulk_ref_counts: Counter[SparkSession] = Counter()
_bulk_exit_stacks: dict[SparkSession, ExitStack] = {}

PersistFn = Callable[[DataFrame], DataFrame]


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession tuned for these jobs. The library also works with any other session."""
    builder = SparkSession.builder.appName("gradtrail").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, changed: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_conf = {name: spark.conf.get(name, None) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def _get_small_split_conf(spark: SparkSession) -> dict[str, str]:
    split_bytes = min(
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes(),
        BULK_SPLIT_BYTES,
    )
    return {
        "spark.sql.files.maxPartitionBytes": str(split_bytes),
        "spark.sql.files.openCostInBytes": str(split_bytes // 16),
    }


def read_with_small_splits(
    spark: SparkSession, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Load files via ``read`` in splits that fit in task memory once decompressed, regardless of when the scan runs.

    A scan takes its split size from the session that opened the files. Large tables are therefore read in a copy of
    the session, leaving the caller's settings unchanged.
    """
    df = read(spark)
    if (
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= BULK_SPLIT_BYTES
    ):
        return df
    read_session = spark.newSession()
    for name, value in (
        spark.conf.getAll | _get_small_split_conf(spark)
    ).items() - read_session.conf.getAll.items():
        read_session.conf.set(name, value)
    # Bind the result to the caller's session: a union uses its left input's session, and the optimizer prunes empty inputs.
    return df.filter(lit(False)).union(read(read_session))


@contextmanager
def bulk_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily use input splits that fit in task memory once decompressed, and write Parquet with zstd.

    Contexts may overlap across threads. The original session settings are restored when the last one exits.
    """
    with _bulk_lock:
        if not _bulk_ref_counts[spark]:
            overrides = _get_small_split_conf(spark) | {
                "spark.sql.parquet.compression.codec": "zstd"
            }
            _bulk_exit_stacks.setdefault(spark, ExitStack()).enter_context(
                settings(spark, overrides)
            )
        _bulk_ref_counts[spark] += 1
    try:
        yield
    finally:
        with _bulk_lock:
            _bulk_ref_counts[spark] -= 1
            if not _bulk_ref_counts[spark]:
                del _bulk_ref_counts[spark]
                _bulk_exit_stacks.pop(spark).close()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    shared_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not shared_dir:
        if not re.fullmatch(r"local(\[.*\])?", context.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="gradtrail-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so that the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def write_and_reread(rows: DataFrame) -> DataFrame:
    """Truncate lineage by writing ``rows`` to the shared directory and reading them back, for use in iterative joins.

    A checkpoint inherits the size estimate of its plan. Every join multiplies these estimates, so after a
    few dozen iterations they have millions of digits and planning stalls. A Parquet table reports its actual size.
    """
    path = make_scratch_path(rows.sparkSession, "pass")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[PersistFn]:
    """Yield a function like ``write_and_reread`` that materializes large intermediate results as temporary tables.

    They are written to a new subdirectory of the shared directory and deleted on exit. Checkpoint anything needed later.
    """
    scratch_dir = make_scratch_path(spark, "work")

    def materialize(rows: DataFrame) -> DataFrame:
        path = f"{scratch_dir}/{uuid.uuid4().hex}"
        with settings(spark, SHUFFLE_CLEANUP_CONF):
            rows.write.parquet(path, compression="zstd")
        return spark.read.schema(rows.schema).parquet(path)

    try:
        yield materialize
    finally:
        hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(scratch_dir)
        hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, for stages whose work is far larger than their shuffle input."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def make_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared directory, for runs without an explicit output location."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
