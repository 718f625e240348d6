"""Utilities for running NumPy code over a text column in shards of bounded size."""

from __future__ import annotations

import ctypes
import pickle
import sys
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from gradtrail.llm.arrays import slice_by_size

SHARD_BYTES = 2 * 2**20
SHARD_ROW_BITS = 12


def shard_slices(texts: pa.Array, shard_bytes: int = SHARD_BYTES) -> Iterator[slice]:
    """Split a batch into shards of whole texts, bounded in bytes and rows. An oversized text gets its own shard."""
    min_row_bytes = -(-shard_bytes >> SHARD_ROW_BITS)
    return slice_by_size(
        np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), min_row_bytes),
        shard_bytes,
    )


def make_sharded_udf(
    func: Callable[..., pa.Array], return_type: str, shard_bytes: int = SHARD_BYTES
) -> Callable[..., Column]:
    """Create an Arrow UDF that calls ``func`` on each shard of a text column and any additional columns."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for shard in shard_slices(columns[0], shard_bytes):
                yield func(*(column[shard] for column in columns))
        release_memory()

    return arrow_udf(process_batches, return_type)


def release_memory() -> None:
    """Return freed memory to the OS. Workers are reused across tasks and would otherwise idle at peak memory usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def to_python_strings(texts: pa.Array) -> list[str]:
    """Convert texts to Python strings, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return [
        text.decode(errors="replace") if text else ""
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast an object from this package. Each Python worker deserialises it once and caches it across tasks."""
    return spark.sparkContext.broadcast(_PickledByValue(model))


class _PickledByValue:
    """A wrapper that unpickles as ``model``. A plain broadcast would pickle its class by reference, not by value."""

    def __init__(self, model: Any):
        self.model = model

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.model),)
