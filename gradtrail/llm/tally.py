"""Find the hashed word sequences that occur more than once across a corpus.

There is one entry per word of the corpus, so one Spark row per entry would shuffle ten times the input size.
Entries are batched into messages instead: one row, with a packed array per field, holds everything that one
*block* of documents sends to one hash *bucket*. This costs about ten bytes per entry. Above roughly 50 GB of text,
a block has few entries per bucket, so ``relay`` batches the messages at the cost of one extra shuffle each way.

1. ``post`` pre-aggregates within a block and sends one entry per distinct key to that key's bucket. This limits
   skew: even a hot key contributes only one entry per block. The other occurrences stay in the block's *local*
   message, along with its document metadata (``roster``).
2. ``count_keys`` aggregates each bucket, drops the keys that occur once, and routes the rest back to their blocks.
3. ``collect_repeated_keys`` joins a block's replies with its local message.

Blocks are sliced from sorted partitions, so a retried task produces the same messages.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    octet_length,
    spark_partition_id,
    xxhash64,
    zeroifnull,
)

from gradtrail.llm.arrays import (
    to_list_array,
    to_struct_array,
    sizes_to_offsets,
    find_runs,
)
from gradtrail.llm.relay import Handler, ShuffleRouter
from gradtrail.llm.shards import release_memory, shard_slices
from gradtrail.session import PersistFn

BLOCK_BYTES = 4 * 2**20
BUCKET_ENTRIES = 1_000_000

# Positions are split into low and high 16 bits, because the high bits barely vary within a message and compress well.
ENTRY_DTYPES = {
    "key": np.uint64,
    "low": np.uint16,
    "high": np.uint16,
    "count": np.uint32,
    "owner": np.int64,
}
MESSAGE_SCHEMA = ", ".join(
    [
        "bucket int, block long, entries int",
        *(f"{name} binary" for name in ENTRY_DTYPES),
        "roster array<struct<doc_id: long, text_hash: long, size: long>>",
    ]
)

_DOC_INDEX_TYPE = pa.list_(
    pa.struct({"doc_id": pa.int64(), "text_hash": pa.int64(), "size": pa.int64()})
)
_MAX_COUNT = np.iinfo(np.uint32).max

Entries = dict[str, np.ndarray]


class KeyCounts(NamedTuple):
    """Local messages and replies to route back to their blocks. In ``rows``, ``entries`` is each row's entry count."""

    rows: DataFrame
    way_back: ShuffleRouter

    def kept(self, keep: PersistFn) -> KeyCounts:
        return self._replace(rows=keep(self.rows))

    def by_block(self, handler: Handler, schema: str) -> DataFrame:
        return self.way_back.deliver(self.rows, handler, schema)


def make_bucket_router(spark: SparkSession, entries: int) -> ShuffleRouter:
    """Create a block-to-bucket router with enough buckets (``stations``) for the given number of entries."""
    buckets = max(spark.sparkContext.defaultParallelism, -(-entries // BUCKET_ENTRIES))
    return ShuffleRouter("block", "bucket", buckets, MESSAGE_SCHEMA, numbered=True)


def count_text_keys(
    docs: DataFrame,
    extract_entries: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray]],
) -> KeyCounts:
    """Count key occurrences across all ``docs``.

    ``extract_entries`` takes a block's texts and returns three arrays: the size of each text (stored in the
    document metadata), the entries' positions within the block in ascending order, and their keys.
    """
    text_bytes = docs.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    # Prose averages about six bytes per word.
    router = make_bucket_router(docs.sparkSession, text_bytes // 6)

    def emit_partition_messages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_counter = count()
        for batch in batches:
            for rows in (
                batch[shard] for shard in shard_slices(batch["text"], BLOCK_BYTES)
            ):
                sizes, positions, keys = extract_entries(rows["text"])
                doc_metadata = to_struct_array(
                    doc_id=rows["doc_id"], text_hash=rows["text_hash"], size=sizes
                )
                block = rows["part"][0].as_py() << 32 | next(block_counter)
                yield from router.send(
                    post(block, doc_metadata, positions, keys, router.stations)
                ).to_batches()
        release_memory()

    rows = docs.select(
        col("doc_id").cast("long"), "text", xxhash64("text").alias("text_hash")
    )
    rows = rows.sortWithinPartitions("doc_id", "text_hash").withColumn(
        "part", spark_partition_id()
    )
    return count_keys(rows.mapInArrow(emit_partition_messages, router.layout), router)


def post(
    block: int,
    roster: pa.StructArray,
    positions: np.ndarray,
    keys: np.ndarray,
    buckets: int,
    owner_ids: np.ndarray | None = None,
    routing_keys: np.ndarray | None = None,
) -> pa.Table:
    """Pre-aggregate one block's keys into per-bucket messages and a local message.

    If ``owner_ids`` is given, the minimum owner is tracked for each key. ``routing_keys`` is an optional second
    hash of the same values, used to assign buckets. A key can then only collide with the million or so keys in
    its bucket, which happens once in 10^13 entries regardless of corpus size.
    """
    order = np.argsort(keys)
    starts, sizes = find_runs(keys[order])
    first_indices = np.minimum.reduceat(order, starts)
    entry_to_first = np.empty_like(order)
    entry_to_first[order] = np.repeat(first_indices, sizes)

    entries = {name: np.zeros(len(keys), dtype) for name, dtype in ENTRY_DTYPES.items()}
    entries["low"][:], entries["high"][:], entries["count"][first_indices] = (
        positions & 0xFFFF,
        positions >> 16,
        sizes,
    )
    if owner_ids is not None:
        entries["owner"][first_indices] = np.minimum.reduceat(owner_ids[order], starts)
    # Local entries reuse the key field to store the position of the entry that was sent for their key.
    is_sent = entries["count"] > 0
    entries["key"] = np.where(
        is_sent, keys, positions[entry_to_first].astype(np.uint64)
    )

    sent = np.flatnonzero(is_sent)
    local = np.flatnonzero(~is_sent)
    bucket = ((keys if routing_keys is None else routing_keys)[sent] % buckets).astype(
        np.min_scalar_type(buckets)
    )
    bucket_order = np.argsort(bucket, kind="stable")
    starts, sizes = find_runs(bucket[bucket_order])
    return pa.concat_tables(
        [
            _pack_messages(
                bucket[bucket_order[starts]], block, sizes, entries, sent[bucket_order]
            ),
            _pack_messages(
                ((block >> 32) * 31 + block) % buckets,
                block,
                [len(local)],
                entries,
                local,
                to_list_array(roster, [len(roster)]),
            ),
        ]
    )


def count_keys(messages: DataFrame, router: ShuffleRouter) -> KeyCounts:
    """Aggregate counts per bucket, returning replies for repeated keys and passing local messages through."""
    reply_router = ShuffleRouter(
        "bucket", "block", router.stations, MESSAGE_SCHEMA, numbered=False
    )
    return KeyCounts(
        router.deliver(
            messages,
            lambda parcels: reply_router.send(_count_bucket_keys(parcels)),
            reply_router.layout,
        ),
        reply_router,
    )


def _count_bucket_keys(parcels: pa.Table) -> pa.Table:
    sent, local = (
        parcels.filter(mask)
        for mask in (parcels["roster"].is_null(), parcels["roster"].is_valid())
    )
    entries = _unpack_messages(sent)
    order = np.argsort(entries["key"])
    starts, sizes = find_runs(entries["key"][order])
    totals = np.add.reduceat(entries["count"][order], starts, dtype=np.int64)
    entries["count"][order] = np.repeat(np.minimum(totals, _MAX_COUNT), sizes)
    if entries["owner"].any():
        entries["owner"][order] = np.repeat(
            np.minimum.reduceat(entries["owner"][order], starts), sizes
        )

    repeated = np.flatnonzero(entries["count"] > 1)
    sizes = np.diff(
        np.searchsorted(repeated, sizes_to_offsets(sent["entries"].to_numpy()))
    )
    replies = _pack_messages(
        parcels["bucket"][0].as_py(),
        sent["block"].to_numpy()[sizes > 0],
        sizes[sizes > 0],
        entries,
        repeated,
    )
    return pa.concat_tables([replies, local.cast(replies.schema)])


def collect_repeated_keys(
    parcels: pa.Table,
) -> tuple[pa.StructArray, np.ndarray, Entries]:
    """Join all of one block's replies with its local message.

    Returns the block's document metadata and the positions and entries of its repeated keys, sorted by position.
    """
    local = parcels.filter(parcels["roster"].is_valid())
    replies = _unpack_messages(parcels.filter(parcels["roster"].is_null()))
    local_entries = _unpack_messages(local)
    reply_positions, local_positions = (
        entries["high"].astype(np.int64) << 16 | entries["low"]
        for entries in (replies, local_entries)
    )
    position_to_reply = np.full(
        max(reply_positions.max(initial=0), local_positions.max(initial=0)) + 1, -1
    )
    position_to_reply[reply_positions] = np.arange(len(reply_positions))
    position_to_reply[local_positions] = position_to_reply[
        local_entries["key"].astype(np.int64)
    ]
    positions = np.flatnonzero(position_to_reply >= 0)
    return (
        local["roster"][0].values,
        positions,
        {
            name: replies[name][position_to_reply[positions]]
            for name in ("key", "count", "owner")
        },
    )


def _pack_messages(
    bucket: np.ndarray | int,
    block: np.ndarray | int,
    sizes: np.ndarray,
    entries: Entries,
    indices: np.ndarray,
    roster: pa.Array | None = None,
) -> pa.Table:
    """Pack the entries at ``indices``, in order, into messages of the given sizes."""
    entry_offsets = sizes_to_offsets(sizes)

    def pack_field(values: np.ndarray) -> pa.Array:
        byte_offsets = pa.array(entry_offsets * values.itemsize, pa.int32()).buffers()[
            1
        ]
        return pa.Array.from_buffers(
            pa.binary(), len(sizes), [None, byte_offsets, pa.py_buffer(values[indices])]
        )

    return pa.table(
        {
            "bucket": np.full(len(sizes), bucket, np.int32),
            "block": np.full(len(sizes), block, np.int64),
            "entries": np.asarray(sizes, np.int32),
            **{name: pack_field(entries[name]) for name in ENTRY_DTYPES},
            "roster": (
                pa.nulls(len(sizes), _DOC_INDEX_TYPE)
                if roster is None
                else roster.cast(_DOC_INDEX_TYPE)
            ),
        }
    )


def _unpack_messages(parcels: pa.Table) -> Entries:
    return {
        name: np.frombuffer(bytearray().join(parcels[name].to_pylist()), dtype)
        for name, dtype in ENTRY_DTYPES.items()
    }
