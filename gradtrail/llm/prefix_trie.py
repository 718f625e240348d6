"""Build a trie of shared conversation prefixes and measure how much text deduplicating them would save.

Each node is keyed by a 128-bit hash of its turns and their positions. The hash is a running sum, so it can be carried
across the slices of a conversation that is too long for one task. Texts are hashed on read, before any shuffle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    count,
    isnull,
    length,
    lit,
    md5,
    monotonically_increasing_id,
    sha2,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from gradtrail.llm.arrays import to_list_array, find_runs
from gradtrail.llm.centroids import add_subtree_sums
from gradtrail.operators.slices import group_max, sum_before
from gradtrail.operators.timelines import Timelines
from gradtrail.session import PersistFn, scratch_tables, write_and_reread

ROOT_KEY = b""

NODE_COLUMNS = (
    "conv_id",
    "depth",
    "parent_conv_id",
    "n_convs",
    "n_children",
    "n_leaves",
    "saved_tokens",
)


class PrefixTrie(NamedTuple):
    """A prefix trie. ``nodes`` holds the keys ``node`` and ``parent`` plus the ``NODE_COLUMNS``.

    ``members`` maps each ``conv_id`` and ``depth`` to its ``node``, and flags whether the conversation ``ends`` there.
    """

    nodes: DataFrame
    members: DataFrame


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> PrefixTrie:
    """Build the prefix trie of ``turns``, which has the columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Each distinct prefix of ``depth`` roles and texts is a node, and the empty prefix is the root. A node's members are
    the ``n_convs`` conversations with that prefix. ``conv_id`` is the minimum member id and ``parent_conv_id`` is the
    parent's, so an id and a depth identify a node. ``n_leaves`` counts the leaves of its subtree, including the node
    itself. ``saved_tokens`` is the subtree sum of each node's last text length in code points times ``n_convs - 1``.
    ``conversations`` may supply additional ids; those without turns end at the root.

    Turns are ordered by ``turn``, nulls first, with ties broken by the SHA-256 of ``<length of role>:<role><text>``.
    Duplicate rows count as repeated turns. A null role or text is treated as empty, and texts are never truncated.
    Rows with a null ``conv_id`` and all other columns are ignored. With no conversations, the trie has no root.
    """
    with scratch_tables(turns.sparkSession) as persist:
        steps = write_and_reread(_steps(turns, conversations, persist))
        # Weight each subtree by its number of turns, which can be computed without traversing the tree.
        nodes = persist(
            steps.groupBy("node", "parent", "depth", "chars").agg(
                F.min("conv_id").alias("path"),
                count("*").alias("n_convs"),
                F.sum(F.col("to_come") + 1).alias("weight"),
            )
        )
        child_counts = nodes.groupBy(F.col("parent").alias("node")).agg(
            count("*").alias("n_children")
        )
        parents = nodes.select(
            F.col("node").alias("parent"), F.col("path").alias("parent_conv_id")
        )
        joined = (
            Timelines.of(nodes, "parent")
            .look_up(parents)
            .rows.join(child_counts, "node", "left")
        )
        joined = joined.withColumns(
            {"n_children": zeroifnull("n_children"), "top": lit(ROOT_KEY)}
        )
        metrics = {
            "n_leaves": F.col("n_children") == 0,
            "saved_tokens": (F.col("n_convs") - 1) * F.col("chars"),
        }
        with_sums = add_subtree_sums(
            joined, steps.withColumnRenamed("conv_id", "path"), metrics, persist
        )
        return PrefixTrie(
            write_and_reread(
                with_sums.withColumnRenamed("path", "conv_id").select(
                    "node", "parent", *NODE_COLUMNS
                )
            ),
            steps.select(
                "conv_id", "depth", "node", (F.col("to_come") == 0).alias("ends")
            ),
        )


def _steps(
    turns: DataFrame, conversations: DataFrame | None, persist: PersistFn
) -> DataFrame:
    """Return each conversation's path from the root, with turn lengths (``chars``) and turns left (``to_come``)."""
    conv_id = F.col("conv_id").cast("long")
    role, text = (coalesce(name, lit("")) for name in ("role", "text"))
    digests = persist(
        turns.filter(conv_id.isNotNull()).select(
            conv_id,
            when(isnull("turn"), 1).otherwise(2).alias("section"),
            "turn",
            unhex(
                sha2(concat(length(role).cast("string"), lit(":"), role, text), 256)
            ).alias("digest"),
            monotonically_increasing_id().alias("row_no"),
            length(text).alias("chars"),
        )
    )
    ids = digests.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select(conv_id).dropna())
    roots = ids.distinct().withColumns({"section": lit(0), "chars": lit(0)})

    turn_hashes = {
        name: xxhash64(lit(name), "depth", "digest").cast("decimal(20, 0)")
        for name in ("high", "low")
    }
    scanned = Timelines.of(
        digests.unionByName(roots, allowMissingColumns=True), "conv_id"
    ).scan(
        ["section", "turn", "digest", "row_no"],
        depth=sum_before(lit(1)),
        then={
            "last_depth": group_max("depth"),
            **{name: sum_before(col) for name, col in turn_hashes.items()},
        },
    )

    def make_node_key(depth: Column, *sums: Column) -> Column:
        return when(depth == 0, ROOT_KEY).when(
            depth > 0, unhex(md5(concat_ws(":", depth, *sums)))
        )

    return scanned.rows.select(
        "conv_id",
        "depth",
        make_node_key(
            F.col("depth"), *(F.col(name) + col for name, col in turn_hashes.items())
        ).alias("node"),
        make_node_key(F.col("depth") - 1, *map(F.col, turn_hashes)).alias("parent"),
        "chars",
        (F.col("last_depth") - F.col("depth")).alias("to_come"),
    )


def describe_nodes(trie: PrefixTrie) -> DataFrame:
    """Return the ``NODE_COLUMNS`` and ``ends_sha256``, a digest of the sorted, comma-joined ids ending at each node.

    The data can be skewed: a third of all conversations may end at one node. The ids are therefore sorted and
    serialised in parallel chunks. Only the SHA-256, which is sequential, runs in one task that streams the chunks.
    """
    endings = trie.members.filter("ends").select("node", "conv_id")
    sorted_endings = endings.repartitionByRange("node", "conv_id").sortWithinPartitions(
        "node", "conv_id"
    )
    chunks = sorted_endings.mapInArrow(
        _serialise_ids, "node binary, first_id long, ids string"
    ).repartition("node")
    digests = chunks.sortWithinPartitions("node", "first_id").mapInArrow(
        _compute_digests, "node binary, ends_sha256 string"
    )
    ends_sha256 = coalesce("ends_sha256", sha2(lit(""), 256)).alias("ends_sha256")
    return trie.nodes.join(digests, "node", "left").select(*NODE_COLUMNS, ends_sha256)


def _serialise_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        run_starts, run_lengths = find_runs(
            batch["node"].dictionary_encode().indices.to_numpy()
        )
        ids = pc.binary_join(
            to_list_array(batch["conv_id"].cast(pa.string()), run_lengths), ","
        )
        yield pa.record_batch(
            [*batch.take(run_starts).columns, ids], ["node", "first_id", "ids"]
        )


def _compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"node": pa.binary(), "ends_sha256": pa.string()})
    hashers = {}

    def flush_digests(nodes: list[bytes]) -> pa.RecordBatch:
        return pa.record_batch(
            [nodes, [hashers.pop(node).hexdigest() for node in nodes]], schema
        )

    for batch in batches:
        for node, ids in zip(
            batch["node"].to_pylist(), batch["ids"].to_pylist(), strict=True
        ):
            chunk = f",{ids}" if node in hashers else ids
            hashers.setdefault(node, hashlib.sha256()).update(chunk.encode())
        yield flush_digests(list(hashers)[:-1])
    yield flush_digests(list(hashers))
