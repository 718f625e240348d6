"""Tests for the conversation prefix trie. All chat turns are synthetic."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from gradtrail.llm import centroids
from gradtrail.llm.prefix_trie import describe_nodes, build_prefix_trie
from gradtrail.session import settings
from tests.llm import brute_force
from tests.llm.corpora import create_test_df
from tests.support import SMALL_TASK_CONF, values

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def collect_trie_nodes(spark, rows, ids=()) -> list[tuple]:
    turns_df = create_test_df(spark, rows, TURN_SCHEMA).withColumns(
        {name: lit(0) for name in ("node", "depth", "weight", "top")}
    )
    nodes_df = describe_nodes(
        build_prefix_trie(turns_df, create_test_df(spark, zip(ids), "conv_id long"))
    )
    return values(nodes_df, *nodes_df.columns)


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_trie_matches_hand_computed_example(spark):
    first_turns = [(conv_id, 0, "user", "hi😀") for conv_id in (2, 9, 10, 30)]
    replies = [
        (9, 5, "assistant", "hello"),
        (10, 1, "assistant", "hello"),
        (30, 1, "user", "hello"),
    ]
    assert collect_trie_nodes(spark, replies + first_turns, ids=[1, 2, None]) == [
        (1, 0, None, 5, 1, 2, 14, sha256("1")),
        (2, 1, 1, 4, 2, 2, 14, sha256("2")),
        (9, 2, 2, 2, 0, 1, 5, sha256("9,10")),
        (30, 2, 2, 1, 0, 1, 0, sha256("30")),
    ]


@pytest.mark.parametrize(
    "limits",
    [{}, SMALL_TASK_CONF | {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}],
)
def test_branching_trie_with_long_and_duplicate_conversations_matches_brute_force(
    spark, limits
):
    rng = random.Random(1)
    message_pool = [("user", "a"), ("user", "bb"), ("use", "ra"), ("", "")]
    long_conversation = rng.choices(message_pool, k=300)
    conversations = {
        conv_id: rng.choices(message_pool, k=rng.randrange(6))
        for conv_id in range(-20, 60)
    }
    conversations |= {
        100
        + prefix_len: long_conversation[:prefix_len]
        + rng.choices(message_pool, k=2)
        for prefix_len in (40, 41, 299)
    }
    conversations |= dict.fromkeys(range(980, 1020), message_pool[:2])
    rows = [
        (conv_id, turn, *message)
        for conv_id, messages in conversations.items()
        for turn, message in enumerate(messages)
    ]
    rng.shuffle(rows)
    with settings(spark, limits):
        assert collect_trie_nodes(
            spark, rows, conversations
        ) == brute_force.build_trie_nodes(conversations)


def test_handles_nulls_ties_duplicates_and_long_texts(spark):
    long_text = "x" * 1_000_000
    first, second = sorted("ab", key=lambda text: sha256(f"1:u{text}"))
    rows = [
        (1, -5, "u", long_text),
        (1, None, None, None),
        (2, 0, "", ""),
        (2, 1, "u", long_text),
        (2, 1, "u", long_text),
    ]
    rows += [
        (3, 0, "u", second),
        (3, 0, "u", first),
        (4, 0, "u", first),
        (None, 0, "u", "lost"),
    ]
    expected = {
        1: [("", ""), ("u", long_text)],
        2: [("", ""), *[("u", long_text)] * 2],
        3: [("u", first), ("u", second)],
    }
    assert collect_trie_nodes(spark, rows) == brute_force.build_trie_nodes(
        expected | {4: [("u", first)]}
    )


def test_empty_input_returns_no_nodes(spark):
    assert collect_trie_nodes(spark, []) == []


@pytest.mark.parametrize("reach", [1, 3, 5000])
def test_sum_descendants_has_logarithmic_depth_for_any_tree_shape(monkeypatch, reach):
    rng = np.random.default_rng(reach)
    num_nodes = 5000
    parents = np.maximum(
        np.arange(num_nodes) - rng.integers(1, reach + 1, num_nodes), -1
    )
    node_values = np.column_stack(
        [rng.integers(1, 4, num_nodes), rng.integers(-9, 9, num_nodes)]
    )
    subtree_sums = node_values.copy()
    for node in np.flatnonzero(parents >= 0)[::-1]:
        subtree_sums[parents[node]] += subtree_sums[node]

    calls, original_tops = [], centroids._tops
    monkeypatch.setattr(
        centroids, "_tops", lambda edges: calls.append(1) or original_tops(edges)
    )
    assert np.array_equal(
        node_values
        + centroids.sum_descendants(parents, subtree_sums[:, 0], node_values),
        subtree_sums,
    )
    assert len(calls) <= np.log2(subtree_sums[:, 0].max()) + 3
