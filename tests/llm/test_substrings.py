import random

import numpy as np
import pyarrow.compute as pc
import pytest

from gradtrail.llm import substrings, tally
from gradtrail.llm.arrays import to_struct_array
from tests.llm import brute_force
from tests.llm.corpora import create_test_df, make_edge_case_docs, prose
from tests.support import sort_nulls_first, values


def make_overlapping_docs() -> list[tuple[int, str]]:
    """Generate documents that share passages slightly shorter and longer than the deduplication window."""
    rng = random.Random(3)
    passages = [
        prose(rng, num_words) for num_words in (4, 7, 8, 12, 12, 13, 14, 26, 60)
    ]
    texts = [
        " ".join(
            rng.choice([*passages, prose(rng, 3)]) for _ in range(rng.randint(1, 5))
        )
        for _ in range(80)
    ]
    return list(zip(rng.sample(range(-40, 500), len(texts)), texts, strict=True))


@pytest.mark.parametrize("window, first_length", [(13, 4), (16, 1), (3, 4)])
def test_deduplication_matches_brute_force_across_many_blocks(
    spark, monkeypatch, window, first_length
):
    monkeypatch.setattr(tally, "BLOCK_BYTES", 8192)
    docs = [*make_overlapping_docs(), *make_edge_case_docs()]
    docs_df = create_test_df(spark, docs)
    result_df = substrings.remove_repeats(docs_df, window, first_length)
    assert result_df.columns == [*docs_df.columns, "n_words", "n_removed"]
    actual = [
        (r.doc_id, r.n_words, r.n_removed, " ".join(brute_force.split_words(r.text)))
        for r in result_df.collect()
    ]
    assert sort_nulls_first(actual) == sort_nulls_first(
        brute_force.remove_duplicate_substrings(docs, window)
    )


def test_preserves_whitespace_in_remaining_text(spark):
    texts = [
        "a b c",
        " x\n\na  b\tc y\n",
        "z\na b c\n",
        "a b c",
        "A b c",
        "p q r p q r",
        None,
    ]
    result_df = substrings.remove_repeats(
        create_test_df(spark, enumerate(texts)), window=3
    )
    assert [text for _, text in values(result_df, "doc_id", "text")] == [
        "a b c",
        " x\n\ny\n",
        "z\n",
        "",
        *texts[4:],
    ]


def test_window_length_doubles_until_no_candidates_remain(spark):
    passage = [f"w{n}" for n in range(20)]
    texts = [passage, ["x", "y", *passage], ["z", *passage[:15]], passage[:3]]
    repeats_df = substrings.find_longest_repeats(
        create_test_df(spark, enumerate(map(" ".join, texts)))
    )
    assert values(repeats_df, "doc_id", "length", "start") == [
        (0, 16, 0),
        (1, 16, 2),
        (2, 8, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert substrings.remove_repeats(create_test_df(spark, [])).collect() == []


def test_block_emits_hot_key_only_once():
    ones = np.ones(1, np.int64)
    doc_metadata = to_struct_array(doc_id=ones, text_hash=ones, size=ones * 100_000)
    shuffle_rows = tally.post(
        0, doc_metadata, np.arange(100_000), np.full(100_000, 7, np.uint64), buckets=4
    )
    assert shuffle_rows.filter(pc.is_null(shuffle_rows["roster"]))[
        "entries"
    ].to_pylist() == [1]
