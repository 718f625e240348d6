"""Tests for counting at corpus sizes that require a multi-hop shuffle."""

import numpy as np
import pyarrow.compute as pc
import pytest

from gradtrail.llm import jaccard, relay, substrings, tally
from gradtrail.llm.arrays import to_struct_array, mix64
from tests.llm import brute_force
from tests.llm.corpora import create_test_df
from tests.llm.test_jaccard import make_near_duplicate_groups
from tests.llm.test_substrings import make_overlapping_docs
from tests.support import sort_nulls_first, values


@pytest.fixture
def small_relay(monkeypatch):
    monkeypatch.setattr(relay, "MAX_FAN_OUT", 3)
    monkeypatch.setattr(tally, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(tally, "BUCKET_ENTRIES", 300)


def test_repeated_passages_match_brute_force(spark, small_relay):
    docs = make_overlapping_docs()
    result = substrings.remove_repeats(create_test_df(spark, docs)).collect()
    actual = [
        (
            row.doc_id,
            row.n_words,
            row.n_removed,
            " ".join(brute_force.split_words(row.text)),
        )
        for row in result
    ]
    assert sort_nulls_first(actual) == sort_nulls_first(
        brute_force.remove_duplicate_substrings(docs, substrings.WINDOW_WORDS)
    )


def test_near_duplicates_match_brute_force(spark, small_relay):
    docs = make_near_duplicate_groups(1)
    actual = values(
        jaccard.near_duplicate_components(create_test_df(spark, docs)),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert actual == sort_nulls_first(brute_force.find_connected_components(docs))


@pytest.mark.parametrize("terabytes", [10, 100])
def test_block_shuffle_rows_stay_densely_packed_at_scale(spark, terabytes):
    router = tally.make_bucket_router(spark, terabytes * 10**12 // 6)
    num_entries = tally.BLOCK_BYTES // 6
    ones = np.ones(1, np.int64)
    positions = np.arange(num_entries)
    doc_metadata = to_struct_array(doc_id=ones, text_hash=ones, size=ones * num_entries)
    shuffle_rows = router.send(
        tally.post(0, doc_metadata, positions, mix64(positions), router.stations)
    )
    assert router.hops == 2 and pc.sum(shuffle_rows["entries"]).as_py() == num_entries
    assert (
        num_entries / shuffle_rows.num_rows > 150
        and shuffle_rows.nbytes / num_entries < 80
    )
