import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from gradtrail.llm import jaccard, tally
from tests.llm import brute_force
from tests.llm.corpora import (
    apply_random_edits,
    create_test_df,
    make_edge_case_docs,
    prose,
)
from tests.support import sort_nulls_first, values


def make_near_duplicate_groups(seed: int) -> list[tuple[int, str]]:
    """Generate groups of near-duplicates above and below the similarity threshold, plus a chain of successive edits."""
    rng, texts = random.Random(seed), []
    for n_words, n_copies in [(3, 3), (12, 8), (60, 40), (150, 60)]:
        original = prose(rng, n_words)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + n_words // 30))
            for _ in range(n_copies)
        ]
    texts.append(prose(rng, 80))
    for _ in range(12):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    return list(zip(rng.sample(range(-50, 1000), len(texts)), texts, strict=True))


def test_components_match_brute_force_across_multiple_blocks(spark, monkeypatch):
    monkeypatch.setattr(tally, "BLOCK_BYTES", 20_000)
    monkeypatch.setattr(jaccard, "FEW_RIVALS", 0)
    monkeypatch.setattr(jaccard, "EDGES_PER_TASK", 50)
    # The first pair shares 4 of 5 shingles (exactly at the threshold); the second shares only 3 of 4.
    boundary_docs = enumerate(
        [
            "a b c d e f g h",
            "A\tb c d e f g h i",
            "j k l m n o p",
            "j k l m n o p q",
            "Ä",
            "ä",
        ],
        2000,
    )
    docs = [*make_near_duplicate_groups(1), *boundary_docs, *make_edge_case_docs()]
    actual = values(
        jaccard.near_duplicate_components(create_test_df(spark, docs)),
        "doc_id",
        "n_shingles",
        "component_id",
    )
    assert actual == sort_nulls_first(brute_force.find_connected_components(docs))
    assert {(2001, 5, 2000), (2003, 4, 2003), (2005, 1, 2005), (9001, 0, 9001)} <= set(
        actual
    )


def test_finds_all_similar_pairs_between_representatives(spark):
    docs = make_near_duplicate_groups(2)
    pairs_df, members_df = jaccard.find_similar_pairs(
        create_test_df(spark, docs), words=3, percent=70
    )
    edges = brute_force.links(docs, 3, 70)
    duplicates = {
        high: low
        for low, high, similarity in sorted(edges, reverse=True)
        if similarity == 1
    }
    assert dict(members_df.collect()) == duplicates
    assert values(pairs_df, "low", "high", "jaccard") == sorted(
        edge for edge in edges if not duplicates.keys() & edge[:2]
    )


def test_empty_table_has_no_components(spark):
    assert jaccard.near_duplicate_components(create_test_df(spark, [])).collect() == []


def test_rejects_zero_similarity_threshold(spark):
    with pytest.raises(ValueError):
        jaccard.near_duplicate_components(create_test_df(spark, []), percent=0)


@given(*[st.sets(st.integers(0, 30), min_size=1)] * 2, st.integers(1, 20))
def test_suffix_filter_has_no_false_negatives(left, right, min_overlap):
    overlap = jaccard._count_overlap(
        np.array(sorted(left)), np.array(sorted(right)), min_overlap
    )
    assert overlap == len(left & right) or (
        overlap is None and len(left & right) < min_overlap
    )
