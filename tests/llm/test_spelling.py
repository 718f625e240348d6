import random
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import expr, length

from gradtrail.llm import spelling
from gradtrail.llm.kd_tree import KdTree
from tests.llm import brute_force
from tests.llm.corpora import create_test_df, make_edge_case_docs
from tests.support import values


def collect_spelling_variants(spark, counts: dict, **options) -> list[tuple]:
    occurrences_df = create_test_df(
        spark, counts.items(), "word string, n int"
    ).withColumn("n", expr("explode(sequence(1, n))"))
    result_df = spelling.group_variants(occurrences_df, **options)
    return values(result_df, *result_df.columns)


def pairs(batches) -> list[tuple]:
    return sorted(pair for batch in batches for pair in zip(*batch, strict=True))


@pytest.mark.parametrize("gain, loss", [(0, 0), (0, 1), (1, 1)])
def test_range_search_matches_brute_force(gain, loss):
    points, queries = np.random.default_rng(1).integers(0, 3, (2, 700, 6), np.int16)
    deltas = points[None] - queries[:, None]
    in_range = (deltas.clip(min=0).sum(axis=2) <= gain) & (
        -deltas.clip(max=0).sum(axis=2) <= loss
    )
    assert pairs(KdTree.build(points).points_within(queries, gain, loss)) == pairs(
        [np.nonzero(in_range)]
    )


def test_tree_built_from_sample_assigns_each_vector_to_exactly_one_cell():
    rng = np.random.default_rng(2)
    tree = KdTree.build(
        rng.integers(1, 4, (300, 5), np.int16), leaf_size=10, cover_space=True
    )
    assignments = pairs(
        tree.leaves_within(rng.integers(0, 6, (1000, 5), np.int16), 0, 0)
    )
    assert [vec_id for vec_id, _ in assignments] == list(range(1000)) and len(
        {cell for _, cell in assignments}
    ) > 20


def test_canonical_forms_ties_and_roots_match_hand_computed_example(spark):
    counts = {
        "mountain": 125,
        "fountain": 125,
        "ountain": 25,
        "ontain": 5,
        "contain": 24,
        "mounatin": 5,
        "mountai": 4,
    }
    assert collect_spelling_variants(spark, counts | {"mount": 99, None: 9, "": 9}) == [
        ("contain", None, "contain", 24, 1, None),
        ("fountain", None, "fountain", 125, 2, None),
        ("mounatin", None, "mounatin", 5, 0, None),
        ("mountain", None, "mountain", 125, 2, None),
        ("ontain", "ountain", "fountain", 5, 2, 25),
        ("ountain", "fountain", "fountain", 25, 3, 125),
    ]


@pytest.mark.parametrize("words_per_cell", [40, spelling.WORDS_PER_CELL])
def test_dense_vocabulary_matches_brute_force(spark, words_per_cell):
    rng = random.Random(3)
    # The letters a, á and A map to the same vector dimension.
    words = (
        "".join(rng.choices("aaabbcáA水😀", k=rng.randint(1, 7))) for _ in range(4000)
    )
    counts = {word: rng.choice([1, 1, 2, 5, 10, 25, 50]) for word in words}
    actual = collect_spelling_variants(
        spark, counts, min_length=1, min_count=1, words_per_cell=words_per_cell
    )
    assert actual == brute_force.find_spelling_variants(counts)


def test_large_anagram_groups_are_tiled_without_losing_pairs(spark):
    counts = {
        "".join(word): n
        for letters, n in [("abcdef", 1), ("abcdeg", 5)]
        for word in permutations(letters)
    }
    assert collect_spelling_variants(
        spark, counts, min_count=1, words_per_cell=50
    ) == brute_force.find_spelling_variants(counts)


def test_long_variant_chain_resolves_to_single_root(spark):
    variants = collect_spelling_variants(
        spark,
        {"a" * (6 + step): 2**step for step in range(10)},
        min_count=1,
        dominance=2,
    )
    assert {root for _, _, root, *_ in variants} == {"a" * 15}


def test_lowercases_only_ascii_letters(spark):
    docs_df = create_test_df(
        spark,
        [(1, "ÉCOLES, Straße1STRASSE short"), (None, "aaaaaa水bbbbbb"), (2, None)],
    )
    assert values(spelling.extract_word_occurrences(docs_df), "word") == [
        "aaaaaa",
        "bbbbbb",
        "strasse",
        "straße",
        "Écoles",
    ]


def test_long_words_are_compared_without_truncation(spark):
    result_df = spelling.group_variants(
        spelling.extract_word_occurrences(create_test_df(spark, make_edge_case_docs())),
        min_length=100,
        min_count=1,
    )
    assert (
        values(result_df, length("word"), "form", "n_near") == [(100_000, None, 1)] * 2
    )


def test_empty_input_returns_no_rows(spark):
    assert collect_spelling_variants(spark, {}) == []


def test_rejects_dominance_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="dominance"):
        collect_spelling_variants(spark, {}, dominance=1)
